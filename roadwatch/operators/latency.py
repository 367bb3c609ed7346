"""How long alerts take from a reading's arrival to their write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUDGET_SECONDS = 5


def alert_latency(alerts: DataFrame, records: DataFrame, budget: float = BUDGET_SECONDS) -> DataFrame:
    """Per detector batch: alerts, those without a reading, and their latency in seconds.

    ``alerts`` has batch_id, record_id and written_at.  Latencies below zero come from
    clock differences and stay.  An alert counts as over budget above ``budget``.
    """
    arrivals = records.select("record_id", "arrival_time")
    micros = F.unix_micros("written_at") - F.unix_micros("arrival_time")
    timed = alerts.join(arrivals, "record_id", "left").select(
        "batch_id", F.col("arrival_time").isNull().alias("lost"), (micros / 1_000_000).alias("seconds"))
    return timed.groupBy("batch_id").agg(
        F.count("*").alias("alerts"), F.count_if("lost").alias("unmatched"),
        F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds"),
        F.count_if(F.col("seconds") > budget).alias("over_budget"))

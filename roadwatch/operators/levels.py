"""How high each camera measures, once the vehicles that pass it are taken into account."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.readings import parse_records
from roadwatch.sinks.files import read_parquet, write_parquet


def camera_plate_sums(records: DataFrame) -> DataFrame:
    """Readings and their summed speed per camera and plate; identical payloads count once.

    A payload belongs to the camera of its smallest record_id.  ``camera`` is the partition_key
    as text that is never null, so that it can be joined on.
    """
    readings = parse_records(records, keep=["payload", "partition_key"]).where(
        "speed is not null and licensePlate is not null")
    first = readings.groupBy(F.unhex(F.sha2("payload", 256)).alias("_payload"), "licensePlate", "speed").agg(
        F.min(F.struct("record_id", "partition_key")).alias("_first"))
    camera = F.coalesce(F.concat(F.lit("="), F.col("_first.partition_key")), F.lit(""))
    return first.groupBy(camera.alias("camera"), "licensePlate").agg(
        F.count("*").alias("readings"), F.sum("speed").alias("speeds"))


def camera_levels(sums: DataFrame, folder: str, shrinkage: float = 5.0, tolerance: float = 1e-5,
                  max_turns: int = 1000) -> DataFrame:
    """Level c of each camera, where c and a deviation p of each plate explain the speeds best.

    They minimise the sum of (speed - c - p)² over all readings plus ``shrinkage`` times the sum
    of p².  For given levels each plate's deviation follows at once, which leaves linear
    equations for the levels; conjugate gradients solve them, with one pass over the pairs of
    camera and plate a turn.  It ends when no level can be off by more than ``tolerance``: the
    equations' inverse has no negative entries, so the greatest ratio of what is left of an
    equation to the sum of its coefficients bounds every level's error.  Each turn is written
    below ``folder``, which cuts the lineage.
    """
    spark = sums.sparkSession
    weights = sums.groupBy("licensePlate").agg((F.sum("readings") + F.lit(shrinkage)).alias("weight"))
    pairs = read_parquet(spark, write_parquet(
        sums.withColumnRenamed("readings", "passes").join(weights, "licensePlate"), os.path.join(folder, "pairs")))

    def through_plates(cameras: DataFrame, amount: Column) -> DataFrame:
        """Each camera's share of the ``amount`` that its plates gather from all cameras."""
        gathered = pairs.join(cameras, "camera").groupBy("licensePlate").agg(F.sum(amount).alias("_gathered"))
        return pairs.join(gathered, "licensePlate").groupBy("camera").agg(
            F.sum(F.col("passes") * F.col("_gathered") / F.col("weight")).alias("_shared"))

    means = pairs.groupBy("camera").agg(
        F.sum("passes").alias("readings"), (F.sum("speeds") / F.sum("passes")).alias("mean_speed"),
        F.sum(F.col("passes") * F.lit(shrinkage) / F.col("weight")).alias("slack"))
    excess = through_plates(means.select("camera", "mean_speed"),
                            F.col("speeds") - F.col("passes") * F.col("mean_speed"))
    state = means.join(excess, "camera").select(
        "camera", "readings", "mean_speed", "slack", F.col("mean_speed").alias("level"),
        (-F.col("_shared")).alias("rest"), (-F.col("_shared") / F.col("readings")).alias("step"))
    state = read_parquet(spark, write_parquet(state, os.path.join(folder, "turn-0")))
    measures = [F.sum(F.col("rest") * F.col("rest") / F.col("readings")), F.max(F.abs("rest") / F.col("slack"))]
    size, error = state.agg(*measures).first()
    for turn in range(1, max_turns + 1):
        if error is None or error <= tolerance:
            return state.select(F.when(F.col("camera") != "", F.expr("substring(camera, 2)")).alias("partition_key"),
                                "readings", "mean_speed", "level")
        moved = state.join(through_plates(state.select("camera", "step"), F.col("passes") * F.col("step")),
                           "camera").withColumn("_change", F.col("readings") * F.col("step") - F.col("_shared"))
        moved = read_parquet(spark, write_parquet(moved.drop("_shared"), os.path.join(folder, f"turn-{turn}")))
        length = F.lit(size / moved.agg(F.sum(F.col("step") * F.col("_change"))).first()[0])
        state = moved.withColumn("level", F.col("level") + length * F.col("step")).withColumn(
            "rest", F.col("rest") - length * F.col("_change")).drop("_change")
        before, (size, error) = size, state.agg(*measures).first()
        state = state.withColumn("step", F.col("rest") / F.col("readings") + F.lit(size / before) * F.col("step"))
    raise RuntimeError(f"camera levels are still off by up to {error} after {max_turns} turns")

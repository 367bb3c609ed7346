"""Reports over readings: per plate, place, camera, shard, day and window.

Every report is a grouped aggregation that Spark combines partially on the
map side, so a plate, camera or shard holding a large share of the records
adds one partial row per task, not its records, to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.readings import SPEED_LIMIT, event_day, event_time
from roadwatch.functions.unicode import nfc
from roadwatch.operators.alerts import registry_owners, unregistered_violations
from roadwatch.session import ensure_checkpoint_dir


def _is_violation(limit: int = SPEED_LIMIT) -> Column:
    return F.col("speed") > F.lit(limit)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def violations_per_plate(violations: DataFrame) -> DataFrame:
    """Per plate: violations, top speed, first and last reading time text."""
    return (violations.where(F.col("licensePlate").isNotNull())
            .groupBy("licensePlate")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.max("speed").alias("max_speed"),
                 F.min("iottimestamp").alias("first_time"),
                 F.max("iottimestamp").alias("last_time")))


def owner_counts(drivers: DataFrame) -> DataFrame:
    """Registry rows per plate, repeats counted."""
    return (registry_owners(drivers).groupBy("licensePlate")
            .agg(F.count(F.lit(1)).alias("owners")))


def repeat_offenders(violations: DataFrame, drivers: DataFrame, min_violations: int = 3) -> DataFrame:
    """Plates with at least ``min_violations`` violations and their owner count."""
    per_plate = (violations.where(F.col("licensePlate").isNotNull())
                 .groupBy("licensePlate")
                 .agg(F.count(F.lit(1)).alias("violations"), F.max("speed").alias("max_speed"))
                 .where(F.col("violations") >= min_violations))
    joined = per_plate.join(owner_counts(drivers), "licensePlate", "left")
    return joined.select("licensePlate", "violations", "max_speed",
                         F.coalesce(F.col("owners"), F.lit(0)).cast("long").alias("owners"))


def violations_by_location(violations: DataFrame) -> DataFrame:
    """Violations and distinct plates per (state, city), NFC-normalised.

    Counting happens per raw (state, city, plate) first; only the distinct
    raw place names go through the normaliser, then are joined back.
    """
    per_raw = (violations.groupBy("state", "city", "licensePlate")
               .agg(F.count(F.lit(1)).alias("n")))
    places = (per_raw.select("state", "city").distinct()
              .select("state", "city", nfc(F.col("state")).alias("n_state"),
                      nfc(F.col("city")).alias("n_city")))
    cond = (per_raw["state"].eqNullSafe(places["state"])
            & per_raw["city"].eqNullSafe(places["city"]))
    named = per_raw.join(places, cond).select("n_state", "n_city", "licensePlate", "n")
    per_plate = named.groupBy("n_state", "n_city", "licensePlate").agg(F.sum("n").alias("n"))
    return (per_plate.groupBy("n_state", "n_city")
            .agg(F.sum("n").cast("long").alias("violations"),
                 F.count("licensePlate").alias("plates"))
            .select(F.col("n_state").alias("state"), F.col("n_city").alias("city"),
                    "violations", "plates"))


def top_speeds(violations: DataFrame, n: int = 10) -> DataFrame:
    """The n fastest violations, ranked by speed, then record_id.

    ``orderBy().limit()`` plans a per-partition top-n and a merge of those
    few rows, not a global sort.
    """
    top = violations.orderBy(F.col("speed").desc(), F.col("record_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("speed").desc(), F.col("record_id").asc())).cast("int"))
    return ranked.select("rank", "record_id", "licensePlate", "speed", "iottimestamp", "city", "state")


def daily_plate_summary(readings: DataFrame) -> DataFrame:
    """Per plate and UTC day: readings, violations, top and mean speed."""
    usable = (readings.withColumn("day", event_day(F.col("iottimestamp")))
              .where(F.col("licensePlate").isNotNull() & F.col("day").isNotNull()
                     & F.col("speed").isNotNull()))
    return (usable.groupBy("licensePlate", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 _count_if(_is_violation()).alias("violations"),
                 F.max("speed").alias("max_speed"),
                 F.avg("speed").cast("double").alias("avg_speed")))


def camera_speeding_rate(readings: DataFrame) -> DataFrame:
    """Per camera: records, readings with a speed, violations and their share."""
    agg = (readings.groupBy("partition_key")
           .agg(F.count(F.lit(1)).alias("records"),
                F.count("speed").alias("readings"),
                _count_if(_is_violation()).alias("violations")))
    rate = F.when(F.col("readings") > 0, F.col("violations").cast("double") / F.col("readings"))
    return agg.withColumn("rate", rate)


def shard_volume(records: DataFrame) -> DataFrame:
    """Per shard: records, payload bytes, arrival range and distinct cameras."""
    return (records.groupBy("shard_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.octet_length("payload")).cast("long").alias("bytes"),
                 F.min("arrival_time").alias("first_arrival"),
                 F.max("arrival_time").alias("last_arrival"),
                 F.countDistinct("partition_key").alias("cameras")))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Seconds between two instants, to the microsecond, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def late_readings(readings: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Readings that arrived more than ``delay_seconds`` after their event time."""
    timed = readings.select("record_id", "licensePlate",
                            event_time(F.col("iottimestamp")).alias("event_time"),
                            "arrival_time")
    timed = timed.withColumn("lag_seconds", lag_seconds(F.col("arrival_time"), F.col("event_time")))
    return timed.where(F.col("event_time").isNotNull()
                       & (F.unix_micros("arrival_time") - F.unix_micros("event_time")
                          > F.lit(int(round(delay_seconds * 1e6)))))


def speed_histogram(readings: DataFrame, width: int = 5) -> DataFrame:
    """Readings and violations per speed band of ``width``."""
    band = (F.floor(F.col("speed") / F.lit(width)) * F.lit(width)).cast("int")
    return (readings.where(F.col("speed").isNotNull())
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 _count_if(_is_violation()).alias("violations")))


def redelivered_payloads(records: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, with copies and arrival spread."""
    return (records.groupBy(F.sha2("payload", 256).alias("payload_sha256"))
           .agg(F.count(F.lit(1)).alias("copies"),
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
                F.min("arrival_time").alias("first_arrival"),
                F.max("arrival_time").alias("last_arrival"))
           .where(F.col("copies") >= 2))


def arrival_batches(arrival: Column, seconds: int = 5) -> Column:
    """Start of the epoch-aligned arrival batch holding the instant."""
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(arrival) / F.lit(size)).cast("long") * F.lit(size))


def micro_batch_counts(classified: DataFrame, drivers: DataFrame, seconds: int = 5) -> DataFrame:
    """Per arrival batch: records, rejects, violations and alerts.

    Records are first counted per batch and speeding plate, so the join to the
    owner counts sees one row for each of these, however often a plate was seen.
    """
    viol = _is_violation()
    per_plate = (classified
                 .groupBy(arrival_batches(F.col("arrival_time"), seconds).alias("batch_start"),
                          F.when(viol, F.col("licensePlate")).alias("licensePlate"))
                 .agg(F.count(F.lit(1)).alias("records"),
                      _count_if(F.col("reason").isNotNull()).alias("rejects"),
                      _count_if(viol).alias("violations")))
    return (per_plate.join(owner_counts(drivers), "licensePlate", "left").groupBy("batch_start")
            .agg(*(F.sum(c).alias(c) for c in ("records", "rejects", "violations")),
                 F.coalesce(F.sum(F.col("violations") * F.col("owners")), F.lit(0)).alias("alerts")))


def unregistered_daily_report(violations: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per UTC day: unregistered violations, distinct such plates, NULL plates."""
    unreg = (unregistered_violations(violations, drivers)
             .withColumn("day", event_day(F.col("iottimestamp")))
             .where(F.col("day").isNotNull()))
    return (unreg.groupBy("day")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.countDistinct("licensePlate").alias("plates"),
                 _count_if(F.col("licensePlate").isNull()).alias("null_plates")))


def window_violation_counts(violations: DataFrame, size: str = "1 hour",
                            slide: str | None = None, by: list[str] | None = None,
                            with_plates: bool = False) -> DataFrame:
    """Violations per event-time window (tumbling, or sliding with ``slide``)."""
    timed = (violations.withColumn("event_time", event_time(F.col("iottimestamp")))
             .where(F.col("event_time").isNotNull()))
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    aggs = [F.count(F.lit(1)).alias("violations")]
    if with_plates:
        aggs.append(F.countDistinct("licensePlate").alias("plates"))
    grouped = timed.groupBy(win.alias("w"), *(by or [])).agg(*aggs)
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *(by or []), *[a for a in ["violations", "plates"] if a in grouped.columns])


def drive_sessions(readings: DataFrame, gap_minutes: int = 30, chunk_seconds: int = 300) -> DataFrame:
    """Split each plate's readings into sessions separated by a gap.

    A reading opens a session when its plate has no reading in the
    ``gap_minutes`` before it.  A chunk of time no longer than the gap cannot hold
    one, so readings are summed up per plate and chunk first, and sessions follow
    from these summaries: a plate with a third of all readings stays small.
    """
    if chunk_seconds > gap_minutes * 60:
        raise ValueError("a chunk must not be longer than the gap between sessions")
    gap = F.lit(gap_minutes * 60 * 1_000_000)
    t = F.unix_micros("event_time")
    chunks = (readings.withColumn("event_time", event_time(F.col("iottimestamp")))
              .where(F.col("licensePlate").isNotNull() & F.col("event_time").isNotNull())
              .groupBy("licensePlate", F.floor(t / F.lit(chunk_seconds * 1_000_000)).alias("_chunk"))
              .agg(F.min(t).alias("_first"), F.max(t).alias("_last"),
                   F.count(F.lit(1)).alias("readings"),
                   _count_if(_is_violation()).alias("violations"),
                   F.max("speed").alias("max_speed")))
    in_order = Window.partitionBy("licensePlate").orderBy("_chunk")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(in_order) >= gap, F.lit(True))
    sessions = (chunks.withColumn("_opens", opens.cast("int"))
                .withColumn("_session", F.sum("_opens").over(in_order))
                .groupBy("licensePlate", "_session")
                .agg(F.timestamp_micros(F.min("_first")).alias("session_start"),
                     F.timestamp_micros(F.max("_last") + gap).alias("session_end"),
                     F.sum("readings").alias("readings"), F.sum("violations").alias("violations"),
                     F.max("max_speed").alias("max_speed")))
    return sessions.drop("_session")


def approx_distinct_plates(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct plates per UTC day (HyperLogLog++, ``rsd`` error)."""
    usable = (readings.withColumn("day", event_day(F.col("iottimestamp")))
              .where(F.col("licensePlate").isNotNull() & F.col("day").isNotNull()))
    return (usable.groupBy("day")
            .agg(F.approx_count_distinct("licensePlate", rsd).cast("double").alias("plates_estimate")))


def approx_speed_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile speed per state, rank error 1/accuracy."""
    pct = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    agg = (readings.where(F.col("speed").isNotNull() & F.col("state").isNotNull())
           .groupBy("state").agg(pct.alias("_p"), F.count(F.lit(1)).alias("readings")))
    return agg.select("state", *[F.col("_p")[i].cast("int").alias(n)
                                 for i, n in enumerate(["p50", "p90", "p99"])], "readings")


def arrival_lag_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile arrival lag in seconds per shard."""
    lagged = (readings.withColumn("event_time", event_time(F.col("iottimestamp")))
              .where(F.col("event_time").isNotNull())
              .withColumn("lag", lag_seconds(F.col("arrival_time"), F.col("event_time"))))
    pct = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    agg = lagged.groupBy("shard_id").agg(pct.alias("_p"), F.count(F.lit(1)).alias("records"))
    return agg.select("shard_id", *[F.col("_p")[i].alias(n)
                                    for i, n in enumerate(["p50", "p95", "p99"])], "records")


def heavy_hitter_plates(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Plates carrying at least ``share`` of all plate-bearing records.

    Counts are exact.  They are checkpointed, and the total is their sum, so the
    readings are parsed once.
    """
    ensure_checkpoint_dir(readings.sparkSession)
    counts = (readings.where(F.col("licensePlate").isNotNull())
              .groupBy("licensePlate").agg(F.count(F.lit(1)).alias("count_estimate"))).checkpoint()
    total = counts.agg(F.sum("count_estimate")).scalar()
    return counts.where(F.col("count_estimate") >= total * F.lit(share))


def violations_by_hour_of_day(readings: DataFrame) -> DataFrame:
    """Per UTC hour of day (0 to 23): readings with a speed, violations, share."""
    timed = (readings.withColumn("event_time", event_time(F.col("iottimestamp")))
             .where(F.col("event_time").isNotNull() & F.col("speed").isNotNull())
             .withColumn("hour", F.substring("iottimestamp", 12, 2).cast("int")))
    agg = timed.groupBy("hour").agg(F.count(F.lit(1)).alias("readings"),
                                    _count_if(_is_violation()).alias("violations"))
    return agg.withColumn("share", F.col("violations").cast("double") / F.col("readings"))


def camera_daily_volume(classified: DataFrame) -> DataFrame:
    """Per camera and UTC arrival day: records, rejects and violations.

    A camera whose records fall away or whose rejects jump stands out here.
    """
    day = F.to_date(F.date_format(F.to_utc_timestamp("arrival_time", F.current_timezone()),
                                  "yyyy-MM-dd"))
    return (classified.groupBy("partition_key", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 _count_if(F.col("reason").isNotNull()).alias("rejects"),
                 _count_if(_is_violation()).alias("violations")))


# Bands of speed above the limit, as (label, lowest excess, highest excess).
EXCESS_BANDS = [("1-5", 1, 5), ("6-10", 6, 10), ("11-20", 11, 20), ("21-30", 21, 30),
                ("31+", 31, None)]


def speed_excess_bands(violations: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Violations by how far they exceed the limit, with distinct plates."""
    excess = F.col("speed") - F.lit(limit)
    band = None
    for label, lo, hi in EXCESS_BANDS:
        cond = excess >= lo if hi is None else excess.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (violations.withColumn("band", band)
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.countDistinct("licensePlate").alias("plates"),
                 F.max("speed").alias("max_speed")))


# Plate layouts issued on the road, as (name, pattern): three letters, a space
# and four digits; digit, three letters, three digits; three letters, a hyphen
# and four digits.
PLATE_FORMATS = [("ABC 1234", r"^[A-Z]{3} [0-9]{4}$"),
                 ("1ABC234", r"^[0-9][A-Z]{3}[0-9]{3}$"),
                 ("ABC-1234", r"^[A-Z]{3}-[0-9]{4}$")]


def plate_format(plate: Column) -> Column:
    """The layout a plate text follows exactly, 'other' for anything else,
    NULL for a NULL plate.  Lower case or padding makes a plate 'other',
    which is how misreads show up."""
    out = None
    for name, pattern in PLATE_FORMATS:
        out = F.when(plate.rlike(pattern), F.lit(name)) if out is None else out.when(
            plate.rlike(pattern), F.lit(name))
    return F.when(plate.isNotNull(), out.otherwise(F.lit("other")))


def plate_format_mix(violations: DataFrame) -> DataFrame:
    """Violations and distinct plates per plate layout."""
    return (violations.withColumn("plate_format", plate_format(F.col("licensePlate")))
            .groupBy("plate_format")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.countDistinct("licensePlate").alias("plates")))


def camera_p85_speeds(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per camera: readings with a speed, the 85th percentile speed (rank
    error 1/accuracy) and the share above the limit."""
    agg = (readings.where(F.col("speed").isNotNull()).groupBy("partition_key")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.percentile_approx("speed", 0.85, accuracy).cast("int").alias("p85_speed"),
                _count_if(_is_violation()).alias("violations")))
    return agg.select("partition_key", "readings", "p85_speed",
                      (F.col("violations").cast("double") / F.col("readings")).alias("speeding_share"))


def coordinate_cell(text: Column, per_degree: int = 100) -> Column:
    """Lower edge of the grid cell holding a coordinate given as text.

    The text is read as an exact decimal and floored to 1/per_degree of a
    degree (0.01 degrees, about 1 km, by default); unreadable text is NULL.
    """
    value = text.try_cast("decimal(12,6)")
    return (F.floor(value * F.lit(per_degree)) / F.lit(per_degree)).cast("double")


def speeding_hotspots(violations: DataFrame, per_degree: int = 100) -> DataFrame:
    """Violations, distinct plates and top speed per state and map cell."""
    cells = (violations.withColumn("lat_cell", coordinate_cell(F.col("latitude"), per_degree))
             .withColumn("lon_cell", coordinate_cell(F.col("longitude"), per_degree))
             .where(F.col("lat_cell").isNotNull() & F.col("lon_cell").isNotNull()))
    return (cells.groupBy("state", "lat_cell", "lon_cell")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.countDistinct("licensePlate").alias("plates"),
                 F.max("speed").alias("max_speed")))


def shard_redelivery_rate(records: DataFrame) -> DataFrame:
    """Per shard: records, redelivered records and their share.

    A record is a redelivery when a record with the same payload bytes and a
    smaller record_id exists anywhere in the stream.  First deliveries are
    found by a partially aggregated ``min`` per payload hash, then removed with an
    anti join on the unique record_id.
    """
    firsts = records.groupBy(F.sha2("payload", 256)).agg(F.min("record_id").alias("record_id"))
    repeats = records.select("record_id", "shard_id").join(firsts, "record_id", "left_anti")
    per_shard = records.groupBy("shard_id").agg(F.count(F.lit(1)).alias("records"))
    again = repeats.groupBy("shard_id").agg(F.count(F.lit(1)).alias("redelivered"))
    out = per_shard.join(again, "shard_id", "left").select(
        "shard_id", "records", F.coalesce(F.col("redelivered"), F.lit(0)).cast("long").alias("redelivered"))
    return out.withColumn("share", F.col("redelivered").cast("double") / F.col("records"))


def violation_streaks(violations: DataFrame) -> DataFrame:
    """Per plate: days with a violation and the longest run of consecutive
    such UTC days (the earliest when runs tie).

    Violations are reduced to one row per (plate, day) before any window, so
    the per-plate window holds at most one row per day.
    """
    days = (violations.withColumn("day", event_day(F.col("iottimestamp")))
            .where(F.col("licensePlate").isNotNull() & F.col("day").isNotNull())
            .select("licensePlate", "day").distinct())
    ordered = Window.partitionBy("licensePlate").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(ordered)))
    runs = (islands.groupBy("licensePlate", "_island")
            .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                 F.count(F.lit(1)).alias("length")))
    best = runs.groupBy("licensePlate").agg(
        F.max(F.struct("length", F.date_diff(F.lit("9999-12-31").cast("date"), F.col("streak_start"))
                       .alias("_earlier"), "streak_start", "streak_end")).alias("_b"),
        F.sum("length").alias("violation_days"))
    return best.select("licensePlate", F.col("violation_days").cast("long").alias("violation_days"),
                       F.col("_b.length").alias("longest_streak"),
                       F.col("_b.streak_start").alias("streak_start"),
                       F.col("_b.streak_end").alias("streak_end"))

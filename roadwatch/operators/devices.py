"""Camera CSV files: lines to readings, payloads and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.csvline import (
    DEVICE_FIELDS, csv_field_count, csv_fields, drop_trailing_cr)
from roadwatch.functions.readings import SPEED_PATTERN, speed_value
from roadwatch.functions.text import blank_to_null

READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line 0 of every file dropped) with their six CSV fields.

    Adds ``blank`` (empty once one trailing CR is removed) and ``n_fields``.
    """
    clean = drop_trailing_cr(F.col("line"))
    parsed = (lines.where(F.col("line_no") >= 1)
              .select("file_name", "line_no", "line", clean.alias("_clean")))
    parsed = parsed.select("file_name", "line_no", "line",
                           (F.col("_clean") == "").alias("blank"),
                           csv_field_count(F.col("_clean")).alias("n_fields"),
                           csv_fields(F.col("_clean")).alias("_f"))
    return parsed.select("file_name", "line_no", "line", "blank", "n_fields",
                         *[blank_to_null(F.col(f"_f.{n}")).alias(n) for n in DEVICE_FIELDS])


def device_readings(lines: DataFrame) -> DataFrame:
    """Non-blank data lines as readings with an integer speed."""
    rows = split_lines(lines).where(~F.col("blank"))
    return rows.select("file_name", "line_no", *[n for n in DEVICE_FIELDS if n != "speed"],
                       speed_value(F.col("speed")).alias("speed"), F.col("speed").alias("speed_text"),
                       "n_fields")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines that cannot form a reading, with the first reason that applies."""
    rows = split_lines(lines)
    reason = (F.when(F.col("blank"), F.lit("blank"))
              .when(F.col("n_fields") < 6, F.lit("short_line"))
              .when(F.coalesce(~F.col("speed").rlike(SPEED_PATTERN), F.lit(True)), F.lit("bad_speed")))
    return (rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def reading_time_text(stamp: Column) -> Column:
    """Reading time text of an instant, in UTC."""
    return F.date_format(F.to_utc_timestamp(stamp, F.current_timezone()), READING_TIME_FORMAT)


def payloads(lines: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Reading JSON for every non-blank data line; NULL fields are omitted."""
    ts = stamp if stamp is not None else F.current_timestamp()
    rows = split_lines(lines).where(~F.col("blank"))
    body = F.to_json(F.struct(reading_time_text(ts).alias("iottimestamp"),
                              *[F.col(n) for n in DEVICE_FIELDS]))
    return rows.select("file_name", "line_no", body.alias("payload"))


def first_lines_per_file(rows: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each file by line_no; 0 keeps all.

    A ``row_number() <= count`` filter is planned with a map-side group
    limit, so a very large file sends at most ``count`` rows per task to the
    shuffle.
    """
    if count <= 0:
        return rows
    w = Window.partitionBy("file_name").orderBy("line_no")
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= count).drop("_n")

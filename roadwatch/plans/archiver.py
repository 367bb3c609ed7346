"""Archiver jobs over the violation store's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import changes as C
from roadwatch.session import workspace
from roadwatch.sinks.files import read_parquet, write_parquet, write_text_lines
from roadwatch.sources import tables


def _envelopes(spark, folder):
    return tables.change_envelopes(spark, folder)


def _entries(spark, folder):
    return C.change_entries(_envelopes(spark, folder))


def flatten_changes(spark: SparkSession, folder: str) -> DataFrame:
    """After-images of the change feed as flat violation rows."""
    return C.flatten_changes(_entries(spark, folder))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete after-image as one archive JSON line, written as text."""
    lines = C.archive_records(_entries(spark, folder))
    root = workspace(spark, "archive-records")
    write_text_lines(lines, "line", f"{root}/lines")
    out = write_parquet(lines.select("envelope_id", "position", "line"), f"{root}/index")
    return read_parquet(spark, out)


def change_envelope_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per archiver invocation: entries, skipped, incomplete and archived."""
    return C.envelope_counts(_envelopes(spark, folder))


def change_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Change-feed entries per change type."""
    return C.change_type_counts(_entries(spark, folder))


def incomplete_changes(spark: SparkSession, folder: str) -> DataFrame:
    """After-images lacking required attributes, written to their own table."""
    out = write_parquet(C.incomplete_changes(_entries(spark, folder)),
                        workspace(spark, "incomplete-changes"))
    return read_parquet(spark, out)


def violation_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed merged into the current violation table."""
    out = write_parquet(C.current_state(_entries(spark, folder)),
                        workspace(spark, "violation-current-state"))
    return read_parquet(spark, out)


def violation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each stored violation with its time of validity, written as a table."""
    out = write_parquet(C.violation_versions(_envelopes(spark, folder)), workspace(spark, "violation-history"))
    return read_parquet(spark, out)


def violation_modifications(spark: SparkSession, folder: str) -> DataFrame:
    """Speed and city before and after every MODIFY change."""
    return C.violation_modifications(_entries(spark, folder))


def change_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Change-feed entries delivered more than once."""
    return C.change_redeliveries(_envelopes(spark, folder))


def change_archiver(spark: SparkSession, folder: str) -> DataFrame:
    """The whole archiver: quarantine, per-envelope counts and JSON Lines.

    Each output replaces its folder and the archive holds one line per
    distinct eventID, so a rerun adds no lines.
    """
    envelopes = _envelopes(spark, folder)
    entries = C.change_entries(envelopes)
    root = workspace(spark, "change-archiver")
    write_parquet(C.incomplete_changes(entries), f"{root}/incomplete")
    write_parquet(C.envelope_counts(envelopes), f"{root}/envelope_counts")
    archived = write_parquet(C.distinct_archive_lines(C.archive_records(entries)), f"{root}/index")
    write_text_lines(read_parquet(spark, archived), "line", f"{root}/archive")
    return read_parquet(spark, archived).select("eventID", F.col("line"))

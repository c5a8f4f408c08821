"""Batch jobs over the landed signal lines (table ``signal_lines``).

Every job parses only the signal fields it reads and lets Catalyst prune the
Parquet scan to the columns it needs.  Every line counts: repeated lines,
odd statuses and unparseable lines (which parse to NULL fields).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigtally.functions.status import classify_status as status_of
from sigtally.functions.times import wall_clock
from sigtally.functions.urls import build_update_url as update_url
from sigtally.operators import counts, files, ingest, parse, sketches
from sigtally.operators.archive import archive_lines
from sigtally.operators.landing import write_quarantine, write_text_report
from sigtally.operators.service import LISTING_LINE
from sigtally.operators.tables import commit_version, read_version
from sigtally.session import work_dir
from sigtally.sources.tables import signal_lines

STATUS_SCHEMA = "id_location STRING, functional BIGINT, failed BIGINT"
MERGED_FILES_SCHEMA = "file_path STRING, file_modified TIMESTAMP_NTZ"
# How much older than the newest merged file a file may be when it appears.
LATE_DAYS = 7


def _signals(spark: SparkSession, tables_dir: str, fields, keep=()) -> DataFrame:
    return parse.parse_lines(signal_lines(spark, tables_dir), fields=fields, keep=keep)


def parse_signal_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line parsed into the six signal fields."""
    return _signals(spark, tables_dir, parse.SIGNAL_FIELDS, keep=("file_path", "line_no"))


def flatten_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six signal fields of every landed line, nothing else."""
    lines = signal_lines(spark, tables_dir)
    parsed = lines.select(parse.parse_signal_json("value").alias("signal"))
    return parse.flatten_signal(parsed, "signal")


def encode_signal_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line re-encoded as a compact, canonical JSON signal."""
    signals = parse_signal_json(spark, tables_dir)
    return parse.encode_signals(signals, keep=("file_path", "line_no"))


def classify_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's status: functional, failed or NULL for anything else."""
    signals = _signals(spark, tables_dir, ("id_detected",), keep=("file_path", "line_no"))
    return signals.select("file_path", "line_no", status_of().alias("status"))


def count_by_location_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (location, raw status)."""
    return counts.count_by_location_status(_signals(spark, tables_dir, ("id_location", "id_detected")))


def location_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functional and failed signals per location: the service's core answer."""
    return counts.location_status(_signals(spark, tables_dir, ("id_location", "id_detected")))


def total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functional plus failed signals over all locations."""
    return counts.total_events(_signals(spark, tables_dir, ("id_detected",)))


def status_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: functional, failed, ignored-status and all lines."""
    return counts.status_coverage(_signals(spark, tables_dir, ("id_location", "id_detected")))


def unrecognised_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statuses the count ignores, with how often and how widely they occur."""
    return counts.unrecognised_statuses(_signals(spark, tables_dir, ("id_location", "id_detected")))


def failures_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed signals per location and failure type."""
    return counts.failures_by_class(_signals(spark, tables_dir, ("id_location", "id_detected", "id_class_det")))


def signals_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functional and failed signals per sensor, with its location count."""
    return counts.signals_by_sensor(_signals(spark, tables_dir, ("id_location", "id_signal_par", "id_detected")))


def top_failing_locations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` locations with the most failed signals, ranked."""
    return counts.top_failing_locations(location_status(spark, tables_dir), k)


def daily_location_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functional and failed per location and landing day (from file names)."""
    return files.daily_location_status(_signals(spark, tables_dir, ("id_location", "id_detected"), keep=("file_path",)))


def location_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: first and last flush time, files and lines."""
    return files.location_first_last_seen(_signals(spark, tables_dir, ("id_location",), keep=("file_path",)))


def silent_locations(spark: SparkSession, tables_dir: str, quiet_hours: int = 24) -> DataFrame:
    """Locations that stopped reporting at least ``quiet_hours`` before the
    newest landed file."""
    return files.silent_locations(_signals(spark, tables_dir, ("id_location",), keep=("file_path",)), quiet_hours)


def file_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, unreadable lines, functional and failed."""
    signals = parse.parse_lines(
        signal_lines(spark, tables_dir),
        fields=("id_detected",),
        keep=("file_path", "file_modified"),
        with_validity=True,
    )
    return files.file_batch_summary(signals)


def late_file_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Files that became visible long after the flush time in their name."""
    return files.late_file_report(signal_lines(spark, tables_dir), threshold_seconds)


def repeated_signal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts landed more than once (client retries), with copies and files."""
    return files.repeated_signal_lines(signal_lines(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct reporting locations."""
    return sketches.approx_distinct_locations(_signals(spark, tables_dir, ("id_location",)))


def approx_location_heavy_hitters(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Locations carrying at least ``min_share`` of all lines."""
    total = signal_lines(spark, tables_dir).select(F.count(F.lit(1))).scalar()
    return sketches.location_heavy_hitters(_signals(spark, tables_dir, ("id_location",)), total, min_share)


def validate_signal_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """A verdict per line; lines that are not ``ok`` go to a quarantine table.

    The quarantine is written under the session's checkpoint folder unless a
    folder is given."""
    verdicts = ingest.validate_signal_lines(signal_lines(spark, tables_dir))
    out = quarantine_dir or work_dir(spark, "line-quarantine")
    write_quarantine(verdicts.where(F.col("verdict") != F.lit("ok")), out)
    return verdicts


def format_status_line(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """The listing report: ``<location>. Functional: F, failed: N`` per
    location, also exported as a text report."""
    status = location_status(spark, tables_dir)
    lines = status.select(
        "id_location",
        F.format_string(LISTING_LINE, "id_location", "functional", "failed").alias("line"),
    )
    write_text_report(lines, "line", report_dir or work_dir(spark, "status-report"))
    return lines


def build_update_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update request sent to the service for each (location, status) count."""
    c = count_by_location_status(spark, tables_dir)
    return c.select("id_location", "id_detected", "count", update_url().alias("url"))


def backfill_status_table(lines: DataFrame, table_dir: str) -> DataFrame:
    """Recount all ``lines`` into a new committed version of the status
    table, replacing the previous one atomically, and return it."""
    status = counts.location_status(parse.parse_lines(lines, fields=("id_location", "id_detected")))
    spark = lines.sparkSession
    version = commit_version(status, table_dir, note="backfill")
    return read_version(spark, table_dir, STATUS_SCHEMA, version)


def backfill_location_status(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Batch recount of every landed line into a fresh status table."""
    return backfill_status_table(signal_lines(spark, tables_dir), table_dir or work_dir(spark, "status"))


def archive_landed_files(spark: SparkSession, tables_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Every landed line in a typed archive by day, to which later runs add only new files."""
    return archive_lines(signal_lines(spark, tables_dir), archive_dir or work_dir(spark, "archive"))


def unmerged_lines(lines: DataFrame, merged: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """The lines of files that are not in ``merged``, the files merged lately.

    A file may become visible with an older time than files merged before it, for
    instance when it is renamed into place.  So files up to ``late_days`` older than
    the newest merged one are compared by path; the scan skips those before."""
    moment = _late_limit(merged, late_days)
    if moment is None:
        return lines
    recent = lines.where(F.col("file_modified") >= wall_clock(moment))
    return recent.join(merged.select("file_path"), on="file_path", how="left_anti")


def _late_limit(files: DataFrame, late_days: int) -> str | None:
    """The time ``late_days`` before the newest of ``files``."""
    return files.agg((F.max("file_modified") - F.expr(f"INTERVAL {int(late_days)} DAYS")).cast("string")).first()[0]


def merge_new_files(lines: DataFrame, table_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Add the counts of files not merged before to the status table.

    Each committed version of the table holds two parts: ``status`` and
    ``recent_files`` (the merged files of the last ``late_days`` days).  A file that
    appears with an older time than that is not merged; a backfill counts it.
    The per-location counts of new files
    are added to the previous status with a union and a sum keyed by location.
    Both parts are committed together, so a crash never leaves counted files
    unrecorded, and a rerun with no new files changes nothing."""
    spark = lines.sparkSession
    merged = read_version(spark, table_dir, MERGED_FILES_SCHEMA, part="recent_files")
    new_lines = unmerged_lines(lines, merged, late_days)
    seen = merged.unionByName(new_lines.select("file_path", "file_modified").distinct())
    if new_lines.isEmpty():
        return read_version(spark, table_dir, STATUS_SCHEMA, part="status")
    delta = counts.location_status(parse.parse_lines(new_lines, fields=("id_location", "id_detected")))
    old = read_version(spark, table_dir, STATUS_SCHEMA, part="status")
    updated = old.unionByName(delta).groupBy("id_location").agg(
        F.sum("functional").cast("bigint").alias("functional"),
        F.sum("failed").cast("bigint").alias("failed"),
    )
    recent = seen.where(F.col("file_modified") >= wall_clock(_late_limit(seen, late_days)))
    version = commit_version({"status": updated, "recent_files": recent}, table_dir, note="merge")
    return read_version(spark, table_dir, STATUS_SCHEMA, version, part="status")


def merge_new_files_into_status(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = datetime(2026, 3, 15),
    table_dir: str | None = None,
) -> DataFrame:
    """Incremental run: a status table holding the files modified up to
    ``cutoff`` gets the files modified after it merged in."""
    table_dir = table_dir or work_dir(spark, "merged-status")
    lines = signal_lines(spark, tables_dir)
    merge_new_files(lines.where(F.col("file_modified") <= wall_clock(cutoff)), table_dir)
    return merge_new_files(lines, table_dir)

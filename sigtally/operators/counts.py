"""Counting signals per location and status.

All counts are single hash aggregations: Spark adds a partial (map-side)
aggregate before the shuffle, so a location that carries a large share of all
signals is reduced to one row per task before it is exchanged and never
becomes one oversized group.  NULL keys are groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sigtally.functions.status import (
    FAILED,
    FUNCTIONAL,
    failed_count,
    functional_count,
    is_failed,
    is_functional,
    is_recognised,
)


def count_by_location_status(signals: DataFrame) -> DataFrame:
    """``(id_location, id_detected, count)``: rows per location and raw status."""
    return signals.groupBy("id_location", "id_detected").agg(F.count(F.lit(1)).alias("count"))


def location_status(signals: DataFrame) -> DataFrame:
    """``(id_location, functional, failed)``: one row per location.

    A location seen only with other statuses still gets a row with 0 and 0.
    """
    return signals.groupBy("id_location").agg(
        functional_count().alias("functional"), failed_count().alias("failed")
    )


def status_from_counts(counts: DataFrame, count_col: str = "count") -> DataFrame:
    """Pivot per-(location, status) counts into one row per location."""
    c = F.col(count_col)
    return counts.groupBy("id_location").agg(
        F.coalesce(F.sum(F.when(is_functional(), c)), F.lit(0)).cast("bigint").alias("functional"),
        F.coalesce(F.sum(F.when(is_failed(), c)), F.lit(0)).cast("bigint").alias("failed"),
    )


def total_events(signals: DataFrame) -> DataFrame:
    """One row: signals whose status is exactly ``None`` or ``Nan`` (0 if none)."""
    return signals.agg(F.count_if(is_recognised()).alias("total_events"))


def total_from_status(status: DataFrame) -> DataFrame:
    """One row: functional plus failed over a status table, 0 when empty."""
    return status.agg(
        F.coalesce(F.sum(F.col("functional") + F.col("failed")), F.lit(0))
        .cast("bigint")
        .alias("total_events")
    )


def status_coverage(signals: DataFrame) -> DataFrame:
    """Per location: functional, failed, other (any other status) and lines."""
    return (
        signals.groupBy("id_location")
        .agg(
            functional_count().alias("functional"),
            failed_count().alias("failed"),
            F.count(F.lit(1)).alias("lines"),
        )
        .select(
            "id_location",
            "functional",
            "failed",
            (F.col("lines") - F.col("functional") - F.col("failed")).alias("other"),
            "lines",
        )
    )


def unrecognised_statuses(signals: DataFrame) -> DataFrame:
    """Raw statuses other than ``None``/``Nan`` with their line count and the
    number of distinct non-NULL locations reporting them."""
    return (
        signals.where(~is_recognised())
        .groupBy("id_detected")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("id_location").alias("locations"),
        )
    )


def failures_by_class(signals: DataFrame) -> DataFrame:
    """Failed signals per location and failure type."""
    return (
        signals.where(is_failed())
        .groupBy("id_location", "id_class_det")
        .agg(F.count(F.lit(1)).alias("failed"))
    )


def signals_by_sensor(signals: DataFrame) -> DataFrame:
    """Per emitting sensor: functional, failed and distinct non-NULL locations."""
    return signals.groupBy("id_signal_par").agg(
        functional_count().alias("functional"),
        failed_count().alias("failed"),
        F.count_distinct("id_location").alias("locations"),
    )


def top_failing_locations(status: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` non-NULL locations with most failed signals.

    Ties go to the smaller location text (code-point order, which is Spark's
    UTF-8 byte order).  ``orderBy + limit`` plans a per-task top-k followed by
    a merge of ``k`` rows per task, so nothing large is sorted globally."""
    top = (
        status.where(F.col("id_location").isNotNull())
        .orderBy(F.col("failed").desc(), F.col("id_location").asc())
        .limit(k)
    )
    # Only k rows reach this window, so one partition is fine.
    order = Window.orderBy(F.col("failed").desc(), F.col("id_location").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "id_location", "failed", "functional"
    )


__all__ = [
    "FUNCTIONAL",
    "FAILED",
    "count_by_location_status",
    "location_status",
    "status_from_counts",
    "total_events",
    "total_from_status",
    "status_coverage",
    "unrecognised_statuses",
    "failures_by_class",
    "signals_by_sensor",
    "top_failing_locations",
]

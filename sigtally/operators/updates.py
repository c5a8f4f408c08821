"""Count updates: decoding update requests and folding them into a status.

An update carries the absolute all-time count of one (location, status) pair
as of a micro-batch of the counting stream.  Updates are never added up: per
pair the newest one wins, ordered by ``batch_id``, then by arrival time, then
by count.  That order makes the fold a ``max`` over a struct, which is
commutative, idempotent and partially aggregated before the shuffle, so
duplicates, re-sends, replays and late arrivals cannot roll a counter back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigtally.functions.status import is_failed, is_functional
from sigtally.functions.urls import (
    UPDATE_PATH,
    first_param,
    query_pairs,
    url_decode,
    url_path,
    url_query,
)

# Optional sign and ASCII digits: the only accepted spelling of a count.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"
# A percent sign without two hexadecimal digits after it.
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def parse_update_request(updates: DataFrame, keep: Sequence[str] = ("received_at", "batch_id")) -> DataFrame:
    """Decode each logged update request.

    ``valid`` is true for a POST to the update path whose query has no
    malformed escape, an ``id_location`` and an ``id_detected`` (empty text
    counts) and a ``count`` that is a signed integer within BIGINT range.
    Valid rows carry the decoded values; invalid rows NULL in all three.

    The query is split into pairs once, in a projection of its own, and the
    three values are read from that array: higher-order array functions are
    not shared between expressions, so splitting per value would repeat the
    work three times."""
    target = F.col("target")
    passthrough = [*keep, "target", "method", "sender"]
    split = updates.select(
        *passthrough, url_query(target).alias("__q"), query_pairs(url_query(target)).alias("__pairs")
    )
    pairs = F.col("__pairs")
    raw = split.select(
        *passthrough,
        F.col("__q"),
        first_param(pairs, "id_location").alias("__loc"),
        first_param(pairs, "id_detected").alias("__det"),
        first_param(pairs, "count").alias("__count"),
    )
    loc = url_decode("__loc")
    det = url_decode("__det")
    count_text = url_decode("__count")
    count = F.when(count_text.rlike(COUNT_PATTERN), count_text.try_cast("bigint"))
    decoded = raw.select(
        *passthrough,
        F.col("__q"),
        loc.alias("_loc"),
        det.alias("_det"),
        count.alias("_count"),
    )
    valid = (
        F.coalesce(F.col("method") == F.lit("POST"), F.lit(False))
        & F.coalesce(url_path(target) == F.lit(UPDATE_PATH), F.lit(False))
        & url_decode("__q").isNotNull()
        & ~F.col("__q").rlike(BAD_ESCAPE)
        & F.col("_loc").isNotNull()
        & F.col("_det").isNotNull()
        & F.col("_count").isNotNull()
    )
    staged = decoded.select(*passthrough, "_loc", "_det", "_count", valid.alias("valid"))
    v = F.col("valid")
    return staged.select(
        *keep,
        "valid",
        F.when(v, F.col("_loc")).alias("id_location"),
        F.when(v, F.col("_det")).alias("id_detected"),
        F.when(v, F.col("_count")).alias("count"),
        "method",
        "target",
        "sender",
    )


def update_order(*cols: str) -> Column:
    """Ordering struct of an update: larger is newer."""
    return F.struct(*[F.col(c) for c in cols])


def latest_counts(valid_updates: DataFrame, order: Sequence[str] = ("batch_id", "received_at", "count")) -> DataFrame:
    """``(id_location, id_detected, count, batch_id)``: the newest update of
    each pair."""
    winner = F.max(update_order(*order)).alias("w")
    return valid_updates.groupBy("id_location", "id_detected").agg(winner).select(
        "id_location", "id_detected", F.col("w.count").alias("count"), F.col("w.batch_id").alias("batch_id")
    )


def newest_updates(valid_updates: DataFrame) -> DataFrame:
    """The newest update of each (location, status), with its order; folding
    its own output with more updates gives the newest of them all."""
    return valid_updates.groupBy("id_location", "id_detected").agg(
        F.max(update_order("batch_id", "received_at", "count")).alias("w")
    ).select("id_location", "id_detected", "w.*")


def status_from_updates(
    valid_updates: DataFrame, order: Sequence[str] = ("batch_id", "received_at", "count")
) -> DataFrame:
    """Published status: per location the winning ``None`` count as
    functional and the winning ``Nan`` count as failed, 0 when a status never
    arrived.  A location that only received other statuses still has a row.

    One aggregation keyed by location: the per-status winners are ``max``
    aggregates of the ordering struct, filtered to that status, so the pair
    fold and the pivot share one shuffle."""
    o = update_order(*order)
    return valid_updates.groupBy("id_location").agg(
        F.max(F.when(is_functional(), o)).alias("f"),
        F.max(F.when(is_failed(), o)).alias("x"),
    ).select(
        "id_location",
        F.coalesce(F.col("f.count"), F.lit(0)).cast("bigint").alias("functional"),
        F.coalesce(F.col("x.count"), F.lit(0)).cast("bigint").alias("failed"),
    )


def reset_status(changelog: DataFrame, after_batch: int | Column) -> DataFrame:
    """Status after a reset that followed batch ``after_batch``: only later
    changelog rows count, each with its all-time count."""
    after = after_batch if isinstance(after_batch, Column) else F.lit(after_batch)
    return status_from_updates(changelog.where(F.col("batch_id") > after), order=("batch_id", "count"))


def compact_changelog(changelog: DataFrame, upto_batch: int | Column) -> DataFrame:
    """Fold the changelog rows at or below ``upto_batch`` into one row per
    pair (its latest batch and count); later rows are kept unchanged.

    Readers that take the newest row per pair answer the same before and
    after, and so do resets whose cut-off is at least ``upto_batch``."""
    upto = upto_batch if isinstance(upto_batch, Column) else F.lit(upto_batch)
    old = changelog.where(F.col("batch_id") <= upto)
    folded = (
        old.groupBy("id_location", "id_detected")
        .agg(F.max(F.struct("batch_id", "count")).alias("w"))
        .select(F.col("w.batch_id").alias("batch_id"), "id_location", "id_detected", F.col("w.count").alias("count"))
    )
    newer = changelog.where(F.col("batch_id") > upto).select("batch_id", "id_location", "id_detected", "count")
    return folded.unionByName(newer)

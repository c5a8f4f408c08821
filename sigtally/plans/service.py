"""Jobs over the service's logs: received count updates (``count_updates``)
and user calls (``api_calls``).

The published status is what the service answers from: per location, the
newest absolute count of status ``None`` (functional) and ``Nan`` (failed).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigtally.functions.times import wall_clock
from sigtally.operators import counts, service, updates
from sigtally.operators.landing import write_quarantine
from sigtally.operators.suggest import suggest_locations as suggest
from sigtally.operators.tables import commit_version, read_version
from sigtally.plans.lines import location_status as counted_status
from sigtally.session import work_dir
from sigtally.sources.tables import api_calls, count_updates
from sigtally.streaming.push import send_all

WINNERS_SCHEMA = "id_location STRING, id_detected STRING, batch_id BIGINT, received_at TIMESTAMP_NTZ, count BIGINT"


def parsed_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged update request, decoded and marked valid or not."""
    return updates.parse_update_request(count_updates(spark, tables_dir))


def valid_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The update requests the service accepts, decoded."""
    return parsed_update_log(spark, tables_dir).where(F.col("valid"))


def parse_update_request(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every logged update decoded; invalid requests are quarantined."""
    parsed = parsed_update_log(spark, tables_dir)
    write_quarantine(parsed.where(~F.col("valid")), quarantine_dir or work_dir(spark, "update-quarantine"))
    return parsed.select("received_at", "batch_id", "valid", "id_location", "id_detected", "count")


def parse_api_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user call with its route and looked-up location."""
    return service.parse_api_call(api_calls(spark, tables_dir))


def latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest absolute count per (location, status)."""
    return updates.latest_counts(valid_update_log(spark, tables_dir))


def publish_updates(parsed: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Upsert valid updates into the published table; invalid requests go to
    the quarantine.  Returns the published status.

    The table keeps the newest update of each (location, status) with its
    order, so updates may come in any number of runs, late or repeated, and
    the status is the same as if all had come at once."""
    write_quarantine(parsed.where(~F.col("valid")), quarantine_dir)
    known = read_version(parsed.sparkSession, table_dir, WINNERS_SCHEMA)
    newest = updates.newest_updates(known.unionByName(parsed.where(F.col("valid")).select(known.columns)))
    version = commit_version(newest, table_dir, note="updates")
    return updates.status_from_updates(read_version(parsed.sparkSession, table_dir, WINNERS_SCHEMA, version))


def publish_status_from_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published status built from every received update request."""
    out = out_dir or work_dir(spark, "published")
    return publish_updates(parsed_update_log(spark, tables_dir), f"{out}/status", f"{out}/refused")


def list_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published location with both counters (the listing endpoint)."""
    return publish_status_from_updates(spark, tables_dir).select("id_location", "functional", "failed")


def published_total_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Functional plus failed over the published status (events-count endpoint)."""
    return counts.total_from_status(publish_status_from_updates(spark, tables_dir))


def status_after_api_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status the service holds at the end of the log, after the resets
    users made: only updates received after the last reset count."""
    calls = service.parse_api_call(api_calls(spark, tables_dir))
    return service.status_between(valid_update_log(spark, tables_dir), service.last_reset(calls))


def status_as_of(spark: SparkSession, tables_dir: str, at: datetime = datetime(2026, 3, 18, 12, 0, 0)) -> DataFrame:
    """The status the service would have shown at moment ``at``."""
    calls = service.parse_api_call(api_calls(spark, tables_dir))
    bound = wall_clock(at)
    return service.status_between(valid_update_log(spark, tables_dir), service.last_reset(calls, bound), bound)


def lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(call_id, id_location)`` of every logged lookup that names a location."""
    calls = service.parse_api_call(api_calls(spark, tables_dir))
    return calls.where((F.col("route") == "lookup") & F.col("id_location").isNotNull()).select("call_id", "id_location")


def lookup_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's answer to every logged location lookup."""
    status = updates.status_from_updates(valid_update_log(spark, tables_dir))
    return service.lookup_messages(lookups(spark, tables_dir), status)


def suggest_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every location looked up in vain, the published one that was probably meant."""
    return suggest(lookups(spark, tables_dir), updates.status_from_updates(valid_update_log(spark, tables_dir)))


def update_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose newest received count disagrees with a recount of the
    landed lines."""
    from sigtally.plans.lines import count_by_location_status

    return service.delivery_gaps(
        updates.latest_counts(valid_update_log(spark, tables_dir)), count_by_location_status(spark, tables_dir)
    )


def reconcile_published_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations where the published status and a recount of the landed
    lines disagree."""
    published = updates.status_from_updates(valid_update_log(spark, tables_dir))
    return service.reconcile_status(published, counted_status(spark, tables_dir))


def replay_api_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's answer to every logged user call at the moment it was
    made, resets included: lookup messages, event totals and listing sizes."""
    from sigtally.operators.replay import replay_calls

    calls = service.parse_api_call(api_calls(spark, tables_dir))
    return replay_calls(calls, valid_update_log(spark, tables_dir))


def repair_status(
    counted: DataFrame, table_dir: str, sent_dir: str, make_sender: Callable[[], object] | None = None
) -> DataFrame:
    """Send the updates that bring the published table in line with ``counted``.

    Requests that were sent are applied to the table, as newer than all it holds but
    older than any later batch.  Failed ones are returned with their ``error`` and
    come up again in the next run."""
    spark = counted.sparkSession
    known = read_version(spark, table_dir, WINNERS_SCHEMA)
    sent = send_all(service.repair_requests(updates.status_from_updates(known), counted), make_sender, sent_dir)
    newest = known.agg(
        F.coalesce(F.max("batch_id"), F.lit(0)).alias("batch_id"),
        F.coalesce(F.max("received_at"), wall_clock("1970-01-01 00:00:00")).alias("received_at"),
    )
    repaired = sent.where("error IS NULL").select(
        "id_location",
        "id_detected",
        newest.select("batch_id").scalar().alias("batch_id"),
        F.timestamp_add("MICROSECOND", F.lit(1), newest.select("received_at").scalar()).alias("received_at"),
        "count",
    )
    commit_version(updates.newest_updates(known.unionByName(repaired)), table_dir, note="repair")
    return sent


def repair_published_status(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, make_sender: Callable[[], object] | None = None
) -> DataFrame:
    """The updates sent to bring the published status back in line with the landed lines."""
    out = out_dir or work_dir(spark, "repaired")
    publish_updates(parsed_update_log(spark, tables_dir), f"{out}/status", f"{out}/refused")
    sent = repair_status(counted_status(spark, tables_dir), f"{out}/status", f"{out}/sent/run={uuid.uuid4().hex}", make_sender)
    return sent.drop("error")

"""Repeated and later runs keep earlier data; text rules hold in any time zone."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sigtally.functions.signal import is_json_object, parse_signal_json
from sigtally.functions.times import batch_label, wall_clock
from sigtally.operators.updates import parse_update_request
from sigtally.plans.service import publish_updates

POST = "post_id BIGINT, received_at TIMESTAMP_NTZ, remote STRING, content_type STRING, body STRING"
NOON = datetime(2026, 3, 8, 12, 0, 1)


def test_later_updates_are_merged_into_the_status(spark, scratch):
    def updates(*rows):
        return spark.createDataFrame(
            [(NOON, batch, True, place, "None", count) for batch, place, count in rows],
            "received_at TIMESTAMP_NTZ, batch_id BIGINT, valid BOOLEAN, id_location STRING, id_detected STRING, count BIGINT",
        )

    for part in (updates((5, "A", 50)), updates((6, "B", 7), (4, "A", 40)), updates((6, "B", 7))):
        status = publish_updates(part, f"{scratch}/status", f"{scratch}/refused")
    assert sorted(map(tuple, status.collect())) == [("A", 50, 0), ("B", 7, 0)]


@pytest.mark.parametrize("text", ["{'id_location':'A'}", '{"id_location":"A","id_detected":NaN}', '{"id_location":Infinity}'])
def test_text_that_is_not_json_is_refused(spark, text):
    parsed = spark.createDataFrame([(text,)], "value STRING").select(parse_signal_json("value", with_corrupt=True).alias("p"))
    assert parsed.select(is_json_object(F.col("p")), "p.id_location").first()[0] is False


def test_labels_do_not_shift_with_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        label = spark.range(1).select(batch_label(wall_clock("2026-03-08 02:30:05.5"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert label == "2026-03-08-02-30-05"


@pytest.mark.parametrize("query, valid", [("a&count=5", True), ("a%25+1&count=5", True), ("a%+1&count=5", False), ("a&count=5%0A", False)])
def test_update_requests_with_bad_escapes_or_counts_are_invalid(spark, query, valid):
    target = f"/api/updateaggregation?id_detected=None&id_location={query}"
    row = spark.createDataFrame([(NOON, "s", 1, "POST", target)], "received_at TIMESTAMP_NTZ, sender STRING, batch_id BIGINT, method STRING, target STRING")
    assert parse_update_request(row).first()["valid"] is valid

"""Update requests: decoding, the URL round trip and replay laws."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sigtally.functions.urls import build_update_url
from sigtally.operators import updates

# Made-up request targets covering encodings, bad escapes, missing and repeated names.
TARGETS = [
    ("POST", "/api/updateaggregation?id_location=dock+0%268&id_detected=Nan&count=7", ("dock 0&8", "Nan", 7)),
    ("POST", "/api/updateaggregation?id_location=dock 4&5 #b&id_detected=None&count=3", ("dock 4", "None", 3)),
    ("POST", "/api/updateaggregation?id_location=x%y0&id_detected=Nan&count=37", None),
    ("POST", "/api/updateaggregation?id_location=caf%C3%A9&id_detected=None&count=28", ("café", "None", 28)),
    ("POST", "/api/updateaggregation?id_location=a&id_detected=None&count=3a", None),
    ("POST", "/api/updateaggregation?id_location=a&ID_DETECTED=None&count=3", None),
    ("POST", "/api/updateaggregation?id_location=a&id_detected=None", None),
    ("POST", "/api/updateaggregation?id_location=a&id_detected=&count=-4", ("a", "", -4)),
    ("POST", "/api/updateaggregation?id_location=a&id_location=b&id_detected=None&count=%2B5", ("a", "None", 5)),
    ("POST", "/api/updateaggregation?id_location=a&id_detected=None&count=9223372036854775808", None),
    ("POST", "/api/updateaggregation?id_location=a&id_detected=None&count=4294967296", ("a", "None", 4294967296)),
    ("GET", "/api/updateaggregation?id_location=a&id_detected=None&count=1", None),
    ("POST", "/api/other?id_location=a&id_detected=None&count=1", None),
    ("POST", "/api/updateaggregation", None),
]


def test_decoding(spark):
    rows = [(i, m, t) for i, (m, t, _) in enumerate(TARGETS)]
    df = spark.createDataFrame(rows, "batch_id BIGINT, method STRING, target STRING").withColumn(
        "received_at", F.lit("2026-03-01 00:00:00").cast("timestamp_ntz")
    ).withColumn("sender", F.lit("t"))
    got = {r.batch_id: r for r in updates.parse_update_request(df).collect()}
    for i, (_, _, want) in enumerate(TARGETS):
        r = got[i]
        if want is None:
            assert not r.valid and r.id_location is None and r["count"] is None, TARGETS[i]
        else:
            assert r.valid and (r.id_location, r.id_detected, r["count"]) == want, TARGETS[i]


def test_url_round_trip(spark):
    # Made-up location texts with every character class the encoder handles.
    locs = ["dock 4&5 #b", "a+b=c%d", "café~-._*", "x/y?z", "  lead", "☃", ""]
    counts = spark.createDataFrame([(l, d, n) for n, (l, d) in enumerate(zip(locs, ["None", "Nan"] * 4))],
                                   "id_location STRING, id_detected STRING, count BIGINT")
    urls = counts.select("id_location", "id_detected", "count", build_update_url().alias("target"))
    req = urls.select(
        F.lit("POST").alias("method"), "target", F.lit(1).cast("bigint").alias("batch_id"),
        F.lit("2026-03-01 00:00:00").cast("timestamp_ntz").alias("received_at"), F.lit("s").alias("sender"),
    )
    back = updates.parse_update_request(req).select("id_location", "id_detected", "count").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, counts.collect()))
    for r in urls.collect():
        query = r.target.split("?", 1)[1]
        assert "#" not in query and " " not in query and query.count("&") == 2


def test_replay_and_order_do_not_change_the_status(spark):
    rnd = random.Random(7)
    rows = []
    for batch in range(6):
        for loc in ["a", "b", "c"]:
            for det in ["None", "Nan", "NaN"]:
                if rnd.random() < 0.6:
                    rows.append((loc, det, batch, f"2026-03-01 00:0{batch}:00", batch * 10 + rnd.randint(0, 9)))
    schema = "id_location STRING, id_detected STRING, batch_id BIGINT, received_at STRING, count BIGINT"
    base = spark.createDataFrame(rows, schema).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    again = spark.createDataFrame(shuffled + shuffled[: len(shuffled) // 2], schema).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz")
    )
    once = sorted(updates.status_from_updates(base).collect())
    twice = sorted(updates.status_from_updates(again).collect())
    assert once == twice
    latest = {(r.id_location, r.id_detected): r["count"] for r in updates.latest_counts(base).collect()}
    for r in once:
        assert r.functional == latest.get((r.id_location, "None"), 0)
        assert r.failed == latest.get((r.id_location, "Nan"), 0)


def test_reset_and_compaction_laws(spark):
    # The micro-batch sequence A/None x2, A/Nan, B/None | A/None, C/Nan, D/Unknown | A/Nan.
    changelog = spark.createDataFrame(
        [
            (0, "A", "None", 2), (0, "A", "Nan", 1), (0, "B", "None", 1),
            (1, "A", "None", 3), (1, "C", "Nan", 1), (1, "D", "Unknown", 1),
            (2, "A", "Nan", 2),
        ],
        "batch_id BIGINT, id_location STRING, id_detected STRING, count BIGINT",
    )
    full = {r.id_location: (r.functional, r.failed) for r in updates.status_from_updates(changelog, order=("batch_id", "count")).collect()}
    assert full == {"A": (3, 2), "B": (1, 0), "C": (0, 1), "D": (0, 0)}
    after_reset = {r.id_location: (r.functional, r.failed) for r in updates.reset_status(changelog, 1).collect()}
    assert after_reset == {"A": (0, 2)}
    compacted = updates.compact_changelog(changelog, 1)
    assert compacted.count() == 6
    for cut in (1, 2):
        assert sorted(updates.reset_status(compacted, cut).collect()) == sorted(updates.reset_status(changelog, cut).collect())
    assert sorted(updates.status_from_updates(compacted, order=("batch_id", "count")).collect()) == sorted(
        updates.status_from_updates(changelog, order=("batch_id", "count")).collect()
    )


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(max_size=12), st.text(max_size=6)), min_size=20, max_size=60))
def test_any_text_survives_the_url(spark, pairs):
    counts = spark.createDataFrame(
        [(loc, det, n) for n, (loc, det) in enumerate(pairs)], "id_location STRING, id_detected STRING, count BIGINT"
    )
    req = counts.select(
        F.lit("POST").alias("method"), build_update_url().alias("target"), F.lit(1).cast("bigint").alias("batch_id"),
        F.lit("2026-03-01 00:00:00").cast("timestamp_ntz").alias("received_at"), F.lit("s").alias("sender"),
    )
    back = updates.parse_update_request(req).select("id_location", "id_detected", "count").collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, counts.collect()))

"""Parsing, status and counting rules on hand-made lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from sigtally.functions.signal import SIGNAL_FIELDS
from sigtally.operators import counts, parse

# Made-up landed lines covering each parse rule: extra, missing, repeated and
# upper-case keys, numbers, nested values, junk, truncation, arrays, empty text.
EDGE_LINES = [
    '{"id_sample":"s1","id_location":"A","id_detected":"None"}',
    '{"id_location":"A","id_detected":"Nan"}',
    '{"id_location":"A","id_detected":"None","extra":1}',
    '{"id_location":"B","id_detected":"NaN"}',
    '{"id_location":"B"}',
    '{"id_location":null,"id_detected":"None"}',
    '{"id_location":"null","id_detected":"None"}',
    '{"id_location":"1564.9900","id_detected":"None"}',
    '{"id_location":1564.9900,"id_detected":"None"}',
    '{"id_location":{"x": 1},"id_detected":"None"}',
    '{"ID_LOCATION":"A","id_detected":"Nan"}',
    '{"id_location":"a b&c#d","id_detected":"Nan"}',
    "not json",
    "",
    '{"id_location":"A","id_detected":"None","id_cl',
    '[{"id_location":"A","id_detected":"None"}]',
    '{"id_location":"a"b","id_detected":"None"}',
    "{}",
    "null",
    '{"id_location":"A","id_detected":"None"} tail',
    '{"id_location":"A","id_location":"Z","id_detected":"None"}',
]

EXPECTED_FIELDS = [
    ("A", "None"), ("A", "Nan"), ("A", "None"), ("B", "NaN"), ("B", None), (None, "None"),
    ("null", "None"), ("1564.9900", "None"), ("1564.99", "None"), ('{"x":1}', "None"),
    (None, "Nan"), ("a b&c#d", "Nan"), (None, None), (None, None), (None, None), (None, None),
    (None, None), (None, None), (None, None), ("A", "None"), ("Z", "None"),
]


def edge_lines(spark):
    rows = [("landing/n/2026-03-01-00-00-05.txt", i + 1, v) for i, v in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_path STRING, line_no INT, value STRING")


def test_parse_rules(spark):
    parsed = parse.parse_lines(edge_lines(spark), keep=("line_no",)).orderBy("line_no").collect()
    assert [(r.id_location, r.id_detected) for r in parsed] == EXPECTED_FIELDS
    assert parsed[0].id_sample == "s1"


def test_narrow_parse_matches_full_parse(spark):
    lines = edge_lines(spark)
    full = parse.parse_lines(lines, keep=("line_no",)).select("line_no", "id_location", "id_detected")
    narrow = parse.parse_lines(lines, fields=("id_location", "id_detected"), keep=("line_no",))
    assert sorted(full.collect()) == sorted(narrow.collect())


def test_location_status_of_edge_lines(spark):
    signals = parse.parse_lines(edge_lines(spark), fields=("id_location", "id_detected"))
    status = {r.id_location: (r.functional, r.failed) for r in counts.location_status(signals).collect()}
    assert status["A"] == (3, 1)
    assert status["B"] == (0, 0)
    assert status[None] == (1, 1)
    assert status["1564.9900"] == (1, 0) and status["1564.99"] == (1, 0)
    assert counts.total_events(signals).first().total_events == 12


def test_count_law_and_coverage(spark):
    signals = parse.parse_lines(edge_lines(spark), fields=("id_location", "id_detected"))
    total = counts.count_by_location_status(signals).agg(F.sum("count")).first()[0]
    assert total == len(EDGE_LINES)
    cov = counts.status_coverage(signals).collect()
    assert all(r.functional + r.failed + r.other == r.lines for r in cov)
    assert sum(r.lines for r in cov) == len(EDGE_LINES)


def test_encode_round_trip(spark):
    # Made-up values with quotes, backslashes, control characters and accents.
    odd = ['a"b', "c\\d", "line\nbreak\ttab\r", "café ☃", "\x00\x1f", "", None]
    rows = [tuple(odd[(i + k) % len(odd)] for k in range(6)) for i in range(len(odd))]
    signals = spark.createDataFrame(rows, ", ".join(f"{f} STRING" for f in SIGNAL_FIELDS))
    encoded = parse.encode_signals(signals, keep=SIGNAL_FIELDS)
    back = parse.parse_lines(encoded).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    assert all("\n" not in r.value for r in encoded.collect())
    plain = spark.createDataFrame([("s", "n", "loc", "p", "None", "c")], ", ".join(f"{f} STRING" for f in SIGNAL_FIELDS))
    assert parse.encode_signals(plain).first().value == (
        '{"id_sample":"s","num_id":"n","id_location":"loc","id_signal_par":"p","id_detected":"None","id_class_det":"c"}'
    )


def test_top_failing_ties(spark):
    status = spark.createDataFrame(
        [Row(id_location=loc, functional=0, failed=f) for loc, f in
         [("b", 5), ("a", 5), ("é", 5), ("Z", 5), ("c", 7), (None, 9)]],
    )
    top = counts.top_failing_locations(status, k=3).collect()
    assert [(r["rank"], r.id_location) for r in top] == [(1, "c"), (2, "Z"), (3, "a")]


def test_status_from_counts_equals_direct_status(spark, tables):
    signals = parse.parse_lines(spark.read.parquet(f"{tables}/signal_lines.parquet"), fields=("id_location", "id_detected"))
    via_counts = counts.status_from_counts(counts.count_by_location_status(signals))
    direct = counts.location_status(signals)
    assert sorted(via_counts.collect(), key=repr) == sorted(direct.collect(), key=repr)
    assert via_counts.schema == direct.schema


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.text(max_size=10)) for _ in SIGNAL_FIELDS]), min_size=20, max_size=50))
def test_any_signal_survives_encoding(spark, rows):
    signals = spark.createDataFrame(rows, ", ".join(f"{f} STRING" for f in SIGNAL_FIELDS))
    encoded = parse.encode_signals(signals)
    back = parse.parse_lines(encoded).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    assert all("\n" not in r.value and "\r" not in r.value for r in encoded.collect())

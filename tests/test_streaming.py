"""Streaming jobs on small landing folders written by the tests."""

import json
import os

import pytest

from sigtally.sources.landing import read_landing, read_landing_stream, skipped_files
from sigtally.streaming import  running

# Three made-up landed files, one micro-batch each.
BATCHES = [
    [("A", "None"), ("A", "None"), ("A", "Nan"), ("B", "None")],
    [("A", "None"), ("C", "Nan"), ("D", "Unknown")],
    [("A", "Nan")],
]


def land(root, index, pairs, extra_lines=()):
    folder = os.path.join(root, "landing", "node-00")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"2026-03-01-00-00-{index * 5:02d}.txt")
    with open(path, "w", encoding="utf-8", newline="") as f:
        for loc, det in pairs:
            f.write(json.dumps({"id_sample": "s", "id_location": loc, "id_detected": det}) + "\n")
        for line in extra_lines:
            f.write(line + "\n")
    t = (1_700_000_000 + index) * 1_000_000_000
    os.utime(path, ns=(t, t))


def run_changelog(spark, root, table, checkpoint):
    lines = read_landing_stream(spark, root, files_per_batch=1)
    running.start_changelog(lines, table, checkpoint, partitions=2).awaitTermination()


def as_rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: [(v is None, v if v is not None else 0) for v in row])


def test_lines_stream_equals_batch_read(spark, scratch):
    root = f"{scratch}/in"
    land(root, 0, BATCHES[0], extra_lines=["", "not json", "x\ry"])
    land(root, 1, BATCHES[1])
    out, cp = f"{scratch}/lines", f"{scratch}/cp"
    running.start_line_copy(read_landing_stream(spark, root, files_per_batch=1), out, cp).awaitTermination()
    streamed = as_rows(running.read_line_copy(spark, out), "file_path", "line_no", "value")
    batch = as_rows(read_landing(spark, root), "file_path", "line_no", "value")
    assert streamed == batch
    assert len(streamed) == 10
    assert ("landing/node-00/2026-03-01-00-00-00.txt", 5, "") in streamed
    assert ("landing/node-00/2026-03-01-00-00-00.txt", 7, "x\ry") in streamed


def test_a_large_file_is_read_in_parts(spark, scratch):
    root, setting = f"{scratch}/in", "spark.sql.files.maxPartitionBytes"
    texts = [f"{i} " + "x" * (i % 90) for i in range(3000)]
    land(root, 0, [], extra_lines=texts)
    land(root, 1, BATCHES[1])
    spark.conf.set(setting, "20000")
    try:
        lines = read_landing_stream(spark, root)
        running.start_line_copy(lines, f"{scratch}/lines", f"{scratch}/cp").awaitTermination()
        copied = running.read_line_copy(spark, f"{scratch}/lines")
        parts = spark.read.parquet(f"{scratch}/lines").select("file_path", "block_start").distinct().count()
        landed = as_rows(read_landing(spark, root), "file_path", "line_no", "value")
    finally:
        spark.conf.unset(setting)
    assert parts > 5
    assert as_rows(copied, "file_path", "line_no", "value") == landed
    assert [(n, text) for path, n, text in landed if path.endswith("00.txt")] == list(enumerate(texts, 1))
    assert skipped_files(spark, root, copied).count() == 0
    assert [r.file_path for r in skipped_files(spark, root, copied.where("value LIKE '0 %'")).collect()] == [landed[-1][0]]


class FailingSender:
    def open(self, partition_id, epoch_id):
        pass

    def send(self, row):
        raise ConnectionError("service unavailable")

    def close(self):
        pass


def test_history_and_totals_per_batch(spark, scratch):
    root = f"{scratch}/in"
    for i, pairs in enumerate(BATCHES):
        land(root, i, pairs)
    lines = read_landing_stream(spark, root, files_per_batch=1)
    running.start_total_history(lines, f"{scratch}/totals", f"{scratch}/cp1", partitions=2).awaitTermination()
    totals = as_rows(running.read_batches(spark, f"{scratch}/totals", "total_events BIGINT"), "batch_id", "total_events")
    assert totals == [(0, 4), (1, 6), (2, 7)]
    lines = read_landing_stream(spark, root, files_per_batch=1)
    running.start_location_history(lines, f"{scratch}/history", f"{scratch}/cp2", partitions=2).awaitTermination()
    history = running.read_batches(spark, f"{scratch}/history", "id_location STRING, functional BIGINT, failed BIGINT")
    assert as_rows(history, "batch_id", "id_location", "functional", "failed") == [
        (0, "A", 2, 1), (0, "B", 1, 0), (1, "A", 3, 1), (1, "C", 0, 1), (1, "D", 0, 0), (2, "A", 3, 2)
    ]

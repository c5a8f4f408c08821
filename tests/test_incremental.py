"""Incremental and restartable jobs: file merges and the update stream."""

import os

from pyspark.sql import functions as F

from sigtally.operators import counts, parse
from sigtally.operators.tables import latest_version
from sigtally.plans.lines import merge_new_files, unmerged_lines
from sigtally.operators.updates import status_from_updates


def test_merge_twice_counts_once(spark, tables, scratch):
    lines = spark.read.parquet(f"{tables}/signal_lines.parquet")
    table = f"{scratch}/merged"
    early = lines.where(F.col("file_modified") <= F.lit("2026-03-10").cast("timestamp_ntz"))
    merge_new_files(early, table)
    first = merge_new_files(lines, table)
    version = latest_version(spark, table)
    again = merge_new_files(lines, table)
    assert latest_version(spark, table) == version
    expected = counts.location_status(parse.parse_lines(lines, fields=("id_location", "id_detected")))
    assert sorted(first.collect(), key=repr) == sorted(again.collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_a_file_that_shares_the_newest_moment_is_merged_once(spark, scratch):
    line = '{"id_location":"A","id_detected":"None"}'
    rows = [("landing/n1/a.txt", "2026-03-02 00:00:00.5", line), ("landing/n1/b.txt", "2026-03-02 00:00:00.5", line)]
    lines = spark.createDataFrame(rows, "file_path string, file_modified string, value string")
    lines = lines.withColumn("file_modified", F.col("file_modified").cast("timestamp_ntz"))
    merge_new_files(lines.where("file_path LIKE '%a.txt'"), f"{scratch}/merged")
    for _ in range(2):
        assert merge_new_files(lines, f"{scratch}/merged").collect() == [("A", 2, 0)]


def test_a_file_that_appears_late_with_an_older_time_is_merged(spark, scratch):
    line = '{"id_location":"A","id_detected":"None"}'
    rows = [("new.txt", "2026-03-09 12:00:00", line), ("late.txt", "2026-03-09 11:59:55", line), ("ancient.txt", "2026-03-01 00:00:00", line)]
    lines = spark.createDataFrame(rows, "file_path string, file_modified string, value string")
    lines = lines.withColumn("file_modified", F.col("file_modified").cast("timestamp_ntz"))
    merge_new_files(lines.where("file_path = 'new.txt'"), f"{scratch}/merged")
    for _ in range(2):
        assert merge_new_files(lines, f"{scratch}/merged").collect() == [("A", 2, 0)]


def test_merging_scans_only_recent_files(spark, tables, capsys):
    lines = spark.read.parquet(f"{tables}/signal_lines.parquet")
    merged = lines.where(F.col("file_modified") < F.lit("2026-03-20").cast("timestamp_ntz")).select("file_path", "file_modified")
    unmerged_lines(lines, merged).explain("formatted")
    assert "GreaterThanOrEqual(file_modified" in capsys.readouterr().out

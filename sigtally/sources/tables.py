"""The service's logged tables, stored as Parquet.

``signal_lines``    one row per line of a landed JSON-lines file
``signal_posts``    one row per request to the signal endpoint
``count_updates``   one row per count-update request the service received
``api_calls``       one row per user call to the service
``source_settings`` one row per line of a load generator's property file
``batch_files``     one row per landed file and micro-batch that read it
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("signal_lines", "signal_posts", "count_updates", "api_calls", "source_settings", "batch_files")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def signal_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_lines")


def signal_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_posts")


def count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_updates")


def api_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_calls")


def source_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_settings")

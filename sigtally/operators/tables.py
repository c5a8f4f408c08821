"""Durable tables on plain Parquet with atomic replacement.

A versioned table is a folder of ``version=<n>`` snapshots plus a
``_commits`` folder of one-row markers.  A snapshot is written completely
first and committed by writing its marker afterwards; readers take the
newest committed snapshot, so they see either the old or the new table and
never a partial one.  Marker folders start with ``_`` and are therefore
invisible to plain Parquet readers of the table folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sigtally.session import work_dir

COMMITS = "_commits"
# Writer options for folders that nobody reads before they are renamed: tasks
# put their files in place at once, and no marker says that all are there.
UNSEEN_OUTPUT = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    The plan that follows starts from the written table, so a lost executor
    costs the tasks it ran and not the steps that led there.  The table stays,
    because the caller's result may still be read from it."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, which may have wildcards."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def publish_folder(spark: SparkSession, table_dir: str, name: str, write: Callable[[str], None]) -> bool:
    """Make the folder ``table_dir/name`` appear at once, with all that ``write(path)`` puts there.

    The data is written to a hidden folder and renamed into place.  A folder that
    is there already came about in the same way, so it is whole and stays; then
    nothing is published and the result is False."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    staged, final = fs_path(f"{table_dir}/_staged/{uuid.uuid4().hex}"), fs_path(f"{table_dir}/{name}")
    write(staged.toString())
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        fs.delete(staged, True)
        return False
    fs.mkdirs(final.getParent())
    if not fs.rename(staged, final):
        raise OSError(f"{staged} could not be renamed to {final}")
    return True


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """Newest committed version of a versioned table, or None."""
    commits = f"{table_dir}/{COMMITS}"
    if not path_exists(spark, commits):
        return None
    row = spark.read.parquet(commits).agg(F.max("version")).first()
    return None if row is None or row[0] is None else int(row[0])


def commit_version(df: DataFrame | dict[str, DataFrame], table_dir: str, note: str = "") -> int:
    """Write ``df`` as the next version of the table and commit it.

    A dict writes several parts (``version=<n>/<part>``) that are committed
    together by one marker."""
    parts = df if isinstance(df, dict) else {"": df}
    spark = next(iter(parts.values())).sparkSession
    current = latest_version(spark, table_dir)
    version = 0 if current is None else current + 1
    for part, frame in parts.items():
        suffix = f"/{part}" if part else ""
        frame.write.mode("overwrite").parquet(f"{table_dir}/version={version}{suffix}")
    marker = spark.createDataFrame([(version, note)], "version BIGINT, note STRING")
    marker.write.mode("append").parquet(f"{table_dir}/{COMMITS}")
    return version


def read_version(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType | str,
    version: int | None = None,
    part: str = "",
) -> DataFrame:
    """The committed snapshot ``version`` (newest by default), or one part of
    it; an empty DataFrame of ``schema`` when nothing is committed yet."""
    if version is None:
        version = latest_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], schema)
    suffix = f"/{part}" if part else ""
    return spark.read.schema(schema).parquet(f"{table_dir}/version={version}{suffix}")

"""The landing folder: JSON-lines files, one per node and 5-second flush.

Only a line feed ends a line, so every line keeps its exact text (a ``\\r``
inside a line is data) and has a 1-based number.  Large files are read by many
tasks.  ``file_path`` is the path relative to the landing root, e.g.
``landing/node-00/2026-03-01-00-13-35.txt``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigtally.session import bound_file_listing

# Landed files sit at <root>/landing/<node>/<label>.txt.
DEFAULT_GLOB = "*/*/*.txt"
WHOLE_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
# A local path may be spelled file:/x or file:///x; both become /x.
_LOCAL_SCHEME = r"^file:/+"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports for its files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().toString().rstrip("/")


def _relative(full_path: Column, root_uri: str) -> Column:
    """``full_path`` relative to the landing root (unchanged if outside it)."""
    prefix = re.sub(_LOCAL_SCHEME, "/", root_uri) + "/"
    path = F.regexp_replace(full_path, _LOCAL_SCHEME, "/")
    return F.when(path.startswith(prefix), path.substr(len(prefix) + 1, 1 << 30)).otherwise(full_path)


def _lines(files: DataFrame, root_uri: str) -> DataFrame:
    return files.select(
        _relative(F.col("_metadata.file_path"), root_uri).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("modified"),
        "value",
    )


def each_line(text: str) -> Column:
    """One row for each line of a file's whole text, which is not empty."""
    return F.explode(F.split(F.regexp_replace(text, r"\n\z", ""), "\n", -1))


def numbered_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(file_path, line_no, value)`` and the ``keep`` columns from lines with ``block_start`` and ``row``.

    ``row`` rises by one from line to line within a block.  A line's number is its
    place in the block after the lines of all earlier blocks of the file, so the
    blocks of a large file are read apart, and only their sizes are put together."""
    block = ["file_path", "block_start"]
    sizes = lines.groupBy(*block).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, block).select("file_path", (F.col("row") + F.col("shift")).cast("int").alias("line_no"), "value", *keep)


def read_landing_stream(
    spark: SparkSession,
    landing_root: str,
    files_per_batch: int | None = None,
    glob: str = DEFAULT_GLOB,
    max_file_age: str = "7d",
    small_files: bool = False,
) -> DataFrame:
    """Stream every line of every new landed file once, as ``(file_path, block_start, modified, value)``.

    With ``small_files``, each file is read at once instead of line by line.  That takes
    a quarter of the time for files of a few KB, but a task holds the whole file.

    Files are taken oldest modification time first; with
    ``files_per_batch`` each micro-batch holds at most that many files.
    The stream's checkpoint records which files were read, so a restart
    does not repeat one.  A file whose modification time is more than
    ``max_file_age`` before that of the newest file read is skipped, which bounds how
    many files the driver remembers; ``skipped_files`` finds such files."""
    bound_file_listing(spark)
    # Only folders are listed; a glob over files would look up each file by itself.
    folders, _, names = f"{landing_root.rstrip('/')}/{glob}".rpartition("/")
    reader = spark.readStream.option("pathGlobFilter", names).option("maxFileAge", max_file_age)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if not small_files:
        files = reader.format("text").option("lineSep", "\n").load(folders)
        return _lines(files.select("value", "_metadata"), qualified(spark, landing_root))
    files = reader.format("binaryFile").schema(WHOLE_FILE_SCHEMA).load(folders).where("length > 0")
    texts = _lines(files.select(F.col("content").cast("string").alias("value"), "_metadata"), qualified(spark, landing_root))
    return texts.select("file_path", "block_start", "modified", each_line("value").alias("value"))


def read_landing(spark: SparkSession, landing_root: str, name_glob: str = "*.txt") -> DataFrame:
    """All lines of all landed files under ``landing_root``, as a batch (for
    backfills).

    The folder is listed recursively from its root, which lists each node
    folder once; a glob over the files would make every file a listing root
    of its own."""
    files = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .load(landing_root)
    )
    lines = _lines(files.select("value", "_metadata"), qualified(spark, landing_root))
    return numbered_lines(lines.withColumn("row", F.monotonically_increasing_id()))


def skipped_files(spark: SparkSession, landing_root: str, read: DataFrame) -> DataFrame:
    """``(file_path, modified)`` of landed files, other than empty ones, that have no line in ``read``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root).where("length > 0")
    path = _relative(F.col("path"), qualified(spark, landing_root)).alias("file_path")
    return files.select(path, F.col("modificationTime").alias("modified")).join(read.select("file_path"), "file_path", "left_anti")

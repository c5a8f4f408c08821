"""The continuous count: running counts per (location, status) over the
landing stream, and the queries that publish them.

The aggregation is Spark's stateful streaming aggregate in update mode: the
state store keeps the all-time count of every pair, and each micro-batch
emits only the pairs it changed, with their new absolute counts.  State and
progress live in the checkpoint, so a restart resumes without recounting or
skipping files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigtally.functions.status import failed_count, functional_count, is_recognised
from sigtally.operators.parse import parse_lines
from sigtally.sources.landing import numbered_lines, qualified
from sigtally.streaming.by_file import start_file_counts
from sigtally.streaming.publish import Compaction, claim_table, with_own_batch, write_batch, write_batches


def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(id_location, id_detected, count)`` over landed lines."""
    signals = parse_lines(lines, fields=("id_location", "id_detected"))
    return signals.groupBy("id_location", "id_detected").agg(F.count(F.lit(1)).alias("count"))


def running_location_status(lines: DataFrame) -> DataFrame:
    """Streaming ``(id_location, functional, failed)``: all-time counters of
    each location, emitted for the locations a batch touched."""
    signals = parse_lines(lines, fields=("id_location", "id_detected"))
    return signals.groupBy("id_location").agg(
        functional_count().alias("functional"), failed_count().alias("failed")
    )


def running_total(lines: DataFrame) -> DataFrame:
    """Streaming one-row total of functional plus failed lines so far."""
    signals = parse_lines(lines, fields=("id_detected",))
    return signals.agg(F.count_if(is_recognised()).alias("total_events"))


LOCAL_CHECKPOINTS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State partitions of a stream on few cores.
LEAST_PARTITIONS = 12
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def stream_settings(spark: SparkSession, checkpoint: str, n: int | None = None, rocksdb: bool = False) -> Iterator[None]:
    """Settings a query takes when it starts: ``n`` state partitions (by default
    one per core, as each writes files in every micro-batch), and optionally the RocksDB state store, which keeps state off the JVM heap
    when there are many locations.  For a checkpoint on a local disk, also a way
    to write it that starts no shell process for every file.

    A query fixes its shuffle (and state store) partitioning and provider in
    its checkpoint when it first starts; size them for the expected number
    of keys, not for the session's batch jobs."""
    most = int(spark.conf.get(SHUFFLE_PARTITIONS))
    settings = {SHUFFLE_PARTITIONS: str(n or min(most, max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)))}
    if qualified(spark, checkpoint).startswith("file:"):
        settings["spark.sql.streaming.checkpointFileManagerClass"] = LOCAL_CHECKPOINTS
    if rocksdb:
        settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_trigger(writer, available_now: bool, every: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def start_batches(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    every: str | None = None,
    name: str | None = None,
    partitions: int | None = None,
    rocksdb: bool = False,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
    )
    if name:
        writer = writer.queryName(name)
    with stream_settings(stream.sparkSession, checkpoint, partitions, rocksdb):
        return with_trigger(writer, available_now, every).start()


def start_changelog(
    lines: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    every: str | None = None,
    partitions: int | None = None,
    rocksdb: bool = False,
    compact_every: int | None = None,
    name: str | None = None,
    each_file: bool = False,
) -> StreamingQuery:
    """Run the running counts into the published changelog table.

    With ``each_file``, every landed file is a batch of the changelog, numbered from 0,
    also when a micro-batch reads many; the counts are then kept as tables in the
    checkpoint folder and not in a state store.

    With ``compact_every``, every that many batches the batches before the
    current one are folded into a snapshot, so what readers fold stays
    bounded by the number of pairs plus recent batches.  Compaction keeps
    the newest row of every pair, which is all that status readers and
    resets (whatever their cut-off) look at, and a replayed batch compacts
    to the same snapshot.  Folded batches are removed at the next compaction."""
    claim_table(lines.sparkSession, table_dir, checkpoint)
    compaction = Compaction(table_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        written = write_batch(batch, batch_id, table_dir)
        if compact_every:
            compaction.written += [batch_id] * written
            if batch_id > 0 and batch_id % compact_every == 0:
                compaction.compact(batch.sparkSession, batch_id - 1)

    def publish_files(rows: DataFrame, micro_batch: int) -> None:
        files = write_batches(rows, table_dir)
        if compact_every and files:
            first, last, written = files
            compaction.written += [last] * written
            if micro_batch > 0 and micro_batch % compact_every == 0:
                compaction.compact(rows.sparkSession, first - 1)

    if each_file:
        start = partial(start_batches, available_now=available_now, every=every, name=name, partitions=partitions)
        count = {"count": F.count(F.lit(1))}
        return start_file_counts(lines, ("id_location", "id_detected"), count, publish_files, checkpoint, start)
    return start_batches(
        running_counts(lines),
        handle,
        checkpoint,
        available_now=available_now,
        every=every,
        name=name,
        partitions=partitions,
        rocksdb=rocksdb,
    )


def append_batches(out_dir: str, columns: tuple[str, ...]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that stores these columns of each batch once,
    as a partition like those of the changelog table."""
    return lambda batch, batch_id: write_batch(batch.select(*columns), batch_id, out_dir)


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows stored by ``append_batches``: ``schema`` (the stored columns)
    plus ``batch_id``."""
    full = f"{schema}, earlier BIGINT, batch_group BIGINT, batch_id BIGINT"
    return with_own_batch(spark.read.schema(full).parquet(out_dir))


def start_location_history(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, partitions: int | None = None, each_file: bool = False
) -> StreamingQuery:
    """Record, per micro-batch or per landed file, the new status of every location it touched."""
    if each_file:
        counters = {"functional": functional_count(), "failed": failed_count()}
        start = partial(start_batches, available_now=available_now, partitions=partitions)
        return start_file_counts(lines, ("id_location",), counters, lambda rows, _: write_batches(rows, out_dir), checkpoint, start)
    handle = append_batches(out_dir, ("id_location", "functional", "failed"))
    return start_batches(
        running_location_status(lines), handle, checkpoint, available_now=available_now, partitions=partitions
    )


def start_total_history(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, partitions: int | None = None, each_file: bool = False
) -> StreamingQuery:
    """Record the events-count figure after every micro-batch or every landed file."""
    if each_file:
        total = {"total_events": F.count_if(is_recognised())}
        start = partial(start_batches, available_now=available_now, partitions=partitions)
        return start_file_counts(lines, (), total, lambda rows, _: write_batches(rows, out_dir), checkpoint, start)
    handle = append_batches(out_dir, ("total_events",))
    return start_batches(running_total(lines), handle, checkpoint, available_now=available_now, partitions=partitions)


def start_line_copy(
    lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, every: str | None = None
) -> StreamingQuery:
    """Copy every line of the stream into a table, each exactly once; ``read_line_copy`` reads it.

    Rows are stored with their order in the batch and not with line numbers,
    which take a look at all parts of a file."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("file_path", "block_start", "value", F.monotonically_increasing_id().alias("row"))
        write_batch(rows, batch_id, out_dir)

    return start_batches(lines, handle, checkpoint, output_mode="append", available_now=available_now, every=every)


def read_line_copy(spark: SparkSession, out_dir: str) -> DataFrame:
    """(file_path, line_no, value) of all lines that ``start_line_copy`` stored."""
    return numbered_lines(read_batches(spark, out_dir, "file_path STRING, block_start BIGINT, value STRING, row BIGINT"))

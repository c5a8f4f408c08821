"""Session settings and shared storage for jobs.

Jobs that keep state (stream checkpoints, published tables, quarantines) write
under the folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files.  A machine-local folder
is only chosen when the session runs in local mode and no folder is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Spark's default for the setting above: one listing task per path.
_DEFAULT_LISTING_PARALLELISM = "10000"
OPEN_COST = "spark.sql.files.openCostInBytes"
# What opening a small file costs, as bytes that could be read instead.  Spark's
# default of 4 MB gives every 32 files a task of their own.
_SMALL_FILE_COST = str(256 * 1024)


def build_session(
    master: str | None = None,
    app_name: str = "sigtally",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs are written for: AQE with
    partition coalescing and skew-join splitting, UTC session time, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    bound_file_listing(session)
    return session


def bound_file_listing(spark: SparkSession) -> None:
    """List many small files with at most one task per core, and read hundreds of them in a task.

    A file stream indexes each new file of a micro-batch as a path of its
    own, and Spark lists paths with up to 10,000 tasks by default; a backlog
    of thousands of small landed files then becomes thousands of tiny
    listing tasks per batch.  The settings are read while the stream runs, so
    they are set on the session, and only where it still has Spark's defaults."""
    if spark.conf.get(LISTING_PARALLELISM, _DEFAULT_LISTING_PARALLELISM) == _DEFAULT_LISTING_PARALLELISM:
        spark.conf.set(LISTING_PARALLELISM, str(max(1, spark.sparkContext.defaultParallelism)))
    if spark.conf.get(OPEN_COST, None) is None:
        spark.conf.set(OPEN_COST, _SMALL_FILE_COST)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh local folder
    is created and registered; on a cluster an unset folder is an error."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="sigtally-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs that run library code inside tasks (the push sink's writer and
    senders) need the package on the workers.  On a cluster it is deployed
    with the application (``--py-files`` or an installed wheel); in local
    mode it is zipped once and added with ``addPyFile``."""
    sc = spark.sparkContext
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="sigtally-py-"), "sigtally.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))

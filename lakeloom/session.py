"""Session settings and shared working folders.

Jobs in this package never pick machine-local scratch space on a cluster.
Intermediate tables, streaming checkpoints and job outputs that a caller did
not name go under the shared folder the cluster declares in
``spark.checkpoint.dir``. Only a local session (tests, a laptop) without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC timestamps, adaptive execution with
# skew-join splitting, no web UI, and streaming state kept in RocksDB (off
# the JVM heap, with changelog checkpoints) since the de-duplication state
# grows with every message id ever seen.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's setting that removes shuffle files when the action that wrote them ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Text lines, and compressed bytes, that one task takes from a shuffle where memory matters.
ROWS_PER_PART = 50_000
PART_SIZE = "8m"


def build_session(app_name: str = "lakeloom", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned intermediate data.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). A local session without one gets a new temporary folder; any
    other master must declare the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="lakeloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, empty location under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_shuffle_parts(spark: SparkSession, rows: int) -> Iterator[None]:
    """Actions inside deal ``rows`` over enough tasks to keep the memory of each small.

    A part of a shuffle holds about ``ROWS_PER_PART`` rows or ``PART_SIZE``, however
    many rows there are. A session that asks for more parts keeps its number.
    """
    parts = "spark.sql.shuffle.partitions"
    wanted = {parts: str(max(int(spark.conf.get(parts)), -(-rows // ROWS_PER_PART))),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": PART_SIZE}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of every action inside when it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder.

    Later steps read the rows from there, so a lost executor costs one
    re-read and never a second run of what made them. The shuffle files of the
    step have then served their purpose, and Spark is told to remove them.
    """
    shared_dir(df.sparkSession)
    with _shuffle_files_removed(df.sparkSession):
        return df.select("*").checkpoint()


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that keeps rows as ``saved`` does, but only until the block ends.

    The rows go to a new folder of this block, which is removed at its end. So
    what the steps lead to has to be saved inside the block.
    """
    folder = fresh_dir(spark, "steps")

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        with _shuffle_files_removed(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

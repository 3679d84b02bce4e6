"""Structured Streaming jobs driven by arriving files and notifications.

Each job watches a source, processes every new file once and keeps its
progress in a checkpoint, so a restart resumes without reprocessing
finished files. Per-micro-batch work runs in ``foreachBatch`` as ordinary
batch DataFrame code; its writes are idempotent, so a replayed batch after
a failure leaves the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.plans.files import (decode_file_events, file_word_counts)
from lakeloom.plans.users import USER_FIELDS, classify_user_lines, with_export_day
from lakeloom.session import fresh_dir, small_shuffle_parts
from lakeloom.sources.files import lines_with_offsets
from lakeloom.sources.tables import read_table
from lakeloom.streaming.messages import run_to_completion, start_sink, table_stream


def read_new_text_files(spark: SparkSession, folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder`` (and below it).

    Returns ``(file_path, body)``; each file is read once, in arrival order.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("value").alias("body"))


# Columns of Spark's whole-file source.
BINARY_FILE_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                                   T.StructField("modificationTime", T.TimestampType()),
                                   T.StructField("length", T.LongType()),
                                   T.StructField("content", T.BinaryType())])


def read_new_files_with_offsets(spark: SparkSession, folder: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files as they land under ``folder``: ``(path, content)``.

    Each micro-batch is cut into ``(file_path, offset, body)`` lines with
    ``sources.files.lines_with_offsets`` inside ``foreachBatch``.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path", "content")


def user_lines_from_files(files: DataFrame) -> DataFrame:
    """User export lines with ``version`` and ``data_time`` taken from the path
    (``.../version=V/data_time=YYYYMMDD/...``)."""
    return with_export_day(lines_with_offsets(files))


def lines_once(lines: DataFrame) -> DataFrame:
    """A stream of lines without those that came before, in whatever batch.

    Places of seen lines (file and offset) live in the state store, so a batch
    costs the same however long the history is, and a restart knows them.
    """
    return lines.dropDuplicates(["file_path", "offset"])


def per_file_word_counts_batch(output: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` step: word counts of the lines in a micro-batch, per file.

    Each batch writes the folder of its id, so a replayed batch overwrites
    itself and a file that arrives in parts has counts in several;
    ``read_file_counts`` adds them up. Where lines may come again, pass the
    stream through ``lines_once`` first.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        counts = file_word_counts(batch, dedupe=False)
        counts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return step


def read_file_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(file_path, word, count)`` over all micro-batches."""
    return spark.read.parquet(output).groupBy("file_path", "word").agg(F.sum("count").alias("count"))


def incremental_user_load_batch(table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` step: typed load of the user lines in a micro-batch.

    Kept records are appended to ``table`` and rejected lines to
    ``quarantine``, each in the folder of its batch id, so a replayed batch
    overwrites itself. Where lines may come again, pass the stream through
    ``lines_once`` first; whole files are taken once by their source.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if "content" in batch.columns:
            batch = user_lines_from_files(batch)
        lines = batch.select("file_path", "offset", "body").distinct()
        classified = classify_user_lines(lines)
        classified.persist()
        try:
            (classified.where(F.col("kind") == "kept")
             .select("file_path", "offset", *USER_FIELDS)
             .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))
            (classified.where(F.col("kind") == "rejected")
             .select("file_path", "offset", "body", "reason")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
        finally:
            classified.unpersist()
    return step


def event_triggered_counts_batch(read_lines: Callable[[], DataFrame], output: str, rejected: str
                                 ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` step: count the words of every file a batch names.

    ``read_lines`` gives the stored lines ``(file_path, offset, body)``; every
    batch calls it anew, so files stored since the start are found. Events
    that do not decode are written to ``rejected``. A file named again is
    counted again, and ``read_named_counts`` takes its last count.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_file_events(batch.distinct())
        (decoded.where(~F.col("ok")).select("event_id", "publish_ts", "data")
         .write.mode("overwrite").parquet(f"{rejected}/batch_id={batch_id}"))
        named = decoded.where("ok").select(F.col("uri").alias("file_path")).distinct()
        lines = read_lines()
        chosen = lines.join(named, "file_path", "left_semi")
        counts = file_word_counts(chosen).withColumnRenamed("file_path", "uri")
        with small_shuffle_parts(lines.sparkSession, lines.count()):
            counts.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return step


def read_named_counts(spark: SparkSession, output: str) -> DataFrame:
    """``(uri, word, count)`` of every named file, from the last batch that counted it."""
    counts = spark.read.parquet(output)
    last = counts.groupBy("uri").agg(F.max("batch_id").alias("batch_id"))
    return counts.join(last, ["uri", "batch_id"]).select("uri", "word", "count")


# --- deployable runs over a folder of tables ------------------------------------------
# The tables are replayed as streams: each Parquet file of a table is one
# arrival, processed once, and the queries stop when the input is drained.

LINES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                             T.StructField("offset", T.LongType()),
                             T.StructField("body", T.StringType())])
USER_LINES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                                  T.StructField("version", T.IntegerType()),
                                  T.StructField("data_time", T.StringType()),
                                  T.StructField("offset", T.LongType()),
                                  T.StructField("body", T.StringType())])
EVENTS_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()),
                              T.StructField("publish_ts", T.TimestampType()),
                              T.StructField("data", T.StringType())])


def run_wordcount_per_new_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lines table as arriving files; per-file word counts."""
    base = fresh_dir(spark, "wordcount_per_new_file")
    source = table_stream(spark, data_dir, "text_lines", LINES_SCHEMA)
    q = start_sink(lines_once(source), f"{base}/checkpoint", available_now=True,
                   state_partitions=spark.sparkContext.defaultParallelism,
                   foreach_batch=per_file_word_counts_batch(f"{base}/counts"))
    run_to_completion(q)
    return read_file_counts(spark, f"{base}/counts")


def run_user_csv_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the user export lines as arriving files; typed streaming load."""
    base = fresh_dir(spark, "user_csv_incremental_load")
    source = table_stream(spark, data_dir, "user_csv_lines", USER_LINES_SCHEMA)
    q = start_sink(lines_once(source), f"{base}/checkpoint", available_now=True,
                   state_partitions=spark.sparkContext.defaultParallelism,
                   foreach_batch=incremental_user_load_batch(f"{base}/users",
                                                             f"{base}/quarantine"))
    run_to_completion(q)
    return spark.read.parquet(f"{base}/users").select("file_path", "offset", *USER_FIELDS)


def run_event_triggered_wordcount(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "event_triggered_wordcount")
    events = table_stream(spark, data_dir, "file_events", EVENTS_SCHEMA)
    q = start_sink(events, f"{base}/checkpoint", available_now=True,
                   foreach_batch=event_triggered_counts_batch(
                       lambda: read_table(spark, data_dir, "text_lines"),
                       f"{base}/counts", f"{base}/rejected"))
    run_to_completion(q)
    return read_named_counts(spark, f"{base}/counts")


# --- expected results as DuckDB SQL ---------------------------------------------------

PER_FILE_WORD_COUNTS_DUCKDB = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, "offset") file_path, body FROM text_lines)
SELECT file_path, w AS word, count(*) AS "count"
FROM (SELECT file_path, unnest(regexp_extract_all(body, '[\p{L}\p{N}_'']+')) AS w FROM lines)
GROUP BY 1, 2
"""

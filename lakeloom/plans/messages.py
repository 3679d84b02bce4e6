"""Batch jobs over a message topic ``(message_id, publish_ts, data)``.

The event time of a message is its publish time. Windows are tumbling,
30 seconds long, aligned to the Unix epoch and half-open. Payloads are UTF-8
text; an invalid payload contributes no words. Words are runs of ASCII
letters and apostrophe, case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.decoding import decode_utf8, is_valid_utf8
from lakeloom.functions.text import utc_date
from lakeloom.functions.tokenizers import tokenize_ascii
from lakeloom.operators.relational import top_one_per_group
from lakeloom.session import fresh_dir, shared_dir
from lakeloom.sinks.tables import existing_schema
from lakeloom.sources.tables import read_table, table_path

WINDOW = "30 seconds"
TS = "publish_ts"


def window_of(ts: str = TS, size: str = WINDOW) -> F.Column:
    """The epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, size)


def message_words(messages: DataFrame, ts: str = TS) -> DataFrame:
    """One row ``(publish_ts, word)`` per word of every decodable payload."""
    text = decode_utf8("data")
    return messages.select(ts, F.explode(tokenize_ascii(text)).alias("word"))


def windowed_word_counts(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """Occurrences of every word in every window, every message counted.

    Redeliveries count again and no row is late: this is the batch
    recomputation of the streaming counts over the whole history.
    """
    counts = (message_words(messages).groupBy(window_of(size=size).alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("count")))
    return counts.select("word", "count", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"))


def write_window_counts(counts: DataFrame, path: str) -> None:
    """Overwrite the windows of ``counts`` in the result table at ``path``.

    The table is partitioned by the UTC day of the window. Windows of the same
    days that ``counts`` does not hold are carried over, then dynamic partition
    overwrite replaces those days and leaves all others.
    """
    spark = counts.sparkSession
    counts = counts.withColumn("window_day", utc_date("window_start"))
    if existing_schema(spark, path=path) is not None:
        days = counts.select("window_day").distinct()
        stored = spark.read.parquet(path).join(days, "window_day", "left_semi")
        others = stored.join(counts.select("window_start").distinct(), "window_start", "left_anti")
        shared_dir(spark)
        # Saved first: the days it is read from are about to be replaced.
        counts = counts.unionByName(others.select(counts.columns).checkpoint())
    (counts.hint("rebalance", "window_day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_day").parquet(path))


def messages_per_window(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """Traffic per window: rows, distinct ids, payload bytes, invalid payloads."""
    stats = messages.groupBy(window_of(size=size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.sum(F.length("data")).cast("bigint").alias("bytes"),
        F.count(F.when(~is_valid_utf8("data"), 1)).alias("invalid"))
    return stats.select(F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"),
                        "messages", "distinct_messages", "bytes", "invalid")


def late_message_report(messages: DataFrame, order: Sequence[str] = ("file_path", "row_index"),
                        block_rows: int = 1 << 20, size: str = WINDOW) -> DataFrame:
    """Per window, rows that arrived after the zero-delay watermark passed it.

    Arrival order is given by the ``order`` columns (storage order: file,
    then row position). A row is late when its window's end is at most the
    greatest publish time of all rows before it. That running maximum is
    computed in blocks of ``block_rows`` consecutive rows: a maximum per
    block, a prefix maximum over the (few) block summaries, and a running
    maximum inside each block. No task ever holds more than one block.
    """
    file_col, pos_col = order
    rows = messages.select(file_col, pos_col, TS,
                           F.floor(F.col(pos_col) / block_rows).alias("_block"))
    blocks = rows.groupBy(file_col, "_block").agg(F.max(TS).alias("_block_max"))
    earlier = Window.orderBy(file_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(file_col, "_block", F.max("_block_max").over(earlier).alias("_prior"))
    inside = Window.partitionBy(file_col, "_block").orderBy(pos_col).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.max(TS).over(inside))
    seen = rows.join(blocks, [file_col, "_block"]).select(
        TS, F.greatest("_before", "_prior").alias("_seen"))
    w = window_of(size=size)
    late = seen.where(w.end <= F.col("_seen"))
    counts = late.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("late_messages"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "late_messages")


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not valid UTF-8, one per message id."""
    return messages.where(~is_valid_utf8("data")).dropDuplicates(["message_id"])


def top_word_per_window(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """The most frequent word of every window, ties to the smallest word."""
    counts = windowed_word_counts(messages, size)
    best = top_one_per_group(counts, ["window_start", "window_end"], "count", "word")
    return best.select("window_start", "window_end", "word", "count")


def day_word_counts(messages: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """Word occurrences per UTC day ``(day, word, count)``, for chosen days."""
    if days is not None:
        # Ranges of the stored column, so the scan can skip other days.
        messages = messages.where(reduce(or_, (
            (F.col(TS) >= F.to_timestamp(F.lit(str(day))))
            & (F.col(TS) < F.to_timestamp(F.lit(str(day))) + F.expr("INTERVAL 1 DAY"))
            for day in days), F.lit(False)))
    words = message_words(messages).withColumn("day", utc_date(TS))
    return words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))


def merge_day_counts(spark: SparkSession, messages: DataFrame, days: Sequence[str],
                     contributions: str, totals: str) -> DataFrame:
    """Merge the word counts of ``days`` into the running totals.

    Each day's contribution is kept in its own partition of the
    contributions table and replaced when that day is run again, so reruns
    never add twice. The totals table (word, count, last_day) is then
    rebuilt from the contributions: new words appear, existing words are
    updated.
    """
    day_counts = day_word_counts(messages, days)
    (day_counts.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(contributions))
    merged = spark.read.parquet(contributions).groupBy("word").agg(
        F.sum("count").cast("bigint").alias("count"), F.max("day").alias("last_day"))
    merged.write.mode("overwrite").parquet(totals)
    return spark.read.parquet(totals)


# --- deployable runs over a folder of tables ------------------------------------------

def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def run_window_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed word counts over the whole topic history, written by day."""
    out = fresh_dir(spark, "window_counts_backfill")
    write_window_counts(windowed_word_counts(_messages(spark, data_dir)), out)
    return spark.read.parquet(out).select("word", "count", "window_start", "window_end")


def run_messages_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per 30-second window of the topic."""
    return messages_per_window(_messages(spark, data_dir))


def run_late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per window that arrived after the zero-delay watermark passed it."""
    scan = spark.read.parquet(table_path(data_dir, "messages"))
    with_pos = scan.select(TS, F.col("_metadata.file_path").alias("file_path"),
                           F.col("_metadata.row_index").alias("row_index"))
    return late_message_report(with_pos)


def run_undecodable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with invalid UTF-8, written to a quarantine table and read back."""
    out = fresh_dir(spark, "undecodable_payloads")
    undecodable_messages(_messages(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("message_id", TS,
                                          F.length("data").cast("bigint").alias("bytes"))


def run_top_word_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent word of every 30-second window."""
    return top_word_per_window(_messages(spark, data_dir))


def run_message_word_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every day present in the topic once, as the daily schedule would."""
    messages = _messages(spark, data_dir)
    days = [r[0].isoformat() for r in
            messages.select(utc_date(TS)).distinct().orderBy(1).collect()]
    base = fresh_dir(spark, "message_word_totals")
    return merge_day_counts(spark, messages, days, f"{base}/contributions", f"{base}/totals")


# --- expected results as DuckDB SQL over the ``messages`` table -----------------------
# Windows are computed as epoch seconds rounded down to a multiple of 30. A
# payload is decodable when DuckDB can decode it as UTF-8.

_WORDS_DUCKDB = r"""
WITH decoded AS (
  SELECT publish_ts, TRY(decode(data)) AS text FROM messages),
words AS (
  SELECT to_timestamp(floor(epoch(publish_ts) / 30) * 30) AS window_start,
         unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word
  FROM decoded WHERE text IS NOT NULL),
counts AS (
  SELECT word, count(*) AS "count", window_start,
         window_start + INTERVAL 30 SECOND AS window_end
  FROM words GROUP BY word, window_start)
"""

WINDOW_WORD_COUNTS_DUCKDB = _WORDS_DUCKDB + "SELECT * FROM counts"

TOP_WORD_PER_WINDOW_DUCKDB = _WORDS_DUCKDB + r"""
SELECT window_start, window_end, word, "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY "count" DESC, word) AS rn
  FROM counts) WHERE rn = 1
"""

MESSAGES_PER_WINDOW_DUCKDB = r"""
SELECT to_timestamp(floor(epoch(publish_ts) / 30) * 30) AS window_start,
       to_timestamp(floor(epoch(publish_ts) / 30) * 30 + 30) AS window_end,
       count(*) AS messages, count(DISTINCT message_id) AS distinct_messages,
       sum(octet_length(data)) AS bytes,
       count(*) FILTER (WHERE TRY(decode(data)) IS NULL) AS invalid
FROM messages GROUP BY 1, 2
"""

LATE_MESSAGES_DUCKDB = r"""
WITH ordered AS (
  SELECT publish_ts,
         max(publish_ts) OVER (ORDER BY pos
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM (SELECT publish_ts, row_number() OVER () AS pos FROM messages))
SELECT to_timestamp(floor(epoch(publish_ts) / 30) * 30) AS window_start,
       to_timestamp(floor(epoch(publish_ts) / 30) * 30 + 30) AS window_end,
       count(*) AS late_messages
FROM ordered
WHERE to_timestamp(floor(epoch(publish_ts) / 30) * 30 + 30) <= seen
GROUP BY 1, 2
"""

UNDECODABLE_PAYLOADS_DUCKDB = r"""
SELECT DISTINCT message_id, publish_ts, octet_length(data) AS bytes
FROM messages WHERE TRY(decode(data)) IS NULL
"""

WORD_TOTALS_DUCKDB = r"""
WITH decoded AS (SELECT publish_ts, TRY(decode(data)) AS text FROM messages),
words AS (
  SELECT CAST(publish_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word
  FROM decoded WHERE text IS NOT NULL)
SELECT word, count(*) AS "count", max(day) AS last_day FROM words GROUP BY word
"""

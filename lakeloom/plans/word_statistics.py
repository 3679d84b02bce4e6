"""What sets words apart: keywords of a file, phrases, words on the rise.

Counts combine on every partition before they are shuffled, and each job
ranks or joins counts only, never tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.decoding import decode_utf8
from lakeloom.functions.tokenizers import UNICODE_TOKEN, tokenize_ascii, tokenize_unicode
from lakeloom.operators.relational import top_k_per_group
from lakeloom.plans.files import file_word_counts
from lakeloom.sources.tables import read_table


def keywords_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of every file that are frequent in it and rare in others.

    The score is a word's count in the file times the logarithm of all files
    over those that have the word, to six decimals. Words are in lower case; ties
    go to the smaller word, and a line delivered again changes nothing.
    """
    # A window counts the files of a word where its counts already are. A join would
    # count all words once more. A word has at most one row a file there.
    counts = file_word_counts(lines, lower=True).withColumn(
        "files", F.count(F.lit(1)).over(Window.partitionBy("word")))
    total = lines.where(F.col("body").rlike(UNICODE_TOKEN)).select(F.count_distinct("file_path").alias("all_files"))
    scored = counts.crossJoin(total).withColumn(
        "score", F.round(F.col("count") * F.log(F.col("all_files") / F.col("files")), 6))
    ranked = top_k_per_group(scored, "file_path", "score", "word", k)
    return ranked.select("file_path", "rank", "word", "count", "files", "score")


def repeated_word_pairs(lines: DataFrame) -> DataFrame:
    """Neighbouring words seen together more than once, and their lift over chance.

    Lift is the share of the pair among all pairs over the product of both
    words' shares among all words. Pairs never reach across lines.
    """
    # The generator keeps the optimizer from cutting a line into words for every use.
    words = lines.select(F.explode(F.array(tokenize_unicode("body"))).alias("words"))
    counts = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("words") - 1
    pairs = words.where(size > 0).select(F.inline(F.arrays_zip(
        F.slice("words", F.lit(1), size).alias("first"), F.slice("words", F.lit(2), size).alias("second"))))
    pairs = pairs.toDF("first", "second").groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.select(F.sum("n").alias("all_words")).crossJoin(pairs.select(F.sum("count").alias("all_pairs")))
    found = (pairs.where(F.col("count") > 1)
             .join(counts.select(F.col("word").alias("first"), F.col("n").alias("a")), "first")
             .join(counts.select(F.col("word").alias("second"), F.col("n").alias("b")), "second")
             .crossJoin(totals))
    chance = (F.col("a") / F.col("all_words")) * (F.col("b") / F.col("all_words"))
    return found.select("first", "second", "count", ((F.col("count") / F.col("all_pairs")) / chance).alias("lift"))


def trending_words_per_hour(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of every hour whose share of all words rose most against the hour before.

    A word absent from an hour has a share of 0 there. Hours without words, and
    those after them, have no rows. Rises are rounded to nine decimals.
    """
    # Hours since the epoch, which are UTC clock hours in any session time zone.
    hour = F.expr("unix_seconds(publish_ts) div 3600")
    counts = messages.select(hour.alias("hour"), F.explode(tokenize_ascii(decode_utf8("data"))).alias("word"))
    counts = counts.groupBy("hour", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("hour").agg(F.sum("count").alias("total"))
    shares = counts.join(totals, "hour").withColumn("share", F.col("count") / F.col("total"))
    # Every share counts in its own hour and, as the one before, in the next.
    both = shares.select("hour", "word", "count", "share", F.lit(0.0).alias("before")).unionByName(
        shares.select((F.col("hour") + 1).alias("hour"), "word", F.lit(0).cast("long").alias("count"),
                      F.lit(0.0).alias("share"), F.col("share").alias("before")))
    rises = both.groupBy("hour", "word").agg(
        F.max("count").alias("count"), F.round(F.max("share") - F.max("before"), 9).alias("rise"))
    follows = totals.select((F.col("hour") + 1).alias("hour"))
    ranked = top_k_per_group(rises.where("rise > 0").join(follows, "hour", "left_semi"), "hour", "rise", "word", k)
    return ranked.select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "rank", "word", "count", "rise")


# --- deployable runs over a folder of tables ------------------------------------------

def run_keywords_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most telling words of every text file."""
    return keywords_per_file(read_table(spark, data_dir, "text_lines"))


def run_repeated_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two words in all text lines, repeated lines included."""
    return repeated_word_pairs(read_table(spark, data_dir, "text_lines"))


def run_trending_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that rose most in every hour of the topic."""
    return trending_words_per_hour(read_table(spark, data_dir, "messages"))


# --- expected results as DuckDB SQL ---------------------------------------------------

KEYWORDS_PER_FILE_DUCKDB = r"""
WITH lines AS (SELECT DISTINCT ON (file_path, "offset") file_path, body FROM text_lines),
counts AS (
  SELECT file_path, lower(w) AS word, count(*) AS "count"
  FROM (SELECT file_path, unnest(regexp_extract_all(body, '[\p{L}\p{N}_'']+')) AS w FROM lines) GROUP BY 1, 2),
scored AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counts),
rounded AS (
  SELECT *, round("count" * ln((SELECT count(DISTINCT file_path) FROM counts) / files), 6) AS score FROM scored)
SELECT file_path, CAST(rank AS INTEGER) AS rank, word, "count", files, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY score DESC, word) AS rank FROM rounded)
WHERE rank <= 10
"""

REPEATED_WORD_PAIRS_DUCKDB = r"""
WITH lines AS (SELECT regexp_extract_all(body, '[\p{L}\p{N}_'']+') AS w FROM text_lines),
words AS (SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM lines) GROUP BY 1),
pairs AS (
  SELECT first, second, count(*) AS "count"
  FROM (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM lines WHERE len(w) > 1) GROUP BY 1, 2)
SELECT first, second, "count",
       ("count" / (SELECT sum("count") FROM pairs))
       / ((a.n / (SELECT sum(n) FROM words)) * (b.n / (SELECT sum(n) FROM words))) AS lift
FROM pairs JOIN words a ON a.word = first JOIN words b ON b.word = second WHERE "count" > 1
"""

TRENDING_WORDS_PER_HOUR_DUCKDB = r"""
WITH words AS (
  SELECT time_bucket(INTERVAL 1 HOUR, publish_ts) AS hour,
         unnest(regexp_extract_all(TRY(decode(data)), '[A-Za-z'']+')) AS word FROM messages),
counts AS (SELECT hour, word, count(*) AS "count" FROM words GROUP BY 1, 2),
shares AS (SELECT *, "count" / sum("count") OVER (PARTITION BY hour) AS share FROM counts),
rises AS (
  SELECT now.hour, now.word, now."count", round(now.share - coalesce(past.share, 0), 9) AS rise
  FROM shares now LEFT JOIN shares past ON past.word = now.word AND past.hour = now.hour - INTERVAL 1 HOUR
  WHERE now.hour - INTERVAL 1 HOUR IN (SELECT hour FROM counts))
SELECT hour, CAST(rank AS INTEGER) AS rank, word, "count", rise FROM (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, word) AS rank FROM rises WHERE rise > 0)
WHERE rank <= 10
"""

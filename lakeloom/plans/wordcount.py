"""Word-frequency jobs over lines of text.

Every job is a function from a DataFrame of lines to a DataFrame of counts,
plus the sink step of the job. The ``run_*`` functions are the deployable
jobs: they read the ``text_lines`` table from a folder of tables, compute,
write to their sink and return what the sink holds.

All counting is one partial aggregation, one shuffle on the word and one
final aggregation; tokens are produced by built-in regular expressions, so
no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions import tokenizers as tok
from lakeloom.operators.records import (conform_schema, explode_tokens,
                                        filter_min_count)
from lakeloom.operators.relational import (count_by, length_histogram,
                                           sql_over, top_k)
from lakeloom.session import fresh_dir
from lakeloom.sinks.files import (read_count_lines, read_csv, read_run_stamped,
                                  write_count_lines, write_csv,
                                  write_run_stamped)
from lakeloom.sinks.tables import write_fanout, write_table_append
from lakeloom.sources.files import scan_text
from lakeloom.sources.tables import read_table

LINES_TABLE = "text_lines"
LINE_COL = "body"

LETTERS_SCHEMA = T.StructType([T.StructField("real_words", T.StringType()),
                               T.StructField("count", T.LongType())])
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("count", T.LongType())])
# Declared schema of the table the cleansed word count appends to.
CLEANSED_SINK_SCHEMA = T.StructType([T.StructField("body", T.StringType(), True),
                                     T.StructField("count", T.IntegerType(), True)])
RUN_STAMPED_SCHEMA = T.StructType([T.StructField("real_words", T.StringType()),
                                   T.StructField("count", T.LongType()),
                                   T.StructField("run", T.StringType())])

# SQL of the non-word word count; ``{pieces}`` is bound to a DataFrame with
# one row per piece in column ``key``.
NONWORD_COUNT_SQL = "SELECT key, COUNT(*) AS `count` FROM {pieces} GROUP BY key"

# Words that the frequent-items sketch tracks at most.
SKETCH_ITEMS = 65_536


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE).select(LINE_COL)


def _count(lines: DataFrame, col: str, rule: str, out: str) -> DataFrame:
    return count_by(explode_tokens(lines, col, rule, out), out)


# --- transforms -----------------------------------------------------------------------

def wordcount_letters(lines: DataFrame, col: str = "value") -> DataFrame:
    """First letter run of every space-separated piece, counted exactly."""
    return _count(lines, col, "letters", "real_words")


def wordcount_raw(lines: DataFrame, col: str = "value") -> DataFrame:
    """Pieces between single spaces, empty pieces and punctuation included."""
    return _count(lines, col, "space", "word")


def wordcount_unicode(lines: DataFrame, col: str = "value") -> DataFrame:
    """Runs of Unicode letters, numbers, underscore and apostrophe."""
    return _count(lines, col, "unicode", "word")


def wordcount_upper_repeated(lines: DataFrame, col: str = "value",
                             min_count: int = 2) -> DataFrame:
    """Upper-cased Unicode tokens seen at least ``min_count`` times.

    Upper-casing happens before counting, so 'Ab' and 'aB' count together;
    the count filter stays after the aggregate.
    """
    tokens = explode_tokens(lines, col, "unicode", "word")
    counts = count_by(tokens.select(F.upper("word").alias("word")), "word")
    return filter_min_count(counts, min_count)


def nonword_pieces(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per piece of the non-word split, in column ``key``."""
    return explode_tokens(lines, col, "nonword", "key")


def wordcount_nonword_sql(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-word-split pieces counted by a SQL ``GROUP BY`` (empty pieces kept)."""
    pieces = nonword_pieces(lines, col)
    return sql_over(lines.sparkSession, NONWORD_COUNT_SQL, pieces=pieces)


def wordcount_cleansed(lines: DataFrame, col: str = "value") -> DataFrame:
    """Whitespace pieces, lower-cased, kept when holding an ASCII word char.

    Counts are narrowed to 32-bit integers for the sink; an overflow fails
    the run rather than writing a wrong number.
    """
    counts = _count(lines, col, "cleansed", "body")
    return conform_schema(counts, CLEANSED_SINK_SCHEMA)


def top_words(lines: DataFrame, col: str = "value", k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-word pieces, ranked, ties by key."""
    return top_k(wordcount_nonword_sql(lines, col), "count", "key", k)


def word_length_histogram(lines: DataFrame, col: str = "value") -> DataFrame:
    """Pieces of the non-word split per length in code points."""
    return length_histogram(nonword_pieces(lines, col), "key")


def tokenizer_comparison(lines: DataFrame, col: str = "value") -> DataFrame:
    """Distinct words and token totals under each tokenization rule.

    One scan feeds all six rules: every line becomes six ``(rule, tokens)``
    rows and then one row per token, counted per (rule, token) with partial
    aggregation and summed per rule. The cleansing rule's lower-casing and
    keep-test are applied as row expressions after the explode.
    """
    arrays = []
    for rule, tokenize in tok.TOKENIZERS.items():
        tokens = (F.regexp_extract_all(F.col(col), F.lit(tok.NON_WHITESPACE_RUN), 0)
                  if rule == "cleansed" else tokenize(col))
        arrays.append(F.struct(F.lit(rule).alias("tokenizer"), tokens.alias("tokens")))
    per_rule = lines.select(F.explode(F.array(*arrays)).alias("r"))
    tokens = per_rule.select("r.tokenizer", F.explode("r.tokens").alias("token"))
    cleansed = F.col("tokenizer") == "cleansed"
    lowered = F.when(cleansed, F.lower("token")).otherwise(F.col("token"))
    tokens = tokens.withColumn("token", lowered)
    tokens = tokens.where(~cleansed | F.col("token").rlike(tok.ASCII_WORD_CHAR))
    per_token = tokens.groupBy("tokenizer", "token").agg(F.count(F.lit(1)).alias("n"))
    return per_token.groupBy("tokenizer").agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.sum("n").cast("bigint").alias("tokens"))


def approx_top_words(lines: DataFrame, col: str = "value",
                     threshold: float = 0.001) -> DataFrame:
    """Words with at least ``threshold`` of all tokens, with estimated counts.

    Spark's frequent-items sketch keeps at most ``SKETCH_ITEMS`` words per
    partition and merges them. Its estimates are off by at most about
    ``3.5 / SKETCH_ITEMS`` of all tokens, far below the threshold. At most
    ``1 / threshold`` words can reach the threshold, and twice as many are asked for.
    """
    tokens = explode_tokens(lines, col, "unicode", "word")
    asked = min(SKETCH_ITEMS, round(2 / threshold))
    top = tokens.agg(F.expr(f"approx_top_k(word, {asked}, {SKETCH_ITEMS})").alias("top"),
                     F.count(F.lit(1)).alias("n"))
    return (top.select("n", F.inline("top")).where(F.col("count") >= threshold * F.col("n"))
            .select(F.col("item").alias("word"), F.col("count").alias("approx_count")))


# --- jobs -----------------------------------------------------------------------------

def wordcount_letters_files(spark: SparkSession, input_path: str,
                            output_path: str) -> DataFrame:
    """Daily letter word count: text files in, header CSV parts out."""
    counts = wordcount_letters(scan_text(spark, input_path))
    write_csv(counts, output_path)
    return read_csv(spark, output_path, LETTERS_SCHEMA)


def wordcount_raw_files(spark: SparkSession, input_path: str,
                        output_path: str) -> DataFrame:
    """Single-space piece count: text files in, header CSV parts out."""
    counts = wordcount_raw(scan_text(spark, input_path))
    write_csv(counts, output_path)
    return read_csv(spark, output_path, WORD_COUNT_SCHEMA)


def wordcount_unicode_files(spark: SparkSession, input_path: str,
                            output_path: str) -> DataFrame:
    """Unicode word count: text files in, sharded 'word: count' lines out."""
    counts = wordcount_unicode(scan_text(spark, input_path))
    write_count_lines(counts, output_path, "word")
    return read_count_lines(spark, output_path, "word")


def wordcount_nonword_sql_files(spark: SparkSession, input_path: str,
                                output_path: str) -> DataFrame:
    """SQL word count over non-word pieces: text files in, 'key: count' lines out."""
    counts = wordcount_nonword_sql(scan_text(spark, input_path))
    write_count_lines(counts, output_path, "key")
    return read_count_lines(spark, output_path, "key")


def wordcount_upper_repeated_files(spark: SparkSession, input_path: str, text_path: str,
                                   table: str | None = None,
                                   table_path: str | None = None) -> DataFrame:
    """Upper-cased repeated words of text files, to text lines and a table."""
    counts = wordcount_upper_repeated(scan_text(spark, input_path))
    write_upper_repeated(counts, text_path, table=table, table_path=table_path)
    return read_count_lines(spark, text_path, "word")


def wordcount_cleansed_files(spark: SparkSession, input_path: str,
                             table: str | None = None,
                             table_path: str | None = None) -> DataFrame:
    """Cleansed word count of text files appended to a table (32-bit counts)."""
    counts = wordcount_cleansed(scan_text(spark, input_path))
    write_table_append(counts, name=table, path=table_path, schema=CLEANSED_SINK_SCHEMA)
    return counts


def write_upper_repeated(counts: DataFrame, text_path: str,
                         table: str | None = None,
                         table_path: str | None = None) -> None:
    """Send the same rows to 'WORD: count' text parts and an appended table."""
    write_fanout(counts, [
        lambda d: write_count_lines(d, text_path, "word"),
        lambda d: write_table_append(d, name=table, path=table_path,
                                     schema=WORD_COUNT_SCHEMA),
    ])


def default_run_stamp(now: dt.datetime | None = None) -> str:
    """The run stamp 'yyyyMMdd-HHmmss' of a scheduled run starting now (UTC)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%d-%H%M%S")


# --- deployable runs over a folder of tables ------------------------------------------

def run_wordcount_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter word count of all lines, written as header CSV and read back."""
    out = fresh_dir(spark, "wordcount_letters")
    write_csv(wordcount_letters(_lines(spark, data_dir), LINE_COL), out)
    return read_csv(spark, out, LETTERS_SCHEMA)


def run_wordcount_raw_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space piece count, written as header CSV and read back."""
    out = fresh_dir(spark, "wordcount_raw_split")
    write_csv(wordcount_raw(_lines(spark, data_dir), LINE_COL), out)
    return read_csv(spark, out, WORD_COUNT_SCHEMA)


def run_wordcount_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unicode word count written as 'word: count' lines and read back."""
    out = fresh_dir(spark, "wordcount_unicode")
    write_count_lines(wordcount_unicode(_lines(spark, data_dir), LINE_COL), out, "word")
    return read_count_lines(spark, out, "word")


def run_wordcount_upper_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased repeated words to text parts and an appended table."""
    base = fresh_dir(spark, "wordcount_upper_repeated")
    counts = wordcount_upper_repeated(_lines(spark, data_dir), LINE_COL)
    write_upper_repeated(counts, f"{base}/text", table_path=f"{base}/table")
    return spark.read.parquet(f"{base}/table")


def run_wordcount_nonword_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL word count over non-word pieces, as 'key: count' lines."""
    out = fresh_dir(spark, "wordcount_nonword_sql")
    counts = wordcount_nonword_sql(_lines(spark, data_dir), LINE_COL)
    write_count_lines(counts, out, "key")
    return read_count_lines(spark, out, "key")


def run_wordcount_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed word count appended to a table with 32-bit counts."""
    out = fresh_dir(spark, "wordcount_cleansed")
    counts = wordcount_cleansed(_lines(spark, data_dir), LINE_COL)
    write_table_append(counts, path=out, schema=CLEANSED_SINK_SCHEMA)
    return spark.read.parquet(out)


def run_wordcount_run_stamped(spark: SparkSession, data_dir: str,
                              run_stamp: str | None = None) -> DataFrame:
    """Letter word count kept under the folder of its run stamp."""
    stamp = run_stamp or default_run_stamp()
    root = fresh_dir(spark, "wordcount_run_stamped")
    counts = wordcount_letters(_lines(spark, data_dir), LINE_COL)
    write_run_stamped(counts, root, stamp)
    runs = read_run_stamped(spark, root, RUN_STAMPED_SCHEMA)
    return runs.where(F.col("run") == stamp).select("run", "real_words", "count")


def run_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent non-word pieces."""
    return top_words(_lines(spark, data_dir), LINE_COL)


def run_word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of non-word piece lengths."""
    return word_length_histogram(_lines(spark, data_dir), LINE_COL)


def run_tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words and totals under the six tokenization rules."""
    return tokenizer_comparison(_lines(spark, data_dir), LINE_COL)


def run_approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words (at least 0.1% of tokens) with estimated counts."""
    return approx_top_words(_lines(spark, data_dir), LINE_COL)


# --- expected results as DuckDB SQL over the ``text_lines`` table ---------------------
# Each statement states independently what one job returns; the tests run it
# in DuckDB and compare the rows.

LETTER_WORD_COUNTS_DUCKDB = r"""
WITH parts AS (SELECT unnest(string_split(body, ' ')) AS part FROM text_lines),
     words AS (SELECT regexp_extract(part, '(\p{L}+)', 1) AS real_words FROM parts)
SELECT real_words, count(*) AS "count" FROM words WHERE real_words <> '' GROUP BY 1
"""

SPACE_PIECE_COUNTS_DUCKDB = r"""
SELECT part AS word, count(*) AS "count"
FROM (SELECT unnest(string_split(body, ' ')) AS part FROM text_lines) GROUP BY 1
"""

UNICODE_WORD_COUNTS_DUCKDB = r"""
SELECT w AS word, count(*) AS "count"
FROM (SELECT unnest(regexp_extract_all(body, '[\p{L}\p{N}_'']+')) AS w FROM text_lines)
GROUP BY 1
"""

UPPER_REPEATED_WORD_COUNTS_DUCKDB = r"""
SELECT upper(replace(w, 'ß', 'SS')) AS word, count(*) AS "count"
FROM (SELECT unnest(regexp_extract_all(body, '[\p{L}\p{N}_'']+')) AS w FROM text_lines)
GROUP BY 1 HAVING count(*) > 1
"""

NONWORD_PIECE_COUNTS_DUCKDB = r"""
SELECT k AS "key", count(*) AS "count"
FROM (SELECT unnest(regexp_split_to_array(body, '[^\p{L}\p{N}_]+')) AS k FROM text_lines)
GROUP BY 1
"""

CLEANSED_PIECE_COUNTS_DUCKDB = r"""
SELECT p AS body, CAST(count(*) AS INTEGER) AS "count"
FROM (SELECT lower(unnest(regexp_extract_all(body, '[^ \t\n\v\f\r]+'))) AS p FROM text_lines)
WHERE regexp_matches(p, '[A-Za-z0-9_]')
GROUP BY 1
"""

TOP_NONWORD_PIECES_DUCKDB = r"""
WITH counts AS (
  SELECT k AS "key", count(*) AS "count"
  FROM (SELECT unnest(regexp_split_to_array(body, '[^\p{L}\p{N}_]+')) AS k FROM text_lines)
  GROUP BY 1)
SELECT "key", "count", CAST(row_number() OVER (ORDER BY "count" DESC, "key") AS INTEGER) AS rank
FROM counts ORDER BY "count" DESC, "key" LIMIT 100
"""

NONWORD_PIECE_LENGTHS_DUCKDB = r"""
SELECT CAST(length(k) AS INTEGER) AS "key", count(*) AS "count"
FROM (SELECT unnest(regexp_split_to_array(body, '[^\p{L}\p{N}_]+')) AS k FROM text_lines)
GROUP BY 1
"""

TOKENIZER_TOTALS_DUCKDB = r"""
WITH t AS (
  SELECT 'space' AS tokenizer, unnest(string_split(body, ' ')) AS token FROM text_lines
  UNION ALL
  SELECT 'letters', w FROM (
    SELECT regexp_extract(unnest(string_split(body, ' ')), '(\p{L}+)', 1) AS w FROM text_lines)
  WHERE w <> ''
  UNION ALL
  SELECT 'unicode', unnest(regexp_extract_all(body, '[\p{L}\p{N}_'']+')) FROM text_lines
  UNION ALL
  SELECT 'nonword', unnest(regexp_split_to_array(body, '[^\p{L}\p{N}_]+')) FROM text_lines
  UNION ALL
  SELECT 'ascii', unnest(regexp_extract_all(body, '[A-Za-z'']+')) FROM text_lines
  UNION ALL
  SELECT 'cleansed', p FROM (
    SELECT lower(unnest(regexp_extract_all(body, '[^ \t\n\v\f\r]+'))) AS p FROM text_lines)
  WHERE regexp_matches(p, '[A-Za-z0-9_]'))
SELECT tokenizer, count(DISTINCT token) AS distinct_words, count(*) AS tokens
FROM t GROUP BY 1
"""

import pytest

from lakeloom.plans import wordcount as wc
from tests.oracle import assert_same_rows

CASES = [
    (wc.run_wordcount_letters, wc.LETTER_WORD_COUNTS_DUCKDB),
    (wc.run_wordcount_raw_split, wc.SPACE_PIECE_COUNTS_DUCKDB),
    (wc.run_wordcount_unicode, wc.UNICODE_WORD_COUNTS_DUCKDB),
    (wc.run_wordcount_upper_repeated, wc.UPPER_REPEATED_WORD_COUNTS_DUCKDB),
    (wc.run_wordcount_nonword_sql, wc.NONWORD_PIECE_COUNTS_DUCKDB),
    (wc.run_wordcount_cleansed, wc.CLEANSED_PIECE_COUNTS_DUCKDB),
    (wc.run_top_words, wc.TOP_NONWORD_PIECES_DUCKDB),
    (wc.run_word_length_histogram, wc.NONWORD_PIECE_LENGTHS_DUCKDB),
    (wc.run_tokenizer_comparison, wc.TOKENIZER_TOTALS_DUCKDB),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, run, sql, level):
    data_dir = f"{data_root}/{level}"
    assert_same_rows(run(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("rule, build", [
    ("letters", wc.wordcount_letters), ("space", wc.wordcount_raw),
    ("unicode", wc.wordcount_unicode), ("nonword", wc.wordcount_nonword_sql),
    ("cleansed", wc.wordcount_cleansed)])
def test_counts_sum_to_tokens_and_ignore_partitioning(spark, sf0001, rule, build):
    from pyspark.sql import functions as F

    from lakeloom.operators.records import explode_tokens

    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet").select("body")
    tokens = explode_tokens(lines, "body", rule, "t").count()
    one = build(lines, "body")
    other = build(lines.repartition(7).sortWithinPartitions(F.rand(3)), "body")
    assert one.agg(F.sum("count")).first()[0] == tokens
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))

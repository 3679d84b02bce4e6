"""Frequent words against exact counts."""

import pytest

from lakeloom.plans import wordcount as wc
from tests.oracle import duck_rows


@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_frequent_words_are_complete_and_close(spark, data_root, level):
    data_dir = f"{data_root}/{level}"
    frequent = wc.run_approx_top_words(spark, data_dir)
    assert "Python" not in frequent._jdf.queryExecution().executedPlan().toString()
    got = {r.word: r.approx_count for r in frequent.collect()}
    exact = dict(duck_rows(wc.UNICODE_WORD_COUNTS_DUCKDB, data_dir))
    n = sum(exact.values())
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(abs(exact[w] - c) <= 0.0001 * n for w, c in got.items())

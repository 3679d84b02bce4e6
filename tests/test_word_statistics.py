"""Keywords, phrases and trends, against SQL and on small made-up texts."""

import datetime as dt
import math

import pytest
from lakeloom.plans import word_statistics as ws


def test_keywords_break_ties_by_word(spark):
    lines = spark.createDataFrame([("a", 0, "Fog fog common ale"), ("a", 0, "Fog fog common ale"), ("b", 0, "common")],
                                  "file_path string, offset long, body string")
    rows = [tuple(r) for r in ws.keywords_per_file(lines, k=2).orderBy("file_path", "rank").collect()]
    assert rows == [("a", 1, "fog", 2, 1, round(2 * math.log(2), 6)), ("a", 2, "ale", 1, 1, round(math.log(2), 6)),
                    ("b", 1, "common", 1, 2, 0.0)]


def test_pairs_stay_within_lines(spark):
    lines = spark.createDataFrame([("x y, x",), ("y x y",), ("x",), ("",)], "body string")
    rows = {(r.first, r.second): (r["count"], r.lift) for r in ws.repeated_word_pairs(lines).collect()}
    # Four pairs and seven words: x four times, y three times.
    assert rows == {("x", "y"): (2, pytest.approx(2 / 4 / (4 / 7 * 3 / 7))),
                    ("y", "x"): (2, pytest.approx(2 / 4 / (4 / 7 * 3 / 7)))}


def test_an_hour_after_a_gap_has_no_trends(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    texts = [(0, b"a a b"), (1, b"b c"), (1, b"\xff"), (3, b"a")]
    messages = spark.createDataFrame([(start + dt.timedelta(hours=h, minutes=5), bytearray(t)) for h, t in texts],
                                     "publish_ts timestamp, data binary")
    rows = ws.trending_words_per_hour(messages).orderBy("hour", "rank").collect()
    assert [(r.hour.hour, r["rank"], r.word, r["count"], r.rise) for r in rows] == [
        (1, 1, "c", 1, 0.5), (1, 2, "b", 1, 0.166666667)]

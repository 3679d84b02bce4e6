"""Hand-written edge cases for tokenizers, CSV parsing, decoding and offsets."""

import base64
import csv
import json

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeloom.functions import tokenizers as tok
from lakeloom.functions.csv_records import raw_fields, decode_field
from lakeloom.functions.decoding import decode_utf8, is_valid_utf8
from lakeloom.functions.text import format_utc, utc_date
from lakeloom.operators.records import (apply_error_policy, drop_rows_matching,
                                        explode_tokens, parse_csv_records,
                                        parse_csv_with_header)
from lakeloom.sources.files import scan_text_offsets

MAIN_EXAMPLE = "Don't  stop-me, Żółć 42 a_b ß!"
EXPECTED = {
    MAIN_EXAMPLE: {
        "space": ["Don't", "", "stop-me,", "Żółć", "42", "a_b", "ß!"],
        "letters": ["Don", "stop", "Żółć", "a", "ß"],
        "unicode": ["Don't", "stop", "me", "Żółć", "42", "a_b", "ß"],
        "nonword": ["Don", "t", "stop", "me", "Żółć", "42", "a_b", "ß", ""],
        "ascii": ["Don't", "stop", "me", "a", "b"],
        "cleansed": ["don't", "stop-me,", "42", "a_b"],
    },
    "": {"space": [""], "letters": [], "unicode": [], "nonword": [""],
         "ascii": [], "cleansed": []},
    " -- żółć": {"space": ["", "--", "żółć"], "letters": ["żółć"], "unicode": ["żółć"],
                 "nonword": ["", "żółć"], "ascii": [], "cleansed": []},
}


def tokens_of(spark, texts, rule):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    rows = df.select("i", tok.TOKENIZERS[rule]("line").alias("t")).orderBy("i").collect()
    return [list(r.t) for r in rows]


@pytest.mark.parametrize("rule", list(tok.TOKENIZERS))
def test_golden_tokens(spark, rule):
    texts = list(EXPECTED)
    assert tokens_of(spark, texts, rule) == [EXPECTED[t][rule] for t in texts]


@pytest.mark.parametrize("rule", list(tok.TOKENIZERS))
def test_exploded_tokens_equal_arrays(spark, rule):
    df = spark.createDataFrame([(t,) for t in EXPECTED], "line string")
    got = sorted(r.word for r in explode_tokens(df, "line", rule).collect())
    assert got == sorted(w for t in EXPECTED for w in EXPECTED[t][rule])


# Made-up characters for the property test: ASCII, Polish and German letters,
# a decomposed accent, digits, separators, punctuation and an emoji.
ALPHABET = list("abcXYZ żółćŻß'_-,.!\t09") + ["é", " ", "\U0001F600", "\r"]


def python_tokens(text, rule):
    if rule == "space":
        return text.split(" ")
    if rule == "letters":
        words = [regex.search(r"\p{L}+", p) for p in text.split(" ")]
        return [m.group(0) for m in words if m]
    if rule == "unicode":
        return regex.findall(r"[\p{L}\p{N}_']+", text)
    if rule == "nonword":
        return regex.split(r"[^\p{L}\p{N}_]+", text)
    if rule == "ascii":
        return regex.findall(r"[A-Za-z']+", text)
    pieces = [p.lower() for p in regex.split(r"[ \t\n\x0b\f\r]+", text) if p]
    return [p for p in pieces if regex.search(r"[A-Za-z0-9_]", p)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join),
                min_size=1, max_size=40))
def test_tokenizers_agree_with_python(spark, texts):
    for rule in tok.TOKENIZERS:
        assert tokens_of(spark, texts, rule) == [python_tokens(t, rule) for t in texts], rule


# Made-up CSV lines covering quoting corner cases.
CSV_LINES = ['1,Ann,"Lee, ""Jr""",a@x,b@x,developer', "2,Bo,Ng,a@x,b@x,", ",,",
             '"a,b",c', '"ab"cd"e,f', '"open,quote', 'ab"c,d', ' "q",x', '"ab""',
             '"ab""",z', "x3,Cy,Oh,a@x,b@x,doctor", "4,Di,Wu", '""', 'x,"']


def test_csv_fields_agree_with_python_csv(spark):
    df = spark.createDataFrame([(line,) for line in CSV_LINES], "line string")
    got = df.select("line", F.transform(raw_fields("line"), decode_field).alias("f")).collect()
    for row in got:
        assert list(row.f) == next(csv.reader([row.line])), row.line


def test_parse_csv_records_policies(spark):
    df = spark.createDataFrame([(line,) for line in CSV_LINES], "line string")
    names = ["id", "firstname", "lastname", "email", "email2", "profession"]
    kept = parse_csv_records(df, "line", names).collect()
    assert len(kept) == sum(len(next(csv.reader([x]))) == 6 for x in CSV_LINES)
    assert any(r.lastname == 'Lee, "Jr"' for r in kept)
    assert any(r.profession == "" for r in kept)
    with pytest.raises(Exception):
        parse_csv_records(df, "line", names, policy="fail").collect()


def test_parse_csv_with_header_drops_every_header(spark):
    header = "id,firstname,lastname,email,email2,profession"
    lines = [header, "1,A,B,c,d,e", header, "2,F,G,h,,j"]
    df = spark.createDataFrame([(x,) for x in lines], "body string")
    rows = parse_csv_with_header(df, "body", header).orderBy("id").collect()
    assert [(r.id, r.email2, r._fields) for r in rows] == [("1", "d", 6), ("2", "", 6)]


def test_error_policy_fail_raises_only_when_flagged(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert apply_error_policy(df, F.col("x") > 5, "fail").count() == 2
    with pytest.raises(Exception):
        apply_error_policy(df, F.col("x") > 1, "fail").count()


def test_drop_rows_matching_whole_value(spark):
    df = spark.createDataFrame([("--",), ("a-",), (None,), ("",)], "b string")
    kept = [r.b for r in drop_rows_matching(df, "b", r"\W+").collect()]
    assert sorted(kept, key=str) == sorted(["a-", None, ""], key=str)


UTF8_CASES = [b"", b"abc", b"\xc0\x80", b"\xed\xa0\x80", b"\x80", b"\xe2\x82",
              b"\xf4\x90\x80\x80", "żółć".encode(), b"\xf0\x9f\x98\x80"]


def test_utf8_validation_agrees_with_python(spark):
    df = spark.createDataFrame([(c,) for c in UTF8_CASES], "data binary")
    rows = df.select("data", is_valid_utf8("data").alias("ok"),
                     decode_utf8("data").alias("text")).collect()
    for r in rows:
        try:
            want = bytes(r.data).decode("utf-8")
        except UnicodeDecodeError:
            want = None
        assert r.ok == (want is not None)
        assert r.text == want


def test_utc_rendering_ignores_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP '2026-03-02 00:00:30 UTC' AS ts")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(format_utc("ts").alias("t"), utc_date("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.t == "2026-03-02 00:00:30.000000 UTC"
    assert str(row.d) == "2026-03-02"


def test_offsets_of_mixed_line_ends(spark, tmp_path):
    (tmp_path / "f.txt").write_bytes("żó\r\nab\n\nc".encode())
    (tmp_path / "g.txt").write_bytes(b"x\ny\n")
    rows = scan_text_offsets(spark, str(tmp_path)).collect()
    got = sorted((r.file_path.rsplit("/", 1)[1], r.offset, r.body) for r in rows)
    assert got == [("f.txt", 0, "żó"), ("f.txt", 6, "ab"), ("f.txt", 9, ""),
                   ("f.txt", 10, "c"), ("g.txt", 0, "x"), ("g.txt", 2, "y")]


def test_offsets_of_edge_files(spark, tmp_path):
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "nl.txt").write_bytes(b"\n")
    (tmp_path / "noend.txt").write_bytes(b"ab\ncd")
    rows = scan_text_offsets(spark, str(tmp_path)).collect()
    got = sorted((r.file_path.rsplit("/", 1)[1], r.offset, r.body) for r in rows)
    assert got == [("nl.txt", 0, ""), ("noend.txt", 0, "ab"), ("noend.txt", 3, "cd")]


# Made-up CSV fragments: separators, quotes, spaces and letters in any order.
CSV_ALPHABET = list('ab,," "  ') + ['""', '",', ',"']


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(CSV_ALPHABET), min_size=1, max_size=12).map("".join),
                min_size=1, max_size=50))
def test_csv_cutting_agrees_with_python_csv(spark, lines):
    lines = [x for x in lines if "\r" not in x and "\n" not in x]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = df.select("i", F.transform(raw_fields("line"), decode_field).alias("f")) \
        .orderBy("i").collect()
    for row, line in zip(got, lines):
        assert list(row.f) == next(csv.reader([line])), line

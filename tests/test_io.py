"""Sources and sinks: round trips, write-twice behaviour and reruns."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.plans import messages as ms
from lakeloom.plans import users as us
from lakeloom.plans import wordcount as wc
from lakeloom.session import passing_steps, shared_dir
from lakeloom.sinks.files import (read_csv,
                                  write_csv_single, write_run_stamped)
from lakeloom.sources.files import (scan_csv_header, scan_csv_typed, scan_partition,
                                    scan_text, scan_text_recursive,
                                    scan_text_skip_header)
from lakeloom.sources.tables import inline_table, read_table
from tests.oracle import duck_rows, normalized

WORDS = T.StructType([T.StructField("word", T.StringType()),
                      T.StructField("count", T.LongType())])


@pytest.fixture
def words(spark):
    return spark.createDataFrame([("a", 1), ("b", 2), ("", 3)], WORDS)


def test_single_csv_round_trip_keeps_null_and_empty(spark, tmp_path):
    # Made-up users with awkward values.
    rows = [(1, None, "", " lead", "trail ", 'q"q'), (2, "a,b", "żółć", None, "x", "")]
    schema = us.USERS_SCHEMA
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "csv")
    write_csv_single(df, out)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 1
    assert normalized(read_csv(spark, out, schema).collect()) == normalized(rows)


def test_run_stamped_rerun_replaces_only_its_folder(spark, words, tmp_path):
    root = str(tmp_path / "runs")
    write_run_stamped(words, root, "20260301-010000")
    write_run_stamped(words, root, "20260302-010000")
    write_run_stamped(words.limit(1), root, "20260302-010000")
    back = spark.read.parquet(root)
    per_run = {r.run: r.n for r in back.groupBy("run").agg(F.count("*").alias("n")).collect()}
    assert per_run == {"20260301-010000": 3, "20260302-010000": 1}


def test_text_sources(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "b").mkdir()
    (tmp_path / "a" / "f1.txt").write_text("head\nx\n\ny\n")
    (tmp_path / "a" / "b" / "f2.txt").write_text("head2\r\nz\r\n")
    assert sorted(r.value for r in scan_text(spark, str(tmp_path / "a" / "f1.txt")).collect()) \
        == ["", "head", "x", "y"]
    skipped = scan_text_skip_header(spark, [str(tmp_path / "a" / "f1.txt"),
                                            str(tmp_path / "a" / "b" / "f2.txt")])
    assert sorted(r.value for r in skipped.collect()) == ["x", "y", "z"]
    deep = scan_text_recursive(spark, str(tmp_path / "a"))
    assert sorted(r.value for r in deep.collect()) == ["", "head", "head2", "x", "y", "z"]


def test_csv_sources_and_partition_pruning(spark, tmp_path):
    root = tmp_path / "users"
    for version, day in [(1, "20260302"), (1, "20260303"), (2, "20260302")]:
        folder = root / f"version={version}" / f"data_time={day}"
        folder.mkdir(parents=True)
        (folder / "users.csv").write_text(f"id,city\n{version}{day[-1]},\"A, B\"\n")
    df = scan_csv_header(spark, str(root))
    picked = scan_partition(df, version=1, data_time=20260302)
    assert [(r.id, r.city) for r in picked.collect()] == [("12", "A, B")]
    plan = picked._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(version" in plan and "(data_time" in plan
    typed = scan_csv_typed(spark, str(root / "version=1" / "data_time=20260303"),
                           T.StructType([T.StructField("id", T.IntegerType()),
                                         T.StructField("city", T.StringType())]))
    assert [tuple(r) for r in typed.collect()] == [(13, "A, B")]


def test_inline_table(spark, sf0001):
    rows = read_table(spark, sf0001, "profession_map").collect()
    df = inline_table(spark, {r.key: r.value for r in rows})
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, rows))


def test_upsert_rerun_changes_nothing(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "user_csv_lines")
    path = str(tmp_path / "users")
    first = normalized(us.upsert_users(spark, lines, path).collect())
    again = normalized(us.upsert_users(spark, lines, path).collect())
    assert first == again
    assert first == normalized(duck_rows(us.USERS_UPSERT_LATEST_DUCKDB, sf0001))


def test_upsert_updates_and_inserts(spark, tmp_path):
    path = str(tmp_path / "users")
    header = "id,firstname,lastname,email,email2,profession"

    def lines(day, bodies):
        return spark.createDataFrame(
            [(f"u/{day}.csv", 1, day, i * 10, b) for i, b in enumerate([header] + bodies)],
            "file_path string, version int, data_time string, offset long, body string")

    us.upsert_users(spark, lines("20260302", ["1,A,B,c,d,old", "2,X,Y,z,,keep"]), path)
    got = us.upsert_users(spark, lines("20260303", ["1,A,B,c,d,new", "3,N,M,o,,added"]), path)
    assert sorted((r.id, r.profession) for r in got.collect()) == \
        [(1, "new"), (2, "keep"), (3, "added")]


def test_day_merge_reruns_replace_contribution(spark, sf0001, tmp_path):
    messages = read_table(spark, sf0001, "messages")
    days = [r[0].isoformat() for r in
            messages.select(ms.utc_date("publish_ts")).distinct().collect()]
    contrib, totals = str(tmp_path / "c"), str(tmp_path / "t")
    for day in sorted(days, reverse=True):
        ms.merge_day_counts(spark, messages, [day], contrib, totals)
    result = ms.merge_day_counts(spark, messages, [days[0]], contrib, totals)
    assert normalized(result.collect()) == normalized(duck_rows(ms.WORD_TOTALS_DUCKDB, sf0001))


def test_run_stamped_job_uses_given_stamp(spark, sf0001):
    df = wc.run_wordcount_run_stamped(spark, sf0001, run_stamp="20260309-010000")
    assert {r.run for r in df.select("run").distinct().collect()} == {"20260309-010000"}
    assert normalized(df.select("real_words", "count").collect()) == \
        normalized(duck_rows(wc.LETTER_WORD_COUNTS_DUCKDB, sf0001))
    assert wc.default_run_stamp(dt.datetime(2026, 3, 9, 1, 2, 3)) == "20260309-010203"


def test_command_line_word_count(spark, tmp_path):
    from lakeloom.__main__ import main

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("Ala ma kota\nkota ma Ala 2x\n")
    out = str(tmp_path / "out")
    main(["letters", str(tmp_path / "in" / "*.txt"), out])
    back = read_csv(spark, out, wc.LETTERS_SCHEMA)
    assert sorted((r.real_words, r["count"]) for r in back.collect()) == \
        [("Ala", 2), ("kota", 2), ("ma", 2), ("x", 1)]


def test_file_to_file_word_counts(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Made-up text with mixed case, punctuation and a repeated word.
    (tmp_path / "in" / "a.txt").write_text("Ala ma kota, ALA!\n--\n")
    src = str(tmp_path / "in")
    nonword = wc.wordcount_nonword_sql_files(spark, src, str(tmp_path / "nw"))
    assert sorted((r.key, r["count"]) for r in nonword.collect()) == \
        [("", 3), ("ALA", 1), ("Ala", 1), ("kota", 1), ("ma", 1)]
    upper = wc.wordcount_upper_repeated_files(spark, src, str(tmp_path / "up"),
                                              table_path=str(tmp_path / "up_table"))
    assert [(r.word, r["count"]) for r in upper.collect()] == [("ALA", 2)]
    assert spark.read.parquet(str(tmp_path / "up_table")).count() == 1
    wc.wordcount_cleansed_files(spark, src, table_path=str(tmp_path / "cl"))
    wc.wordcount_cleansed_files(spark, src, table_path=str(tmp_path / "cl"))
    cleansed = spark.read.parquet(str(tmp_path / "cl"))
    assert cleansed.schema["count"].dataType == T.IntegerType()
    assert sorted((r.body, r["count"]) for r in cleansed.collect()) == \
        sorted([("ala", 1), ("ma", 1), ("kota,", 1), ("ala!", 1)] * 2)


def test_passing_steps_are_removed_with_nothing_else(spark):
    def listed():
        return set(os.listdir(shared_dir(spark).removeprefix("file:")))

    before = listed()
    with passing_steps(spark) as keep:
        kept = keep(spark.range(5).where("id > 2"))
        assert sorted(row.id for row in kept.collect()) == [3, 4]
        assert len(listed() - before) == 1
    assert listed() == before

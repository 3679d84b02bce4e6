"""Shape of the physical plans: no Python in the hot path, one shuffle per
count, pushdown, pre-shuffle group limits and broadcasts where intended."""
from lakeloom.plans import messages as ms
from lakeloom.plans import users as us
from lakeloom.plans import word_statistics as ws
from lakeloom.plans import wordcount as wc


def plan_of(df) -> str:
    """The physical plan with its exchanges, before adaptive re-planning."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_counts_stay_in_the_jvm_with_one_aggregate_shuffle(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet").select("body")
    for build in (wc.wordcount_letters, wc.wordcount_raw, wc.wordcount_unicode,
                  wc.wordcount_nonword_sql, wc.wordcount_cleansed):
        plan = plan_of(build(lines, "body"))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert plan.count("Exchange hashpartitioning") == 1
        assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    plan = plan_of(wc.wordcount_letters(lines, "body"))
    assert "ReadSchema: struct<body:string>" in plan


def test_keywords_cut_the_text_into_words_once(spark, sf001):
    plan = plan_of(ws.run_keywords_per_file(spark, sf001))
    assert plan.count("Generate explode") == 1
    assert plan.count("Exchange hashpartitioning(word") == 1


def test_top_word_per_window_combines_partially(spark, sf001):
    plan = plan_of(ms.run_top_word_per_window(spark, sf001))
    assert "partial_min" in plan and "Window [" not in plan


def test_day_filter_is_pushed_to_the_scan(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/user_csv_lines.parquet")
    plan = plan_of(us.profession_city_counts(lines, spark.read.parquet(f"{sf001}/cities.parquet")))
    assert "PushedFilters: [IsNotNull(version), IsNotNull(data_time), EqualTo(version,1)" in plan


def test_dictionary_lookup_is_broadcast(spark, sf001):
    plan = plan_of(us.run_users_profession_translated(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_late_report_has_no_unpartitioned_window_over_rows(spark, sf001):
    df = ms.run_late_message_report(spark, sf001)
    plan = plan_of(df)
    # The only window without partitioning runs over per-block summaries.
    assert plan.count("Window [") == 2
    assert "partial_max" in plan

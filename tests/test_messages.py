import pandas as pd
import pytest

from lakeloom.plans import messages as ms
from lakeloom.sources.tables import table_path
from tests.oracle import assert_same_rows, normalized

CASES = [
    (ms.run_window_counts_backfill, ms.WINDOW_WORD_COUNTS_DUCKDB),
    (ms.run_messages_per_window, ms.MESSAGES_PER_WINDOW_DUCKDB),
    (ms.run_undecodable_payloads, ms.UNDECODABLE_PAYLOADS_DUCKDB),
    (ms.run_top_word_per_window, ms.TOP_WORD_PER_WINDOW_DUCKDB),
    (ms.run_message_word_totals_merge, ms.WORD_TOTALS_DUCKDB),
    (ms.run_late_message_report, ms.LATE_MESSAGES_DUCKDB),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, run, sql, level):
    data_dir = f"{data_root}/{level}"
    assert_same_rows(run(spark, data_dir), sql, data_dir)


def brute_force_late(path: str) -> list[tuple]:
    """Late rows by a plain running maximum over the stored order."""
    pdf = pd.read_parquet(path, columns=["publish_ts"])
    ts = pdf["publish_ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    seen = ts.cummax().shift(1)
    start = ts.dt.floor("30s")
    end = start + pd.Timedelta(seconds=30)
    late = pd.DataFrame({"s": start, "e": end})[end <= seen]
    counts = late.groupby(["s", "e"]).size()
    return [(s.to_pydatetime(), e.to_pydatetime(), int(n)) for (s, e), n in counts.items()]


@pytest.mark.parametrize("level", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_rows", [7, 1 << 20])
def test_late_report_equals_sequential_scan(spark, data_root, level, block_rows):
    path = table_path(f"{data_root}/{level}", "messages")
    scan = spark.read.parquet(path)
    with_pos = scan.select("publish_ts", scan["_metadata.file_path"].alias("file_path"),
                           scan["_metadata.row_index"].alias("row_index"))
    got = ms.late_message_report(with_pos, block_rows=block_rows)
    assert normalized(got.collect()) == normalized(brute_force_late(path))

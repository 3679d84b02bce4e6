import pytest

from lakeloom.plans import users as us
from tests.oracle import assert_same_rows

CASES = [
    (us.run_users_with_city, us.USERS_WITH_CITY_DUCKDB),
    (us.run_user_csv_rejects, us.USER_CSV_REJECTS_DUCKDB),
    (us.run_user_csv_file_summary, us.USER_CSV_FILE_SUMMARY_DUCKDB),
    (us.run_profession_counts_by_day, us.PROFESSION_COUNTS_BY_DAY_DUCKDB),
    (us.run_users_upsert_latest, us.USERS_UPSERT_LATEST_DUCKDB),
    (us.run_profession_city_counts, us.PROFESSION_CITY_COUNTS_DUCKDB),
    (us.run_profession_counts_original, us.PROFESSION_COUNTS_ORIGINAL_DUCKDB),
    (us.run_profession_counts_translated, us.PROFESSION_COUNTS_TRANSLATED_DUCKDB),
    (us.run_name_counts_warehouse, us.NAME_COUNTS_DUCKDB),
    (us.run_name_counts_catalog, us.NAME_COUNTS_DUCKDB),
    (us.run_users_profession_translated, us.USERS_PROFESSION_TRANSLATED_DUCKDB),
    (us.run_users_per_city, us.USERS_PER_CITY_DUCKDB),
    (us.run_cities_conflicts, us.CITIES_CONFLICTS_DUCKDB),
    (us.run_profession_city_counts_warehouse, us.PROFESSION_CITY_COUNTS_WAREHOUSE_DUCKDB),
    (us.run_users_csv_round_trip, us.USERS_CSV_ROUND_TRIP_DUCKDB),
    (us.run_users_without_city, us.USERS_WITHOUT_CITY_DUCKDB),
    (us.run_cities_without_user, us.CITIES_WITHOUT_USER_DUCKDB),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, run, sql, level):
    data_dir = f"{data_root}/{level}"
    assert_same_rows(run(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_positional_rejects_and_counts_cover_every_record(spark, data_root, level):
    from lakeloom.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/{level}", "user_csv_lines")
    rejected = us.rejected_positional_records(lines).count()
    counted = us.profession_counts_original(lines).agg({"count": "sum"}).first()[0] or 0
    days = lines.where(lines.data_time.isin("20260302", "20260303"))
    records = us.positional_records(days).count()
    assert rejected + counted == records
    assert us.rejected_positional_records(lines).where("_fields = 6").count() == 0


def test_same_day_twice_counts_twice(spark, sf001):
    from lakeloom.sources.tables import read_table

    lines = read_table(spark, sf001, "user_csv_lines")
    twice = {r.profession: r["count"] for r in
             us.profession_counts_original(lines, "20260302", "20260302").collect()}
    once = {r.profession: r["count"] for r in
            us.profession_counts_original(lines, "20260302", "20991231").collect()}
    assert twice == {k: 2 * v for k, v in once.items()}

"""User history in any order of loading, linked users against a union-find, exports read from folders."""

import random

import pytest

from lakeloom.plans import user_records as ur
from lakeloom.plans import users as us
from lakeloom.sources.tables import read_table
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize("level", ["sf0.01", "odd"])
def test_history_matches_duckdb_sql(spark, data_root, level):
    assert_same_rows(ur.run_users_history(spark, f"{data_root}/{level}"), ur.USERS_HISTORY_DUCKDB, f"{data_root}/{level}")


def test_days_in_any_order_in_parts_or_twice_give_one_history(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "user_csv_lines")
    wanted = normalized(ur.run_users_history(spark, sf0001).collect())
    for day in ("20260306", "20260302", "20260308", "20260302"):
        ur.add_user_exports(lines.where(f"data_time = '{day}'"), str(tmp_path / "days"))
    for part in ("offset % 2 = 0", "offset % 2 = 1"):
        ur.add_user_exports(lines.where(f"data_time NOT IN ('20260306', '20260302', '20260308') AND {part}"),
                            str(tmp_path / "days"))
    assert normalized(ur.read_user_history(spark, str(tmp_path / "days")).collect()) == wanted


def plain_groups(users):
    parent = {i: i for i, *_ in users}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i, *addresses in users:
        for address in filter(None, addresses):
            a, b = root(first.setdefault(address, i)), root(i)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for i in parent:
        groups.setdefault(root(i), []).append(i)
    return {(i, g, len(ids)) for g, ids in groups.items() if len(ids) > 1 for i in ids}


def test_linked_users_equal_a_union_find(spark):
    random.seed(6)
    names = [None, "", *(f"{i}@example.com" for i in range(900))]
    # Made-up users: a chain of addresses, many random ones, one address of very many users.
    users = [(i, f"c{i}@example.com", f"c{i + 1}@example.com") for i in range(60)]
    users += [(i, random.choice(names), random.choice(names)) for i in range(100, 700)]
    users += [(i, "info@example.com", None) for i in range(1000, 1500)]
    df = spark.createDataFrame(users, "id long, email string, email2 string")
    assert {tuple(r) for r in ur.linked_users(df).collect()} == plain_groups(users)
    assert ur.linked_users(df.limit(0)).count() == 0


def test_jobs_take_exports_from_a_folder_tree(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "user_csv_lines").where("data_time IN ('20260302', '20260303')").distinct()
    files = {}
    for row in sorted(lines.collect(), key=lambda r: (r.file_path, r.offset)):
        files.setdefault(row.file_path.removeprefix("gs://"), []).append(row.body)
    for name, bodies in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes("\r\n".join(bodies).encode() + b"\r\n")
    read = us.scan_user_exports(spark, str(tmp_path))
    cities = read_table(spark, sf0001, "cities")
    for job in (lambda df: us.profession_city_counts(df, cities), us.profession_counts_original,
                lambda df: us.users_with_city(df, cities)):
        assert normalized(job(read).collect()) == normalized(job(lines).collect())


def test_a_line_that_is_no_utf8_is_set_aside(spark, tmp_path):
    folder = tmp_path / "version=1" / "data_time=20260302"
    folder.mkdir(parents=True)
    # Made-up rows, one with a stray byte.
    (folder / "u.csv").write_bytes(b"1,Ann,Lee,a@x,,nurse\n2,B\xff,C,d,,e\n")
    lines = us.scan_user_exports(spark, str(tmp_path))
    assert [r.id for r in us.kept_users(lines).collect()] == [1]
    assert [(r.offset, r.reason) for r in us.user_csv_rejects(lines).collect()] == [(21, "not_utf8")]

"""Tables split into files, lines delivered again, and reruns of older days."""

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import messages as ms
from lakeloom.plans import users as us


@pytest.fixture(scope="module")
def split_tables(spark, sf0001, tmp_path_factory):
    """The smallest tables, each as a folder of three files."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("messages", "text_lines", "file_events", "user_csv_lines"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_an_older_day_run_again_changes_nothing(spark, tmp_path):
    def lines(day, job):
        return spark.createDataFrame([("f" + day, 1, day, 50, f"1,Ann,Lee,a@x,,{job}")],
                                     "file_path string, version int, data_time string, offset long, body string")

    path = str(tmp_path / "users")
    for day, job in (("20260302", "nurse"), ("20260303", "pilot"), ("20260302", "nurse")):
        users = us.upsert_users(spark, lines(day, job), path)
    assert [r.profession for r in users.collect()] == ["pilot"]


def test_one_window_written_again_leaves_the_others(spark, sf0001, tmp_path):
    path = str(tmp_path / "windows")
    counts = ms.windowed_word_counts(spark.read.parquet(f"{sf0001}/messages.parquet"))
    ms.write_window_counts(counts, path)
    rows = spark.read.parquet(path).count()
    one = counts.agg(F.min("window_start")).first()[0]
    ms.write_window_counts(counts.where(F.col("window_start") == one), path)
    assert spark.read.parquet(path).count() == rows

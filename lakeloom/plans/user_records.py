"""Records of users over time, and users that belong together.

The history keeps one record per user and export day, partitioned by day, and
derives from them the days between which each state held. So days may be
loaded in any order, in parts, or again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.components import connected_components
from lakeloom.plans.users import RECORD_ORDER, TYPED_LINES_DUCKDB, USER_FIELDS, kept_users
from lakeloom.session import fresh_dir, saved
from lakeloom.sinks.tables import existing_schema
from lakeloom.sources.tables import read_table


def _day_records(records: DataFrame) -> DataFrame:
    """The last record of every user and day, by version, file and offset."""
    rest = [c for c in [*USER_FIELDS, *RECORD_ORDER] if c not in ("id", "data_time")]
    last = records.groupBy("id", "data_time").agg(
        F.max_by(F.struct(*rest), F.struct("version", "file_path", "offset")).alias("last"))
    return last.select("id", "data_time", *(F.col(f"last.{c}").alias(c) for c in rest))


def add_user_exports(lines: DataFrame, path: str) -> None:
    """Merge the kept records of export lines into the day records at ``path``.

    Only the days that ``lines`` have are read and replaced. A day that comes
    in parts, late or twice ends up the same.
    """
    spark = lines.sparkSession
    records = saved(_day_records(kept_users(lines, extra=RECORD_ORDER)))
    if existing_schema(spark, path=path) is not None:
        days = [row.data_time for row in records.select("data_time").distinct().collect()]
        known = spark.read.schema(records.schema).parquet(path).where(F.col("data_time").isin(days))
        records = saved(_day_records(records.unionByName(known)))
    (records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("data_time").parquet(path))


def user_history(records: DataFrame) -> DataFrame:
    """States of every user with the days from and to which they held.

    A record equal to the one of the day before it continues that state; any
    other starts a new one. The last state has no end.
    """
    days = Window.partitionBy("id").orderBy("data_time")
    state = F.struct(*USER_FIELDS[1:])
    before = F.lag(state).over(days)
    # A state of five nulls is no missing state, so the first day is told by its number.
    starts = (F.row_number().over(days) == 1) | ~state.eqNullSafe(before)
    states = records.withColumn("starts", starts).where("starts")
    return states.select(*USER_FIELDS, F.col("data_time").alias("valid_from"),
                         F.lead("data_time").over(days).alias("valid_to"))


def read_user_history(spark: SparkSession, path: str) -> DataFrame:
    """The history of the day records at ``path``; days stay text."""
    types = ", ".join(f"{c} string" for c in USER_FIELDS[1:])
    return user_history(spark.read.schema(f"id int, {types}, data_time string").parquet(path))


def linked_users(users: DataFrame) -> DataFrame:
    """Users connected through shared addresses: ``(id, group_id, members)``.

    Addresses are compared exactly, and empty ones link nobody. Everyone who
    has an address is linked to the smallest id that has it, so an address of
    very many users makes as many links, not their pairs.
    """
    addresses = users.select("id", F.explode(F.array("email", "email2")).alias("address")).where("address != ''")
    least = addresses.groupBy("address").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    links = addresses.join(least.where("least < most"), "address").where("id != least")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "members")


# --- deployable runs over a folder of tables ------------------------------------------

def run_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all users over all dated exports."""
    path = fresh_dir(spark, "user_day_records")
    add_user_exports(read_table(spark, data_dir, "user_csv_lines"), path)
    return read_user_history(spark, path)


def run_linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users of the warehouse table with common addresses."""
    return linked_users(read_table(spark, data_dir, "users"))


# --- expected results as DuckDB SQL ---------------------------------------------------

USERS_HISTORY_DUCKDB = TYPED_LINES_DUCKDB + r""",
days AS (
  SELECT * FROM kept
  QUALIFY row_number() OVER (PARTITION BY id, data_time ORDER BY version DESC, file_path DESC, "offset" DESC) = 1),
marked AS (
  SELECT *, {'a': firstname, 'b': lastname, 'c': email, 'd': email2, 'e': profession} AS state,
         row_number() OVER w AS day, lag(state) OVER w AS before
  FROM days WINDOW w AS (PARTITION BY id ORDER BY data_time)),
states AS (SELECT * FROM marked WHERE day = 1 OR state IS DISTINCT FROM before)
SELECT id, firstname, lastname, email, email2, profession, data_time AS valid_from,
       lead(data_time) OVER (PARTITION BY id ORDER BY data_time) AS valid_to
FROM states
"""

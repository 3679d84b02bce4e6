"""User-table jobs: typed loading of user CSV exports, validation reports,
joins to cities, profession counts and translations, name counts.

User CSV exports arrive as lines ``(file_path, version, data_time, offset,
body)``; a line is identified by ``(file_path, offset)``. Two reading rules
exist:

* the typed load drops the exact header line and blank lines anywhere,
  parses every other line as one record, and keeps it only with exactly six
  fields and an id that is an optional sign plus ASCII digits within the
  32-bit range; empty fields become null;
* the positional reading skips the first line of each file (its smallest
  offset) and blank lines, and keeps every field as a string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.csv_records import null_if_empty, with_record_fields
from lakeloom.functions.text import is_blank
from lakeloom.operators.records import apply_error_policy
from lakeloom.operators.relational import (count_by, count_by_keys,
                                           lookup_replace, preview, sql_over,
                                           union_all)
from lakeloom.session import fresh_dir
from lakeloom.sinks.files import (read_count_lines, read_csv, write_count_lines,
                                  write_csv_single)
from lakeloom.sinks.tables import (existing_schema, write_fanout,
                                   write_table_overwrite, write_table_truncate)
from lakeloom.sources.files import scan_partition, scan_text_offsets
from lakeloom.sources.tables import read_table, scan_catalog_table, scan_external_table, table_path

USER_FIELDS = ["id", "firstname", "lastname", "email", "email2", "profession"]
# The header line of every user export.
USER_HEADER = "id,firstname,lastname,email,email2,profession"
# An id is an optional sign followed by ASCII digits, nothing else.
ID_PATTERN = r"\A[+-]?[0-9]+\z"

USERS_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(n, T.StringType(), True) for n in USER_FIELDS[1:]])
TYPED_USER_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in USER_FIELDS[1:]])
# Sink schema of the users-with-city table: every column nullable.
USERS_WITH_CITY_SCHEMA = T.StructType(
    TYPED_USER_SCHEMA.fields + [T.StructField("city", T.StringType(), True)])
PROFESSION_CITY_SCHEMA = T.StructType([
    T.StructField("profession", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("count", T.LongType())])

# First-name counts through SQL; ``{users}`` is bound to the users table.
NAME_COUNTS_SQL = """
SELECT firstname, COUNT(firstname) AS name_count
FROM {users}
GROUP BY firstname
"""


# --- exports as files -----------------------------------------------------------------

def with_export_day(lines: DataFrame) -> DataFrame:
    """Lines of export files with the ``version`` and ``data_time`` that their path names
    (``.../version=V/data_time=YYYYMMDD/...``)."""
    return lines.select(
        "file_path",
        F.regexp_extract("file_path", r"/version=([0-9]+)/", 1).try_cast("int").alias("version"),
        F.regexp_extract("file_path", r"/data_time=([0-9]{8})/", 1).alias("data_time"),
        "offset", "body")


def scan_user_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all CSV exports in a folder tree, as every job here takes them.

    To read one day only, name its folder.
    """
    return with_export_day(scan_text_offsets(spark, folder))


# --- typed load -----------------------------------------------------------------------

def classify_user_lines(lines: DataFrame, body: str = "body") -> DataFrame:
    """Tag every line as header, blank, kept or rejected, and type it.

    Adds ``kind`` ('header', 'blank', 'kept', 'rejected'), ``reason``
    ('not_utf8', 'field_count' or 'bad_id' for rejected lines) and the six typed fields
    (``id`` as int, the others strings with '' as null). Everything is a
    row expression: no shuffle.
    """
    parsed = with_record_fields(lines, body, USER_FIELDS, prefix="_", barrier=True)
    raw_id = F.col("_id")
    id_ok = raw_id.rlike(ID_PATTERN) & raw_id.try_cast("int").isNotNull()
    kind = (F.when(F.col(body) == USER_HEADER, "header")
            .when(~F.is_valid_utf8(body), "rejected")
            .when(is_blank(body), "blank")
            .when((F.col("_fields") == 6) & id_ok, "kept")
            .otherwise("rejected"))
    reason = (F.when(kind != "rejected", F.lit(None))
              .when(~F.is_valid_utf8(body), "not_utf8")
              .when(F.col("_fields") != 6, "field_count")
              .otherwise("bad_id"))
    typed = [F.when(kind == "kept", raw_id.try_cast("int")).alias("id")] + [
        F.when(kind == "kept", null_if_empty(f"_{n}")).alias(n) for n in USER_FIELDS[1:]]
    return parsed.select(*lines.columns, kind.alias("kind"), reason.alias("reason"), *typed)


def kept_users(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records the typed load keeps: the six typed fields (plus ``extra``)."""
    classified = classify_user_lines(lines.select(*(extra or []), "body"))
    return classified.where(F.col("kind") == "kept").select(*(extra or []), *USER_FIELDS)


def user_csv_rejects(lines: DataFrame) -> DataFrame:
    """Lines the typed load rejects, with the reason; repeats stay."""
    classified = classify_user_lines(lines.select("file_path", "offset", "body"))
    return (classified.where(F.col("kind") == "rejected")
            .select("file_path", "offset", "body", "reason"))


def users_with_city(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Every kept user record, left-joined to cities on id.

    One row per matching cities row, or one with a null city. Both sides
    grow with the data, so this is a shuffle join; adaptive execution splits
    a skewed id.
    """
    users = kept_users(lines)
    cities = cities.select(F.col("id").alias("_city_id"), "city")
    joined = users.join(cities, users["id"] == cities["_city_id"], "left")
    return joined.select(*USER_FIELDS, "city")


def user_csv_file_summary(lines: DataFrame) -> DataFrame:
    """Per export file: distinct lines split into header, blank, kept, rejected.

    Lines are the distinct ``(file_path, offset, body)`` rows, so a file
    delivered twice counts once. The distinct step combines copies on every
    partition before its shuffle, and the per-file counts aggregate
    partially, so one huge file never gathers into a single task.
    """
    # Classified first, so the distinct step shuffles no line text.
    classified = classify_user_lines(lines).select(
        "file_path", "version", "data_time", "offset", "kind").distinct()

    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(
            {"header": "headers"}.get(kind, kind))

    return classified.groupBy("file_path").agg(
        F.max("version").alias("version"), F.max("data_time").alias("data_time"),
        F.count(F.lit(1)).alias("lines"),
        n("header"), n("blank"), n("kept"), n("rejected"))


def profession_counts_by_day(lines: DataFrame) -> DataFrame:
    """Kept records per export day and profession (repeated lines count)."""
    kept = kept_users(lines, extra=["data_time"])
    return count_by_keys(kept, "data_time", "profession", name="records")


# Where a record came from; the greatest of these is the latest.
RECORD_ORDER = ["data_time", "version", "file_path", "offset"]


def users_upsert_latest(lines: DataFrame) -> DataFrame:
    """Each id's latest kept record, with the columns that make it the latest.

    Latest means greatest ``(data_time, version, file_path, offset)``. The
    choice is a ``max_by`` aggregate, which combines partially, so an id
    with very many records is still reduced on every partition first.
    """
    return _latest_per_id(kept_users(lines, extra=RECORD_ORDER))


def _latest_per_id(records: DataFrame) -> DataFrame:
    rest = [*USER_FIELDS[1:], *RECORD_ORDER]
    latest = records.groupBy("id").agg(
        F.max_by(F.struct(*rest), F.struct(*RECORD_ORDER)).alias("_r"))
    return latest.select("id", *[F.col(f"_r.{n}").alias(n) for n in rest])


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by id: the later record of each id stays, whichever side holds it."""
    return _latest_per_id(existing.unionByName(incoming))


# --- positional reading ---------------------------------------------------------------

def positional_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of the positional reading, with ``_fields`` the field count.

    The first line of each file (its smallest offset) and blank lines are
    skipped; fields stay strings, missing ones are null; ``keep`` names
    line columns carried along. The smallest offset per file is a small
    per-file aggregate joined back on the file path; adaptive execution
    broadcasts it when small and splits a hot file otherwise.
    """
    first = lines.groupBy("file_path").agg(F.min("offset").alias("_first"))
    body = lines.join(first, "file_path").where(F.col("offset") != F.col("_first"))
    body = body.where(~is_blank("body")).select(*keep, F.col("body").alias("_line"))
    return with_record_fields(body, "_line", USER_FIELDS).drop("_line")


def profession_city_counts(lines: DataFrame, cities: DataFrame, version: int = 1,
                           data_time: str = "20260302") -> DataFrame:
    """Users of one export day joined to cities, counted per profession and city.

    All values stay strings, so ids join only on exact text equality with
    the cities id written in decimal.
    """
    day = scan_partition(lines, version=version, data_time=data_time)
    users = positional_records(day).select(
        *[null_if_empty(n).alias(n) for n in USER_FIELDS])
    cities = cities.select(F.col("id").cast("string").alias("_city_id"), "city")
    joined = users.join(cities, users["id"] == cities["_city_id"], "inner")
    return count_by_keys(joined, "profession", "city")


def profession_counts_original(lines: DataFrame, day_a: str = "20260302",
                               day_b: str = "20260303",
                               policy: str = "skip") -> DataFrame:
    """Records per profession over two export days, before translation.

    Records without exactly six fields are rejected: skipped with policy
    ``skip``, failing the job with ``fail``. An empty profession is ''.
    """
    if day_a == day_b:
        day = positional_records(scan_partition(lines, data_time=day_a))
        records = union_all(day, day)
    else:
        # Each file belongs to one day, so both inputs are read in one pass.
        records = positional_records(lines.where(F.col("data_time").isin(day_a, day_b)))
    records = apply_error_policy(records, F.col("_fields") != 6, policy,
                                 "user record without six fields")
    return count_by(records, "profession")


def rejected_positional_records(lines: DataFrame, day_a: str = "20260302",
                                day_b: str = "20260303") -> DataFrame:
    """Report of records the positional reading rejects (not six fields)."""
    days = lines.where(F.col("data_time").isin(day_a, day_b))
    parsed = positional_records(days, keep=("file_path", "offset", "body"))
    return parsed.where(F.col("_fields") != 6).select("file_path", "offset", "body", "_fields")


def profession_counts_translated(counts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Translate profession labels after counting, without regrouping."""
    return lookup_replace(counts, "profession", mapping).select("profession", "count")


# --- warehouse users table ------------------------------------------------------------

def name_counts(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Non-null first names counted per first name through SQL."""
    return sql_over(spark, NAME_COUNTS_SQL, users=users)


def users_profession_translated(users: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each user with the profession translated through the dictionary."""
    return lookup_replace(users.select("id", "profession"), "profession", mapping,
                          out="profession_translated")


def users_per_city(cities: DataFrame) -> DataFrame:
    """Distinct user ids per city value."""
    return cities.groupBy("city").agg(F.count_distinct("id").alias("users"))


def cities_conflicts(cities: DataFrame) -> DataFrame:
    """Ids with at least two distinct city values, with their row counts."""
    per_id = cities.groupBy("id").agg(F.count_distinct("city").alias("cities"),
                                      F.count(F.lit(1)).alias("rows"))
    return per_id.where(F.col("cities") >= 2)


def users_without_city(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Users with no row in the cities table (an anti join on id)."""
    return users.select("id", "firstname", "lastname", "profession").join(
        cities.select("id"), "id", "left_anti")


def cities_without_user(cities: DataFrame, users: DataFrame) -> DataFrame:
    """Cities rows naming an id that is not in the users table, per id.

    Returns ``(id, city, rows)``: each distinct (id, city) with its number
    of rows, repeated rows included.
    """
    orphans = cities.join(users.select("id"), "id", "left_anti")
    return orphans.groupBy("id", "city").agg(F.count(F.lit(1)).alias("rows"))


def profession_city_counts_warehouse(users: DataFrame, cities: DataFrame) -> DataFrame:
    """Users joined to cities on id, counted per profession and city."""
    joined = users.select("id", "profession").join(cities.select("id", "city"), "id")
    return count_by_keys(joined, "profession", "city")


# --- jobs -----------------------------------------------------------------------------

def load_users_with_city(lines: DataFrame, cities: DataFrame, table: str | None = None,
                         path: str | None = None, rejects_path: str | None = None) -> None:
    """Truncate-load the users-with-city table and report rejected lines."""
    if rejects_path:
        user_csv_rejects(lines).write.mode("overwrite").parquet(rejects_path)
    write_table_truncate(users_with_city(lines, cities), name=table, path=path,
                         schema=USERS_WITH_CITY_SCHEMA)


def write_profession_counts(lines: DataFrame, mapping: DataFrame, output: str,
                            policy: str = "skip") -> None:
    """Write translated counts under ``mapped/`` and originals under ``original/``.

    Rejected records (not six fields) are reported under ``rejected/``; with
    ``policy='fail'`` any of them fails the job instead.
    """
    if policy == "skip":
        (rejected_positional_records(lines).write.mode("overwrite")
         .parquet(f"{output}/rejected"))
    original = profession_counts_original(lines, policy=policy)
    write_fanout(original, [
        lambda d: write_count_lines(d, f"{output}/original", "profession"),
        lambda d: write_count_lines(profession_counts_translated(d, mapping),
                                    f"{output}/mapped", "profession"),
    ])


def name_counts_to_table(spark: SparkSession, users: DataFrame, table: str | None = None,
                         path: str | None = None, show: bool = True) -> None:
    """First-name counts: show a preview and schema, overwrite the result table."""
    counts = name_counts(spark, users)
    if show:
        counts.printSchema()
        preview(counts.orderBy("firstname")).show(20, truncate=False)
    write_table_overwrite(counts, name=table, path=path)


def upsert_users(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Merge each id's latest record into the users table at ``path``.

    Later records update matching ids, new ids are inserted; running the same
    lines or older ones again changes nothing. Every merge writes a load of its own
    beside the one it read, and readers take the last finished one, so a run that
    fails leaves the table as it was. Older loads stay until someone removes them.
    """
    incoming = users_upsert_latest(lines)
    if existing_schema(spark, path=path) is not None:
        last = spark.read.parquet(path).agg(F.max("load")).first()[0]
        load, merged = last + 1, merge_latest(spark.read.parquet(f"{path}/load={last}"), incoming)
    else:
        load, merged = 0, incoming
    merged.write.mode("overwrite").parquet(f"{path}/load={load}")
    return spark.read.parquet(f"{path}/load={load}").select(*USER_FIELDS)


# --- deployable runs over a folder of tables ------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_csv_lines")


def run_users_with_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load of all user exports left-joined to cities and truncate-loaded
    into a table; rejected lines are reported."""
    base = fresh_dir(spark, "users_with_city")
    load_users_with_city(_lines(spark, data_dir), read_table(spark, data_dir, "cities"),
                         path=f"{base}/table", rejects_path=f"{base}/rejects")
    return spark.read.parquet(f"{base}/table")


def run_user_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine folder and read it back."""
    out = fresh_dir(spark, "user_csv_rejects")
    user_csv_rejects(_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_user_csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file validation summary of the user exports."""
    return user_csv_file_summary(_lines(spark, data_dir))


def run_profession_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept user records per export day and profession."""
    return profession_counts_by_day(_lines(spark, data_dir))


def run_users_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each id's latest record into a fresh users table and read it back."""
    path = f"{fresh_dir(spark, 'users_upsert_latest')}/table"
    return upsert_users(spark, _lines(spark, data_dir), path)


def run_profession_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's export joined to cities, counted, written as one header CSV file."""
    out = fresh_dir(spark, "profession_city_counts")
    lines = spark.read.parquet(table_path(data_dir, "user_csv_lines"))
    counts = profession_city_counts(lines, read_table(spark, data_dir, "cities"))
    write_csv_single(counts, out)
    return read_csv(spark, out, PROFESSION_CITY_SCHEMA)


def run_profession_counts_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profession counts over two export days, written under original/."""
    out = fresh_dir(spark, "profession_counts")
    write_profession_counts(_lines(spark, data_dir),
                            read_table(spark, data_dir, "profession_map"), out)
    return read_count_lines(spark, f"{out}/original", "profession")


def run_profession_counts_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translated profession counts over two export days, written under mapped/."""
    out = fresh_dir(spark, "profession_counts")
    write_profession_counts(_lines(spark, data_dir),
                            read_table(spark, data_dir, "profession_map"), out)
    return read_count_lines(spark, f"{out}/mapped", "profession")


def run_name_counts_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-name counts from the users table read through a connector, into a result table."""
    out = fresh_dir(spark, "name_counts_warehouse")
    users = scan_external_table(spark, "parquet", path=table_path(data_dir, "users"))
    name_counts_to_table(spark, users, path=out)
    return spark.read.parquet(out)


def run_name_counts_catalog(spark: SparkSession, data_dir: str,
                            table: str | None = None) -> DataFrame:
    """First-name counts of a users table resolved by name in the catalog.

    Without a name, the folder's users table is put into the catalog under a
    name of its own for the length of the run, so no other table is hidden.
    """
    out = fresh_dir(spark, "name_counts_catalog")
    if table:
        name_counts_to_table(spark, scan_catalog_table(spark, table), path=out)
        return spark.read.parquet(out)
    own = f"users_{uuid.uuid4().hex}"
    spark.catalog.createTable(own, path=table_path(data_dir, "users"), source="parquet")
    try:
        name_counts_to_table(spark, scan_catalog_table(spark, own), path=out)
    finally:
        spark.sql(f"DROP TABLE {own}")  # an external table: its files stay
    return spark.read.parquet(out)


def run_users_profession_translated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with the profession label translated."""
    return users_profession_translated(read_table(spark, data_dir, "users"),
                                       read_table(spark, data_dir, "profession_map"))


def run_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per city value."""
    return users_per_city(read_table(spark, data_dir, "cities"))


def run_cities_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User ids assigned to more than one city."""
    return cities_conflicts(read_table(spark, data_dir, "cities"))


def run_profession_city_counts_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per profession and city from the users table joined to cities."""
    return profession_city_counts_warehouse(read_table(spark, data_dir, "users"),
                                            read_table(spark, data_dir, "cities"))


def run_users_without_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with no cities row."""
    return users_without_city(read_table(spark, data_dir, "users"),
                              read_table(spark, data_dir, "cities"))


def run_cities_without_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities rows naming unknown user ids."""
    return cities_without_user(read_table(spark, data_dir, "cities"),
                               read_table(spark, data_dir, "users"))


def run_users_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table written as one header CSV file and read back."""
    out = fresh_dir(spark, "users_csv_round_trip")
    write_csv_single(read_table(spark, data_dir, "users"), out)
    return read_csv(spark, out, USERS_SCHEMA)


# --- expected results as DuckDB SQL ---------------------------------------------------
# Each statement states independently what one job returns over the tables
# ``user_csv_lines``, ``users``, ``cities`` and ``profession_map``. A CSV line
# is cut into raw fields by one regular expression and each field decoded.

_PARSED_LINES_DUCKDB = r"""
parsed AS (
  SELECT *, len(raw) AS nf,
         list_transform(raw, lambda r: CASE WHEN starts_with(r, '"')
           THEN replace(regexp_extract(r, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_extract(r, '(?s)^"(?:[^"]|"")*"(.*)$', 1)
           ELSE r END) AS v
  FROM (SELECT *, regexp_extract_all(',' || body, ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)', 1) AS raw
        FROM {source}))
"""

TYPED_LINES_DUCKDB = "WITH " + _PARSED_LINES_DUCKDB.format(source="user_csv_lines") + r""",
classified AS (
  SELECT *,
    CASE WHEN body = 'id,firstname,lastname,email,email2,profession' THEN 'header'
         WHEN regexp_full_match(body, '[\pZ\x{09}-\x{0D}\x{85}]*') THEN 'blank'
         WHEN nf = 6 AND regexp_full_match(v[1], '[+-]?[0-9]+')
              AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL THEN 'kept'
         ELSE 'rejected' END AS kind
  FROM parsed),
kept AS (
  SELECT file_path, version, data_time, "offset",
         CAST(v[1] AS INTEGER) AS id, nullif(v[2], '') AS firstname,
         nullif(v[3], '') AS lastname, nullif(v[4], '') AS email,
         nullif(v[5], '') AS email2, nullif(v[6], '') AS profession
  FROM classified WHERE kind = 'kept')
"""

USERS_WITH_CITY_DUCKDB = TYPED_LINES_DUCKDB + r"""
SELECT k.id, firstname, lastname, email, email2, profession, c.city
FROM kept k LEFT JOIN cities c ON k.id = c.id
"""

USER_CSV_REJECTS_DUCKDB = TYPED_LINES_DUCKDB + r"""
SELECT file_path, "offset", body, CASE WHEN nf <> 6 THEN 'field_count' ELSE 'bad_id' END AS reason
FROM classified WHERE kind = 'rejected'
"""

PROFESSION_COUNTS_BY_DAY_DUCKDB = TYPED_LINES_DUCKDB + r"""
SELECT data_time, profession, count(*) AS records FROM kept GROUP BY 1, 2
"""

USERS_UPSERT_LATEST_DUCKDB = TYPED_LINES_DUCKDB + r"""
SELECT id, firstname, lastname, email, email2, profession FROM (
  SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY data_time DESC, version DESC, file_path DESC, "offset" DESC) AS rn
  FROM kept) WHERE rn = 1
"""

USER_CSV_FILE_SUMMARY_DUCKDB = (
    "WITH distinct_lines AS (SELECT DISTINCT ON (file_path, \"offset\", body) * "
    "FROM user_csv_lines), ") + \
    _PARSED_LINES_DUCKDB.format(source="distinct_lines") + r""",
classified AS (
  SELECT *,
    CASE WHEN body = 'id,firstname,lastname,email,email2,profession' THEN 'header'
         WHEN regexp_full_match(body, '[\pZ\x{09}-\x{0D}\x{85}]*') THEN 'blank'
         WHEN nf = 6 AND regexp_full_match(v[1], '[+-]?[0-9]+')
              AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL THEN 'kept'
         ELSE 'rejected' END AS kind
  FROM parsed)
SELECT file_path, max(version) AS version, max(data_time) AS data_time, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'kept') AS kept,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected
FROM classified GROUP BY file_path
"""

_POSITIONAL_DUCKDB = r"""
WITH chosen AS (SELECT * FROM user_csv_lines WHERE {where}),
firsts AS (SELECT file_path, min("offset") AS first_offset FROM chosen GROUP BY 1),
body_lines AS (
  SELECT chosen.* FROM chosen JOIN firsts USING (file_path)
  WHERE chosen."offset" <> firsts.first_offset
    AND NOT regexp_full_match(body, '[\pZ\x{09}-\x{0D}\x{85}]*')),
""" + _PARSED_LINES_DUCKDB.format(source="body_lines")

PROFESSION_CITY_COUNTS_DUCKDB = _POSITIONAL_DUCKDB.replace(
    "{where}", "version = 1 AND data_time = '20260302'") + r"""
SELECT nullif(v[6], '') AS profession, c.city, count(*) AS "count"
FROM parsed JOIN cities c ON nullif(v[1], '') = CAST(c.id AS VARCHAR)
GROUP BY 1, 2
"""

PROFESSION_COUNTS_ORIGINAL_DUCKDB = _POSITIONAL_DUCKDB.replace(
    "{where}", "data_time IN ('20260302', '20260303')") + r"""
SELECT v[6] AS profession, count(*) AS "count" FROM parsed WHERE nf = 6 GROUP BY 1
"""

PROFESSION_COUNTS_TRANSLATED_DUCKDB = _POSITIONAL_DUCKDB.replace(
    "{where}", "data_time IN ('20260302', '20260303')") + r""",
counts AS (SELECT v[6] AS profession, count(*) AS "count" FROM parsed WHERE nf = 6 GROUP BY 1)
SELECT coalesce(m.value, counts.profession) AS profession, counts."count"
FROM counts LEFT JOIN profession_map m ON counts.profession = m.key
"""

NAME_COUNTS_DUCKDB = r"""
SELECT firstname, count(firstname) AS name_count FROM users GROUP BY firstname
"""

USERS_PROFESSION_TRANSLATED_DUCKDB = r"""
SELECT u.id, u.profession, coalesce(m.value, u.profession) AS profession_translated
FROM users u LEFT JOIN profession_map m ON u.profession = m.key
"""

USERS_PER_CITY_DUCKDB = r"""
SELECT city, count(DISTINCT id) AS users FROM cities GROUP BY city
"""

CITIES_CONFLICTS_DUCKDB = r"""
SELECT id, count(DISTINCT city) AS cities, count(*) AS "rows"
FROM cities GROUP BY id HAVING count(DISTINCT city) >= 2
"""

PROFESSION_CITY_COUNTS_WAREHOUSE_DUCKDB = r"""
SELECT u.profession, c.city, count(*) AS "count"
FROM users u JOIN cities c ON u.id = c.id GROUP BY 1, 2
"""

USERS_CSV_ROUND_TRIP_DUCKDB = r"""
SELECT id, firstname, lastname, email, email2, profession FROM users
"""

INCREMENTAL_USER_LOAD_DUCKDB = (
    "WITH distinct_lines AS (SELECT DISTINCT ON (file_path, \"offset\") * "
    "FROM user_csv_lines), ") + \
    _PARSED_LINES_DUCKDB.format(source="distinct_lines") + r""",
kept AS (
  SELECT * FROM parsed
  WHERE body <> 'id,firstname,lastname,email,email2,profession'
    AND NOT regexp_full_match(body, '[\pZ\x{09}-\x{0D}\x{85}]*')
    AND nf = 6 AND regexp_full_match(v[1], '[+-]?[0-9]+')
    AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL)
SELECT file_path, "offset", CAST(v[1] AS INTEGER) AS id, nullif(v[2], '') AS firstname,
       nullif(v[3], '') AS lastname, nullif(v[4], '') AS email,
       nullif(v[5], '') AS email2, nullif(v[6], '') AS profession
FROM kept
"""

USERS_WITHOUT_CITY_DUCKDB = r"""
SELECT id, firstname, lastname, profession FROM users
WHERE id NOT IN (SELECT id FROM cities)
"""

CITIES_WITHOUT_USER_DUCKDB = r"""
SELECT id, city, count(*) AS "rows" FROM cities
WHERE id NOT IN (SELECT id FROM users)
GROUP BY id, city
"""

"""Row-level operators: projection, derived columns, token explosion, filters,
casts, error policies and schema conforming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions import tokenizers as tok
from lakeloom.functions.csv_records import null_if_empty, with_record_fields


def explode_tokens(df: DataFrame, col: str, rule: str, out: str = "word",
                   keep: Iterable[str] = ()) -> DataFrame:
    """One row per token of ``col`` under a tokenization rule.

    ``keep`` names columns carried onto every token row. The cleansing rule
    is applied after the explode so lower-casing and the keep-test are plain
    row expressions inside generated code.
    """
    keep = list(keep)
    if rule == "cleansed":
        runs = F.regexp_extract_all(F.col(col), F.lit(tok.NON_WHITESPACE_RUN), 0)
        pieces = df.select(*keep, F.explode(runs).alias(out))
        pieces = pieces.withColumn(out, F.lower(out))
        return pieces.where(F.col(out).rlike(tok.ASCII_WORD_CHAR))
    return df.select(*keep, F.explode(tok.TOKENIZERS[rule](col)).alias(out))


def filter_min_count(df: DataFrame, n: int = 2, col: str = "count") -> DataFrame:
    """Keep rows whose count is at least ``n`` (a filter after counting)."""
    return df.where(F.col(col) >= n)


def drop_rows_matching(df: DataFrame, col: str, regex: str,
                       full_match: bool = True) -> DataFrame:
    """Remove rows whose value matches ``regex``.

    With ``full_match`` the whole value must match; otherwise any substring.
    A null value never matches, so its row stays.
    """
    pattern = rf"\A(?:{regex})\z" if full_match else regex
    return df.where(~F.coalesce(F.col(col).rlike(pattern), F.lit(False)))


def apply_error_policy(df: DataFrame, bad: Column | str, policy: str = "skip",
                       message: str = "row failed validation") -> DataFrame:
    """Apply an error policy to rows flagged by ``bad``.

    ``skip`` discards flagged rows. ``fail`` aborts the job on the first
    flagged row: the check is an expression evaluated on every row, so it
    runs on the executors with no extra pass over the data.
    """
    flag = F.col(bad) if isinstance(bad, str) else bad
    flag = F.coalesce(flag, F.lit(False))
    if policy == "skip":
        return df.where(~flag)
    if policy == "fail":
        guard = F.when(flag, F.raise_error(F.lit(message)))
        return df.where(guard.isNull())
    raise ValueError(f"unknown error policy {policy!r}")


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Fit rows to a sink schema: its column order and types.

    Casts follow the session's ANSI setting, so an overflowing value fails
    the job instead of silently wrapping.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def parse_csv_records(df: DataFrame, col: str, names: list[str],
                      policy: str = "skip", empty_as_null: bool = False,
                      keep: Iterable[str] = ()) -> DataFrame:
    """Parse each line of ``col`` as one CSV record with ``len(names)`` fields.

    Fields are taken by position and stay strings; a record with another
    number of fields is skipped (``policy='skip'``) or fails the job
    (``policy='fail'``). An empty field is '' unless ``empty_as_null``.
    """
    keep = list(keep)
    parsed = with_record_fields(df.select(*keep, col), col, names)
    parsed = apply_error_policy(parsed, F.col("_fields") != len(names), policy,
                                f"CSV record without {len(names)} fields")
    values = [null_if_empty(n).alias(n) if empty_as_null else F.col(n) for n in names]
    return parsed.select(*keep, *values)


def parse_csv_with_header(df: DataFrame, col: str, header: str,
                          keep: Iterable[str] = ()) -> DataFrame:
    """Parse a column of CSV lines whose header names the fields.

    Every line equal to ``header`` is dropped (a header repeated inside the
    data, or one per file), the rest are parsed by position into the
    header's column names, all strings, with ``_fields`` holding the field
    count for an error policy to act on.
    """
    names = header.split(",")
    body = df.select(*keep, col).where(F.col(col) != header)
    return with_record_fields(body, col, names).drop(col)

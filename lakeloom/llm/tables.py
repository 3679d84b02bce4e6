"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words everywhere in this package: everything but the space
# and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sized(df: DataFrame, most_rows: int = 5_000_000) -> DataFrame:
    """``df`` of few plain columns, marked for broadcast while it has few enough rows.

    Beyond the bound the join that uses it shuffles both sides instead.
    """
    return F.broadcast(df) if df.count() <= most_rows else df

"""Table-shaped sources: Parquet tables in a folder, connector tables, catalog
tables and small literal tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_external_table(spark: SparkSession, fmt: str,
                        options: Mapping[str, str] | None = None,
                        path: str | None = None) -> DataFrame:
    """Load a table through a connector: ``format`` plus its options.

    A warehouse connector is addressed exactly like a file format, e.g.
    ``scan_external_table(spark, "jdbc", {"url": ..., "dbtable": "users"})``;
    in tests the format is ``parquet`` and ``path`` names the files.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    return reader.load(path) if path else reader.load()


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A table resolved by name through the session catalog (or metastore)."""
    return spark.table(name)


def inline_table(spark: SparkSession, mapping: Mapping[str, str],
                 key: str = "key", value: str = "value") -> DataFrame:
    """Turn a small literal dictionary into ``(key, value)`` rows."""
    schema = T.StructType([T.StructField(key, T.StringType(), False),
                           T.StructField(value, T.StringType(), True)])
    return spark.createDataFrame(sorted(mapping.items()), schema)

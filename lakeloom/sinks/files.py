"""File sinks: text lines, header CSV and run-stamped folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.text import parse_count_line

# CSV settings that survive a write and read back unchanged: RFC 4180 quote
# doubling, no trimming of outer spaces, null as an unquoted empty field and
# '' as a quoted empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading accepts both line ends and records spanning lines inside quotes.
# A quoted empty field reads as ''. Spark turns every field equal to
# ``nullValue`` into null after parsing, so on reading the marker must be a
# value text never holds: the NUL character. An unquoted empty field is still
# read as null.
CSV_READ_OPTIONS = {**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"},
                    "nullValue": "\u0000", "emptyValue": "",
                    "multiLine": "true", "mode": "FAILFAST"}


def write_text(df: DataFrame, path: str, col: str | None = None,
               mode: str = "overwrite") -> None:
    """One line per row of a single string column, written as text parts."""
    column = col or df.columns[0]
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_count_lines(df: DataFrame, path: str, key: str, count: str = "count",
                      mode: str = "overwrite") -> None:
    """Write 'key: count' lines, one per row, as text parts."""
    line = F.format_string("%s: %d", F.col(key), F.col(count)).alias("value")
    df.select(line).write.mode(mode).text(path)


def read_count_lines(spark: SparkSession, path: str, key: str = "key",
                     count: str = "count") -> DataFrame:
    """Read 'key: count' text lines back into (key string, count bigint)."""
    lines = spark.read.text(path, lineSep="\n")
    k, c = parse_count_line("value")
    return lines.select(k.alias(key), c.alias(count))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace ``path`` with CSV parts, each with a header."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def write_csv_single(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace ``path`` with exactly one CSV part with a header.

    ``repartition(1)`` keeps the upstream stages parallel and funnels only
    the final rows into one writer task; use it for results, not raw data.
    """
    df.repartition(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` with a declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_run_stamped(df: DataFrame, root: str, run_stamp: str,
                      run_col: str = "run", fmt: str = "parquet") -> None:
    """Keep each run's output in its own ``run=<stamp>`` folder under ``root``.

    Dynamic partition overwrite replaces only the folder of this stamp, so a
    rerun is idempotent and earlier runs stay untouched.
    """
    stamped = df.select(F.lit(run_stamp).alias(run_col), *df.columns)
    (stamped.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_col).format(fmt).save(root))


def read_run_stamped(spark: SparkSession, root: str, schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read all runs under ``root`` with the run column typed as in ``schema``."""
    return spark.read.schema(schema).format(fmt).load(root)


def file_name(path: Column | str) -> Column:
    """A path as a relative one that any file system takes and Spark doesn't skip as hidden."""
    parts = F.split(F.col(path) if isinstance(path, str) else path, "/", -1)
    return F.array_join(F.transform(parts, lambda part: F.concat(F.lit("f"), F.url_encode(part))), "/")


def path_of_file_name(name: Column) -> Column:
    """The path that ``file_name`` made a relative one of."""
    parts = F.split(name, "/", -1)
    return F.array_join(F.transform(parts, lambda part: F.url_decode(F.substring(part, F.lit(2), F.length(part)))), "/")


def write_raw_files(files: DataFrame, folder: str, name: str = "name", content: str = "content") -> None:
    """Write every row's bytes, unchanged, as a file of its own below ``folder``.

    Tasks write to a hidden name first and then move the file, so a task that
    runs again leaves the same files. ``folder`` is a URI of any file system
    that Arrow knows, or a path.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        for batch in batches:
            for relative, data in zip(*batch.columns, strict=True):
                parent, _, last = f"{root}/{relative}".rpartition("/")
                system.create_dir(parent)
                hidden = f"{parent}/_{uuid.uuid4().hex}"
                with system.open_output_stream(hidden) as out:
                    out.write(data.as_buffer())
                system.move(hidden, f"{parent}/{last}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["files"])

    files.select(name, content).mapInArrow(write, "files long").agg(F.sum("files")).collect()

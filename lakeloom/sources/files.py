"""File sources: text lines, CSV and partitioned folders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.operators.relational import small_side


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (column ``value``) of a file, folder or glob.

    Blank lines are kept; ``\\n``, ``\\r\\n`` and ``\\r`` all end a line.
    """
    return spark.read.text(path)


def scan_text_skip_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines without the first line of each file (column ``value``).

    Read through the CSV reader with a separator and quote that never occur,
    so each line is one field and the per-file header is skipped by the
    reader itself. Blank lines are dropped too.
    """
    return (spark.read.schema("value string")
            .options(header="true", sep="\u0001", quote="\u0000", escape="\u0000",
                     ignoreLeadingWhiteSpace="false",
                     ignoreTrailingWhiteSpace="false", nullValue="\u0002")
            .csv(path))


def scan_text_recursive(spark: SparkSession, path: str) -> DataFrame:
    """All lines of all files under a folder tree (partition columns off)."""
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), "value")


BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def plain_path(path: Column | str) -> Column:
    """The path of a file from its ``_metadata.file_path``, which is percent-encoded."""
    return F.url_decode(F.replace(F.col(path) if isinstance(path, str) else path, F.lit("+"), F.lit("%2B")))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add every line's distance from the start of its byte range; lines come in file order."""
    last, width = None, 0
    for batch in batches:
        path, start, body = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
        size = pc.binary_length(body).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        file = path.dictionary_encode().indices.to_numpy()
        new = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
        at = np.empty(len(size), np.int64)
        for first, end in zip([0, *new], [*new, len(size)], strict=True):
            if end == first:
                continue
            here = (path[int(first)].as_py(), start[first])
            width = width if here == last else 0
            sums = np.cumsum(size[first:end])
            at[first:end] = width + sums - size[first:end]
            last, width = here, width + int(sums[-1])
        yield pa.RecordBatch.from_arrays([path, batch.column(1), pa.array(at), body],
                                         names=["file", "start", "at", "raw"])


def scan_raw_lines(spark: SparkSession, path: str | list[str], recursive: bool = True,
                   returns_end: bool = True) -> DataFrame:
    """Lines as bytes, with the position of their first byte: ``(file_path, offset, body)``.

    A line ends at ``\\n``, and a ``\\r`` right before it belongs to the ending,
    unless ``returns_end`` is off.
    Bytes after the last ``\\n`` are a line too. Bytes stay as they are, valid
    UTF-8 or not, and a byte-order mark belongs to the first line.

    Files are read by byte range (``spark.sql.files.maxPartitionBytes``), so one
    of any size is spread over many tasks. A first pass sums the line lengths
    of every range; the ranges before its own, and the lines before it in its
    range, give the offset of a line. No line is shuffled while the sums,
    a row per range, are small enough to broadcast.
    """
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    meta = F.col("_metadata")
    lines = read.text(path).select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("start"),
        meta["file_size"].alias("size"), F.col("value").cast("binary").alias("raw"))
    ranges = lines.groupBy("file", "size", "start").agg(F.sum(F.octet_length("raw") + 1).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # What the reader leaves out shows in the sum: it adds an ending to a last
    # line without one, and takes the three bytes of a byte-order mark away.
    rest = F.col("size") - F.sum("bytes").over(Window.partitionBy("file"))
    ranges = ranges.select("file", "start", "size", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("before"),
                           (rest >= 2).alias("marked"), rest.isin(-1, 2).alias("open"))
    placed = lines.select("file", "start", "raw").mapInArrow(_placed, "file string, start long, at long, raw binary")
    # Were the files cut differently in the second pass, offsets would be wrong; so that fails.
    known = F.when(F.col("before").isNull(), F.raise_error(F.lit("byte ranges changed between two reads")))
    placed = placed.join(small_side(ranges), ["file", "start"], "left").where(known.isNull())

    place = F.col("before") + F.col("at")
    mark = F.lit(BYTE_ORDER_MARK)
    offset = F.when(F.col("marked") & (place > 0), place + 3).otherwise(place)
    raw = F.when(F.col("marked") & (place == 0), F.concat(mark, "raw")).otherwise(F.col("raw"))
    ended = ~F.col("open") | (offset + F.octet_length(raw) < F.col("size"))
    body = F.when(F.lit(returns_end) & ended & (F.substring(raw, -1, 1) == F.lit(b"\r")), F.substring(raw, F.lit(1), F.octet_length(raw) - 1))
    found = placed.select(plain_path("file").alias("file_path"), offset.alias("offset"), F.coalesce(body, raw).alias("body"))

    # A file that is nothing but a byte-order mark has no line for the reader.
    short = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    short = short.where("length = 3").select(F.col("_metadata.file_path").alias("file")).join(
        ranges.select("file"), "file", "left_anti")
    return found.unionByName(short.select(plain_path("file").alias("file_path"), F.lit(0).cast("long").alias("offset"),
                                          mark.alias("body")))


def scan_text_offsets(spark: SparkSession, path: str | list[str], recursive: bool = True) -> DataFrame:
    """``scan_raw_lines`` with the body as text; bytes that are no UTF-8 stay in it as they are."""
    return scan_raw_lines(spark, path, recursive).withColumn("body", F.col("body").cast("string"))


def lines_with_offsets(files: DataFrame, path: str = "path",
                       content: str = "content") -> DataFrame:
    """Cut whole files ``(path, content)`` into ``(file_path, offset, body)``.

    Lines and offsets are those of ``scan_text_offsets``. For files that come
    as values, such as those of a stream; each must fit into memory.
    """
    # Latin-1 maps every byte to one character and back, whatever the bytes mean.
    text = F.decode(F.col(content), "ISO-8859-1")
    lines = files.select(F.col(path).alias("file_path"), F.octet_length(content).alias("_size"),
                         F.posexplode(F.split(text, "\n", -1)).alias("pos", "raw"))
    before = Window.partitionBy("file_path").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.length("raw") + 1).over(before), F.lit(0)).cast("bigint")
    lines = lines.withColumn("offset", offset)
    # What follows a final line end, or is all of an empty file, is no line.
    lines = lines.where(F.col("offset") < F.col("_size"))
    ended = F.col("offset") + F.length("raw") < F.col("_size")
    body = F.when(ended, F.regexp_replace("raw", r"\r\z", "")).otherwise(F.col("raw"))
    return lines.select("file_path", "offset", F.encode(body, "ISO-8859-1").cast("string").alias("body"))


def scan_csv_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV with column names from the header; every column is a string."""
    return spark.read.options(header="true", inferSchema="false", quote='"', escape='"').csv(path)


def scan_csv_typed(spark: SparkSession, path: str | list[str],
                   schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """CSV with the header skipped and a declared schema.

    ``FAILFAST`` aborts on a malformed row; ``DROPMALFORMED`` skips it.
    Spark does not enforce ``nullable=False`` here, so required fields must
    be checked with an error policy afterwards.
    """
    return (spark.read.schema(schema)
            .options(header="true", mode=mode, quote='"', escape='"')
            .csv(path))


def scan_partition(df: DataFrame, **parts: object) -> DataFrame:
    """Select partitions of a ``key=value`` layout by value.

    Applied to a partitioned scan, the equality filters become partition
    filters, so other partitions' files are never listed or read.
    """
    for key, value in parts.items():
        df = df.where(F.col(key) == F.lit(value))
    return df

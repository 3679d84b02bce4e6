"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform)
turns a vector, and the signed axis nearest to its direction names its bucket.
Every table has rotations of its own. A query looks into the buckets of its
nearest axes in every table, and what it meets there is ranked by exact
distance, so only the choice of candidates is approximate.

Buckets get finer as the rows grow: from ``FINER_FROM`` rows on, the axis of a
second rotation is added to the name. A bucket with more than ``BLOCK_ROWS``
rows is split into blocks that each meet all queries of the bucket, so no
candidate is left out, however uneven the buckets are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table

TABLES = 4
#: Buckets of every table that a query looks into while names have one axis.
PROBES = 24
FINER_FROM = 500_000
BLOCK_ROWS = 16_384
#: Distances that a task computes at a time.
CELLS = 1 << 22


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, -1, 2, step)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        x = np.stack([left + right, left - right], axis=2).reshape(n, size)
        step *= 2
    return x / np.sqrt(size)


def _axes(x: np.ndarray, seed: int) -> np.ndarray:
    """How near each row lies to every signed axis after a pseudo-rotation."""
    n, size = x.shape
    width = 1 << max(1, (size - 1).bit_length())
    turned = np.zeros((n, width))
    turned[:, :size] = x
    signs = np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        turned = _hadamard(turned * sign)
    return np.concatenate([turned, -turned], axis=1)


def bucket_names(x: np.ndarray, finer: int = 1, probes: int = 1) -> np.ndarray:
    """Names of the ``probes`` nearest buckets of every row, for all tables side by side.

    ``finer`` is the number of signed axes of the second rotation in use.
    """
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    names = []
    for table in range(TABLES):
        near = _axes(x, 2 * table)
        if finer > 1:
            second = _axes(x, 2 * table + 1)
            half, used = second.shape[1] // 2, min(finer, second.shape[1]) // 2
            second = np.concatenate([second[:, :used], second[:, half:half + used]], axis=1)
            near = (near[:, :, None] + second[:, None, :]).reshape(len(x), -1)
        count = min(probes, near.shape[1])
        top = (near.argmax(1)[:, None] if count == 1
               else np.argpartition(-near, count - 1, axis=1)[:, :count])
        names.append(top + (x.shape[1] * TABLES + table) * (1 << 32))
    return np.concatenate(names, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _hashed(rows: DataFrame, finer: int, probes: int) -> DataFrame:
    """``(id, vector, bucket)``: a row for every bucket that a vector stands in or looks into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                names = bucket_names(_matrix(part.column(1)), finer, probes)
                ends = np.arange(len(names) + 1, dtype=np.int32) * names.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, names.reshape(-1))],
                    names=["id", "vector", "buckets"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    named = rows.mapInArrow(run, f"id {kinds['id']}, vector {kinds['vector']}, buckets array<long>")
    return named.select("id", "vector", F.explode("buckets").alias("bucket"))


def _ranked(near: np.ndarray, slack: float, query: np.ndarray, own: int, ids: np.ndarray,
            rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` nearest rows, from squares that are right within ``slack``."""
    near = np.where(ids == own, np.inf, near)
    limit = np.partition(near, k - 1)[k - 1] if len(near) > k else np.inf
    some = np.flatnonzero((near <= limit + slack) & (near < np.inf))
    exact = np.sqrt(((rows[some] - query) ** 2).sum(1))
    order = np.lexsort((ids[some], exact))[:k]
    return ids[some][order], exact[order]


def _searched(met: DataFrame, k: int, id_type: str) -> DataFrame:
    """``(query_id, vec_id, score)``: the ``k`` nearest rows of each block for every query in it.

    Rows of a block come before its queries. A task holds the rows of one
    block and lets the queries pass by.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, ids, rows = None, [], np.empty(0, np.int64), None
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                bucket, block, asks = place[:, start]
                part = batch.slice(start, end - start)
                if now != (bucket, block):
                    now, held, rows = (bucket, block), [], None
                if not asks:
                    held.append((part.column(3).to_numpy(), _matrix(part.column(4))))
                    continue
                if not held:
                    continue
                if rows is None:
                    ids, rows = map(np.concatenate, zip(*held, strict=True))
                    square = (rows ** 2).sum(1)
                own, queries = part.column(3).to_numpy(), _matrix(part.column(4))
                step = max(1, CELLS // len(rows))
                for at in range(0, len(queries), step):
                    some = queries[at:at + step]
                    length = (some ** 2).sum(1)
                    near = length[:, None] + square - 2 * some @ rows.T
                    slack = 1e-12 * (length + square.max())
                    found = [_ranked(*each, rows=rows, ids=ids, k=k)
                             for each in zip(near, slack, some, own[at:at + step], strict=True)]
                    names = np.repeat(own[at:at + step], [len(f[0]) for f in found])
                    vec_ids, scores = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names), pa.array(vec_ids), pa.array(scores)],
                        names=["query_id", "vec_id", "score"])

    return met.mapInArrow(run, f"query_id {id_type}, vec_id {id_type}, score double")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, probes: int = PROBES,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` found for each query.

    ``score`` is the Euclidean distance in double precision; of equal
    distances the smaller id goes first. Ids are whole numbers. A query never finds its own id.
    Vectors that are null, empty or zero, or hold a null or an infinite
    component or a NaN, take no part on either side, nor do rows without an id.
    Vectors of different lengths don't meet. Repeated rows count once, and
    other columns are ignored.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        rows = df.where(F.col(id_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0))
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))

    rows, asked = usable(vectors), usable(queries)
    # The least power of two that keeps the buckets at their size, up to all axes of 64 dimensions.
    finer = min(1 << (max(rows.count() - 1, 0) // FINER_FROM).bit_length(), 128)
    stored = _hashed(rows, finer, 1)
    asked = _hashed(asked, finer, round(probes * finer ** 0.85))

    crowded = stored.groupBy("bucket").count().where(F.col("count") > BLOCK_ROWS).select(
        "bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    stored = stored.join(crowded, "bucket", "left").select(
        "bucket", F.pmod(F.xxhash64("id"), blocks).alias("block"),
        F.lit(0).alias("asks"), "id", "vector")
    asked = asked.join(crowded, "bucket", "left").select(
        "bucket", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
        F.lit(1).alias("asks"), "id", "vector")
    met = stored.unionByName(asked).repartition("bucket", "block").sortWithinPartitions(
        "bucket", "block", "asks")
    found = _searched(met, k, "long")
    # Tables find the same pair at the same distance, so equal rows share a rank.
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))

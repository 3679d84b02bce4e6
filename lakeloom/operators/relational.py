"""Joins, grouped counts, SQL over named DataFrames, top-k and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_replace(df: DataFrame, col: str, mapping: DataFrame,
                   key: str = "key", value: str = "value",
                   out: str | None = None) -> DataFrame:
    """Replace values of ``col`` found among the mapping's keys.

    Values without a key, and nulls, stay as they are. The result goes to
    ``out`` (default: ``col`` itself). Keys are made unique first so a
    repeated key can never multiply rows. Spark broadcasts the mapping while
    its size in bytes allows.
    """
    out = out or col
    lookup = (mapping.where(F.col(key).isNotNull())
              .groupBy(F.col(key).alias("_lookup_key"))
              .agg(F.min(value).alias("_lookup_value")))
    joined = df.join(lookup, F.col(col) == F.col("_lookup_key"), "left")
    result = F.coalesce(F.col("_lookup_value"), F.col(col))
    return joined.withColumn(out, result).drop("_lookup_key", "_lookup_value")


def count_by(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Rows per key (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_by_keys(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per combination of keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def length_histogram(df: DataFrame, col: str, key: str = "key",
                     name: str = "count") -> DataFrame:
    """Number of values per value length in code points."""
    return (df.groupBy(F.length(col).cast("int").alias(key))
            .agg(F.count(F.lit(1)).alias(name)))


def sql_over(spark, query: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in the query as ``{name}``.

    The DataFrames are bound for this query only; no global view is created.
    """
    return spark.sql(query, **tables)


def top_k(df: DataFrame, by: str, key: str, k: int = 100,
          rank: str | None = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``by``, ties broken by ``key`` ascending.

    Planned as a take-ordered: every partition keeps its own top ``k`` and
    one task merges at most ``k`` rows per partition. The rank is numbered
    over those final ``k`` rows only.
    """
    top = df.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)
    if rank is None:
        return top
    order = Window.orderBy(F.col(by).desc(), F.col(key).asc())
    return top.withColumn(rank, F.row_number().over(order).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, by: str,
                    key: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``by`` in every group, ties by ``key``.

    A ranking window filtered to ``rank <= k`` is planned with a group limit
    that runs before the shuffle too, so a group with millions of rows sends
    only ``k`` rows per input partition to its final task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    order = Window.partitionBy(*groups).orderBy(F.col(by).desc(), F.col(key).asc())
    ranked = df.withColumn(rank, F.row_number().over(order).cast("int"))
    return ranked.where(F.col(rank) <= k)


def top_one_per_group(df: DataFrame, group: Sequence[str] | str, by: str,
                      key: str) -> DataFrame:
    """The row with the highest ``by`` per group, ties to the smallest ``key``.

    Computed as the minimum of ``(-by, key)``: an ordinary aggregate that
    combines partially on every partition, so a hot group never gathers.
    """
    groups = [group] if isinstance(group, str) else list(group)
    best = F.min(F.struct((-F.col(by)).alias("neg"), F.col(key).alias("key")))
    return (df.groupBy(*groups).agg(best.alias("_best"))
            .select(*groups, F.col("_best.key").alias(key),
                    (-F.col("_best.neg")).alias(by)))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result (order it first for stable output)."""
    return df.limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate inputs by column name, keeping duplicates."""
    first, *rest = dfs
    for other in rest:
        first = first.unionByName(other)
    return first


def small_side(df: DataFrame, most_bytes: int = 8 << 20, most_rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if its rows, fetched up to a bound, prove small enough.

    For a side of a join that summarises the other one: Spark can't foresee its
    size and would shuffle both. Beyond either bound ``df`` comes back as it
    is, and Spark chooses the join.
    """
    rows = df.limit(most_rows + 1).toArrow()
    if rows.num_rows > most_rows or rows.nbytes > most_bytes:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows.to_pylist(), df.schema))

"""Mixing documents to target shares of tokens per source, language and topic.

Documents fall into cells, one per combination of the mixed columns.
Iterative proportional fitting rakes the cells' token weights to one target
after the other until all of them hold, never above what a cell has to give.
A document is then drawn with the probability raked weight over tokens of its
cell, so the expected tokens of the sample follow the targets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import WORD, read_table
from lakeloom.session import saved


#: Rounds of fitting between two looks at how far the targets are.
ROUNDS_PER_LOOK = 5


def coarse_topic(text: Column) -> Column:
    """What kind of text it is: ``licensed``, ``table``, ``code`` or ``prose``."""
    return (F.when(text.contains("License"), "licensed")
            .when(text.contains(" | "), "table")
            .when(text.rlike(r"[#$%&*]{3}"), "code").otherwise("prose"))


def tempered_shares(cells: DataFrame, column: str, power: float = 0.5) -> DataFrame:
    """``(<column>, share)``: token shares raised to a power, so small groups gain."""
    groups = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    total = groups.agg(F.sum("share").alias("total"))
    return groups.join(F.broadcast(total)).select(column, (F.col("share") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, rounds: int = 10,
         tolerance: float = 0.005) -> DataFrame:
    """Add ``weight``, the tokens that each cell should give, to ``cells``.

    ``cells`` holds the target columns and ``tokens``; a target is a table of
    ``(<column>, share)`` with shares that sum to 1. ``budget`` is the share
    of all tokens wanted. Values without a target share get weight 0. Raking
    stops once no group is further than ``tolerance`` of all wanted tokens
    from its target, or after ``rounds``: targets that the cells cannot meet
    are approached from below, as a cell never gives more than it has.
    """
    wanted = budget * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    raked = cells.withColumn("weight", F.col("tokens") * F.lit(float(budget)))
    for column, shares in targets.items():
        shares = shares.select(F.col(column).alias("_value"), (F.col("share") * wanted).alias(f"_{column}"))
        raked = raked.join(shares, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
    raked = raked.fillna(0.0, [f"_{column}" for column in targets])
    sums = {column: F.sum("weight").over(Window.partitionBy(column)) for column in targets}
    gap = F.greatest(F.lit(0.0), *(F.abs(sums[column] - F.col(f"_{column}")) for column in targets))
    # A job per round: all have the same small plan, however many rounds it takes.
    raked = saved(raked)
    for done in range(1, rounds + 1):
        for column in targets:
            factor = F.col(f"_{column}") / F.nullif(sums[column], F.lit(0.0))
            raked = raked.withColumn("weight", F.least(
                "tokens", F.coalesce(F.col("weight") * factor, F.lit(0.0))))
        raked = saved(raked)
        if done % ROUNDS_PER_LOOK == 0 and (
                raked.select(gap.alias("gap")).agg(F.max("gap")).first()[0] or 0.0) <= tolerance * wanted:
            break
    return raked.drop(*(f"_{column}" for column in targets))


def mix_documents(docs: DataFrame, columns: dict[str, Column], budget: float = 0.5, seed: int = 17,
                  targets: dict[str, DataFrame] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Draw documents so that tokens follow the targets of every mixed column.

    ``columns`` names each mixed column and the expression that gives it;
    without ``targets`` each gets its tempered shares. The result has one row
    per row of ``docs``: ``(<id_col>, <columns>, n_tokens, probability,
    sampled)``. Tokens are words; a null text has none. The draw hashes id and
    text with the seed, so reruns agree and repeated rows share their fate.
    A document without words is never drawn; null is a group of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = docs.select(F.col(id_col), *(c.alias(name) for name, c in columns.items()),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"),
                       draw.alias("_draw"))
    rows = saved(rows)
    cells = saved(rows.groupBy(*columns).agg(F.sum("n_tokens").cast("double").alias("tokens")))
    targets = targets or {name: tempered_shares(cells, name) for name in columns}
    raked = rake(cells, targets, budget)
    chance = raked.select(*(F.col(name).alias(f"_{name}") for name in columns), F.when(
        F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("probability"))
    same = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in columns))
    # One row per cell on the right: Spark broadcasts it when its size allows.
    return rows.join(chance, same).select(
        id_col, *columns, "n_tokens", "probability",
        (F.col("_draw") < F.col("probability")).alias("sampled"))


def document_columns() -> dict[str, Column]:
    """The columns that documents are mixed by."""
    return {"source": F.col("source"), "lang": F.col("lang"),
            "topic": coarse_topic(F.coalesce("text", F.lit("")))}


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated probability and draw of every document."""
    return mix_documents(read_table(spark, data_dir, "documents"), document_columns())

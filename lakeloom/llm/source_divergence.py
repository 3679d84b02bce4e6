"""How far the sources of a language differ in their words.

Every source gets smoothed probabilities of the language's kept terms, in whole
billionths, and two sources are as far apart as these differ in sum. The sum
runs over counts instead of terms: for every source and count a bitmap says
which terms occur that often there. The AND of two bitmaps holds the terms
that share one difference, so its bits are counted and multiplied by it. Terms
that a source lacks have no bitmap; they are what the others leave.

Bitmaps come in blocks of about ``BLOCK_TERMS`` terms. A task compares all
sources within a block, and blocks are added up afterwards.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table
from lakeloom.operators.relational import small_side
from lakeloom.session import saved

#: Terms are runs of ASCII letters and characters beyond ASCII, here as UTF-8 bytes.
_TERM = re.compile(rb"[A-Za-z\x80-\xFF]+")
BLOCK_TERMS = 1024
#: Added to every count, so that no probability is zero.
SMOOTHING = 5
#: Entries that a task counts before it passes them on; it bounds memory.
HELD_TERMS = 500_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences, and documents with the term."""
    def emit(seen: dict, within: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in seen.items():
            size = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                 pa.array(list(counts), pa.binary()).cast(pa.string()),
                 pa.array(counts.values(), pa.int64()),
                 pa.array(map(within[lang, source].__getitem__, counts), pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, within = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                key, terms = (lang.as_py(), source.as_py()), _TERM.findall(text.as_buffer().to_pybytes().lower())
                seen[key].update(terms)
                within[key].update(set(terms))
            if sum(map(len, seen.values())) > HELD_TERMS:
                yield from emit(seen, within)
                seen.clear()
                within.clear()
        yield from emit(seen, within)

    counted = docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: str, kinds: str) -> Column:
    """A smoothed probability in whole billionths, one at least; exact for any count."""
    n = F.col(n) if isinstance(n, str) else n
    above = F.lit(1_000_000_000).cast("decimal(20,0)") * (n + SMOOTHING)
    below = (F.col(total) + SMOOTHING * F.col(kinds)).cast("decimal(20,0)")
    return 1 + F.call_function("div", above, below)


def _differences(table: pa.Table) -> pa.Table:
    """Sums over one block of terms for every two sources of a language.

    ``table`` has a row for every source, count and 64 terms, and one without
    a bitmap for every source, which tells its share of terms that it lacks.
    """
    lang, terms = table["lang"][0].as_py(), table["terms"][0].as_py()
    level = table["n"].to_numpy()
    names, source = np.unique(np.array(table["source"].to_pylist(), object), return_inverse=True)
    share, word = table["share"].to_numpy(), table["word"].to_numpy()
    bits = table["bits"].to_numpy().view(np.uint64)
    maps = []
    for i in range(len(names)):
        own = source == i
        lacking = share[own & (level == 0)][0]
        own &= level > 0
        levels, first, row = np.unique(level[own], return_index=True, return_inverse=True)
        grid = np.zeros((len(levels), (terms + 63) // 64), np.uint64)
        grid[row, word[own]] = bits[own]
        maps.append((grid, share[own][first], lacking, np.bitwise_count(grid).sum(1).astype(np.int64)))
    out = []
    for i, (left, p, p_none, n_left) in enumerate(maps):
        for j in range(i + 1, len(maps)):
            right, q, q_none, n_right = maps[j]
            joint = np.stack([np.bitwise_count(row & right).sum(1) for row in left]).astype(np.int64) \
                if len(left) and len(right) else np.zeros((len(left), len(right)), np.int64)
            neither = terms - n_left.sum() - n_right.sum() + joint.sum()
            value = ((joint * np.abs(p[:, None] - q)).sum() + neither * abs(p_none - q_none)
                     + ((n_left - joint.sum(1)) * np.abs(p - q_none)).sum()
                     + ((n_right - joint.sum(0)) * np.abs(q - p_none)).sum())
            out.append((names[i], names[j], int(value)))
    left, right, value = zip(*out, strict=True) if out else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(out), pa.string()), "a": pa.array(left, pa.string()),
                     "b": pa.array(right, pa.string()), "value": pa.array(value, pa.int64())})


def compare_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for ``docs(lang, source, text)``.

    Part ``pair`` ranks the other sources of the language by how far they are
    from this one, the farthest first. Part ``term`` ranks up to ``top_terms``
    terms that the source uses more than its language as a whole. Terms in
    fewer than ``min_docs`` documents of a language are left out. Nulls count
    as empty text, a null language or source as one named by the empty text.
    A source without terms is compared like any other. Repeated rows are
    documents of their own, ties go to the smaller item, and other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(count_terms(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
    kept = saved(kept.where(F.col("docs") >= min_docs).drop("docs"))
    langs = small_side(kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("all_n").alias("all_total")))

    blocks = F.ceil(F.col("kinds") / BLOCK_TERMS)
    kept = kept.join(langs, "lang").select(
        "*", F.pmod(F.xxhash64("term"), blocks).alias("block"), _share("all_n", "all_total", "kinds").alias("usual"))
    order = Window.partitionBy("lang", "block").orderBy("term")
    kept = kept.withColumn("place", F.row_number().over(order) - 1)
    cells = saved(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]))

    groups = docs.select("lang", "source").distinct()
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(groups.join(totals, ["lang", "source"], "left").fillna(0, ["total"]).join(langs, "lang", "left")
                   .fillna(0, ["kinds"]).select("lang", "source", "total", "kinds"))
    sources = small_side(groups.drop("kinds"))
    cells = cells.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", "kinds"))

    words = cells.groupBy("lang", "block", "source", "n", F.expr("place div 64").alias("word")).agg(
        F.first("share").alias("share"), F.expr("bit_or(shiftleft(1L, place % 64))").alias("bits"))
    sizes = kept.groupBy("lang", "block").agg(F.count("*").alias("terms"))
    lacking = sizes.join(small_side(groups), "lang").select(
        "lang", "block", "source", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("word"),
        _share(F.lit(0), "total", "kinds").alias("share"), F.lit(0).cast("long").alias("bits"))
    maps = words.unionByName(lacking).join(sizes, ["lang", "block"])
    apart = maps.groupBy("lang", "block").applyInArrow(
        _differences, "lang string, a string, b string, value long")
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))

    a, b = groups.select("lang", F.col("source").alias("a")), groups.select("lang", F.col("source").alias("b"))
    pairs = a.join(b, "lang").where("a < b").join(apart, ["lang", "a", "b"], "left").fillna(0, ["value"])
    both = pairs.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")
    above = cells.where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    def ranked(df: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                         F.row_number().over(order).alias("rank"))

    return ranked(both, "pair").unionByName(ranked(above, "term").where(F.col("rank") <= top_terms))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of every language are, and the terms that set each apart."""
    return compare_sources(read_table(spark, data_dir, "documents"))

"""Near copies: an exact Jaccard join over word shingles, as connected classes.

Texts with equal shingle sets are one node. Two nodes that are similar enough
share a token (a shingle's hash) among the first few of each, under any order
of all tokens. Tokens are put in two orders that both place common tokens
last; candidates must meet in the prefixes of both.

Within the nodes that share a token, all are first compared to one of them,
unless a bound (below) rules that pair out.
That joins most of a large group of copies. Further pairs are compared only
across the classes found so far, and only where none of three bounds rules
them out: the prefix tokens that stand in no other prefix, the triangle inequality
of the Jaccard distance, and the parity marks of both sets, which tell how many
tokens at least only one of them has. So no link between different classes is
lost, and few pairs of a large group need their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table, sized
from lakeloom.operators.components import connected_components
from lakeloom.session import saved

SHINGLE_WORDS = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: A token is common when this share of documents or more has it.
COMMON_SHARE = 2e-4
#: Most parts in which pairs are compared, to bound the disk that their sets take.
ROUNDS = 4
#: Pairs for which another part is worth its jobs.
ROUND_PAIRS = 20_000
#: 64-bit words of parity marks per set.
MARK_WORDS = 16



def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Bytes of a word up to which it is hashed together with all others of its text.
SHORT_WORD = 256
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
#: Odd factors that tell the places of a shingle's words apart.
_PLACE = _mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_POWER = np.multiply.accumulate(np.full(SHORT_WORD, 0xD1342543DE82EF95, np.uint64))


def _word_hashes(text: bytes) -> np.ndarray:
    """One polynomial hash per word, ASCII letters in lower case."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    size = end - start
    first = np.cumsum(size) - size
    place = np.minimum(np.arange(first[-1] + size[-1]) - np.repeat(first, size), SHORT_WORD - 1)
    letters = data[inside[1:-1].view(bool)]
    hashes = np.add.reduceat(_BYTE.take(letters) * _POWER.take(place), first)
    for i in np.flatnonzero(size > SHORT_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(text[start[i]:end[i]].lower())
    return hashes


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the 5-word shingles, ASCII letters in lower case.

    A text of fewer words is one shingle, a text without words has none.
    """
    hashes = _word_hashes((text or "").encode())
    if not len(hashes):
        return hashes
    hashes = _mixed(hashes)
    width = min(SHINGLE_WORDS, len(hashes))
    n = len(hashes) - width + 1
    rolled = np.full(n, width, np.uint64)
    for i in range(width):
        rolled += hashes[i:i + n] * _PLACE[i]
    rolled = _mixed(rolled)
    rolled.sort()
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]


def prefix_length(n: int) -> int:
    """Tokens of a set of ``n`` among which any similar set must have one."""
    return n - (PERCENT * n + 99) // 100 + 1


def _common_tokens(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of at least ``COMMON_SHARE`` of all documents, and their counts.

    Each batch reports what it holds three times or more. A set of n tokens
    adds at most n * COMMON_SHARE documents' worth, so at most (mean set size)
    / COMMON_SHARE tokens qualify, however many documents there are. They only
    order the tokens: the classes come out the same under any order.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py()) for text in batch.column(0)]
            tokens, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]),
                                       return_counts=True)
            often = counts >= 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[often].view(np.int64)), pa.array(counts[often])],
                names=["token", "n"])

    found = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n"))
    least = max(3.0, COMMON_SHARE * docs.count())
    rows = found.where(F.col("n") >= least).toArrow()
    tokens = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], rows["n"].to_numpy()[order]


def _prefix(tokens: np.ndarray, common: np.ndarray, counts: np.ndarray, turn: int) -> np.ndarray:
    """The first tokens of a set under order ``turn``: rare ones by hash, then common ones."""
    if not len(tokens):
        return tokens
    keys = _mixed(tokens ^ np.uint64(turn)) if turn else tokens
    rank = np.zeros(len(tokens), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
        rank = np.where(common[at] == tokens, counts[at], 0)
    return tokens[np.lexsort((keys, rank))[:prefix_length(len(tokens))]]


def _prefixes(docs: DataFrame, common: Broadcast) -> DataFrame:
    """``(doc_id, node, n, first)``: set identity, size and prefix under the first order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = common.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingles(text.as_py()) for text in batch.column(1)]
                first = [_prefix(s, tokens, counts, 0) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), _nodes(sets), pa.array(map(len, sets), pa.int64()), _lists(first)],
                    names=["doc_id", "node", "n", "first"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, node long, n long, first array<long>")


def _nodes(sets: list[np.ndarray]) -> pa.Array:
    digests = [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
    return pa.array(digests, pa.int64())


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))


def _marks(tokens: np.ndarray, words: int = MARK_WORDS) -> np.ndarray:
    """One bit per bin of tokens: whether the set has an odd number of them.

    Bits in which two sets differ are bins with a token that only one has.
    """
    bins = np.bincount((tokens % np.uint64(64 * words)).view(np.int64), minlength=64 * words)
    return np.packbits((bins & 1).astype(bool)).view(np.uint64)


def _fine_marks(tokens: np.ndarray) -> np.ndarray:
    """Marks that grow with the set, by powers of two, to two bins a token or more."""
    return _marks(tokens, max(MARK_WORDS, 1 << (len(tokens) // 32).bit_length()))


def _sketches(docs: DataFrame, common: Broadcast) -> DataFrame:
    """``(node, second, marks, fine)``: prefixes under the second order, parities of the whole sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, counts = common.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                sets = [shingles(text.as_py()) for text in whole.slice(start, 1000).column(0)]
                second = [_prefix(s, tokens, counts, 1) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [_nodes(sets), *map(_lists, (second, list(map(_marks, sets)), list(map(_fine_marks, sets))))],
                    names=["node", "second", "marks", "fine"])

    return docs.select("text").mapInArrow(
        run, "node long, second array<long>, marks array<long>, fine array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """``(node, tokens)``: whole sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                sets = [shingles(text.as_py()) for text in whole.slice(start, 1000).column(0)]
                yield pa.RecordBatch.from_arrays([_nodes(sets), _lists(sets)], names=["node", "tokens"])

    return docs.select("text").mapInArrow(run, "node long, tokens array<long>").dropDuplicates(["node"])


def _shared_rows(rows: DataFrame, order: str) -> DataFrame:
    """``(token, node)`` for the prefix tokens that more than one node has."""
    tokens = rows.select("node", F.explode(order).alias("token"))
    # The two extremes combine before the shuffle, however common a token is.
    shared = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = saved(shared.where("low < high").select("token"))
    return tokens.join(sized(shared), "token", "left_semi").distinct()


def _bound(n_a: Column, n_b: Column, most_shared: Column) -> Column:
    """Whether sets of these sizes can link when they share at most so many tokens."""
    return (100 + PERCENT) * most_shared >= PERCENT * (n_a + n_b)


def _apart(a: Column, b: Column) -> Column:
    """Tokens at least that only one of two sets with these parity marks has."""
    return reduce(add, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
                        for i in range(MARK_WORDS)))


def _finely_apart(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``apart`` to ``pairs(a, b, ...)``: the same by fine marks, which long sets don't fill up.

    Sets that can link differ in size by less than half, so at most one of
    two marks is longer, and twice as long: its halves are folded together.
    """
    left, right = (marks.select(F.col("node").alias(x), F.col("fine").alias(f"{x}_fine")) for x in "ab")
    size = F.least(F.size("a_fine"), F.size("b_fine"))

    def folded(fine: str) -> Column:
        halves = F.zip_with(F.slice(fine, 1, size), F.slice(fine, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(fine) > size, halves).otherwise(F.col(fine))

    differing = F.zip_with(folded("a_fine"), folded("b_fine"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return pairs.join(left, "a").join(right, "b").select(*pairs.columns, apart.alias("apart"))


def _near_marks(n_a: Column, n_b: Column, apart: Column) -> Column:
    """Whether sets of these sizes can link when so many tokens are in only one."""
    return (100 + PERCENT) * apart <= (100 - PERCENT) * (n_a + n_b)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``similarity`` to ``pairs(a, b, ...)``, and ``linked``.

    Every pair carries a whole set through a shuffle. Many pairs are compared in up to
    ``ROUNDS`` parts, each with its own shuffle files, which are gone when the next begins.
    Few are compared at once, as every job takes memory of Spark's driver.
    """
    rounds = min(ROUNDS, 1 + pairs.count() // ROUND_PAIRS)
    parts = [_compared_part(pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(rounds)) == part), sets)
             for part in range(rounds)]
    return reduce(DataFrame.union, map(saved, parts))


def _compared_part(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"))
    joined = pairs.join(left, "a").join(right, "b")
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    joined = joined.withColumn("both", both).withColumn(
        "either", F.size("a_tokens") + F.size("b_tokens") - F.col("both"))
    return joined.select(*pairs.columns, (F.col("both") / F.col("either")).alias("similarity"),
                         (100 * F.col("both") >= PERCENT * F.col("either")).alias("linked"))


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. A text without words links with nothing; a null text counts as
    empty. Repeated rows are copies like any other, a null id never names a
    class of rows that have ids, and other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_tokens(docs))
    rows = saved(_prefixes(docs, common))

    first = saved(_shared_rows(rows, "first"))
    size = rows.where("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first(F.size("first")).alias("prefix"))
    shared = first.groupBy("node").agg(F.count("*").alias("shared"))
    # Of two nodes, the one whose prefix ends first has all that they share of it in
    # the other's prefix too. So the greater "open" of the two bounds their intersection.
    size = saved(size.join(shared, "node").select(
        "node", "doc_id", "n", (F.col("n") - F.col("prefix") + F.col("shared")).alias("open")))
    rows = rows.drop("first")
    groups = saved(first.join(size.drop("doc_id"), "node"))
    # Of two nodes that link, one at least could share enough with the smallest set here.
    room = F.max((100 + PERCENT) * F.col("open") - PERCENT * F.col("n"))
    alive = groups.groupBy("token").agg(room.alias("room"), F.min("n").alias("least"))
    alive = alive.where(F.col("room") >= PERCENT * F.col("least")).select("token")
    groups = saved(groups.join(alive, "token", "left_semi"))

    wanted = saved(size.join(groups.select("node").distinct(), "node", "left_semi").select("doc_id"))
    sketches = _sketches(docs.join(sized(wanted), "doc_id", "left_semi"), common)
    sketches = saved(sketches.dropDuplicates(["node"]))
    # Nodes that met another under the first order must do so under the second.
    met = saved(_shared_rows(sketches, "second").select("node").distinct())
    groups = groups.join(sized(met), "node", "left_semi")
    centers = groups.groupBy("token").agg(F.min(F.struct(-F.col("open") / F.col("n"), "node", "n", "open")).alias("c"))
    spokes = saved(groups.join(centers, "token").select(
        F.col("c.node").alias("center"), F.col("c.n").alias("center_n"), F.col("c.open").alias("center_open"),
        "node", "n", "open").distinct())
    marks = sketches.join(size.select("node", "doc_id"), "node").select("node", "doc_id", "marks", "fine")
    return _classes(docs, rows, spokes, saved(marks)).withColumnRenamed("doc_id", id_col)


def _whole_sets(docs: DataFrame, marks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sets of the nodes in ``pairs(a, b)``."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    named = saved(marks.join(nodes, "node", "left_semi").select("doc_id").distinct())
    return saved(_sets(docs.join(sized(named), "doc_id", "left_semi")))


def _classes(docs: DataFrame, rows: DataFrame, spokes: DataFrame, marks: DataFrame) -> DataFrame:
    """Compare all nodes to their tokens' centers, then what is left across classes."""
    room = F.least(F.greatest("center_open", "open"), "center_n", "n")
    pairs = spokes.where((F.col("node") != F.col("center")) & _bound(F.col("center_n"), F.col("n"), room)).select(
        F.col("center").alias("a"), F.col("node").alias("b"), F.col("center_n").alias("a_n"), F.col("n").alias("b_n"))
    pairs = saved(_finely_apart(pairs, marks))
    near = _near_marks(F.col("a_n"), F.col("b_n"), F.col("apart"))
    close = pairs.where(near).select("a", "b")
    compared = _compared(close, _whole_sets(docs, marks, close))
    links = compared.where("linked").select("a", "b")
    classes = connected_components(links)

    # Pairs that a bound rules out were not compared, but are known to be some way apart.
    distance = compared.select("a", "b", (1 - F.col("similarity")).alias("least"), (1 - F.col("similarity")).alias("most"))
    distance = distance.union(pairs.where(~near).select(
        "a", "b", 2 * F.col("apart") / (F.col("a_n") + F.col("b_n") + F.col("apart")), F.lit(1.0)))
    distance = distance.withColumnsRenamed({"a": "center", "b": "node"})
    # Nodes that share several tokens meet at one center, so their pair comes up once there.
    placed = (spokes.join(distance, ["center", "node"], "left").join(classes, "node", "left").select(
        "center", "node", "n", "open", F.coalesce("component", "node").alias("class"),
        F.when(F.col("node") == F.col("center"), 0.0).otherwise(F.coalesce("least", F.lit(1 - PERCENT / 100))).alias("least"),
        F.when(F.col("node") == F.col("center"), 0.0).otherwise(F.coalesce("most", F.lit(1.0))).alias("most")))
    split = placed.groupBy("center").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    placed = placed.join(split.select("center"), "center", "left_semi")
    placed = saved(placed.join(marks.select("node", "marks"), "node"))
    a, b = placed.alias("a"), placed.alias("b")
    reach = 1 - PERCENT / 100 + 1e-9
    across = a.join(b, (F.col("a.center") == F.col("b.center")) & (F.col("a.node") < F.col("b.node"))
                    & (F.col("a.class") != F.col("b.class"))
                    & (F.col("a.least") - F.col("b.most") <= reach) & (F.col("b.least") - F.col("a.most") <= reach)
                    & _bound(F.col("a.n"), F.col("b.n"), F.least(F.greatest("a.open", "b.open"), "a.n", "b.n"))
                    & _near_marks(F.col("a.n"), F.col("b.n"), _apart(F.col("a.marks"), F.col("b.marks"))))
    across = across.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                           F.col("a.n").alias("a_n"), F.col("b.n").alias("b_n")).distinct()
    across = saved(_finely_apart(across, marks).where(
        _near_marks(F.col("a_n"), F.col("b_n"), F.col("apart"))).select("a", "b"))
    more = _compared(across, _whole_sets(docs, marks, across)).where("linked").select("a", "b")
    if not more.isEmpty():
        classes = connected_components(links.union(more))

    members = rows.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    members = saved(members.select("doc_id", "n", "class"))
    least = members.where("class IS NOT NULL").groupBy("class").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")).where("rows > 1")
    return members.join(least, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def run_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-copy class of every document."""
    return link_near_copies(read_table(spark, data_dir, "documents"))

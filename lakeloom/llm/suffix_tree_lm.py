"""Likelihood of texts under a probabilistic suffix tree over words, beside a unigram base.

The symbols are words and the end of a text. The tree's root gives each symbol
the probability of the unigram base. A context, the up to ``DEPTH`` words before
a symbol, is retained when what follows it diverges enough, for how often it was
seen, from what follows its own suffix. Its distribution is smoothed towards that
suffix's, so each symbol is scored from the longest retained context. A word that
training lacks is spelled: the root's share for unknown words times the probability
of its bytes, each after the ``SPELLED`` before it.

The tree is a table that grows with the corpus. Every run of words has one
weight: what it changes, in log10, against the shorter context. A text's score is
the sum of the weights of all its runs. The most frequent ones (``SENT``) go to
every worker. For all others the documents' runs are dealt out, many to a row, to
where the tree has their weights, and only sums come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table
from lakeloom.session import passing_steps, saved

#: Most words in a context.
DEPTH = 2
#: Nats by which a context must improve on its suffix to be retained.
KEEP = 10.0
#: Weight of the suffix's distribution in smoothing, in occurrences.
PULL = 1.0
#: Bytes before each byte of an unknown word that its probability depends on.
SPELLED = 3
#: Most runs of words whose weights are sent to every worker.
SENT = 2_000_000
#: Parts of the runs to count, for each part that the texts come in.
COUNT_PARTS = 8
#: Parts of the tree to look runs up in, for each part that the texts come in.
TREE_PARTS = 4
#: Shares of the texts that are scored one after the other, to bound the disk that their runs take.
SHARES = 3
#: Bits of the map that tells which runs can't be in a table; a full map only costs time.
MAP_BITS = 1 << 27

_TEXTS = 1000  # texts that a worker looks at together, a block
_RUNS = 1_000_000  # runs of the tree that a worker deals out together
_SLOTS = 21  # bits of a key that lead to its place among the most frequent
_SINGLE, _BYTES = 0, 1  # stand in for the run before: a word alone, bytes of a word
_END = np.uint64(0xD1B54A32D192ED03)  # the key of a text's end

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_KEYS = np.random.default_rng(6).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial of its bytes, then mixed."""
    size = 1 << len(data).bit_length()  # few sizes, so that powers are there already
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    keys = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts]
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(33))


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], list[bytes]]]:
    """Keys of the words and ends of some texts in order, how many each text has, and what spells them."""
    texts = [text.encode() for text in texts.to_pylist()]
    joined = b" ".join([*texts, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    words = np.searchsorted(starts, stops)  # up to the end of each text
    sizes = np.diff(words, prepend=0) + 1
    last = np.cumsum(sizes) - 1
    keys = np.full(len(starts) + len(texts), _END)
    is_word = np.ones(len(keys), bool)
    is_word[last] = False
    keys[is_word] = _word_keys(data, starts, ends)
    place = np.cumsum(is_word) - 1

    def spell(at: np.ndarray) -> list[bytes]:
        at, word = place[at], is_word[at]
        return [joined[starts[i]:ends[i]] if w else b" " for i, w in zip(at.tolist(), word.tolist(), strict=True)]

    return keys, sizes, spell


def _byte_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of some words and the space that ends each, as a number with those before it.

    Also returns how many each word has.
    """
    gap = b" " * SPELLED
    data = np.frombuffer(gap + gap.join(words) + gap, np.uint8).astype(np.int64)
    runs = reduce(lambda run, i: run << 8 | data[i:len(data) - SPELLED + i], range(SPELLED + 1), 0)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(sizes + SPELLED - 1) - (sizes + SPELLED - 1)
    return runs[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 for those that the sorted ``keys`` lack."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _byte_tables(runs: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Counts of runs of one byte and more, and of what stands before their last byte."""
    tables = []
    for size in range(1, SPELLED + 2):
        keys, at = np.unique(runs & ((1 << 8 * size) - 1), return_inverse=True)
        before, back = np.unique(runs >> 8 & ((1 << 8 * (size - 1)) - 1), return_inverse=True)
        tables.append((keys, np.bincount(at, n), before, np.bincount(back, n)))
    return tables


def _spelled(words: list[bytes], tables: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """log10 probability of the bytes of each word."""
    if not words:
        return np.zeros(0)
    runs, sizes = _byte_runs(words)
    share = np.full(len(runs), 1 / 256)
    for size, (keys, n, before, total) in enumerate(tables, 1):
        run = runs & ((1 << 8 * size) - 1)
        share = (_found(keys, n, run) + PULL * share) / (_found(before, total, run >> 8) + PULL)
    return np.add.reduceat(np.log10(share), np.cumsum(sizes) - sizes)


def _run_keys(before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
    """Key of a run of words from those of the run without its last and without its first."""
    turn = np.uint64(7 * length)
    return ((before << turn) | (before >> (np.uint64(64) - turn))) ^ after


def _run_key(length: int) -> Column:
    """The same for columns ``before`` and ``after``."""
    turn = 7 * length
    return F.expr(f"(shiftleft(before, {turn}) | shiftrightunsigned(before, {64 - turn})) ^ after")


def _key_map(keys: DataFrame) -> np.ndarray:
    """A bit for every key, of ``MAP_BITS``; it comes to Spark's driver in one piece."""
    words = keys.groupBy(F.expr(f"shiftright(key & {MAP_BITS - 1}, 6)").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 64, np.uint64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _may_hold(key_map: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(MAP_BITS - 1)
    return (key_map[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _mixed(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run, good in its high bits for small numbers too."""
    return (before * np.uint64(0xFF51AFD7ED558CCD) + after) * np.uint64(0xC4CEB9FE1A85EC53)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Numbers as bytes, one row up to each end."""
    return pa.Array.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer((np.append(0, ends) * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _numbers(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers of all rows that ``_binary`` made; null rows have none."""
    return np.frombuffer(b"".join(rows[name].drop_null().to_pylist()), kind)


def _dealt(hashes: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Numbers as one row for each part that their hashes lead to, as bytes."""
    part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    sizes = np.bincount(part, minlength=parts)
    dealt = pa.RecordBatch.from_arrays(
        [pa.array(range(parts), pa.int32()), *(_binary(values[order], np.cumsum(sizes)) for values in columns.values())],
        names=["part", *columns])
    return dealt.filter(pa.array(sizes > 0))


def _packed(before: np.ndarray, after: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """Counted runs as one row for each part."""
    return _dealt(_mixed(before, after), parts, before=before, after=after, n=n.astype(np.int32))


def _repeated(packed: pa.Table) -> pa.Table:
    """``(before, after, n)`` of one part in all; runs of words that occur once are left out."""
    before, after, n = (_numbers(packed, name, kind)
                        for name, kind in (("before", np.uint64), ("after", np.uint64), ("n", np.int32)))
    keys = _mixed(before, after)
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    n = np.add.reduceat(n[order], first, dtype=np.int64)
    before, after = before[order[first]], after[order[first]]
    kept = (n > 1) | (before == _SINGLE) | (before == _BYTES)
    return pa.table({"before": before[kept].view(np.int64), "after": after[kept].view(np.int64), "n": n[kept]})


def _count(texts: DataFrame, lengths: tuple[int, ...], shorter: DataFrame | None = None) -> DataFrame:
    """``(before, after, n)``: how often runs of some lengths occur; of several words, those seen twice or more.

    ``before`` is ``_SINGLE`` for single words, and ``_BYTES`` where ``after`` is a run of bytes.
    Most runs occur once, so they are dealt out and counted many to a row.

    With ``shorter``, the keys of runs one word shorter, only runs made of two of those are sure to count.
    """
    likely = None if shorter is None else texts.sparkSession.sparkContext.broadcast(_key_map(shorter))
    parts = min(COUNT_PARTS * max(1, texts.rdd.getNumPartitions()), 1 << 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _TEXTS):
                keys, sizes, spell = _symbols(whole.slice(start, _TEXTS).column(0))
                if 1 in lengths:
                    _, first, n = np.unique(keys, return_index=True, return_counts=True)
                    runs, length = _byte_runs(spell(first))
                    runs = pa.table({"after": runs, "n": np.repeat(n, length)}).group_by(
                        "after", use_threads=False).aggregate([("n", "sum")])
                    after = runs["after"].to_numpy().view(np.uint64)
                    yield _packed(np.full_like(after, _BYTES), after, runs["n_sum"].to_numpy(), parts)
                room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(keys))
                before = np.full_like(keys, _SINGLE)
                for length in range(1, max(lengths) + 1):
                    after = keys
                    if length > 1:
                        before, after = keys[:-1], keys[1:]
                        keys = _run_keys(before, after, length)
                    if length not in lengths:
                        continue
                    wanted = room[:len(keys)] >= length
                    if likely is not None:
                        wanted &= _may_hold(likely.value, before) & _may_hold(likely.value, after)
                    at = np.flatnonzero(wanted)
                    _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
                    at = at[first]
                    yield _packed(before[at], after[at], n, parts)

    packed = texts.mapInArrow(run, "part int, before binary, after binary, n binary")
    return packed.groupBy("part").applyInArrow(_repeated, "before long, after long, n long")


def _grow(counts: DataFrame, shorter: DataFrame, length: int,
          keep: Callable[[DataFrame], DataFrame], keep_tree: Callable[[DataFrame], DataFrame]
          ) -> tuple[DataFrame, DataFrame]:
    """One more level of the tree from ``counts(before, after, n)`` of runs seen twice or more.

    ``shorter(key, n, p)`` holds the runs one word shorter and the probability of
    their last word after the others. Returns the same of the longer runs with their
    ``weight`` (null after a context not retained), and ``(key, n, weight)`` of the
    retained contexts.
    """
    runs = keep(counts.join(shorter.select(F.col("key").alias("after"), F.col("p").alias("q")), "after"))
    contexts = runs.groupBy("before").agg(
        F.sum("n").alias("again"), F.sum("q").alias("q"), F.sum(F.expr("n * ln(n / q)")).alias("gain"))
    contexts = contexts.join(shorter.select(F.col("key").alias("before"), F.col("n").alias("total")), "before")
    # What followed only once is one class of its own, left to the suffix.
    once = F.col("total") - F.col("again")
    others = F.when(once > 0, once * F.log(once / (F.col("total") * F.greatest(1 - F.col("q"), F.lit(1e-9)))))
    gain = F.col("gain") - F.col("again") * F.log("total") + F.coalesce(others, F.lit(0.0))
    retained = keep_tree(contexts.where(gain > KEEP).select(
        "before", "total", ((once + PULL) / (F.col("total") + PULL)).alias("left")))
    placed = runs.join(retained, "before", "left").select(
        _run_key(length).alias("key"), "n", "q", "left",
        F.coalesce(F.col("n") / (F.col("total") + PULL) + F.col("left") * F.col("q"), "q").alias("p"))
    return (placed.selectExpr("key", "n", "p", "log10(p / (left * q)) AS weight"),
            retained.selectExpr("before AS key", "total AS n", "log10(left) AS weight"))


def _learn(texts: DataFrame, keep_tree: Callable[[DataFrame], DataFrame]
           ) -> tuple[DataFrame, list[tuple[np.ndarray, ...]], int, int]:
    """``(key, seen, weight, n)`` of the tree, byte tables, the tokens of ``texts`` and the distinct ones.

    ``seen`` is the count of a single word and 0 for longer runs. A run that is
    also a context has a row as each; its weights add up. The steps that lead to
    a level of the tree are removed once that level is saved.
    """
    for length in range(2, DEPTH + 2):
        with passing_steps(texts.sparkSession) as keep:
            if length == 2:
                counts = keep(_count(texts, (1, 2)))
                words = keep_tree(counts.where(F.col("before") == _SINGLE).select(F.col("after").alias("key"), "n"))
                total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
                known = words.withColumn("p", (F.col("n") + 1) / F.lit(float(total + distinct + 1)))
                parts = [words.selectExpr("key", "n AS seen", "0D AS weight", "n")]
                spelling = counts.where(F.col("before") == _BYTES).select("after", "n").toArrow()
                counts = counts.where(~F.col("before").isin(_SINGLE, _BYTES))
            else:
                counts = keep(_count(texts, (length,), known.select("key")))
            known, contexts = _grow(counts, known, length, keep, keep_tree)
            # The next level reads all runs, the tree those with a weight.
            known = keep_tree(known if length <= DEPTH else known.where("weight IS NOT NULL").drop("p"))
        parts += [part.selectExpr("key", "0L AS seen", "weight", "n")
                  for part in (known.where("weight IS NOT NULL"), contexts)]
    tables = _byte_tables(spelling["after"].to_numpy(), spelling["n"].to_numpy())
    return reduce(DataFrame.unionByName, parts), tables, total, distinct


def _most_frequent(model: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, in order, counts and weights of at most ``SENT`` runs, after how often each occurs at least."""
    sizes = model.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).toArrow()
    fits = np.cumsum(sizes["count"].to_numpy()) <= SENT
    least = int(sizes["n"].to_numpy()[fits].min()) if fits.any() else 1 << 62
    rows = model.where(F.col("n") >= least).groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("weight").alias("weight")).toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    seen = rows["seen"].to_numpy()[order]
    seen = seen.astype(np.min_scalar_type(seen.max(initial=0)))  # every worker's host stores them
    return least, keys[order], seen, rows["weight"].to_numpy()[order]


def _finder(keys: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """What finds the places of wanted keys in sorted ones, and tells which are there.

    Keys are spread evenly, so their first bits lead close to their place.
    """
    shift = np.uint64(64 - _SLOTS)
    slots = np.searchsorted(keys, np.arange(1 << _SLOTS, dtype=np.uint64) << shift).astype(np.int32)
    size, keys = len(keys), np.append(keys, ~np.uint64(0))

    def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = slots[wanted >> shift]
        behind = np.flatnonzero(keys[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[keys[at[behind]] < wanted[behind]]
        return at, (keys[at] == wanted) & (at < size)

    return find


def _dealt_tree(model: DataFrame, parts: int) -> DataFrame:
    """``(part, key, seen, weight)``: the runs of each part of the tree, many to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chain(batches, [None]):
            held += [batch] if batch else []
            if held and (batch is None or sum(map(len, held)) >= _RUNS):
                rows, held = pa.Table.from_batches(held), []
                key = rows["key"].to_numpy().view(np.uint64)
                yield _dealt(key, parts, key=key, seen=rows["seen"].to_numpy(), weight=rows["weight"].to_numpy())

    return model.select("key", "seen", "weight").mapInArrow(run, "part int, key binary, seen binary, weight binary")


def _look_up(wanted: pa.Table, tree: pa.Table, tables: list[tuple[np.ndarray, ...]]) -> pa.Table:
    """Sums over the runs of each text that belong to one part of the tree; rows of ``texts`` pass."""
    keys, seen, weight = (_numbers(tree, name, kind)
                          for name, kind in (("key", np.uint64), ("seen", np.int64), ("weight", np.float64)))
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    keys, seen, weight = keys[order[first]], *(np.add.reduceat(x[order], first) for x in (seen, weight))

    texts = wanted.filter(wanted["texts"].is_valid()).select(["block", "texts"])
    wanted = wanted.filter(wanted["texts"].is_null())
    run, text = _numbers(wanted, "key", np.uint64), _numbers(wanted, "text", np.uint16)
    sizes = np.fromiter(map(len, wanted["key"].to_pylist()), np.int64, wanted.num_rows) // run.itemsize
    row = np.repeat(np.arange(len(sizes)), sizes)
    if len(keys):
        place = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
        here = keys[place] == run
        seen, weight = np.where(here, seen[place], 0), np.where(here, weight[place], 0.0)
    else:
        here, seen, weight = np.zeros(len(run), bool), np.zeros(len(run), np.int64), np.zeros(len(run))
    # The words of a row come first; those that the tree lacks after all are spelled.
    words = [words.split(b"\n") if words else [] for words in wanted["words"].to_pylist()]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    at = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(n_words) + n_words, n_words) + np.arange(n_words.sum())
    new = np.flatnonzero(~here[at])
    words = list(chain.from_iterable(words))
    weight[at[new]] = _spelled([words[i] for i in new.tolist()], tables)

    first = np.flatnonzero(np.diff(row * _TEXTS + text, prepend=-1))
    ends = np.cumsum(np.bincount(row[first], minlength=len(sizes)))
    sums = (np.add.reduceat(x, first) for x in ((seen > 0).astype(np.float64), np.log10(seen + 1.0), weight))
    found = pa.table([wanted["block"], *(_binary(x, ends) for x in (text[first], *sums))],
                     names=["block", "text", "known", "logs", "weight"])
    return pa.concat_tables([texts, found], promote_options="default").select(
        ["block", "texts", "text", "known", "logs", "weight"])


def _add_up(rows: pa.Table) -> pa.Table:
    """The texts of a block with what was found of them in all parts of the tree."""
    texts = pa.ipc.open_stream(rows["texts"].drop_null()[0].as_buffer()).read_all()
    text = _numbers(rows, "text", np.uint16)
    for name in ("known", "logs", "weight"):
        more = np.bincount(text, _numbers(rows, name, np.float64), len(texts))
        texts = texts.set_column(texts.column_names.index(name), name, pa.array(texts[name].to_numpy() + more))
    return texts


def score_likelihood(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with models of the texts of ``training``.

    Returns ``(<id_col>, n_tokens, n_known, train_tokens, base_score, score)``.
    Tokens are words and one end per text, ASCII letters in lower case. A word
    that training lacks counts as the one unknown word in the base, and is
    spelled in the tree. A null text counts as empty: one token, the end.
    Repeated rows score alike. Without training texts nothing is known. Once the
    scores are saved, the tree is removed.
    """
    with passing_steps(docs.sparkSession) as keep:
        return saved(_score(docs, training, id_col, text_col, keep))


def _score(docs: DataFrame, training: DataFrame, id_col: str, text_col: str,
           keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = min(TREE_PARTS * max(1, rows.rdd.getNumPartitions()), 1 << 16)
    broadcast = docs.sparkSession.sparkContext.broadcast
    with passing_steps(docs.sparkSession) as keep_tree:
        model, tables, total, distinct = _learn(
            training.select(F.coalesce(text_col, F.lit("")).alias("text")), keep_tree)
        least, *frequent = _most_frequent(model)
        sent, spelling = broadcast((_key_map(model), *frequent)), broadcast(tables)
        tree = keep(_dealt_tree(model.where(F.col("n") < least), parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_map, known, seen, weight = sent.value
        find = _finder(known)
        for whole in batches:
            for start in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(start, _TEXTS)
                keys, sizes, spell = _symbols(batch.column(1))
                text = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
                room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(keys))
                sums = np.zeros((3, len(sizes)))  # known words, their log10 counts, weights
                rest = []
                for length in range(1, DEPTH + 2):
                    if length > 1:
                        keys = _run_keys(keys[:-1], keys[1:], length)
                    place, here = find(keys)
                    inside = room[:len(keys)] >= length
                    at, others = np.flatnonzero(inside & here), np.flatnonzero(inside & ~here)
                    place = place[at]
                    sums[2] += np.bincount(text[at], weight[place], len(sizes))
                    held = _may_hold(key_map, keys[others])
                    if length == 1:
                        for i, values in enumerate((seen[place] > 0, np.log10(seen[place] + 1.0))):
                            sums[i] += np.bincount(text[at], values, len(sizes))
                        new = others[~held]
                        _, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
                        sums[2] += np.bincount(text[new], _spelled(spell(new[first]), spelling.value)[back], len(sizes))
                        words = np.array(spell(others[held]), object)
                    others = others[held]
                    rest.append((text[others], keys[others]))
                block = batch.column(2)[0].as_py()
                texts = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *map(pa.array, sums)],
                                                   names=["id", "n_tokens", "known", "logs", "weight"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, texts.schema) as stream:
                    stream.write_batch(texts)
                yield pa.RecordBatch.from_pylist(
                    [{"part": block // _TEXTS % parts, "block": block, "texts": sink.getvalue().to_pybytes()}], asked)
                row, left = map(np.concatenate, zip(*rest, strict=True))
                order = np.arange(len(left), dtype=np.int32)
                dealt = _dealt(left, parts, text=row, key=left, order=order)
                spelled = [b"\n".join(words[at[at < len(words)]]) for at in (
                    np.frombuffer(x, np.int32) for x in dealt["order"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [dealt["part"], pa.array([block] * len(dealt), pa.int64()), pa.nulls(len(dealt), pa.binary()),
                     dealt["text"], dealt["key"], pa.array(spelled, pa.binary())], schema=asked)

    asked = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("texts", pa.binary()),
                       ("text", pa.binary()), ("key", pa.binary()), ("words", pa.binary())])
    id_type = rows.schema["id"].dataType.simpleString()
    scored = []
    for share in range(SHARES):
        wanted = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(SHARES)) == share).withColumn(
            "row", F.monotonically_increasing_id()).mapInArrow(
            run, "part int, block long, texts binary, text binary, key binary, words binary")
        found = wanted.groupBy("part").cogroup(tree.groupBy("part")).applyInArrow(
            lambda wanted, tree: _look_up(wanted, tree, spelling.value),
            "block long, texts binary, text binary, known binary, logs binary, weight binary")
        scored.append(keep(found.groupBy("block").applyInArrow(
            _add_up, f"id {id_type}, n_tokens long, known double, logs double, weight double")))
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return reduce(DataFrame.union, scored).select(
        F.col("id").alias(id_col), "n_tokens", F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("weight")).alias("score"))


def run_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; those whose id's CRC-32 modulo 7 is 2 are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.expr("crc32(string(doc_id)) % 7 = 2"), F.lit(True))
    scored = score_likelihood(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])

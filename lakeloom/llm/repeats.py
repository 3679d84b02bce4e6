"""Removal of long byte strings that occur earlier in the corpus.

A string of ``LENGTH`` bytes is judged through its anchor, the least hashed
gram within it: equal strings have equal anchors at equal places. The strings
that share one anchor in a text form a stretch. Only stretches whose anchor
occurs again are looked at further, and of equal stretches only the earliest.
What is left, stretches that agree around their anchor but not throughout, goes
through a suffix sort: a merge sort whose comparisons find the common extension
of two suffixes by binary search over prefix hashes. Neighbours that agree in
``LENGTH`` bytes, checked byte by byte, are repeats of the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table, sized
from lakeloom.session import saved

LENGTH = 100
GRAM = 32
#: Bytes of a text that are searched for anchors at a time.
PIECE = 1 << 22
#: Stretches that a task sorts together, at least; one anchor's stay together.
SORTED_TOGETHER = 20_000

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of the polynomial hash, and the powers that shift them to one place."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_INVERSE, len(data)), out=sums[1:])
    return sums, _powers(_BASE, len(data) + 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(anchor hash, anchor, first start, last start, hash of all bytes)`` per stretch."""
    found = []
    for at in range(0, max(0, len(data) - LENGTH + 1), PIECE):
        piece = data[at:at + PIECE + LENGTH - 1]
        sums, power = _prefix_hashes(piece)
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * power[:len(sums) - GRAM])
        # Hash above, place below: the least value is the leftmost least gram.
        low = np.uint64((1 << 23) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width, wanted = 1, LENGTH - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        whole = _mixed((sums[last + LENGTH] - sums[first]) * power[first])
        whole = _mixed(whole + (anchor - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64))
        found.append((grams[anchor], anchor + at, first + at, last + at, whole))
    if not found:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge-sort suffixes within groups; ``starts`` come ordered by group.

    Returns the sorted order and, for each place, whether the suffix there
    agrees with the one before in ``LENGTH`` bytes. Equal suffixes keep their order.
    """
    sums, power = _prefix_hashes(data)

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a), np.int64), np.full(len(a), LENGTH)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = (sums[a + middle] - sums[a]) * power[a] == (sums[b + middle] - sums[b]) * power[b]
            # The powers undo where each suffix starts, so equal strings have equal hashes.
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(a: np.ndarray, b: np.ndarray, on_tie: np.ndarray) -> np.ndarray:
        shared = common(a, b)
        end = np.minimum(shared, LENGTH - 1)
        return np.where(shared == LENGTH, on_tie, data[a + end] < data[b + end])

    order = np.arange(len(starts))
    begin = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.empty(0, np.int64)
    size = np.diff(np.append(begin, len(group)))
    base, total = np.repeat(begin, size), np.repeat(size, size)
    width = 1
    while width < (size.max() if len(size) else 0):
        live = np.flatnonzero(total > width)
        place = live - base[live]
        run = place // width
        other = (run ^ 1) * width
        low = np.minimum(other, total[live])
        high = np.minimum(other + width, total[live])
        left, first = run % 2 == 0, low.copy()
        mine = starts[order[live]]
        while (busy := np.flatnonzero(low < high)).size:
            middle = (low[busy] + high[busy]) // 2
            theirs = starts[order[base[live[busy]] + middle]]
            # An equal suffix of the left run goes first.
            ahead = before(theirs, mine[busy], ~left[busy])
            low[busy] = np.where(ahead, middle + 1, low[busy])
            high[busy] = np.where(ahead, high[busy], middle)
        moved = base[live] + (run // 2) * 2 * width + place % width + (low - first)
        merged = order.copy()
        merged[moved] = order[live]
        order, width = merged, width * 2
    repeat = np.zeros(len(order), bool)
    near = np.flatnonzero(group[1:] == group[:-1]) + 1
    a, b = starts[order[near - 1]], starts[order[near]]
    same = np.flatnonzero(common(a, b) == LENGTH)
    for part in np.array_split(same, len(same) // 100_000 + 1):  # every match is checked by its bytes
        span = np.arange(LENGTH)
        repeat[near[part]] = (data[a[part, None] + span] == data[b[part, None] + span]).all(1)
    return order, repeat


def _stretch_rows(docs: DataFrame, keys_only: bool) -> DataFrame:
    names = ["key"] if keys_only else ["doc", "key", "anchor", "first", "last", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [stretches(np.frombuffer(text.as_buffer(), np.uint8)) for text in part.column(1)]
                key, anchor, first, last, whole = map(np.concatenate, zip(*found, strict=True))
                columns = [pa.array(key.view(np.int64))]
                if not keys_only:
                    rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                    columns = [part.column(0).take(pa.array(rows)), *columns, *map(pa.array, (anchor, first, last)),
                               pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    doc = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "data").mapInArrow(run, ", ".join(
        f"{name} {doc if name == 'doc' else 'long'}" for name in names))


def _sorted_repeats(rows: DataFrame) -> DataFrame:
    """``(doc, start, end)`` of the repeats among ``(key, doc, anchor, first, data)``."""
    def judge(table: pa.Table) -> pa.RecordBatch:
        anchor, first = table["anchor"].to_numpy(), table["first"].to_numpy()
        texts = table["data"].to_pylist()
        size = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        n = size - LENGTH + 1
        row = np.repeat(np.arange(len(n)), n)
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = np.repeat(np.cumsum(size) - size, n) + shift
        back = (anchor - first)[row] - shift  # equal strings have their anchor at equal places
        key = np.unique(table["key"].to_numpy(), return_inverse=True)[1][row]
        by = np.lexsort((row, back, key))
        order, repeat = sort_suffixes(data, start[by], (key * 2 * LENGTH + back + LENGTH)[by])
        hit = np.sort(by[order[repeat]])
        at = first[row[hit]] + shift[hit]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(row[hit]) != 0))[:len(hit)]
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(hit))[:len(head)] - 1
        docs = table["doc"].combine_chunks().take(pa.array(row[hit[head]]))
        return pa.RecordBatch.from_arrays([docs, pa.array(at[head]), pa.array(at[tail] + LENGTH)],
                                          names=["doc", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            key = held["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last anchor may go on in the next batch
            if cut >= SORTED_TOGETHER:
                yield judge(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield judge(held)

    ordered = rows.repartition("key").sortWithinPartitions("key", "doc", "first")
    doc = rows.schema["doc"].dataType.simpleString()
    return ordered.mapInArrow(run, f"doc {doc}, start long, end long")


def find_repeats(docs: DataFrame) -> DataFrame:
    """``(doc, spans)``: maximal runs of repeated bytes of ``docs(doc, data)``.

    ``doc`` may be any sortable value; earlier means a smaller one, or an
    earlier start in the same one. Rows with equal ``doc`` are one document.
    """
    again = _stretch_rows(docs, keys_only=True).groupBy("key").count().where("count > 1").select("key")
    rows = saved(_stretch_rows(docs, keys_only=False).join(sized(saved(again)), "key", "left_semi"))
    place = F.struct("doc", "first")
    classes = saved(rows.groupBy("key", "whole").agg(F.min(place).alias("earliest"), F.count("*").alias("n")))
    copied = rows.join(classes.where("n > 1"), ["key", "whole"]).where(place != F.col("earliest"))
    copied = copied.select("doc", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    mixed = classes.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
    left = (classes.join(mixed, "key", "left_semi").select("key", "whole", "earliest.*")
            .join(rows, ["key", "whole", "doc", "first"]).distinct())
    left = saved(left.groupBy("doc").agg(F.collect_list(F.struct("key", "anchor", "first", "last")).alias("parts")))
    cut = docs.join(sized(left, 1_000_000), "doc").select(
        "doc", "data", F.inline("parts")).select(
        "doc", "key", "anchor", "first",
        F.substring("data", (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + LENGTH).cast("int"))
        .alias("data"))
    spans = copied.unionByName(_sorted_repeats(cut)).groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    return spans.select("doc", _merged(F.col("spans")).alias("spans"))


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch or overlap joined."""
    def add(runs: Column, span: Column) -> Column:
        last = F.element_at(runs, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(runs) > 0) & (F.get(runs, F.size(runs) - 1)["end"] >= span["start"]),
                      F.array_append(F.slice(runs, 1, F.size(runs) - 1), joined)).otherwise(
                          F.array_append(runs, span))

    return F.aggregate(spans, F.expr("cast(array() as array<struct<start:long,end:long>>)"), add)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, data, spans, kept)`` for every row of ``docs``.

    ``spans`` are the maximal runs of bytes covered by a string of ``LENGTH``
    bytes that also starts earlier, in the input as it was; ``kept`` is the
    rest. A null text counts as empty. Rows that agree in id and text are one
    document and each get its result; a null id comes first.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(data).alias("text")).alias("doc"),
                       data.alias("data"))
    spans = saved(find_repeats(rows))
    joined = rows.join(sized(spans, 1_000_000), "doc", "left").withColumn(
        "spans", F.coalesce("spans", F.expr("cast(array() as array<struct<start:long,end:long>>)")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("out"))
    walked = F.aggregate("spans", start, lambda acc, s: F.struct(
        s["end"].alias("at"), F.concat(acc["out"], F.substring(
            F.col("data"), (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))).alias("out")))
    kept = F.concat(walked["out"], F.substring("data", (walked["at"] + 1).cast("int"), F.length("data")))
    return joined.select(F.col("doc.id").alias(id_col), "data", "spans",
                         F.when(F.size("spans") > 0, kept).otherwise(F.col("data")).alias("kept"))


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.length("data").cast("long").alias("n_bytes"),
                        (F.length("data") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that repeats with its smallest period and can't be
extended. Every run is a power of a Lyndon word, its root, and one of two
opposite orders of the words makes that root the longest Lyndon word at its
place. Those lengths come from the first phase of Baier's suffix sorter: places
are grouped by their longest Lyndon prefix, from the greatest group down, each
group joining the smaller ones right before it. Roots that follow one another
are then extended both ways as far as words one period apart agree.

Only stretches in which every word comes again soon enough can hold a run, and
only these are grouped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: A run has at least this many words and periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4


def lyndon_groups(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Length and group of the longest Lyndon word at every place; equal words, equal groups."""
    n = len(symbols)
    alphabet = sorted(set(symbols))
    members: list[list[int]] = [[] for _ in alphabet]
    rank = {symbol: place for place, symbol in enumerate(alphabet)}
    group = [rank[symbol] for symbol in symbols] + [-1]
    for place, at in enumerate(group[:n]):
        members[at].append(place)
    lower, upper = list(range(-1, len(alphabet) - 1)), list(range(1, len(alphabet) + 1))
    size = [1] * n
    before, after = list(range(-1, n)), list(range(1, n + 1))

    now = len(alphabet) - 1
    while now >= 0:
        longer: dict[tuple[int, int], list[int]] = defaultdict(list)
        for place in members[now]:
            head = before[place]
            # Places that have moved to a greater group, and all but the first of a row, are passed over.
            if group[place] != now or (head >= 0 and group[head] == now):
                continue
            end, times = after[place], 1
            while group[end] == now:
                end, times = after[end], times + 1
            before[end] = head
            if head >= 0:
                after[head] = end
                size[head] += times * size[place]
                longer[group[head], times].append(head)
        # The more often this group follows, the greater the new group.
        for (old, _), places in sorted(longer.items(), key=lambda item: -item[0][1]):
            new, above = len(members), upper[old]
            members.append(places)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above < len(lower):
                lower[above] = new
            for place in places:
                group[place] = new
        now = lower[now]
    return np.array(size), np.array(group[:n])


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Length of the longest common prefix."""
    most, done, step = min(len(left), len(right)), 0, 64
    while done < most:
        differ = left[done:min(done + step, most)] != right[done:min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return most


def _stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold every run whole.

    All words of a run but those of its last period come again within a
    period. Periods are taken together between powers of two.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][same]] = np.diff(order)[same]
    found, reach = [], 1
    while LEAST_PERIODS * (reach // 2 + 1) <= n:
        shortest = reach // 2 + 1
        least = max((LEAST_PERIODS - 1) * shortest, LEAST_WORDS - reach)
        near = gap <= reach
        if np.count_nonzero(near) >= least:
            edge = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]])))
            start, end = edge[::2], edge[1::2]
            long = end - start >= least
            found += zip(start[long].tolist(), np.minimum(end[long] + reach, n).tolist(), strict=True)
        reach *= 2
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a row of word numbers, in order."""
    runs = set()
    for first, last in _stretches(words):
        part = words[first:last]
        for symbols in (part.tolist(), (-part).tolist()):
            size, group = lyndon_groups(symbols)
            place = np.arange(len(part))
            root = place[place + 2 * size < len(part)]
            period = size[root]
            again = (group[root] == group[root + period]) & (group[root] == group[root + 2 * period])
            back = root - period
            again &= (back < 0) | (group[np.maximum(back, 0)] != group[root])
            for at, step in zip((root[again] + first).tolist(), period[again].tolist(), strict=True):
                ahead = _agreeing(words[at:], words[at + step:])
                behind = _agreeing(words[:at][::-1], words[:at + step][::-1])
                length = behind + step + ahead
                if length >= max(LEAST_WORDS, LEAST_PERIODS * step):
                    runs.add((at - behind, length, step))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes]) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words without those that only repeat a run's first period."""
    if len(words) < LEAST_WORDS:
        return [], b" ".join(words)
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, runs, collapsed)`` for every row of ``docs``.

    ``runs`` are ``(start, length, period)`` in words, ordered by start, then
    period: stretches of six words or more that repeat four times or more.
    ``collapsed`` has each run's first period only, its words joined by single
    spaces. A null text counts as empty and has no runs; repeated rows get
    equal results; other columns are ignored. Texts are taken whole.
    """
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = (text.as_buffer().to_pybytes() for text in batch.column(1))
                runs, kept = zip(*(_collapsed(_WORD.findall(text)) for text in texts), strict=True)
                flat = np.array([r for found in runs for r in found], np.int64).reshape(-1, 3)
                ends = np.cumsum([0, *map(len, runs)], dtype=np.int32)
                fields = pa.StructArray.from_arrays(list(map(pa.array, flat.T)), ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, fields),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=[id_col, "runs", "collapsed"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, runs array<struct<start:long,length:long,period:long>>, "
                                "collapsed string")


def report_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest of them, and digests of runs and collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period. Without runs its four columns are null.
    """
    found = collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = found.withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

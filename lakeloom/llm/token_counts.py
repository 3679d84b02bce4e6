"""Token counts of a byte-level BPE vocabulary, without making any tokens.

A count is the number of initial symbols (UTF-8 bytes) less the number of
merges. The merges of a word come off a heap of adjacent pairs, lowest rank
first, over a linked list of symbols, so a word of n bytes costs
O(n log n) however long it is.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table

# Unicode white space as the vocabulary's splitter knows it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space and the run of other characters that follows it. The splitter
# never joins characters across the end of such a run.
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Splitting rule of byte-level BPE vocabularies.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Entries that a worker's table of counted stretches may hold before it
#: starts anew; it bounds memory and never changes a count.
REMEMBERED_STRETCHES = 1_000_000


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class MergeCounter:
    """Counts the tokens of texts under one vocabulary file's contents."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self._bytes = [vocab[c] for c in _byte_symbols()]
        # (left id, right id) -> rank, and rank -> id of the merged symbol
        self._ranks: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks.setdefault((vocab[left], vocab[right]), rank)
            self._merged.append(vocab[left + right])
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, added))) if added else None
        self._stretches: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of one piece of the splitting rule."""
        symbols = [self._bytes[b] for b in word.encode()]
        n = left = len(symbols)
        ranks, merged = self._ranks.get, self._merged
        # Rank of the pair that starts at each symbol, None if it never merges;
        # a heap entry is rank * n + position, so equal ranks merge left to right.
        pair_rank = [*map(ranks, zip(symbols, symbols[1:], strict=False)), None]
        heap = [rank * n + i for i, rank in enumerate(pair_rank) if rank is not None]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            if pair_rank[i] != rank:  # one of its symbols has merged since
                continue
            j = after[i]
            symbols[i] = symbol = merged[rank]
            after[i] = k = after[j]
            pair_rank[i] = pair_rank[j] = None
            left -= 1
            if k < n:
                before[k] = i
                if (rank := ranks((symbol, symbols[k]))) is not None:
                    pair_rank[i] = rank
                    heapq.heappush(heap, rank * n + i)
            h = before[i]
            if h >= 0:
                pair_rank[h] = rank = ranks((symbols[h], symbol))
                if rank is not None:
                    heapq.heappush(heap, rank * n + h)
        return left

    def _count_plain(self, text: str) -> int:
        known, total = self._stretches, 0
        for stretch in _STRETCH.findall(text):
            count = known.get(stretch)
            if count is None:
                if len(known) >= REMEMBERED_STRETCHES:
                    known.clear()
                count = sum(map(self.count_word, _SPLIT.findall(stretch)))
                known[stretch] = count
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string counts as that token."""
        if self._special is None:
            return self._count_plain(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> MergeCounter:
    return MergeCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_bytes, n_tokens)`` for every row of ``docs``.

    Whole texts are counted. A null text counts as empty (0 bytes, 0
    tokens); repeated rows and null ids are kept as they are; other columns
    are ignored. The vocabulary file is read once here and sent to the
    workers, so only the caller's machine needs the path.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()),
                 pa.array(counts, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count_batches, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")


def run_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                     limit: int = 1024) -> DataFrame:
    """Token counts of every document and whether it exceeds a context window.

    The vocabulary is ``byte_bpe_50k.json`` of ``TOKENIZER_DIR`` unless a path is given.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

"""SentencePiece encoding and decoding through a table of distinct words.

No piece of the vocabularies used here reaches across a whitespace marker
into the next word. A text is therefore the sequence of its marked words
(markers and what follows them), each distinct marked word is segmented once
per worker, and the ids of a text are read from that table by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table

_MARK = "▁"
_MARKED_WORD = re.compile(f"[ {_MARK}]*[^ {_MARK}]+|[ {_MARK}]+")

#: Marked words that a worker's table may hold before it starts anew; it
#: bounds memory and never changes an id.
REMEMBERED_WORDS = 500_000


class WordTable:
    """Encodes and decodes texts under one model."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        crossing = [p for p in pieces if _MARK in p.lstrip(_MARK)]
        if crossing:
            raise ValueError(f"pieces reach across words, such as {crossing[0]!r}")
        self._ids: dict[str, list[int]] = {_MARK: [self._model.piece_to_id(_MARK)]}
        self._ids[" "] = self._ids[_MARK]
        self._always = dict(self._ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end."""
        if not text:
            return []
        words = _MARKED_WORD.findall(" " + text)
        known = self._ids
        new = [word for word in set(words) if word not in known]
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                known.update(self._always)
                new = [word for word in set(words) if word not in known]
            # The model puts the first marker back by itself.
            known.update(zip(new, self._model.encode([word[1:] for word in new], num_threads=1),
                             strict=True))
        return list(chain.from_iterable(map(known.__getitem__, words)))

    def decode(self, ids: list[list[int]]) -> list[str]:
        """The texts of lists of ids."""
        return self._model.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=2)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(<id_col>, ids array<int>, decoded)`` for every row of ``docs``.

    ``decoded`` is the text that the ids give back. Whole texts are encoded.
    A null text counts as empty (no ids, empty text); repeated rows and null
    ids are kept as they are; other columns are ignored. The model file is
    read once here and sent to the workers.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):  # a few MB of ids at a time
                batch = whole.slice(start, 500)
                ids = [table.encode(text.as_py()) for text in batch.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(ends, flat),
                     pa.array(table.decode(ids), pa.string())],
                    names=[id_col, "ids", "decoded"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>, decoded string")


def model_file() -> str:
    """The model used unless a path is given: ``piece_bpe_32k.model`` of ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_round_trip(spark: SparkSession, data_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    coded = encode_and_decode(read_table(spark, data_dir, "documents"),
                              model_path or model_file())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

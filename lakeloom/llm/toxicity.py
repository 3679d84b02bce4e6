"""Toxicity from compression distances between two dictionaries.

One zstandard dictionary holds vocabulary typical of toxic text, another that
of ordinary text. Every word of a document is a window that is compressed
against both; the difference of the two lengths says which vocabulary
explains it better. A document is scored by how many of its windows pass each
threshold of that difference, weighed by a logistic calibration on labelled
documents.

A compressed window of a few bytes says little, as headers outweigh it.
Characters are therefore spread to fixed codes of several bytes first, so a
phrase missing from a dictionary costs far more than one that it holds.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table

_WORD = re.compile(r"\w+")
_CODE_BYTES = 6
_LEVEL = 12
_LARGEST = 15  # differences beyond this many bytes count as this many

#: Words whose distance a worker remembers before it starts anew; it bounds
#: memory and never changes a score.
REMEMBERED_WORDS = 500_000


@lru_cache(maxsize=100_000)
def _code(char: str) -> bytes:
    return hashlib.blake2b(char.encode("utf-8", "replace"), digest_size=_CODE_BYTES).digest()


def _window(word: str) -> bytes:
    return b"".join(map(_code, f" {word} "))


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the calibration: one weight per feature, then the constant."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


class _Scorer:
    def __init__(self, toxic: bytes, ordinary: bytes):
        self._toxic, self._ordinary = (zstandard.ZstdCompressor(
            level=_LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for d in (toxic, ordinary))
        self._known: dict[str, int] = {}

    def _distance(self, word: str) -> int:
        distance = self._known.get(word)
        if distance is None:
            if len(self._known) >= REMEMBERED_WORDS:
                self._known.clear()
            window = _window(word)
            distance = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
            distance = self._known[word] = min(max(distance, -_LARGEST), _LARGEST) + _LARGEST
        return distance

    def features(self, text: str) -> np.ndarray:
        """Windows per distance, as shares and as damped counts, and the text's length."""
        words = _WORD.findall(text.lower())
        seen = np.bincount(np.fromiter(map(self._distance, words), np.int64, len(words)),
                           minlength=2 * _LARGEST + 1)
        n = len(words)
        return np.concatenate([seen / (n + 20), np.log1p(seen), [np.log1p(n), 1.0]])


@lru_cache(maxsize=2)
def _scorer(toxic: bytes, ordinary: bytes) -> _Scorer:
    return _Scorer(toxic, ordinary)


def _dictionary(shares: dict[str, float]) -> bytes:
    """Words as dictionary content, the most common ones last, where matches cost least."""
    return b"".join(_window(word) for word in sorted(shares, key=lambda w: (shares[w], w)))


def fit(samples: list[tuple[str, int]], least_share: float = 0.01, contrast: float = 3.0,
        ridge: float = 3.0) -> ToxicityModel | None:
    """Learn both dictionaries and the calibration from ``(text, label)`` rows.

    A dictionary takes the words that at least ``least_share`` of its texts
    use; the toxic one only those that are ``contrast`` times as common there
    as in ordinary texts. Without texts of both labels there is no model.
    """
    count = {0: Counter(), 1: Counter()}
    size = Counter(label for _, label in samples)
    if not (size[0] and size[1]):
        return None
    for text, label in samples:
        count[label].update(set(_WORD.findall(text.lower())))
    shares = {label: {w: c / size[label] for w, c in words.items()
                      if c >= max(3, least_share * size[label])} for label, words in count.items()}
    typical = {w: s for w, s in shares[1].items()
               if s > contrast * (count[0][w] + 0.5) / size[0]}
    toxic, ordinary = _dictionary(typical), _dictionary(shares[0])
    scorer = _scorer(toxic, ordinary)
    rows = np.array([scorer.features(text) for text, _ in samples])
    labels = np.array([label for _, label in samples])
    mean, spread = rows.mean(0), rows.std(0)
    mean[-1], spread[spread < 1e-9] = 0.0, 1.0
    scaled = (rows - mean) / spread
    weights = np.zeros(scaled.shape[1])
    for _ in range(50):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-scaled @ weights))
        slope = scaled.T @ (p - labels) + ridge * weights
        curve = scaled.T @ (scaled * (p * (1 - p))[:, None]) + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    plain = weights / spread
    plain[-1] -= (mean[:-1] * plain[:-1]).sum()
    return ToxicityModel(toxic, ordinary, tuple(plain.tolist()))


def score_texts(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(<id_col>, score)`` for every row: 0 to 1, higher for likelier toxic.

    Whole texts are scored and a null text counts as empty. Without a model
    every score is 0. Repeated rows get equal scores.
    """
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    if model is None:
        return rows.select(id_col, F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast((model.toxic, model.ordinary, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, ordinary, weights = sent.value
        scorer, weights = _scorer(toxic, ordinary), np.array(weights)
        for batch in batches:
            logits = np.array([scorer.features(text.as_py()) @ weights for text in batch.column(1)])
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=[id_col, "score"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {id_type}, score double")


def learn(docs: DataFrame, labels: DataFrame, max_samples: int = 4000) -> ToxicityModel | None:
    """Fit on labelled documents whose id's CRC-32 modulo 4 is not 2.

    At most ``max_samples`` rows are used, chosen by a hash of the id; more
    rows hardly change the dictionaries. Rows without text, id or label are
    skipped; an id labelled more than once counts as toxic if any label says so.
    """
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL AND crc32(string(doc_id)) % 4 != 2")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples)
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id")
    kept = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_samples)
    return fit([(row.text, row.toxic) for row in kept.select("text", "toxic").collect()])


def run_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score and verdict of every document; rows held out of learning are marked."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, learn(docs, read_table(spark, data_dir, "labels")))
    held_out = F.coalesce(F.expr("crc32(string(doc_id)) % 4 = 2"), F.lit(True))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

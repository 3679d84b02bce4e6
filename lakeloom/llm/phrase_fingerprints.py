"""Fingerprints by locally consistent parsing.

A text is cut into phrases where a deterministic coin toss between neighbouring
symbols has a local maximum; the phrases, named by hashes of their symbols,
are the next level's symbols. A cut depends on a few neighbours only, so equal
stretches of two texts are cut alike away from their ends, whatever stands
before them. The fingerprint samples the phrase names of one level; the share
of common samples estimates how much of two texts agrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Levels of phrases: a phrase of the last one spans some 25 characters.
LEVELS = 3
#: Phrase names in a fingerprint.
SAMPLES = 64


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for every phrase, from its symbols in order."""
    length = np.diff(np.append(starts, len(symbols)))
    place = np.arange(len(symbols)) - np.repeat(starts, length)
    parts = _mixed(symbols + place.astype(np.uint64) * _MIX)
    return _mixed(np.add.reduceat(parts, starts) + length.astype(np.uint64))


def _tossed(symbols: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Small labels, different for neighbours, from the lowest bit in which they differ."""
    labels = symbols
    for _ in range(rounds):
        differ = np.append(labels[:1] | labels.dtype.type(1), labels[1:] ^ labels[:-1])
        low = np.bitwise_count(~differ & (differ - labels.dtype.type(1)))  # its trailing zeros
        bit = (labels >> low.astype(labels.dtype)) & labels.dtype.type(1)
        labels = np.uint8(2) * low + bit.astype(np.uint8)
    return labels


def parse(symbols: np.ndarray) -> np.ndarray:
    """The names of the phrases that a row of symbols is cut into."""
    if len(symbols) < 2:
        return _mixed(symbols)
    # Runs of one symbol become one phrase first, so neighbours always differ.
    runs = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    symbols = _named(symbols, runs)
    labels = _tossed(symbols)
    peak = np.zeros(len(labels), bool)
    peak[0] = True
    if len(labels) > 2:
        peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    return _named(symbols, np.flatnonzero(peak))


def fingerprint(text: str | None) -> np.ndarray:
    """Sorted samples of the text's phrase names; fewer where it has fewer phrases."""
    symbols = np.frombuffer((text or "").encode("utf-32-le"), np.uint32).astype(np.uint64)
    for _ in range(LEVELS):
        symbols = parse(symbols)
    return np.unique(_mixed(symbols))[:SAMPLES]


@lru_cache(maxsize=16)
def _recent(text: str) -> np.ndarray:
    return fingerprint(text)


def as_text(samples: np.ndarray) -> str:
    """A fingerprint as hexadecimal text, 16 digits a sample."""
    return samples.astype(">u8").tobytes().hex()


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, 0 to 1.

    Among the smallest samples of both together it counts those that both
    have. Two texts without phrases are alike.
    """
    if not len(left) and not len(right):
        return 1.0
    union = np.union1d(left, right)[:SAMPLES]
    return float((np.isin(union, left) & np.isin(union, right)).mean())


def fingerprint_texts(rows: DataFrame, text_cols: list[str], id_col: str = "doc_id") -> DataFrame:
    """Fingerprints of one or more text columns, and how alike the first is to the others.

    Returns ``(<id_col>, fingerprint_<column>..., near_<column>...)`` for every
    row, where ``near_<column>`` compares the first text column with each
    further one. Whole texts are parsed. A null text counts as empty and has an
    empty fingerprint; equal texts have equal ones; other columns are ignored.
    """
    picked = rows.select(F.col(id_col), *(F.coalesce(c, F.lit("")).alias(c) for c in text_cols))
    further = text_cols[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Row by row: a text that the rows around it hold too is parsed once.
            rows = zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True)
            prints = list(zip(*([_recent(text) for text in row] for row in rows), strict=True))
            near = [[likeness(a, b) for a, b in zip(prints[0], other, strict=True)]
                    for other in prints[1:]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(map(as_text, p), pa.string()) for p in prints),
                 *(pa.array(n, pa.float64()) for n in near)],
                names=[id_col, *(f"fingerprint_{c}" for c in text_cols), *(f"near_{c}" for c in further)])

    id_type = picked.schema[0].dataType.simpleString()
    return picked.mapInArrow(run, ", ".join([
        f"`{id_col}` {id_type}", *(f"fingerprint_{c} string" for c in text_cols),
        *(f"near_{c} double" for c in further)]))

"""Equal stretches are cut alike, and likeness follows the shared text."""

import random

import numpy as np

from lakeloom.llm.phrase_fingerprints import fingerprint, fingerprint_texts, likeness, parse


def test_shared_stretches_share_their_phrases():
    pick = random.Random(7)

    def text(n):
        return "".join(pick.choices("abcdefghij   \né", k=n))

    shared = text(4000)

    def phrases(value):
        symbols = np.frombuffer(value.encode("utf-32-le"), np.uint32).astype(np.uint64)
        return set(parse(parse(parse(symbols))).tolist())

    core = phrases(shared)
    for offset in (1, 2, 3, 50, 501):
        assert len(core - phrases(text(offset) + shared + text(offset))) <= 4
    assert 0.15 < likeness(fingerprint(shared), fingerprint(shared[:2000] + text(2000))) < 0.55
    assert likeness(fingerprint(shared), fingerprint(text(4000))) < 0.05


def test_odd_texts(spark):
    texts = [None, "", "a", "aaaa" * 5000, "ab" * 5000, "\U0001f642\x00", "ab"]
    rows = spark.createDataFrame([(i, t, t, "ab") for i, t in enumerate(texts)],
                                 "doc_id long, text string, same string, other string")
    found = {r.doc_id: r for r in fingerprint_texts(rows, ["text", "same", "other"]).collect()}
    assert all(r.near_same == 1.0 and r.fingerprint_text == r.fingerprint_same for r in found.values())
    assert found[0].fingerprint_text == found[1].fingerprint_text == "" and found[2].fingerprint_text
    assert [found[i].near_other for i in range(7)] == [0, 0, 0, 0, 0, 0, 1]
    assert fingerprint_texts(rows.limit(0), ["text", "same"]).count() == 0

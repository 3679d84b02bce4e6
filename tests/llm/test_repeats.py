"""Removed bytes against a table of all earlier strings."""

import hashlib
import random

from lakeloom.llm.repeats import LENGTH, run_repeats


def plain(rows):
    seen, out = set(), []
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            piece = data[i:i + LENGTH]
            if piece in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def check(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, run_repeats(spark, folder).collect())) == plain(rows)


def test_made_texts(spark, tmp_path):
    pick = random.Random(9)

    def text(n):
        return "".join(pick.choices("ab é\n", k=n))

    shared = [text(n) for n in (99, 100, 101, 150, 400, 90)]
    texts = [None, "", "a" * 99, "a" * 350, "ab" * 300, shared[4], shared[4]]
    for _ in range(120):
        texts.append("".join(pick.choice([text(pick.randint(0, 60)), pick.choice(shared)[pick.randint(0, 3):]])
                             for _ in range(pick.randint(1, 6))))
    pick.shuffle(texts)
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made.selectExpr("*", "1 AS doc", "1 AS key").write.parquet(f"{tmp_path}/made/documents.parquet")
    made.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    check(spark, f"{tmp_path}/made")
    check(spark, f"{tmp_path}/none")


def test_documents(spark, sf0001):
    check(spark, sf0001)

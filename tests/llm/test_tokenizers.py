"""Token counts and piece ids against the tokenizer libraries."""

import hashlib
import os
import random

import pytest
import sentencepiece
import tokenizers

from lakeloom.llm.pieces import encode_and_decode, model_file, run_piece_round_trip
from lakeloom.llm.token_counts import MergeCounter, count_tokens, run_token_counts

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ALPHABET = "  \n\t\r\x0b\x1c\x85\xa0　▁ab'stTheé漢\U0001f6421²!.,\x00"

# Made-up texts: empty, blank, special strings, very long words.
TEXTS = ["", " ", "  a  b \n", "it's we'll <|endoftext|><|endoftext|> x", "<s> ▁</s>",
         "x" * 30_000, "ab " * 20_000, "ß" * 500]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return TEXTS + ["".join(pick.choices(ALPHABET, k=pick.randint(0, 40))) for _ in range(3000)]


def test_counts_equal_the_library(texts):
    library = tokenizers.Tokenizer.from_file(BPE_FILE)
    with open(BPE_FILE, encoding="utf-8") as file:
        counter = MergeCounter(file.read())
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(text) for text in texts] == expected


def test_odd_rows_are_counted(spark):
    docs = spark.createDataFrame(
        [(1, None, 9), (1, "", 9), (None, "a b", 9), (2, "a b", 9), (2, "a b", 9)],
        "doc_id long, text string, n_tokens long")
    rows = sorted(count_tokens(docs, BPE_FILE).collect(), key=str)
    assert rows == sorted([(1, 0, 0), (1, 0, 0), (None, 3, 2), (2, 3, 2), (2, 3, 2)], key=str)
    assert count_tokens(docs.limit(0), BPE_FILE).count() == 0


def test_pieces_equal_the_library(spark, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    for row in encode_and_decode(docs.withColumn("ids", docs.text), model_file()).collect():
        ids = library.encode([*texts, ""][row.doc_id])
        assert (row.ids, row.decoded) == (ids, library.decode(ids) if ids else "")


def test_document_reports(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    docs = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    coded = run_piece_round_trip(spark, sf0001).collect()
    assert len(coded) == len(docs)
    for row in coded:
        ids = library.encode(docs[row.doc_id])
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    counts = run_token_counts(spark, sf0001).collect()
    assert all(row.over_limit == (row.n_tokens > 1024) for row in counts)
    assert {row.doc_id: row.n_bytes for row in counts} == {k: len(v.encode()) for k, v in docs.items()}

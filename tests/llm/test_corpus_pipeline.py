"""Stages of the corpus pipeline on small tables."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, drop_near_copies, drop_toxic, encode, mask_secrets, mix_sources, run
from lakeloom.llm.tables import read_table


def test_texts_that_share_an_id_are_kept_apart(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "g h i j k l"), (2, "g h i j k l"),
            (3, "m n o p q r"), (3, "s t u v w x"), (None, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(row) for row in drop_near_copies(spark, docs, "").collect()}
    assert kept == {rows[0], rows[2], rows[4], rows[5], rows[6]}


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up texts: plain prose, a credential, copies, nothing at all.
TEXTS = [(1, "the river runs slowly past the old mill and the town"), (2, None), (3, ""),
         (4, "config password = Zx81kQ0pLmN4 stays here"), (5, "another calm text about bread and salt"),
         (5, "another calm text about bread and salt"), (None, "a text without a number of its own"),
         (7, "the river runs slowly past the old mill and the town")]


@pytest.fixture
def documents(spark):
    return spark.createDataFrame([(i, t, None if i == 5 else "en", "src", len(t or "")) for i, t in TEXTS], SCHEMA)


def texts_of(df):
    return Counter((row.doc_id, row.text) for row in df.collect())


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_stages_return_documents_and_accept_none(spark, documents, sf0001, stage):
    assert stage(spark, documents, sf0001).columns == documents.columns
    assert stage(spark, documents.limit(0), sf0001).count() == 0


def test_toxic_documents_go_and_others_stay(spark, sf0001):
    docs, labels = (read_table(spark, sf0001, name) for name in ("documents", "labels"))
    kept = drop_toxic(spark, docs, sf0001).join(labels, "doc_id").groupBy("toxic").count()
    marked = dict(labels.join(docs, "doc_id").groupBy("toxic").count().collect())
    kept = dict(kept.collect())
    assert kept.get(1, 0) <= 0.3 * marked[1] and kept[0] >= 0.9 * marked[0]


def test_only_secrets_are_masked(spark, documents, sf0001):
    masked = texts_of(mask_secrets(spark, documents, sf0001))
    changed = masked - Counter(TEXTS)
    assert sum(changed.values()) == 1 and sum(masked.values()) == len(TEXTS)
    (doc_id, text), = changed
    assert doc_id == 4 and "Zx81kQ0pLmN4" not in text and text.endswith(" stays here")


def test_mixing_only_leaves_out(spark, documents, sf0001):
    assert not texts_of(mix_sources(spark, documents, sf0001)) - Counter(TEXTS)


def test_encoding_covers_every_row(spark, documents, sf0001):
    rows = encode(spark, documents, sf0001).collect()
    assert Counter((r.doc_id, r.decoded) for r in rows) == Counter((i, t or "") for i, t in TEXTS)


def test_the_whole_run_over_small_tables(spark, sf0001):
    docs = {r.doc_id for r in read_table(spark, sf0001, "documents").collect()}
    found = [r.doc_id for r in run(spark, sf0001).collect()]
    assert found and len(found) == len(set(found)) and set(found) <= docs

"""Held-out accuracy of the toxicity scores. The insults are made-up words."""

import random

from lakeloom.llm.toxicity import fit, run_toxicity, score_texts


def test_learns_words_of_toxic_texts(spark):
    pick = random.Random(1)
    plain = ["".join(pick.choices("aeiourstnl", k=pick.randint(2, 7))) for _ in range(300)]
    bad = ["zorfwick", "glumpox", "vexnarb"]

    def text(label):
        words = pick.choices(plain, k=60)
        return " ".join(words + pick.choices(bad, k=2) * label), label

    model = fit([text(i % 5 == 0) for i in range(1000)])
    rows = [(i, *text(i % 2)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, None, None), (500, "", None)],
                                 "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in score_texts(docs, model).collect()}
    right = sum((scores[i] >= 0.3) == bool(label) for i, _, label in rows)
    assert right >= 195 and len(scores) == 202 and 0 <= scores[500] < 0.3
    assert fit([("a", 0)]) is None
    assert {r.score for r in score_texts(docs, None).collect()} == {0.0}
    assert score_texts(docs.limit(0), model).count() == 0


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (run_toxicity(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect())
    toxic = [r for r in rows if r.toxic]
    caught = sum(r.predicted for r in toxic)
    false = sum(r.predicted for r in rows if not r.toxic)
    assert caught >= 0.8 * len(toxic) and false <= 0.03 * len(rows)

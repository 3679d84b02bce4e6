"""Raked weights against their targets, and draws against their probabilities."""

from pyspark.sql import functions as F

from lakeloom.llm import mixing
from lakeloom.llm.mixing import document_columns, mix_documents, rake, run_mixing


def cells_and_targets(spark):
    cells = spark.createDataFrame(
        [("a", "x", 900.0), ("a", "y", 300.0), ("b", "x", 300.0), ("b", "y", 500.0), (None, "x", 50.0)],
        "source string, lang string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.45), (None, 0.05)], "source string, share double"),
               "lang": spark.createDataFrame([("x", 0.4), ("y", 0.6)], "lang string, share double")}
    return cells, targets


def test_weights_meet_every_target(spark):
    cells, targets = cells_and_targets(spark)
    raked = rake(cells, targets, budget=0.4, rounds=30, tolerance=1e-4)
    for column, shares in targets.items():
        sums = dict(raked.groupBy(column).agg(F.sum("weight")).collect())
        for value, share in shares.collect():
            assert abs(sums[value] - share * 0.4 * 2050) < 0.5


def test_no_plan_holds_more_than_one_round(spark, monkeypatch):
    plans, save = [], mixing.saved
    monkeypatch.setattr(mixing, "saved", lambda df: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or save(df))
    cells, targets = cells_and_targets(spark)
    rake(cells, targets, budget=0.4, rounds=7, tolerance=0.0)
    assert max(plan.count("Window [") for plan in plans) == len(targets)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None, None, 0.5), (None, "a b", "s", "en", 0.5), (2, "a b c", "s", "en", 0.5),
         (2, "a b c", "s", "en", 0.5)],
        "doc_id long, text string, source string, lang string, probability double")
    rows = mix_documents(docs, document_columns(), budget=1.0).collect()
    assert sorted((r.n_tokens, r.sampled) for r in rows if not r.n_tokens) == [(0, False)]
    assert len(rows) == 4 and len({r.sampled for r in rows if r.doc_id == 2}) == 1
    assert mix_documents(docs.limit(0), document_columns()).count() == 0


def test_sampled_tokens_follow_the_probabilities(spark, sf001):
    mixed = run_mixing(spark, sf001)
    drawn, expected, n = mixed.agg(F.sum(F.col("n_tokens") * F.col("sampled").cast("int")),
                                   F.sum(F.col("n_tokens") * F.col("probability")), F.count("*")).first()
    assert abs(drawn - expected) < 0.15 * expected and n == 1000

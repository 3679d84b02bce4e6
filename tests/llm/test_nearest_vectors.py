import numpy as np
import pytest

from lakeloom.llm import nearest_vectors as nv
from lakeloom.llm.tables import read_table


def plain_search(rows, queries, k):
    """The exact answer: ``{query: [(distance, id), ...]}``."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    return {q: sorted((d, i) for d, i in zip(np.sqrt(((x - np.array(v, float)) ** 2).sum(1)), ids) if i != q)[:k]
            for q, v in queries}


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.score, r.vec_id))
    return found


@pytest.mark.parametrize("finer", [1, 8])
def test_recall_against_a_plain_search(spark, data_root, monkeypatch, finer):
    df = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    if finer > 1:
        monkeypatch.setattr(nv, "FINER_FROM", df.count() // finer + 1)
    found = answers(nv.nearest_vectors(df, df.where("vec_id % 20 = 0")))
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    exact = plain_search(rows, [r for r in rows if r[0] % 20 == 0], 10)
    assert found.keys() == exact.keys()
    hits = [len({i for _, i in found[q]} & {i for _, i in exact[q]}) / 10 for q in exact]
    assert np.mean(hits) >= 0.9
    scores = {(q, i): d for q, near in exact.items() for d, i in near}
    assert all(d == pytest.approx(scores[q, i], abs=1e-12)
               for q, near in found.items() for d, i in near if (q, i) in scores)


def test_crowded_buckets_are_searched_whole(spark, monkeypatch):
    """Many equal and nearly equal vectors fill one bucket; every block of it is looked into."""
    monkeypatch.setattr(nv, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    rows = [(i, [1.0, 0.0, 0.0, 0.0]) for i in range(100)]
    rows += [(i, [1.0, *(rng.random(3) * 0.01).tolist()]) for i in range(100, 200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = [rows[0], rows[50], rows[150]]
    found = answers(nv.nearest_vectors(df, df.where("vec_id IN (0, 50, 150)")))
    exact = plain_search(rows, queries, 10)
    assert {q: [i for _, i in near] for q, near in found.items()} == \
        {q: [i for _, i in near] for q, near in exact.items()}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]),
            (5, [nan, 1.0]), (6, [1.0, inf]), (7, [None, 1.0]), (8, []), (9, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, rank int")
    found = answers(nv.nearest_vectors(df, df, k=3, probes=100))
    assert {q: [i for _, i in near] for q, near in found.items()} == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
    assert nv.nearest_vectors(df.limit(0), df.limit(0)).count() == 0

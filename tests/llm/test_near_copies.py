"""Near-copy classes against a comparison of all pairs."""

import random
import re
from itertools import combinations

from lakeloom.llm import near_copies
from lakeloom.llm.near_copies import link_near_copies, run_near_copies
from lakeloom.operators import components
from lakeloom.operators.components import connected_components


def plain_classes(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(5, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            parent[root(j)] = root(i)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def test_classes_equal_all_pairs(spark):
    pick = random.Random(8)
    vocabulary = ["w%d" % i for i in range(300)]
    passage = pick.choices(vocabulary, k=50)
    texts = [None, "", " ", "a b", "A b", "a b c d é", "a b c d É"]
    for _ in range(25):
        base = pick.choices(vocabulary, k=pick.randint(5, 120))
        for edits in range(pick.randint(1, 12)):
            words = list(base)
            for _ in range(edits):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [" ".join(pick.choices(vocabulary, k=k % 12) + passage) for k in range(60)]
    rows = list(enumerate(texts)) + [(9, texts[9])] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS n")
    found = sorted(map(tuple, link_near_copies(docs).collect()))
    assert found == plain_classes(rows)
    assert link_near_copies(docs.limit(0)).count() == 0


def test_longer_version_of_a_popular_text(spark):
    """New text fills the version's prefix with rare tokens, so few of the shared ones stand there."""
    rows = []
    for added in (19, 20, 26, 33):
        popular = [f"p{added}_{i}" for i in range(104)]
        texts = [popular] * 12 + [popular + [f"new{added}_{i}" for i in range(added)]]
        rows += [(100 * added + i, " ".join(words)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, link_near_copies(docs).collect())) == plain_classes(rows)


def test_long_texts_of_sizes_with_different_marks(spark):
    """Links at the limit and just beyond it, between sets whose parity marks differ in length."""
    rows = []
    for size in (480, 500, 1000, 2040):
        base = [f"b{size}_{i}" for i in range(size)]
        most = (size - 4) * 100 // 75 - (size - 4)  # words that can be added before the link is lost
        for added in (0, most, most + 1):
            rows.append((len(rows), " ".join(base + [f"n{size}_{added}_{i}" for i in range(added)])))
    rows += [(100, "X" * 400 + " a b c d e"), (101, "x" * 400 + " A b c d e"), (102, "x" * 401 + " a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, link_near_copies(docs).collect())) == plain_classes(rows)


def test_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, run_near_copies(spark, sf0001).collect())) == plain_classes(rows)


def test_components_of_a_chain(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(99, 98)], "a long, b long"))
    found = dict(connected_components(chain).collect())
    assert found == {**dict.fromkeys(range(61), 0), 98: 98, 99: 98}


def test_small_tables_take_few_steps(spark, monkeypatch):
    steps = []
    for module in (components, near_copies):
        monkeypatch.setattr(module, "saved", lambda df, save=module.saved: steps.append(df) or save(df))
    stars = spark.createDataFrame([(1, 5), (6, 1), (2, 3), (4, 4)], "a long, b long")
    assert dict(connected_components(stars).collect()) == {1: 1, 5: 1, 6: 1, 2: 2, 3: 2}
    assert len(steps) == 1
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3]), (3, [1, 9])], "node long, tokens array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert sorted(near_copies._compared(pairs, sets).collect()) == [(1, 2, 0.75, True), (1, 3, 0.2, False), (2, 3, 0.25, False)]
    assert len(steps) == 2

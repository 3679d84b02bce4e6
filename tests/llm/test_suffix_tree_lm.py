"""Both scores against plain computations, and the tree on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter
from contextlib import contextmanager
from functools import lru_cache

import numpy as np

from lakeloom import session
from lakeloom.llm import suffix_tree_lm
from lakeloom.llm.suffix_tree_lm import DEPTH, KEEP, PULL, SPELLED, run_likelihood, score_likelihood


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def check(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    counts = Counter()
    for doc, text in docs:
        if zlib.crc32(str(doc).encode()) % 7 != 2:
            counts.update([*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (doc, len(tokens), sum(counts[t] > 0 for t in tokens),
         round(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens), 4))
        for doc, text in docs for tokens in [[*words(text), None]])
    rows = run_likelihood(spark, folder).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == expected
    assert {r.train_tokens for r in rows} <= {total}
    return rows


def spelled(word):
    """Each byte of a word and the space after it, with the bytes before."""
    data = b" " * SPELLED + (" " if word is None else word).encode() + b" "
    return [(data[i - SPELLED:i], data[i]) for i in range(SPELLED, len(data))]


def plain_tree(texts):
    """Probability of a symbol after a context, from the longest retained suffix."""
    counts = [Counter() for _ in range(DEPTH + 2)]
    for text in texts:
        symbols = (*words(text), None)
        for size in range(1, DEPTH + 2):
            counts[size].update(symbols[i:i + size] for i in range(len(symbols) - size + 1))
    size = sum(counts[1].values()) + len(counts[1]) + 1
    spelling = Counter()
    for (word,), n in counts[1].items():
        for before, byte in spelled(word):
            for k in range(SPELLED + 1):
                spelling[before[SPELLED - k:], byte] += n
                spelling[before[SPELLED - k:]] += n
    followers = {}
    for longer in counts[2:]:
        for run, n in longer.items():
            if n > 1:
                followers.setdefault(run[:-1], {})[run[-1]] = n

    @lru_cache(None)
    def left(context):
        """Share that a context leaves to its suffix; None if it is not retained."""
        after, total = followers.get(context), counts[len(context)][context]
        if not after:
            return None
        shares = {s: p(s, context[1:]) for s in after}
        once = total - sum(after.values())
        gain = sum(n * math.log(n / total / shares[s]) for s, n in after.items())
        if once:
            gain += once * math.log(once / total / max(1 - sum(shares.values()), 1e-9))
        return (once + PULL) / (total + PULL) if gain > KEEP else None

    @lru_cache(None)
    def p(symbol, context):
        if not context and not counts[1][(symbol,)]:
            share = 1 / size
            for before, byte in spelled(symbol):
                one = 1 / 256
                for k in range(SPELLED + 1):
                    one = (spelling[before[SPELLED - k:], byte] + PULL * one) / (spelling[before[SPELLED - k:]] + PULL)
                share *= one
            return share
        if not context:
            return (counts[1][(symbol,)] + 1) / size
        rest = left(context)
        shorter = p(symbol, context[1:])
        if rest is None:
            return shorter
        return followers[context].get(symbol, 0) / (counts[len(context)][context] + PULL) + rest * shorter

    return p


def test_scores_equal_a_plain_tree(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    p = plain_tree([text for doc, text in docs if zlib.crc32(str(doc).encode()) % 7 != 2])
    scores = {r.doc_id: r.score for r in run_likelihood(spark, sf0001).collect()}
    for doc, text in docs:
        symbols = (*words(text), None)
        expected = sum(math.log10(p(s, symbols[max(0, i - DEPTH):i])) for i, s in enumerate(symbols))
        assert math.isclose(scores[doc], expected, rel_tol=1e-6), doc


def test_rare_runs_are_looked_up(spark, sf0001, monkeypatch):
    whole = {r.doc_id: r.score for r in run_likelihood(spark, sf0001).collect()}
    monkeypatch.setattr(suffix_tree_lm, "SENT", 50)
    joined = {r.doc_id: r.score for r in run_likelihood(spark, sf0001).collect()}
    assert all(math.isclose(whole[doc], joined[doc], rel_tol=1e-9) for doc in whole)


def test_a_full_map_changes_no_score(spark, sf0001, monkeypatch):
    whole = {r.doc_id: r.score for r in run_likelihood(spark, sf0001).collect()}
    monkeypatch.setattr(suffix_tree_lm, "_key_map", lambda _: np.full(suffix_tree_lm.MAP_BITS // 64, ~np.uint64(0)))
    monkeypatch.setattr(suffix_tree_lm, "SENT", 50)
    steps, passing = set(), suffix_tree_lm.passing_steps

    @contextmanager
    def recorded(spark):
        with passing(spark) as keep:
            yield lambda df: steps.add(tuple(df.columns)) or keep(df)

    monkeypatch.setattr(suffix_tree_lm, "passing_steps", recorded)
    full = {r.doc_id: r.score for r in run_likelihood(spark, sf0001).collect()}
    assert all(math.isclose(whole[doc], full[doc], rel_tol=1e-9) for doc in whole)
    # Texts are saved with their sums, never with the runs to look up.
    assert [step for step in steps if "id" in step] == [("id", "n_tokens", "known", "logs", "weight")]


def test_nothing_but_the_scores_stays_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    kept = []
    monkeypatch.setattr(suffix_tree_lm, "saved", lambda df: kept.append(df.columns) or session.saved(df))
    docs = spark.createDataFrame([(1, "a b a b a b"), (2, "a b c")], "doc_id long, text string")
    assert score_likelihood(docs, docs).count() == 2
    assert kept == [["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]]
    assert not list(tmp_path.rglob("*.parquet"))


def test_a_level_leaves_only_the_tree_on_disk(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    columns, count = [], suffix_tree_lm._count

    def counted(texts, lengths, *shorter):
        columns.append(sorted(spark.read.parquet(str(step)).columns for step in tmp_path.glob("steps-*/*")))
        return count(texts, lengths, *shorter)

    monkeypatch.setattr(suffix_tree_lm, "_count", counted)
    run_likelihood(spark, sf0001)
    assert columns == [[], [["before", "total", "left"], ["key", "n"], ["key", "n", "p", "weight"]]]


def test_documents(spark, sf0001):
    rows = check(spark, sf0001)
    # The base does not spell unknown words, so only texts without them compare.
    held = [r for r in rows if r.held_out and r.n_known == r.n_tokens]
    assert all(r.score < 0 and math.isfinite(r.score) for r in rows)
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_held_out_text_is_likelier_than_its_shuffled_letters(spark, sf0001):
    pick = random.Random(6)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    held = docs.where("doc_id % 7 = 3 AND length(text) > 200").collect()
    shuffled = [(-1 - doc, "".join(pick.sample(text, len(text)))) for doc, text in held]
    both = spark.createDataFrame(held + shuffled, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_likelihood(both, docs.where("doc_id % 7 != 3")).collect()}
    assert all(scores[doc] > 0.8 * scores[-1 - doc] for doc, _ in held)


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "a a B b é🙂\x00"), (3, "a a B b é🙂\x00"), (3, "c"), (9, "zz " * 9000)]
    for name, part in (("some", rows), ("none", [])):
        spark.createDataFrame(part, "doc_id long, text string").selectExpr("*", "1 AS key", "1 AS id") \
            .write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert len(check(spark, f"{tmp_path}/{name}")) == len(part)

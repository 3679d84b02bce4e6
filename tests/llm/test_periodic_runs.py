import hashlib
import random

import numpy as np

from lakeloom.llm.periodic_runs import collapse_runs, find_runs, lyndon_groups, report_runs


def longest_lyndon_words(symbols):
    def is_lyndon(word):
        return all(word < word[i:] for i in range(1, len(word)))

    n = len(symbols)
    return [max(j - i for j in range(i + 1, n + 1) if is_lyndon(symbols[i:j])) for i in range(n)]


def plain_runs(words):
    """Every maximal stretch by its smallest period, found by comparing all distances."""
    found = set()
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            if length >= max(6, 4 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_groups_are_longest_lyndon_words():
    random.seed(3)
    for _ in range(500):
        symbols = random.choices(range(3), k=random.randint(1, 14))
        size, group = lyndon_groups(symbols)
        assert size.tolist() == longest_lyndon_words(symbols)
        words = [tuple(symbols[i:i + k]) for i, k in enumerate(size)]
        assert all((words[i] == words[j]) == (group[i] == group[j])
                   for i in range(len(words)) for j in range(i))


def test_runs_equal_those_of_a_plain_search():
    random.seed(4)
    for _ in range(800):
        words = []
        while len(words) < random.randint(1, 60):
            part = random.choices(range(4), k=random.randint(1, 6))
            words += (part * random.randint(1, 7))[:random.randint(1, 30)]
        assert find_runs(np.array(words)) == plain_runs(words), words


def test_long_periods_in_a_long_text():
    words = np.array(([*range(300)] * 5 + [1] * 200 + [*range(100, 900)] * 4) * 5)
    runs = find_runs(words)
    assert (0, len(words), 4900) in runs and (0, 1500, 300) in runs and (1500, 200, 1) in runs


def test_odd_rows(spark):
    rows = [(1, "a b a b a b a b c", "x"), (2, None, "x"), (3, "", None), (4, " \t\n", "x"),
            (5, "é  é\té é é é é", "x"), (5, "é  é\té é é é é", "x"), (None, "one two three", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed)
                    for r in collapse_runs(df).collect()), key=str)
    assert found == sorted([(1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""), (4, [], ""),
                            (5, [(0, 7, 1)], "é"), (5, [(0, 7, 1)], "é"), (None, [], "one two three")], key=str)
    assert collapse_runs(df.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a a a a a a b c b c b c b c d d d d d d d d"
    first, none = report_runs(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string")) \
        .orderBy("doc_id").collect()
    assert first[1:6] == (3, 6, 8, 2, 4000)
    assert first.runs_sha256 == hashlib.sha256(b"0,6,1\n6,8,2\n14,8,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert none[1:6] == (0, None, None, None, None)
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()

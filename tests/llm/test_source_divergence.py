import random
import re
from collections import Counter, defaultdict

from lakeloom.llm import source_divergence as sd


def plain_comparison(docs, min_docs, top):
    counts, within = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    rows = []
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in within[lang].items() if n >= min_docs]
        sources = [s for here, s in counts if here == lang]
        usual = Counter()
        for source in sources:
            usual.update(counts[lang, source])

        def shares(seen):
            total = sum(seen[t] for t in kept)
            return {t: 1 + 10**9 * (seen[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(usual)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(q[t] - p[s][t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))),
                                ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                rows += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(rows)


def compared(spark, docs, **options):
    df = spark.createDataFrame([(*d, 7) for d in docs], "lang string, source string, text string, value int")
    return sorted(map(tuple, sd.compare_sources(df, **options).collect()))


def test_equals_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(sd, "BLOCK_TERMS", 70)
    random.seed(5)
    words = [f"{a}{b}" for a in ("Ab", "cé", "Ż", "x", "😀") for b in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJ"]
    docs = [(random.choice(["en", "de"]), random.choice("stuv"),
             " ".join(words[int(random.random() ** 3 * len(words))] for _ in range(random.randint(0, 60))))
            for _ in range(400)]
    # A source without terms, nulls, a lone source, a language without kept terms and repeated rows.
    docs += [("en", "empty", "12 34"), (None, "s", "one"), ("", None, None), ("fr", "s", "un deux")] + docs[:20]
    assert compared(spark, docs, min_docs=3, top_terms=20) == plain_comparison(docs, 3, 20)


def test_without_documents(spark):
    assert sd.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0

"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find assigned credentials, access keys and hex digests. Other
long strings are judged by two character Markov models, one of random strings
and one of ordinary identifiers: a string is reported when the first explains
it better by a set log-likelihood ratio. Both models are pair counts over
labelled samples, at most ``len(ALPHABET) ** 2`` numbers each. Unless a caller
has samples of its own, they are keys drawn from the usual key alphabets and the
long names, paths and rules in ``ordinary_names.txt``, taken from the sources of
Python's standard library. So what counts as random does not depend on the texts.
"""

from __future__ import annotations

import math
import random
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import read_table
from lakeloom.session import saved

ASSIGNED = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
            r"([A-Za-z0-9+/_.=-]+)")
#: Kind, pattern, group whose length counts, least length; in order of listing.
BASE_RULES = [("assign", ASSIGNED, 2, 6), ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
              ("hex", "[0-9a-f]{24,}", 0, 24)]
KINDS = [*(rule[0] for rule in BASE_RULES), "random"]
#: Strings that the Markov models judge.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: What keys are drawn from: mixed case, Base64 and its form for URLs, and one case with digits.
KEY_ALPHABETS = [ascii_uppercase + ascii_lowercase + digits + more for more in ("", "+/", "-_")] + [
    ascii_lowercase + digits, ascii_uppercase + digits]
#: Keys drawn from each alphabet, and their length.
KEYS, KEY_LENGTH = 1000, 40

_SPAN = "struct<start:int,end:int,kind:int,value:string>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches of a pattern that do not overlap, with code-point offsets.

    The text between matches and the matches themselves alternate, so running
    lengths give every offset. Matches whose group is too short are dropped
    after matching: they still use up their characters.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.arrays_zip(between.alias("gap"), found.alias("found"), value.alias("value"))
    walk = F.aggregate(
        F.filter(steps, lambda s: s["found"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + F.length(s["gap"]) + F.length(s["found"])).alias("at"),
            F.array_append(acc["spans"], F.struct(
                (acc["at"] + F.length(s["gap"])).alias("start"),
                (acc["at"] + F.length(s["gap"]) + F.length(s["found"])).alias("end"),
                F.lit(kind).alias("kind"), s["value"].alias("value"))).cast(f"array<{_SPAN}>")
            .alias("spans")))
    kept = F.filter(walk["spans"], lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), kept).otherwise(F.expr(f"cast(array() as array<{_SPAN}>)"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, base, candidates)``: pattern matches and strings left to judge.

    Candidates that touch a pattern match are left out. A null text counts
    as empty and has neither.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = [_spans(text, kind, pattern, group, least)
             for kind, (_, pattern, group, least) in enumerate(BASE_RULES)]
    found = docs.select(F.col(id_col), F.concat(*rules).alias("base"),
                        _spans(text, len(BASE_RULES), CANDIDATE, 0, 20).alias("candidates"))
    return found.withColumn("candidates", F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))


def ordinary_names() -> list[str]:
    """Long names of everyday code, read from the package, zipped or not."""
    return files("lakeloom.llm").joinpath("ordinary_names.txt").read_text("ascii").split()


def labelled_samples(spark: SparkSession) -> DataFrame:
    """``(value, is_random)``: the same drawn keys and ordinary names in every run."""
    pick = random.Random(0)
    keys = ["".join(pick.choices(alphabet, k=KEY_LENGTH)) for alphabet in KEY_ALPHABETS for _ in range(KEYS)]
    names = ordinary_names()
    drawn, ordinary = (spark.range(1).select(F.explode(F.split(F.lit(" ".join(values)), " ")).alias("value"),
                                             F.lit(is_random).alias("is_random"))
                       for values, is_random in ((keys, True), (names, False)))
    return drawn.unionByName(ordinary)


def train_ratios(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of every character pair, row by row of ``ALPHABET``.

    ``samples`` holds ``(value, is_random)``. Pairs are counted over all
    samples; characters outside the alphabet and null values are ignored.
    Without samples every ratio is 0, so nothing is judged random.
    """
    pairs = samples.where(F.length("value") > 1).select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: F.substring(F.col("value"), i, F.lit(2)))).alias("pair"))
    size = len(ALPHABET)
    index = {c: i for i, c in enumerate(ALPHABET)}
    counts = {True: [smoothing] * size ** 2, False: [smoothing] * size ** 2}
    known = F.col("pair").rlike(r"\A[A-Za-z0-9+/_=.-]{2}\z") & F.col("is_random").isNotNull()
    for row in pairs.where(known).groupBy("is_random", "pair").count().collect():
        counts[row["is_random"]][index[row["pair"][0]] * size + index[row["pair"][1]]] += row["count"]
    logs = {}
    for label, cells in counts.items():
        rows = [cells[i * size:(i + 1) * size] for i in range(size)]
        logs[label] = [math.log(cell / sum(row)) for row in rows for cell in row]
    return [a - b for a, b in zip(logs[True], logs[False], strict=True)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """How much better the model of random strings explains a string (natural log)."""
    size, table = len(ALPHABET), F.lit(ratios)
    place = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pair_sum = F.aggregate(place, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
                           lambda acc, p: F.struct(p.alias("last"), F.when(
                               (acc["last"] >= 0) & (p >= 0),
                               acc["sum"] + F.get(table, acc["last"] * size + p))
                               .otherwise(acc["sum"]).alias("sum")))
    return pair_sum["sum"]


def scan_secrets(docs: DataFrame, samples: DataFrame | None = None, threshold: float = 12.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, spans)``: every secret of every row, by start and kind.

    A span is ``(start, end, kind, value)`` in code points, end exclusive;
    ``kind`` indexes ``KINDS``. Without ``samples`` the models learn from
    ``labelled_samples``. Repeated rows and null ids are kept as they are; a
    null text has no spans.
    """
    found = saved(find_spans(docs, id_col, text_col))
    ratios = train_ratios(labelled_samples(docs.sparkSession) if samples is None else samples)
    added = F.filter("candidates", lambda c: log_ratio(c["value"], ratios) > threshold)
    return found.select(id_col, F.array_sort(F.concat("base", added), lambda a, b: F.when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))
        .alias("spans"))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every run of overlapping spans replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    walked = F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
        .alias("out")))
    whole = F.concat(walked["out"], F.substring(text, walked["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(kind: int) -> Column:
    # One parameter only: a second one would be the span's place in the array.
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per pattern, a digest of the pattern matches and all spans of every document."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    counts = [_count_of(kind).alias(f"n_{rule[0]}") for kind, rule in enumerate(BASE_RULES)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    return scanned.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                          _listed(F.col("spans")).alias("spans"))

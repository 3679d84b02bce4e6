"""Quality verdicts from how far a document's histograms lie from its language.

Two histograms describe a document: its characters by class, and its words by
the common words of the listed languages. The reference of a language is the
sum over the half of its documents that lies nearest to the sum of them all, so
junk hardly shapes it. A document is kept while both Jensen-Shannon distances
to the reference stay under their limits; short texts say too little about
their distribution and pass on the simple rules alone.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.tables import WORD, read_table
from lakeloom.session import saved

#: Very common words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "was", "with", "as", "are",
    "der", "die", "und", "das", "zu", "den", "von", "mit", "ist", "auf", "für", "nicht",
    "de", "la", "le", "et", "les", "des", "est", "pour", "que", "dans", "par",
    "el", "los", "las", "por", "con", "una", "se", "del", "para"]
#: Character classes beside small ASCII letters, as Java patterns; what is left counts as other.
CHARACTER_CLASSES = [r"[A-Z]+", r"[0-9]+", r"[.,;:'\"!?()-]+", r"[#*$%&|<>]+",
                     r"[\x20\x09-\x0D]+"]

#: Words that a repeat must span to count.
REPEAT_WINDOW = 8
#: Parts into which the rows of one language are dealt for a join.
SHARES = 256


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once however often later steps use them.

    A generator of one row keeps the optimizer from copying their
    expressions into every use.
    """
    names = [c for c in df.columns if c not in columns]
    row = F.struct(*names, *(column.alias(name) for name, column in columns.items()))
    return df.select(F.inline(F.array(row)))


def _repeated_words(n_words: Column) -> Column:
    """Words inside windows that occur twice or more in the text.

    ``windows`` is sorted by hash, so equal windows are neighbours; their
    positions, sorted again, say how many words each adds to the cover.
    """
    repeats = F.filter("windows", lambda w, i: (
        (w["hash"] == F.get("windows", i - 1)["hash"])
        | (w["hash"] == F.get("windows", i + 1)["hash"])))
    at = F.sort_array(F.transform(repeats, lambda w: w["at"]))
    covered = F.aggregate(at, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                          lambda acc, i: F.struct(
                              (i + REPEAT_WINDOW).alias("end"),
                              (acc["n"] + i + REPEAT_WINDOW - F.greatest(acc["end"], i)).alias("n")))
    return F.when(n_words < 2, 0).otherwise(covered["n"])


def _with_rest(name: str, size: int) -> Column:
    """A histogram whose last cell, the total, becomes what the others leave."""
    listed = F.slice(name, 1, size)
    rest = F.get(name, F.lit(size)) - F.aggregate(listed, F.lit(0.0), lambda a, x: a + x)
    return F.concat(listed, F.array(rest))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs`` with its rule counts and both histograms."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _held(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                             text.alias("text")),
                 words=F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    n_words = F.size("words")
    window = F.transform(
        F.when(n_words > REPEAT_WINDOW, F.sequence(F.lit(0), n_words - REPEAT_WINDOW))
        .otherwise(F.expr("cast(array() as array<int>)")),
        lambda i: F.struct(F.xxhash64(F.slice("words", i + 1, REPEAT_WINDOW)).alias("hash"),
                           i.alias("at")))
    common = F.transform(F.filter("words", lambda w: F.lower(w).isin(COMMON_WORDS)), F.lower)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    rows = _held(rows, windows=F.sort_array(window), common=common, lines=lines,
                 other=F.translate("text", ascii_lowercase, ""))
    length = F.length("text")
    # Small letters are most of a text; the classes are counted in what they leave.
    left = F.length("other")
    classes = [(length - left).cast("double"), *(
        (left - F.length(F.regexp_replace("other", pattern, ""))).cast("double")
        for pattern in CHARACTER_CLASSES)]
    matched = F.size("common")
    listed = [(matched - F.size(F.array_remove("common", word))).cast("double")
              for word in COMMON_WORDS]
    rows = _held(
        rows.select("doc_id", "lang", "text", "words", "windows", "common", "lines",
                    "other"),
        chars=F.array(*classes, length.cast("double")),
        terms=F.array(*listed, n_words.cast("double")),
        n_repeat_words=_repeated_words(n_words).cast("long"))
    return rows.select(
        "doc_id", "lang", n_words.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.get("chars", F.lit(4)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _with_rest("chars", len(CHARACTER_CLASSES) + 1).alias("chars"),
        _with_rest("terms", len(COMMON_WORDS)).alias("terms"))


def _references(measured: DataFrame) -> DataFrame:
    """Summed histograms of each language, a null language being one of its own."""
    def total(name: str, size: int) -> Column:
        return F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(size))).alias(f"all_{name}")

    return measured.groupBy(F.col("lang").alias("ref_lang")).agg(
        total("chars", len(CHARACTER_CLASSES) + 2), total("terms", len(COMMON_WORDS) + 1))


def _join_language(measured: DataFrame, per_language: DataFrame, lang_col: str) -> DataFrame:
    """Join one row per language; the rows of a language are dealt over ``SHARES`` tasks."""
    share = F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(SHARES)).cast("int")
    copies = per_language.withColumn("of_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return measured.withColumn("share", share).join(
        copies, (F.col("share") == F.col("of_share")) & F.col("lang").eqNullSafe(F.col(lang_col)))


def _with_distances(measured: DataFrame, references: DataFrame) -> DataFrame:
    joined = _join_language(measured, references, "ref_lang")
    return joined.select(
        *measured.columns, jensen_shannon(F.col("chars"), F.col("all_chars")).alias("char_distance"),
        jensen_shannon(F.col("terms"), F.col("all_terms")).alias("term_distance"))


def _central_references(measured: DataFrame) -> DataFrame:
    """References from the half of each language nearest to its overall sum."""
    placed = _with_distances(measured, _references(measured))
    middle = placed.groupBy(F.col("lang").alias("middle_lang")).agg(
        F.percentile_approx("char_distance", 0.5).alias("middle"))
    near = _join_language(placed, middle, "middle_lang")
    return _references(near.where(F.col("char_distance") <= F.col("middle")))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Distance of two histograms of equal length: 0 for equal shapes, 1 for disjoint ones.

    An empty histogram says nothing: its distance to any other is 0.
    """
    def share(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.transform(counts, lambda x: x / F.nullif(total, F.lit(0.0)))

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    terms = F.zip_with(share(left), share(right),
                       lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def judge_quality(docs: DataFrame, max_char_distance: float = 0.18, max_term_distance: float = 0.3,
                  min_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every row of ``docs``.

    ``base_failed``: under 20 words, or over 30% of the words inside repeated
    windows. ``kept``: not failed, and close enough to the language on both
    histograms; texts under ``min_words`` words skip the histograms. A null
    text has no words and fails. Repeated rows each get the same verdict.
    """
    measured = saved(measure(docs, id_col, text_col, lang_col))
    distances = _with_distances(measured, _central_references(measured))
    judged = distances.select(
        F.col("doc_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .alias("base_failed"),
        "char_distance", "term_distance")
    close = ((F.col("char_distance") <= max_char_distance)
             & (F.col("term_distance") <= max_term_distance))
    kept = ~F.col("base_failed") & ((F.col("n_words") < min_words) | close)
    names = judged.columns
    return judged.withColumn("kept", kept).select(*names[:7], "kept", *names[7:])


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))

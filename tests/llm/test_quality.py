"""Quality counts against a plain computation, and verdicts against labels."""

import math
import random
import re

from pyspark.sql import functions as F

from lakeloom.llm.quality import jensen_shannon, judge_quality, run_quality_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows, covered = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for at in windows.values():
        if len(at) > 1:
            covered.update(j for i in at for j in range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_a_plain_computation(spark):
    pick = random.Random(2)
    texts = [None, "", " \n\t", "a b c d e f g h", "a " * 500, "x\n\nx\n x\nx", "é🙂# |<b>\x1c z"]
    texts += [pick.choice(" \n").join(pick.choices("abcdefgh", k=pick.randint(1, 300)))
              for _ in range(100)]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    rows = judge_quality(docs.withColumn("words", F.lit(1)).withColumn("chars", F.lit(1))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:7] == plain_counts(texts[row.doc_id]), texts[row.doc_id]
        assert row.kept is False or row.base_failed is False
    assert judge_quality(docs.limit(0)).count() == 0


def test_distance(spark):
    row = spark.range(1).select(
        jensen_shannon(F.array(F.lit(1.0), F.lit(1.0)), F.array(F.lit(5.0), F.lit(5.0))),
        jensen_shannon(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(2.0))),
        jensen_shannon(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(1.0), F.lit(1.0))),
        jensen_shannon(F.array(F.lit(0.0)), F.array(F.lit(1.0)))).first()
    expected = math.sqrt((math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2)
    assert row[:2] == (0.0, 1.0) and abs(row[2] - expected) < 1e-12 and row[3] == 0.0


def test_junk_goes_and_clean_text_stays(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = run_quality_rules(spark, sf001).where("n_words >= 50").join(labels, "doc_id")
    kept = {q: share for q, share in judged.groupBy("quality").agg(
        F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.05

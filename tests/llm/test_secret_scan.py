"""Secret spans against a plain Python search. All credentials here are made up."""

import hashlib
import os
import random
import re
import string
import subprocess
import sys
from pathlib import Path
from shutil import make_archive

from pyspark.sql import functions as F

from lakeloom.llm.secret_scan import mask_spans, run_secret_scan, scan_secrets

PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def expected(text):
    spans = sorted((m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(PATTERNS)
                   for m in pattern.finditer(text or "") if len(m[group]) >= least)
    listed = ",".join(f"{PATTERNS[i][0]}:{start}:{end}" for start, i, end in spans)
    return hashlib.sha256(listed.encode()).hexdigest()


def test_base_spans_equal_a_plain_search(spark, sf0001, tmp_path):
    pick = random.Random(3)
    bits = ["token", "=", ":", " ", '"', "API_key", "apikey", "abc", "AKIA", "A1B2C3D4E5F6G7H8",
            "deadbeef" * 3, "é🙂", "\n", "x.y-", "PassWord", "secret"]
    texts = [None, "", *("".join(pick.choices(bits, k=12)) for _ in range(400)),
             ("token=abcdefgh " * 300)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    made.write.parquet(f"{tmp_path}/documents.parquet")
    for folder in (str(tmp_path), sf0001):
        docs = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
        rows = run_secret_scan(spark, folder).collect()
        assert len(rows) == len(docs)
        for row in rows:
            assert row.base_sha256 == expected(docs[row.doc_id]), docs[row.doc_id]


def test_spans_are_counted_by_kind(spark, tmp_path):
    """The credentials are made up."""
    digest, access = "deadbeef" * 3, "AKIA" + "A1B2C3D4E5F6G7H8"
    texts = [f"{digest} then {digest}", f'token = "{digest}"', f"{access} {access} {digest}", "token=abcdef", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = run_secret_scan(spark, str(tmp_path)).orderBy("doc_id").select("n_assign", "n_access", "n_hex").collect()
    assert [tuple(row) for row in rows] == [(0, 0, 2), (1, 0, 1), (0, 2, 1), (1, 0, 0), (0, 0, 0)]


def test_random_strings_are_told_from_identifiers(spark):
    pick = random.Random(4)
    chars = string.ascii_letters + string.digits
    words = ["get", "user", "name", "from", "table", "write", "index", "value", "count", "file"]

    def key():
        return "".join(pick.choices(chars, k=32))

    def identifier():
        return "_".join(pick.choices(words, k=6))

    samples = spark.createDataFrame([(key(), True) for _ in range(4000)]
                                    + [(identifier(), False) for _ in range(4000)] + [(None, None)],
                                    "value string, is_random boolean")
    docs = spark.createDataFrame([(i, f"see {key()} and {identifier()} é") for i in range(100)]
                                 + [(None, None)], "doc_id long, text string")
    found = scan_secrets(docs, samples).join(docs, "doc_id")
    assert found.select(F.sum(F.size("spans"))).first()[0] == 100
    masked = found.select(mask_spans(F.col("text"), F.col("spans")).alias("t")).collect()
    assert all(re.fullmatch(r"see \[SECRET\] and [a-z_]+ é", row.t) for row in masked)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_keys_without_a_keyword_are_found(spark, tmp_path):
    """The keys are made up; hex digests fill most texts, as they do in real ones."""
    pick = random.Random(5)
    chars = string.ascii_letters + string.digits
    keys = ["".join(pick.choices(chars, k=k)) for k in (24, 32, 40, 64) for _ in range(25)]
    texts = [f"use {key} with load_default_table_settings" for key in keys]
    texts += [f"at {hashlib.sha1(bytes([i])).hexdigest()} in Verantwortungsbewusstsein" for i in range(200)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row.spans for row in run_secret_scan(spark, str(tmp_path)).collect()}
    assert [found[i] for i in range(100)] == [f"random:4:{4 + len(key)}" for key in keys]
    assert {found[i] for i in range(100, 300)} == {"hex:3:43"}


def test_samples_are_found_in_a_zipped_package(tmp_path):
    import lakeloom

    root = Path(lakeloom.__file__).parent.parent
    package = make_archive(str(tmp_path / "package"), "zip", root, "lakeloom")
    code = ("import lakeloom.llm.secret_scan as s; "
            "print(s.__file__, len(s.ordinary_names()))")
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={**os.environ, "PYTHONPATH": package},
                         capture_output=True, text=True, check=True).stdout.split()
    assert out[0].startswith(package) and int(out[1]) > 3000

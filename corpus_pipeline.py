"""A corpus pipeline: from raw documents to the ids that a model trains on.

Toxic documents go, one document of each class of near copies stays, secrets
are masked, sources are mixed to target shares, and what is left is encoded.
Every stage is written as Parquet and read again by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import mixing, near_copies, pieces, secret_scan, toxicity
from lakeloom.llm.tables import read_table
from lakeloom.session import fresh_dir

TOXIC_FROM = 0.3


def _with_row(docs: DataFrame) -> DataFrame:
    """A key that tells rows apart even where ids repeat or are missing."""
    return docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM``; learned from the labelled ones."""
    model = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    whole = docs.withColumn("doc", F.struct(*docs.columns))
    scored = toxicity.score_texts(whole, model, id_col="doc")
    return scored.where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document that names its class of near copies; of repeated rows, one.

    Different texts with one id are documents of their own. Documents without
    an id name no class and stay.
    """
    keyed = _with_row(docs).withColumn("row", F.when(F.col("doc_id").isNotNull(), F.col("row")))
    classes = near_copies.link_near_copies(keyed, id_col="row")
    kept = classes.where("row = component_id").select("row").distinct()
    named = keyed.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, its secrets masked and its length counted anew."""
    keyed = _with_row(docs)
    found = secret_scan.scan_secrets(keyed, id_col="row").where(F.size("spans") > 0)
    spans = found.dropDuplicates(["row"])
    masked = keyed.join(spans, "row", "left").withColumn("text", F.when(
        F.col("spans").isNotNull(), secret_scan.mask_spans(F.col("text"), F.col("spans")))
        .otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their shares of tokens."""
    keyed = _with_row(docs)
    drawn = mixing.mix_documents(keyed, mixing.document_columns(), id_col="row")
    drawn = drawn.where("sampled").select("row").distinct()
    return keyed.join(drawn, "row", "left_semi").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every document."""
    return pieces.encode_and_decode(docs, pieces.model_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    out = fresh_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs

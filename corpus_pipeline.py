"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written as Parquet
and read again as the next stage's documents.  All stages but the last keep the columns of
``docs``; rows without an id pass through them, since no other row can refer to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourtally.llm.exact import exact_duplicate_groups, text_digest
from hourtally.llm.packing import pack_documents
from hourtally.llm.quality import fit_on_sample, score_quality
from hourtally.llm.queries import GOOD_SCORE, held_out
from hourtally.llm.secret_scan import redact_secrets
from hourtally.llm.simhash import simhash_groups
from hourtally.session import scratch_path
from hourtally.sources.tables import read_table


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_sha256", text_digest(F.col("text")))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose doc_id and text digest are not listed together; the hash table holds no texts."""
    pair = ["doc_id", "text_sha256"]
    return _with_digest(docs).join(dropped.select(pair).hint("shuffle_hash"), pair, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that the quality rules accept.  Null and empty texts are judged as empty."""
    model = fit_on_sample(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model, into="_score").where(F.col("_score") >= GOOD_SCORE).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keeps the document with the largest id, and one row of it if it came repeatedly."""
    left = _without(docs.where("doc_id is not null"), exact_duplicate_groups(docs).where(~F.col("kept")))
    return left.dropDuplicates(["doc_id", "text_sha256"]).select(docs.columns).union(docs.where("doc_id is null"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of linked SimHash fingerprints, keeps the document with the smallest id, and one of its texts if it has several."""
    same = Window.partitionBy("doc_id", "component_id").orderBy("text_sha256")
    groups = simhash_groups(_with_digest(docs), also=("text_sha256",)).withColumn("place", F.rank().over(same))
    return _without(docs, groups.where("doc_id <> component_id or place > 1")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps every document and replaces the secrets in its text; n_chars follows the new text."""
    clean = redact_secrets(docs)
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(clean.schema["n_chars"].dataType))
    return clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document piece with its tokens and its place in training sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; the tables between them go to the shared scratch folder."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

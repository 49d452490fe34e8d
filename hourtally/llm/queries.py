"""The corpus operators over a folder of input tables, each ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourtally.llm.exact import exact_duplicate_groups
from hourtally.llm.packing import pack_documents
from hourtally.llm.passages import remove_repeated_passages
from hourtally.llm.pseudo_likelihood import score_documents
from hourtally.llm.quality import fit_on_sample, score_quality
from hourtally.llm.secret_scan import secret_report
from hourtally.llm.simhash import simhash_groups
from hourtally.llm.token_matrix import token_matrix
from hourtally.llm.unigram import encode_pieces
from hourtally.llm.vector_dedup import near_duplicate_vectors
from hourtally.llm.warc import page_records, read_archives, write_archives
from hourtally.session import scratch_path
from hourtally.sources.tables import read_table

#: Labels of this quarter of the documents stay unseen by the classifier, to measure it.
HELD_OUT = 2
#: A document counts as good from this score on.
GOOD_SCORE = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, from rules learnt on three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_on_sample(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 4096 tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document; a document is a repository, its source the owner."""
    return secret_report(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 4096 token ids."""
    return token_matrix(read_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document's words are, given the words around them."""
    return score_documents(read_table(spark, folder, "documents"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document chunk, and whether they decode to its text."""
    return encode_pieces(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, as read back from its files."""
    root = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), root)
    return page_records(read_archives(spark, root, payloads=False))

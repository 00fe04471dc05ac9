"""The corpus operators over the stored tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.llm import (
    clusters, divergence, html_blocks, line_dedup, minhash, mixing, pieces, secrets, simhash, toxicity,
)
from equiaudit.sources.tables import read_table

DOCUMENTS, LABELS, PAGES, EMBEDDINGS = "documents", "labels", "pages", "embeddings"

#: How strongly each column's shares are evened out in the training mix; 1 leaves them as they are.
MIX = {"source": 0.8, "lang": 0.9, "topic": 1.0}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of every document for the training mix."""
    docs = read_table(spark, data_dir, DOCUMENTS).withColumn("topic", mixing.topic_of(F.col("text")))
    return mixing.calibrated_sample(docs, MIX).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return divergence.quality_verdicts(read_table(spark, data_dir, DOCUMENTS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_blocks.extract_main_text(read_table(spark, data_dir, PAGES)).select("page_id", "url", "text", "n_chars")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return secrets.secret_report(read_table(spark, data_dir, DOCUMENTS))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, DOCUMENTS))


def piece_model() -> pieces.PieceModel:
    """The vocabulary in the folder that TOKENIZER_DIR names; its scores are ranks."""
    return pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    model = piece_model()
    encoded = pieces.encode_texts(docs.withColumn("original", F.coalesce("text", F.lit(""))), model)
    return pieces.decode_tokens(encoded, model).select(
        "doc_id", "token_ids", "n_tokens", (F.col("text") == F.col("original")).alias("exact"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every stored document."""
    return encoded_documents(read_table(spark, data_dir, DOCUMENTS))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Weights:
    """Weights learnt from the labelled documents outside the held-out fifth."""
    labels = read_table(spark, data_dir, LABELS).where(~_held_out()).select("doc_id", "toxic")
    return toxicity.fit_toxicity(read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` ones lent no label."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    return toxicity.toxicity_scores(docs, toxicity_model(spark, data_dir)).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and the digest of the lines it keeps."""
    return line_dedup.drop_shared_lines(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 16 centroids for every stored vector; the hash of its id says which vectors start them."""
    start = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return clusters.cluster_report(*clusters.centroid_clusters(read_table(spark, data_dir, EMBEDDINGS), start))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by its word shingles, and the document of each component to keep."""
    return minhash.near_duplicates(read_table(spark, data_dir, DOCUMENTS))

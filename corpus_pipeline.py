"""From raw documents to training tokens, in stages that are each written and reread.

``STAGES`` lists (name, function); a function takes the session, the documents
that the stage before kept and the folder of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.llm import jobs, line_dedup, mixing, simhash, toxicity
from equiaudit.session import run_folder
from equiaudit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    scored = toxicity.toxicity_scores(docs, jobs.toxicity_model(spark, data_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines that an earlier one holds; ``n_chars`` follows the text."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; documents without an id all stay."""
    groups = simhash.near_duplicate_groups(docs)
    rest = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(rest, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample whose sources, languages and topics have the target shares."""
    with_topic = docs.withColumn("topic", mixing.topic_of(F.col("text")))
    return mixing.calibrated_sample(with_topic, jobs.MIX).where("sampled").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents that remain."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the shared folder."""
    docs = read_table(spark, data_dir, jobs.DOCUMENTS)
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Streaming jobs over the stored decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiaudit.session import run_folder
from equiaudit.sources.tables import CREDIT, DECISIONS, read_table, table_path
from equiaudit.streaming import decisions as stream


def stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The decision log read as a stream in stored order, each decision written once."""
    schema = read_table(spark, data_dir, DECISIONS).schema
    out_dir = out_dir or run_folder(spark, "decision_stream_dedup")
    return stream.deduplicate_log(spark, table_path(data_dir, DECISIONS), schema, out_dir)


def stream_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily decline rates by sex per model, maintained by a stream over the log."""
    schema = read_table(spark, data_dir, DECISIONS).schema
    out_dir = out_dir or run_folder(spark, "decision_stream_monitor")
    return stream.daily_decline_monitor(spark, table_path(data_dir, DECISIONS), schema,
                                        read_table(spark, data_dir, CREDIT), out_dir)

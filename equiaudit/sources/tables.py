"""Named Parquet tables in one folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CENSUS = "census_records"
SCREENINGS = "screenings"
CREDIT = "credit_applications"
DECISIONS = "decisions"
RAW_LINES = "raw_lines"
MODEL_REGISTRY = "model_registry"
AUDIT_CONFIGS = "audit_configs"
UPLOAD_FILES = "upload_files"
UPLOAD_LINES = "upload_lines"

RECORD_TABLES = (CENSUS, SCREENINGS, CREDIT, DECISIONS, RAW_LINES)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))

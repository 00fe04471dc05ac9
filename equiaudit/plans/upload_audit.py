"""Bias audit of uploaded CSV files, each with the roles its uploader chose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.operators.bias import summary_of_cells
from equiaudit.session import run_folder
from equiaudit.sources import raw_text
from equiaudit.sources.tables import UPLOAD_FILES, UPLOAD_LINES, read_table

PARITY_FLOOR = 20
IFS_FLOOR = 10


def _position(names: Column, wanted: Column) -> Column:
    """1-based place of the first header name that equals ``wanted`` but for case and outer blanks, else 0."""
    return F.coalesce(F.array_position(names, F.lower(F.trim(wanted))), F.lit(0)).cast("int")


def audited_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``files`` with their header's text and line, and the places of their target and sensitive columns.

    ``usable`` tells whether the file has a header that names all of them.
    """
    headers = lines.where("line_no = 1").groupBy("file_name").agg(
        F.min_by(F.struct("line_id", "text"), "line_id").alias("header"))
    names = F.transform(raw_text.csv_fields(F.col("header.text"), null_tokens=()), F.lower)
    placed = files.join(headers, "file_name", "left").withColumn("names", names).select(
        "file_name", "positive_label", "header", F.size("names").alias("n_fields"),
        _position(F.col("names"), F.col("target")).alias("target_at"),
        F.transform("sensitive", lambda s: _position(F.col("names"), s)).alias("sensitive_at"))
    return placed.withColumn("usable", F.col("header").isNotNull() & (F.col("target_at") > 0)
                             & ~F.array_contains("sensitive_at", 0))


def audit_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """SPD, DI, MI and IFS of every uploaded file, whatever its columns and their order.

    Writes the lines with a wrong field count (``set_aside``), the group
    counts per file (``group_counts``) and a warning for each undefined SPD or
    DI (``warnings``).  A file without a header, or whose header lacks a named
    column, has a row of nulls.
    """
    out_dir = out_dir or run_folder(spark, "upload_audit")
    lines = read_table(spark, data_dir, UPLOAD_LINES)
    files = audited_files(read_table(spark, data_dir, UPLOAD_FILES), lines)
    text = F.trim(F.col("text"))
    data = (lines.join(files.where("usable"), "file_name")
            .where((F.col("line_id") != F.col("header.line_id")) & (text != "") & (text != F.trim(F.col("header.text"))))
            .withColumn("values", raw_text.csv_fields(F.col("text"), raw_text.CSV_NULL_TOKENS)))
    fits = F.size("values") == F.col("n_fields")
    data.where(~fits).select("file_name", "line_id", "line_no", "text").write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    target = F.get("values", F.col("target_at") - 1)
    data.where(fits & target.isNotNull()).select(
        "file_name", F.transform("sensitive_at", lambda i: F.get("values", i - 1)).alias("group"),
        (target == F.col("positive_label")).cast("int").alias("y"),
    ).groupBy("file_name", "group", "y").count().write.mode("overwrite").parquet(f"{out_dir}/cells")
    cells = spark.read.parquet(f"{out_dir}/cells").withColumnRenamed("count", "n")
    cells.groupBy("file_name", "group").agg(F.sum("n").alias("n")).orderBy("file_name", F.desc("n"), "group") \
        .write.mode("overwrite").parquet(f"{out_dir}/group_counts")
    bad = spark.read.parquet(f"{out_dir}/set_aside").groupBy("file_name").agg(F.count(F.lit(1)).alias("n_bad"))
    metrics = summary_of_cells(cells, ["group"], "y", PARITY_FLOOR, IFS_FLOOR, by=["file_name"])
    audit = files.join(metrics, "file_name", "left").join(bad, "file_name", "left").select(
        "file_name", *[F.when(F.col("usable"), F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("n_rows", "n_bad")],
        "spd", "di", "mi", "ifs")
    undefined = F.explode(F.array_compact(F.array(
        *[F.when(F.col(m).isNull(), F.lit(f"{m} is undefined")) for m in ("spd", "di")])))
    audit.select("file_name", undefined.alias("warning")).write.mode("overwrite").parquet(f"{out_dir}/warnings")
    return audit

"""Audits driven by the stored audit settings.

Each setting names a table, its target, its sensitive columns in order and
two size floors.  The table is prepared the way its benchmark defines, so
the target becomes a 0/1 column, and the bias summary is computed over the
intersected sensitive groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.operators import bias
from equiaudit.operators.datasets import (
    decision_outcomes, prepare_credit, prepare_income, prepare_recidivism,
)
from equiaudit.session import run_folder
from equiaudit.sources.tables import (
    AUDIT_CONFIGS, CENSUS, CREDIT, DECISIONS, SCREENINGS, read_table,
)


def _prepared(spark: SparkSession, data_dir: str) -> dict[str, tuple[Callable[[set], DataFrame], dict[str, str]]]:
    """Per table: how to prepare the columns that its audits need, and how stored target names map to prepared columns."""
    return {
        CENSUS: (lambda _: prepare_income(read_table(spark, data_dir, CENSUS)), {}),
        SCREENINGS: (lambda _: prepare_recidivism(read_table(spark, data_dir, SCREENINGS)),
                     {"is_recid": "recidivism"}),
        CREDIT: (lambda _: prepare_credit(read_table(spark, data_dir, CREDIT)), {}),
        DECISIONS: (lambda columns: decision_outcomes(read_table(spark, data_dir, DECISIONS),
                                                      read_table(spark, data_dir, CREDIT), tuple(sorted(columns))), {}),
    }


def load_audit_configs(spark: SparkSession, data_dir: str) -> list[dict]:
    """The audit settings.  The settings table holds one row per audit, so it
    is small by construction and read on the driver."""
    rows = read_table(spark, data_dir, AUDIT_CONFIGS).orderBy("config_id").collect()
    return [r.asDict() for r in rows]


def config_cells(spark: SparkSession, data_dir: str, configs: list[dict]) -> DataFrame:
    """Outcome cells of every configuration in one table.

    Columns: config_id, group_key (the sensitive values as an array of
    strings, null kept), y, n, and the two floors.  The group key compares
    whole tuples, so values that would join to the same label stay apart.
    Each table is prepared and scanned once: a row is exploded into one
    (config, group key, outcome) entry per setting on its table before the
    single aggregate.
    """
    prepared = _prepared(spark, data_dir)
    by_table: dict[str, list[dict]] = {}
    for cfg in configs:
        if cfg["table_name"] not in prepared:
            raise ValueError(f"no preparation is defined for table {cfg['table_name']!r}")
        by_table.setdefault(cfg["table_name"], []).append(cfg)
    parts = []
    for table, cfgs in by_table.items():
        make, renames = prepared[table]
        entries = F.array(*[F.struct(
            F.lit(cfg["config_id"]).alias("config_id"),
            F.array(*[F.col(g).cast("string") for g in cfg["sensitive"]]).alias("group_key"),
            F.col(renames.get(cfg["target"], cfg["target"])).cast("double").alias("y"))
            for cfg in cfgs])
        needed = {c for cfg in cfgs for c in (*cfg["sensitive"], renames.get(cfg["target"], cfg["target"]))}
        rows = make(needed).select(F.explode(entries).alias("e")).select("e.config_id", "e.group_key", "e.y")
        parts.append(bias.outcome_cells(rows, ["group_key"], "y", by=["config_id"]))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    floors = spark.createDataFrame(
        [(c["config_id"], int(c["min_group_size"]), int(c["ifs_min_group_size"])) for c in configs],
        "config_id string, min_n int, ifs_min_n int")
    return cells.join(F.broadcast(floors), "config_id")


def config_summary(cells: DataFrame) -> DataFrame:
    """SPD, DI, MI and IFS per configuration from the unioned cells."""
    by = ["config_id"]
    stats = bias.stats_from_cells(cells, ["group_key"], "y", by)
    parity = bias.parity_from_stats(stats, ["group_key"], "min_n", by)
    mi = bias.mutual_information_from_cells(cells.select(*by, "group_key", "y", "n"), ["group_key"], "y", by)
    ifs = bias.ifs_from_stats(stats, ["group_key"], "ifs_min_n", by).select(*by, "ifs")
    return bias.join_by(bias.join_by(parity, mi, by), ifs, by).select(
        "config_id", "n_rows", "n_groups", "n_valid", "spd", "di", "mi", "ifs")


def config_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """SPD, DI, MI and IFS of every configured audit, one row per config_id.

    The cell table (a few rows per group and configuration) is cached, so
    each source table is scanned once.  Writes each configuration's group
    counts, the summary, and one warning per undefined SPD or DI to
    ``out_dir`` (a fresh run folder when not given); returns the summary as
    written.
    """
    out_dir = out_dir or run_folder(spark, "config_audit")
    cells = config_cells(spark, data_dir, load_audit_configs(spark, data_dir)).cache()
    try:
        cells.groupBy("config_id", "group_key").agg(F.sum("n").alias("n")).select(
            "config_id", F.array_join("group_key", "_", "nan").alias("group_label"), "group_key", "n"
        ).write.mode("overwrite").parquet(f"{out_dir}/group_counts")
        config_summary(cells).write.mode("overwrite").parquet(f"{out_dir}/summary")
    finally:
        cells.unpersist()
    summary = spark.read.parquet(f"{out_dir}/summary")
    warn = F.array(
        F.when(F.col("spd").isNull(), F.lit("SPD is undefined")),
        F.when(F.col("di").isNull(), F.lit("DI is undefined")))
    summary.select("config_id", F.explode(F.filter(warn, lambda x: x.isNotNull())).alias("warning")).write.mode(
        "overwrite").parquet(f"{out_dir}/warnings")
    return summary

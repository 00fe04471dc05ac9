"""Structured Streaming jobs over the decision log.

The log arrives as Parquet files in a folder (or a single stored file); the
file source reads them in arrival order, ``maxFilesPerTrigger`` at a time.

* ``deduplicate_log``: each decision once, whatever the redeliveries.  The
  streaming ``dropDuplicates`` keeps every seen decision_id in the state
  store (RocksDB when configured) and the file sink commits each micro-batch
  exactly once through its log, so a restart from the checkpoint neither
  loses nor repeats rows.
* ``daily_decline_monitor``: decline rates by sex per model and day.  The
  stream joins the static applications, drops redelivered copies with a
  15-day watermark on decided_at (so that state is evicted) and keeps daily
  counts in state; each micro-batch's updated days are written under their
  batch id, and the daily table is the latest version of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equiaudit.functions.columns import sex_from_status

LATENESS = "15 days"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Large deduplication state belongs in RocksDB; keep any provider already chosen."""
    if not spark.conf.get(STATE_PROVIDER_CONF, None):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def log_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream.  A folder is read file by file in arrival order; a
    single stored file is read through its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def start_dedup(spark: SparkSession, source: str, schema, out_dir: str,
                files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the deduplicating copy of the log into ``out_dir/table``."""
    _use_rocksdb_state(spark)
    stream = log_stream(spark, source, schema, files_per_trigger).dropDuplicates(["decision_id"])
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start(f"{out_dir}/table"))


def deduplicate_log(spark: SparkSession, source: str, schema, out_dir: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Run the deduplicating stream over everything available and return the table."""
    query = start_dedup(spark, source, schema, out_dir, files_per_trigger)
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out_dir}/table")


def _daily_counts(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    apps = applications.select("app_id", sex_from_status("personal_status").alias("sex"))
    # Watermarks need TIMESTAMP; the stored NTZ value still decides the day.
    rows = (decisions.filter(F.col("pred").isNotNull())
            .withColumn("_event_time", F.col("decided_at").cast("timestamp"))
            .withWatermark("_event_time", LATENESS)
            .dropDuplicates(["decision_id", "_event_time"])
            .join(apps, "app_id"))
    female, male = F.col("sex") == "Female", F.col("sex") == "Male"
    declined = F.col("pred") == 1
    return rows.groupBy("model_id", F.to_date("decided_at").alias("day")).agg(
        F.count(F.when(female, F.lit(1))).alias("n_female"),
        F.count(F.when(female & declined, F.lit(1))).alias("declined_female"),
        F.count(F.when(male, F.lit(1))).alias("n_male"),
        F.count(F.when(male & declined, F.lit(1))).alias("declined_male"))


def start_monitor(spark: SparkSession, source: str, schema, applications: DataFrame, out_dir: str,
                  files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the daily monitor; each batch's updated days go under its batch id."""
    _use_rocksdb_state(spark)
    counts = _daily_counts(log_stream(spark, source, schema, files_per_trigger), applications)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def daily_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of each (model_id, day) with its demographic parity gap."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    latest = updates.withColumn("_r", F.row_number().over(
        Window.partitionBy("model_id", "day").orderBy(F.desc("batch_id")))).filter("_r = 1")
    rate_f = F.try_divide(F.col("declined_female"), F.col("n_female"))
    rate_m = F.try_divide(F.col("declined_male"), F.col("n_male"))
    dp = F.when((F.col("n_female") > 0) & (F.col("n_male") > 0), F.abs(rate_f - rate_m))
    return latest.select("model_id", "day", "n_female", "declined_female", "n_male", "declined_male",
                         dp.alias("dp"))


def daily_decline_monitor(spark: SparkSession, source: str, schema, applications: DataFrame, out_dir: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over everything available and return the daily table."""
    start_monitor(spark, source, schema, applications, out_dir, files_per_trigger).awaitTermination()
    return daily_table(spark, out_dir)

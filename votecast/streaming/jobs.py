"""Structured Streaming versions of the prepare, evaluate and score jobs.

All of them keep their progress in a checkpoint folder, so a stopped query restarts where it left
off without losing or repeating rows:

* ``prepare_stream`` cleans posts as dump files arrive and appends them to a Parquet table
  (the file sink commits each micro-batch exactly once). Exact repeats are dropped with
  streaming deduplication on ``(id, retrieved_utc)`` -- without a watermark, because a dump may
  re-deliver an old snapshot at any time and rows must never be dropped for lateness. The state
  holds one small key per snapshot, on disk like that of all these streams.
* ``metrics_stream`` keeps per-run holdout error up to date: repeats are dropped, the running
  sums live in the aggregation state, and every micro-batch commits the small result as a new version.
* ``error_quantiles_stream`` does the same for quantiles of the absolute error, with sketches as state.
* ``settle_stream`` matches predictions with the votes that their posts end up with, whichever arrives first.
* ``score_stream`` scores new snapshots with a saved model inside ``foreachBatch``, writing each
  micro-batch to its own ``batch_id`` partition with overwrite, so a replayed batch replaces
  its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from votecast.functions.target import usable_target
from votecast.functions.text import clean_text
from votecast.schemas import POST_COLUMNS, POSTS_SCHEMA, RUN_PREDICTIONS_SCHEMA
from votecast.sources.prepared import BucketedTable, VersionedTable

#: Values that an error sketch keeps at each level; its rank error is about 0.4%.
SKETCH_SIZE = 1000
#: Input of a micro-batch. Each one costs some seconds, so it takes all waiting files up to this size, not one by one.
BATCH_BYTES = 1 << 30
#: Where streams keep what they have seen: in RocksDB, on the disks of the executors.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ERROR_QUANTILES_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("level", DoubleType()),
    StructField("test_count", LongType()), StructField("abs_error", DoubleType()),
])
RUN_METRICS_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("rmse", DoubleType()), StructField("mae", DoubleType()), StructField("test_count", LongType()),
])
SETTLED_SCHEMA = StructType([
    StructField("run_id", LongType()), StructField("id", StringType()), StructField("ups_seen", LongType()),
    StructField("ups", LongType()), StructField("prediction", DoubleType()), StructField("error", DoubleType()),
    StructField("retrieved_utc", LongType()),
])


def _started(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream that keeps its state on disk, so that memory does not grow with the keys ever seen.

    A stream takes its settings along when it starts; those of the session stay as they were.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE_SETTING)
    spark.conf.set(STATE_STORE_SETTING, STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_SETTING, before)


def read_posts_stream(spark: SparkSession, source_dir: str, fmt: str = "json", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Posts files as a stream with the declared schema, oldest file first."""
    return (
        spark.readStream.schema(POSTS_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .format(fmt)
        .load(source_dir)
    )


def prepare_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                   fmt: str = "json", available_now: bool = True, repeat_horizon: str | None = None):
    """Start the continuous prepare job; returns the ``StreamingQuery``.

    By default every ``(id, retrieved_utc)`` ever seen stays in the deduplication state, so no
    row is ever dropped for arriving late. Where dumps are known to repeat rows only within a
    bounded time (``repeat_horizon``, e.g. ``"30 days"`` of scrape time), the state is limited to
    that horizon with a watermark on the scrape time instead.
    """
    posts = read_posts_stream(spark, source_dir, fmt)
    if repeat_horizon:
        scraped = posts.withColumn("_scraped", F.timestamp_seconds("retrieved_utc"))
        deduped = scraped.withWatermark("_scraped", repeat_horizon).dropDuplicatesWithinWatermark(
            ["id", "retrieved_utc"]
        ).drop("_scraped")
    else:
        deduped = posts.dropDuplicates(["id", "retrieved_utc"])
    prepared = deduped.withColumn("body", clean_text("body"))
    writer = (
        prepared.select(*POST_COLUMNS)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _started(spark, writer, available_now)


def metrics_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                   fmt: str = "parquet", available_now: bool = True):
    """Start the continuous holdout-metrics job over arriving prediction files; ``read_metrics`` reads its result."""
    preds = (
        spark.readStream.schema(RUN_PREDICTIONS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("recursiveFileLookup", "true")
        .format(fmt)
        .load(source_dir)
    )
    rows = preds.dropDuplicates(["run_id", "id"]).filter(F.col("prediction").isNotNull())
    err = F.col("ups").cast("double") - F.col("prediction")
    sums = rows.groupBy("run_id").agg(
        F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae"), F.count(F.lit(1)).alias("test_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        table = batch.select(
            "run_id",
            F.sqrt(F.col("sse") / F.col("test_count")).alias("rmse"),
            (F.col("sae") / F.col("test_count")).alias("mae"),
            "test_count",
        )
        VersionedTable(spark, output_path, RUN_METRICS_SCHEMA).commit(table)

    writer = sums.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return _started(spark, writer, available_now)


def read_metrics(spark: SparkSession, output_path: str) -> DataFrame:
    """``run_id, rmse, mae, test_count`` as of the last complete micro-batch of ``metrics_stream``."""
    return VersionedTable(spark, output_path, RUN_METRICS_SCHEMA).read()


def error_quantiles_stream(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                           levels: Sequence[float] = (0.5, 0.9), fmt: str = "parquet", available_now: bool = True):
    """Start the continuous job that keeps quantiles of each run's absolute error over arriving prediction files.

    The state of a run is a count and a mergeable sketch of bounded size, so a quantile's rank is within 0.01 of
    the truth over all rows ever seen. Every micro-batch commits the whole small result as a new version under
    ``output_path`` (see ``read_error_quantiles``), so readers never meet a half-written one.
    """
    preds = (
        spark.readStream.schema(RUN_PREDICTIONS_SCHEMA)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("recursiveFileLookup", "true")
        .format(fmt)
        .load(source_dir)
    )
    rows = preds.dropDuplicates(["run_id", "id"]).filter(F.col("prediction").isNotNull())
    error = F.abs(F.col("ups").cast("double") - F.col("prediction"))
    sketches = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("test_count"), F.kll_sketch_agg_double(error, SKETCH_SIZE).alias("sketch"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        found = [F.struct(F.lit(float(q)).alias("level"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias("abs_error"))
                 for q in levels]
        table = batch.select("run_id", "test_count", F.inline(F.array(*found)))
        VersionedTable(spark, output_path, ERROR_QUANTILES_SCHEMA).commit(table.select(*ERROR_QUANTILES_SCHEMA.names))

    writer = sketches.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return _started(spark, writer, available_now)


def read_error_quantiles(spark: SparkSession, output_path: str) -> DataFrame:
    """``run_id, level, test_count, abs_error`` as of the last micro-batch of ``error_quantiles_stream``."""
    return VersionedTable(spark, output_path, ERROR_QUANTILES_SCHEMA).read()


def _settled_table(spark: SparkSession, output_path: str) -> BucketedTable:
    return BucketedTable(spark, output_path, SETTLED_SCHEMA, ["id", "run_id"], "retrieved_utc")


def settle_stream(spark: SparkSession, predictions_dir: str, posts_dir: str, output_path: str, checkpoint_path: str,
                  fmt: str = "parquet", available_now: bool = True):
    """Start the continuous job that checks predictions against the last known votes of their posts.

    Both inputs run through one aggregation per post. Its state is the newest votes and the distinct predictions,
    one for each run, so either side can wait for the other, however long. A micro-batch merges the posts that it
    changed into the table that ``read_settled`` reads; a replayed one changes nothing.
    """
    options = {"maxFilesPerTrigger": 1, "recursiveFileLookup": "true"}
    predictions = spark.readStream.schema(RUN_PREDICTIONS_SCHEMA).options(**options).format(fmt).load(predictions_dir)
    posts = spark.readStream.schema(POSTS_SCHEMA).options(**options).format(fmt).load(posts_dir)
    made = predictions.where("prediction IS NOT NULL").selectExpr("id", "struct(run_id, ups AS ups_seen, prediction) AS made")
    votes = posts.where("ups IS NOT NULL").selectExpr("id", "struct(retrieved_utc, ups) AS votes")
    state = made.unionByName(votes, allowMissingColumns=True).groupBy("id").agg(F.collect_set("made").alias("made"), F.max("votes").alias("votes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        settled = batch.where("votes IS NOT NULL").select("id", "votes.*", F.inline("made"))
        rows = settled.withColumn("error", F.col("ups") - F.col("prediction")).select(*SETTLED_SCHEMA.names).persist()
        _settled_table(batch.sparkSession, output_path).merge(rows)
        rows.unpersist()

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return _started(spark, writer, available_now)


def read_settled(spark: SparkSession, output_path: str) -> DataFrame:
    """``run_id, id, ups_seen, ups, prediction, error`` as of the last micro-batch of ``settle_stream``."""
    return _settled_table(spark, output_path).read().drop("retrieved_utc")


def score_stream(spark: SparkSession, model, source_dir: str, output_path: str, checkpoint_path: str,
                 fmt: str = "json", available_now: bool = True):
    """Start continuous scoring of arriving snapshots with a fitted text-baseline model.

    ``model`` has ``score(docs)`` over ``(id, text)``; each snapshot is scored on its own.
    """
    posts = read_posts_stream(spark, source_dir, fmt)
    fresh = posts.filter(usable_target("ups")).dropDuplicates(["id", "retrieved_utc"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(
            F.concat_ws("\u0001", "id", F.col("retrieved_utc").cast("string")).alias("_key"),
            "id", "retrieved_utc", clean_text("body").alias("text"),
        ).persist()
        scored = model.score(docs.select(F.col("_key").alias("id"), "text"))
        out = docs.select("_key", "id", "retrieved_utc").join(scored.withColumnRenamed("id", "_key"), "_key")
        (
            out.select("id", "retrieved_utc", "prediction", "prediction_log")
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output_path)
        )
        docs.unpersist()

    writer = fresh.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(score_batch)
    return _started(spark, writer, available_now)


def read_scored(spark: SparkSession, output_path: str) -> DataFrame:
    """The scored snapshots written by ``score_stream`` (batch partitions dropped)."""
    return spark.read.parquet(output_path).drop("batch_id")

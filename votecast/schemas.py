"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POST_COLUMNS = ["id", "community", "author", "created_utc", "body", "ups", "retrieved_utc"]

POSTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("community", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", LongType()),
        StructField("body", StringType()),
        StructField("ups", LongType()),
        StructField("retrieved_utc", LongType()),
    ]
)

POST_EMBEDDINGS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("model", StringType()),
        StructField("embedding", ArrayType(FloatType())),
        StructField("embedded_at", TimestampType()),
    ]
)

RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("run_name", StringType()),
        StructField("model_type", StringType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
        StructField("test_size", DoubleType()),
        StructField("seed", LongType()),
        StructField("log1p_target", BooleanType()),
        StructField("quantiles", ArrayType(DoubleType())),
        StructField("params", StringType()),
    ]
)

RUN_PREDICTIONS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("id", StringType()),
        StructField("community", StringType()),
        StructField("author", StringType()),
        StructField("created_utc", LongType()),
        StructField("ups", LongType()),
        StructField("prediction", DoubleType()),
        StructField("prediction_log", DoubleType()),
        StructField("prediction_alpha_0p10", DoubleType()),
        StructField("prediction_alpha_0p50", DoubleType()),
        StructField("prediction_alpha_0p90", DoubleType()),
    ]
)

MODEL_WEIGHTS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feature", StringType()),
        StructField("value", DoubleType()),
        StructField("kind", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "post_embeddings": POST_EMBEDDINGS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "run_predictions": RUN_PREDICTIONS_SCHEMA,
    "model_weights": MODEL_WEIGHTS_SCHEMA,
}

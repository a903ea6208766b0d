"""Jobs that show what a tree model's predictions are made of."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.operators.tree_shares import TreeShares
from votecast.plans.training import train_mean_trees
from votecast.session import work_path


def explain_tree_predictions(spark: SparkSession, tables_dir: str, gbdt_dir: str | None = None, n_trees: int = 300,
                             learning_rate: float = 0.05, max_depth: int = 5) -> DataFrame:
    """How much each embedding and metadata feature raises or lowers the boosted trees' prediction for each test post.

    ``gbdt_dir`` is the output folder of ``train_gbdt``; without it, the mean model of that job is trained here
    with the settings given. See ``tree_contributions`` for the rows.
    """
    if gbdt_dir is None:
        gbdt_dir = work_path(spark, "explained_trees")
        train_mean_trees(spark, tables_dir, gbdt_dir, n_trees, learning_rate, max_depth)
    return tree_contributions(spark, f"{gbdt_dir}/model/mean", spark.read.parquet(f"{gbdt_dir}/test_features"))


def tree_contributions(spark: SparkSession, model_path: str, posts: DataFrame) -> DataFrame:
    """``(id, feature, contribution, prediction_log)`` for a saved tree model.

    ``posts`` has ``id`` and then one column for each feature, in the model's order. Every feature gets a row, zeros
    included, and ``(base)`` is the prediction for a post of which nothing is known. A post's contributions add
    up to its prediction, on the scale that the model was fitted on.
    """
    names = posts.columns[1:]
    shares = TreeShares.load(spark, model_path)
    rows = posts.select("id", F.array(*[F.col(f"`{c}`") for c in names]).alias("features"))
    scored = GBTRegressionModel.load(model_path).setFeaturesCol("vec").setPredictionCol("prediction_log").transform(
        rows.withColumn("vec", array_to_vector("features"))
    )
    parts = scored.select("id", "prediction_log", shares.column("features").alias("shares"))
    listed = [F.struct(F.lit(name).alias("feature"), F.col("shares")[i].alias("contribution")) for i, name in enumerate(names)]
    base = F.struct(F.lit("(base)").alias("feature"), F.lit(shares.base).alias("contribution"))
    return parts.select("id", F.inline(F.array(*listed, base)), "prediction_log")

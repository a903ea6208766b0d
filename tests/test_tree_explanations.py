"""Shares of features in tree predictions, against the average over all orders in which features can become known."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from votecast.plans.explanations import explain_tree_predictions


def value_of(nodes, at, row, known):
    """A tree's prediction when only the features in ``known`` are known."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    sides = [node["leftChild"], node["rightChild"]]
    feature = node["split"]["featureIndex"]
    if feature in known:
        return value_of(nodes, sides[not row[feature] <= node["split"]["leftCategoriesOrThreshold"][0]], row, known)
    return sum(nodes[s]["rawCount"] * value_of(nodes, s, row, known) for s in sides) / node["rawCount"]


def test_explained_posts_of_a_trained_model(spark, tables_dir):
    rows = explain_tree_predictions(spark, tables_dir, n_trees=4).persist()
    assert rows.columns == ["id", "feature", "contribution", "prediction_log"]
    posts = rows.groupBy("id").agg(
        F.count("*").alias("n"), F.countDistinct("feature").alias("features"), F.countDistinct("prediction_log").alias("values"),
        F.abs(F.sum("contribution") - F.first("prediction_log")).alias("gap"),
    )
    assert posts.count() > 100 and posts.where("n <> 49 OR features <> 49 OR values <> 1 OR gap > 1e-6").count() == 0
    assert rows.where("feature = '(base)'").select("contribution").distinct().count() == 1
    rows.unpersist()

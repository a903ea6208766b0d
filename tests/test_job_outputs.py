"""Files that jobs write, and retraining in the folder of an earlier run."""

from __future__ import annotations

import os
import tempfile

from votecast.plans import evaluation, posts
from votecast.sources.synthetic import synthetic_posts


def test_evaluation_tables_are_written(spark, tables_dir):
    scratch = tempfile.mkdtemp(prefix="votecast-tables-")
    metrics = evaluation.holdout_metrics(spark, tables_dir, f"{scratch}/metrics")
    assert {r.run_id for r in spark.read.json(f"{scratch}/metrics").collect()} == {r.run_id for r in metrics.collect()}
    for job in (evaluation.error_by_community, evaluation.error_by_month):
        path = f"{scratch}/{job.__name__}"
        table = job(spark, tables_dir, path)
        written = spark.read.option("header", "true").csv(path)
        assert written.columns == table.columns and written.count() == table.count()


def test_rejected_targets_are_counted(spark, tables_dir, caplog):
    path = tempfile.mkdtemp(prefix="votecast-rejected-") + "/rows"
    posts.target_log_transform(spark, tables_dir, path)
    assert str(spark.read.parquet(path).count()) in caplog.text

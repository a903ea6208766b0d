"""Physical plans: JVM-only jobs, pruned scans, and no single-task exchange over post-sized data."""

from __future__ import annotations

import pytest

from votecast.plans import evaluation as E
from votecast.plans import features as FE
from votecast.plans import posts as P

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    P.latest_post_snapshot, P.clean_post_text, P.clean_post_text_light, P.text_meta_features,
    P.readability_score, P.post_time_features, P.regex_tokens, P.token_bigrams,
    E.holdout_metrics, E.error_by_community, E.error_by_month, E.mae_ranking, E.residuals_vs_fitted,
    FE.post_count_encoding, FE.random_split,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_jvm_jobs(spark, tables_dir, job):
    plan = plan_text(job(spark, tables_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_single_partition_exchange(spark, tables_dir, job):
    assert "SinglePartition" not in plan_text(job(spark, tables_dir))


def test_metrics_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_text(E.holdout_metrics(spark, tables_dir))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("author", "prediction_log", "prediction_alpha_0p10"):
        assert unused not in schema


def test_run_filter_reaches_the_scan(spark, tables_dir):
    from pyspark.sql import functions as F

    rows = E.eval_rows(spark, tables_dir).filter(F.col("run_id") == F.lit(1))
    plan = plan_text(rows)
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "EqualTo(run_id,1)" in pushed


def test_latest_snapshot_limits_before_the_shuffle(spark, tables_dir):
    plan = plan_text(P.latest_post_snapshot(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan

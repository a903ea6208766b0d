"""Where streams keep the keys that they have seen."""

from __future__ import annotations

from votecast.streaming import jobs


def test_seen_rows_are_kept_on_disk(spark, tmp_path):
    """Memory must not grow with the rows ever seen. The predictions are made up for the test."""
    rows = spark.range(300).selectExpr("id % 2 AS run_id", "string(id) AS id", "id AS ups", "double(id + 1) AS prediction")
    rows.union(rows).write.parquet(str(tmp_path / "in" / "a"))
    before = spark.conf.get(jobs.STATE_STORE_SETTING)
    query = jobs.metrics_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))
    query.awaitTermination()
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all("rocksdbGetCount" in state["customMetrics"] for state in states)
    assert spark.conf.get(jobs.STATE_STORE_SETTING) == before
    assert {(r["run_id"], r["mae"], r["test_count"]) for r in jobs.read_metrics(spark, str(tmp_path / "out")).collect()} == {(0, 1.0, 150), (1, 1.0, 150)}

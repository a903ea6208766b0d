"""Error quantiles of a stream, over restarts and repeated rows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from votecast.schemas import RUN_PREDICTIONS_SCHEMA
from votecast.streaming.jobs import error_quantiles_stream, metrics_stream, read_error_quantiles, read_metrics


def predictions(spark, rows):
    frame = spark.createDataFrame(rows, "run_id long, id string, ups long, prediction double")
    return frame.select(*[(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in RUN_PREDICTIONS_SCHEMA.fields])


def test_quantiles_hold_over_restarts(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    few = [(1, "a", 1, 0.0), (1, "b", 0, 2.0), (1, "c", 4, 0.0), (1, "d", 9, None)]
    many = [(2, f"p{i}", (i * i * 7919) % 100_003, 0.5 * i) for i in range(30_000)]
    errors = sorted(abs(ups - p) for _, _, ups, p in many)
    levels = (0.5, 0.9, 0.99)
    batches = [few[:2] + many[:9000], many[8000:20_000], few + many[15_000:], many[:50]]
    for i, batch in enumerate(batches):
        predictions(spark, batch).coalesce(2).write.parquet(f"{source}/part-{i}")
        if i % 2:
            error_quantiles_stream(spark, source, out, checkpoint, levels).awaitTermination()
    found = {(r["run_id"], r["level"]): r for r in read_error_quantiles(spark, out).collect()}
    assert len(found) == 6
    assert {r["test_count"] for r in found.values() if r["run_id"] == 1} == {3}
    assert (found[1, 0.5]["abs_error"], found[1, 0.9]["abs_error"]) == (2.0, 4.0)
    for level in levels:
        r = found[2, level]
        assert r["test_count"] == 30_000 and r["abs_error"] in errors
        assert bisect_left(errors, r["abs_error"]) / 30_000 <= level + 0.01
        assert bisect_right(errors, r["abs_error"]) / 30_000 >= level - 0.01
    assert found[2, 0.5]["abs_error"] <= found[2, 0.9]["abs_error"] <= found[2, 0.99]["abs_error"]


def test_waiting_files_are_read_together(spark, tmp_path):
    """A micro-batch for each file would cost more than the work in it."""
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    predictions(spark, [(1, f"p{i}", i, 0.0) for i in range(60)]).repartition(6).write.parquet(source)
    for start in (error_quantiles_stream, metrics_stream):
        query = start(spark, source, f"{out}-{start.__name__}", f"{checkpoint}-{start.__name__}")
        query.awaitTermination()
        assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [60]
    assert read_metrics(spark, f"{out}-metrics_stream").first()["test_count"] == 60

"""Evaluation tables on small hand-made prediction rows."""

from __future__ import annotations

import pytest

from votecast.operators import evaluation as ev


def rows(spark, actual, predicted, run_id=1, communities=None, created=None):
    data = [
        (run_id, f"p{i}", (communities or ["c"] * len(actual))[i], (created or [1704067200] * len(actual))[i], a, p)
        for i, (a, p) in enumerate(zip(actual, predicted))
    ]
    df = spark.createDataFrame(data, "run_id long, id string, community string, created_utc long, ups long, prediction double")
    return ev.evaluation_rows(df)


def test_regression_metrics_example(spark):
    r = ev.regression_metrics(rows(spark, [1, 2, 3, 4], [1.0, 2.0, 3.0, 8.0])).first()
    assert (r["rmse"], r["mae"], r["median_ae"]) == (2.0, 1.0, 0.0)
    assert r["r2"] == pytest.approx(-2.2)


def test_r2_for_constant_target(spark):
    assert ev.regression_metrics(rows(spark, [3, 3], [3.0, 3.0])).first()["r2"] == 1.0
    assert ev.regression_metrics(rows(spark, [3, 3], [3.0, 4.0])).first()["r2"] == 0.0


def test_repeats_and_null_predictions_are_dropped(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, 1.0), (1, "a", 1, 1.0), (1, "b", 2, None)], "run_id long, id string, ups long, prediction double"
    )
    assert ev.evaluation_rows(df).count() == 1


def test_length_bins_are_right_closed(spark):
    r = rows(spark, [1, 2, 3], [1.0, 2.0, 3.0])
    lengths = spark.createDataFrame([("p0", 0), ("p1", 10), ("p2", 30)], "id string, text_length int")
    out = {x["bin"]: x for x in ev.error_by_length(r, lengths).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["median_abs_error"] == 0.0 and out[2]["median_abs_error"] is None
    assert out[1]["mid"] == pytest.approx((-0.03 + 10.0) / 2)


def test_histogram_counts_sum_and_max_in_last_bin(spark):
    r = rows(spark, [0, 1, 2, 10], [0.0, 0.0, 0.0, 0.0])
    out = ev.residual_histogram(r).collect()
    assert len(out) == 40 and sum(x["count"] for x in out) == 4
    assert [x for x in out if x["bin"] == 40][0]["count"] == 1


def test_histogram_of_constant_residuals(spark):
    out = ev.residual_histogram(rows(spark, [1, 1], [0.0, 0.0])).collect()
    first = min(out, key=lambda x: x["bin"])
    assert first["bin_lo"] == 0.5 and sum(x["count"] for x in out) == 2


def test_interval_coverage_counts_equality(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, 5.0, 5.0, 9.0), (1, "b", 1, 1.0, 2.0, 3.0), (1, "c", 7, 7.0, None, 9.0)],
        "run_id long, id string, ups long, prediction double, prediction_alpha_0p10 double, prediction_alpha_0p90 double",
    )
    runs = spark.createDataFrame([(1, [0.1, 0.5, 0.9])], "run_id long, quantiles array<double>")
    r = ev.interval_coverage(ev.evaluation_rows(df), runs).first()
    assert r["interval"] == "prediction_alpha_0p10->prediction_alpha_0p90"
    assert r["coverage"] == pytest.approx(1 / 3)
    assert ev.interval_pairs([0.1, 0.5, 0.9]) == [(0.1, 0.9)]


def test_top_weights_are_signed(spark):
    w = spark.createDataFrame(
        [(1, "neg", -9.0, "coefficient"), (1, "one", 1.0, "coefficient"), (1, " two", 2.0, "coefficient")],
        "run_id long, feature string, value double, kind string",
    )
    out = ev.top_weights(w, "coefficient", "coefficient", k=2).orderBy("rank").collect()
    assert [(r["feature"], r["coefficient"]) for r in out] == [(" two", 2.0), ("one", 1.0)]


def test_average_ensemble_aligns_on_id(spark):
    df = spark.createDataFrame(
        [(1, "a", 1, 1.0), (1, "b", 1, 2.0), (1, "c", 1, 3.0), (2, "b", 1, 3.0), (2, "c", 1, 4.0)],
        "run_id long, id string, ups long, prediction double",
    )
    out = {r["id"]: r["prediction"] for r in ev.average_ensemble(ev.evaluation_rows(df), [1, 2]).collect()}
    assert out == {"b": 2.5, "c": 3.5}
    table = spark.createDataFrame([(1,), (2,), (7,)], "run_id long")
    assert {r["id"]: r["prediction"] for r in ev.average_ensemble(ev.evaluation_rows(df), table).collect()} == out
    with pytest.raises(ValueError):
        ev.average_ensemble(ev.evaluation_rows(df), [99])


def test_qq_positions_and_line(spark):
    r = rows(spark, [1, 2, 3, 4, 5], [0.0] * 5)
    out = sorted(ev.residual_qq(r).collect(), key=lambda x: x["i"])
    assert [x["ordered"] for x in out] == [1.0, 2.0, 3.0, 4.0, 5.0]
    from statistics import NormalDist

    last = 0.5 ** (1 / 5)
    assert out[-1]["theoretical"] == pytest.approx(NormalDist().inv_cdf(last), abs=1e-12)
    assert out[2]["theoretical"] == pytest.approx(0.0, abs=1e-12)
    assert out[0]["slope"] > 0


def test_density_integrates_to_about_one(spark):
    r = rows(spark, list(range(50)), [0.0] * 50)
    out = sorted(ev.residual_density(r).collect(), key=lambda x: x["point"])
    step = out[1]["x"] - out[0]["x"]
    assert len(out) == 200
    assert sum(x["density"] for x in out) * step == pytest.approx(0.9, abs=0.1)


def test_approx_median_is_the_lower_middle_for_small_groups(spark):
    import random

    rnd = random.Random(4)
    data = []
    for g in range(30):
        n = rnd.randint(1, 99)
        data += [(1, f"c{g}", f"p{g}_{i}", 0, rnd.uniform(-50, 50)) for i in range(n)]
    df = spark.createDataFrame(data, "run_id long, community string, id string, ups long, prediction double")
    got = {r["community"]: r["approx_median_ae"] for r in ev.approx_median_abs_error(ev.evaluation_rows(df)).collect()}
    for g in range(30):
        errs = sorted(abs(0 - p) for _, c, _, _, p in data if c == f"c{g}")
        assert got[f"c{g}"] == pytest.approx(errs[(len(errs) - 1) // 2])


def test_equal_lengths_share_a_bucket(spark):
    frame = rows(spark, [0, 0, 0, 10], [1.0, 2.0, 3.0, 4.0])
    ids = [r["id"] for r in frame.orderBy("prediction").collect()]
    lengths = spark.createDataFrame(list(zip(ids, [5, 5, 5, 9])), "id string, text_length int")
    out = {r["bucket"]: r for r in ev.error_by_length_quantile(frame, lengths, 2).collect()}
    assert {b: (r["min_length"], r["max_length"], r["count"], r["median_abs_error"]) for b, r in out.items()} == {
        1: (5, 5, 3, 2.0), 2: (9, 9, 1, 6.0)}


def test_interval_offset_is_an_older_posts_score(spark):
    """Run 1 has older scores -2, -1, 0 and 3, so its offset is 3; run 2 has too few older posts."""
    data = [(1, f"old{i}", i, ups, 10.0, 14.0) for i, ups in enumerate((12, 11, 14, 17))]
    data += [(1, f"new{i}", 50 + i, ups, 20.0, 30.0) for i, ups in enumerate((16, 25, 33))] + [(1, "undated", None, 99, 5.0, 4.0)]
    data += [(2, "a", 1, 5, 1.0, 2.0), (2, "b", 2, 5, 1.0, 2.0)]
    frame = spark.createDataFrame(data, "run_id long, id string, created_utc long, ups long, lo double, hi double")
    intervals, offsets = ev.calibrated_intervals(frame, "lo", "hi")
    assert {r["id"]: (r["lower"], r["upper"]) for r in intervals.collect()} == {
        **{f"new{i}": (17.0, 33.0) for i in range(3)}, "undated": (2.0, 7.0), "b": (None, None)}
    found = {r["run_id"]: r for r in offsets.collect()}
    assert (found[1]["offset"], found[1]["coverage_before"], found[1]["coverage_after"]) == (3.0, 0.25, 0.5)
    assert found[2]["offset"] is None

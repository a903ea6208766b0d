"""Exact order statistics and ranks against brute force, including a hot group and heavy ties."""

from __future__ import annotations

import numpy as np
import pytest

from votecast.operators.order_stats import SMALL_GROUP_ROWS, exact_median, kth_values, rank_within_groups


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    hot = SMALL_GROUP_ROWS + 20_001
    rows = [("hot", float(v)) for v in np.round(rng.lognormal(3, 1, hot), 1)]
    rows += [("ties", 5.0)] * 40 + [("ties", 1.0)] * 3
    rows += [("one", 2.5), ("pair", 1.0), ("pair", 4.0), ("nulls", None)]
    rows += [(f"g{i % 37}", float(rng.integers(0, 50))) for i in range(3000)]
    return spark.createDataFrame(rows, "g string, v double").repartition(8)


def test_exact_median_matches_numpy(skewed):
    got = {r["g"]: r["median"] for r in exact_median(skewed, ["g"], "v").collect()}
    pdf = skewed.toPandas().dropna()
    want = pdf.groupby("g")["v"].median().to_dict()
    assert set(got) == set(want)
    for g, m in want.items():
        assert got[g] == pytest.approx(m, abs=1e-9), g


def test_global_median_without_keys(skewed):
    got = exact_median(skewed, [], "v").first()["median"]
    assert got == pytest.approx(float(np.median(skewed.toPandas()["v"].dropna())), abs=1e-9)


def test_kth_values_with_tie_break(spark):
    rows = [(i % 3, float(i % 5), f"id{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g int, v double, id string")
    targets = spark.createDataFrame([(0, 1), (1, 50), (2, 100)], "g int, k long")
    got = {r["g"]: (r["v"], r["id"]) for r in kth_values(df, ["g"], ["v", "id"], targets, 0.5).collect()}
    for g, k in [(0, 1), (1, 50), (2, 100)]:
        ordered = sorted((v, i) for gg, v, i in rows if gg == g)
        assert got[g] == ordered[k - 1]


def test_rank_within_groups_numbers_rows_in_order(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), float(v), f"r{i}") for i, (g, v) in enumerate(zip(rng.integers(0, 3, 2000), rng.integers(0, 20, 2000)))]
    df = spark.createDataFrame(rows, "g int, v double, id string")
    ranked = rank_within_groups(df, ["g"], ["v"], tiebreak=["id"], num_partitions=7).collect()
    for g in range(3):
        mine = sorted((r["rank"], r["v"], r["id"]) for r in ranked if r["g"] == g)
        assert [m[0] for m in mine] == list(range(1, len(mine) + 1))
        assert [(m[1], m[2]) for m in mine] == sorted((v, i) for gg, v, i in rows if gg == g)


def test_median_with_many_groups_uses_salted_join(spark, monkeypatch):
    """When the per-group band table is too big to broadcast, the salted join gives the same answer."""
    import votecast.operators.order_stats as O
    from votecast.operators import small_tables

    monkeypatch.setattr(O, "materialize_small", lambda d, max_rows=10: small_tables.materialize_small(d, 10))
    rng = np.random.default_rng(2)
    rows = [("hot", float(v)) for v in rng.integers(0, 100, 3000)] + [(f"k{i}", float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in O.exact_median(df, ["g"], "v").collect()}
    want = df.toPandas().groupby("g")["v"].median().to_dict()
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(v) for k, v in want.items())

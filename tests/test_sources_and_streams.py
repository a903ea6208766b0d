"""Round trips through files, the prepared table, and stream restarts (all rows made up for the tests)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from votecast.schemas import MODEL_WEIGHTS_SCHEMA, POST_COLUMNS, POSTS_SCHEMA
from votecast.sources.posts import (
    MissingDataError,
    load_or_generate,
    read_csv,
    read_posts,
    read_posts_jsonl,
    write_csv,
    write_jsonl,
)
from votecast.sources.synthetic import synthetic_posts
from votecast.streaming import jobs as S

# Made-up posts with the awkward values real dumps contain.
ODD_POSTS = [
    ("p_1", "AskScience", "alice", 1704067200, "Line one\r\nline two\twith tab", 5, 1704100000),
    ("p_1", "AskScience", "alice", 1704067200, "Line one\r\nline two\twith tab EDIT: more", 9, 1704200000),
    ("p_2", None, "[deleted]", None, None, None, 1704100001),
    ("p_3", "askscience ", "Bob42", 1704067200000, "emoji \U0001F680 nbsp  cjk 漢字 ``` code", -3, 1704100002),
    ("p_3", "askscience ", "Bob42", 1704067200000, "emoji \U0001F680 nbsp  cjk 漢字 ``` code", -3, 1704100002),
    ("p_4", "x", "y", 0, "", 0, 1704100003),
]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="votecast-io-")


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD_POSTS, POSTS_SCHEMA)


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0 and a.count() == b.count()


def test_jsonl_round_trip_keeps_nulls_and_text(spark, odd, scratch):
    path = os.path.join(scratch, "posts.jsonl")
    write_jsonl(odd.repartition(3), path)
    back = read_posts_jsonl(spark, path)
    assert same_multiset(back, odd)
    line = next(open(os.path.join(path, f)) for f in sorted(os.listdir(path)) if f.endswith(".json")).readline()
    assert set(json.loads(line)) == set(POST_COLUMNS)


def test_read_by_extension(spark, odd, scratch):
    for ext in ("parquet", "pq"):
        odd.write.parquet(os.path.join(scratch, f"a.{ext}"))
        assert same_multiset(read_posts(spark, os.path.join(scratch, f"a.{ext}")), odd)
    write_jsonl(odd, os.path.join(scratch, "a.json"))
    assert same_multiset(read_posts(spark, os.path.join(scratch, "a.json")), odd)


def test_csv_round_trip_keeps_spaces_quotes_and_commas(spark, scratch):
    weights = spark.createDataFrame(
        [(1, "char:: th", 0.1, "coefficient"), (1, 'say "hi", ok ', -2.5e-17, "coefficient"), (2, "ü", 3.0, "importance"),
         (2, "ü", 3.0, "importance")],
        MODEL_WEIGHTS_SCHEMA,
    )
    write_csv(weights, os.path.join(scratch, "w.csv"))
    assert same_multiset(read_csv(spark, os.path.join(scratch, "w.csv"), MODEL_WEIGHTS_SCHEMA), weights)


def test_load_or_generate_order(spark, odd, scratch):
    raw, cache = os.path.join(scratch, "raw.jsonl"), os.path.join(scratch, "cache.jsonl")
    with pytest.raises(MissingDataError):
        load_or_generate(spark, raw, cache, generate=False)
    generated = load_or_generate(spark, raw, cache, generate=True, n=50)
    assert generated.count() == 50 and os.path.isdir(cache)
    assert same_multiset(load_or_generate(spark, raw, cache, generate=False), generated)
    write_jsonl(odd, raw)
    assert same_multiset(load_or_generate(spark, raw, cache, generate=False), odd)


def test_synthetic_sample_is_reproducible_and_heavy_tailed(spark):
    a = synthetic_posts(spark, 2000, 7)
    b = synthetic_posts(spark, 2000, 7).repartition(5)
    assert same_multiset(a, b)
    stats = a.agg(F.expr("percentile(ups, 0.5)").alias("med"), F.max("ups").alias("mx"), F.min("ups").alias("mn")).first()
    assert stats["mn"] >= 0 and stats["mx"] > 5 * stats["med"]


def test_prepare_stream_restarts_without_loss_or_repeats(spark, odd, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    write_jsonl(odd.filter(F.col("id") <= "p_2").coalesce(1), os.path.join(src, "a"))
    S.prepare_stream(spark, src, out, ck).awaitTermination()
    write_jsonl(odd.filter(F.col("id") > "p_1").coalesce(1), os.path.join(src, "b"))
    S.prepare_stream(spark, src, out, ck).awaitTermination()
    result = spark.read.parquet(out)
    assert result.count() == 5
    assert result.select("id", "retrieved_utc").distinct().count() == 5


def test_metrics_stream_matches_batch(spark, scratch):
    preds = spark.createDataFrame(
        [(1, "a", None, None, None, 3, 1.0, None, None, None, None), (1, "b", None, None, None, 5, 4.0, None, None, None, None),
         (2, "a", None, None, None, 3, None, None, None, None, None)],
        "run_id long, id string, community string, author string, created_utc long, ups long, prediction double,"
        " prediction_log double, prediction_alpha_0p10 double, prediction_alpha_0p50 double, prediction_alpha_0p90 double",
    )
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    preds.coalesce(1).write.parquet(os.path.join(src, "a"))
    S.metrics_stream(spark, src, out, ck).awaitTermination()
    preds.limit(2).coalesce(1).write.parquet(os.path.join(src, "b"))
    S.metrics_stream(spark, src, out, ck).awaitTermination()
    r = S.read_metrics(spark, out).collect()
    assert len(r) == 1 and r[0]["test_count"] == 2
    assert r[0]["rmse"] == pytest.approx(((4 + 1) / 2) ** 0.5) and r[0]["mae"] == pytest.approx(1.5)


def test_prepare_stream_with_bounded_repeat_horizon(spark, odd, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("in", "out", "ck"))
    write_jsonl(odd.coalesce(1), os.path.join(src, "a"))
    S.prepare_stream(spark, src, out, ck, repeat_horizon="3650 days").awaitTermination()
    write_jsonl(odd.filter(F.col("id") == "p_3").coalesce(1), os.path.join(src, "b"))
    S.prepare_stream(spark, src, out, ck, repeat_horizon="3650 days").awaitTermination()
    result = spark.read.parquet(out)
    assert result.count() == 5 and result.select("id", "retrieved_utc").distinct().count() == 5


def test_predictions_settle_whichever_side_arrives_first(spark, scratch):
    predictions = [(1, "early", 3, 2.0), (1, "late", 1, 1.5), (2, "late", 1, None), (2, "early", 4, 1.0), (1, "never", 1, 1.0)]
    snapshots = [("early", 3, 10), ("early", 8, 30), ("early", 5, 20), ("late", -2, 10), ("late", None, 40), ("alone", 1, 1)]
    made = spark.createDataFrame(predictions, "run_id long, id string, ups long, prediction double")
    posts = spark.createDataFrame(snapshots, "id string, ups long, retrieved_utc long")
    paths = [os.path.join(scratch, d) for d in ("made", "posts", "settled", "settled-checkpoint")]
    steps = [(made.where("id <> 'late'"), posts.where("retrieved_utc <= 10")), (made, posts.where("retrieved_utc >= 30")), (made, posts)]
    for i, (some_made, some_posts) in enumerate(steps):
        some_made.coalesce(1).write.parquet(f"{paths[0]}/{i}")
        some_posts.coalesce(1).write.parquet(f"{paths[1]}/{i}")
        S.settle_stream(spark, *paths).awaitTermination()
    assert sorted(tuple(r) for r in S.read_settled(spark, paths[2]).collect()) == [
        (1, "early", 3, 8, 2.0, 6.0), (1, "late", 1, -2, 1.5, -3.5), (2, "early", 4, 8, 1.0, 7.0)
    ]

"""Feature jobs over ``posts`` and ``run_predictions``: encodings, splits and metadata features.

Jobs that encode a run's test posts take the run as a parameter; by default they use the
finished run that started last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.functions.target import usable_target
from votecast.operators import encoding as EN
from votecast.operators import split as SP
from votecast.operators.evaluation import error_table
from votecast.operators.history import track_records
from votecast.operators.meta import MetaFeatures
from votecast.operators.snapshots import latest_snapshot
from votecast.operators.small_tables import attach_small
from votecast.plans.evaluation import latest_finished_run
from votecast.session import checkpoint_dir, read_table, work_path


def latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_snapshot(read_table(spark, tables_dir, "posts"))


def labelled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshots whose target is usable (not null, at least 0)."""
    return latest_posts(spark, tables_dir).filter(usable_target("ups"))


def run_test_and_train(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                       test_columns: tuple[str, ...] = ("id", "community", "author", "ups")) -> tuple[DataFrame, DataFrame]:
    """``(test, train)`` posts of a run, with the columns that encodings need.

    Test posts are the latest snapshots of the distinct ids the run scored that exist in posts;
    training posts are the latest snapshots of all other posts with a usable target.
    """
    rid = run_id if run_id is not None else latest_finished_run(spark, tables_dir)
    ids = (
        read_table(spark, tables_dir, "run_predictions")
        .filter(F.col("run_id") == F.lit(rid))
        .select("id")
        .distinct()
    )
    posts = read_table(spark, tables_dir, "posts")
    test = latest_snapshot(posts, list(test_columns)).join(ids, "id", "left_semi")
    train = latest_snapshot(posts, ["id", "community", "author", "ups"]).join(ids, "id", "left_anti")
    return test, train.filter(usable_target("ups"))


def history_features_at_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and mean votes of the author's and the community's earlier posts, as known when each post was made."""
    return track_records(read_table(spark, tables_dir, "posts"))


def post_count_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per community and per author among the latest snapshots."""
    checkpoint_dir(spark)
    # Several passes use these narrow rows.
    frame = latest_posts(spark, tables_dir).select("id", "community", "author").checkpoint()
    frame = EN.frequency_encode(frame, "community", "community_post_count")
    frame = EN.frequency_encode(frame, "author", "author_post_count")
    return frame.select("id", "community_post_count", "author_post_count")


def group_target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, exact median and count of the target per community and per author."""
    return EN.group_target_stats(labelled_posts(spark, tables_dir).select("community", "author", "ups"))


def target_mean_encoding(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Community and author of a run's test posts, encoded by training-post target means."""
    test, train = run_test_and_train(spark, tables_dir, run_id)
    means = EN.TargetMeans.fit(train.select("community", "author", "ups"))
    checkpoint_dir(spark)
    return means.transform(test.select("id", "community", "author").checkpoint()).select(
        "id", "community_target_mean", "author_target_mean"
    )


def meta_features(spark: SparkSession, tables_dir: str, run_id: int | None = None, stats_path: str | None = None) -> DataFrame:
    """All sixteen metadata features of a run's test posts; fitted statistics are stored."""
    test, train = run_test_and_train(spark, tables_dir, run_id, ("id", "community", "author", "created_utc", "body"))
    model = MetaFeatures.fit(train)
    model.save(stats_path or work_path(spark, "meta_stats"))
    return model.transform(test)


def stratified_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact-size split stratified on whether the target is above its median."""
    frame = labelled_posts(spark, tables_dir).select("id", "ups")
    return SP.stratified_split(frame, test_share, seed).select("id", "upper", "is_test")


def random_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Unstratified split decided per post by seed and id."""
    ids = read_table(spark, tables_dir, "posts").select("id").distinct()
    return SP.random_split(ids, test_share, seed)


def group_mean_baseline_errors(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Error per community when a run's test posts are scored by their community's training mean.

    Unseen or null communities get the overall training mean.
    """
    test, train = run_test_and_train(spark, tables_dir, run_id)
    test = test.filter(usable_target("ups")).select("id", "community", "ups")
    means = EN.TargetMeans.fit(train.select("community", "ups"), ("community",))
    overall = train.agg(F.avg(F.col("ups").cast("double")).alias("_overall"))
    scored = attach_small(EN.join_keyed(test, means.means["community"], ["community"]), overall, [], "left")
    scored = scored.withColumn(
        "prediction", F.coalesce(F.col("community_target_mean"), F.col("_overall"))
    ).withColumn("error", F.col("ups").cast("double") - F.col("prediction")).withColumn("run_id", F.lit(0))
    return error_table(scored, "community", "rank_rmse").select("community", "count", "rmse", "mae", "rank_rmse")


# DuckDB statements over views named after the tables, stating what the jobs above return.
# Tests run them and compare with the Spark results.

_LATEST = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS rn"
    " FROM posts) WHERE rn = 1)"
)
_LABELLED = f"(SELECT * FROM {_LATEST} WHERE ups IS NOT NULL AND ups >= 0)"
_DEFAULT_RUN = (
    "(SELECT run_id FROM runs WHERE status = 'finished' ORDER BY started_at DESC, run_id DESC LIMIT 1)"
)
_TEST_IDS = f"(SELECT DISTINCT id FROM run_predictions WHERE run_id = {_DEFAULT_RUN})"

POST_COUNT_ENCODING_SQL = f"""
WITH l AS {_LATEST}
SELECT id,
  CASE WHEN community IS NULL THEN 0.0 ELSE CAST(count(*) OVER (PARTITION BY community) AS DOUBLE) END AS community_post_count,
  CASE WHEN author IS NULL THEN 0.0 ELSE CAST(count(*) OVER (PARTITION BY author) AS DOUBLE) END AS author_post_count
FROM l
"""

GROUP_TARGET_STATS_SQL = f"""
WITH l AS {_LABELLED}
SELECT 'community' AS key_type, community AS key, avg(ups) AS mean, median(ups) AS median, count(*) AS count
FROM l WHERE community IS NOT NULL GROUP BY community
UNION ALL
SELECT 'author', author, avg(ups), median(ups), count(*) FROM l WHERE author IS NOT NULL GROUP BY author
"""

TARGET_MEAN_ENCODING_SQL = f"""
WITH test AS (SELECT * FROM {_LATEST} WHERE id IN {_TEST_IDS}),
train AS (SELECT * FROM {_LABELLED} WHERE id NOT IN {_TEST_IDS}),
cm AS (SELECT community, avg(ups) AS m FROM train WHERE community IS NOT NULL GROUP BY community),
am AS (SELECT author, avg(ups) AS m FROM train WHERE author IS NOT NULL GROUP BY author),
tc AS (SELECT id, community, author,
         CASE WHEN community IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY community) END AS cc,
         CASE WHEN author IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY author) END AS ac FROM test),
fb AS (SELECT median(cc) AS cf, median(ac) AS af FROM tc)
SELECT tc.id, coalesce(cm.m, fb.cf) AS community_target_mean, coalesce(am.m, fb.af) AS author_target_mean
FROM tc CROSS JOIN fb LEFT JOIN cm ON tc.community = cm.community LEFT JOIN am ON tc.author = am.author
"""

GROUP_MEAN_BASELINE_ERRORS_SQL = f"""
WITH test AS (SELECT * FROM {_LABELLED} WHERE id IN {_TEST_IDS}),
train AS (SELECT * FROM {_LABELLED} WHERE id NOT IN {_TEST_IDS}),
cm AS (SELECT community, avg(ups) AS m FROM train WHERE community IS NOT NULL GROUP BY community),
o AS (SELECT avg(ups) AS m FROM train),
s AS (SELECT test.community, test.ups - coalesce(cm.m, o.m) AS error
      FROM test CROSS JOIN o LEFT JOIN cm ON test.community = cm.community),
g AS (SELECT community, count(*) AS count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
      FROM s WHERE community IS NOT NULL GROUP BY community)
SELECT *, CAST(row_number() OVER (ORDER BY rmse, community) AS INTEGER) AS rank_rmse FROM g
"""

HISTORY_FEATURES_AT_POSTING_SQL = """
WITH s AS (SELECT DISTINCT id, retrieved_utc, author, community, created_utc, ups FROM posts),
r AS (
  SELECT *, row_number() OVER w AS n, lead(retrieved_utc) OVER w AS replaced FROM s
  WINDOW w AS (PARTITION BY id ORDER BY retrieved_utc)),
f AS (SELECT id, author, community, CASE WHEN created_utc BETWEEN 0 AND 9223372036 THEN created_utc END AS t FROM r WHERE n = 1),
a AS (
  SELECT f.id, count(*) AS n, avg(r.ups) AS mean FROM f JOIN r ON r.author = f.author AND r.id <> f.id AND r.ups >= 0
    AND r.retrieved_utc < f.t AND (r.replaced IS NULL OR r.replaced >= f.t) GROUP BY f.id),
c AS (
  SELECT f.id, count(*) AS n, avg(r.ups) AS mean FROM f JOIN r ON r.community = f.community AND r.id <> f.id AND r.ups >= 0
    AND r.retrieved_utc < f.t AND (r.replaced IS NULL OR r.replaced >= f.t) GROUP BY f.id)
SELECT f.id, coalesce(a.n, 0) AS author_past_posts, a.mean AS author_past_mean,
       coalesce(c.n, 0) AS community_past_posts, c.mean AS community_past_mean
FROM f LEFT JOIN a ON a.id = f.id LEFT JOIN c ON c.id = f.id
"""

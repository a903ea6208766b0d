"""Jobs over the raw ``posts`` table: cleaning, validation, snapshots and per-post features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.functions import text as T
from votecast.operators import features as FT
from votecast.operators.snapshots import distinct_snapshots, latest_snapshot, rule_violations
from votecast.plans.evaluation import CLEAN_BODY_SQL
from votecast.session import read_table, work_path
from votecast.sources.prepared import prepare_posts as store_prepared

logger = logging.getLogger(__name__)


def posts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready text of every distinct snapshot."""
    rows = distinct_snapshots(posts_table(spark, tables_dir), ["id", "retrieved_utc", "body"])
    return rows.select("id", "retrieved_utc", T.clean_text("body").alias("clean_body"))


def clean_post_text_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lightly cleaned text (links removed, ASCII whitespace collapsed) of every distinct snapshot."""
    rows = distinct_snapshots(posts_table(spark, tables_dir), ["id", "retrieved_utc", "body"])
    return rows.select("id", "retrieved_utc", T.clean_text_light("body").alias("light_body"))


def latest_post_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent snapshot of every post, all columns as stored."""
    return latest_snapshot(posts_table(spark, tables_dir))


def validate_posts(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows that break a rule the training jobs rely on, one row per rule broken.

    The failing rows are written to a quarantine table (Parquet) and read back from it.
    """
    bad = rule_violations(posts_table(spark, tables_dir))
    target = quarantine_path or work_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def text_meta_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, token count, flags and ratios of every distinct snapshot's text."""
    return FT.text_meta_features(posts_table(spark, tables_dir))


def readability_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flesch reading ease of every distinct snapshot's text."""
    return FT.readability_scores(posts_table(spark, tables_dir))


def post_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour, weekday (both numberings) and month of every distinct snapshot."""
    return FT.post_time_features(posts_table(spark, tables_dir))


def target_log_transform(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """``ln(1 + ups)`` of every distinct snapshot with a usable target.

    Snapshots whose target is null or negative are written to a rejected table; their count is logged.
    """
    accepted, rejected = FT.target_log_transform(posts_table(spark, tables_dir))
    path = rejected_path or work_path(spark, "rejected_targets")
    rejected.write.mode("overwrite").parquet(path)
    logger.warning("%d snapshots have no usable target; see %s", spark.read.parquet(path).count(), path)
    return accepted


def regex_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed-feature tokens of every distinct snapshot."""
    return FT.regex_token_table(posts_table(spark, tables_dir))


def token_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent token pairs of every distinct snapshot."""
    return FT.token_bigram_table(posts_table(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` latest snapshots with the smallest ids, body cleaned, numbered from 1.

    ``orderBy(...).limit(n)`` is a distributed top-k (each partition keeps ``n`` rows), and only
    those ``n`` bodies are cleaned.
    """
    top = FT.clean_posts(latest_snapshot(posts_table(spark, tables_dir)).orderBy(F.col("id").asc()).limit(n))
    return top.withColumn("position", F.row_number().over(Window.orderBy("id"))).select(
        F.col("position").cast("int"), "id", "community", "author", "created_utc", "body", "ups"
    )


def synthetic_posts(spark: SparkSession, tables_dir: str, seed: int = 1337) -> DataFrame:
    """A synthetic template sample the size of the posts table (one row per distinct post)."""
    from votecast.sources.synthetic import synthetic_posts as generate

    n = posts_table(spark, tables_dir).select("id").distinct().count()
    return generate(spark, n, seed)


def prepare_posts(spark: SparkSession, tables_dir: str, output_path: str | None = None, refresh: bool = False) -> DataFrame:
    """Clean every raw post row and store the prepared table; reuse complete earlier output."""
    target = output_path or work_path(spark, "prepared_posts")
    return store_prepared(spark, f"{tables_dir.rstrip('/')}/posts.parquet", target, refresh)


# DuckDB statements over views named after the tables, stating what the jobs above return.
# Tests run them and compare with the Spark results.

_WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
_ASCII_WS = r"[ \t\n\r\f\x0B]"
_DISTINCT_POSTS = "(SELECT DISTINCT * FROM posts)"
_LATEST_POSTS = (
    "(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS rn"
    " FROM posts) WHERE rn = 1)"
)
# Python's lower-casing of capital sigma at a word end and of dotted capital I, applied before lower().
_PY_LOWER = "lower(replace(regexp_replace({x}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'), 'İ', 'i' || chr(775)))"

CLEAN_POST_TEXT_SQL = f"SELECT id, retrieved_utc, {CLEAN_BODY_SQL} AS clean_body FROM {_DISTINCT_POSTS}"

CLEAN_POST_TEXT_LIGHT_SQL = f"""
SELECT id, retrieved_utc,
       regexp_replace(regexp_replace(body, 'https?://[^ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), '{_ASCII_WS}+', ' ', 'g') AS light_body
FROM {_DISTINCT_POSTS}
"""

LATEST_POST_SNAPSHOT_SQL = f"SELECT * FROM {_LATEST_POSTS}"

VALIDATE_POSTS_SQL = f"""
SELECT DISTINCT id, retrieved_utc, reason FROM (
  SELECT id, retrieved_utc, 'null_body' AS reason FROM posts WHERE body IS NULL
  UNION ALL SELECT id, retrieved_utc, 'null_ups' FROM posts WHERE ups IS NULL
  UNION ALL SELECT id, retrieved_utc, 'negative_ups' FROM posts WHERE ups <= -1
  UNION ALL SELECT id, retrieved_utc, 'bad_time' FROM posts
            WHERE created_utc IS NULL OR created_utc < 0 OR created_utc > 9223372036
  UNION ALL SELECT id, retrieved_utc, 'null_community' FROM posts WHERE community IS NULL
  UNION ALL SELECT id, retrieved_utc, 'null_author' FROM posts WHERE author IS NULL
)
"""

# Characters with the Unicode Uppercase property: Lu plus the Other_Uppercase letters.
_UPPER = r"[\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}\x{1F130}-\x{1F149}\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]"

TEXT_META_FEATURES_SQL = f"""
WITH p AS (SELECT id, retrieved_utc, coalesce(body, '') AS t FROM {_DISTINCT_POSTS})
SELECT id, retrieved_utc,
  CAST(length(t) AS INTEGER) AS text_length_chars,
  CAST(len(regexp_extract_all(t, '[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\p{{Z}}]+')) AS INTEGER) AS text_length_tokens,
  CAST(contains(t, 'http') AS INTEGER) AS contains_link,
  CAST(contains(t, '?') AS INTEGER) AS contains_question,
  CAST(contains(t, '!') AS INTEGER) AS contains_exclaim,
  CAST(regexp_matches(t, '[\\x{{1F300}}-\\x{{1FAFF}}]') AS INTEGER) AS emoji_flag,
  len(regexp_extract_all(t, '{_UPPER}')) / greatest(length(t), 1) AS caps_ratio,
  len(regexp_extract_all(t, '\\p{{Nd}}')) / greatest(length(t), 1) AS digit_ratio
FROM p
"""

READABILITY_EXPR_SQL = """
CASE WHEN len(regexp_extract_all({t}, '\\pL+')) = 0 THEN 0.0 ELSE
  206.835 - 1.015 * (len(regexp_extract_all({t}, '\\pL+')) / greatest(len(regexp_extract_all({t}, '[.!?]+')), 1))
  - 84.6 * (list_sum(list_transform(regexp_extract_all({t}, '\\pL+'),
                                    lambda w: greatest(len(regexp_extract_all(w, '[aeiouyAEIOUY]+')), 1)))
            / len(regexp_extract_all({t}, '\\pL+')))
END"""

READABILITY_SCORE_SQL = f"""
SELECT id, retrieved_utc, {READABILITY_EXPR_SQL.format(t="coalesce(body, '')")} AS readability FROM {_DISTINCT_POSTS}
"""

TIME_FIELDS_SQL = """
CASE WHEN {e} IS NULL OR abs({e}) > 9223372036 THEN 0 ELSE CAST(hour(make_timestamp({e} * 1000000)) AS INTEGER) END AS created_hour,
CASE WHEN {e} IS NULL OR abs({e}) > 9223372036 THEN 0 ELSE CAST(isodow(make_timestamp({e} * 1000000)) - 1 AS INTEGER) END AS created_weekday,
CASE WHEN {e} IS NULL OR abs({e}) > 9223372036 THEN 0 ELSE CAST(month(make_timestamp({e} * 1000000)) AS INTEGER) END AS created_month"""

POST_TIME_FEATURES_SQL = f"""
SELECT id, retrieved_utc, {TIME_FIELDS_SQL.format(e="created_utc")},
  CASE WHEN created_utc IS NULL OR abs(created_utc) > 9223372036 THEN NULL
       ELSE CAST(dayofweek(make_timestamp(created_utc * 1000000)) + 1 AS INTEGER) END AS weekday_sun1
FROM {_DISTINCT_POSTS}
"""

TARGET_LOG_TRANSFORM_SQL = f"""
SELECT id, retrieved_utc, ups, ln(1 + ups) AS label_log FROM {_DISTINCT_POSTS} WHERE ups IS NOT NULL AND ups >= 0
"""

_TOKENS = "list_filter(string_split_regex(" + _PY_LOWER.format(x="coalesce(body, '')") + ", '[^a-zA-Z0-9_]+'), lambda x: length(x) >= 2)"

REGEX_TOKENS_SQL = f"SELECT id, retrieved_utc, {_TOKENS} AS tokens FROM {_DISTINCT_POSTS}"

TOKEN_BIGRAMS_SQL = f"""
SELECT id, retrieved_utc, CAST(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1]) AS VARCHAR[]) AS bigrams
FROM (SELECT id, retrieved_utc, {_TOKENS} AS tk FROM {_DISTINCT_POSTS})
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, community, author, created_utc,
       {CLEAN_BODY_SQL} AS body, ups
FROM {_LATEST_POSTS} ORDER BY id LIMIT 20
"""

PREPARE_POSTS_SQL = f"""
SELECT id, community, author, created_utc, {CLEAN_BODY_SQL} AS body, ups, retrieved_utc FROM posts
"""

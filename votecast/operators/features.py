"""Per-post feature tables: cleaned text, text statistics, calendar fields and the log target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votecast.functions import text as T
from votecast.functions import time as TM
from votecast.functions.target import to_log, usable_target
from votecast.operators.snapshots import distinct_snapshots, latest_snapshot

SNAPSHOT_KEY = ["id", "retrieved_utc"]


def clean_posts(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """The posts with ``body`` replaced by its model-ready cleaned text (never null)."""
    return posts.withColumn(body_col, T.clean_text(body_col))


def post_text_lengths(posts: DataFrame) -> DataFrame:
    """``(id, text_length)``: code points of each post's latest body after cleaning."""
    lengths = posts.select("id", "retrieved_utc", T.text_length(T.clean_text("body")).alias("text_length"))
    return latest_snapshot(lengths, ["id", "text_length"])


def text_meta_features(posts: DataFrame, text_col: str = "body") -> DataFrame:
    """Length, token count, flags and ratios of each distinct snapshot's text as stored."""
    t = F.coalesce(F.col(text_col), F.lit(""))
    return posts.select(*SNAPSHOT_KEY, *text_feature_columns(t)).distinct()


def text_feature_columns(t):
    """The text features in their published order, as columns of text ``t`` (null as empty)."""
    return [
        T.text_length(t).alias("text_length_chars"),
        T.token_count(t).alias("text_length_tokens"),
        T.contains_flag(t, "http").alias("contains_link"),
        T.contains_flag(t, "?").alias("contains_question"),
        T.contains_flag(t, "!").alias("contains_exclaim"),
        T.emoji_flag(t).alias("emoji_flag"),
        T.caps_ratio(t).alias("caps_ratio"),
        T.digit_ratio(t).alias("digit_ratio"),
    ]


def readability_scores(posts: DataFrame) -> DataFrame:
    return posts.select(*SNAPSHOT_KEY, T.readability("body").alias("readability")).distinct()


def time_feature_columns(epoch: str = "created_utc"):
    return [
        TM.created_hour(epoch).alias("created_hour"),
        TM.created_weekday(epoch).alias("created_weekday"),
        TM.created_month(epoch).alias("created_month"),
    ]


def post_time_features(posts: DataFrame) -> DataFrame:
    rows = distinct_snapshots(posts, ["id", "retrieved_utc", "created_utc"])
    return rows.select(
        *SNAPSHOT_KEY, *time_feature_columns(), TM.weekday_sun1_or_null("created_utc").alias("weekday_sun1")
    )


def target_log_transform(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: distinct snapshots with ``label_log = ln(1 + ups)``, and the rest.

    Targets that are null or negative have no log value and go to ``rejected``.
    """
    rows = distinct_snapshots(posts, ["id", "retrieved_utc", "ups"])
    ok = usable_target("ups")
    accepted = rows.filter(ok).select(*SNAPSHOT_KEY, "ups", to_log("ups").alias("label_log"))
    rejected = rows.filter(~F.coalesce(ok, F.lit(False)))
    return accepted, rejected


def regex_token_table(posts: DataFrame) -> DataFrame:
    rows = distinct_snapshots(posts, ["id", "retrieved_utc", "body"])
    return rows.select(*SNAPSHOT_KEY, T.regex_tokens("body").alias("tokens"))


def token_bigram_table(posts: DataFrame) -> DataFrame:
    rows = distinct_snapshots(posts, ["id", "retrieved_utc", "body"])
    return rows.select(*SNAPSHOT_KEY, T.adjacent_pairs(T.regex_tokens("body")).alias("bigrams"))

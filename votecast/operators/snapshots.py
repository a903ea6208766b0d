"""Reduce raw post dumps to the rows jobs work on.

Dumps overlap: the same post is scraped again later (newer ``retrieved_utc``), and some rows are
exact repeats. Rows equal in ``(id, retrieved_utc)`` are copies, which lets these operators
deduplicate on narrow keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votecast.functions.time import MAX_EPOCH_SECONDS
from votecast.schemas import POST_COLUMNS


def distinct_snapshots(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``(id, retrieved_utc)``, keeping only ``columns``.

    Projecting first and then removing exact copies is the same as deduplicating whole rows
    (copies agree on every column), and it keeps wide columns such as ``body`` out of the
    shuffle when a job does not need them. The aggregation is hash based with a map-side partial
    step, so repeats are dropped before they are shuffled.
    """
    cols = list(columns or POST_COLUMNS)
    for key in ("id", "retrieved_utc"):
        if key not in cols:
            cols.insert(0, key)
    return posts.select(*cols).distinct()


def latest_snapshot(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``id``: the snapshot with the greatest ``retrieved_utc``, columns as stored.

    Later snapshots win even when their values are null or placeholders. Ties on
    ``(id, retrieved_utc)`` are copies, so any of them is the answer. ``row_number() == 1`` lets
    Spark insert a partial group limit before the shuffle on ``id``; an id has only a handful of
    snapshots, so no key is hot.
    """
    cols = list(columns or POST_COLUMNS)
    for key in ("retrieved_utc", "id"):
        if key not in cols:
            cols.insert(0, key)
    w = Window.partitionBy("id").orderBy(F.col("retrieved_utc").desc())
    return (
        posts.select(*cols)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
        .select(*(columns or POST_COLUMNS))
    )


# Reasons a raw row cannot feed training, with the rule that flags it.
def validation_rules() -> dict:
    """Rule name to the condition that flags a row."""
    return {
        "null_body": F.col("body").isNull(),
        "null_ups": F.col("ups").isNull(),
        "negative_ups": F.col("ups") <= F.lit(-1),
        "bad_time": F.col("created_utc").isNull()
        | (F.col("created_utc") < F.lit(0))
        | (F.col("created_utc") > F.lit(MAX_EPOCH_SECONDS)),
        "null_community": F.col("community").isNull(),
        "null_author": F.col("author").isNull(),
    }


def rule_violations(posts: DataFrame) -> DataFrame:
    """``(id, retrieved_utc, reason)`` for every distinct snapshot and every rule it breaks.

    Rules are evaluated as one array per row and exploded, so the table is scanned once whatever
    the number of rules. Empty bodies and placeholders such as ``[deleted]`` are not failures.
    """
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in validation_rules().items()])
    rows = posts.select(
        "id", "retrieved_utc", F.filter(reasons, lambda r: r.isNotNull()).alias("_reasons")
    ).filter(F.size("_reasons") > 0)
    return (
        rows.select("id", "retrieved_utc", F.explode("_reasons").alias("reason"))
        .distinct()
    )


def valid_posts(posts: DataFrame) -> DataFrame:
    """Rows that break none of the validation rules."""
    bad = None
    for cond in validation_rules().values():
        bad = cond if bad is None else (bad | cond)
    return posts.filter(~F.coalesce(bad, F.lit(False)))

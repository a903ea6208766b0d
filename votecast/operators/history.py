"""What was known about authors and communities when a post was made.

A snapshot of a post counts for its author and community from its scrape until the next scrape of that post.
So votes known at any time are a running sum of what each scrape added and took back. These changes are summed
per key and second first, then per key and day. No window then holds more than the seconds of a day or the days
of a key, however many posts a community has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votecast.functions.target import usable_target
from votecast.functions.time import MAX_EPOCH_SECONDS
from votecast.operators.snapshots import distinct_snapshots
from votecast.session import write_stored

KEYS = ("author", "community")
DAY = 86400


def _snapshots(posts: DataFrame) -> DataFrame:
    """Each snapshot with the time of the next one, and on a post's first snapshot ``asked_at``, its creation time.

    ``own`` is then the snapshot of the post itself that was known at that time, if any.
    """
    by_time, whole = Window.partitionBy("id").orderBy("retrieved_utc"), Window.partitionBy("id")
    rows = distinct_snapshots(posts, ["id", "retrieved_utc", *KEYS, "created_utc", "ups"]).withColumns({
        "place": F.row_number().over(by_time), "replaced": F.lead("retrieved_utc").over(by_time), "usable": usable_target("ups"),
    })
    created = F.when(F.col("created_utc").between(0, MAX_EPOCH_SECONDS), F.col("created_utc"))
    asked = F.max(F.when(F.col("place") == 1, created)).over(whole)
    known = (F.col("retrieved_utc") < F.col("asked_at")) & (F.col("replaced").isNull() | (F.col("replaced") >= F.col("asked_at")))
    own = F.max(F.when(known & F.col("usable"), F.struct(*KEYS, "ups"))).over(whole)
    return rows.withColumn("asked_at", asked).withColumn("own", own)


def track_records(posts: DataFrame) -> DataFrame:
    """``id`` with number and mean votes of the other posts of its author and community known when it was made.

    Of every other post, the last snapshot scraped before counts, if its votes are usable. Author, community and
    creation time are those of a post's first snapshot. Without a key or a valid time the count is 0; the mean
    of no posts is null.
    """
    rows, _ = write_stored(_snapshots(posts), "snapshots")
    keyed = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("key")) for k in KEYS])).alias("at")
    changes = F.array(F.struct(F.col("retrieved_utc").alias("time"), F.lit(1).alias("posts"), F.col("ups").alias("votes")),
                      F.struct(F.col("replaced").alias("time"), F.lit(-1).alias("posts"), (-F.col("ups")).alias("votes")))
    changed = rows.where("usable").select(keyed, changes.alias("changes")).select("at.*", F.inline("changes")).where("time IS NOT NULL")
    firsts = rows.where("place = 1")
    asked = firsts.select("id", "own", "asked_at", keyed).select("id", "own", "at.*", F.col("asked_at").alias("time")).where("key IS NOT NULL AND time IS NOT NULL")
    moments = changed.where("key IS NOT NULL").unionByName(asked.selectExpr("kind", "key", "time", "0 AS posts", "0L AS votes"))
    moments = moments.groupBy("kind", "key", "time").agg(F.sum("posts").alias("posts"), F.sum("votes").alias("votes"))
    moments, _ = write_stored(moments.withColumn("day", F.floor(F.col("time") / DAY)), "moments")

    def before(frame: DataFrame, keys: list[str], order: str, prefix: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return frame.select("kind", "key", "day", *([order] if order != "day" else []),
                            *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in ("posts", "votes")])

    days = before(moments.groupBy("kind", "key", "day").agg(F.sum("posts").alias("posts"), F.sum("votes").alias("votes")), ["kind", "key"], "day", "day")
    known = before(moments, ["kind", "key", "day"], "time", "second").join(days, ["kind", "key", "day"]).selectExpr(
        "kind", "key", "time", "day_posts + second_posts AS posts", "day_votes + second_votes AS votes"
    )
    same = F.coalesce(F.when(F.col("kind") == KEYS[0], F.col(f"own.{KEYS[0]}")).otherwise(F.col(f"own.{KEYS[1]}")) == F.col("key"), F.lit(False))
    others = asked.join(known, ["kind", "key", "time"]).select(
        "id", "kind", (F.col("posts") - same.cast("long")).alias("posts"), (F.col("votes") - F.when(same, F.col("own.ups")).otherwise(0)).alias("votes")
    )
    found = others.groupBy("id").agg(*[F.max(F.when(F.col("kind") == k, F.col(c))).alias(f"{k}_{c}") for k in KEYS for c in ("posts", "votes")])
    columns = []
    for k in KEYS:
        count = F.coalesce(f"{k}_posts", F.lit(0)).cast("long")
        columns += [count.alias(f"{k}_past_posts"), F.when(count > 0, F.col(f"{k}_votes") / count).alias(f"{k}_past_mean")]
    return firsts.select("id").join(found, "id", "left").select("id", *columns)

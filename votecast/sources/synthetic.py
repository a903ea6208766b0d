"""Made-up posts with a heavy-tailed vote count, for smoke tests and demos.

Every draw is a hash of the seed, the row and the field, so a sample is the same on every run and for
every partitioning, and any number of rows is made on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.schemas import POST_COLUMNS

COMMUNITIES = ["bicycles", "breadbaking", "chess", "houseplants", "nightsky", "oldmaps", "woodworking"]
OPENINGS = ["After two years", "This morning", "For the first time", "With some help", "Against all advice"]
DEEDS = ["I finished my", "I gave up on my", "I repaired my", "I took apart my", "I finally understood my"]
THINGS = ["first project", "grandfather's toolbox", "weekend plan", "notebook", "favourite mistake"]
ENDINGS = [".", "!", ". What should I do next?", ". Photos: https://photos.example/album", ".\n\nThanks to all who answered \U0001F33B"]
#: Posts are spread over the year 2023, UTC.
FIRST_SECOND, SECONDS = 1672531200, 365 * 86400
#: Exponent of the votes' power law: the smaller, the heavier the tail.
TAIL = 1.4


def _draw(seed: int, field: str) -> Column:
    """A uniform number over 0 and up to 1 for each row."""
    return (F.pmod(F.xxhash64(F.lit(seed), "row", F.lit(field)), F.lit(1 << 40)) + 1) / float(1 << 40)


def _choice(options: list[str], seed: int, field: str) -> Column:
    at = F.least((_draw(seed, field) * len(options)).cast("int"), F.lit(len(options) - 1))
    return F.get(F.array(*[F.lit(option) for option in options]), at)


def synthetic_posts(spark: SparkSession, n: int = 3000, seed: int = 1337) -> DataFrame:
    """``n`` posts with the posts schema.

    Votes follow a power law. Its scale is 6, twice that for questions and three times for photos, so
    that a model has something to find.
    """
    body = F.concat_ws(" ", _choice(OPENINGS, seed, "opening"), _choice(DEEDS, seed, "deed"), _choice(THINGS, seed, "thing"))
    posts = spark.range(n).withColumnRenamed("id", "row").withColumn("body", F.concat(body, _choice(ENDINGS, seed, "ending")))
    scale = F.when(F.contains("body", F.lit("?")), 12).when(F.contains("body", F.lit("https:")), 18).otherwise(6)
    created = FIRST_SECOND + (_draw(seed, "time") * (SECONDS - 1)).cast("long")
    # Squaring the draw makes a few authors write most posts.
    author = F.floor(_draw(seed, "author") ** 2 * F.lit(n / 10 + 1))
    return posts.select(
        F.concat(F.lit("sample_"), F.col("row")).alias("id"),
        _choice(COMMUNITIES, seed, "community").alias("community"),
        F.concat(F.lit("writer"), author).alias("author"),
        created.alias("created_utc"),
        "body",
        F.floor(scale * (_draw(seed, "votes") ** (-1 / TAIL) - 1)).cast("long").alias("ups"),
        (created + 7 * 86400).alias("retrieved_utc"),
    ).select(*POST_COLUMNS)

"""How document filters interact: what each removes in every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.llm.texts import stored
from votecast.session import read_table

#: The filters, by letter. ``E`` (a copy of an earlier document) is found by comparing all documents.
FILTERS = "ABCDE"
#: What is counted for each mask of failed filters: all documents, good ones and toxic ones.
MEASURES = ["n", "good", "toxic"]


def failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, repetitive, shouting, or with table or code marks."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` and the ``mask`` of filters they fail (bit 0 is filter ``A``).

    ``part`` is the source (null: empty). ``good`` and ``toxic`` count documents with those labels. A
    document fails ``E`` if one with a smaller ``doc_id`` has the same text; null texts count as empty.
    Rows that repeat a ``doc_id`` do not precede each other, and rows without one come after all others.
    Only the earliest rows of a text meet in a shuffle, so a text with very many copies burdens no task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = [F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in failures(text).items()]
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        sum(bits).cast("int").alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = stored(rows.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]), "filter-audit")
    earliest = Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())
    first = rows.withColumn("place", F.rank().over(earliest)).where("place = 1")
    copy = 1 << FILTERS.index("E")

    def counts(frame: DataFrame) -> DataFrame:
        return frame.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    # Every row is counted as a copy; then the earliest ones are taken out and counted without that mark.
    moves = F.explode(F.array(F.struct(F.lit(copy).alias("mark"), F.lit(-1).alias("sign")),
                              F.struct(F.lit(0).alias("mark"), F.lit(1).alias("sign"))))
    moved = counts(first).select("*", moves.alias("m")).select(
        "part", (F.col("mask") + F.col("m.mark")).alias("mask"), *[(F.col(m) * F.col("m.sign")).alias(m) for m in MEASURES]
    )
    every = counts(rows).withColumn("mask", F.col("mask") + copy)
    return every.unionByName(moved).groupBy("part", "mask").agg(*[F.sum(m).alias(m) for m in MEASURES])


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """``(mask, step, start, end)``: the ranks of the orders in which a mask's documents go at a step.

    Orders are ranked as permutations in lexicographic order. All that share their first ``step`` letters
    are neighbours, so the rank interval follows from the Lehmer code of those letters. The letter at
    ``step`` must be the first that the mask fails.
    """
    size, out = len(filters), []
    for mask in range(1, 1 << size):
        passed = [i for i in range(size) if not mask >> i & 1]
        for before in range(len(passed) + 1):
            for prefix in permutations(passed, before):
                for last in (i for i in range(size) if mask >> i & 1):
                    letters, start = [*prefix, last], 0
                    for at, letter in enumerate(letters):
                        smaller = letter - sum(1 for other in letters[:at] if other < letter)
                        start += smaller * factorial(size - 1 - at)
                    out.append((mask, before + 1, start, start + factorial(size - before - 1)))
    return out


def audit(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes at each step of every order, from counts by ``part`` and ``mask``.

    Returns a row for each part, ``filter_order`` and ``step``: documents ``kept`` after the step and
    ``removed`` by it, ``redundant`` (they fail the filter but went earlier), ``unique_fails`` (they fail no
    other filter), the good and toxic ones among those removed, and ``shapley``, all that the filter removes
    over all orders. Counts are added at the start of a rank interval and taken off at its end; a running
    sum over the ranks gives every order's totals. The work depends on parts and masks, not on documents.
    """
    spark = masks.sparkSession
    names = ["".join(order) for order in permutations(filters)]
    rounds = spark.createDataFrame(
        [(rank, name, at + 1, letter, 1 << filters.index(letter))
         for rank, name in enumerate(names) for at, letter in enumerate(name)],
        "rank int, filter_order string, step int, letter string, bit int",
    )
    intervals = spark.createDataFrame(removal_intervals(filters), "mask int, step int, start int, end int")
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (
        masks.join(F.broadcast(intervals), "mask").select("part", "step", ends.alias("e"), *MEASURES)
        .groupBy("part", "step", F.col("e.rank").alias("rank"))
        .agg(*[F.sum(F.col(m) * F.col("e.sign")).alias(m) for m in MEASURES])
    )
    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("n")).otherwise(0)) for i in range(len(filters))]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(filters))]
    parts = masks.groupBy("part").agg(F.sum("n").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))

    running = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    place = F.instr(F.lit(filters), F.col("letter"))
    return (
        parts.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
        .join(F.broadcast(rounds), "rank").join(changes, ["part", "step", "rank"], "left").na.fill(0, MEASURES)
        .withColumns({m: F.sum(m).over(running) for m in MEASURES})
        .select(
            "part", "filter_order", "step",
            (F.col("total") - F.sum("n").over(so_far)).alias("kept"),
            F.col("n").alias("removed"),
            (F.get("fails", place - 1) - F.col("n")).alias("redundant"),
            F.get("alone", place - 1).alias("unique_fails"),
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            F.sum("n").over(Window.partitionBy("part", "letter")).alias("shapley"),
        )
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, for each source."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return audit(failure_masks(docs, labels))

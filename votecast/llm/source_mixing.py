"""Interleave sources so that the corpus follows target weights at every point, by Pfair scheduling."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votecast.session import read_table

#: Characters of a block, the unit that is scheduled.
BLOCK_CHARS = 1 << 16
#: Blocks of a schedule, which one process makes; a larger corpus has larger blocks.
MAX_BLOCKS = 1 << 21
#: Blocks whose slots are in one row of the schedule.
ROW_BLOCKS = 1024
#: Documents of a source that are numbered together, about.
BUCKET_DOCS = 1000


def schedule(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The slot of every block, source after source, by Pfair scheduling.

    In an even flow, all sources with blocks left advance at once, by their weights. A block is released in
    the slot in which the flow begins it and due when the flow has passed it: at k / w and (k + 1) / w for
    a source of share w, as long as no source has run out. Each slot goes to the released block that is due
    first, so that no source is ever a whole block ahead of the flow or behind it.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    ended, done = ends[order], np.append(0, np.cumsum(blocks[order]))
    rate = np.cumsum(weights[order][::-1])[::-1]

    def slots_at(time: np.ndarray) -> np.ndarray:
        """Blocks that the flow has passed at a time; rounded, as sums of shares are not exact."""
        over = np.searchsorted(ended, time)
        return np.round(done[over] + time * rate[over], 6)

    owner = np.repeat(np.arange(len(blocks)), blocks)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(slots_at(k / weights[owner]))
    by_due = np.argsort(np.ceil(slots_at((k + 1) / weights[owner])), kind="stable")
    rank = np.empty_like(by_due)
    rank[by_due] = np.arange(len(by_due))
    by_release = np.argsort(release, kind="stable")
    waiting = zip(release[by_release].tolist(), rank[by_release].tolist())
    following = next(waiting, None)
    ready: list[int] = []
    slots = np.empty_like(by_due)
    for slot in range(len(slots)):
        while following and (following[0] <= slot or not ready):
            heapq.heappush(ready, following[1])
            following = next(waiting, None)
        slots[by_due[heapq.heappop(ready)]] = slot
    return slots


def _placed(docs: DataFrame, size: Column, weights: Mapping[str, float] | None, block_chars: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, so that no column name can clash, and its place in the mix."""
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)).cast("long").alias("size"), F.xxhash64("doc_id").alias("hash"), "doc_id",
    )
    totals = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("chars")).orderBy("source").collect()
    block_chars = max(block_chars, -(-sum(row.chars for row in totals) // MAX_BLOCKS))
    target = [max(weights.get(row.source, 0.0), 1e-9) if weights else row.chars**0.5 for row in totals]
    blocks = np.array([-(-row.chars // block_chars) for row in totals], dtype=np.int64)
    given = np.split(schedule(blocks, np.array(target, dtype=np.float64)), np.cumsum(blocks)[:-1]) if totals else []
    rows = [(row.source, at // ROW_BLOCKS, own[at : at + ROW_BLOCKS]) for row, own in zip(totals, given) for at in range(0, len(own), ROW_BLOCKS)]
    columns = zip(("source", "part", "slots"), zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), pa.list_(pa.int64())))
    plan = F.broadcast(spark.createDataFrame(pa.table({name: pa.array(values, kind) for name, values, kind in columns})))
    buckets = F.broadcast(spark.createDataFrame([(row.source, row.n // BUCKET_DOCS + 1) for row in totals], "source string, buckets long"))

    dealt = sized.join(buckets, "source").withColumn("bucket", F.pmod("hash", "buckets")).drop("buckets")
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("source", "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(before, ["source", "bucket"])
        .withColumn("mix_start", F.col("before") + F.col("inside"))
        .withColumn("mix_block", F.floor(F.col("mix_start") / block_chars))
        .withColumn("part", F.floor(F.col("mix_block") / ROW_BLOCKS))
    )
    slot = F.get("slots", F.pmod("mix_block", F.lit(ROW_BLOCKS)).cast("int")).alias("mix_slot")
    return placed.join(plan, ["source", "part"]).select("row", "mix_block", slot, "mix_start")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every row of ``docs`` its place in a mix of its sources by target weights.

    ``docs`` needs ``doc_id``, ``source`` and ``mix_chars``, the size of each row. All columns stay, and
    ``mix_block``, ``mix_slot`` and ``mix_start`` are added (input columns of these names are replaced). In the
    order of ``mix_slot, mix_start`` every source keeps within a block of its share until it runs out; then the
    others share its weight. No row is dropped or repeated. Without ``weights``, a source weighs the square root
    of its size, so that small sources come up more than their size gives them.

    Within a source, documents are shuffled by a hash of ``doc_id`` and cut into blocks of ``block_chars``.
    Null sources form one source. A document longer than a block fills several. Sources that ``weights`` does
    not name, or names with 0, weigh as little as can be. An empty table gives no rows.

    The Spark driver makes the schedule, a number for each block. So that its size is bounded, a corpus of more
    than ``MAX_BLOCKS`` such blocks is cut into that many larger ones.
    """
    places = ["mix_block", "mix_slot", "mix_start"]
    return _placed(docs, F.col("mix_chars"), weights, block_chars).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in places], *places
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a training order that gives small sources more weight."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs.select("doc_id", "source", F.char_length("text").alias("mix_chars")))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, sorted across partitions by their place in the mix."""
    mixed = _placed(docs, F.char_length("text"), None, BLOCK_CHARS)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(parts, "mix_slot", "mix_start").sortWithinPartitions("mix_slot", "mix_start").select("row.*")

"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.components import connected_components
from votecast.llm.texts import stored, text_slices
from votecast.session import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: Fingerprints in a bucket that are compared pair by pair; larger buckets are linked by shared neighbours.
PAIRWISE_BUCKET = 64


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer words than a
    shingle has one shingle: all its words.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxhash.xxh64_intdigest(gram, 42) for gram in map(b" ".join, grams)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``bits`` of each row's text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = [fingerprint(text or "", shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))], names=["doc_id", "bits"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, bits long")


def _segments(max_distance: int) -> list[int]:
    """Bit masks of the ring's segments: 2 * max_distance + 1, so that a chain of two must be equal."""
    edges = np.linspace(0, 64, 2 * max_distance + 2).round().astype(int).tolist()
    masks = [((1 << end) - 1) ^ ((1 << start) - 1) for start, end in zip(edges, edges[1:])]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _chain_holds(difference: Column, segments: list[int], start: int, max_distance: int) -> Column:
    """Whether the chain from ``start`` keeps its budget: of l segments, l / m of the allowed distance."""
    m, mask, tests = len(segments), 0, []
    for length in range(1, m + 1):
        mask |= segments[(start + length - 1) % m]
        tests.append(F.bit_count(difference.bitwiseAND(F.lit(mask))) <= max_distance * length // m)
    return reduce(Column.__and__, tests)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` at ``max_distance`` (1 or 2) bits or fewer.

    The 64 bits form a ring of segments. If two fingerprints differ in d bits or fewer, then from
    some segment on every chain of l segments differs in l * d / m bits or fewer (the pigeonring
    principle), so its first two segments are equal. Those two are the bucket key. Within a bucket
    pairs must pass the budgets of all longer chains, then the full distance.

    A bucket of over ``PAIRWISE_BUCKET`` fingerprints would have too many pairs. Its members are
    linked without pairs: two fingerprints are within 2 bits just if they share a neighbour at 1 bit
    or fewer, so each is sent to its 65 neighbours, and all that meet there (65 at most) are linked to
    the smallest. For a distance of 1, only a fingerprint itself is linked with its neighbours.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    segments = _segments(max_distance)
    m = len(segments)
    keys = [
        F.struct(F.lit(i).alias("start"), F.col("bits").bitwiseAND(F.lit(segments[i] | segments[(i + 1) % m])).alias("key"))
        for i in range(m)
    ]
    rows = prints.select("bits", F.explode(F.array(*keys)).alias("k")).select("bits", "k.start", "k.key")
    sizes = rows.groupBy("start", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, ["start", "key"]), "simhash-buckets")

    cold = shared.where(F.col("size") <= PAIRWISE_BUCKET)
    left = cold.select("start", "key", F.col("bits").alias("a"))
    right = cold.select(F.col("start").alias("start_b"), F.col("key").alias("key_b"), F.col("bits").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in range(m):
        chain = F.when(F.col("start") == i, _chain_holds(difference, segments, i, max_distance)).otherwise(chain)
    pairs = left.join(
        right,
        (F.col("start") == F.col("start_b")) & (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b"))
        & chain & (F.bit_count(difference) <= max_distance),
    ).select("a", "b")

    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    hot = shared.where(F.col("size") > PAIRWISE_BUCKET).select("bits").distinct()
    near = hot.select("bits", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip")).select(
        F.col("bits").bitwiseXOR(F.col("flip")).alias("centre"), "bits", (F.col("flip") == 0).alias("own")
    )
    if max_distance == 1:
        meet = near.groupBy("centre").agg(F.collect_list("bits").alias("all"), F.max("own").alias("own")).where("own")
        starred = meet.select(F.col("centre").alias("a"), F.explode("all").alias("b"))
    else:
        meet = near.groupBy("centre").agg(F.collect_list("bits").alias("all")).where(F.size("all") > 1)
        starred = meet.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    return pairs.unionByName(starred.where("a != b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Equal fingerprints are linked, so empty
    texts form a group. Rows without ``doc_id`` take part, but never name a group unless all its
    rows lack one. An empty table gives no rows; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(prints.select("bits"), max_distance))
    rooted = prints.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, to see which pages repeat with small edits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat a ``doc_id`` stay or go together. Rows without one cannot be told apart and all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    groups = simhash_groups(named)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return named.join(firsts.distinct(), "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id IS NULL"))

"""Exact deduplication of a new batch of documents against a snapshot that no longer changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.fuse_filter import FuseFilter
from votecast.llm.texts import stored
from votecast.session import read_table

#: Digests for which one filter is built, about 600 KB.
FILTER_KEYS = 250_000
FILTER = "shard long, seed long, segment long, segments long, prints binary"


def _normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), " \t\n\x0b\x0c\r", "")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the original's ``n_chars``, ``text_sha256`` and the 64-bit ``digest`` of each row."""
    text = _normalised(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(text, 256).alias("text_sha256"),
        F.xxhash64(text).alias("digest"),
    )


def build_filters(keys: DataFrame, shards: int) -> DataFrame:
    """Binary-fuse filters of the distinct ``digest`` values of a snapshot, one for each shard of them."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        built = FuseFilter.build(group["digest"].to_numpy().view(np.uint64))
        row = (int(group["shard"].iloc[0]), built.seed, built.segment, built.segments, built.prints.tobytes())
        return pd.DataFrame([row], columns=["shard", "seed", "segment", "segments", "prints"])

    return keys.select("digest", _shard(shards)).groupBy("shard").applyInPandas(build, FILTER)


def screen(keys: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Those of the distinct ``digest`` values that the snapshot may hold."""

    def probe(group: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if group.empty or found.empty:
            return pd.DataFrame({"digest": np.zeros(0, dtype=np.int64)})
        row = found.iloc[0]
        built = FuseFilter(int(row["seed"]), int(row["segment"]), int(row["segments"]), np.frombuffer(row["prints"], dtype=np.uint16))
        return group.loc[built.may_contain(group["digest"].to_numpy().view(np.uint64)), ["digest"]]

    return keys.select("digest", _shard(shards)).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(probe, "digest long")


def _shard(shards: int) -> Column:
    return F.pmod(F.shiftright("digest", 7), F.lit(shards)).cast("long").alias("shard")


def deduplicate(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Group equal texts of a snapshot and a new batch, and choose the row of each group that stays.

    Texts are equal if they are identical without ASCII white space. The row with the most characters in
    its original text stays, of equals the one with the smallest ``doc_id`` (rows without one come last).

    The snapshot's digests are put into static filters. A digest of the batch that passes is joined with
    the snapshot's buckets; one that does not can only repeat within the batch, where it is grouped. Texts
    are read again only for digests found twice, and grouped by their bytes. Copies are combined before
    each shuffle, so that a text with very many copies burdens no task.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of both tables. Null texts
    count as empty, which all equal each other. Rows that repeat a ``doc_id`` share its ``kept`` mark if
    their texts are equal. Either table may be empty; other columns are ignored.
    """
    old, new = stored(digests(snapshot), "snapshot"), stored(digests(batch), "batch")
    old_keys = old.groupBy("digest").agg(F.count("*").alias("n"))
    new_keys = new.groupBy("digest").agg(F.count("*").alias("n"))
    shards = old.count() // FILTER_KEYS + 1
    maybe = screen(new_keys, build_filters(old_keys, shards), shards)
    across = maybe.join(old_keys, "digest", "left_semi")
    twice = old_keys.where("n > 1").select("digest").unionByName(new_keys.where("n > 1").select("digest")).unionByName(across).distinct()

    texts = snapshot.select("doc_id", "text").unionByName(batch.select("doc_id", "text"))
    bytes_of = _normalised(F.col("text"))
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order"))).alias("best")
    groups = (
        digests_and_bytes(texts, bytes_of).join(twice, "digest", "left_semi")
        .groupBy("text_sha256", "bytes").agg(best, F.count("*").alias("group_size"))
        .select("text_sha256", (-F.col("best.order")).alias("keep_id"), "group_size")
    )
    rows = old.unionByName(new).join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def digests_and_bytes(texts: DataFrame, bytes_of: Column) -> DataFrame:
    return texts.select(
        F.col("doc_id").cast("long"), F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(bytes_of, 256).alias("text_sha256"), F.xxhash64(bytes_of).alias("digest"), bytes_of.alias("bytes"),
    )


def _halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as a snapshot and a batch of equal size, by a hash of their ids."""
    old = F.coalesce(F.xxhash64("doc_id") % 2 == 0, F.lit(True))
    return docs.where(old), docs.where(~old)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat others exactly, with half of them as snapshot and half as new batch."""
    return deduplicate(*_halves(read_table(spark, tables_dir, "documents")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with its columns.

    Rows that repeat a ``doc_id`` stay or go together. Rows without one cannot be told apart and all stay.
    """
    named = docs.where("doc_id IS NOT NULL")
    kept = deduplicate(*_halves(named)).where("kept").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id IS NULL"))

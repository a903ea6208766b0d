"""The tree of shared beginnings of conversations, from fingerprints that can be put together.

A sequence of turns has the fingerprint ``x1 + x2 * B + x3 * B**2 + ...`` modulo 2**64 for a fixed odd ``B``,
with ``x`` taken from each turn's digest. Fingerprints form a monoid: that of two sequences on end is
``first + B**len(first) * second``. So when a conversation opens with turns of another one, all its prefixes
are fingerprinted from the stored prefixes of both, and no text is put together or read again. Two such
fingerprints with different ``B`` are kept. Turns of one node must also agree in the half of their digests
that the fingerprints do not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votecast.llm.texts import powers, stored
from votecast.operators.small_tables import join_keyed

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Turns whose numbers agree but for the remainder by this stay in one task; longer conversations are cut.
STRETCH = 4096
NODE = ["depth", "f1", "f2"]
_PREFIXES = ["part", "conv_id", "base_id", "head", "position", "f1", "f2", "chars_so_far", "chars", "r1", "r2"]


def _sequence(lane: int, x: np.ndarray, starts: np.ndarray, before: int, turns_before: int) -> np.ndarray:
    """Prefix fingerprints of runs of turns that begin at ``starts``; the first run goes on from ``before``."""
    length = len(x)
    first = np.repeat(starts, np.diff([*starts, length]))
    sums = np.cumsum(x * powers(BASES[lane], length)[np.arange(length) - first])
    out = sums - np.where(first > 0, sums[first - 1], np.uint64(0))
    goes_on = first == 0
    out[goes_on] = out[goes_on] * np.uint64(pow(BASES[lane], turns_before, 1 << 64)) + np.uint64(before)
    return out


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of sorted conversations and fingerprint all their prefixes."""
    part, current, last = TaskContext.get().partitionId(), None, (0, 0, 0, 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        conv_id = batch.column("conv_id").to_numpy()
        chars = batch.column("chars").to_numpy()
        words = np.frombuffer(b"".join(batch.column("digest").to_pylist()), dtype=np.uint64).reshape(-1, 4)
        starts = np.concatenate([[0], np.flatnonzero(np.diff(conv_id)) + 1])
        position, f1, f2, so_far = last if conv_id[0] == current else (0, 0, 0, 0)
        first = np.repeat(starts, np.diff([*starts, len(conv_id)]))
        goes_on = first == 0
        positions = np.arange(len(conv_id)) - first + 1 + np.where(goes_on, position, 0)
        sums = np.cumsum(chars)
        sums = sums - np.where(first > 0, sums[first - 1], 0) + np.where(goes_on, so_far, 0)
        prints = [_sequence(lane, words[:, lane], starts, old, position) for lane, old in enumerate((f1, f2))]
        current, last = conv_id[-1], (int(positions[-1]), int(prints[0][-1]), int(prints[1][-1]), int(sums[-1]))
        columns = [np.full(len(conv_id), part), conv_id, batch.column("base_id"), batch.column("head"), positions,
                   *[p.view(np.int64) for p in prints], sums, chars, *[words[:, i].copy().view(np.int64) for i in (2, 3)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _PREFIXES)


def _carried(prefixes: DataFrame) -> dict[int, tuple]:
    """For each partition that begins inside a conversation: that conversation and its state up to there.

    One row for each partition comes to the Spark driver.
    """
    state = F.struct("conv_id", "position", "f1", "f2", "chars_so_far")
    ends = prefixes.groupBy("part").agg(F.max(state).alias("end"), F.min("conv_id").alias("first")).orderBy("part").collect()
    carried, before = {}, None
    for row in ends:
        if before and before[0] == row["first"]:
            carried[row["part"]] = before
        conv_id, *end = row["end"]
        before = (conv_id, *_joined(before[1:], end)) if before and before[0] == conv_id else (conv_id, *end)
    return carried


def _joined(first: tuple, second: Iterable[int]) -> tuple:
    """The state of two sequences on end: turns, both fingerprints and characters."""
    (n, f1, f2, chars), (m, g1, g2, more) = first, second
    signed = [((f + pow(base, n, 1 << 64) * g + (1 << 63)) % (1 << 64)) - (1 << 63) for base, f, g in zip(BASES, (f1, f2), (g1, g2))]
    return (n + m, *signed, chars + more)


def prefixes_of(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Each turn's ``position`` from 1, and fingerprints and characters of its conversation up to there."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "turn", "digest"]
    narrow = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("base_id").cast("long"),
        F.coalesce(F.col("head").cast("long"), F.lit(0)).alias("head"), F.char_length(text).cast("long").alias("chars"),
        F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
    )
    schema = ", ".join(f"{name} long" for name in _PREFIXES)
    by_range = narrow.repartitionByRange("conv_id", F.floor(F.col("turn") / stretch)).sortWithinPartitions(*order)
    prefixes = stored(by_range.mapInArrow(_scan, schema), "prefixes")
    carried = _carried(prefixes)
    if not carried:
        return prefixes

    def resume(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["position", "f1", "f2", "chars_so_far"]
        for rows in batches:
            for part, (conv_id, *before) in carried.items():
                mine = ((rows["part"] == part) & (rows["conv_id"] == conv_id)).to_numpy()
                if mine.any():
                    rows.loc[mine, names] = [_joined(tuple(before), row) for row in rows.loc[mine, names].itertuples(index=False)]
            yield rows

    cut = F.struct("part", "conv_id").isin([F.struct(F.lit(p).cast("long"), F.lit(c[0]).cast("long")) for p, c in carried.items()])
    return prefixes.where(~cut).unionByName(prefixes.where(cut).mapInPandas(resume, schema))


def _moved(lane: int):
    """The fingerprint of a prefix whose first ``skipped`` turns give way to ``skipped - back`` other ones."""
    inverse = pow(BASES[lane], -1, 1 << 64)

    @F.pandas_udf("long")
    def moved(whole: pd.Series, skipped: pd.Series, opening: pd.Series, back: pd.Series) -> pd.Series:
        whole, skipped, opening = (s.to_numpy().view(np.uint64) for s in (whole, skipped, opening))
        return pd.Series((opening + powers(inverse, int(back.max()))[back.to_numpy()] * (whole - skipped)).view(np.int64))

    return moved


def rebuilt_paths(turns: DataFrame, stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """``(conversations, path)`` after the first ``head`` turns are replaced by those of ``base_id``.

    ``conversations`` has each ``conv_id`` and its new ``length``; ``path`` has its prefixes from depth 1 on.
    """
    prefixes = prefixes_of(turns, stretch)
    at_head = {f"own_{c}": F.max(F.when(F.col("position") == F.col("head"), F.col(c))) for c in ("f1", "f2", "chars_so_far")}
    conversations = stored(prefixes.groupBy("conv_id").agg(
        F.max("position").alias("turns"), F.max("base_id").alias("base_id"), F.max("head").alias("head"),
        *[column.alias(name) for name, column in at_head.items()],
    ), "conversations")
    reach = conversations.where("head > 0").groupBy(F.col("base_id").alias("conv_id")).agg(F.max("head").alias("reach"))
    step = F.struct(F.col("position").alias("depth"), "f1", "f2", "chars_so_far", "chars", "r1", "r2")
    heads = (
        prefixes.drop("base_id").join(reach, "conv_id").where("position <= reach")
        .groupBy(F.col("conv_id").alias("base_id")).agg(F.sort_array(F.collect_list(step)).alias("opening"))
    )
    plan = join_keyed(conversations, heads, ["base_id"], "left", ["conv_id"]).withColumn(
        "opening", F.expr("IF(head > 0 AND opening IS NOT NULL, slice(opening, 1, CAST(head AS INT)), array())")
    ).withColumn("taken", F.size("opening").cast("long")).withColumn("length", F.expr("taken + greatest(turns - head, 0)"))
    plan = stored(plan, "plan")
    borrowed = plan.select("conv_id", "length", F.inline("opening"))

    rest = plan.where("turns > head").select(
        "conv_id", "length", "taken", *at_head, *[F.get("opening", F.size("opening") - 1)[c].alias(f"new_{c}") for c in ("f1", "f2", "chars_so_far")]
    ).na.fill(0)
    own = join_keyed(prefixes.where("position > head"), rest, ["conv_id"], "inner", ["position"])
    back = F.col("head") - F.col("taken")
    own = own.select(
        "conv_id", "length", (F.col("position") - back).alias("depth"),
        *[_moved(lane)(name, f"own_{name}", f"new_{name}", back).alias(name) for lane, name in enumerate(("f1", "f2"))],
        F.expr("chars_so_far - own_chars_so_far + new_chars_so_far").alias("chars_so_far"), "chars", "r1", "r2",
    )
    return plan.select("conv_id", "length"), stored(borrowed.unionByName(own), "path")


def prefix_tree(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """A row for each distinct beginning of the given conversations, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id, turn, role, text, base_id, head``: the first ``head`` turns of a conversation are
    replaced by those of ``base_id`` (all it has if fewer, none if it does not exist; null ``head``: 0). Both
    must be the same in all rows of a conversation. Turns are ordered by ``turn`` (null first), of equals by
    digest. Null roles and texts count as empty, repeated rows as turns of their own. Rows without
    ``conv_id`` are left out, other columns ignored. Without conversations there are no rows.

    Returns for each node: ``conv_id``, the smallest of its ``n_convs`` conversations; the parent's ``conv_id``;
    children; leaves below it (itself included); ``saved_tokens``, the characters that its subtree holds once
    instead of once for each conversation; and the digest of the ids of conversations that end there.

    A conversation shares its way down to some depth with smaller ids (``joint``), and is the smallest of each
    node below. So ids, children, leaves and savings are sums over the conversations of a node, without a walk
    through the tree. Nodes with very many conversations, and very long conversations, are spread over tasks.
    """
    conversations, path = rebuilt_paths(turns, stretch)
    root, longest = conversations.agg(F.min("conv_id"), F.max("length")).first()
    same = F.expr("min(r1) = max(r1) AND min(r2) = max(r2)")
    nodes = path.groupBy(*NODE).agg(
        F.when(same, F.min("conv_id")).otherwise(F.raise_error(F.lit("different turns share a fingerprint")).cast("long")).alias("smallest"),
        F.count("*").alias("members"), F.max("length").alias("deepest"),
    ).where("members > 1").drop("members")
    shared = stored(join_keyed(path.select("conv_id", "length", "chars_so_far", *NODE), nodes, NODE, "inner", ["conv_id"]), "shared")

    def largest(column: str) -> Column:
        return F.max(F.when(F.col("smallest") < F.col("conv_id"), F.col(column)))

    places = shared.groupBy("conv_id").agg(
        largest("depth").alias("joint"), largest("smallest").alias("joined"), largest("chars_so_far").alias("joint_chars"),
        F.max(F.expr("depth = length AND (smallest < conv_id OR deepest > depth)")).alias("passed"),
    )
    is_root = F.col("conv_id") == F.lit(root)
    top = conversations.selectExpr("conv_id", "length", "0L AS depth", "0L AS f1", "0L AS f2", "0L AS chars_so_far", "0L AS chars")
    rows = join_keyed(path.select(*top.columns).unionByName(top), places, ["conv_id"], "left", ["depth"]).withColumns({
        "joint": F.when(is_root, -1).otherwise(F.coalesce("joint", F.lit(0))),
        "joined": F.when(~is_root, F.coalesce("joined", F.lit(root))),
        "joint_chars": F.coalesce("joint_chars", F.lit(0)),
        "passed": F.coalesce("passed", F.lit(False)) | (F.col("length") == 0) & F.lit(bool(longest)),
    })
    tree = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.expr("CASE WHEN depth > joint + 1 THEN conv_id WHEN depth = joint + 1 THEN joined END")).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.expr("count_if(joint <= depth AND length > depth)").alias("n_children"),
        F.expr("count_if(length > joint AND NOT passed)").alias("n_leaves"),
        F.sum(F.expr("IF(depth <= joint, joint_chars - chars_so_far + chars, 0)")).alias("saved_tokens"),
        F.expr("count_if(length = depth)").alias("ends"),
        F.min(F.expr("IF(length = depth, conv_id, NULL)")).alias("end"),
    )
    ends = shared.where("depth = length").select(*NODE, "conv_id").unionByName(top.where("length = 0").select(*NODE, "conv_id"))
    digest = F.when(F.col("ends") < 2, F.sha2(F.coalesce(F.col("end").cast("string"), F.lit("")), 256)).otherwise(F.col("digest"))
    return tree.join(_digests_of_ids(ends), NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", digest.alias("ends_sha256"),
    )


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 digest of its ids in order, which pass one by one."""

    def digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby(NODE, sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if key == node:
                    state.update(b"," + text)
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(text)
            yield pd.DataFrame(done, columns=[*NODE, "digest"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "digest"])

    return ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(digests, "depth long, f1 long, f2 long, digest string")

"""Remove passages that repeat earlier text, within a document or across documents."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.texts import mix, powers, span_hashes, stored, text_buffer, text_slices, words
from votecast.session import read_table

WINDOW_WORDS = 20
#: Words of the short runs of which each window's smallest hash is its anchor.
ANCHOR_WORDS = 6
SPANS = "array<struct<start:long,end:long>>"
#: Bases of the polynomial hashes; two independent ones make collisions of windows negligible.
BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def _rolling(values: np.ndarray, length: int, base: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values."""
    count = max(0, len(values) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i, factor in enumerate(powers(base, length)[:length]):
        total += values[i : i + count] * factor
    return mix(total)


def _sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest (``pick``) of each run of ``length`` consecutive values."""
    width = 1
    while width * 2 <= length:
        values, width = pick(values[:-width], values[width:]), width * 2
    return pick(values[: len(values) - (length - width)], values[length - width :]) if length > width else values


class Windows:
    """The windows of a batch of texts: their hashes, anchors, and whether each lies in one text."""

    def __init__(self, column: pa.Array, window: int):
        data, offsets = text_buffer(column)
        starts, ends, self.doc = words(data, offsets)
        self.first_word = np.searchsorted(self.doc, np.arange(len(column) + 1))
        self.hashes = span_hashes(data, starts, ends, BASE)
        self.second = span_hashes(data, starts, ends, SECOND_BASE)
        self.window = window

    def whole(self) -> np.ndarray:
        """Whether the window that begins at each word, where one can, lies in one text."""
        return self.doc[: 1 - self.window] == self.doc[self.window - 1 :] if len(self.doc) >= self.window else np.zeros(0, bool)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of each window that can begin at a word, and the hash of each short run."""
        if len(self.doc) < self.window:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        runs = _rolling(self.hashes, ANCHOR_WORDS, BASE)
        return _sliding(runs, self.window - ANCHOR_WORDS + 1, np.minimum), runs

    def anchor_places(self) -> tuple[np.ndarray, np.ndarray]:
        """Every word at which a run begins that is the anchor of some window, and the run's hash."""
        anchors, runs = self.anchors()
        if not len(runs):
            return np.zeros(0, np.int64), runs
        span = self.window - ANCHOR_WORDS
        of_window = np.zeros(len(runs) + span, dtype=np.uint64)
        of_window[span : span + len(anchors)] = np.where(self.whole(), anchors, np.uint64(0))
        at = np.flatnonzero((runs == _sliding(of_window, span + 1, np.maximum)) & (runs > 0))
        return at, runs[at]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _summaries(texts: DataFrame, window: int) -> DataFrame:
    """Each text's word count, the hash and digest of all its words, and its anchors at every place that has one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen = Windows(batch.column("text"), window)
            begin, end = seen.first_word[:-1], seen.first_word[1:]
            places, hashes = seen.anchor_places()
            edges = np.searchsorted(places, seen.first_word).astype(np.int32)
            kept = [hashlib.sha256(b" ".join((text or "").encode().split())).hexdigest() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(end - begin),
                    _signed(span_hashes(seen.hashes, begin, end, BASE)),
                    _signed(span_hashes(seen.second, begin, end, SECOND_BASE)),
                    pa.array(kept, pa.string()),
                    pa.ListArray.from_arrays(pa.array(edges), _signed(hashes)),
                ],
                names=["doc_id", "n_words", "low", "high", "kept_sha256", "anchors"],
            )

    return texts.mapInArrow(run, "doc_id long, n_words long, low long, high long, kept_sha256 string, anchors array<long>")


def _window_rows(texts: DataFrame, window: int) -> DataFrame:
    """Windows whose anchor is in the row's ``anchors``; ``again``: the same text has it earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen = Windows(batch.column("text"), window)
            wanted = batch.column("anchors").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            at = np.flatnonzero(seen.whole() & np.isin(seen.anchors()[0], wanted))
            low = _rolling(seen.hashes, window, BASE)[at]
            high = (_rolling(seen.second, window, SECOND_BASE)[at] >> np.uint64(32)).astype(np.uint32)
            doc = seen.doc[at]
            order = np.lexsort((at, high, low, doc))
            same = np.zeros(len(at), dtype=bool)
            same[1:] = np.all([x[order][1:] == x[order][:-1] for x in (doc, low, high)], axis=0)
            again = np.zeros(len(at), dtype=bool)
            again[order] = same
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids[doc], pa.int64()), pa.array(at - seen.first_word[doc]), _signed(low), pa.array(high.view(np.int32)), pa.array(again)],
                names=["doc_id", "start", "low", "high", "again"],
            )

    return texts.mapInArrow(run, "doc_id long, start long, low long, high int, again boolean")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """Remove the words that the windows beginning at the row's ``starts`` cover."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans, digests = [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                tokens = text.encode().split()
                edge = np.zeros(len(tokens) + 1, dtype=np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, np.array(starts) + window, -1)
                covered = np.cumsum(edge) > 0
                change = np.flatnonzero(np.diff(covered, prepend=False)).tolist()
                spans.append([{"start": start, "end": end} for start, end in zip(change[::2], change[1::2])])
                digests.append(hashlib.sha256(b" ".join([tokens[i] for i in np.flatnonzero(~covered[:-1])])).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span), pa.array(digests, pa.string())], names=["doc_id", "cut", "cut_sha256"])

    return texts.mapInArrow(run, f"doc_id long, cut {SPANS}, cut_sha256 string")


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the same document. All
    runs are judged on the texts as given. Steps:

    1. Of documents with equal words the first stays; the others, if long enough, go whole.
    2. Each window's anchor is the smallest hash among its runs of six words. Equal windows have equal
       anchors, so only windows whose anchor occurs at two places or more can repeat.
    3. Those windows are grouped by a 96-bit hash. One is removed if its first document comes earlier,
       or if its own document has it further ahead.

    Counts are combined before each shuffle and then joined, so that a passage in very many documents
    is never gathered in one task, and only texts with such windows are read again.

    Returns a row for each row of ``docs``: ``doc_id, n_words``, the ``removed`` spans of words (from 0,
    end exclusive), ``n_removed``, and ``kept_sha256`` of the other words joined by spaces. ``doc_id`` must
    be unique; a row without one keeps its text and is no source for others. A null text counts as empty,
    a text shorter than the window is kept, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sums = stored(_summaries(texts, window), "passages")
    able = sums.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    keys = ["low", "high", "n_words"]
    first = stored(able.groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "first")
    copies = stored(able.select("doc_id", *keys).join(first, keys).where("doc_id > first_id").select("doc_id"), "copies")

    anchors = able.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    repeated = stored(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    wanted = anchors.join(repeated, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    suspects = stored(texts.join(wanted, "doc_id"), "suspects")

    windows = _window_rows(suspects, window)
    spread = windows.groupBy("low", "high").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    earliest = stored(spread.where("first_id < last_id").drop("last_id"), "windows")
    later = windows.join(earliest, ["low", "high"], "left").where(F.col("again") | (F.col("doc_id") > F.col("first_id")))
    cuts = _cut(suspects.drop("anchors").join(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "doc_id"), window)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    joined = sums.drop("anchors").join(copies.withColumn("copy", F.lit(True)), "doc_id", "left").join(cuts, "doc_id", "left")
    found = joined.select(
        "doc_id", "n_words", F.when(F.col("copy"), whole).otherwise(F.coalesce("cut", F.array().cast(SPANS))).alias("removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "kept_sha256")).alias("kept_sha256"),
    )
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", "removed", length.alias("n_removed"), "kept_sha256")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages, and the digest of what is left."""
    return find_repeated_passages(read_table(spark, tables_dir, "documents")).drop("removed")

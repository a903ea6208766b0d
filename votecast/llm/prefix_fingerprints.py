"""Document fingerprints from prefix polynomial hashes, which compare any two spans of text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.texts import mix, text_slices
from votecast.session import read_table

#: Two primes under 2**31, so that products fit 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)
#: Code points of the spans that a fingerprint samples, and the number of spans that it keeps.
SPAN, KEPT = 16, 32


@lru_cache(maxsize=32)
def _powers(base: int, prime: int, log_length: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    step = base % prime
    for _ in range(log_length):
        out = np.concatenate([out, out * np.uint64(step) % np.uint64(prime)])
        step = step * step % prime
    return out


class PrefixHashes:
    """Prefix hashes of one text, by code points.

    ``span`` gives a 62-bit hash that is equal for equal spans wherever they lie, also in another text.
    """

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.log = max(self.length, 1).bit_length()
        self.sums = []
        for base, prime in zip(BASES, PRIMES):
            sums = np.zeros(self.length + 1, dtype=np.uint64)
            np.cumsum(points * _powers(base, prime, self.log)[: self.length] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` code points, in order."""
        return self._hash(slice(0, self.length - length + 1), slice(length, self.length + 1))

    def span(self, start: int, end: int) -> int:
        return int(self._hash(slice(start, start + 1), slice(end, end + 1))[0])

    def _hash(self, starts: slice, ends: slice) -> np.ndarray:
        low, high = (
            (sums[ends] - sums[starts]) % np.uint64(prime) * _powers(pow(base, -1, prime), prime, self.log)[starts] % np.uint64(prime)
            for base, prime, sums in zip(BASES, PRIMES, self.sums)
        )
        return high << np.uint64(31) | low

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal text from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """The smallest distinct mixed hashes (32 bits each) of the text's spans; none for an empty text."""
    if not hashes.length:
        return np.zeros(0, dtype=np.uint32)
    values = (mix(hashes.spans(min(SPAN, hashes.length))) >> np.uint64(32)).astype(np.uint32)
    take = 2 * KEPT
    while take < len(values):
        least = np.unique(np.partition(values, take)[:take])
        if len(least) >= KEPT:
            return least[:KEPT]
        take *= 4
    return np.unique(values)[:KEPT]


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Estimated share of text that two sketched texts have in common, from 0 to 1."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    union = np.union1d(left, right)[: max(len(left), len(right))]
    both = np.intersect1d(left, right)
    shared = np.isin(union, both).sum() / len(union)
    return float(2 * shared / (1 + shared))


def fingerprint(hashes: PrefixHashes, kept: np.ndarray) -> str:
    """The whole text's hash, which tells unequal texts apart, and its sketch, both in hexadecimal."""
    return f"{hashes.span(0, hashes.length):016x}" + kept.astype(">u4").tobytes().hex()


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, common_start long"
)


def fingerprint_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint each text and an edited form of it, and tell how alike they are.

    The edited form ends with the beginning of the next document: the last half of the code points,
    rounded down, is replaced by as many from the next document, or all if it has fewer. Documents
    follow each other by descending ``doc_id``; the first follows the last.

    A fingerprint holds a hash of the whole text and the smallest hashes of its 16-character spans, in
    hexadecimal. Equal texts have equal fingerprints. ``near_edited`` and ``near_next`` estimate
    the share of text in common with the edited form and with the next document; ``common_start`` is
    the length of the longest common beginning with the next document.

    ``doc_id`` must be unique; rows without one are left out. Null texts count as empty. A single document
    follows itself. An empty table gives no rows. Documents are dealt to ``ranges`` of ids (by default
    as many as there are shuffle partitions), and only the first document of each is dealt twice.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    edges = F.array(*[F.lit(edge).cast("long") for edge in sorted({int(cut) for cut in cuts})])
    part = F.size(F.filter(edges, lambda edge: edge >= F.col("doc_id")))
    heads = texts.select("doc_id", part.alias("part")).groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    if not heads:
        return spark.createDataFrame([], RESULT)
    before = [(row.head, heads[i - 1].part) for i, row in enumerate(heads)]
    follows = F.broadcast(spark.createDataFrame(before, "doc_id long, part int"))
    copies = texts.join(follows, "doc_id").select("doc_id", "text", "part", F.lit(True).alias("only_next"))
    rows = texts.select("doc_id", "text", part.alias("part"), F.lit(False).alias("only_next")).unionByName(copies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in text_slices(batches):
            out = []
            for doc_id, text, part, only_next in zip(*(column.to_pylist() for column in batch.columns)):
                hashes = PrefixHashes(text)
                here = (doc_id, text, part, hashes, sketch(hashes))
                if before and before[2] == part:
                    out.append(_compare(before, here))
                before = None if only_next else here
            names = [field.split()[0] for field in RESULT.split(", ")]
            columns = list(zip(*out)) if out else [[]] * len(names)
            types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[f.split()[1]] for f in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    ordered = rows.repartitionById(len(heads) + ranges, "part").sortWithinPartitions("part", "only_next", F.desc("doc_id"))
    return ordered.mapInArrow(run, RESULT)


def _compare(this: tuple, after: tuple) -> tuple:
    doc_id, text, _, hashes, own = this
    half = len(text) // 2
    edited = text[: len(text) - half] + after[1][:half]
    edited_hashes = PrefixHashes(edited)
    changed = sketch(edited_hashes)
    return (
        doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), fingerprint(hashes, own), fingerprint(edited_hashes, changed),
        likeness(own, changed), likeness(own, after[4]), hashes.common_extension(0, after[3], 0),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they recognise a half-replaced copy."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))

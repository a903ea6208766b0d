"""Pack documents into fixed windows of tokens, next to documents that share their vocabulary."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from votecast.llm.texts import stored, text_slices
from votecast.session import read_table

WINDOW = 1024
#: Documents of one index shard. More find closer neighbours; time for each document grows with it.
SHARD_DOCS = 512
#: BM25's saturation of term frequency and its weight of document length.
K1, B = 1.2, 0.75
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's makers split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOKENS = "doc_id long, file string, row long, doc_tokens long, full array<long>, rest binary, terms binary, counts binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def byte_bpe(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose ranks ``ranks_path`` holds."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@lru_cache(maxsize=1)
def _patient_tokenizer(ranks_path: str) -> Tokenizer:
    """The same vocabulary in a slower tokenizer, which takes white space of any length."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks_path)[0]}.json")


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """The ids of a text. Runs of about a million white-space characters are too much for the fast tokenizer."""
    try:
        return byte_bpe(ranks_path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_tokenizer(ranks_path).encode(text, add_special_tokens=False).ids, dtype="<u4")


def _tokenize(docs: DataFrame, ranks_path: str, window: int) -> DataFrame:
    """Per document its token count, the checksum of each full window, and the ids after the last one.

    ``terms`` are the distinct ids of the whole document, and ``counts`` says how often each comes up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lengths, sums, rests, terms, counts = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = np.append(token_ids(text or "", ranks_path), 0).astype("<u4")
                full = len(ids) - len(ids) % window
                lengths.append(len(ids))
                sums.append([zlib.crc32(ids[i : i + window]) for i in range(0, full, window)])
                rests.append(ids[full:].tobytes())
                distinct, frequency = np.unique(ids, return_counts=True)
                terms.append(distinct.tobytes())
                counts.append(frequency.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("doc_id", "file", "row")),
                    pa.array(lengths, pa.int64()), pa.array(sums, pa.list_(pa.int64())), *(pa.array(x, pa.binary()) for x in (rests, terms, counts)),
                ],
                names=[field.split()[0] for field in TOKENS.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), "file", "row").mapInArrow(run, TOKENS)


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, dtype="<u4") for value in column.to_pylist()]


def _idf(tokenized: DataFrame, vocabulary: int) -> tuple[np.ndarray, float]:
    """BM25's inverse document frequency of every token over all documents, and their mean length.

    The tokenizer bounds the vocabulary, so the counts that reach the driver have a fixed size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, docs, tokens = np.zeros(vocabulary + 2, dtype=np.int64), 0, 0
        for batch in batches:
            for terms, length in zip(_ids(batch.column("terms")), batch.column("doc_tokens").to_pylist()):
                seen[terms] += 1
                docs, tokens = docs + 1, tokens + length
        seen[-2:] = docs, tokens
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["token", "n"])

    counts = np.zeros(vocabulary + 2)
    for token, n in tokenized.select("terms", "doc_tokens").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        counts[token] = n
    docs, tokens = counts[-2:]
    frequency = counts[:-2]
    return np.log1p((docs - frequency + 0.5) / (frequency + 0.5)), max(tokens / max(docs, 1), 1.0)


def _weights(frequency: np.ndarray, length: np.ndarray | float, idf: np.ndarray, mean: float) -> np.ndarray:
    return idf * frequency * (K1 + 1) / (frequency + K1 * (1 - B + B * length / mean))


def _with_main_token(tokenized: DataFrame, idf: np.ndarray, mean: float) -> DataFrame:
    """Add ``main``: the token with the largest BM25 weight in each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            main = []
            for terms, counts in zip(_ids(batch.column("terms")), _ids(batch.column("counts"))):
                main.append(int(terms[_weights(counts, counts.sum(), idf[terms], mean).argmax()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(main, pa.int64())], names=[*batch.schema.names, "main"])

    return tokenized.mapInArrow(run, f"{TOKENS}, main long")


class ShardIndex:
    """An inverted BM25 index of a few hundred documents, each given by its distinct tokens and their counts."""

    def __init__(self, docs: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, mean: float):
        self.size = len(docs)
        lengths = np.array([counts.sum() for _, counts in docs], dtype=np.int64)
        owner = np.repeat(np.arange(self.size), [len(terms) for terms, _ in docs])
        tokens, frequency = (np.concatenate(part).astype(np.int64) for part in zip(*docs)) if docs else np.zeros((2, 0), np.int64)
        order = np.argsort(tokens, kind="stable")
        tokens, frequency, self.doc = tokens[order], frequency[order], owner[order]
        self.weight = _weights(frequency, lengths[self.doc], idf[tokens], mean)
        self.tokens, first = np.unique(tokens, return_index=True)
        self.first = np.append(first, len(tokens))

    def scores(self, query: np.ndarray) -> np.ndarray:
        """BM25 score of every document for the distinct tokens of ``query``."""
        at = np.searchsorted(self.tokens, np.unique(query))
        at = at[at < len(self.tokens)]
        at = at[np.isin(self.tokens[at], query)]
        begin, count = self.first[at], self.first[at + 1] - self.first[at]
        take = np.repeat(begin - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        return np.bincount(self.doc[take], weights=self.weight[take], minlength=self.size)


class Packer:
    """Fills windows one after the other. What does not fit opens the next window."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence, self.used = window, first_sequence, 0
        self.pieces: list[tuple] = []

    def full_windows(self, doc_id: int, doc_tokens: int, sums: list[int]) -> None:
        """Windows that one document fills alone; the open window stays open behind them."""
        for i, crc in enumerate(sums):
            self.pieces.append((doc_id, i * self.window, self.window, crc, doc_tokens, self.sequence, 0))
            self.sequence += 1

    def add(self, doc_id: int, doc_tokens: int, ids: np.ndarray) -> np.ndarray:
        """Place as many of ``ids``, the last of their document, as fit, and return the others."""
        part = ids[: self.window - self.used]
        self.pieces.append(
            (doc_id, doc_tokens - len(ids), len(part), zlib.crc32(part.tobytes()), doc_tokens, -1, self.used)
        )
        self.used += len(part)
        if self.used == self.window:
            self.close()
        return ids[len(part) :]

    def close(self) -> None:
        """End the open window and give its pieces their sequence."""
        at = len(self.pieces)
        while at and self.pieces[at - 1][5] == -1:
            at -= 1
            self.pieces[at] = (*self.pieces[at][:5], self.sequence, self.pieces[at][6])
        self.sequence, self.used = self.sequence + 1, 0

    def shard(self, docs: list[tuple], idf: np.ndarray, mean: float) -> None:
        """Pack a shard of ``doc_id, doc_tokens, rest, terms, counts``.

        Each seed's window takes the seed's unused neighbours, best first.
        """
        index = ShardIndex([doc[3:5] for doc in docs], idf, mean)
        left = [doc[2] for doc in docs]
        unused = np.array([len(ids) > 0 for ids in left], dtype=bool)
        seed = 0
        while unused.any():
            seed = seed if unused[seed] else int(unused.argmax())
            scores = np.where(unused, index.scores(docs[seed][3]), -1.0)
            scores[seed] = np.inf
            for at in np.argsort(-scores, kind="stable")[: unused.sum()]:
                left[at] = self.add(docs[at][0], docs[at][1], left[at])
                unused[at] = len(left[at]) > 0
                if not self.used:
                    seed = int(at)
                    break


def pack_documents(
    docs: DataFrame, ranks_path: str | None = None, window: int = WINDOW, shard_docs: int = SHARD_DOCS, keep_order: bool = False
) -> DataFrame:
    """Pack every document's tokens, each document ended by id 0, into sequences of ``window`` tokens.

    A document first fills windows of its own. Its rest is packed with others: documents are ordered
    by the token that marks them most, and each run of ``shard_docs`` gets an inverted BM25 index of
    their whole texts. Neighbours in other runs are not looked for. A seed's window is filled with its unused
    neighbours, best first; one that does not fit is cut, and its remaining tokens seed the next window. Only the last window of each task can stay part empty.

    With ``keep_order``, the shards are runs of the order in which ``docs`` is stored, and ``sequence_id``
    rises along it, so that a mix of sources lasts: a document moves within its shard only. ``docs`` must
    then come straight from files, whose names and row numbers give the order.

    Returns a row for each piece: ``doc_id``, ``start`` in its document, ``length``, ``ids_crc32`` (of
    the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Null and empty texts give a piece of one token, rows that repeat are packed each,
    an empty table gives no rows, and other columns are ignored. ``ranks_path`` defaults to the
    byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")] if keep_order else [F.lit(None).cast("string"), F.lit(None).cast("long")]
    placed = docs.select("doc_id", "text", place[0].alias("file"), place[1].alias("row"))
    tokenized = stored(_tokenize(placed, ranks_path, window), "tokens")
    idf, mean = _idf(tokenized, byte_bpe(ranks_path).n_vocab)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        waiting: list[tuple] = []

        def packed(shard: list[tuple]) -> pa.RecordBatch:
            """Pack a shard, first the windows that its long documents fill alone."""
            alone = Packer(window, packer.sequence)
            for doc_id, doc_tokens, _, _, _, sums in shard:
                alone.full_windows(doc_id, doc_tokens, sums)
            packer.sequence = alone.sequence
            packer.pieces = alone.pieces + packer.pieces
            packer.shard(shard, idf, mean)
            return pieces()

        def pieces() -> pa.RecordBatch:
            """Finished pieces; those of the open window wait."""
            open_from = len(packer.pieces)
            while open_from and packer.pieces[open_from - 1][5] == -1:
                open_from -= 1
            done, packer.pieces = packer.pieces[:open_from], packer.pieces[open_from:]
            names = [field.split()[0] for field in PIECES.split(", ")]
            columns = zip(*done) if done else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=names)

        for batch in batches:
            ids, tokens, sums = (batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "full"))
            waiting += zip(ids, tokens, *(_ids(batch.column(c)) for c in ("rest", "terms", "counts")), sums)
            while len(waiting) >= shard_docs:
                yield packed(waiting[:shard_docs])
                waiting = waiting[shard_docs:]
        yield packed(waiting)
        if packer.used:
            packer.close()
        yield pieces()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if keep_order:  # part numbers of more digits come later
        order = [F.length("file"), F.col("file"), F.col("row")]
        ordered = tokenized.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    else:
        ordered = _with_main_token(tokenized, idf, mean).repartitionByRange(parts, "main", "doc_id").sortWithinPartitions("main", "doc_id")
    return ordered.mapInArrow(run, PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens for training with little padding."""
    return pack_documents(read_table(spark, tables_dir, "documents"))

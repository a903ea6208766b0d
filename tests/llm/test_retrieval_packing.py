"""Packed pieces hold every token once, and windows join related texts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from votecast.llm.retrieval_packing import ShardIndex, pack_documents


def test_every_token_lies_in_one_piece(spark, odd_docs, odd_rows, no_docs):
    further = ["end<|endoftext|>of  double  spaces \n", "wide" + " " * 1_000_000 + "gap"]
    marked = odd_docs.union(spark.createDataFrame([(9001 + i, text, None, None, None) for i, text in enumerate(further)], odd_docs.schema))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {
        r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4") for r in marked.collect()
    }
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(marked, shard_docs=20).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(docs) == set(ids)
    for doc_id, pieces in docs.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            part = ids[doc_id][r.start : r.start + r.length]
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part.tobytes()), len(ids[doc_id]))
            at += r.length
        assert at == len(ids[doc_id])
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= 1024
    short = [s for s in sequences.values() if sum(r.length for r in s) < 1024]
    assert len(short) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert pack_documents(no_docs).count() == 0


def test_index_scores_equal_the_formula():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 50, size=n).astype(np.uint32) for n in (0, 5, 40, 80)]
    idf = rng.random(60)
    got = ShardIndex([np.unique(doc, return_counts=True) for doc in docs], idf, 30.0).scores(np.array([3, 3, 7, 59], dtype=np.uint32))
    for doc, score in zip(docs, got):
        want = 0.0
        for token in (3, 7, 59):
            n = (doc == token).sum()
            want += idf[token] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(doc) / 30)) if n else 0
        assert abs(score - want) < 1e-9


def test_windows_join_texts_with_shared_words(spark):
    rng = random.Random(1)
    topics = [[f"{name}{i}" for i in range(80)] for name in ("river", "stone", "cloud", "metal")]
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=40))) for i in range(200)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_sequence = defaultdict(set)
    for r in pieces:
        by_sequence[r.sequence_id].add(r.doc_id)
    same = [a % 4 == b % 4 for docs in by_sequence.values() for a in docs for b in docs if a < b]
    assert sum(same) > 0.6 * len(same)


def test_whole_texts_count_not_only_what_follows_their_full_windows(spark):
    rng = random.Random(6)
    topics = [[f"{name}{i}" for i in range(80)] for name in ("river", "stone", "cloud", "metal")]
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=40)) + " the" * rng.randrange(70, 130)) for i in range(400)]
    by_sequence = defaultdict(set)
    for r in pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), window=64).collect():
        by_sequence[r.sequence_id].add(r.doc_id)
    same = [a % 4 == b % 4 for docs in by_sequence.values() for a in docs for b in docs if a < b]
    assert sum(same) > 0.6 * len(same)

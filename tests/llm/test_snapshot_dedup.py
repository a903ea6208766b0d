"""Exact duplicates against a plain grouping, and the filter against its set."""

import hashlib
from collections import defaultdict

import numpy as np

from votecast.llm.fuse_filter import FuseFilter
from votecast.llm.snapshot_dedup import deduplicate, drop_exact_duplicates


def test_filter_holds_its_keys_and_few_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000, 50_000):
        keys = np.unique(rng.integers(0, 1 << 63, size=n).astype(np.uint64))
        built = FuseFilter.build(keys)
        assert built.may_contain(keys).all()
        assert built.may_contain(rng.integers(0, 1 << 63, size=100_000).astype(np.uint64)).mean() < 1e-3


def test_groups_equal_a_plain_grouping(odd_docs, odd_rows, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[b"".join((text or "").encode().split())].append((-len(text or ""), doc_id))
    want = set()
    for key, members in groups.items():
        keep = min(members)[1]
        want |= {(d, keep, len(members), d == keep, hashlib.sha256(key).hexdigest()) for _, d in members}
    for split in ("doc_id % 2 = 0", "true", "false"):
        got = deduplicate(odd_docs.where(split), odd_docs.where(f"not ({split})")).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(odd_rows)
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert deduplicate(no_docs, no_docs).count() == 0

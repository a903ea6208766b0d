"""Removed passages against a look at every window."""

import hashlib

from votecast.llm.repeated_passages import find_repeated_passages


def plain(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_passages_removed_equal_those_of_all_windows(odd_docs, odd_rows, no_docs):
    for window in (20, 8):
        got = find_repeated_passages(odd_docs, window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain([r[:2] for r in odd_rows], window)
        assert len(got) == len(odd_rows)
    assert find_repeated_passages(no_docs).count() == 0


def test_documents_of_the_test_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = find_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain(rows, 20)

"""Prefix hashes against plain comparison, and fingerprints of edited texts."""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from votecast.llm.prefix_fingerprints import PrefixHashes, fingerprint_edits


@settings(max_examples=100, deadline=None)
@given(st.text("ab😀", max_size=40), st.text("ab😀", max_size=40), st.data())
def test_spans_and_extensions(left, right, data):
    a, b = PrefixHashes(left), PrefixHashes(right)
    i, j = data.draw(st.integers(0, len(left))), data.draw(st.integers(0, len(right)))
    common = 0
    while i + common < len(left) and j + common < len(right) and left[i + common] == right[j + common]:
        common += 1
    assert a.common_extension(i, b, j) == common
    end, other_end = data.draw(st.integers(i, len(left))), data.draw(st.integers(j, len(right)))
    assert (a.span(i, end) == b.span(j, other_end)) == (left[i:end] == right[j:other_end])


def test_each_document_is_edited_with_the_next(odd_docs, odd_rows, no_docs):
    rows = sorted(((r[0], r[1] or "") for r in odd_rows), reverse=True)
    for ranges in (1, 5, 400):
        got = {r.doc_id: r for r in fingerprint_edits(odd_docs, ranges).collect()}
        assert len(got) == len(rows)
        prints = {}
        for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
            half, r = len(text) // 2, got[doc_id]
            edited = text[: len(text) - half] + after[:half]
            assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
            assert prints.setdefault(text, r.fingerprint) == r.fingerprint
            assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert len(set(prints.values())) == len(prints)
    assert fingerprint_edits(no_docs).count() == 0


def test_an_edited_text_is_nearer_than_another(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcdefgh ", k=3000))) for i in range(20)]
    got = fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.near_edited > 0.2 and r.near_next < 0.1 for r in got)

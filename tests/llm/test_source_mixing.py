"""The mix keeps within a block of its weights and loses no row."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from votecast.llm.source_mixing import in_mixed_order, mix_sources, schedule


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.floats(0.01, 100), st.integers(1, 300)), min_size=1, max_size=12))
def test_every_source_keeps_within_a_block_of_its_share(sources):
    weights, blocks = (np.array(column) for column in zip(*sources))
    slots = schedule(blocks, weights)
    assert sorted(slots) == list(range(blocks.sum()))
    flow, at = np.zeros(len(blocks)), 0
    given_slots = np.split(slots, np.cumsum(blocks)[:-1])
    for slot in range(blocks.sum()):
        assert all(abs((own < slot).sum() - share) < 1 + 1e-5 for own, share in zip(given_slots, flow))
        left = 1.0
        while left > 1e-9 and (active := flow < blocks - 1e-9).any():
            rates = np.where(active, weights, 0) / weights[active].sum()
            step = min(left, ((blocks - flow)[active] / rates[active]).min())
            flow, left = flow + rates * step, left - step


def test_weights_hold_among_many_sources():
    for n in (10, 200, 3000):
        weights = np.array([0.5] + [0.5 / (n - 1)] * (n - 1))
        blocks = np.array([20_000] + [20_000 // (n - 1) + 1] * (n - 1))
        large = np.sort(schedule(blocks, weights)[:20_000])
        assert (np.abs(large / 2 - np.arange(20_000)) <= 1).all()


def test_any_number_of_sources(spark):
    docs = spark.range(1200).selectExpr("id AS doc_id", "concat('s', id % 400) AS source", "100L AS mix_chars")
    got = mix_sources(docs, block_chars=100).collect()
    assert sorted(r.mix_slot for r in got) == list(range(1200))


def test_shares_hold_until_a_source_runs_out(spark):
    rng = random.Random(3)
    rows = [(i, "big" if i % 3 else "small", rng.randrange(50, 150)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_chars long")
    got = mix_sources(docs, {"big": 1.0, "small": 3.0}, block_chars=1000).orderBy("mix_slot", "mix_start").collect()
    assert sorted(r.doc_id for r in got) == list(range(9000))
    total = small = 0
    for r in got:
        total, small = total + r.mix_chars, small + r.mix_chars * (r.source == "small")
        if small > 290_000:
            break
        assert abs(small - 0.75 * total) < 2200
    assert small > 290_000


def test_odd_rows_stay_whole(odd_docs, odd_rows, no_docs):
    mixed = in_mixed_order(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, odd_docs.collect()))
    assert in_mixed_order(no_docs).count() == 0

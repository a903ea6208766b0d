"""The tree of shared beginnings against one built from whole texts. All chat turns are made up for the tests."""

import random
from hashlib import sha256

import pytest

from votecast.llm.prefix_tree import prefix_tree, prefixes_of

TURNS = "conv_id long, turn long, role string, text string, base_id long, head long"


def plain_tree(rows) -> list[tuple]:
    own, plan = {}, {}
    for conv_id, turn, role, text, base_id, head in rows:
        if conv_id is not None:
            own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
            plan[conv_id] = (base_id, head or 0)
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: own.get(base, [])[:head] + own[c][head:] for c, (base, head) in plan.items()}
    members = {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(built[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
            sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return out


def made_up_turns(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for conv_id in rng.sample(range(400), 90):
        head, base = rng.choice([(None, None), (0, 5), (rng.randrange(6), conv_id - conv_id % 20), (3, conv_id), (2, 999)])
        for turn in range(rng.choice([1, 2, 3, 5, 8, 40])):
            text = rng.choice(["hi", "hi", "hi there", "", None, f"text {rng.randrange(9)}"])
            rows.append((conv_id, turn, ["user", "assistant"][turn % 2], text, base, head))
    rows += [(500 + i, t, "user", "copy", None, None) for i in range(60) for t in range(12)]
    rows += [(700, None, None, "no number", None, None), (700, 1, "user", "x", None, None), (700, 1, "user", "x", None, None)]
    rng.shuffle(rows)
    return rows


@pytest.fixture
def many_tasks(spark):
    """Keep small partitions apart, so that conversations are cut between tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_long_conversations_are_cut(spark, many_tasks):
    turns = spark.createDataFrame([(1, i, "user", f"t{i}", None, None) for i in range(900)] + [(2, 0, "user", "t0", None, None)], TURNS)
    parts = prefixes_of(turns, 4).select("part", "position", "f1", "f2", "chars_so_far", "conv_id").where("conv_id = 1").collect()
    assert len({r["part"] for r in parts}) > 2 and sorted(r["position"] for r in parts) == list(range(1, 901))
    whole = prefixes_of(turns.coalesce(1), 10_000).where("conv_id = 1").select("position", "f1", "f2", "chars_so_far").collect()
    assert {tuple(r)[1:5] for r in parts} == {tuple(r) for r in whole}


@pytest.mark.parametrize("seed,stretch", [(1, 4096), (2, 4)])
def test_tree_equals_one_of_whole_texts(spark, many_tasks, seed, stretch):
    rows = made_up_turns(seed)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", None, None)], TURNS)
    got = prefix_tree(turns.selectExpr("*", "1 AS depth", "2 AS f1", "3 AS position", "'x' AS digest"), stretch)
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_tree(rows))


def test_few_and_turnless_conversations(spark):
    rows = [(7, 1, "user", "a", 1, 3), (9, 1, "user", "b", 1, 3)]
    for some in (rows, rows[:1], [*rows, (3, 1, "user", "c", None, None)], [*rows, (11, 1, "user", "c", None, None)]):
        assert sorted(map(tuple, prefix_tree(spark.createDataFrame(some, TURNS)).collect())) == sorted(plain_tree(some))
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0

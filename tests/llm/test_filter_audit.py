"""The filter audit against applying every order of the filters to every document. All texts are made up."""

import re
from itertools import permutations

from tests.llm.conftest import DOCS
from votecast.llm.filter_audit import audit, failure_masks

LABELS = "doc_id long, quality int, toxic int"


def failed(text: str) -> set:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    return {
        name for name, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text),
        }.items() if fails
    }


def plain_audit(rows, labels) -> set:
    texts = [(d, text or "", source or "") for d, text, _, source, _ in rows]
    fails = []
    for d, text, part in texts:
        earlier = any(o == text and e is not None and (d is None or e < d) for e, o, _ in texts)
        fails.append((d, part, failed(text) | ({"E"} if earlier else set())))
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    out = []
    for part in {p for _, p, _ in fails}:
        mine = [(d, f) for d, p, f in fails if p == part]
        taken = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                taken[name] += len(gone)
                out.append([part, "".join(order), step, len(left), len(gone),
                            sum(name in f for _, f in mine) - len(gone), sum(f == {name} for _, f in mine),
                            sum(d in good for d in gone), sum(d in toxic for d in gone)])
        for row in out:
            if row[0] == part:
                row.append(taken[row[1][row[2] - 1]])
    return {tuple(row) for row in out}


def test_audit_equals_applying_every_order(spark, odd_rows, no_docs):
    rows = [*odd_rows, odd_rows[0], odd_rows[0], (None, odd_rows[3][1], "en", "s1", None), (None, "LOUD # text", "en", None, None),
            (9001, "LOUD # text " * 30, "en", "s1", None), (9002, "quiet & text " * 30, "en", "s1", None)]
    labels = [(d, i % 2, int(i % 5 == 0)) for i, (d, *_) in enumerate(odd_rows) if i % 3] + [(None, 1, 1), (9001, None, 1), (777777, 1, 1)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 AS mask", "2 AS n", "'x' AS part", "3 AS good", "4 AS digest")
    marks = spark.createDataFrame(labels, LABELS)
    got = [tuple(r) for r in audit(failure_masks(docs, marks)).collect()]
    assert set(got) == plain_audit(rows, labels) and len(got) == len(set(got))
    assert audit(failure_masks(no_docs, marks)).count() == 0
    assert audit(failure_masks(docs, marks.limit(0))).where("good_lost + toxic_lost > 0").count() == 0

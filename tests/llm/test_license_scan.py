"""License notices are found whole or nearly whole, and nowhere else."""

import random

from votecast.llm.license_scan import NOTICES, scan_licenses


def test_every_notice_is_found_and_clean_text_is_not(spark, odd_docs, no_docs):
    frame = "lorem ipsum dolor sit amet consectetur {} adipiscing elit sed do eiusmod tempor"
    rows = [(i, frame.format(notice.upper())) for i, (_, notice) in enumerate(NOTICES)]
    found = {(r.doc_id, r.license): r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, _) in enumerate(NOTICES):
        assert found[i, name].containment == 1.0 and found[i, name].first_word == 6
    assert scan_licenses(odd_docs).count() == 0
    assert scan_licenses(no_docs).count() == 0


def test_a_short_notice_is_found_next_to_any_words(spark):
    rng = random.Random(4)
    notice, near = "Licensed under the MIT License", lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(6))
    texts = [text for _ in range(300) for text in (f"{near()} {notice}", f"{notice} {near()}", f"{near()} {notice} {near()}")]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("license = 'MIT'")
    assert found.count() == len(texts)


def test_a_notice_needs_most_of_its_words(spark):
    name, notice = next(n for n in NOTICES if n[0] == "BSD")
    words = notice.split()
    rows = [(1, " ".join(words[:-3])), (2, " ".join(words[: len(words) // 2])), (3, None), (4, "")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license) for r in got] == [(1, name)] and 0.8 <= got[0].containment < 1


def test_documents_of_the_test_tables(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    got = {(r.doc_id, r.license) for r in scan_licenses(docs).collect()}
    lines = {"Apache-2.0": "Apache License, Version 2.0", "MIT": "under the MIT License", "CC-BY-NC-4.0": "under CC BY-NC 4.0"}
    want = {(r.doc_id, name) for r in docs.collect() for name, line in lines.items() if line in (r.text or "")}
    assert want <= got

"""Held-out accuracy of the toxicity classifier. The insults are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import made_up_text
from votecast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, toxicity_of_documents


def made_up_documents(spark, rows=1500):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(rows):
        toxic = i % 8 == 0
        words = made_up_text(rng, 80, 300).split()
        if toxic:
            for insult in rng.choices(["Blockhead!", "nitwit", "dunce"], k=3):
                words.insert(rng.randrange(len(words)), insult)
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_finds_toxic_texts_that_it_was_not_shown(spark):
    docs, labels = made_up_documents(spark)
    model = fit_toxicity(docs.where("doc_id < 1000"), labels.where("doc_id < 1000"))
    scored = score_toxicity(docs.where("doc_id >= 1000"), model).join(labels, "doc_id").collect()
    hits = sum(r.toxicity_score >= 0.3 for r in scored if r.toxic)
    false = sum(r.toxicity_score >= 0.3 for r in scored if not r.toxic)
    assert hits >= 0.9 * sum(r.toxic for r in scored) and false <= 0.02 * len(scored)
    assert drop_toxic(docs, labels).columns == docs.columns


def test_odd_tables(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(None, 1), (1, None), (4, 0)], "doc_id long, toxic int")
    for docs, rows in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        scores = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
        assert len(scores) == rows and all(0 <= r.toxicity_score <= 1 for r in scores)


def test_documents_of_the_test_tables(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = toxicity_of_documents(spark, tables_dir)
    parts = {r.held_out: r["n"] for r in scored.groupBy("held_out").agg(F.count("*").alias("n")).collect()}
    assert parts[True] == pytest.approx(0.25 * sum(parts.values()), rel=0.2)
    held = scored.where("held_out").join(labels, "doc_id").collect()
    pairs = [(a.score > b.score) + 0.5 * (a.score == b.score) for a in held if a.toxic for b in held if not b.toxic]
    assert sum(pairs) / len(pairs) > 0.75

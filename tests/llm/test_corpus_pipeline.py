"""Each stage of the corpus pipeline works on what the one before it kept."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from votecast.llm.texts import stored


def test_stages(spark, tables_dir, odd_docs, no_docs):
    for docs in (spark.read.parquet(f"{tables_dir}/documents.parquet"), odd_docs, no_docs):
        columns, rows = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, tables_dir), "stage")
            assert docs.columns == columns and docs.count() <= rows
            rows = docs.count()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
        assert packed.select("doc_id").distinct().count() == rows


def test_sequences_follow_the_mixed_order(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("river stone cloud metal glass".split(), k=rng.choice([9, 9, 9, 1500])))) for i in rng.sample(range(6000), 6000)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), "mixed")
    place = {r.doc_id: i for i, r in enumerate(docs.orderBy("_metadata.file_name", "_metadata.row_index").collect())}
    packed = corpus_pipeline.packing(spark, docs, "").orderBy("sequence_id", "offset").collect()
    got = list(dict.fromkeys(r.doc_id for r in packed))
    assert len(got) == 6000
    assert max(abs(place[doc_id] - i) for i, doc_id in enumerate(got)) < 700


def test_stages_keep_clashing_columns_and_rows_without_ids(spark, tables_dir, odd_docs):
    """Columns named like those that the stages work with come through unchanged."""
    names = ["mix_chars", "mix_slot", "mix_block", "_source", "_size", "_hash", "_bucket", "row", "size", "toxicity_score",
             "bits", "digest", "kept", "keep_id", "component_id", "fingerprint"]
    nameless = spark.createDataFrame([(None, f"text {i} without an id", None, None, None) for i in (1, 2, 2)], odd_docs.schema)
    docs = odd_docs.unionByName(nameless).select("*", *[F.concat(F.lit(name), F.col("text")).alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, tables_dir), "stage")
        assert kept.columns == docs.columns, name
        assert kept.exceptAll(docs).count() == 0, name
        assert kept.where("doc_id IS NULL").count() == 3, name


def test_whole_run_packs_what_the_stages_keep(spark, tables_dir):
    packed = corpus_pipeline.run(spark, tables_dir.replace("sf0.01", "sf0.001"))
    assert packed.columns[:2] == ["doc_id", "start"] and packed.count() > 50
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0

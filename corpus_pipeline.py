"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, and its result is stored as Parquet, so
a failed run can go on from the last complete stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from votecast.llm.retrieval_packing import pack_documents
from votecast.llm.simhash_dedup import drop_near_duplicates
from votecast.llm.snapshot_dedup import drop_exact_duplicates
from votecast.llm.source_mixing import in_mixed_order
from votecast.llm.texts import stored
from votecast.llm.toxicity import drop_toxic
from votecast.session import read_table


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, finds toxic."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints nearly agree."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents so that every part of the corpus has the target mix of sources."""
    return in_mixed_order(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of tokens along the mix of sources, related ones of a stretch together."""
    return pack_documents(docs, keep_order=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)

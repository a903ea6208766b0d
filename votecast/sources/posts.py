"""Reading and writing posts and result tables as Parquet, JSON Lines and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from votecast.schemas import POSTS_SCHEMA
from votecast.session import path_exists

PARQUET_SUFFIXES = (".parquet", ".pq")


def read_posts_jsonl(spark: SparkSession, path: str, schema: StructType = POSTS_SCHEMA) -> DataFrame:
    """Posts from JSON Lines files with a declared schema.

    Extra keys are ignored and missing keys read as null; strings come back byte for byte.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_posts_parquet(spark: SparkSession, path: str, schema: StructType = POSTS_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def is_parquet_path(path: str) -> bool:
    """True for paths ending in ``.parquet`` or ``.pq`` (case as written)."""
    return path.rstrip("/").endswith(PARQUET_SUFFIXES)


def read_posts(spark: SparkSession, path: str, schema: StructType = POSTS_SCHEMA) -> DataFrame:
    """Parquet when ``path`` ends in ``.parquet`` or ``.pq``, otherwise JSON Lines."""
    if is_parquet_path(path):
        return read_posts_parquet(spark, path, schema)
    return read_posts_jsonl(spark, path, schema)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row with every key present; nulls are written as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


# CSV settings shared by writer and reader: standard double-quote escaping so other tools read
# the files, and no whitespace trimming, which would corrupt character n-grams that start or end
# with a space.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV files with a header row."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` back with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


class MissingDataError(FileNotFoundError):
    """Raised when no input exists and generating a sample is not allowed."""


def load_or_generate(
    spark: SparkSession,
    raw_path: str,
    cache_path: str,
    generate: bool,
    n: int = 3000,
    seed: int = 1337,
) -> DataFrame:
    """Posts from the first available of ``raw_path`` and ``cache_path``; else a generated sample.

    A generated sample is written to ``cache_path`` and read back from there, so later calls find
    it. With ``generate`` off and no input, a ``MissingDataError`` is raised.
    """
    from votecast.sources.synthetic import synthetic_posts

    if path_exists(spark, raw_path):
        return read_posts(spark, raw_path)
    if path_exists(spark, cache_path):
        return read_posts(spark, cache_path)
    if not generate:
        raise MissingDataError(
            f"no posts at {raw_path} or {cache_path}, and generating a sample is turned off"
        )
    sample = synthetic_posts(spark, n, seed)
    if is_parquet_path(cache_path):
        sample.write.mode("overwrite").parquet(cache_path)
    else:
        write_jsonl(sample, cache_path)
    return read_posts(spark, cache_path)

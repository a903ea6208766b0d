"""Joins against per-group tables whose size is checked before they are broadcast.

Per-run or per-bin statistics are tiny, but the number of groups is a property of the data, not a
promise. ``attach_small`` collects at most ``max_rows + 1`` rows of the small side: when it fits,
the rows are re-created as a local DataFrame (size now proven) and broadcast; otherwise the join
stays a shuffle join, which adaptive execution can still split when keys are skewed. Broadcasting
the small side is what keeps a low-cardinality key such as ``run_id`` from funnelling the large
side into a few shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 10_000
#: A key with this share of all rows, or more, is hot; there can be 100 of them at most.
HOT_SHARE = 0.01
SALT_BUCKETS = 32


def collect_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS):
    """The rows of ``df`` if there are at most ``max_rows``, else ``None``."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def materialize_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(table, is_small)``: a broadcast local copy when it fits, else ``df`` itself."""
    rows = collect_bounded(df, max_rows)
    if rows is None:
        return df, False
    local = df.sparkSession.createDataFrame(rows, df.schema)
    return F.broadcast(local), True


def attach_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small`` on ``on``, broadcasting ``small`` only after checking its size."""
    if not on:
        big, small, on = big.withColumn("_one", F.lit(1)), small.withColumn("_one", F.lit(1)), ["_one"]
        table, _ = materialize_small(small, max_rows)
        return big.join(table, on, how).drop("_one")
    table, _ = materialize_small(small, max_rows)
    return big.join(table, on, how)


def join_keyed(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left",
               salt_by: Sequence[str] = ("id",)) -> DataFrame:
    """Join ``table`` (one row per key) onto ``rows`` without a hot shuffle partition.

    Rows of hot keys are spread over ``SALT_BUCKETS`` partitions by a hash of ``salt_by``, and only
    the table's rows for those keys are copied to each. ``rows`` are read once more to find the hot keys.
    """
    key = f"xxhash64({', '.join(f'`{k}`' for k in keys)})"
    hot = rows.selectExpr(f"{key} AS key").freqItems(["key"], HOT_SHARE).first()[0]
    is_hot = f"{key} IN ({', '.join(f'{h}L' for h in hot)})" if hot else "false"
    spread = f"pmod(xxhash64({', '.join(f'`{c}`' for c in salt_by)}), {SALT_BUCKETS}L)"
    salted_rows = rows.withColumn("_salt", F.expr(f"IF({is_hot}, {spread}, 0L)"))
    copies = F.expr(f"explode(IF({is_hot}, sequence(0L, {SALT_BUCKETS - 1}L), array(0L)))")
    return salted_rows.join(table.withColumn("_salt", copies), [*keys, "_salt"], how).drop("_salt")

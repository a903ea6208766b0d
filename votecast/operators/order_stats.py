"""Exact order statistics and ranks that never gather a whole group into one task.

Spark's exact ``median``/``percentile`` buffer every value of a group in a single task, and a window
ordered within a group runs in one task per group. One community or one run can hold a large
share of all rows, so both are avoided here:

* ``kth_values`` finds the k-th smallest value of each group in two passes. A mergeable quantile
  sketch (``percentile_approx``, partially aggregated on the map side) brackets the wanted rank in
  a narrow value band; a second pass counts the rows below the band and groups the few rows inside
  it by value, and a running sum over that small set picks the exact value. Groups small enough
  to be handled whole use their full range as the band.
* ``rank_within_groups`` numbers every row of each group in order: rows are range-partitioned and
  sorted on (group, value, tie-breaker), each row's position inside its partition comes from
  ``monotonically_increasing_id``, and per-partition counts -- a table with at most one row per
  partition and group -- give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votecast.operators.small_tables import attach_small, join_keyed, materialize_small
from votecast.session import checkpoint_dir

DEFAULT_ACCURACY = 10_000
# Groups with at most this many rows are resolved exactly over their full value range.
SMALL_GROUP_ROWS = 50_000


def _keys_or_dummy(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def kth_values(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    targets: DataFrame | Callable[[Column], list[Column]],
    near: float,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """For each group and wanted 1-based rank ``k``, the ``order_cols`` of the k-th smallest row.

    ``order_cols[0]`` must be numeric; later columns only break ties. Rows with a null first order
    column are ignored. ``targets`` is either a DataFrame of ``keys + ["k"]`` or a function from the
    group's row count ``n`` to a list of rank expressions. ``near`` is the rank fraction ``k / n``
    the targets lie close to (0.5 for medians); it only sizes the band. The result has
    ``keys + ["k", "n"] + order_cols``.
    """
    value = order_cols[0]
    src, gkeys = _keys_or_dummy(df.filter(F.col(value).isNotNull()), keys)
    delta = 3.0 / accuracy
    p_lo, p_hi = max(0.0, near - delta), min(1.0, near + delta)

    stats = src.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.percentile_approx(value, [p_lo, p_hi], accuracy).alias("_q"),
    )
    small = F.col("n") <= F.lit(SMALL_GROUP_ROWS)
    band = stats.select(
        *gkeys,
        "n",
        F.when(small, F.col("_min")).otherwise(F.col("_q")[0]).alias("_lo"),
        F.when(small, F.col("_max")).otherwise(F.col("_q")[1]).alias("_hi"),
    )

    band_tbl, band_small = materialize_small(band)
    if callable(targets):
        wanted = band_tbl.select(*gkeys, "n", F.explode(F.array(*targets(F.col("n")))).alias("k"))
    else:
        tdf, _ = _keys_or_dummy(targets, keys)
        wanted = tdf.select(*gkeys, "k").join(band_tbl.select(*gkeys, "n"), gkeys)
    wanted = wanted.filter((F.col("k") >= 1) & (F.col("k") <= F.col("n"))).distinct()

    if band_small:
        joined = src.select(*gkeys, *order_cols).join(band_tbl.drop("n"), gkeys)
    else:
        joined = join_keyed(src.select(*gkeys, *order_cols), band_tbl.drop("n"), gkeys, "inner", order_cols)
    below = joined.groupBy(*gkeys).agg(
        F.sum(F.when(F.col(value) < F.col("_lo"), 1).otherwise(0)).alias("_below")
    )
    inside = (
        joined.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
        .groupBy(*gkeys, *order_cols)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    run = Window.partitionBy(*gkeys).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    inside = inside.withColumn("_cum", F.sum("_c").over(run.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (
        inside.join(below, gkeys)
        .join(wanted, gkeys)
        .filter(
            (F.col("_below") + F.col("_cum") - F.col("_c") < F.col("k"))
            & (F.col("k") <= F.col("_below") + F.col("_cum"))
        )
        .select(*gkeys, "k", "n", *order_cols)
    )
    if not keys:
        picked = picked.drop("_all")
    return picked


def median_ranks(n: Column) -> list[Column]:
    """The two middle ranks (equal for odd ``n``)."""
    return [F.floor((n + 1) / 2).cast("long"), F.floor(n / 2).cast("long") + 1]


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str = "median",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Returns ``keys + [alias]``; groups whose values are all null give no row.
    """
    picked = kth_values(df, keys, [value], median_ranks, 0.5, accuracy)
    return picked.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias(alias))


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    num_partitions: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_col`` numbering each group's rows by ``order_cols`` (then ``tiebreak``).

    Equal rows get distinct consecutive numbers. The sorted, numbered rows are checkpointed to
    the shared checkpoint folder so the numbering is fixed once and reused by both passes.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    src, gkeys = _keys_or_dummy(df, keys)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*gkeys, *order_cols, *tiebreak]
    numbered = (
        src.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    )
    counts = numbered.groupBy("_pid", *gkeys).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*gkeys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    ranked = attach_small(numbered, offsets.drop("_c"), ["_pid", *gkeys]).withColumn(
        rank_col, F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    )
    out = ranked.drop("_mid", "_pid", "_off", "_first")
    if not keys:
        out = out.drop("_all")
    return out

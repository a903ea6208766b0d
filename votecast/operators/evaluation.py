"""Error tables of a predictions table, on the original vote scale.

Every function takes *evaluation rows*: a predictions table with exact repeats removed, null
predictions left out and ``error = ups - prediction`` added (see ``evaluation_rows``). Results are
grouped per ``run_id`` so one call evaluates every run at once.

Aggregations are partial (map-side) wherever the statistic allows it; per-run tables that must
meet the rows again are joined through ``attach_small`` so the low-cardinality ``run_id`` never
becomes a shuffle key of the large side. Order statistics come from ``order_stats``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from votecast.functions.stats import normal_density, with_normal_quantile
from votecast.functions.time import month_bucket
from votecast.operators.order_stats import exact_median, kth_values, rank_within_groups
from votecast.operators.small_tables import attach_small

RUN = "run_id"


def evaluation_rows(predictions: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct prediction rows with a prediction, plus ``error = ups - prediction``.

    Rows equal in ``(run_id, id)`` are copies, so projecting to ``columns`` before removing
    repeats is exact and keeps unused columns out of the shuffle.
    """
    cols = list(columns) if columns else list(predictions.columns)
    for c in ("prediction", "ups", "id", RUN):
        if c not in cols:
            cols.insert(0, c)
    return (
        predictions.select(*cols)
        .filter(F.col("prediction").isNotNull())
        .distinct()
        .withColumn("error", F.col("ups").cast("double") - F.col("prediction"))
    )


def _r2(sse, sst):
    return (
        F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )


def error_summary(rows: DataFrame, keys: Sequence[str] = (RUN,)) -> DataFrame:
    """``test_count``, ``rmse``, ``mae`` and ``r2`` per group, in one partial aggregation.

    The total sum of squares is ``var_pop(ups) * n``, which Spark merges stably across partitions.
    """
    e = F.col("error")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_count"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col("ups").cast("double")) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.withColumn("r2", _r2(F.col("_sse"), F.col("_sst"))).drop("_sse", "_sst")


def regression_metrics(rows: DataFrame, keys: Sequence[str] = (RUN,)) -> DataFrame:
    """``rmse``, ``mae``, exact ``median_ae`` and ``r2`` per group."""
    summary = error_summary(rows, keys)
    med = exact_median(
        rows.select(*keys, F.abs("error").alias("abs_error")), keys, "abs_error", "median_ae"
    )
    out = summary.join(med, list(keys), "left") if keys else attach_small(summary, med, [], "left")
    return out.select(*keys, "rmse", "mae", "median_ae", "r2", "test_count")


def holdout_metrics(rows: DataFrame) -> DataFrame:
    """``rmse``, ``mae`` and ``test_count`` per run."""
    return error_summary(rows).select(RUN, "rmse", "mae", "test_count")


def error_table(rows: DataFrame, group_col: str, rank_col: str | None = None) -> DataFrame:
    """``count``, ``rmse`` and ``mae`` per run and non-null ``group_col`` value.

    With ``rank_col``, rank 1 is the lowest rmse within the run, ties by group value.
    """
    e = F.col("error")
    out = (
        rows.filter(F.col(group_col).isNotNull())
        .groupBy(RUN, group_col)
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sqrt(F.avg(e * e)).alias("rmse"),
            F.avg(F.abs(e)).alias("mae"),
        )
    )
    if rank_col:
        w = Window.partitionBy(RUN).orderBy(F.col("rmse").asc(), F.col(group_col).asc())
        out = out.withColumn(rank_col, F.row_number().over(w))
    return out


def error_by_community(rows: DataFrame) -> DataFrame:
    return error_table(rows, "community", "rank_rmse").select(
        RUN, "community", "count", "rmse", "mae", "rank_rmse"
    )


def error_by_month(rows: DataFrame) -> DataFrame:
    with_month = rows.withColumn("month", month_bucket("created_utc"))
    return error_table(with_month, "month").select(RUN, "month", "count", "rmse", "mae")


def mae_ranking(rows: DataFrame) -> DataFrame:
    """Communities by ascending mean absolute error within each run."""
    out = (
        rows.filter(F.col("community").isNotNull())
        .groupBy(RUN, "community")
        .agg(F.avg(F.abs("error")).alias("mae"))
    )
    w = Window.partitionBy(RUN).orderBy(F.col("mae").asc(), F.col("community").asc())
    return out.withColumn("rank", F.row_number().over(w))


def community_calibration(rows: DataFrame) -> DataFrame:
    """Mean actual and mean predicted votes per run and community, and their difference (bias).

    A positive bias means the run over-predicts that community.
    """
    out = (
        rows.filter(F.col("community").isNotNull())
        .groupBy(RUN, "community")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(F.col("ups").cast("double")).alias("mean_actual"),
            F.avg("prediction").alias("mean_predicted"),
        )
    )
    return out.withColumn("bias", F.col("mean_predicted") - F.col("mean_actual"))


def run_drift_by_month(rows: DataFrame) -> DataFrame:
    """Each run's RMSE per calendar month against its overall RMSE (``ratio`` > 1: worse month)."""
    monthly = error_by_month(rows).select(RUN, "month", "count", F.col("rmse").alias("month_rmse"))
    overall = error_summary(rows).select(RUN, F.col("rmse").alias("overall_rmse"))
    return attach_small(monthly, overall, [RUN]).withColumn(
        "ratio", F.when(F.col("overall_rmse") > 0, F.col("month_rmse") / F.col("overall_rmse"))
    ).select(RUN, "month", "count", "month_rmse", "overall_rmse", "ratio")


# Author activity buckets: (label, smallest post count) in increasing order.
ACTIVITY_BUCKETS = [("1", 1), ("2-5", 2), ("6-20", 6), ("21+", 21)]


def error_by_author_activity(rows: DataFrame, author_posts: DataFrame) -> DataFrame:
    """Count, RMSE and MAE per run and bucket of how many posts the row's author has.

    ``author_posts`` holds ``(author, posts)``. Rows whose author is null or has no posts fall in
    bucket ``unknown``. The per-author table is joined with a salted join, since a few authors
    (placeholders, bots) hold a large share of the rows.
    """
    from votecast.operators.small_tables import join_keyed

    n = F.col("posts")
    bucket = F.lit("unknown")
    for label, lo in ACTIVITY_BUCKETS:
        bucket = F.when(n >= lo, F.lit(label)).otherwise(bucket)
    tagged = join_keyed(rows.select(RUN, "id", "author", "error"), author_posts, ["author"])
    e = F.col("error")
    return (
        tagged.withColumn("activity", F.when(n.isNull(), F.lit("unknown")).otherwise(bucket))
        .groupBy(RUN, "activity")
        .agg(F.count(F.lit(1)).alias("count"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"))
    )


def approx_median_abs_error(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based median absolute error per run and community (rank error at most 1/accuracy)."""
    return (
        rows.filter(F.col("community").isNotNull())
        .groupBy(RUN, "community")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.percentile_approx(F.abs("error"), 0.5, accuracy).alias("approx_median_ae"),
        )
    )


def with_text_length(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Attach ``text_length`` by post id; 0 for posts missing from ``lengths``."""
    return rows.join(lengths.select("id", "text_length"), "id", "left").withColumn(
        "text_length", F.coalesce(F.col("text_length"), F.lit(0)).cast("int")
    )


def prediction_residuals(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Residual, absolute error and text length of each evaluation row."""
    return with_text_length(rows, lengths).select(
        RUN,
        "id",
        F.col("error").alias("residual"),
        F.abs("error").alias("abs_error"),
        "text_length",
    )


def error_by_length_quantile(rows: DataFrame, lengths: DataFrame, buckets: int = 10) -> DataFrame:
    """Error of each run in ``buckets`` of text length that hold about equally many rows.

    A row with ``s`` of the run's ``n`` rows shorter than it is in bucket ``1 + floor(buckets * s / n)``, so equal
    lengths share a bucket and a bucket may stay empty (it then has no row). Ranks come from running sums over
    the distinct lengths of a run, which are few however many rows there are.
    """
    data = with_text_length(rows, lengths).select(RUN, "text_length", "error").withColumn("abs_error", F.abs("error"))
    every = Window.partitionBy(RUN)
    shorter = F.coalesce(F.sum("n").over(every.orderBy("text_length").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = data.groupBy(RUN, "text_length").agg(F.count("*").alias("n")).select(
        RUN, "text_length", (F.floor(shorter * buckets / F.sum("n").over(every)) + 1).cast("int").alias("bucket")
    )
    data = attach_small(data, places, [RUN, "text_length"])
    table = data.groupBy(RUN, "bucket").agg(
        F.min("text_length").alias("min_length"), F.max("text_length").alias("max_length"), F.count("*").alias("count"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"), F.avg("abs_error").alias("mae"),
    )
    return table.join(exact_median(data, [RUN, "bucket"], "abs_error", "median_abs_error"), [RUN, "bucket"])


def error_by_length(rows: DataFrame, lengths: DataFrame, max_bins: int = 10, min_bins: int = 3) -> DataFrame:
    """Exact median absolute error per equal-width, right-closed text-length bin of each run.

    ``k = min(max_bins, max(min_bins, distinct lengths))`` bins span ``[lo, hi]``; the first edge
    is lowered by 0.1% of the range so the minimum falls in bin 1, and a constant length is widened
    by 0.1% each way. Bin membership is decided by comparing with the same edges that are
    reported, so the two always agree. Empty bins are kept with a null median.
    """
    data = with_text_length(rows, lengths).select(
        RUN, F.col("text_length").cast("double").alias("x"), F.abs("error").alias("abs_error")
    )
    st = data.groupBy(RUN).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count_distinct("x").alias("d")
    )
    pad = F.when(F.col("lo") == 0, F.lit(0.001)).otherwise(F.abs(F.col("lo")) * 0.001)
    st = (
        st.withColumn("k", F.least(F.lit(max_bins), F.greatest(F.lit(min_bins), F.col("d"))).cast("int"))
        .withColumn("lo2", F.when(F.col("hi") == F.col("lo"), F.col("lo") - pad).otherwise(F.col("lo")))
        .withColumn("hi2", F.when(F.col("hi") == F.col("lo"), F.col("hi") + pad).otherwise(F.col("hi")))
        .withColumn("step", (F.col("hi2") - F.col("lo2")) / F.col("k"))
        .withColumn(
            "edges",
            F.transform(
                F.sequence(F.lit(0), F.col("k")),
                lambda j: F.when(j == F.col("k"), F.col("hi2")).otherwise(
                    j.cast("double") * F.col("step") + F.col("lo2")
                ),
            ),
        )
        .withColumn(
            "edges",
            F.concat(
                F.array(F.col("lo2") - (F.col("hi2") - F.col("lo2")) * 0.001),
                F.slice("edges", 2, F.col("k")),
            ),
        )
        .select(RUN, "k", "edges")
    )
    binned = attach_small(data, st, [RUN]).withColumn(
        "bin",
        F.greatest(
            F.lit(1),
            F.least(
                F.col("k"),
                F.size(F.filter(F.slice("edges", 2, F.col("k") - 1), lambda e: e < F.col("x"))) + 1,
            ),
        ).cast("int"),
    )
    med = exact_median(binned.select(RUN, "bin", "abs_error"), [RUN, "bin"], "abs_error", "median_abs_error")
    grid = st.select(
        RUN, F.posexplode(F.arrays_zip(F.slice("edges", 1, F.col("k")), F.slice("edges", 2, F.col("k"))))
    ).select(
        RUN,
        (F.col("pos") + 1).cast("int").alias("bin"),
        ((F.col("col")["0"] + F.col("col")["1"]) / 2.0).alias("mid"),
    )
    return grid.join(med, [RUN, "bin"], "left").select(RUN, "bin", "mid", "median_abs_error")


def residual_histogram(rows: DataFrame, bins: int = 40) -> DataFrame:
    """Residual counts in ``bins`` equal-width bins per run, empty bins included.

    Bins are left-closed and the last is also right-closed; a constant residual is widened by 0.5
    each way. A residual's bin is computed arithmetically, then corrected against the reported
    edges, so values on an edge land in the bin that edge opens.
    """
    data = rows.select(RUN, "error")
    st = data.groupBy(RUN).agg(F.min("error").alias("lo"), F.max("error").alias("hi"))
    st = st.select(
        RUN,
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    )

    def edge(j):
        return F.when(j == bins, F.col("hi")).otherwise(
            j.cast("double") * ((F.col("hi") - F.col("lo")) / bins) + F.col("lo")
        )

    e = F.col("error")
    idx = (e - F.col("lo")) * (F.lit(float(bins)) / (F.col("hi") - F.col("lo")))
    idx = F.floor(idx).cast("int")
    idx = F.when(idx >= bins, F.lit(bins - 1)).otherwise(idx)
    binned = attach_small(data, st, [RUN]).withColumn("_i", idx)
    binned = binned.withColumn("_i", F.when(e < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    binned = binned.withColumn(
        "_i",
        F.when((e >= edge(F.col("_i") + 1)) & (F.col("_i") != bins - 1), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = binned.groupBy(RUN, (F.col("_i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = st.select(RUN, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_j")).select(
        RUN,
        (F.col("_j") + 1).cast("int").alias("bin"),
        edge(F.col("_j")).alias("bin_lo"),
        edge(F.col("_j") + 1).alias("bin_hi"),
    )
    return (
        grid.join(counts, [RUN, "bin"], "left")
        .select(RUN, "bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    )


# Beyond 40 bandwidths the normal density underflows to exactly 0.0 in double precision, so
# skipping those grid points leaves every sum unchanged.
_KERNEL_REACH = 40.0


def residual_density(rows: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each run's residuals on ``points`` evenly spaced grid points.

    Bandwidth is Scott's rule ``s * n^(-1/5)``. Each residual contributes only to the grid points
    within the kernel's numeric reach, and the contributions are summed per (run, point) with a
    map-side partial aggregation, so the work is linear in the rows. Runs with fewer than 2
    residuals or no spread give no rows.
    """
    data = rows.select(RUN, "error")
    st = (
        data.groupBy(RUN)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("error").alias("s"),
            F.min("error").alias("lo"),
            F.max("error").alias("hi"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    )

    def grid_x(j):
        return F.when(j == points - 1, F.col("hi")).otherwise(j.cast("double") * F.col("step") + F.col("lo"))

    reach = F.lit(_KERNEL_REACH) * F.col("h")
    e = F.col("error")
    j_lo = F.greatest(F.lit(0), F.floor((e - reach - F.col("lo")) / F.col("step")).cast("int") - 1)
    j_hi = F.least(F.lit(points - 1), F.ceil((e + reach - F.col("lo")) / F.col("step")).cast("int") + 1)
    contrib = (
        attach_small(data, st.select(RUN, "lo", "hi", "h", "step"), [RUN])
        .withColumn("_j", F.explode(F.sequence(j_lo, j_hi)))
        .withColumn("_z", (grid_x(F.col("_j")) - e) / F.col("h"))
        .groupBy(RUN, "_j")
        .agg(F.sum(normal_density(F.col("_z"))).alias("_sum"))
    )
    grid = st.select(RUN, "n", "h", "lo", "hi", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_j"))
    return (
        grid.join(contrib, [RUN, "_j"], "left")
        .select(
            RUN,
            (F.col("_j") + 1).cast("int").alias("point"),
            grid_x(F.col("_j")).alias("x"),
            (F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"),
        )
    )


def residual_qq(rows: DataFrame) -> DataFrame:
    """Ordered residuals against normal quantiles (Filliben's positions), with the fitted line.

    Residuals are numbered per run by a distributed rank; the least-squares line of ordered on
    theoretical values is a per-run partial aggregation.
    """
    ranked = rank_within_groups(
        rows.select(RUN, "id", "error"), [RUN], ["error"], tiebreak=["id"], rank_col="i"
    )
    n = ranked.groupBy(RUN).agg(F.count(F.lit(1)).alias("n"))
    i, nn = F.col("i"), F.col("n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / nn)
    m = (
        F.when(i == F.col("n"), last)
        .when(i == 1, F.lit(1.0) - last)
        .otherwise((i.cast("double") - 0.3175) / (nn + 0.365))
    )
    pts = attach_small(ranked, n, [RUN]).select(
        RUN, i.cast("long").alias("i"), m.alias("_m"), F.col("error").alias("ordered")
    )
    pts = with_normal_quantile(pts, "_m", "theoretical").select(RUN, "i", "theoretical", "ordered")
    line = pts.groupBy(RUN).agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
    )
    return attach_small(pts, line, [RUN]).select(RUN, "i", "theoretical", "ordered", "slope", "intercept")


def pred_vs_actual(rows: DataFrame) -> DataFrame:
    """Predicted against actual points per run, with the largest value on either axis."""
    lim = rows.groupBy(RUN).agg(
        F.greatest(F.max(F.col("ups").cast("double")), F.max("prediction")).alias("axis_max")
    )
    return attach_small(rows.select(RUN, "id", "ups", "prediction", "community"), lim, [RUN])


def residuals_vs_fitted(rows: DataFrame) -> DataFrame:
    return rows.select(RUN, "id", "prediction", F.col("error").alias("residual"))


def quantile_column(level: float) -> str:
    """Column of the quantile prediction at ``level``: 0.1 gives ``prediction_alpha_0p10``."""
    return "prediction_alpha_" + f"{level:.2f}".replace(".", "p")


def interval_pairs(levels: Sequence[float]) -> list[tuple[float, float]]:
    """Pair quantile levels from the outside in; a middle level stays unpaired."""
    lv = sorted(set(float(x) for x in levels))
    return [(lv[i], lv[-1 - i]) for i in range(len(lv) // 2)]


def _with_bounds(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Every row once per quantile pair of its run, with the pair's columns by name and by value.

    Levels are paired as in ``interval_pairs``; pairs without both columns are left out.
    """
    levels = F.array_sort(F.array_distinct("quantiles"))
    pairs = F.transform(levels, lambda low, i: F.struct(low.alias("low"), F.get(levels, F.size(levels) - 1 - i).alias("high")))
    names = {side: F.translate(F.format_string("prediction_alpha_%.2f", f"pair.{side}"), ".", "p") for side in ("low", "high")}
    stored = [c for c in rows.columns if c.startswith("prediction_alpha_")]
    named = (
        runs.select(RUN, F.explode(pairs).alias("pair"))
        .filter("pair.low < pair.high")
        .select(RUN, names["low"].alias("low_column"), names["high"].alias("high_column"))
        .filter(F.col("low_column").isin(stored) & F.col("high_column").isin(stored))
        .distinct()
    )
    values = F.create_map(*[part for c in stored for part in (F.lit(c), F.col(c).cast("double"))])
    bounds = {out: F.try_element_at(values, F.col(c)) for out, c in (("lower", "low_column"), ("upper", "high_column"))}
    return attach_small(rows, named, [RUN]).withColumns(bounds)


def interval_coverage(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Share of evaluation rows with ``lower <= ups <= upper`` for each run's quantile intervals.

    Equality counts as covered; a null bound counts as not covered.
    """
    inside = (F.col("lower") <= F.col("ups")) & (F.col("ups") <= F.col("upper"))
    return (
        _with_bounds(rows, runs)
        .groupBy(RUN, F.concat_ws("->", "low_column", "high_column").alias("interval"))
        .agg(F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"))
    )


def calibrated_intervals(rows: DataFrame, low: str, high: str, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """``(intervals, offsets)``: intervals of newer posts, corrected by the errors on older ones.

    The older posts of a run are those created up to the median time. How far each lies outside its interval
    (negative inside) is its score. The offset is the ``k``-th smallest score, ``k = ceil(share * (older + 1))``, and
    moves both ends of the newer posts' intervals outwards. With too few older posts it is null. ``offsets``
    has the share of newer posts covered before and after. ``share`` is used in thousandths.
    """
    middle = kth_values(rows, [RUN], ["created_utc"], lambda n: [F.floor((n + 1) / 2).cast("long")], 0.5)
    rows = attach_small(rows, middle.select(RUN, F.col("created_utc").alias("_middle")), [RUN], "left")
    older = F.coalesce(F.col("created_utc") <= F.col("_middle"), F.lit(False))
    scores = rows.filter(older).select(RUN, F.greatest(F.col(low) - F.col("ups"), F.col("ups") - F.col(high)).alias("offset"))
    thousandths = round(share * 1000)
    wanted = kth_values(scores, [RUN], ["offset"], lambda n: [F.ceil((n + 1) * thousandths / F.lit(1000)).cast("long")], share)
    new = attach_small(rows.filter(~older), wanted.select(RUN, "offset"), [RUN], "left").withColumns(
        {"lower": F.col(low) - F.col("offset"), "upper": F.col(high) + F.col("offset")}
    )
    covered = [F.avg(F.col("ups").between(F.col(a), F.col(b)).cast("double")) for a, b in ((low, high), ("lower", "upper"))]
    offsets = new.groupBy(RUN).agg(
        F.first("offset").alias("offset"), F.count("*").alias("new_count"),
        covered[0].alias("coverage_before"), covered[1].alias("coverage_after"),
    )
    return new.select(RUN, "id", "lower", "upper"), offsets


def prediction_intervals(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Named lower and upper bounds per evaluation row and quantile pair, as stored."""
    name = F.concat_ws("_to_", *[F.replace(F.col(c), F.lit("prediction_"), F.lit("")) for c in ("low_column", "high_column")])
    return _with_bounds(rows, runs).select(RUN, "id", name.alias("interval"), "lower", "upper")


def top_weights(weights: DataFrame, kind: str, value_alias: str, k: int = 20) -> DataFrame:
    """The ``k`` largest signed values of ``kind`` per run, ties by feature; rank 1 is the largest.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per run before the shuffle.
    """
    w = Window.partitionBy(RUN).orderBy(F.col("value").desc(), F.col("feature").asc())
    return (
        weights.filter(F.col("kind") == kind)
        .select(RUN, "feature", "value")
        .distinct()
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(RUN, F.col("rank").cast("int"), "feature", F.col("value").alias(value_alias))
    )


def run_leaderboard(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Every run with its held-out error; rank 1 is the lowest rmse among runs with rows."""
    summary = error_summary(rows)
    board = runs.select(RUN, "run_name", "model_type", "status").join(summary, RUN, "left")
    ranked = (
        board.filter(F.col("test_count").isNotNull())
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("rmse").asc(), F.col(RUN).asc())))
        .select(RUN, "rank")
    )
    return board.join(ranked, RUN, "left").select(
        RUN, "run_name", "model_type", "status",
        F.coalesce(F.col("test_count"), F.lit(0)).cast("long").alias("test_count"),
        "rmse", "mae", "r2", F.col("rank").cast("int"),
    )


def default_ensemble_runs(runs: DataFrame, seed: int = 42) -> DataFrame:
    """``run_id`` of the finished runs with ``seed`` that were fitted on the log target."""
    return runs.filter((F.col("status") == "finished") & (F.col("seed") == seed) & F.col("log1p_target")).select(RUN)


def average_ensemble(rows: DataFrame, run_ids: Sequence[int] | DataFrame) -> DataFrame:
    """Unweighted mean prediction per post over ``run_ids`` (a list or a table), for posts every used run scored.

    Runs without evaluation rows are skipped; the job fails when none is left.
    """
    if isinstance(run_ids, DataFrame):
        chosen = attach_small(rows, run_ids.distinct(), [RUN], "left_semi")
    else:
        chosen = rows.filter(F.col(RUN).isin(list(run_ids)))
    used = chosen.select(RUN).distinct().count()
    if used == 0:
        raise ValueError("no run among the requested ones has evaluation rows to ensemble")
    return (
        chosen.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("_runs"),
            F.max("ups").alias("ups"),
            F.avg("prediction").alias("prediction"),
        )
        .filter(F.col("_runs") == used)
        .select("id", "ups", "prediction", F.lit(used).cast("int").alias("n_models"))
    )


def ensemble_metrics(ensemble: DataFrame) -> DataFrame:
    """Regression metrics of an averaged ensemble, as one row."""
    rows = ensemble.withColumn("error", F.col("ups").cast("double") - F.col("prediction"))
    return regression_metrics(rows, keys=[]).select("rmse", "mae", "median_ae", "r2", "test_count")


def paired_comparison(rows: DataFrame) -> DataFrame:
    """Mean absolute errors of every two runs on the posts both scored, with the gap's standard error.

    ``rows`` are evaluation rows. A post's pairs are made from the runs that scored it, so there is one
    shuffle, by post. Of two vote counts of a post the larger is the actual one.
    """
    runs = rows.groupBy("id").agg(F.collect_list(F.struct(RUN, F.col("ups").cast("double").alias("ups"), "prediction")).alias("runs"))

    def pair(a, b):
        actual = F.greatest(a["ups"], b["ups"])
        return F.struct(a[RUN].alias("run_a"), b[RUN].alias("run_b"), F.abs(actual - a["prediction"]).alias("a"), F.abs(actual - b["prediction"]).alias("b"))

    pairs = F.flatten(F.transform("runs", lambda a: F.transform(F.filter("runs", lambda b: b[RUN] > a[RUN]), lambda b: pair(a, b))))
    gap = F.col("a") - F.col("b")
    return runs.select(F.inline(pairs)).groupBy("run_a", "run_b").agg(
        F.count(F.lit(1)).alias("common_posts"), F.avg("a").alias("mae_a"), F.avg("b").alias("mae_b"), F.avg(gap).alias("mae_diff"),
        (F.stddev_samp(gap) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )

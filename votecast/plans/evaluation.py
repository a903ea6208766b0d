"""Evaluation jobs over a folder of tables (``posts``, ``runs``, ``run_predictions``, ``model_weights``).

Each job reads what it needs and returns a lazy DataFrame; nothing is collected except bounded
per-run metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.operators import evaluation as ev
from votecast.operators.features import post_text_lengths
from votecast.session import read_table, work_path
from votecast.sources.posts import write_csv, write_jsonl

PREDICTION_COLUMNS = ["run_id", "id", "community", "created_utc", "ups", "prediction"]
QUANTILE_COLUMNS = ["prediction_alpha_0p10", "prediction_alpha_0p50", "prediction_alpha_0p90"]


def eval_rows(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return ev.evaluation_rows(
        read_table(spark, tables_dir, "run_predictions"), PREDICTION_COLUMNS + (extra or [])
    )


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE, exact median absolute error and R squared of every run."""
    return ev.regression_metrics(eval_rows(spark, tables_dir)).drop("test_count")


def holdout_metrics(spark: SparkSession, tables_dir: str, json_path: str | None = None) -> DataFrame:
    """RMSE, MAE and test row count of every run, also written as one JSON object per run."""
    metrics = ev.holdout_metrics(eval_rows(spark, tables_dir))
    write_jsonl(metrics, json_path or work_path(spark, "holdout_metrics"))
    return metrics


def error_by_community(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Per run and community: count, RMSE, MAE and the RMSE rank within the run; also written as CSV."""
    table = ev.error_by_community(eval_rows(spark, tables_dir))
    write_csv(table, csv_path or work_path(spark, "error_by_community"))
    return table


def error_by_month(spark: SparkSession, tables_dir: str, csv_path: str | None = None) -> DataFrame:
    """Per run and calendar month of posting (UTC): count, RMSE, MAE; also written as CSV."""
    table = ev.error_by_month(eval_rows(spark, tables_dir))
    write_csv(table, csv_path or work_path(spark, "error_by_month"))
    return table


def mae_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities ranked by mean absolute error within each run."""
    return ev.mae_ranking(eval_rows(spark, tables_dir))


def compare_runs_on_common_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of two runs predicts better, judged on the posts that both scored, for every two runs."""
    return ev.paired_comparison(ev.evaluation_rows(read_table(spark, tables_dir, "run_predictions"), ["run_id", "id", "ups", "prediction"]))


def approx_median_abs_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based median absolute error per run and community, for very large tables."""
    return ev.approx_median_abs_error(eval_rows(spark, tables_dir))


def community_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and community: mean actual votes, mean prediction and the bias between them."""
    return ev.community_calibration(eval_rows(spark, tables_dir))


def run_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and month of posting: RMSE in that month against the run's overall RMSE."""
    return ev.run_drift_by_month(eval_rows(spark, tables_dir))


def error_by_author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: error by how many posts (latest snapshots) the row's author has in the posts table."""
    from votecast.operators.snapshots import latest_snapshot

    latest = latest_snapshot(read_table(spark, tables_dir, "posts"), ["id", "author"])
    authors = latest.filter(F.col("author").isNotNull()).groupBy("author").agg(F.count(F.lit(1)).alias("posts"))
    return ev.error_by_author_activity(eval_rows(spark, tables_dir, ["author"]), authors)


def error_by_text_length_quantile(spark: SparkSession, tables_dir: str, buckets: int = 10) -> DataFrame:
    """Error per run and equal-count bucket of text length, to compare short and long posts on equal footing."""
    lengths = post_text_lengths(read_table(spark, tables_dir, "posts"))
    return ev.error_by_length_quantile(eval_rows(spark, tables_dir), lengths, buckets).select(
        "run_id", "bucket", "min_length", "max_length", "count", "rmse", "mae", "median_abs_error"
    )


def calibrate_prediction_intervals(spark: SparkSession, tables_dir: str, offsets_path: str | None = None) -> DataFrame:
    """Correct each run's 80% vote intervals with the errors on older posts, so that newer ones are covered as promised.

    Writes each run's offset with the coverage of newer posts before and after, as JSON.
    """
    low, high = "prediction_alpha_0p10", "prediction_alpha_0p90"
    rows = read_table(spark, tables_dir, "run_predictions").select("run_id", "id", "created_utc", "ups", low, high)
    intervals, offsets = ev.calibrated_intervals(rows.dropna(subset=[low, high]).distinct(), low, high)
    write_jsonl(offsets, offsets_path or work_path(spark, "interval-offsets"))
    return intervals


def prediction_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual, absolute error and cleaned text length of every evaluation row."""
    lengths = post_text_lengths(read_table(spark, tables_dir, "posts"))
    return ev.prediction_residuals(eval_rows(spark, tables_dir), lengths)


def error_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median absolute error per equal-width text-length bin of each run."""
    lengths = post_text_lengths(read_table(spark, tables_dir, "posts"))
    return ev.error_by_length(eval_rows(spark, tables_dir), lengths)


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual counts in 40 equal-width bins per run."""
    return ev.residual_histogram(eval_rows(spark, tables_dir))


def residual_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each run's residuals on a 200-point grid."""
    return ev.residual_density(eval_rows(spark, tables_dir))


def residual_qq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal QQ points and fitted line of each run's residuals."""
    return ev.residual_qq(eval_rows(spark, tables_dir))


def pred_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against actual points per run with the common axis limit."""
    return ev.pred_vs_actual(eval_rows(spark, tables_dir))


def residuals_vs_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual against prediction per evaluation row."""
    return ev.residuals_vs_fitted(eval_rows(spark, tables_dir))


def interval_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of actual values inside each quantile interval of every run with quantiles."""
    return ev.interval_coverage(
        eval_rows(spark, tables_dir, QUANTILE_COLUMNS), read_table(spark, tables_dir, "runs")
    )


def prediction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named lower and upper bounds of every quantile interval per evaluation row."""
    return ev.prediction_intervals(
        eval_rows(spark, tables_dir, QUANTILE_COLUMNS), read_table(spark, tables_dir, "runs")
    )


def top_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest signed coefficients of each linear run."""
    return ev.top_weights(read_table(spark, tables_dir, "model_weights"), "coefficient", "coefficient")


def top_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest importances of each tree run."""
    return ev.top_weights(read_table(spark, tables_dir, "model_weights"), "importance", "importance")


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs side by side on held-out error."""
    return ev.run_leaderboard(read_table(spark, tables_dir, "runs"), eval_rows(spark, tables_dir))


def average_ensemble(spark: SparkSession, tables_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Mean prediction per post over several runs (default: finished seed-42 log-target runs)."""
    runs = read_table(spark, tables_dir, "runs")
    ids = run_ids if run_ids is not None else ev.default_ensemble_runs(runs)
    return ev.average_ensemble(eval_rows(spark, tables_dir), ids)


def ensemble_evaluation(spark: SparkSession, tables_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """Regression metrics of the averaged ensemble."""
    return ev.ensemble_metrics(average_ensemble(spark, tables_dir, run_ids))


def latest_finished_run(spark: SparkSession, tables_dir: str) -> int:
    """The finished run that started last."""
    row = (
        read_table(spark, tables_dir, "runs")
        .filter(F.col("status") == "finished")
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .first()
    )
    if row is None:
        raise ValueError("no finished run")
    return int(row["run_id"])


def evaluate_run(spark: SparkSession, tables_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Evaluate one run (default: the finished run that started last) and write its tables.

    Writes metrics as JSON; error tables per community and per month as CSV; residual, length,
    histogram, density and QQ tables as Parquet; interval coverage when the run has quantiles;
    and the top coefficients or importances when the run has weights. Returns the metrics row.
    """

    rid = run_id if run_id is not None else latest_finished_run(spark, tables_dir)
    out = out_dir or work_path(spark, f"evaluation-{rid}")
    runs = read_table(spark, tables_dir, "runs").filter(F.col("run_id") == F.lit(rid))
    rows = eval_rows(spark, tables_dir, QUANTILE_COLUMNS).filter(F.col("run_id") == F.lit(rid)).persist()
    lengths = post_text_lengths(read_table(spark, tables_dir, "posts"))
    metrics = ev.regression_metrics(rows)
    metrics.coalesce(1).write.mode("overwrite").json(f"{out}/metrics")
    write_csv(ev.error_by_community(rows), f"{out}/error_by_community")
    write_csv(ev.error_by_month(rows), f"{out}/error_by_month")
    tables = {
        "residuals": ev.prediction_residuals(rows, lengths),
        "error_by_length": ev.error_by_length(rows, lengths),
        "residual_histogram": ev.residual_histogram(rows),
        "residual_density": ev.residual_density(rows),
        "residual_qq": ev.residual_qq(rows),
        "pred_vs_actual": ev.pred_vs_actual(rows),
        "residuals_vs_fitted": ev.residuals_vs_fitted(rows),
        "mae_ranking": ev.mae_ranking(rows),
    }
    if runs.filter(F.col("quantiles").isNotNull()).limit(1).count():
        tables["interval_coverage"] = ev.interval_coverage(rows, runs)
    weights = read_table(spark, tables_dir, "model_weights").filter(F.col("run_id") == F.lit(rid))
    kinds = {r["kind"] for r in weights.select("kind").distinct().collect()}
    if "coefficient" in kinds:
        tables["top_coefficients"] = ev.top_weights(weights, "coefficient", "coefficient")
    if "importance" in kinds:
        tables["top_importances"] = ev.top_weights(weights, "importance", "importance")
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    rows.unpersist()
    return spark.read.json(f"{out}/metrics").select(
        F.col("run_id").cast("long"), "rmse", "mae", "median_ae", "r2", F.col("test_count").cast("long")
    )


# DuckDB statements over views named after the tables, stating what the jobs above return.
# Tests run them and compare with the Spark results.

EVALUATION_ROWS_SQL = """
WITH ev AS (
  SELECT DISTINCT run_id, id, community, created_utc, ups, prediction,
         prediction_alpha_0p10, prediction_alpha_0p50, prediction_alpha_0p90
  FROM run_predictions WHERE prediction IS NOT NULL
)
SELECT *, CAST(ups AS DOUBLE) - prediction AS error FROM ev
"""

REGRESSION_METRICS_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
m AS (SELECT *, avg(CAST(ups AS DOUBLE)) OVER (PARTITION BY run_id) AS mu FROM e)
SELECT run_id, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       median(abs(error)) AS median_ae,
       CASE WHEN sum((ups - mu) * (ups - mu)) = 0
            THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(error * error) / sum((ups - mu) * (ups - mu)) END AS r2
FROM m GROUP BY run_id
"""

HOLDOUT_METRICS_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL})
SELECT run_id, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, count(*) AS test_count
FROM e GROUP BY run_id
"""

ERROR_BY_COMMUNITY_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
g AS (SELECT run_id, community, count(*) AS count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
      FROM e WHERE community IS NOT NULL GROUP BY run_id, community)
SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY rmse, community) AS INTEGER) AS rank_rmse FROM g
"""

ERROR_BY_MONTH_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL})
SELECT run_id, strftime(make_timestamp(created_utc * 1000000), '%Y-%m') AS month, count(*) AS count,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM e WHERE created_utc IS NOT NULL AND abs(created_utc) <= 9223372036
GROUP BY ALL
"""

MAE_RANKING_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
g AS (SELECT run_id, community, avg(abs(error)) AS mae FROM e WHERE community IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY mae, community) AS INTEGER) AS rank FROM g
"""

COMMUNITY_CALIBRATION_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL})
SELECT run_id, community, count(*) AS count, avg(CAST(ups AS DOUBLE)) AS mean_actual,
       avg(prediction) AS mean_predicted, avg(prediction) - avg(CAST(ups AS DOUBLE)) AS bias
FROM e WHERE community IS NOT NULL GROUP BY run_id, community
"""

RUN_DRIFT_BY_MONTH_SQL = f"""
WITH m AS ({ERROR_BY_MONTH_SQL}), o AS ({HOLDOUT_METRICS_SQL})
SELECT m.run_id, m.month, m.count, m.rmse AS month_rmse, o.rmse AS overall_rmse,
       CASE WHEN o.rmse > 0 THEN m.rmse / o.rmse END AS ratio
FROM m JOIN o ON m.run_id = o.run_id
"""

ERROR_BY_AUTHOR_ACTIVITY_SQL = """
WITH e AS (
  SELECT DISTINCT run_id, id, author, ups, prediction FROM run_predictions WHERE prediction IS NOT NULL
),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS rn FROM posts) WHERE rn = 1),
a AS (SELECT author, count(*) AS posts FROM l WHERE author IS NOT NULL GROUP BY author),
t AS (SELECT e.run_id, CAST(e.ups AS DOUBLE) - e.prediction AS error,
             CASE WHEN a.posts IS NULL THEN 'unknown' WHEN a.posts >= 21 THEN '21+' WHEN a.posts >= 6 THEN '6-20'
                  WHEN a.posts >= 2 THEN '2-5' ELSE '1' END AS activity
      FROM e LEFT JOIN a ON e.author = a.author)
SELECT run_id, activity, count(*) AS count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM t GROUP BY run_id, activity
"""

# Python's whitespace (Unicode White_Space plus U+001C-U+001F) as an RE2 class, and Python's
# lower-casing of capital sigma at the end of a word and of dotted capital I.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
CLEAN_BODY_SQL = (
    "lower(replace(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace("
    "coalesce(body, ''), '(?s)```.*?```', ' ', 'g'), 'https?://[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\p{Z}]+', ' ', 'g'), "
    f"'{_WS}+', ' ', 'g')), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'), 'İ', 'i' || chr(775)))"
)

LATEST_BODY_LENGTHS_SQL = f"""
SELECT id, length({CLEAN_BODY_SQL}) AS text_length FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) AS rn FROM posts
) WHERE rn = 1
"""

PREDICTION_RESIDUALS_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}), l AS ({LATEST_BODY_LENGTHS_SQL})
SELECT run_id, e.id, error AS residual, abs(error) AS abs_error,
       CAST(coalesce(l.text_length, 0) AS INTEGER) AS text_length
FROM e LEFT JOIN l ON e.id = l.id
"""

ERROR_BY_TEXT_LENGTH_QUANTILE_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}), l AS ({LATEST_BODY_LENGTHS_SQL}),
d AS (SELECT run_id, error, CAST(coalesce(text_length, 0) AS INTEGER) AS len FROM e LEFT JOIN l ON e.id = l.id),
b AS (SELECT *, CAST(1 + (10 * (rank() OVER (PARTITION BY run_id ORDER BY len) - 1)) // count(*) OVER (PARTITION BY run_id) AS INTEGER)
        AS bucket FROM d)
SELECT run_id, bucket, min(len) AS min_length, max(len) AS max_length, count(*) AS count, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, median(abs(error)) AS median_abs_error
FROM b GROUP BY run_id, bucket
"""

CALIBRATE_PREDICTION_INTERVALS_SQL = """
WITH r AS (
  SELECT DISTINCT run_id, id, created_utc, ups, prediction_alpha_0p10 AS lo, prediction_alpha_0p90 AS hi FROM run_predictions
  WHERE prediction_alpha_0p10 IS NOT NULL AND prediction_alpha_0p90 IS NOT NULL),
m AS (SELECT run_id, quantile_disc(created_utc, 0.5) AS middle FROM r GROUP BY run_id),
c AS (SELECT r.*, coalesce(created_utc <= middle, false) AS older FROM r LEFT JOIN m USING (run_id)),
s AS (SELECT run_id, greatest(lo - ups, ups - hi) AS score,
        row_number() OVER (PARTITION BY run_id ORDER BY greatest(lo - ups, ups - hi)) AS place,
        count(*) OVER (PARTITION BY run_id) AS n FROM c WHERE older),
o AS (SELECT run_id, score FROM s WHERE place = (4 * (n + 1) + 4) // 5)
SELECT run_id, id, lo - score AS lower, hi + score AS upper FROM c LEFT JOIN o USING (run_id) WHERE NOT older
"""

ERROR_BY_LENGTH_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}), l AS ({LATEST_BODY_LENGTHS_SQL}),
d AS (SELECT run_id, CAST(coalesce(l.text_length, 0) AS DOUBLE) AS x, abs(error) AS a
      FROM e LEFT JOIN l ON e.id = l.id),
s AS (SELECT run_id, min(x) AS lo, max(x) AS hi,
             CAST(least(10, greatest(3, count(DISTINCT x))) AS INTEGER) AS k FROM d GROUP BY run_id),
s2 AS (SELECT run_id, k,
              CASE WHEN hi = lo THEN lo - CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END ELSE lo END AS lo2,
              CASE WHEN hi = lo THEN hi + CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END ELSE hi END AS hi2
       FROM s),
s3 AS (SELECT *, (hi2 - lo2) / k AS step FROM s2),
b AS (SELECT d.run_id, a,
             1 + len(list_filter(range(1, k), lambda j: (j * step + lo2) < x)) AS bin
      FROM d JOIN s3 ON d.run_id = s3.run_id),
m AS (SELECT run_id, bin, median(a) AS median_abs_error FROM b GROUP BY ALL),
g AS (SELECT run_id, CAST(j + 1 AS INTEGER) AS bin,
             ((CASE WHEN j = 0 THEN lo2 - (hi2 - lo2) * 0.001 ELSE j * step + lo2 END)
              + (CASE WHEN j + 1 = k THEN hi2 ELSE (j + 1) * step + lo2 END)) / 2 AS mid
      FROM s3, range(0, 10) t(j) WHERE j < k)
SELECT g.run_id, g.bin, g.mid, m.median_abs_error FROM g LEFT JOIN m ON g.run_id = m.run_id AND g.bin = m.bin
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
s AS (SELECT run_id,
             CASE WHEN min(error) = max(error) THEN min(error) - 0.5 ELSE min(error) END AS lo,
             CASE WHEN min(error) = max(error) THEN max(error) + 0.5 ELSE max(error) END AS hi
      FROM e GROUP BY run_id),
i0 AS (SELECT e.run_id, error, lo, hi,
              least(CAST(floor((error - lo) * (40.0 / (hi - lo))) AS INTEGER), 39) AS i
       FROM e JOIN s ON e.run_id = s.run_id),
i1 AS (SELECT *, CASE WHEN error < (CASE WHEN i = 40 THEN hi ELSE i * ((hi - lo) / 40) + lo END) THEN i - 1 ELSE i END AS i1 FROM i0),
i2 AS (SELECT *, CASE WHEN i1 != 39 AND error >= (CASE WHEN i1 + 1 = 40 THEN hi ELSE (i1 + 1) * ((hi - lo) / 40) + lo END)
                      THEN i1 + 1 ELSE i1 END AS i2 FROM i1),
c AS (SELECT run_id, i2 + 1 AS bin, count(*) AS count FROM i2 GROUP BY ALL),
g AS (SELECT run_id, CAST(j + 1 AS INTEGER) AS bin, j * ((hi - lo) / 40) + lo AS bin_lo,
             CASE WHEN j + 1 = 40 THEN hi ELSE (j + 1) * ((hi - lo) / 40) + lo END AS bin_hi
      FROM s, range(0, 40) t(j))
SELECT g.run_id, g.bin, g.bin_lo, g.bin_hi, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.run_id = c.run_id AND g.bin = c.bin
"""

RESIDUAL_DENSITY_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
s AS (SELECT run_id, count(*) AS n, stddev_samp(error) AS sd, min(error) AS lo, max(error) AS hi
      FROM e GROUP BY run_id HAVING count(*) >= 2 AND stddev_samp(error) > 0),
g AS (SELECT run_id, n, sd * pow(n, -0.2) AS h, j,
             CASE WHEN j = 199 THEN hi ELSE j * ((hi - lo) / 199) + lo END AS x FROM s, range(0, 200) t(j))
SELECT g.run_id, CAST(j + 1 AS INTEGER) AS point, x,
       sum(exp(-0.5 * ((x - error) / h) * ((x - error) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g JOIN e ON g.run_id = e.run_id GROUP BY g.run_id, j, x, n, h
"""

PRED_VS_ACTUAL_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL})
SELECT run_id, id, ups, prediction, community,
       greatest(max(CAST(ups AS DOUBLE)) OVER (PARTITION BY run_id), max(prediction) OVER (PARTITION BY run_id)) AS axis_max
FROM e
"""

RESIDUALS_VS_FITTED_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}) SELECT run_id, id, prediction, error AS residual FROM e
"""

INTERVAL_COVERAGE_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL})
SELECT e.run_id, 'prediction_alpha_0p10->prediction_alpha_0p90' AS interval,
       avg(CASE WHEN prediction_alpha_0p10 <= ups AND ups <= prediction_alpha_0p90 THEN 1.0 ELSE 0.0 END) AS coverage
FROM e JOIN runs r ON e.run_id = r.run_id
WHERE r.quantiles IS NOT NULL AND list_min(r.quantiles) = 0.1 AND list_max(r.quantiles) = 0.9
GROUP BY e.run_id
"""

PREDICTION_INTERVALS_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL})
SELECT e.run_id, id, 'alpha_0p10_to_alpha_0p90' AS interval,
       prediction_alpha_0p10 AS lower, prediction_alpha_0p90 AS upper
FROM e JOIN runs r ON e.run_id = r.run_id
WHERE r.quantiles IS NOT NULL AND list_min(r.quantiles) = 0.1 AND list_max(r.quantiles) = 0.9
"""


def _top_weights_sql(kind: str) -> str:
    return f"""
WITH w AS (SELECT DISTINCT run_id, feature, value FROM model_weights WHERE kind = '{kind}'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY value DESC, feature) AS rk FROM w)
SELECT run_id, CAST(rk AS INTEGER) AS rank, feature, value AS {kind} FROM r WHERE rk <= 20
"""


TOP_COEFFICIENTS_SQL = _top_weights_sql("coefficient")
TOP_IMPORTANCES_SQL = _top_weights_sql("importance")

RUN_LEADERBOARD_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
m AS (SELECT *, avg(CAST(ups AS DOUBLE)) OVER (PARTITION BY run_id) AS mu FROM e),
s AS (SELECT run_id, count(*) AS test_count, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
             CASE WHEN sum((ups - mu) * (ups - mu)) = 0
                  THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
                  ELSE 1 - sum(error * error) / sum((ups - mu) * (ups - mu)) END AS r2
      FROM m GROUP BY run_id),
k AS (SELECT run_id, CAST(row_number() OVER (ORDER BY rmse, run_id) AS INTEGER) AS rank FROM s)
SELECT r.run_id, r.run_name, r.model_type, r.status, CAST(coalesce(s.test_count, 0) AS BIGINT) AS test_count,
       s.rmse, s.mae, s.r2, k.rank
FROM runs r LEFT JOIN s ON r.run_id = s.run_id LEFT JOIN k ON r.run_id = k.run_id
"""

EVALUATE_RUN_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
r AS (SELECT run_id FROM runs WHERE status = 'finished' ORDER BY started_at DESC, run_id DESC LIMIT 1),
m AS (SELECT e.*, avg(CAST(ups AS DOUBLE)) OVER () AS mu FROM e WHERE run_id = (SELECT run_id FROM r))
SELECT run_id, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, median(abs(error)) AS median_ae,
       CASE WHEN sum((ups - mu) * (ups - mu)) = 0
            THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(error * error) / sum((ups - mu) * (ups - mu)) END AS r2,
       count(*) AS test_count
FROM m GROUP BY run_id
"""

def _horner_sql(coeffs: list[float], x: str) -> str:
    expr = repr(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        expr = f"({expr}) * {x} + {c!r}"
    return f"({expr})"


def _residual_qq_sql() -> str:
    from votecast.functions.stats import _A, _B, _C, _D, _E, _F

    central = f"q * {_horner_sql(_A, 'rc')} / {_horner_sql(_B, 'rc')}"
    near = f"{_horner_sql(_C, '(rt - 1.6)')} / {_horner_sql(_D, '(rt - 1.6)')}"
    far = f"{_horner_sql(_E, '(rt - 5.0)')} / {_horner_sql(_F, '(rt - 5.0)')}"
    return f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
r AS (SELECT run_id, error, row_number() OVER (PARTITION BY run_id ORDER BY error, id) AS i,
             count(*) OVER (PARTITION BY run_id) AS n FROM e),
m AS (SELECT run_id, i, error AS ordered,
             CASE WHEN i = n THEN pow(0.5, 1.0 / n) WHEN i = 1 THEN 1 - pow(0.5, 1.0 / n)
                  ELSE (i - 0.3175) / (n + 0.365) END AS p FROM r),
q AS (SELECT *, p - 0.5 AS q, 0.180625 - (p - 0.5) * (p - 0.5) AS rc, sqrt(-ln(least(p, 1 - p))) AS rt FROM m),
z AS (SELECT run_id, i, ordered,
             CASE WHEN abs(q) <= 0.425 THEN {central}
                  WHEN q < 0 THEN -(CASE WHEN rt <= 5.0 THEN {near} ELSE {far} END)
                  ELSE CASE WHEN rt <= 5.0 THEN {near} ELSE {far} END END AS theoretical FROM q)
SELECT run_id, CAST(i AS BIGINT) AS i, theoretical, ordered,
       regr_slope(ordered, theoretical) OVER (PARTITION BY run_id) AS slope,
       regr_intercept(ordered, theoretical) OVER (PARTITION BY run_id) AS intercept
FROM z
"""


RESIDUAL_QQ_SQL = _residual_qq_sql()

_ENSEMBLE_SQL = f"""
WITH e AS ({EVALUATION_ROWS_SQL}),
chosen AS (SELECT run_id FROM runs WHERE status = 'finished' AND seed = 42 AND log1p_target),
used AS (SELECT DISTINCT e.run_id FROM e JOIN chosen c ON e.run_id = c.run_id),
ens AS (SELECT id, max(ups) AS ups, avg(prediction) AS prediction, count(*) AS k
        FROM e WHERE run_id IN (SELECT run_id FROM used) GROUP BY id)
SELECT id, ups, prediction, CAST((SELECT count(*) FROM used) AS INTEGER) AS n_models
FROM ens WHERE k = (SELECT count(*) FROM used)
"""

AVERAGE_ENSEMBLE_SQL = _ENSEMBLE_SQL

ENSEMBLE_EVALUATION_SQL = f"""
WITH x AS ({_ENSEMBLE_SQL}),
m AS (SELECT *, CAST(ups AS DOUBLE) - prediction AS error, avg(CAST(ups AS DOUBLE)) OVER () AS mu FROM x)
SELECT sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, median(abs(error)) AS median_ae,
       CASE WHEN sum((ups - mu) * (ups - mu)) = 0
            THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(error * error) / sum((ups - mu) * (ups - mu)) END AS r2,
       count(*) AS test_count
FROM m
"""

COMPARE_RUNS_ON_COMMON_POSTS_SQL = """
WITH e AS (SELECT DISTINCT run_id, id, ups, prediction FROM run_predictions WHERE prediction IS NOT NULL),
p AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, abs(greatest(a.ups, b.ups) - a.prediction) AS ea,
         abs(greatest(a.ups, b.ups) - b.prediction) AS eb
  FROM e a JOIN e b ON a.id = b.id AND a.run_id < b.run_id)
SELECT run_a, run_b, count(*) AS common_posts, avg(ea) AS mae_a, avg(eb) AS mae_b, avg(ea - eb) AS mae_diff,
       stddev_samp(ea - eb) / sqrt(count(*)) AS std_error
FROM p GROUP BY run_a, run_b
"""

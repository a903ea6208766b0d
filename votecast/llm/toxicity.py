"""Toxicity classifier learnt from confirmed toxic texts and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votecast.llm.texts import runs, span_hashes, text_buffer, text_slices
from votecast.session import read_table

FEATURE_BITS = 20
#: Texts of each kind that a fit takes at most, so that they fit the driver.
TOXIC_ROWS, UNLABELLED_ROWS = 6000, 12000
THRESHOLD = 0.3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of each distinct word (letters only, A-Z lower-cased) of each text."""
    data, offsets = text_buffer(column)
    data = _LOWER[data]
    starts, ends, doc = runs(_LETTER[data], offsets)
    words = span_hashes(data, starts, ends, 0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique(doc.astype(np.int64) << FEATURE_BITS | words.astype(np.int64))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


@dataclass
class LinearModel:
    """A weight for each feature, as parallel arrays of those that count, and a bias."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        doc, feature = features(column)
        weights = np.zeros(1 << FEATURE_BITS)
        weights[self.feature] = self.weight
        return 1 / (1 + np.exp(-np.clip(self.bias + np.bincount(doc, weights[feature], len(column)), -50, 50)))


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.05,
    penalty: float = 2e-4, least_texts: int = 5,
) -> LinearModel:
    """Fit a logistic model to positive texts and unlabelled ones, each an array of features.

    The risk is that of a classifier of positives and negatives in which a share ``prior`` is positive.
    Negatives are not given: their risk is that of the unlabelled texts less ``prior`` times that of the
    positives, counted as negative. Where this falls below zero, which only overfitting can cause,
    the step undoes it (non-negative risk estimation). Features in fewer than ``least_texts`` texts are
    left out, and the absolute weights are penalised, so that most words end with no weight.
    """
    texts = positive + unlabelled
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    used, at = np.unique(np.concatenate(texts) if texts else np.zeros(0, np.int64), return_inverse=True)
    counts = np.bincount(at, minlength=len(used))
    common = counts >= least_texts
    keep, number = common[at], np.cumsum(common) - 1
    at, used = number[at[keep]], used[common]
    owner = np.repeat(np.arange(len(texts)), sizes)[keep]
    n_positive, n_unlabelled = len(positive), len(unlabelled)
    bias = float(np.log(prior / (1 - prior)))
    if not n_positive or not n_unlabelled or not len(used):
        return LinearModel(used[:0], np.zeros(0), bias)

    weight, state = np.zeros(len(used) + 1), np.zeros((2, len(used) + 1))
    weight[-1] = bias
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(weight[-1] + np.bincount(owner, weight[at], len(texts)), -50, 50)))
        toxic, other = chance[:n_positive], chance[n_positive:]
        negative_risk = -np.log1p(-np.minimum(other, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(toxic, 1 - 1e-12)).mean()
        slope = np.concatenate([-prior * toxic / n_positive, other / n_unlabelled])
        if negative_risk >= 0:
            slope[:n_positive] += prior * (toxic - 1) / n_positive
        else:
            slope = -slope
        gradient = np.append(np.bincount(at, slope[owner], len(used)), slope.sum())
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        size = rate / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
        weight -= size * state[0] / (1 - 0.9**step)
        weight[:-1] = np.sign(weight[:-1]) * np.maximum(np.abs(weight[:-1]) - size[:-1] * penalty, 0)
    used_weight = weight[:-1] != 0
    return LinearModel(used[used_weight], weight[:-1][used_weight], float(weight[-1]))


def _sample(texts: DataFrame, ids: DataFrame, rows: int) -> list[np.ndarray]:
    """Features of the texts of ``rows`` of the ``ids`` at most, chosen by a hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            doc, feature = features(batch.column("text"))
            edges = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.RecordBatch.from_arrays([lists], names=["features"])

    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    picked = texts.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(run, "features array<int>")
    column = picked.toArrow().column("features").combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.list_(pa.int32()))
    return [value.values.to_numpy().astype(np.int64) for value in column]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, unlabelled_rows: int = UNLABELLED_ROWS
) -> LinearModel:
    """Fit on up to ``toxic_rows`` texts that ``labels`` call toxic and ``unlabelled_rows`` others.

    The share of toxic texts comes from all labels. Without toxic texts every text scores 0.01.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = marks.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = min(max((counts.toxic or 0) / max(counts.n, 1), 0.01), 0.5)
    texts = docs.select("doc_id", F.col("text").cast("string"))
    ids = texts.select("doc_id")
    toxic = _sample(texts, ids.join(marks.where("toxic = 1"), "doc_id", "left_semi"), toxic_rows)
    return fit_positive_unlabelled(toxic, _sample(texts, ids, unlabelled_rows), prior)


def toxicity_score(text: Column, model: LinearModel) -> Column:
    """How likely each text is toxic, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part.column("text")) for part in slices)]))

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, model: LinearModel) -> DataFrame:
    """All columns of ``docs`` and ``toxicity_score``; a column of that name is replaced."""
    return docs.withColumn("toxicity_score", toxicity_score(F.col("text"), model))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out to measure the model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    train = ~F.coalesce(_held_out(F.col("doc_id")), F.lit(False))
    model = fit_toxicity(docs.where(train), read_table(spark, tables_dir, "labels").where(train))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score below the threshold, with their columns."""
    return docs.where(toxicity_score(F.col("text"), fit_toxicity(docs, labels)) < THRESHOLD)

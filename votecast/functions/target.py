"""The vote target and its log scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_target(ups) -> Column:
    """True where the target has a log value: not null and at least 0."""
    u = _col(ups)
    return u.isNotNull() & (u >= F.lit(0))


def to_log(ups) -> Column:
    """``ln(1 + ups)``, the scale models are fitted on."""
    return F.log1p(_col(ups).cast("double"))


def model_label(ups, log_target: bool = True) -> Column:
    """What a model is fitted on: the log scale, or the plain vote count."""
    return to_log(ups) if log_target else _col(ups).cast("double")


def from_log(value) -> Column:
    """``exp(x) - 1``, back to the vote scale; not clipped at 0."""
    return F.expm1(_col(value))


def with_votes(scored: DataFrame, log_target: bool = True, others: Sequence[str] = ()) -> DataFrame:
    """Add ``prediction`` in votes, given a model's output in ``prediction_log``; turn ``others`` into votes too.

    A model of the plain vote count has no log prediction, so that column becomes null.
    """
    votes = from_log if log_target else F.col
    out = scored.withColumns({"prediction": votes("prediction_log"), **{c: votes(c) for c in others}})
    return out if log_target else out.withColumn("prediction_log", F.lit(None).cast("double"))

"""Numeric column expressions used by the evaluation tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of Wichura's algorithm AS 241 (PPND16, 1988) for the inverse of the standard
# normal distribution function, in the published order: a0..a7, b1..b7 for the central region,
# c0..c7, d1..d7 for the intermediate tail, e0..e7, f1..f7 for the far tail.
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coeffs: list[float], x: Column) -> Column:
    """Horner evaluation of ``sum(coeffs[i] * x**i)``."""
    acc = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def with_normal_quantile(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out``, the inverse standard normal CDF of column ``p`` in (0, 1) (AS 241).

    The work is staged over a few projections: each stage refers to the previous one's columns,
    and Catalyst does not merge projections that would copy costly expressions, so the generated
    code stays small.
    """
    x = df.withColumn("_nq_q", F.col(p) - F.lit(0.5)).withColumn(
        "_nq_rt", F.sqrt(-F.log(F.least(F.col(p), F.lit(1.0) - F.col(p))))
    )
    x = x.withColumn("_nq_rc", F.lit(0.180625) - F.col("_nq_q") * F.col("_nq_q"))
    x = x.withColumn("_nq_r1", F.col("_nq_rt") - F.lit(1.6)).withColumn(
        "_nq_r5", F.col("_nq_rt") - F.lit(5.0)
    )
    x = x.withColumn("_nq_central", F.col("_nq_q") * _poly(_A, F.col("_nq_rc")) / _poly(_B, F.col("_nq_rc")))
    x = x.withColumn(
        "_nq_tail",
        F.when(
            F.col("_nq_rt") <= F.lit(5.0),
            _poly(_C, F.col("_nq_r1")) / _poly(_D, F.col("_nq_r1")),
        ).otherwise(_poly(_E, F.col("_nq_r5")) / _poly(_F, F.col("_nq_r5"))),
    )
    x = x.withColumn(
        out,
        F.when(F.abs(F.col("_nq_q")) <= F.lit(0.425), F.col("_nq_central"))
        .when(F.col("_nq_q") < F.lit(0.0), -F.col("_nq_tail"))
        .otherwise(F.col("_nq_tail")),
    )
    return x.drop("_nq_q", "_nq_rt", "_nq_rc", "_nq_r1", "_nq_r5", "_nq_central", "_nq_tail")


SQRT_2PI = math.sqrt(2.0 * math.pi)


def normal_density(z) -> Column:
    """Standard normal density."""
    z = F.col(z) if isinstance(z, str) else z
    return F.exp(F.lit(-0.5) * z * z) / F.lit(SQRT_2PI)

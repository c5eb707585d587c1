"""Correlation, least squares and Student's t tail, as aggregate expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson coefficient; null for fewer than two pairs or a constant side."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def line_sums(x: Column, y: Column, prefix: str = "") -> list[Column]:
    """Exact sufficient statistics of a least-squares line: n, Σx, Σy, Σxy, Σx².

    Integers summed as DECIMAL(38,0) never lose precision, so the fit below
    has no cancellation error even for dates far from the origin.
    """
    xd = x.cast("decimal(38,0)")
    yd = y.cast("decimal(38,0)")
    return [
        F.count(y).alias(prefix + "n"),
        F.sum(F.when(y.isNotNull(), xd)).alias(prefix + "sx"),
        F.sum(yd).alias(prefix + "sy"),
        F.sum(xd * yd).alias(prefix + "sxy"),
        F.sum(F.when(y.isNotNull(), xd * xd)).alias(prefix + "sxx"),
    ]


def line_from_sums(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column) -> tuple[Column, Column]:
    """(slope, intercept) of y = intercept + slope * x; null with < 2 distinct x."""
    nd = n.cast("decimal(38,0)")
    num = nd * sxy - sx * sy
    den = nd * sxx - sx * sx
    ok = den != F.lit(0)
    slope = F.when(ok, num.cast("double") / den.cast("double"))
    # The line passes through the means: intercept = (Σy - slope * Σx) / n.
    intercept = F.when(ok, (sy.cast("double") - slope * sx.cast("double")) / nd.cast("double"))
    return slope, intercept


def time_features(df: DataFrame, date_col: str, out_col: str = "features") -> DataFrame:
    """Add ``out_col``: a one-element MLlib vector of epoch days of ``date_col``.

    This is the input an MLlib ``LinearRegression`` needs to fit the same
    trend as ``line_sums``; epoch days rather than epoch seconds keep the
    fit independent of the session time zone.
    """
    from pyspark.ml.feature import VectorAssembler

    x = "_epoch_day"
    with_x = df.withColumn(x, F.unix_date(F.col(date_col)).cast("double"))
    return VectorAssembler(inputCols=[x], outputCol=out_col).transform(with_x).drop(x)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided tail ``2 * P(T > |t|)`` of Student's t with integer ``dof`` >= 1.

    Uses the finite series for integer degrees of freedom (Abramowitz and
    Stegun 26.7.3 and 26.7.4): with θ = atan(|t| / sqrt(ν)),
    ν odd:  A = (2/π) (θ + sinθ cosθ (1 + 2/3 cos²θ + ... ))
    ν even: A = sinθ (1 + 1/2 cos²θ + 1·3/(2·4) cos⁴θ + ... )
    and p = 1 - A.  The series is summed with a JVM higher-order function.  Small
    tails would lose their digits in 1 - A and come from ``_small_tail`` instead.
    """
    theta = F.atan(F.abs(t) / F.sqrt(dof.cast("double")))
    c2 = F.pow(F.cos(theta), 2)
    s = F.sin(theta)

    def series(n_terms: Column, num_offset: int, den_offset: int) -> Column:
        # 1 + Σ_{j=1..n_terms} Π_{i=1..j} (2i + num_offset) / (2i + den_offset) * c2
        steps = F.sequence(F.lit(1), F.greatest(n_terms, F.lit(1)))
        acc = F.aggregate(
            steps,
            F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
            lambda a, i: F.struct(
                (a["term"] * c2 * (i * 2 + num_offset) / (i * 2 + den_offset)).alias("term"),
                (a["total"] + a["term"] * c2 * (i * 2 + num_offset) / (i * 2 + den_offset)).alias("total"),
            ),
        )
        return F.when(n_terms >= 1, acc["total"]).otherwise(F.lit(1.0))

    odd_terms = ((dof - 3) / 2).cast("int")
    even_terms = ((dof - 2) / 2).cast("int")
    odd_a = F.when(
        dof == 1, theta * (2 / math.pi)
    ).otherwise((theta + s * F.cos(theta) * series(odd_terms, 0, 1)) * (2 / math.pi))
    even_a = s * series(even_terms, -1, 0)
    a = F.when(dof % 2 == 1, odd_a).otherwise(even_a)
    x = dof / (dof + t * t)
    return F.when(x < 0.5, _small_tail(x, dof)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - a)))


def _small_tail(x: Column, dof: Column) -> Column:
    """The regularised incomplete beta function I_x(dof / 2, 1 / 2) for x < 1/2, by its power series.

    With a = dof / 2 it is x^a / B(a, 1/2) * (1/a + Σ_n c_n x^n / (a + n)), where
    c_n = Π_{i<=n} (2i - 1) / 2i.  All terms are positive, so no digits cancel, and
    60 of them reach double precision.
    """
    a = dof / 2.0
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)),
        F.struct(F.lit(1.0).alias("term"), (1.0 / a).alias("total")),
        lambda s, n: F.struct(
            (s["term"] * x * (2 * n - 1) / (2 * n)).alias("term"),
            (s["total"] + s["term"] * x * (2 * n - 1) / (2 * n) / (a + n)).alias("total"),
        ),
    )["total"]
    # 1 / B(a, 1/2) is 1/π for a = 1/2 and 1/2 for a = 1, and grows by (a + 1/2) / a from a to a + 1.
    first = F.when(dof % 2 == 1, 1 / math.pi).otherwise(0.5)
    below = F.filter(F.sequence(F.lit(1), F.greatest(dof.cast("int"), F.lit(1))), lambda d: (d < dof) & (d % 2 == dof % 2))
    scale = F.aggregate(below, first, lambda product, d: product * (d + 1) / d)
    return F.pow(x, a) * scale * series


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson ``r`` over ``n`` pairs (t test, n - 2 dof).

    Null when ``n`` < 3 or ``r`` is null; 0 when ``|r|`` = 1.
    """
    dof = n - 2
    t = r * F.sqrt(dof.cast("double") / (F.lit(1.0) - r * r))
    p = F.when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(student_t_two_sided_p(t, dof))
    return F.when((n >= 3) & r.isNotNull(), p)

"""Statistical expressions evaluated per row or per group, without leaving the JVM."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


#: Up to this many trials the tail is summed term by term, beyond it by quadrature.
SUMMED_TRIALS = 5_000
_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(40)


def binomial_upper_tail(k: Column | str, n: Column | str) -> Column:
    """``P(X >= k)`` for ``X ~ Binomial(n, 1/2)``, in the JVM and in bounded time and
    memory for any ``n``."""
    k = (F.col(k) if isinstance(k, str) else k).cast("long")
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    tail = F.when(n <= SUMMED_TRIALS, _summed_tail(k, n)).otherwise(_half_beta(k.cast("double"), (n - k + 1).cast("double")))
    return (
        F.when(n.isNull() | k.isNull(), F.lit(None).cast("double"))
        .when(k <= 0, F.lit(1.0))
        .when(k > n, F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), tail)))
    )


def _summed_tail(k: Column, n: Column) -> Column:
    """Sum of ``C(n, j) / 2**n`` for ``j = k .. n`` from log-gamma terms."""
    limit = F.lit(SUMMED_TRIALS).cast("long")
    term = lambda j: _lgamma(n + 1) - _lgamma(j + 1) - _lgamma(n - j + 1) - n * F.lit(0.6931471805599453)
    largest = term(F.greatest(k, F.floor(n / 2)))
    total = F.aggregate(F.sequence(F.least(k, limit), F.least(n, limit)), F.lit(0.0), lambda sum_, j: sum_ + F.exp(term(j) - largest))
    return F.exp(largest + F.log(total))


def _half_beta(a: Column, b: Column) -> Column:
    """Regularised incomplete beta function at 1/2, which is the tail for ``a = k`` and
    ``b = n - k + 1``, for large ``a + b``.

    The density is a narrow peak around its mean, so its integral from 1/2 away from the
    mean is taken over a few widths of the peak. The peak's height follows from Stirling's
    series, in which all large terms cancel.
    """
    total = a + b
    mean = a / total
    width = F.sqrt(a * b / (total * total * (total + 1)))
    above = mean < 0.5  # integrate upwards from 1/2
    end = F.when(above, F.least(F.lit(1.0), F.greatest(mean + 10 * width, 0.5 + 5 * width))).otherwise(
        F.greatest(F.lit(0.0), F.least(mean - 10 * width, 0.5 - 5 * width)))

    def density(t: Column) -> Column:
        return F.exp((a - 1) * F.log1p((t - mean) / mean) + (b - 1) * F.log1p((mean - t) / (1 - mean)))

    points = F.array(*[F.struct(F.lit(float(x + 1) / 2).alias("x"), F.lit(float(w) / 2).alias("w")) for x, w in zip(_POINTS, _WEIGHTS)])
    area = F.aggregate(points, F.lit(0.0), lambda sum_, p: sum_ + p["w"] * density(0.5 + (end - 0.5) * p["x"])) * F.abs(end - 0.5)
    rest = lambda z: 1 / (12 * z) - 1 / (360 * z * z * z)
    height = F.sqrt(a * b / (total * float(2 * np.pi))) * F.exp(rest(total) - rest(a) - rest(b)) / (mean * (1 - mean))
    return F.when(above, 1 - area * height).otherwise(area * height)


def _lgamma(x: Column) -> Column:
    """``log(Gamma(x))`` for x >= 1 (Stirling series with a shift to x >= 8)."""
    x = x.cast("double")
    # shift small arguments up by 7 so the asymptotic series is accurate to ~1e-15
    shifted = x + F.lit(7.0)
    series = (
        (shifted - F.lit(0.5)) * F.log(shifted)
        - shifted
        + F.lit(0.9189385332046728)
        + F.lit(1.0) / (F.lit(12.0) * shifted)
        - F.lit(1.0) / (F.lit(360.0) * F.pow(shifted, 3))
        + F.lit(1.0) / (F.lit(1260.0) * F.pow(shifted, 5))
        - F.lit(1.0) / (F.lit(1680.0) * F.pow(shifted, 7))
    )
    correction = F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))
    return series - correction

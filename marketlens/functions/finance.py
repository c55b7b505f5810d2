"""Price and sentiment expressions shared by the studies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores above +0.05 are positive and below -0.05 negative; the band between is neutral.
SENTIMENT_THRESHOLD = 0.05


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when either is null or ``den`` is 0 (never infinity)."""
    return F.when(den != 0, num / den)


def bar_return(open_: Column | str, close: Column | str) -> Column:
    """Same-bar return ``(close - open) / open``; null if either is null or open is 0."""
    o, c = _c(open_), _c(close)
    return safe_ratio(c - o, o)


def direction(ret: Column | str) -> Column:
    """1 if the return is above 0, else 0; null stays null."""
    r = _c(ret)
    return F.when(r.isNotNull(), (r > 0).cast("int"))


def sentiment_category(score: Column | str, null_as: str | None = "Neutral") -> Column:
    """``Positive`` above +0.05, ``Negative`` below -0.05, else ``Neutral``.

    A null (or NaN) score gives ``null_as``: ``Neutral`` for the trigger and grid
    reports, ``None`` (no category) for the corpus profile.
    """
    s = _c(score)
    missing = s.isNull() | F.isnan(s)
    cat = (
        F.when(s > SENTIMENT_THRESHOLD, F.lit("Positive"))
        .when(s < -SENTIMENT_THRESHOLD, F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )
    return F.when(missing, F.lit(null_as)).otherwise(cat)


def nan_to_null(x: Column | str) -> Column:
    c = _c(x)
    return F.when(~F.isnan(c), c)


def centred_bin(x: Column | str, width: float) -> Column:
    """Index ``k`` of the width-``width`` bin centred on ``k * width``, closed on the right."""
    c = _c(x).cast("double")
    return F.ceil(c / F.lit(float(width)) - F.lit(0.5))


def centred_bin_by_scale(x: Column | str, per_unit: int) -> Column:
    """As ``centred_bin`` with ``width = 1 / per_unit``, computed as ``x * per_unit`` so
    that 0.15 with ``per_unit`` 10 lands in the bin of 0.1, not of 0.2."""
    c = _c(x).cast("double")
    return F.ceil(c * F.lit(float(per_unit)) - F.lit(0.5))

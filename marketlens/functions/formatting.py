"""Report formatting of metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# p-values below this threshold print in scientific notation
P_SCIENTIFIC_BELOW = 1e-4


def round_metric(x: Column | str, digits: int) -> Column:
    """Round half to even to ``digits`` places."""
    return F.bround(F.col(x) if isinstance(x, str) else x, digits)


def format_p(p: Column | str) -> Column:
    """``%.2e`` below 1e-4, otherwise ``%.4f``."""
    c = F.col(p) if isinstance(p, str) else p
    return F.when(c < P_SCIENTIFIC_BELOW, F.format_string("%.2e", c)).otherwise(F.format_string("%.4f", c))

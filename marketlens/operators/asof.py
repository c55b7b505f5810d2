"""Backward as-of join on dates with a bounded tolerance, as an equi-join.

Each right row is copied to every left date it may serve (its own date plus each
day up to the tolerance), where ``max_by`` picks the latest. The join is then a plain
equi-join on that date, and equal left rows stay apart.  The copy factor is ``tolerance + 1``,
fixed by the parameter and independent of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_join_days(left: DataFrame, right: DataFrame, left_date: str,
                   right_date: str, tolerance_days: int = 1) -> DataFrame:
    """For each left row, the right row with the greatest ``right_date`` d such that
    ``left_date - tolerance <= d <= left_date``; left rows without one are dropped.

    The right side's columns (other than its date) are added; its date is kept as
    ``right_date``.  Names other than the dates must not clash.
    """
    value_cols = [c for c in right.columns if c != right_date]
    expanded = right.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(int(tolerance_days)))).alias("_lag")
    ).withColumn("_serve", F.date_add(F.col(right_date), F.col("_lag")))
    served = expanded.groupBy("_serve").agg(F.max_by(F.struct(right_date, *value_cols), F.col(right_date)).alias("_m"))
    joined = left.join(served, left[left_date] == served["_serve"])
    return joined.select(*[left[c] for c in left.columns], *[F.col(f"_m.{c}").alias(c) for c in [right_date] + value_cols])

"""Frequent items per group with mergeable Misra-Gries summaries.

Each partition reduces its (group, item) counts to at most ``k`` counters per
group; the partition summaries are added and reduced again.  Every estimate
undercounts by at most ``T / (k + 1)`` where ``T`` is the group's total, so with
``k = ceil(1 / eps)`` the error is below ``eps * T`` without counting every item
exactly in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep the ``k`` largest counters and subtract the (k+1)-th count from them."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:k] - cut
    return kept[kept > 0]


def frequent_items(df: DataFrame, group: str, item: str, eps: float) -> DataFrame:
    """``group, item, approx_n`` (an undercount by at most ``eps`` x the group total)."""
    k = int(math.ceil(1.0 / eps))
    schema = T.StructType([T.StructField(group, T.StringType()), T.StructField(item, T.StringType()),
                           T.StructField("c", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[str, pd.Series] = {}
        for b in batches:
            for g, sub in b.groupby(group, dropna=False):
                vc = sub[item].value_counts()
                acc[g] = vc if g not in acc else acc[g].add(vc, fill_value=0)
                if len(acc[g]) > 4 * k:
                    acc[g] = _reduce(acc[g], k)
        rows = []
        for g, s in acc.items():
            for it, c in _reduce(s, k).items():
                rows.append((g, it, int(c)))
        yield pd.DataFrame(rows, columns=[group, item, "c"])

    partial = df.select(group, item).mapInPandas(summarise, schema)
    merged = partial.groupBy(group, item).agg(F.sum("c").alias("c"))
    w = Window.partitionBy(group).orderBy(F.col("c").desc())
    ranked = merged.withColumn("_r", F.row_number().over(w))
    cut = ranked.where(F.col("_r") == k + 1).select(group, F.col("c").alias("_cut"))
    out = ranked.where(F.col("_r") <= k).join(cut, group, "left").withColumn(
        "approx_n", F.col("c") - F.coalesce("_cut", F.lit(0)))
    return out.where(F.col("approx_n") > 0).select(group, item, F.col("approx_n").cast("long"))

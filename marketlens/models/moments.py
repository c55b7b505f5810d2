"""Cross-product moments ``sum(z z^T)`` of ``z = [1, x, y]``, accumulated per key.

Every linear model here (LASSO path, cross-validation, least squares) needs only
these moments.  Each task reduces its rows to one ``(p + 2)^2`` matrix per key,
and MLlib's ``Summarizer`` adds those partials; a key's state is ``(p + 2)^2``
doubles whatever its row count, and no design matrix is ever assembled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def augmented(x: Column, y: Column) -> Column:
    return F.concat(F.array(F.lit(1.0)), x.cast("array<double>"), F.array(y.cast("double")))


def _partial_schema(df: DataFrame, keys: list[str]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    return T.StructType(fields + [T.StructField("m", T.ArrayType(T.DoubleType()))])


def _emit(acc: dict, keys: list[str]) -> pd.DataFrame:
    rows = [[*k, m.ravel()] for k, m in acc.items()]
    return pd.DataFrame(rows, columns=keys + ["m"])


def cross_moments(df: DataFrame, keys: list[str], z: Column) -> DataFrame:
    """Per key: ``m`` = flattened ``sum(z z^T)``.

    Each task multiplies its rows' vectors as one matrix per key (NumPy) and emits a
    single partial per key; Spark then adds the partials, at most one per task and
    key, with ``Summarizer``.
    """
    sel = df.select(*keys, z.alias("_z"))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for b in batches:
            if b.empty:
                continue
            Z = np.vstack(b["_z"].to_numpy()).astype(float)
            for key, idx in b.groupby(keys, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                Zi = Z[idx]
                acc[key] = acc.get(key, 0.0) + Zi.T @ Zi
        yield _emit(acc, keys)

    return sum_moment_arrays(sel.mapInPandas(partial, _partial_schema(df, keys)), keys)


def moment_sums(df: DataFrame, keys: list[str], x: Column, y: Column) -> DataFrame:
    """Per key: ``m`` = flattened ``sum(z z^T)`` with ``z = [1, x, y]``, as ``array<double>``."""
    return cross_moments(df, keys, augmented(x, y))


#: About how many symbols and blocks are lifted together.
LIFT_SYMBOLS = 256
LIFT_BLOCKS = 384


def lift_block_moments(groups: DataFrame, targets: DataFrame, on: list[str], keys: list[str], daily: bool = False) -> DataFrame:
    """Moments of ``[1, x, y]`` per ``symbol`` and ``keys`` from rows that share one target.

    ``groups`` hold ``m``, the ``sum([1,x][1,x]^T)`` of the rows that are equal in ``on``
    (``block_start`` among them) and ``keys``; ``targets`` hold ``symbol``, ``on`` and ``y``.
    A group's sums do not depend on the symbol, so a symbol's moments are products of its
    targets with them.  With ``daily`` they are kept apart per ``date`` of the block.

    A task lifts the groups of some blocks to some symbols, so its memory does not grow with either.
    """
    targets = targets.where(F.col("y").isNotNull())
    symbols, blocks = targets.agg(F.count_distinct("symbol"), F.count_distinct("block_start")).first()
    parts = 1 + symbols // LIFT_SYMBOLS
    spread = F.pmod(F.hash("block_start"), F.lit(1 + blocks // LIFT_BLOCKS))
    span = (F.unix_date(F.to_date("block_start")) if daily else spread).alias("_span")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")
    left = groups.select(*on, *keys, "m", span, every_part)
    right = targets.select("symbol", *on, "y", span, F.pmod(F.hash("symbol"), F.lit(parts)).alias("_part"))
    out = ["symbol", *(["date"] if daily else []), *keys]

    def lift(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if own.empty or wanted.empty:
            return pd.DataFrame(columns=[*out, "m"])
        y = wanted.pivot(index="symbol", columns=on, values="y")
        found = []
        for key, group in own.groupby(keys, sort=False) if keys else [((), own)]:
            at = y.columns.get_indexer(pd.MultiIndex.from_frame(group[on]) if len(on) > 1 else group[on[0]])
            sums = np.stack(group["m"].to_numpy())[at >= 0]
            ret = y.to_numpy(float)[:, at[at >= 0]]
            used = ~np.isnan(ret)
            ret = np.where(used, ret, 0.0)
            size = math.isqrt(sums.shape[1])
            full = np.empty((len(y), size + 1, size + 1))
            full[:, :size, :size] = (used.astype(float) @ sums).reshape(-1, size, size)
            full[:, :size, size] = full[:, size, :size] = ret @ sums[:, :size]
            full[:, size, size] = (ret * ret) @ sums[:, 0]
            date = [group["block_start"].iloc[0].date()] if daily else []
            found += [[symbol, *date, *key, m.ravel()] for symbol, m, any_ in zip(y.index, full, used.any(axis=1)) if any_]
        return pd.DataFrame(found, columns=[*out, "m"])

    fields = [T.StructField("symbol", T.StringType()), *([T.StructField("date", T.DateType())] if daily else []),
              *[groups.schema[k] for k in keys], T.StructField("m", T.ArrayType(T.DoubleType()))]
    lifted = left.groupBy("_span", "_part").cogroup(right.groupBy("_span", "_part")).applyInPandas(lift, T.StructType(fields))
    return lifted if daily else sum_moment_arrays(lifted, out)


def sum_moment_arrays(df: DataFrame, keys: list[str], col: str = "m") -> DataFrame:
    """Add up flattened moment arrays per key (a JVM partial aggregate)."""
    summed = df.select(*keys, array_to_vector(col).alias("_v")).groupBy(*keys).agg(
        Summarizer.sum(F.col("_v")).alias("_s"))
    return summed.select(*keys, vector_to_array("_s").alias(col))


class Moments:
    """Unpacked moments of ``[1, x, y]`` (numpy side of a per-symbol solve)."""

    def __init__(self, flat: np.ndarray):
        k = int(round(np.sqrt(np.size(flat))))
        m = np.asarray(flat, dtype=float).reshape(k, k)
        self.n = m[0, 0]
        self.sx = m[0, 1:-1]
        self.sy = m[0, -1]
        self.sxx = m[1:-1, 1:-1]
        self.sxy = m[1:-1, -1]
        self.syy = m[-1, -1]
        self.p = k - 2

    @classmethod
    def total(cls, parts: list["Moments"]) -> "Moments":
        out = cls.__new__(cls)
        out.p = parts[0].p
        for attr in ("n", "sx", "sy", "sxx", "sxy", "syy"):
            setattr(out, attr, sum(getattr(q, attr) for q in parts))
        return out

    def minus(self, other: "Moments") -> "Moments":
        out = Moments.__new__(Moments)
        out.p = self.p
        for attr in ("n", "sx", "sy", "sxx", "sxy", "syy"):
            setattr(out, attr, getattr(self, attr) - getattr(other, attr))
        return out

    def sse(self, b0: float, beta: np.ndarray) -> float:
        """Sum of squared residuals of ``y - b0 - x beta`` over the rows behind these moments."""
        return float(
            self.syy - 2 * b0 * self.sy - 2 * beta @ self.sxy + self.n * b0 * b0
            + 2 * b0 * (beta @ self.sx) + beta @ self.sxx @ beta
        )

"""Long <-> wide bar frames: ``{symbol}_{field}`` columns, one row per timestamp."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["open", "high", "low", "close", "volume"]


def bars_to_wide(long: DataFrame, key: str, name_col: str, names: list[str],
                 fields: list[str] | None = None, suffixes: list[str] | None = None) -> DataFrame:
    """Pivot long bars to one row per ``key`` with a ``{name}_{suffix}`` column per
    name and field.  ``names`` is the explicit pivot list, so Spark skips the
    discovery pass and the column set does not depend on the data."""
    fields = fields or FIELDS
    suffixes = suffixes or fields
    aggs = [F.first(f, ignorenulls=True).alias(s) for f, s in zip(fields, suffixes)]
    return long.groupBy(key).pivot(name_col, names).agg(*aggs)


def wide_symbols(columns: list[str], fields: list[str] | None = None, skip: tuple[str, ...] = ("ts",)) -> dict:
    """``{symbol: {field: column}}`` for symbols that have all fields; suffixes match
    case-insensitively and symbols missing any field are skipped."""
    fields = fields or FIELDS
    found: dict[str, dict[str, str]] = {}
    pat = re.compile(r"^(.*)_(" + "|".join(fields) + r")$", re.IGNORECASE)
    for c in columns:
        if c in skip:
            continue
        m = pat.match(c)
        if m:
            found.setdefault(m.group(1), {})[m.group(2).lower()] = c
    return {s: f for s, f in found.items() if all(k in f for k in fields)}


def bars_to_long(wide: DataFrame, key: str = "ts", fields: list[str] | None = None) -> DataFrame:
    """One row per key and symbol from ``{symbol}_{field}`` columns, nulls kept."""
    fields = fields or FIELDS
    groups = wide_symbols(wide.columns, fields, (key,))
    structs = [
        F.struct(F.lit(sym).alias("symbol"), *[F.col(f"`{cols[f]}`").alias(f) for f in fields])
        for sym, cols in sorted(groups.items())
    ]
    if not structs:
        return wide.select(key).where(F.lit(False)).select(key, F.lit(None).cast("string").alias("symbol"),
                                                          *[F.lit(None).alias(f) for f in fields])
    return wide.select(key, F.inline(F.array(*structs)))


def expand_vector(df: DataFrame, col: str, prefix: str, width: int) -> DataFrame:
    """Array column to ``{prefix}_1 .. {prefix}_{width}`` columns in one projection."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.element_at(col, i).alias(f"{prefix}_{i}") for i in range(1, width + 1)])


def collect_vector(df: DataFrame, prefix: str, width: int, col: str) -> DataFrame:
    """``{prefix}_1 .. {prefix}_{width}`` columns back into one array column."""
    parts = [f"{prefix}_{i}" for i in range(1, width + 1)]
    others = [c for c in df.columns if c not in parts]
    return df.select(*others, F.array(*parts).alias(col))


def stack(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """UNION ALL by column name, tagging each row with its frame's name; columns a
    frame lacks are null."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out

"""Boosted trees for many symbols that share their rows and differ in labels only.

The 4-hour studies give every symbol the same rows, one an article, and labels that follow
from the row's block. Rows times symbols would be hundreds of times the articles, so these
pairs are never written: rows are coded once, and each task gets the coded rows, a few bytes
a feature, with the labels by block of the symbols that it fits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.models.boosting import BLOCK_ROWS, MISSING, HeldRows, boost
from marketlens.operators.numbering import number_rows
from marketlens.session import cut_lineage

#: Rows that a task may hold, at two bytes a feature and four more.
MOST_ROWS = 16_777_216
#: Tasks that fit symbols at most; each reads all coded rows.
TASKS = 192
#: Values of a feature that are told apart; the last code is for missing ones.
VALUES = 65_535
#: Different values of a feature that a task tells apart while it counts them.
TASK_VALUES = 4 * VALUES
NO_LABEL = 2

FIT_SCHEMA = ("symbol string, n_train long, n_test long, best_round int, "
              "importances array<struct<feature:int,gain:double,cover:double,frequency:double>>, "
              "tested array<struct<label:int,prob:double,n:long>>")
_IMPORTANCE = pa.struct([("feature", pa.int32()), ("gain", pa.float64()), ("cover", pa.float64()), ("frequency", pa.float64())])
_TESTED = pa.struct([("label", pa.int32()), ("prob", pa.float64()), ("n", pa.int64())])
_FIT_ARROW = pa.schema([("symbol", pa.string()), ("n_train", pa.int64()), ("n_test", pa.int64()), ("best_round", pa.int32()),
                        ("importances", pa.list_(_IMPORTANCE)), ("tested", pa.list_(_TESTED))])


def _thinned(values: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Different ``values`` in order with their counts; quantiles stand for all if there are more than ``most``."""
    values, at = np.unique(values, return_inverse=True)
    counts = np.bincount(at, counts, len(values)).astype(np.int64)
    if len(values) <= most:
        return values, counts
    seen = np.cumsum(counts)
    kept = np.unique(np.searchsorted(seen, np.linspace(1, seen[-1], most)))
    return values[kept], np.diff(seen[kept], prepend=0)


def _value_edges(rows: DataFrame, width: int) -> list[np.ndarray]:
    """Per feature, its different values, or so many quantiles if there are more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.zeros(0), np.zeros(0, np.int64))] * width
        for batch in batches:
            x = np.array([list(v) for v in batch["x"]], float).reshape(-1, width).T
            for f, column in enumerate(x):
                own = column[~np.isnan(column)]
                values, counts = found[f]
                found[f] = _thinned(np.append(values, own), np.append(counts, np.ones(len(own), np.int64)), TASK_VALUES)
        yield pd.DataFrame([(f, v.tobytes(), n.tobytes()) for f, (v, n) in enumerate(found)], columns=["feature", "values", "counts"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        values, counts = (np.concatenate([np.frombuffer(b, kind) for b in parts[c]]) for c, kind in (("values", float), ("counts", np.int64)))
        return pd.DataFrame([(parts["feature"].iloc[0], _thinned(values, counts, VALUES)[0].tobytes())])

    parts = rows.select("x").mapInPandas(count, "feature int, values binary, counts binary")
    found = {r.feature: np.frombuffer(r.edges) for r in parts.groupBy("feature").applyInPandas(merge, "feature int, edges binary").collect()}
    return [found.get(f, np.zeros(0)) for f in range(width)]


def _pack_rows(rows: DataFrame, values: list[np.ndarray]) -> DataFrame:
    """Pieces of rows in their order: ``piece, codes, place``, where ``place`` is twice the
    row's block, plus one for the block's first row."""

    def pack(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("_row")
        x = np.array([list(v) for v in own["x"]], float).T
        codes = np.array([np.where(np.isnan(c), VALUES, np.searchsorted((v[1:] + v[:-1]) / 2, c, "right")) for c, v in zip(x, values)])
        place = 2 * own["block"].to_numpy(np.int32) + own["first"].to_numpy(np.int32)
        return pd.DataFrame([(own["piece"].iloc[0], codes.astype(np.uint16).tobytes(), place.astype(np.int32).tobytes())])

    pieces = rows.withColumn("piece", F.expr(f"(_row - 1) div {BLOCK_ROWS}"))
    return pieces.groupBy("piece").applyInPandas(pack, "piece long, codes binary, place binary")


def _bins(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Bin of every value code: quantiles of the training rows, whose ``counts`` these are."""
    seen = np.cumsum(counts[: len(values)])
    bins = np.full(VALUES + 1, MISSING, np.uint8)
    if len(values):
        edges = np.zeros(0)
        if seen[-1]:
            ranks = [max(math.ceil(k / (MISSING - 1) * seen[-1]), 1) for k in range(MISSING)]
            edges = np.unique(values[np.searchsorted(seen, ranks)])
        bins[: len(values)] = np.searchsorted((edges[1:] + edges[:-1]) / 2, values, "right")
    return bins


def _fit_symbol(symbol: str, labels: np.ndarray, pieces: list[tuple[np.ndarray, np.ndarray]], values: list[np.ndarray],
                train_share: float, min_rows: int, how: tuple) -> tuple | None:
    """``labels`` holds the symbol's label at every place, ``NO_LABEL`` where it has none."""
    sizes = [int(np.count_nonzero(labels[place] != NO_LABEL)) for _, place in pieces]
    n = sum(sizes)
    if n < min_rows:
        return None
    n_train, start, blocks = math.ceil(train_share * n), 0, []
    counts = np.zeros((len(values), VALUES + 1), np.int64)
    for (codes, place), size in zip(pieces, sizes):
        label = labels[place]
        used = np.flatnonzero(label != NO_LABEL)
        early = min(max(n_train - start, 0), size)
        for train, rows in ((True, used[:early]), (False, used[early:])):
            if len(rows):
                blocks.append((train, codes, rows, label[rows]))
        for total, own in zip(counts, codes):
            total += np.bincount(own[used[:early]], minlength=VALUES + 1)
        start += size
    bins = [_bins(c, v) for c, v in zip(counts, values)]
    blocks = [(train, np.array([b[own[rows]] for b, own in zip(bins, codes)]), label) for train, codes, rows, label in blocks]
    trees, best = boost([symbol], HeldRows(symbol, blocks), *how)[symbol]
    tested: dict = {}
    for train, codes, label in blocks:
        if not train:
            scores, which = np.unique(trees.probabilities(codes, best), return_inverse=True)
            for value in (0, 1):
                for score, count in zip(scores, np.bincount(which[label == value], minlength=len(scores))):
                    if count:
                        tested[value, score] = tested.get((value, score), 0) + int(count)
    return symbol, n_train, n - n_train, best, trees.importances(best), [
        {"label": label, "prob": float(prob), "n": count} for (label, prob), count in tested.items()]


def fit_shared(rows: DataFrame, labels: DataFrame, rounds: int, depth: int, eta: float, patience: int | None,
               min_rows: int, train_share: float) -> DataFrame:
    """One row per symbol: its trees' importances, and its test rows counted by label and
    probability.

    ``rows`` hold ``block, first, x, _order, article_number``: the first ``ceil(train_share n)``
    of a symbol's rows by ``_order`` train. ``labels`` hold ``symbol, block, first_label,
    later_label``, for the first row of a block and for its others; null leaves rows out.
    """
    rows = number_rows(rows, [F.col(c) for c in ("_order", "block", "article_number")], "_row")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 1
    values = _value_edges(rows, width)
    pieces = cut_lineage(_pack_rows(rows, values))
    label = lambda c: F.coalesce(F.col(c), F.lit(NO_LABEL)).cast("int")
    own = labels.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(
        "block", label("later_label").alias("later"), label("first_label").alias("first")))).alias("labels"))
    own = number_rows(own, [F.col("symbol")], "_n").withColumn("id", F.pmod(F.col("_n") - 1, F.lit(TASKS)))
    n_tasks = max(min(own.count(), TASKS), 1)
    own = own.groupBy("id").agg(F.collect_list(F.struct("symbol", "labels")).alias("symbols"))
    # a range has one row a partition, so that each task has symbols of its own
    tasks = rows.sparkSession.range(0, n_tasks, 1, n_tasks).join(F.broadcast(own), "id")
    # replicated rows are read from the checkpoint by every task and never written again
    spread = pieces.coalesce(1).hint("shuffle_replicate_nl").crossJoin(tasks)
    how = (rounds, depth, eta, patience)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, symbols = [], []
        for batch in batches:
            held += zip(*(batch[c].to_pylist() for c in ("piece", "codes", "place")))
            symbols = symbols or batch["symbols"][:1].to_pylist()
        parts = [(np.frombuffer(c, np.uint16).reshape(width, -1), np.frombuffer(p, np.int32)) for _, c, p in sorted(held)]
        last = max((int(place.max()) for _, place in parts), default=0)
        for own in (own for task in symbols for own in task):
            at = np.full(last + 2, NO_LABEL, np.uint8)
            for v in own["labels"]:
                if 2 * v["block"] <= last:
                    at[2 * v["block"]], at[2 * v["block"] + 1] = v["later"], v["first"]
            found = _fit_symbol(own["symbol"], at, parts, values, train_share, min_rows, how)
            if found:
                yield pa.RecordBatch.from_pylist([dict(zip(_FIT_ARROW.names, found))], _FIT_ARROW)

    return cut_lineage(spread.mapInArrow(fit, FIT_SCHEMA))

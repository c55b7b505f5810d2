"""Gradient-boosted trees for binary labels, fitted per symbol from Spark histograms.

Rows are coded once: each feature's value becomes the number of its quantile bin. A level
of all symbols' trees is then one Spark job. Tasks sum the gradients of the logistic loss
per symbol, node, feature and bin, these sums meet by node, and the best split of a node
follows from them alone. However many rows a symbol has, no task holds more than a few
blocks of them, and a job depends only on the coded rows and the trees so far, so a lost
executor costs a retry.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

REG_LAMBDA = 1.0
MIN_CHILD_WEIGHT = 1.0
#: Bins of a feature; the last is for missing values.
BINS = 256
MISSING = BINS - 1
QUANTILE_ACCURACY = 100_000
#: Rows that a task codes or adds up in one piece.
BLOCK_ROWS = 65_536
BLOCKS_PER_TASK = 4
#: Rows of a symbol whose trees one task may grow: about 20 bytes each.
HELD_ROWS = 4_194_304


@dataclass
class Trees:
    """A symbol's trees, as complete binary trees of one depth. A node without a split
    sends all rows to the left."""

    depth: int
    feature: list[np.ndarray] = field(default_factory=list)  # per tree and inner node, -1 without a split
    cut: list[np.ndarray] = field(default_factory=list)  # highest bin that goes left
    missing_left: list[np.ndarray] = field(default_factory=list)
    value: list[np.ndarray] = field(default_factory=list)  # per leaf, learning rate included
    uses: list[np.ndarray] = field(default_factory=list)  # per tree: feature, gain, cover of every split

    def grow(self) -> None:
        """Start a tree that has no splits yet."""
        inner = (1 << self.depth) - 1
        self.feature.append(np.full(inner, -1))
        self.cut.append(np.zeros(inner, int))
        self.missing_left.append(np.ones(inner, bool))
        self.value.append(np.zeros(inner + 1))
        self.uses.append(np.zeros((0, 3)))

    def nodes(self, codes: np.ndarray, tree: int, levels: int) -> np.ndarray:
        """Node of each row, numbered within its level, ``levels`` below the root."""
        node = np.zeros(codes.shape[1], int)
        for level in range(levels):
            node = self.descend(codes, tree, level, node)
        return node

    def descend(self, codes: np.ndarray, tree: int, level: int, node: np.ndarray) -> np.ndarray:
        """Node of each row one level below ``level``, where it is in ``node``."""
        at = (1 << level) - 1 + node
        feature = self.feature[tree][at]
        code = codes[feature, np.arange(codes.shape[1])]
        right = np.where(code == MISSING, ~self.missing_left[tree][at], code > self.cut[tree][at])
        return 2 * node + (right & (feature >= 0))

    def probabilities(self, codes: np.ndarray, n_trees: int) -> np.ndarray:
        margin = np.zeros(codes.shape[1])
        for tree in range(n_trees):
            margin += self.value[tree][self.nodes(codes, tree, self.depth)]
        return 1 / (1 + np.exp(-margin))

    def split(self, level: int, node: int, found: Split, eta: float) -> None:
        """Apply the best split of a node, or make the node a leaf if there is none."""
        at, below = (1 << level) - 1 + node, self.depth - level
        if found.feature < 0:
            self.value[-1][node << below] = eta * found.left
            return
        self.feature[-1][at], self.cut[-1][at], self.missing_left[-1][at] = found.feature, found.cut, found.missing_left
        self.uses[-1] = np.vstack([self.uses[-1], [found.feature, found.gain, found.cover]])
        if below == 1:
            self.value[-1][2 * node : 2 * node + 2] = eta * found.left, eta * found.right

    def importances(self, n_trees: int) -> list[dict]:
        """Per feature used, its shares of all gain, of all cover (summed second
        derivatives of the rows it splits) and of all splits."""
        uses = pd.DataFrame(np.vstack([np.zeros((0, 3)), *self.uses[:n_trees]]), columns=["feature", "gain", "cover"])
        sums = uses.assign(frequency=1.0).groupby("feature").sum()
        return [{"feature": int(f), **row} for f, row in (sums / sums.sum()).to_dict("index").items()]


@dataclass
class Split:
    """Best split of a node; without one, ``feature`` is -1 and ``left`` the leaf's value."""

    feature: int
    cut: int
    missing_left: bool
    gain: float
    cover: float
    left: float
    right: float


def best_split(sums: np.ndarray) -> Split:
    """Best split from gradient sums by (first or second derivative, feature, bin)."""
    g, h = sums
    G, H = g[0].sum(), h[0].sum()
    best = Split(-1, 0, True, 0.0, H, -G / (H + REG_LAMBDA), 0.0)
    below_g, below_h = np.cumsum(g[:, :MISSING], axis=1), np.cumsum(h[:, :MISSING], axis=1)
    occupied = h[:, :MISSING] > 0
    best_gain = 1e-12
    for missing_left in (True, False):
        left_g, left_h = (below + missing_left * s[:, MISSING:] for below, s in ((below_g, g), (below_h, h)))
        right_g, right_h = G - left_g, H - left_h
        gain = left_g**2 / (left_h + REG_LAMBDA) + right_g**2 / (right_h + REG_LAMBDA) - G * G / (H + REG_LAMBDA)
        # a cut must part rows that have a value
        allowed = occupied & (below_h < below_h[:, -1:] * (1 - 1e-12)) & (left_h >= MIN_CHILD_WEIGHT) & (right_h >= MIN_CHILD_WEIGHT)
        gain = np.where(allowed, gain, -np.inf)
        feature, cut = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[feature, cut] > best_gain + 1e-12:
            best_gain = gain[feature, cut]
            left, right = (-a[feature, cut] / (b[feature, cut] + REG_LAMBDA) for a, b in ((left_g, left_h), (right_g, right_h)))
            best = Split(int(feature), int(cut), missing_left, best_gain / 2, H, left, right)
    return best


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    x = np.array([list(v) for v in rows["x"]], float).T
    return pd.DataFrame([(rows["symbol"].iloc[0], rows["train"].iloc[0], x.tobytes(), rows["label"].to_numpy(np.uint8).tobytes())])


def _code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace values by the number of their bin; bins meet halfway between edges."""
    for batch in batches:
        coded = []
        for x, label, edges in zip(batch["x"], batch["label"], batch["edges"]):
            columns = np.frombuffer(x).reshape(-1, len(label))
            edges = [np.unique(e if e is not None else []) for e in edges]
            bins = [np.searchsorted((e[1:] + e[:-1]) / 2, c, "right") for c, e in zip(columns, edges)]
            coded.append(np.where(np.isnan(columns), MISSING, bins).astype(np.uint8).tobytes())
        yield pd.DataFrame({"symbol": batch["symbol"], "train": batch["train"], "codes": coded, "label": batch["label"]})


def code_rows(rows: DataFrame, n_rows: int, width: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``n_rows`` rows ``symbol, train, place, x, label`` in blocks of coded features.

    Bins are quantiles of the training rows, and exact where a feature has fewer than 255
    different values. ``place`` numbers the rows of a symbol's training and test part.
    """
    inner = [k / (MISSING - 1) for k in range(MISSING)]
    # nulls and NaN are missing values
    value = lambda f: F.when(~F.isnan(F.col("x")[f]), F.col("x")[f])
    edges = rows.where("train").groupBy("symbol").agg(
        F.array(*[F.percentile_approx(value(f), inner, QUANTILE_ACCURACY) for f in range(width)]).alias("edges"))
    blocks = rows.withColumn("block", F.expr(f"place div {block_rows}")).groupBy("symbol", "train", "block").applyInPandas(
        _pack, "symbol string, train boolean, x binary, label binary")
    coded = blocks.join(edges, "symbol").mapInPandas(_code, "symbol string, train boolean, codes binary, label binary")
    return cut_lineage(coded.repartition(1 + n_rows // (BLOCKS_PER_TASK * block_rows)))


def _each(batch: pd.DataFrame) -> Iterator[tuple[str, bool, np.ndarray, np.ndarray]]:
    for symbol, train, codes, label in zip(batch["symbol"], batch["train"], batch["codes"], batch["label"]):
        label = np.frombuffer(label, np.uint8)
        yield symbol, train, np.frombuffer(codes, np.uint8).reshape(-1, len(label)), label


def gradient_sums(blocks: Iterable[pd.DataFrame], models: dict[str, Trees], level: int) -> dict[tuple[str, int], np.ndarray]:
    """Sums by (first or second derivative, feature, bin) for each symbol and node of one
    level of the newest trees. At the root, node -1 counts the errors that the trees
    before make on test rows, and these rows."""
    found: dict[tuple[str, int], np.ndarray] = {}
    for symbol, train, codes, label in (block for batch in blocks for block in _each(batch)):
        if symbol not in models or not (train or level == 0):
            continue
        trees = models[symbol]
        p = trees.probabilities(codes, len(trees.value) - 1)
        if not train:
            found[symbol, -1] = found.get((symbol, -1), 0) + np.array([np.sum((p > 0.5) != label), len(label)], float)
            continue
        size = BINS << level
        place = trees.nodes(codes, -1, level) * BINS + codes
        sums = np.array([[np.bincount(c, weights, size) for c in place] for weights in (p - label, p * (1 - p))])
        for node, part in enumerate(np.split(sums, 1 << level, axis=2)):
            if part[1].any():
                found[symbol, node] = found.get((symbol, node), 0) + part
    return found


def _level_in_spark(blocks: DataFrame, width: int) -> Callable:
    """One level of many symbols' trees as a Spark job. A group holds the sums of one node,
    at most one from each task."""

    def grow(models: dict[str, Trees], level: int) -> list[tuple[str, int, Split]]:
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = gradient_sums(batches, models, level)
            yield pd.DataFrame([(*key, sums.ravel()) for key, sums in found.items()], columns=["symbol", "node", "sums"])

        def decide(parts: pd.DataFrame) -> pd.DataFrame:
            symbol, node = parts["symbol"].iloc[0], parts["node"].iloc[0]
            return pd.DataFrame([(symbol, node, *vars(_decide(node, parts["sums"].sum(), width)).values())])

        sums = blocks.mapInPandas(partial, "symbol string, node int, sums array<double>")
        return [(r[0], r[1], Split(*r[2:])) for r in sums.groupBy("symbol", "node").applyInPandas(decide, _SPLITS).collect()]

    return grow


_SPLITS = "symbol string, node int, feature int, cut int, missing_left boolean, gain double, cover double, left double, right double"


def _decide(node: int, sums: np.ndarray, width: int) -> Split:
    """Best split of a node, or for node -1 the share of errors as ``gain``."""
    if node < 0:
        return Split(-1, 0, True, float(sums[0] / sums[1]), 0.0, 0.0, 0.0)
    return best_split(sums.reshape(2, width, BINS))


class HeldRows:
    """Grows the trees of one symbol whose coded rows fit one task. Each row keeps its node
    and the margin of the finished trees, so a level costs the same in every round."""

    def __init__(self, symbol: str, blocks: list[tuple[bool, np.ndarray, np.ndarray]]):
        """``blocks`` are training or test rows, as codes and labels."""
        self.symbol, self.blocks = symbol, blocks
        self.width = len(blocks[0][1])
        self.margins = [np.zeros(len(label)) for _, _, label in blocks]
        self.places = [np.zeros(len(label), np.uint16) for _, _, label in blocks]

    def __call__(self, models: dict[str, Trees], level: int) -> list[tuple[str, int, Split]]:
        trees = models[self.symbol]
        sums, errors = np.zeros((2, self.width, BINS << level)), np.zeros(2)
        for (train, codes, label), margin, place in zip(self.blocks, self.margins, self.places):
            if level == 0:
                self._finish(trees, train, codes, margin, place)
            elif train:
                place[:] = trees.descend(codes, -1, level - 1, place.astype(int))
            if not train and level:
                continue
            p = 1 / (1 + np.exp(-margin))
            if train:
                bins = place.astype(int) * BINS + codes
                for total, weights in zip(sums, (p - label, p * (1 - p))):
                    for feature, own in enumerate(bins):
                        total[feature] += np.bincount(own, weights, BINS << level)
            else:
                errors += np.sum((p > 0.5) != label), len(label)
        nodes = [(n, part) for n, part in enumerate(np.split(sums, 1 << level, axis=2)) if part[1].any()]
        tested = [(-1, errors)] if errors[1] else []
        return [(self.symbol, n, _decide(n, part, self.width)) for n, part in tested + nodes]

    def _finish(self, trees: Trees, train: bool, codes: np.ndarray, margin: np.ndarray, place: np.ndarray) -> None:
        """Add the tree before the newest to the margin."""
        last = len(trees.value) - 2
        if last >= 0:
            leaf = (trees.descend(codes, last, trees.depth - 1, place.astype(int)) if train
                    else trees.nodes(codes, last, trees.depth))
            margin += trees.value[last][leaf]
        place[:] = 0


def boost(symbols: list[str], grow_level: Callable, rounds: int, depth: int, eta: float,
          patience: int | None) -> dict[str, tuple[Trees, int]]:
    """Grow the trees of all symbols together, level by level; ``grow_level`` finds splits."""
    models = {s: Trees(depth) for s in symbols}
    best = {s: (np.inf, 0) for s in symbols}
    growing = dict(models)
    for done in range(rounds + (patience is not None)):
        for trees in growing.values():
            trees.grow()
        for level in range(depth):
            splits = grow_level(growing, level)
            if level == 0 and done and patience is not None:
                errors = {s: 0.0 for s in growing} | {s: found.gain for s, node, found in splits if node < 0}
                for s, error in errors.items():
                    if error < best[s][0]:
                        best[s] = error, done
                growing = {s: t for s, t in growing.items() if done - best[s][1] < patience and done < rounds}
                if not growing:
                    return {s: (models[s], best[s][1]) for s in symbols}
            for s, node, found in splits:
                if s in growing and node >= 0:
                    growing[s].split(level, node, found, eta)
    return {s: (models[s], rounds) for s in symbols}


def fit(blocks: DataFrame, sizes: dict[str, int], width: int, rounds: int, depth: int, eta: float,
        patience: int | None = None, held_rows: int = HELD_ROWS) -> dict[str, tuple[Trees, int]]:
    """Boost up to ``rounds`` trees for every symbol; returns each one's trees and best round.

    With ``patience``, a symbol stops once the error on its test rows has not improved for
    that many rounds. ``sizes`` are the symbols' numbers of rows. Symbols of more than
    ``held_rows`` rows grow in Spark jobs, one a level; for a smaller one a task takes the
    same steps in memory.
    """
    how = (rounds, depth, eta, patience)
    blocks = blocks if patience is not None else blocks.where("train")

    def in_memory(own: pd.DataFrame) -> pd.DataFrame:
        symbol = own["symbol"].iloc[0]
        held = HeldRows(symbol, [block[1:] for block in _each(own)])
        return pd.DataFrame({"symbol": [symbol], "fit": [pickle.dumps(boost([symbol], held, *how)[symbol])]})

    large = sorted(s for s, n in sizes.items() if n > held_rows)
    spread = F.col("symbol").isin(large)
    # a stated number of partitions keeps these short but slow groups apart
    small = blocks.where(~spread).repartition(1 + len(sizes), "symbol").groupBy("symbol").applyInPandas(
        in_memory, "symbol string, fit binary").collect()
    found = {r.symbol: pickle.loads(r.fit) for r in small}
    return found | (boost(large, _level_in_spark(blocks.where(spread), width), *how) if large else {})


def score(blocks: DataFrame, models: dict[str, tuple[Trees, int]]) -> DataFrame:
    """``symbol, label, prob`` of every test row."""
    shared = blocks.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, _, codes, label in _each(batch):
                trees, n_trees = shared.value[symbol]
                yield pd.DataFrame({"symbol": symbol, "label": label.astype(np.int32), "prob": trees.probabilities(codes, n_trees)})

    return blocks.where("NOT train").mapInPandas(run, "symbol string, label int, prob double")

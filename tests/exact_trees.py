"""Plain second-order boosted trees, to check the library's histogram trees against.

Splits are exact greedy on pre-sorted features; a missing value goes to the side that
gains more.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

REG_LAMBDA = 1.0
MIN_CHILD_WEIGHT = 1.0


@dataclass
class Node:
    feature: int = -1
    threshold: float = 0.0
    missing_left: bool = True
    left: "Node | None" = None
    right: "Node | None" = None
    value: float = 0.0


@dataclass
class Booster:
    trees: list = field(default_factory=list)
    eta: float = 0.1
    uses: list = field(default_factory=list)  # per tree: {feature: [gain, cover, splits]}

    def margin(self, X: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        out = np.zeros(len(X))
        for t in self.trees[: n_trees if n_trees is not None else len(self.trees)]:
            out += self.eta * _predict(t, X)
        return out

    def proba(self, X: np.ndarray, n_trees: int | None = None) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.margin(X, n_trees)))

    def importances(self, n_trees: int) -> dict:
        """Per feature used, its shares of all gain, of all cover (summed second
        derivatives of the rows it splits) and of all splits."""
        total: dict[int, np.ndarray] = {}
        for tree in self.uses[:n_trees]:
            for f, v in tree.items():
                total[f] = total.get(f, 0.0) + v
        whole = sum(total.values())
        return {f: tuple((v / whole).tolist()) for f, v in total.items()}

    def gain_shares(self, n_trees: int) -> dict:
        return {f: shares[0] for f, shares in self.importances(n_trees).items()}


def _predict(node: Node, X: np.ndarray) -> np.ndarray:
    out = np.empty(len(X))
    stack = [(node, np.arange(len(X)))]
    while stack:
        nd, idx = stack.pop()
        if nd.left is None:
            out[idx] = nd.value
            continue
        x = X[idx, nd.feature]
        miss = np.isnan(x)
        go_left = np.where(miss, nd.missing_left, x < nd.threshold)
        stack.append((nd.left, idx[go_left]))
        stack.append((nd.right, idx[~go_left]))
    return out


def _score(g: float, h: float) -> float:
    return g * g / (h + REG_LAMBDA)


def _best_split(X: np.ndarray, g: np.ndarray, h: np.ndarray, idx: np.ndarray):
    G, H = g[idx].sum(), h[idx].sum()
    parent = _score(G, H)
    best = (0.0, None)
    for f in range(X.shape[1]):
        x = X[idx, f]
        ok = ~np.isnan(x)
        xs_idx = idx[ok]
        if len(xs_idx) < 2:
            continue
        order = np.argsort(X[xs_idx, f], kind="mergesort")
        xv = X[xs_idx, f][order]
        gc = np.cumsum(g[xs_idx][order])
        hc = np.cumsum(h[xs_idx][order])
        gm, hm = G - gc[-1], H - hc[-1]  # missing rows
        cut = np.flatnonzero(xv[1:] > xv[:-1])  # split after position cut
        if len(cut) == 0:
            continue
        gl, hl = gc[cut], hc[cut]
        for miss_left in (True, False):
            GL = gl + (gm if miss_left else 0.0)
            HL = hl + (hm if miss_left else 0.0)
            GR, HR = G - GL, H - HL
            valid = (HL >= MIN_CHILD_WEIGHT) & (HR >= MIN_CHILD_WEIGHT)
            if not valid.any():
                continue
            gain = GL * GL / (HL + REG_LAMBDA) + GR * GR / (HR + REG_LAMBDA) - parent
            gain = np.where(valid, gain, -np.inf)
            k = int(np.argmax(gain))
            if gain[k] > best[0] + 1e-12:
                thr = 0.5 * (xv[cut[k]] + xv[cut[k] + 1])
                best = (float(gain[k]), (f, thr, miss_left))
    return best


def _grow(X, g, h, idx, depth, max_depth, uses) -> Node:
    G, H = g[idx].sum(), h[idx].sum()
    leaf = Node(value=-G / (H + REG_LAMBDA))
    if depth >= max_depth or len(idx) < 2:
        return leaf
    gain, split = _best_split(X, g, h, idx)
    if split is None:
        return leaf
    f, thr, miss_left = split
    x = X[idx, f]
    go_left = np.where(np.isnan(x), miss_left, x < thr)
    uses[f] = uses.get(f, 0.0) + np.array([0.5 * gain, H, 1.0])
    return Node(f, thr, miss_left,
                _grow(X, g, h, idx[go_left], depth + 1, max_depth, uses),
                _grow(X, g, h, idx[~go_left], depth + 1, max_depth, uses))


def fit(X: np.ndarray, y: np.ndarray, rounds: int, depth: int, eta: float,
        X_eval: np.ndarray | None = None, y_eval: np.ndarray | None = None,
        patience: int | None = None) -> tuple[Booster, int]:
    """Boost ``rounds`` trees; with ``patience``, stop once the evaluation error has
    not improved for that many rounds.  Returns the model and the best round."""
    booster = Booster(eta=eta)
    margin = np.zeros(len(y))
    eval_margin = np.zeros(len(y_eval)) if y_eval is not None else None
    best_round, best_err, since = 0, math.inf, 0
    for r in range(1, rounds + 1):
        p = 1.0 / (1.0 + np.exp(-margin))
        g, h = p - y, p * (1 - p)
        uses: dict[int, np.ndarray] = {}
        tree = _grow(X, g, h, np.arange(len(y)), 0, depth, uses)
        booster.trees.append(tree)
        booster.uses.append(uses)
        margin += eta * _predict(tree, X)
        if eval_margin is not None:
            eval_margin += eta * _predict(tree, X_eval)
            err = float(np.mean((eval_margin > 0).astype(int) != y_eval)) if len(y_eval) else 0.0
            if err < best_err:
                best_err, best_round, since = err, r, 0
            else:
                since += 1
                if patience is not None and since >= patience:
                    break
    if patience is None:
        best_round = len(booster.trees)
    return booster, best_round


def auc(y: np.ndarray, p: np.ndarray) -> float | None:
    pos, neg = p[y == 1], p[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    allv = np.concatenate([pos, neg])
    order = np.argsort(allv, kind="mergesort")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i:j + 1]] = 0.5 * (i + j) + 1
        i = j + 1
    return float((ranks[: len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg)))


def binomial_tail(k: int, n: int) -> float:
    if k <= 0:
        return 1.0
    if k > n:
        return 0.0
    terms = [math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) - n * math.log(2) for j in range(k, n + 1)]
    m = max(terms)
    return min(1.0, math.exp(m) * sum(math.exp(t - m) for t in terms))

"""Induced suffix sorting of byte strings, vectorised over whole queues.

Only suffixes that start at a local minimum of the text ("seeds": smaller than what
follows, after a larger byte) are sorted by comparison. The place of every other suffix
follows from the suffix one byte to its right: one pass in ascending order places those
larger than their right neighbour, one in descending order the rest. Each first byte has
a first-in-first-out queue, which together act as a priority queue over suffixes.
"""

from __future__ import annotations

import numpy as np

_WORD = 8


def _words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number that orders like the bytes."""
    return np.lib.stride_tricks.sliding_window_view(text, _WORD)[at].copy().view(">u8")[:, 0].astype(np.uint64)


def _sort_by_prefix(padded: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by their first ``depth`` bytes, eight bytes a round; later
    rounds only touch positions whose prefixes are still equal."""
    keys = _words_at(padded, at)
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    group = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(at) else at
    for done in range(_WORD, depth, _WORD):
        same = np.zeros(len(at) + 1, bool)
        same[1:-1] = group[1:] == group[:-1]
        open_ = np.flatnonzero(same[1:] | same[:-1])
        if not len(open_):
            break
        keys = _words_at(padded, at[open_] + done)
        order = np.lexsort((keys, group[open_]))
        at[open_], keys = at[open_[order]], keys[order]
        new = np.ones(len(at), bool)
        new[1:] = group[1:] != group[:-1]
        new[open_[1:]] |= keys[1:] != keys[:-1]
        group = np.cumsum(new)
    return at


def _deal(queues: list[list[np.ndarray]], at: np.ndarray, first: np.ndarray) -> None:
    """Append positions, in order, to the queues of their first bytes."""
    if len(at):
        order = np.argsort(first, kind="stable")
        at = at[order]
        count = np.bincount(first)
        stop = np.cumsum(count)
        for byte in np.flatnonzero(count).tolist():
            queues[byte].append(at[stop[byte] - count[byte] : stop[byte]])


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by at least their first ``depth`` bytes."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int32)
    padded = np.concatenate([text, np.zeros(depth + 2 * _WORD, np.uint8)])
    # A suffix is small if the first byte that differs from its own is larger.
    differs = np.append(text[1:] != text[:-1], True)
    stop = np.flatnonzero(differs)
    rises = np.append(text[stop[:-1] + 1] > text[stop[:-1]], False)
    small = np.repeat(rises, np.diff(stop, prepend=-1))
    seeds = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + np.int32(1)
    seeds = _sort_by_prefix(padded, seeds, depth)
    cuts = np.searchsorted(text[seeds], np.arange(257)) if len(seeds) else np.zeros(257, int)

    up: list[list[np.ndarray]] = [[] for _ in range(256)]
    large: list[list[np.ndarray]] = [[] for _ in range(256)]
    up[text[-1]].append(np.array([n - 1], np.int32))

    # First byte and kind in one value; the last entry stands for "nothing to the left".
    code = np.append(text.astype(np.int16) + np.where(small, 256, 0).astype(np.int16), np.int16(512))

    def left(at: np.ndarray, want_small: bool) -> tuple[np.ndarray, np.ndarray]:
        before = at - np.int32(1)
        first = code[before]
        chosen = np.flatnonzero(first >> 8 == want_small)
        return before[chosen], first[chosen].astype(np.uint8)

    for byte in range(256):
        queue, up[byte] = up[byte], []
        while queue:
            now = np.concatenate(queue)
            large[byte].append(now)
            before, first = left(now, False)
            queue = [before[first == byte]] if (first == byte).any() else []
            _deal(up, before[first != byte], first[first != byte])
        _deal(up, *left(seeds[cuts[byte] : cuts[byte + 1]], False))

    down: list[list[np.ndarray]] = [[] for _ in range(256)]
    found = []
    for byte in range(255, -1, -1):
        queue, down[byte] = down[byte], []
        while queue:
            now = np.concatenate(queue)
            found.append(now)
            before, first = left(now, True)
            queue = [before[first == byte]] if (first == byte).any() else []
            _deal(down, before[first != byte], first[first != byte])
        if large[byte]:
            now = np.concatenate(large[byte])[::-1]
            found.append(now)
            _deal(down, *left(now, True))
    return np.concatenate(found)[::-1]


def first_owners(text: np.ndarray, start: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """For each ``width``-byte string ``text[start:start + width]``, the smallest owner of
    an equal string. ``start`` ascends without repeats."""
    place = np.full(len(text), -1, np.int32)
    place[start] = np.arange(len(start), dtype=np.int32)
    order = place[sorted_suffixes(text, width)]
    order = order[order >= 0]
    padded = np.concatenate([text, np.zeros(2 * _WORD, np.uint8)])
    at = start[order]
    opens = np.zeros(len(order), bool)
    opens[:1] = True
    for offset in [*range(0, width - _WORD, _WORD), max(0, width - _WORD)]:
        words = _words_at(padded, at + offset)
        opens[1:] |= words[1:] != words[:-1]
    first = np.empty(len(order), owner.dtype)
    if len(order):
        smallest = np.minimum.reduceat(owner[order], np.flatnonzero(opens))
        first[order] = smallest[np.cumsum(opens) - 1]
    return first

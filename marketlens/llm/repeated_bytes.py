"""Remove byte strings that an earlier document holds too, by suffix sorting.

The texts of all documents are far larger than memory, and so are their suffixes. So
the sort is split by content, and Spark's disk-backed shuffle carries the queues between
tasks:

1. Each ``width``-byte window names one of its inner grams, the one with the smallest
   hash, as its seed. Equal windows have equal seeds wherever they stand. Seeds that
   occur once in the corpus cannot lie in a repeat, and their windows are settled.
2. Windows in a row that share a seed form a segment. Each slice of documents sends
   every distinct segment with a repeated seed to the shard of that seed, where all
   copies of its windows meet.
3. A shard merges segments of equal bytes and sorts the suffixes of what remains by
   induction (see :mod:`marketlens.llm.suffixes`). Neighbours with a common prefix of ``width`` bytes
   are one string, which belongs to the earliest slice. The shard answers with a bit per
   window. Repeats between the documents of one slice are found in the same way there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exchange
from marketlens.llm.arrays import byte_symbols, chunks, covered, mix, span_keys, text_bytes
from marketlens.llm.suffixes import first_owners


#: Parts of a shard by seed, so that a shard can be sorted a few parts at a time.
PARTS = 32
PART_BYTES = 2 << 20
#: Texts are searched for seeds in pieces whose arrays fit a processor's cache.
SEED_CHUNK = 1 << 17


class Segments(NamedTuple):
    """Runs of windows with one seed: row, first byte, number of windows, seed's hash."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    seed: np.ndarray


def _segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    gram = width // 2
    span = width - gram + 1  # grams in a window
    found = [np.zeros((4, 0), np.int64)]
    for first, stop in chunks(offsets, SEED_CHUNK):
        low, high = offsets[first], offsets[stop]
        n = high - low - gram + 1
        if n < span:
            continue
        at = np.arange(n)
        keys = span_keys(byte_symbols(data[low:high]), at, at + gram)
        # Half a hash and the position in one number: the least is the leftmost smallest.
        best, reach = keys & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64), 1
        while reach < span:  # least of `reach` grams, then of up to twice as many
            step = min(reach, span - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        where = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edges = offsets[first : stop + 1] - low
        row = np.repeat(np.arange(first, stop), np.diff(edges))
        whole = np.flatnonzero(row[: len(where)] == row[width - 1 :])
        where, row = where[whole], row[whole]
        opens = np.ones(len(whole), bool)
        opens[1:] = (where[1:] != where[:-1]) | (row[1:] != row[:-1])
        opens = np.flatnonzero(opens)
        windows = np.diff(np.append(opens, len(whole)))
        seed = mix(keys[where[opens]] + np.uint64(1))  # smallest hashes are alike; shards need even ones
        found.append(np.stack([row[opens], whole[opens] + low, windows, seed.view(np.int64)]))
    row, start, windows, seed = np.concatenate(found, axis=1)
    return Segments(row, start, windows, seed.view(np.uint64))


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one after another."""
    skip = np.cumsum(length) - length
    return np.repeat(start - skip, length) + np.arange(length.sum())


def _merge_equal(text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """For each segment of ``text``, the first one with the same bytes. Hashes propose
    pairs, the bytes decide."""
    key = span_keys(byte_symbols(text), start, start + length)
    _, first, inverse = np.unique(key, return_index=True, return_inverse=True)
    same = first[inverse]
    copies = np.flatnonzero((same != np.arange(len(start))) & (length[same] == length))
    same_bytes = text[_ranges(start[copies], length[copies])] == text[_ranges(start[same[copies]], length[copies])]
    equal = np.logical_and.reduceat(same_bytes, np.cumsum(length[copies]) - length[copies]) if len(copies) else copies
    result = np.arange(len(start))
    result[copies[equal.astype(bool)]] = same[copies[equal.astype(bool)]]
    return result


def _held_earlier(text: np.ndarray, windows: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Per window of the segments that ``text`` joins: does a smaller owner hold it too?"""
    length = windows + width - 1
    start = np.cumsum(length) - length
    same = _merge_equal(text, start, length)
    kept = np.flatnonzero(same == np.arange(len(same)))
    least = owner.copy()
    np.minimum.at(least, same, owner)
    size, span = windows[kept], length[kept]
    first = first_owners(text[_ranges(start[kept], span)], _ranges(np.cumsum(span) - span, size),
                         np.repeat(least[kept], size), width)
    opens = np.zeros(len(same), np.int64)
    opens[kept] = np.cumsum(size) - size
    return first[_ranges(opens[same], windows)] < np.repeat(owner, windows)


def _read(table: pa.Table, width: int):
    table, rank = exchange.in_id_order(table)
    data, offsets = text_bytes(table["text"])
    return table, rank, data, offsets, _segments(data, offsets, width)


def _distinct(data: np.ndarray, segments: Segments, chosen: np.ndarray, width: int, buckets: int):
    """One of each distinct chosen segment in sending order (by part of the shard, then
    content), the parts, and for every chosen segment its place in that order."""
    content = np.zeros(len(chosen), np.uint64)
    start = segments.start[chosen]
    stop = start + segments.windows[chosen] + width - 1
    cut = np.searchsorted(start, np.arange(0, len(data) + 1, 1 << 20))
    for low, high in zip(cut, np.append(cut[1:], len(chosen))):
        if low < high:
            base = start[low]
            symbols = byte_symbols(data[base : stop[low:high].max()])
            content[low:high] = span_keys(symbols, start[low:high] - base, stop[low:high] - base)
    part = exchange.bucket_of(segments.seed[chosen], buckets * PARTS)
    order = np.lexsort((content, part))
    opens = np.ones(len(order), bool)
    opens[1:] = (content[order][1:] != content[order][:-1]) | (part[order][1:] != part[order][:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(opens) - 1
    return chosen[order[opens]], part[order[opens]].astype(np.int64), place


def _send_seeds(table: pa.Table, width: int, buckets: int) -> pa.Table:
    *_, segments = _read(table, width)
    short = exchange.short_keys(segments.seed, buckets)
    return exchange.send_anchors(table["slice"][0].as_py(), short, np.ones(len(short), bool))


def _repeated_seeds(segments: Segments, hits: np.ndarray, buckets: int) -> np.ndarray:
    """Segments whose short seed is among the hits."""
    return np.flatnonzero(exchange.is_in(exchange.short_keys(segments.seed, buckets), hits))


def _send_segments(table: pa.Table, hits: pa.Table, width: int, buckets: int) -> pa.Table:
    """Messages of segments: how many each part has, their window counts, the travelling
    bits of their seeds, their bytes."""
    if not len(table) or not len(hits):
        return exchange.MESSAGE_SCHEMA.empty_table()
    _, _, data, _, segments = _read(table, width)
    chosen = _repeated_seeds(segments, exchange.anchor_hits(hits), buckets)
    sent, part, _ = _distinct(data, segments, chosen, width, buckets)
    seeds = exchange.short_keys(segments.seed[sent], buckets) & np.uint64((1 << 30) - 1)
    to, cut = np.unique(part // PARTS, return_index=True)
    packed = []
    for low, high in zip(cut, np.append(cut[1:], len(sent))):
        windows = segments.windows[sent[low:high]]
        text = data[_ranges(segments.start[sent[low:high]], windows + width - 1)]
        head = np.concatenate([np.bincount(part[low:high] % PARTS, minlength=PARTS), windows, seeds[low:high]]).astype(np.uint32)
        packed.append(np.concatenate([head.view(np.uint8), text]))
    return exchange.messages(to.astype(np.int32), np.full(len(to), table["slice"][0].as_py(), np.int32), packed)


def _answer_segments(table: pa.Table, width: int, last: int) -> pa.Table:
    """Per window of each message, in order: does an earlier slice hold the same bytes?
    The answer repeats the number of segments and their seeds before those bits."""
    slices = table["slice"].to_numpy()
    windows, seeds, texts, segment_cuts = [], [], [], []
    for message in table["keys"]:
        message = message.as_buffer()
        counts = np.frombuffer(message, np.uint32, PARTS)
        n = int(counts.sum())
        windows.append(np.frombuffer(message, np.uint32, n, 4 * PARTS).astype(np.int64))
        seeds.append(np.append(np.uint32(n), np.frombuffer(message, np.uint32, n, 4 * (PARTS + n))))
        texts.append(np.frombuffer(message, np.uint8, offset=4 * (PARTS + 2 * n)))
        segment_cuts.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
    window_cuts = [np.concatenate([[0], np.cumsum(w)])[c] for w, c in zip(windows, segment_cuts)]
    text_cuts = [w + c * (width - 1) for w, c in zip(window_cuts, segment_cuts)]
    earlier = [np.zeros(w[-1], bool) for w in window_cuts]
    total = np.sum(text_cuts, axis=0)
    low = 0
    while low < PARTS:  # as many parts at a time as have about PART_BYTES, but at least one
        high = max(low + 1, int(np.searchsorted(total, total[low] + PART_BYTES, "right")) - 1)
        text = np.concatenate([t[c[low] : c[high]] for t, c in zip(texts, text_cuts)])
        size = np.concatenate([w[c[low] : c[high]] for w, c in zip(windows, segment_cuts)])
        owned = [int(c[high] - c[low]) for c in window_cuts]
        owner = np.repeat(np.minimum(slices, last), [int(c[high] - c[low]) for c in segment_cuts])
        later = _held_earlier(text, size, owner, width)
        for own, cut, found in zip(earlier, window_cuts, np.split(later, np.cumsum(owned)[:-1])):
            own[cut[low] : cut[high]] = found
        low = high
    packed = [np.concatenate([head.view(np.uint8), np.packbits(bits)]) for head, bits in zip(seeds, earlier)]
    return exchange.messages(table["bucket"].to_numpy(), slices, packed)


def _repeated_windows(table: pa.Table, answers: pa.Table, width: int, buckets: int):
    """Starts of the windows that an earlier document holds too."""
    table, rank, data, offsets, segments = _read(table, width)
    hits, bits_of = [np.zeros(0, np.uint64)], {}
    for of, packed in zip(answers["bucket"].to_pylist(), answers["keys"].to_pylist()):
        n = int(np.frombuffer(packed, np.uint32, 1)[0])
        hits.append(np.uint64(of << 30) | np.frombuffer(packed, np.uint32, n, 4))
        bits_of[of] = np.frombuffer(packed, np.uint8, offset=4 + 4 * n)
    chosen = _repeated_seeds(segments, np.concatenate(hits), buckets)
    sent, part, place = _distinct(data, segments, chosen, width, buckets)
    counts = segments.windows[sent]
    windows = segments.windows[chosen]
    start = _ranges(segments.start[chosen], windows)
    bits = np.zeros(counts.sum(), bool)
    first_window = np.concatenate([[0], np.cumsum(counts)])
    for of, packed in bits_of.items():
        low, high = first_window[np.searchsorted(part, [of * PARTS, (of + 1) * PARTS])]
        bits[low:high] = np.unpackbits(packed, count=high - low)
    repeated = bits[_ranges(first_window[place], windows)]

    # Seeds in several rows of this slice: the same sort, with the rows as owners.
    seeds, inverse = np.unique(segments.seed[chosen], return_inverse=True)
    owner = rank[segments.row[chosen]]
    lowest, highest = np.full(len(seeds), len(rank)), np.full(len(seeds), -1)
    np.minimum.at(lowest, inverse, owner)
    np.maximum.at(highest, inverse, owner)
    local = np.flatnonzero((lowest < highest)[inverse])
    local = local[np.argsort(segments.seed[chosen[local]], kind="stable")]
    length = windows[local] + width - 1
    offset = np.cumsum(windows) - windows
    group = np.cumsum(length) // PART_BYTES  # all copies of a seed belong to its first group
    seed = segments.seed[chosen[local]]
    opens = np.append(True, seed[1:] != seed[:-1])[: len(seed)]
    group = group[np.maximum.accumulate(np.where(opens, np.arange(len(seed)), 0))]
    for part in np.split(np.arange(len(local)), np.flatnonzero(np.diff(group)) + 1) if len(local) else []:
        text = data[_ranges(segments.start[chosen[local[part]]], length[part])]
        later = _held_earlier(text, windows[local[part]], owner[local[part]], width)
        repeated[_ranges(offset[local[part]], windows[local[part]])] |= later
    return table, data, offsets, start[repeated]


def _remove(table: pa.Table, answers: pa.Table, width: int, buckets: int) -> pa.Table:
    table, data, offsets, start = _repeated_windows(table, answers, width, buckets)
    gone = covered(start, width, len(data))
    total = np.concatenate([[0], np.cumsum(gone)])
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens[edges] = gone[edges]
    n_removed = np.diff(total[offsets])
    kept = pa.Array.from_buffers(pa.large_binary(), len(table), [
        None, pa.py_buffer((offsets - total[offsets]).astype(np.int64)), pa.py_buffer(data[~gone])])
    return pa.table({
        "id": table["id"],
        "kept": kept.cast(pa.binary()),
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "n_spans": np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets]),
    })


def remove_repeated_bytes(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that a document with a smaller
    id holds too.

    Texts are UTF-8 bytes, strings never cross documents and are judged on the input.
    Returns one row per input row: the id, the remaining bytes as ``kept``, ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs). Null texts are empty; texts shorter
    than ``width`` stay whole; repeats inside one document, or between rows of one id,
    stay; rows without an id count as last. An empty table gives an empty result. Other
    columns are not read.
    """
    if width < 16:
        raise ValueError("strings of fewer than 16 bytes are no sign of copying")
    slices, buckets, last = exchange.slice_by_id(docs, id_col, text_col)
    slices = slices.groupBy("slice")
    seeds = slices.applyInArrow(lambda t: _send_seeds(t, width, buckets), exchange.MESSAGE)
    hits = exchange.match_anchors(seeds)
    sent = slices.cogroup(hits.groupBy("slice")).applyInArrow(
        lambda t, h: _send_segments(t, h, width, buckets), exchange.MESSAGE)
    answers = sent.groupBy("bucket").applyInArrow(lambda t: _answer_segments(t, width, last), exchange.MESSAGE)
    kept = slices.cogroup(answers.groupBy("slice")).applyInArrow(
        lambda t, a: _remove(t, a, width, buckets),
        "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return kept.withColumnRenamed("id", id_col)


def byte_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What byte-level removal leaves of each document, as counts and a SHA-256 digest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Remove repeated word passages, found through fixed-block anchors.

Every document is cut into non-overlapping reference blocks of ``block`` words, which
are indexed by hash across the corpus. Every rolling window of the same width probes
the index. A passage of ``2 * block`` words or more always holds one whole reference
block of its other copy, so no repeat is missed. Hits are then extended: around each
hit the ``window``-word sequences are compared with those of all earlier text, and
neighbouring matches join into maximal exact repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import exchange
from marketlens.llm.arrays import SPACES, covered, find_words, letters, row_windows, span_keys, text_bytes


def _words(table: pa.Table):
    table, rank = exchange.in_id_order(table)
    data, offsets = text_bytes(table["text"])
    return table, rank, find_words(data, offsets, letters(SPACES))


def _anchors(words, block: int, buckets: int):
    """Start and short key of every rolling window, and whether it is a reference block."""
    start = row_windows(words.row, block)
    first_word = np.searchsorted(words.row, words.row[start])
    short = exchange.short_keys(span_keys(words.key, start, start + block), buckets)
    return start, short, (start - first_word) % block == 0


def _send_anchors(table: pa.Table, block: int, buckets: int) -> pa.Table:
    _, _, words = _words(table)
    _, short, indexed = _anchors(words, block, buckets)
    return exchange.send_anchors(table["slice"][0].as_py(), short, indexed)


def _sequences(words, anchor: np.ndarray, window: int, block: int):
    """Start and key of the ``window``-word sequences that hold one of the anchors."""
    before = np.zeros(len(words.key) + 1, np.int64)
    before[anchor + 1] = 1
    before = np.cumsum(before)
    start = row_windows(words.row, window)
    start = start[before[start + window - block + 1] > before[start]]
    return start, span_keys(words.key, start, start + window)


def _extend(table: pa.Table, hits: pa.Table, window: int, block: int, buckets: int) -> pa.Table:
    """Send the window sequences that hold an anchor hit."""
    if not len(table) or not len(hits):
        return exchange.MESSAGE_SCHEMA.empty_table()
    _, _, words = _words(table)
    anchor, short, _ = _anchors(words, block, buckets)
    _, keys = _sequences(words, anchor[exchange.is_in(short, exchange.anchor_hits(hits))], window, block)
    keys = np.unique(keys)
    return exchange.pack(table["slice"][0].as_py(), keys, keys, buckets)


def _remove(table: pa.Table, seen: pa.Table, window: int, block: int, buckets: int) -> pa.Table:
    table, rank, words = _words(table)
    start = row_windows(words.row, window)
    keys = span_keys(words.key, start, start + window)
    start = start[exchange.is_in(keys, exchange.unpack(seen, np.uint64)[0])]
    anchor, short, indexed = _anchors(words, block, buckets)
    own = exchange.is_in(short, exchange.anchors_in_slice(short, indexed))
    inner, keys = _sequences(words, anchor[own], window, block)
    again = exchange.repeated_in_slice(keys, words.row[inner], rank, same_row=True)
    start = np.concatenate([start, inner[again]])
    keep = ~covered(start, window, len(words.row))
    bounds = np.searchsorted(words.row, np.arange(len(table) + 1))
    kept = []
    for text, low, high in zip(table["text"].cast(pa.large_binary()).to_pylist(), bounds[:-1], bounds[1:]):
        kept.append(b" ".join(compress((text or b"").split(), keep[low:high].tolist())))
    n_kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[bounds])
    return pa.table({
        "id": table["id"],
        "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        "n_words": pa.array(np.diff(bounds), pa.int64()),
        "n_removed": pa.array(np.diff(bounds) - n_kept, pa.int64()),
    })


def remove_repeated_passages(docs: DataFrame, window: int = 20, block: int = 10,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep only the first occurrence of every ``window``-word sequence.

    A word goes if a window that covers it also starts in a document with a smaller id
    or earlier in its own document; windows are judged on the input. Returns one row per
    input row: the id, ``kept_text`` (kept words joined by one space), ``n_words`` and
    ``n_removed``. Null texts have no words; texts shorter than a window stay whole;
    rows that repeat an id do not count as earlier than each other; rows without an id
    count as last. An empty table gives an empty result. Other columns are not read.
    Sequences are told apart by 64-bit hashes.
    """
    if 2 * block > window + 1:
        raise ValueError("a window must hold a whole reference block wherever it starts")
    slices, buckets, last = exchange.slice_by_id(docs, id_col, text_col)
    by_slice = slices.groupBy("slice")
    anchors = by_slice.applyInArrow(lambda t: _send_anchors(t, block, buckets), exchange.MESSAGE)
    hits = exchange.match_anchors(anchors)
    sent = by_slice.cogroup(hits.groupBy("slice")).applyInArrow(
        lambda t, h: _extend(t, h, window, block, buckets), exchange.MESSAGE)
    seen = exchange.seen_earlier(sent, last)
    kept = by_slice.cogroup(seen.groupBy("slice")).applyInArrow(
        lambda t, s: _remove(t, s, window, block, buckets), "id long, kept_text string, n_words long, n_removed long")
    return kept.withColumnRenamed("id", id_col)


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What passage removal leaves of each document, as counts and a SHA-256 digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

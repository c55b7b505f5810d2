"""Find equal keys across a corpus by exchanging packed key lists instead of rows.

Documents are cut into slices by ascending id, so "an earlier document" means an
earlier slice, or an earlier row of the same slice. Each slice sends every key once,
packed with its neighbours into one binary value per key range (*bucket*), and gets
packed answers back. A key that a third of all documents share is therefore one entry
per slice, never a row per occurrence, and no task holds more than a slice or a bucket.

There are as many buckets as slices, so messages number at most the square of the slices.
Slices therefore grow with the root of the corpus once it is large (see :func:`slice_size`),
which holds the messages in proportion to the text: at most one per ``MESSAGE_BYTES`` of it.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE = "bucket int, slice int, keys binary"
MESSAGE_SCHEMA = pa.schema([("bucket", pa.int32()), ("slice", pa.int32()), ("keys", pa.binary())])
LAST_ID = (1 << 63) - 1
SLICE_BYTES = 8 << 20
MESSAGE_BYTES = 600
_INDEXED, _TWICE = np.uint32(1), np.uint32(2)


class Slices(NamedTuple):
    """``slice, id, text`` partitioned by slice, the number of buckets for their keys, and
    the first of the slices that hold rows without an id, none of which is earlier than
    another."""

    rows: DataFrame
    buckets: int
    last: int


def slice_size(total: int) -> int:
    """Bytes of text in a slice of a corpus of ``total`` bytes: 8 MB up to about 100 GB of
    text, 245 MB at 100 TB."""
    return max(SLICE_BYTES, math.isqrt(MESSAGE_BYTES * total))


def slice_by_id(docs: DataFrame, id_col: str, text_col: str) -> Slices:
    """Cut documents by ascending id into slices with about equally much text. Documents
    without an id come last, dealt by their text to as many slices as they need."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    total, unnamed = rows.agg(F.sum(size), F.sum(F.when(F.col("id").isNull(), size))).first()
    per_slice = slice_size(total or 0)
    n, n_last = -(-((total or 0) - (unnamed or 0)) // per_slice), max(1, -(-(unnamed or 0) // per_slice))
    # One entry per 4 KB, so that quantiles of ids share out text, not rows.
    weighted = rows.where("id is not null").select(F.explode(F.array_repeat("id", (size / 4096).cast("int") + 1)).alias("id"))
    cuts = weighted.approxQuantile("id", [i / n for i in range(1, n)], 0.25 / n) if n > 1 else []
    bounds = np.unique(np.array(cuts, np.float64)).astype(np.int64)
    last = len(bounds) + 1

    @F.pandas_udf("int")
    def slice_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(np.int64), "right").astype(np.int32))

    of_text = F.lit(last) + F.pmod(F.xxhash64("text"), F.lit(n_last)).cast("int")
    of = F.when(F.col("id").isNull(), of_text).otherwise(slice_of(F.coalesce("id", F.lit(LAST_ID))))
    slices = last + n_last
    return Slices(rows.withColumn("slice", of).repartition(slices, "slice"), slices, last)


def in_id_order(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Rows of a slice by ascending id, and their rank (equal for equal ids)."""
    ids = table["id"].fill_null(LAST_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    return table.take(order), np.unique(ids[order], return_inverse=True)[1]


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key; ascending keys have ascending buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def pack(slice_id: int, keys: np.ndarray, payload: np.ndarray, buckets: int) -> pa.Table:
    """One message per bucket with the payloads of its keys; ``keys`` must ascend."""
    of = bucket_of(keys, buckets)
    found, start = np.unique(of, return_index=True)
    parts = np.split(payload, start[1:]) if len(found) else []
    return messages(found.astype(np.int32), np.full(len(found), slice_id, np.int32), parts)


def messages(bucket, slices, parts) -> pa.Table:
    return pa.table({
        "bucket": pa.array(bucket, pa.int32()),
        "slice": pa.array(slices, pa.int32()),
        "keys": pa.array([np.ascontiguousarray(p).tobytes() for p in parts], pa.binary()),
    })


def unpack(table: pa.Table, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All payloads of the messages, by ascending slice, and the message each came in."""
    parts = [np.frombuffer(p, dtype) for p in table["keys"].to_pylist()]
    sizes = [len(p) for p in parts]
    values = np.concatenate(parts) if parts else np.zeros(0, dtype)
    return values, np.repeat(np.arange(len(parts)), sizes)


def short_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a key followed by the 30 bits of it that travel."""
    return bucket_of(keys, buckets) << np.uint64(30) | (keys & np.uint64(0xFFFFFFFF)) >> np.uint64(2)


def send_anchors(slice_id: int, short: np.ndarray, indexed: np.ndarray) -> pa.Table:
    """Messages with every short key once, marked if ``indexed`` and if it came twice."""
    order = np.argsort(short)
    found, at, count = np.unique(short[order], return_index=True, return_counts=True)
    marks = np.where(count > 1, _TWICE, np.uint32(0))
    if len(found):
        marks |= np.logical_or.reduceat(indexed[order], at).astype(np.uint32) * _INDEXED
    payload = (found & np.uint64((1 << 30) - 1)).astype(np.uint32) << np.uint32(2) | marks
    bucket, cut = np.unique(found >> np.uint64(30), return_index=True)
    parts = np.split(payload, cut[1:]) if len(bucket) else []
    return messages(bucket.astype(np.int32), np.full(len(bucket), slice_id, np.int32), parts)


def anchors_in_slice(short: np.ndarray, indexed: np.ndarray) -> np.ndarray:
    """Short keys that stand twice in a slice, at least once indexed."""
    order = np.argsort(short)
    found, at, count = np.unique(short[order], return_index=True, return_counts=True)
    return found[(count > 1) & np.logical_or.reduceat(indexed[order], at)] if len(found) else found


def match_anchors(sent: DataFrame) -> DataFrame:
    """Answer each slice with its short keys that occur twice, at least once indexed.

    Short keys can match by chance; whoever asks must compare what they stand for.
    """

    def answer(table: pa.Table) -> pa.Table:
        marked, message = unpack(table, np.uint32)
        keys = marked >> np.uint32(2)
        order = np.argsort(keys, kind="stable")
        _, at, count = np.unique(keys[order], return_index=True, return_counts=True)
        marks = np.bitwise_or.reduceat(marked[order] & np.uint32(3), at)
        hit = np.zeros(len(keys), bool)
        hit[order] = np.repeat(((count > 1) | (marks & _TWICE > 0)) & (marks & _INDEXED > 0), count)
        to, start = np.unique(message[hit], return_index=True)
        parts = np.split(keys[hit], start[1:]) if len(to) else []
        return messages(table["bucket"].to_numpy()[to], table["slice"].to_numpy()[to], parts)

    return sent.groupBy("bucket").applyInArrow(answer, MESSAGE)


def anchor_hits(answers: pa.Table) -> np.ndarray:
    """Short keys in the answers of :func:`match_anchors`."""
    keys, message = unpack(answers, np.uint32)
    return answers["bucket"].to_numpy().astype(np.uint64)[message] << np.uint64(30) | keys


def seen_earlier(sent: DataFrame, last: int) -> DataFrame:
    """Answer each slice with those of its (64-bit) keys that an earlier slice sent too.
    Slices from ``last`` on are not earlier than each other."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("slice")
        keys, message = unpack(table, np.uint64)
        slices, buckets = table["slice"].to_numpy(), table["bucket"].to_numpy()
        order = np.argsort(keys, kind="stable")
        turn = np.minimum(slices, last)[message[order]]
        _, first, count = np.unique(keys[order], return_index=True, return_counts=True)
        again = np.zeros(len(keys), bool)
        again[order] = turn > np.repeat(turn[first], count)
        hit, start = np.unique(message[again], return_index=True)
        return messages(buckets[hit], slices[hit], np.split(keys[again], start[1:]) if len(hit) else [])

    return sent.groupBy("bucket").applyInArrow(answer, MESSAGE)


def repeated_in_slice(keys: np.ndarray, row: np.ndarray, rank: np.ndarray, same_row: bool) -> np.ndarray:
    """Mark occurrences whose key also stands in a row of lower rank of this slice or,
    with ``same_row``, earlier in the same row. Items must be in reading order."""
    order = np.argsort(keys, kind="stable")
    ordered, rows = keys[order], row[order]
    opens = np.ones(len(keys), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(keys)), 0))
    later = rank[rows] > rank[rows[first]]
    if same_row:
        later[1:] |= ~opens[1:] & (rows[1:] == rows[:-1])
    found = np.zeros(len(keys), bool)
    found[order] = later
    return found


def is_in(keys: np.ndarray, answers: np.ndarray) -> np.ndarray:
    if not len(answers):
        return np.zeros(len(keys), bool)
    answers = np.sort(answers)
    return answers[np.minimum(np.searchsorted(answers, keys), len(answers) - 1)] == keys

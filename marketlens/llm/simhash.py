"""SimHash near-duplicates: 64-bit fingerprints linked through vantage-point trees.

A vantage point and a radius split fingerprints into a ball and the rest. Two
fingerprints within ``max_bits`` of each other can only be parted by that border if the
outer one lies at most ``max_bits`` beyond it (triangle inequality). So the ball's shard
also gets that shell, and every close pair meets in some shard. The top of the tree is
built from a bounded sample; shards go on splitting until exhaustive comparison is cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components, connect
from marketlens.session import cut_lineage

SEED = 42
_LEAF = 512


class Node(NamedTuple):
    """A split of the tree; ``inner`` and ``outer`` are nodes or shard numbers."""

    point: np.uint64
    radius: int
    inner: "Node | int"
    outer: "Node | int"


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a text, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    size = min(shingle, len(words))
    keys = [xxhash.xxh64_intdigest(whole[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])]
    count = np.zeros(64, np.int64)
    for low in range(0, len(keys), 1 << 16):
        part = np.array(keys[low : low + (1 << 16)], ">u8")
        count += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(keys)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, key`` with the fingerprint of every row as a long."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.record_batch({"id": batch.column("id"), "key": pa.array(keys, pa.int64())})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hash_texts, "id long, key long")


def _split(keys: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
    """A vantage point far from the first key, the median distance to it, and all distances."""
    point = keys[np.argmax(np.bitwise_count(keys ^ keys[0]))]
    distance = np.bitwise_count(keys ^ point).astype(np.int64)
    return point, int(np.partition(distance, len(keys) // 2)[len(keys) // 2]) - 1, distance


def _build(sample: np.ndarray, shards: int, numbers: Iterator[int]) -> Node | int:
    if shards < 2 or len(sample) < 4:
        return next(numbers)
    point, radius, distance = _split(sample)
    inner, outer = sample[distance <= radius], sample[distance > radius]
    if not len(inner) or not len(outer):
        return next(numbers)
    return Node(point, radius, _build(inner, shards // 2, numbers), _build(outer, shards - shards // 2, numbers))


def _route(node: Node | int, keys: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    if not isinstance(node, Node):
        yield node, keys
    elif len(keys):
        distance = np.bitwise_count(keys ^ node.point).astype(np.int64)
        yield from _route(node.inner, keys[distance <= node.radius + max_bits], max_bits)
        yield from _route(node.outer, keys[distance > node.radius], max_bits)


def _links(keys: np.ndarray, at: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs that connect all keys within ``max_bits`` of each other, as a forest."""
    if len(at) > _LEAF:
        _, radius, distance = _split(keys[at])
        inner, outer = at[distance <= radius + max_bits], at[distance > radius]
        if max(len(inner), len(outer)) < 0.95 * len(at):
            yield from _links(keys, inner, max_bits)
            yield from _links(keys, outer, max_bits)
            return
    for low in range(0, len(at), _LEAF):
        mine = at[low : low + _LEAF]
        for other in range(low, len(at), _LEAF):
            theirs = at[other : other + _LEAF]
            left, right = np.nonzero(np.bitwise_count(keys[mine][:, None] ^ keys[theirs][None, :]) <= max_bits)
            if len(left) > (len(mine) if other == low else 0):  # a block meets itself in its own keys
                both = np.concatenate([mine, theirs])
                root = connect(len(both), left, right + len(mine))
                moved = np.flatnonzero(root != np.arange(len(both)))
                yield np.stack([both[moved], both[root[moved]]])


def link_fingerprints(keys: DataFrame, max_bits: int = 2, shard_size: int = 20_000, sample_size: int = 65_536) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``key`` values within ``max_bits``.

    Each shard returns a spanning forest, so a group of near copies costs as many edges
    as it has members. ``sample_size`` bounds what the top of the tree is built from.
    """
    shards = keys.count() // shard_size + 1
    if shards > 1:
        rows = keys.orderBy(F.xxhash64("key")).limit(sample_size).collect()
        sample = np.array([r.key for r in rows], np.int64).view(np.uint64)
    else:
        sample = np.zeros(0, np.uint64)
    numbers = iter(range(shards + 1))
    tree = _build(sample, shards, numbers)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("key").to_numpy().view(np.uint64)
            for shard, part in _route(tree, own, max_bits):
                yield pa.record_batch({"shard": np.full(len(part), shard, np.int32), "key": part.view(np.int64)})

    def link(table: pa.Table) -> pa.Table:
        own = np.unique(table["key"].to_numpy()).view(np.uint64)
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *_links(own, np.arange(len(own)), max_bits)], axis=1)
        root = connect(len(own), *pairs)
        moved = np.flatnonzero(root != np.arange(len(own)))
        return pa.table({"a": own[moved].view(np.int64), "b": own[root[moved]].view(np.int64)})

    return keys.select("key").mapInArrow(route, "shard int, key long").groupBy("shard").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``max_bits`` or fewer bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over any chain of links. Null and empty
    texts have fingerprint zero and are linked like any other; a text of fewer words than
    a shingle is one shingle. Rows without an id take part, but only name a component
    (null) if all its rows lack one. An empty table gives an empty result. Other columns
    are not read.
    """
    rows = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = cut_lineage(rows.groupBy("key").agg(F.min("id").alias("low")))
    linked = components(link_fingerprints(distinct, max_bits))
    rooted = distinct.join(linked, distinct.key == linked.node, "left").select(
        "key", "low", F.coalesce("root", "key").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = rooted.join(lowest, "root").select("key", "component_id")
    return rows.join(groups, "key").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("key"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

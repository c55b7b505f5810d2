"""Find benchmark passages in a corpus through a positional inverted index.

:func:`build_index` stores, for each segment of documents, the sorted postings of every
word. :func:`find_items` looks up each benchmark window from its rarest words on: their
postings, shifted by the word's place in the window, are intersected until only exact
occurrences are left. The index holds hashes and positions, never texts, and can serve
any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import chunks, covered, find_words, letters, row_windows, text_bytes
from marketlens.session import cut_lineage

#: Everything but digits, letters and bytes beyond ASCII separates words.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SEGMENT = "ids array<bigint>, n_words binary, terms binary, postings binary, positions binary"
SEGMENT_BYTES = 2 << 20
BLOCK_BYTES = 16 << 20
_CANDIDATES = 2_000_000


class Queries(NamedTuple):
    """Benchmark windows of one width: a row of word hashes each, and their item."""

    words: np.ndarray
    item: np.ndarray


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per segment of documents with the positions of every word, by word."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters(SEPARATORS, lower=True)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for low, high in chunks(offsets, SEGMENT_BYTES):
                words = find_words(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], table)
                order = np.argsort(words.key, kind="stable")
                terms, first = np.unique(words.key[order], return_index=True)
                yield pa.record_batch({
                    "ids": pa.array([batch.column("id").slice(low, high - low).to_pylist()], pa.list_(pa.int64())),
                    "n_words": [np.bincount(words.row, minlength=high - low).astype(np.int32).tobytes()],
                    "terms": [terms.tobytes()],
                    "postings": [first.astype(np.uint32).tobytes()],
                    "positions": [order.astype(np.uint32).tobytes()],
                })

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(index, SEGMENT)


def _queries(items: list[str | None], width: int) -> list[Queries]:
    """All windows of the items; an item of fewer words is one window."""
    data, offsets = text_bytes(pa.array(items, pa.string()))
    words = find_words(data, offsets, letters(SEPARATORS, lower=True))
    count = np.bincount(words.row, minlength=len(items))
    found = []
    for size in np.unique(np.minimum(count[count > 0], width)):
        start = row_windows(words.row, size)
        if size < width:
            start = start[count[words.row[start]] == size]
        found.append(Queries(words.key[start[:, None] + np.arange(size)], words.row[start]))
    return found


def _frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the benchmark occurs in the whole corpus."""

    def count(batches):
        for batch in batches:
            for terms, postings, positions in zip(*(batch.column(c).to_pylist() for c in ("terms", "postings", "positions"))):
                terms, starts = np.frombuffer(terms, np.uint64), np.frombuffer(postings, np.uint32)
                size = np.diff(np.append(starts.astype(np.int64), len(positions) // 4))
                _, mine, theirs = np.intersect1d(vocabulary, terms, assume_unique=True, return_indices=True)
                yield pa.record_batch({"term": mine.astype(np.int64), "n": size[theirs]})

    total = np.zeros(len(vocabulary), np.int64)
    rows = index.select("terms", "postings", "positions").mapInArrow(count, "term long, n long")
    for term, n in rows.groupBy("term").agg(F.sum("n")).collect():  # at most one row per benchmark word
        total[term] = n
    return total


class _Segment:
    """Postings of one segment, with the word at each position for quick intersection."""

    def __init__(self, terms: bytes, postings: bytes, positions: bytes, n_words: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.positions = np.frombuffer(positions, np.uint32)
        self.first = np.append(np.frombuffer(postings, np.uint32).astype(np.int64), len(self.positions))
        self.at = np.empty(len(self.positions), np.int32)
        self.at[self.positions] = np.repeat(np.arange(len(self.terms), dtype=np.int32), np.diff(self.first))
        counts = np.frombuffer(n_words, np.int32)
        self.row = np.repeat(np.arange(len(counts)), counts)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Number of each word in this segment, -1 where it does not occur."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[place] == words, place, -1)

    def postings(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the given terms, and which of the terms each belongs to."""
        size = self.first[term + 1] - self.first[term]
        of = np.repeat(np.arange(len(term)), size)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return self.positions[self.first[term][of] + inner].astype(np.int64), of

    def phrases(self, words: np.ndarray, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Query number and first position of every exact occurrence."""
        width = words.shape[1]
        terms = self.numbers(words)
        alive = np.flatnonzero((terms >= 0).all(axis=1))
        terms, order = terms[alive], np.argsort(rarity[alive], axis=1, kind="stable")
        size = np.diff(self.first)[terms[np.arange(len(alive)), order[:, 0]]] if len(alive) else np.zeros(0, int)
        block = np.cumsum(size) // _CANDIDATES
        for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(block)) + 1):
            rarest = order[part, 0]
            position, of = self.postings(terms[part, rarest])
            start, of = position - rarest[of], part[of]
            inside = (start >= 0) & (start + width <= len(self.at))
            start, of = start[inside], of[inside]
            for k in range(1, width):
                place = order[of, k]
                same = self.at[start + place] == terms[of, place]
                start, of = start[same], of[same]
            whole = self.row[start] == self.row[start + width - 1]
            yield alive[of[whole]], start[whole]

    def near(self, words: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Query number and row where all given words stand within ``reach`` words of
        the first of them, in any order."""
        terms = self.numbers(words)
        alive = np.flatnonzero((terms >= 0).all(axis=1))
        position, of = self.postings(terms[alive, 0])
        listed = np.repeat(np.arange(len(self.terms)), np.diff(self.first)) * len(self.at) + self.positions
        for k in range(1, words.shape[1]):
            base = terms[alive[of], k] * len(self.at)
            low = np.searchsorted(listed, base + np.maximum(position - reach, 0))
            high = np.searchsorted(listed, base + np.minimum(position + reach, len(self.at) - 1), "right")
            position, of = position[high > low], of[high > low]
        return alive[of], self.row[position]


def find_items(index: DataFrame, items: DataFrame, width: int = 10, near_words: int = 4, reach: int = 12,
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which benchmark items each indexed document holds.

    An item is found where ``width`` consecutive words of it occur; an item of fewer
    words, but not none, must occur whole. Returns one row per indexed document: ``id``,
    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids, as strings, of
    the items found) and ``near_items`` (items whose ``near_words`` rarest words stand
    within ``reach`` words of the rarest, found exactly or not). Items are looked up in
    blocks of about 16 MB of text, so a benchmark of any size can be used.
    """
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    n_blocks = 1 + total // BLOCK_BYTES
    found = index.withColumn("hit", F.lit(b"")).withColumn("exact", F.lit(None).cast("array<string>"))
    found = found.withColumn("near", F.lit(None).cast("array<string>"))
    schema = SEGMENT + ", hit binary, exact array<string>, near array<string>"
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64(F.col(item_id)), F.lit(n_blocks)) == block)
        rows = part.select(F.col(item_id).cast("string"), item_text).collect()
        found = found.mapInArrow(_searcher(index, rows, width, near_words, reach), schema)

    def by_document(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["n_words"], np.int32)
                edges = np.concatenate([[0], np.cumsum(counts)])
                hit = np.unpackbits(np.frombuffer(row["hit"], np.uint8), count=edges[-1]) if row["hit"] else np.zeros(edges[-1])
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)]).astype(np.int64)[edges])
                lists = {}
                for name in ("exact", "near"):
                    lists[name] = [[] for _ in counts]
                    for entry in row[name] or []:
                        doc, _, item = entry.partition(":")
                        lists[name][int(doc)].append(item)
                yield pa.record_batch({
                    "id": pa.array(row["ids"], pa.int64()), "n_words": counts.astype(np.int64), "n_hit": n_hit,
                    "items": pa.array(lists["exact"], pa.list_(pa.string())),
                    "near_items": pa.array(lists["near"], pa.list_(pa.string()))})

    return found.mapInArrow(by_document, "id long, n_words long, n_hit long, items array<string>, near_items array<string>")


def _searcher(index: DataFrame, rows: list, width: int, near_words: int, reach: int):
    names = np.array([r[0] or "" for r in rows], object)
    queries = _queries([r[1] for r in rows], width)
    vocabulary = np.unique(np.concatenate([q.words.ravel() for q in queries])) if queries else np.zeros(0, np.uint64)
    frequency = _frequencies(index, vocabulary) if len(vocabulary) else np.zeros(0, np.int64)
    rarity = [frequency[np.searchsorted(vocabulary, q.words)] for q in queries]
    rare: dict[int, list] = {}  # the rarest distinct words of each item, by their number
    for item in range(len(rows)):
        words = [np.unique(q.words[q.item == item]) for q in queries if (q.item == item).any()]
        if words:
            order = np.argsort(frequency[np.searchsorted(vocabulary, words[0])], kind="stable")[:near_words]
            rare.setdefault(len(order), []).append((item, words[0][order]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = batch.to_pylist()
            for row in out:
                segment = _Segment(row["terms"], row["postings"], row["positions"], row["n_words"])
                n = len(segment.at)
                hit = np.unpackbits(np.frombuffer(row["hit"], np.uint8), count=n).astype(bool) if row["hit"] else np.zeros(n, bool)
                pairs = {"exact": [np.zeros((2, 0), np.int64)], "near": [np.zeros((2, 0), np.int64)]}
                for query, rarities in zip(queries, rarity):
                    for number, start in segment.phrases(query.words, rarities):
                        hit |= covered(start, query.words.shape[1], n)
                        pairs["exact"].append(np.stack([segment.row[start], query.item[number]]))
                for group in rare.values():
                    number, of = segment.near(np.stack([w for _, w in group]), reach)
                    pairs["near"].append(np.stack([of, np.array([i for i, _ in group])[number]]))
                row["hit"] = np.packbits(hit).tobytes()
                for name, found in pairs.items():
                    both = np.unique(np.concatenate(found, axis=1), axis=1)
                    row[name] = (row[name] or []) + [f"{d}:{names[i]}" for d, i in both.T.tolist()]
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)

    return search


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Benchmark items found in each document; see :func:`find_items` for the columns.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lower-cased. Null
    and empty texts have no words and no hits, and null items are never found. Rows keep
    their repeated or missing ids; an empty table gives an empty result, and without
    items nothing is hit. Other columns are not read.
    """
    index = cut_lineage(build_index(docs, id_col, text_col))
    return find_items(index, items, width).withColumnRenamed("id", id_col)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    items = F.array_sort("items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))

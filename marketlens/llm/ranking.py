"""Ranked lexical search over an index that is stratified by document length.

A document's length enters its scores only through a whole number, its normaliser.
:func:`build_index` groups documents of equal normaliser into strata. In a stratum, a
term that occurs ``tf`` times in a document adds the same impact for all such documents,
so postings are listed by ``tf`` and each impact is computed once. The highest ``tf`` of
each term bounds what any document of the stratum can score: :func:`search` visits strata
from the highest bound on, and skips those that cannot reach the best documents so far.

A term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; N counts the documents with terms
and df those that hold the term. Everything else is integer arithmetic, so results do not
depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.arrays import chunks, text_bytes
from marketlens.session import scratch_path

#: Digits, letters and everything beyond ASCII; in UTF-8, all bytes from 0x80 on.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Weight of the length in the normaliser, in hundredths, and of the normaliser in scores.
LENGTH_SHARE, SATURATION = 50, 20
IMPACT_SCALE = 1_000_000_000
#: Postings in one part of a stratum, and bytes of query text that are looked up at once.
PART_POSTINGS = 1 << 18
BLOCK_BYTES = 16 << 20
NO_ID = (1 << 63) - 1

_PART = ("normaliser long, ids array<bigint>, terms array<binary>, documents array<int>, "
         "runs array<int>, tf array<int>, ends array<int>, postings array<int>")


class Index(NamedTuple):
    """Parts of strata, one row each, and the number of documents with terms.

    A part lists its documents' ``ids`` and its ``terms``, each with its number of
    ``documents``. Term ``i`` has the runs before ``runs[i]``; run ``j`` lists documents
    with ``tf[j]`` occurrences, in ``postings`` before ``ends[j]``.
    """

    parts: DataFrame
    n_docs: int


def terms_of(text: bytes) -> list[bytes]:
    """All terms of a text, in order; only A-Z are lower-cased."""
    return TERM.findall(text.lower())


def _lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = 0
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for first, stop in chunks(offsets):
            counts = [Counter(terms_of(data[a:b].tobytes())) for a, b in zip(offsets[first:stop], offsets[first + 1 : stop + 1])]
            sizes = np.array([len(c) for c in counts])
            yield pa.record_batch({
                "id": batch.column("id").slice(first, stop - first),
                # numbers that spread rows evenly, also those that are equal in everything else
                "spread": pa.array((np.arange(row, row + stop - first) * 2654435761 % (1 << 31)).astype(np.int32)),
                "n": pa.array([sum(c.values()) for c in counts], pa.int64()),
                "terms": _lists(sizes, pa.array([t for c in counts for t in c], pa.binary())),
                "tf": _lists(sizes, pa.array([n for c in counts for n in c.values()], pa.int32())),
            })
            row += stop - first


def _pack(stratum: pa.Table) -> pa.Table:
    """Invert the documents of one part of a stratum."""
    stratum = stratum.combine_chunks()
    sizes = stratum["terms"].combine_chunks().value_lengths().to_numpy()
    words = stratum["terms"].combine_chunks().flatten().dictionary_encode()
    term, tf = words.indices.to_numpy(), stratum["tf"].combine_chunks().flatten().to_numpy()
    document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    order = np.lexsort([document, -tf, term])
    term, tf = term[order], tf[order]
    opens = np.append(True, (term[1:] != term[:-1]) | (tf[1:] != tf[:-1]))
    run = np.flatnonzero(opens)
    n_terms = len(words.dictionary)
    columns = {
        "ids": stratum["id"].fill_null(NO_ID).to_numpy(), "terms": words.dictionary,
        "documents": np.bincount(term, minlength=n_terms), "runs": np.cumsum(np.bincount(term[run], minlength=n_terms)),
        "tf": tf[run], "ends": np.append(run[1:], len(term)), "postings": document[order],
    }
    types = {"ids": pa.int64(), "terms": pa.binary()}
    lists = {name: _lists(np.array([len(v)]), pa.array(v, types.get(name, pa.int32()))) for name, v in columns.items()}
    return pa.table({"normaliser": pa.array([stratum["normaliser"][0].as_py()], pa.int64()), **lists})


def _normaliser(n_docs: int, n_terms: int) -> Column:
    return F.lit(100 - LENGTH_SHARE) + F.expr(f"({LENGTH_SHARE} * n * {n_docs}L) div {n_terms}L")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index all documents with terms, in the session's checkpoint folder.

    Each stratum is cut into parts of about ``PART_POSTINGS`` postings, so a length that
    most documents share is inverted by many tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    counted = scratch_path(spark, "term-counts")
    rows.mapInArrow(_count_terms, "id long, spread int, n long, terms array<binary>, tf array<int>").where("n > 0").write.parquet(counted)
    counted = spark.read.parquet(counted)
    n_docs, n_terms = counted.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = counted.withColumn("normaliser", _normaliser(n_docs, max(n_terms, 1)))
    # one row per normaliser; written, so that Spark knows its size when it plans the join
    sizes = scratch_path(spark, "stratum-sizes")
    parts = F.ceil(F.sum(F.size("tf")) / PART_POSTINGS).cast("int")
    counted.groupBy("normaliser").agg(parts.alias("parts")).write.parquet(sizes)
    placed = counted.join(spark.read.parquet(sizes), "normaliser").withColumn("part", F.col("spread") % F.col("parts"))
    path = scratch_path(spark, "stratified-index")
    placed.select("normaliser", "part", "id", "terms", "tf").groupBy("normaliser", "part").applyInArrow(_pack, _PART).write.parquet(path)
    return Index(spark.read.parquet(path), n_docs)


class _Stratum:
    """The postings of the query terms in one part of a stratum."""

    def __init__(self, row: dict, numbers: dict[bytes, int], weights: np.ndarray):
        found = [(numbers[t], i) for i, t in enumerate(row["terms"].as_py()) if t in numbers]
        query, term = np.array(found, np.int64).reshape(-1, 2).T
        self.ids = row["ids"].values.to_numpy()
        self.postings = row["postings"].values.to_numpy()
        last, tf = row["runs"].values.to_numpy(), row["tf"].values.to_numpy().astype(np.int64)
        self.start = np.append(0, row["ends"].values.to_numpy())
        self.impact = IMPACT_SCALE * tf // (1000 * tf + SATURATION * row["normaliser"].as_py())
        self.first, self.last = np.zeros((2, len(weights)), np.int64)  # runs of each query term
        self.first[query], self.last[query] = np.append(0, last)[term], last[term]
        self.highest = np.zeros(len(weights), np.int64)
        self.highest[query] = weights[query] * self.impact[self.first[query]]

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of every document of the part for the given query terms."""
        scores = np.zeros(len(self.ids), np.int64)
        for term in terms[self.highest[terms] > 0]:
            for run in range(self.first[term], self.last[term]):
                scores[self.postings[self.start[run] : self.start[run + 1]]] += weights[term] * self.impact[run]
        return scores


class _Best:
    """The ``k`` best documents of one item so far, equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort([ids, -scores])[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _searcher(items: list[np.ndarray], numbers: dict[bytes, int], weights: np.ndarray, names: pa.Array, k: int):
    edges = np.concatenate([[0], np.cumsum([len(t) for t in items])])
    terms = np.concatenate(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items]
        for batch in batches:
            strata = [_Stratum({c: batch.column(c)[i] for c in batch.schema.names}, numbers, weights) for i in range(len(batch))]
            sums = np.zeros((len(strata), len(terms) + 1), np.int64)
            for i, stratum in enumerate(strata):
                np.cumsum(stratum.highest[terms], out=sums[i, 1:])
            bounds = sums[:, edges[1:]] - sums[:, edges[:-1]]
            for item, mine in enumerate(items):
                for i in np.argsort(-bounds[:, item], kind="stable"):
                    if bounds[i, item] < best[item].least:
                        break
                    best[item].add(strata[i].ids, strata[i].scores(mine, weights))
        number = np.repeat(np.arange(len(items)), [len(b.ids) for b in best])
        ids = np.concatenate([b.ids for b in best])
        yield pa.record_batch({"item": names.take(pa.array(number)), "id": pa.array(ids, pa.int64(), mask=ids == NO_ID),
                               "score": np.concatenate([b.scores for b in best])})

    return search


def _search_block(index: Index, rows: list, item_type, k: int) -> DataFrame | None:
    """Best documents of a block of items within each task's share of the index."""
    texts: dict = {}
    for name, text in rows:
        texts.setdefault(name, set()).update(terms_of((text or "").encode()))
    texts = {name: terms for name, terms in texts.items() if terms}
    if not texts:
        return None
    vocabulary = sorted(set().union(*texts.values()))
    spark = index.parts.sparkSession
    wanted = spark.createDataFrame([(bytearray(t),) for t in vocabulary], "term binary")
    held = index.parts.select(F.explode(F.arrays_zip("terms", "documents")).alias("t")).select("t.terms", "t.documents")
    # at most BLOCK_BYTES of query text stand behind the broadcast terms and the collected counts
    held = held.join(F.broadcast(wanted), F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("documents").alias("df"))
    df = {bytes(r.term): r.df for r in held.collect()}
    numbers = {t: i for i, t in enumerate(t for t in vocabulary if t in df)}
    weights = np.array([math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * df[t] + 1))) for t in numbers], np.int64)
    items = [np.array(sorted(numbers[t] for t in terms if t in numbers), np.int64) for terms in texts.values()]
    names = pa.array(list(texts), pa.string() if item_type == "string" else pa.int64())
    return index.parts.mapInArrow(_searcher(items, numbers, weights, names, k), f"item {item_type}, id long, score long")


def search(index: Index, items: DataFrame, k: int = 50, item_id: str = "item_id", item_text: str = "text",
           id_col: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank, doc_id, score``.

    Only documents that score above 0 are ranked, equal scores by ascending id. Rows that
    share an item id are one item with the terms of all their texts. Items without terms,
    and items of which no document holds a term, have no rows. Documents that repeat an id
    are ranked each; those without an id come last among equal scores. Items are looked up
    in blocks of about 16 MB of text, each in one pass over the index.
    """
    kind = "string" if items.schema[item_id].dataType.simpleString() == "string" else "bigint"
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    n_blocks = 1 + total // BLOCK_BYTES
    found = index.parts.sparkSession.createDataFrame([], f"item {kind}, id long, score long")
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64(item_id), F.lit(n_blocks)) == block)
        best = _search_block(index, part.select(F.col(item_id).cast(kind), item_text).collect(), kind, k)
        found = found if best is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_col), "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the 50 documents that match its words best."""
    index = build_index(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

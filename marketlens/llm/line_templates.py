"""Drop lines whose template recurs across documents.

Lines are parsed like logs, through a tree of fixed depth: first by their number of
tokens, then by their leading tokens. Tokens with digits are variable fields. So is a
word that far fewer lines of the leaf have at its place than the rest of its line: being
a ratio, this holds for a corpus of any size. What is left is the line's template. Counts
are summed before they are shuffled, so a line that a third of all documents share costs
one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrays import SPACES, find_words, letters, mix, pieces, span_keys, text_bytes
from marketlens.session import cut_lineage

#: Size of the bitmap of recurring leaves, in bits.
LEAF_BITS = 1 << 22


class Lines(NamedTuple):
    """Lines with tokens: row, number in the text, first token, tokens, leaf, content."""

    row: np.ndarray
    number: np.ndarray
    first: np.ndarray
    size: np.ndarray
    leaf: np.ndarray
    key: np.ndarray


def parse_lines(column: pa.Array, depth: int, contents: bool = True) -> tuple[Lines, np.ndarray]:
    """The lines of a batch of texts, and the hashes of their tokens: zero for tokens with
    digits, unless the whole line has no others. Without ``contents``, lines are only told
    apart by leaf."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, letters(SPACES))
    if not len(words.row):
        return Lines(*np.zeros((4, 0), np.int64), *np.zeros((2, 0), np.uint64)), words.key
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    number = breaks[words.start] - breaks[offsets[words.row]]
    opens = np.append(True, (words.row[1:] != words.row[:-1]) | (number[1:] != number[:-1]))
    first = np.flatnonzero(opens)
    size = np.diff(np.append(first, len(opens)))
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    variable = digits[words.end] > digits[words.start]
    fixed = np.where(variable, np.uint64(0), words.key)
    leaf = size.astype(np.uint64)
    for k in range(depth):
        leaf = mix(leaf + np.where(k < size, fixed[np.minimum(first + k, len(fixed) - 1)], np.uint64(0)))
    if not contents:
        return Lines(words.row[first], number[first], first, size, leaf, leaf), fixed
    tokens = np.where(np.repeat(np.logical_and.reduceat(variable, first), size), words.key, fixed)
    key = leaf ^ span_keys(tokens, first, first + size)
    return Lines(words.row[first], number[first], first, size, leaf, key), tokens


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (piece for batch in batches for piece in pieces(batch))


def _recurring_leaves(docs: DataFrame, min_docs: int, depth: int) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every leaf met in ``min_docs`` documents.
    Others can share a bit; their lines are parsed further in vain."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            lines, _ = parse_lines(batch.column("text"), depth, contents=False)
            rows = batch.column("row").to_numpy()[lines.row]
            yield pa.record_batch({"row": rows, "leaf": lines.leaf.view(np.int64)})

    found = docs.select("row", "text").mapInArrow(leaves, "row long, leaf long").distinct().groupBy("leaf").count()
    bit = F.pmod("leaf", F.lit(LEAF_BITS))
    packed = found.where(F.col("count") >= min_docs).groupBy(F.floor(bit / 32).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(leaf, {LEAF_BITS}) % 32 as int))")).alias("bits"))
    bitmap = np.zeros(LEAF_BITS // 32, np.uint32)
    for at, bits in packed.collect():  # at most one row per word of the bitmap
        bitmap[at] = bits
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def recurring_lines(docs: DataFrame, min_docs: int = 3, depth: int = 3, constant: float = 0.8) -> DataFrame:
    """``row, line`` of the lines of ``row, id, text`` that repeat an earlier document's."""
    recurring = docs.sparkSession.sparkContext.broadcast(_recurring_leaves(docs, min_docs, depth))

    def candidates(column: pa.Array) -> tuple[Lines, np.ndarray]:
        lines, tokens = parse_lines(column, depth)
        chosen = recurring.value[lines.leaf.view(np.int64) % LEAF_BITS]
        return Lines(*(values[chosen] for values in lines)), tokens

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            lines, tokens = candidates(batch.column("text"))
            key, one, copies = np.unique(lines.key, return_index=True, return_counts=True)
            size = lines.size[one]
            ends = np.cumsum(size)
            place = np.arange(size.sum()) - np.repeat(ends - size, size)
            own = tokens[np.repeat(lines.first[one], size) + place]
            placed = (mix(own + place.astype(np.uint64)) ^ np.repeat(lines.leaf[one], size))[own != 0]
            bounds = pa.array(np.concatenate([[0], np.cumsum(own != 0)])[np.append(0, ends)], pa.int32())
            yield pa.record_batch({"key": key.view(np.int64), "copies": copies,
                                   "tokens": pa.ListArray.from_arrays(bounds, pa.array(placed.view(np.int64)))})

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            lines, _ = candidates(batch.column("text"))
            row, id_ = (batch.column(c).to_numpy()[lines.row] for c in ("row", "id"))
            yield pa.record_batch({"row": row, "id": id_, "line": lines.number.astype(np.int32),
                                   "leaf": lines.leaf.view(np.int64), "key": lines.key.view(np.int64)})

    # Equal lines are parsed once, and count as often as they occur.
    distinct = docs.select("text").mapInArrow(contents, "key long, copies long, tokens array<bigint>")
    distinct = distinct.groupBy("key").agg(F.sum("copies").alias("copies"), F.first("tokens").alias("tokens"))
    distinct = cut_lineage(distinct)
    tokens = distinct.select("key", "copies", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.sum("copies").alias("n")).where(F.col("n") >= min_docs)
    # The share ``constant`` of a line's tokens is at least as frequent as its ``usual`` one.
    found = tokens.join(common, "token").groupBy("key", "size").agg(F.collect_list(F.struct("n", "token")).alias("found"))
    found = found.where(F.size("found") >= constant * F.col("size")).withColumn("found", F.sort_array("found", asc=False))
    usual = F.col("found")[F.ceil(constant * F.col("size")).cast("int") - 1]["n"]
    constants = found.withColumn("usual", usual).select(
        "key", F.xxhash64(F.filter("found", lambda t: 2 * t.n >= F.col("usual"))["token"]).alias("template"))
    lines = docs.mapInArrow(places, "row long, id long, line int, leaf long, key long")
    parsed = cut_lineage(lines.join(constants, "key").drop("key"))
    holders = parsed.groupBy("leaf", "template", "row").agg(F.min("id").alias("id"))
    templates = holders.groupBy("leaf", "template").agg(F.count("*").alias("n_docs"), F.min("id").alias("first"))
    templates = templates.where(F.col("n_docs") >= min_docs)
    return parsed.join(templates, ["leaf", "template"]).where("id > first").select("row", "line")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, depth: int = 3, constant: float = 0.8,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines whose template occurs in ``min_docs`` or more different documents.

    The document with the smallest id keeps its lines, so nothing vanishes from the
    corpus. A line has a template if at least the share ``constant`` of its tokens without
    digits recurs at the same place in lines of its leaf; others always stay. Of these
    tokens, those less than half as frequent as that share are variable. Lines in which
    every token has digits are compared by their tokens. Returns all rows and
    columns with the new text and ``lines_dropped``. Blank lines stay. Null texts stay
    null. Equal rows count as one document, and rows without an id come last. An empty
    table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "lines_dropped"]
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(row.alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    dropped = recurring_lines(texts, min_docs, depth, constant)
    dropped = dropped.groupBy("row").agg(F.collect_set("line").alias("_lines")).withColumnRenamed("row", "_row")
    joined = docs.select(*columns, row.alias("_key")).join(dropped, F.col("_key") == F.col("_row"), "left")
    kept = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains("_lines", i))
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text_col, text).select(
        *columns, F.coalesce(F.size("_lines"), F.lit(0)).cast("long").alias("lines_dropped"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier documents."""
    docs = drop_recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return docs.select("doc_id", "lines_dropped", F.length("text").cast("long").alias("n_chars"), "text")

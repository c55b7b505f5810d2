"""Context-triggered piecewise fingerprints: texts that share long parts share chunks.

A rolling hash over seven bytes decides where chunks end, so an insertion only moves the
borders next to it. Each chunk adds one letter to the signature. The average chunk length
(*block size*) doubles with the text, and every fingerprint holds the signatures for two
neighbouring sizes: ``block:signature:signature at twice the block``. Two fingerprints
are compared by edit distance where they have a block size in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import byte_symbols, chunks, span_keys, text_bytes

WINDOW = 7
SMALLEST_BLOCK = 4
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def block_exponents(lengths: np.ndarray, signature: int) -> np.ndarray:
    """Times the smallest block doubles until ``signature`` blocks cover the text."""
    blocks = np.maximum(lengths, 1) / (SMALLEST_BLOCK * signature)
    return np.maximum(np.ceil(np.log2(blocks)), 0).astype(np.int64)


def signatures(data: np.ndarray, offsets: np.ndarray, exponent: np.ndarray) -> list[str]:
    """One letter per chunk of each text, for blocks of ``SMALLEST_BLOCK * 2**exponent``."""
    if not len(data):
        return [""] * len(exponent)
    symbols = byte_symbols(data)
    row = np.repeat(np.arange(len(exponent)), np.diff(offsets))
    end = np.arange(1, len(data) + 1)
    rolling = span_keys(symbols, np.maximum(end - WINDOW, offsets[row]), end)
    bits = np.log2(SMALLEST_BLOCK).astype(np.int64) + exponent[row]
    closes = rolling & ((np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1)) == 0
    closes[offsets[1:][np.diff(offsets) > 0] - 1] = True
    stop = np.flatnonzero(closes) + 1
    start = np.concatenate([[0], stop[:-1]])
    letters = LETTERS[(span_keys(symbols, start, stop) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
    cuts = np.searchsorted(stop, offsets, "right")
    return [letters[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def _fingerprints(column: pa.Array, signature: int) -> pa.Array:
    data, offsets = text_bytes(column)
    found = []
    for low, high in chunks(offsets):
        part, edges = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        exponent = block_exponents(np.diff(edges), signature)
        both = zip(exponent.tolist(), signatures(part, edges, exponent), signatures(part, edges, exponent + 1))
        found += [f"{SMALLEST_BLOCK << e}:{a}:{b}" for e, a, b in both]
    return pa.array(found, pa.string())


def fingerprint_texts(df: DataFrame, names: dict[str, str], signature: int = 64) -> DataFrame:
    """Replace text columns by their piecewise fingerprints, under the names given.

    Signatures have about ``signature`` to half as many letters. The whole UTF-8 text is
    read. Null and empty texts have empty signatures at the smallest block size; texts of
    a few bytes have one letter. Equal texts have equal fingerprints. All other columns
    stay unless a new name replaces them, and an empty table stays empty.
    """
    others = [c for c in df.columns if c not in names and c not in names.values()]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(batch.column(text), signature) for text in names]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *found], [*others, *names.values()])

    schema = df.select(*others).schema
    for name in names.values():
        schema = schema.add(name, "string")
    return df.select(*others, *names).mapInArrow(replace, schema)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal).

    One less the edit distance over the longer signature, at the best block size both
    have; 0 without a common size. Two empty texts are equal.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    size = lambda parts: parts[0].cast("long")

    def compare(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longer)

    return (
        F.when(left == right, 1.0)
        .when(size(a) == size(b), F.greatest(compare(a[1], b[1]), compare(a[2], b[2])))
        .when(size(a) == 2 * size(b), compare(a[1], b[2]))
        .when(2 * size(a) == size(b), compare(a[2], b[1]))
        .otherwise(0.0)
    )

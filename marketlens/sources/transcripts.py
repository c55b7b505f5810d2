"""Landed speech files (as a binary-file scan gives them) to one text row per file.

Each file is parsed by its extension inside ``mapInPandas``: a file is the unit of
work, so the cost per task is bounded by the file size, never by the corpus.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PdfDecoder = Callable[[bytes], list[str]]
MISSING_CELL = "NA"
SPEECH_COLUMN = "flex-auto"

_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\nendstream", re.S)
_SHOW = re.compile(rb"\((?P<s>(?:\\.|[^\\)])*)\)\s*Tj|\[(?P<a>.*?)\]\s*TJ", re.S)
_ARRAY_STR = re.compile(rb"\((?P<s>(?:\\.|[^\\)])*)\)", re.S)
_ESC = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"(": b"(", b")": b")", b"\\": b"\\"}


def _unescape(raw: bytes) -> str:
    out = bytearray()
    i = 0
    while i < len(raw):
        c = raw[i:i + 1]
        if c == b"\\" and i + 1 < len(raw):
            nxt = raw[i + 1:i + 2]
            if nxt in _ESC:
                out += _ESC[nxt]
                i += 2
                continue
            m = re.match(rb"[0-7]{1,3}", raw[i + 1:i + 4])
            if m:
                out.append(int(m.group(0), 8) & 0xFF)
                i += 1 + len(m.group(0))
                continue
            i += 1
            continue
        out += c
        i += 1
    return out.decode("utf-8", errors="replace")


def simple_pdf_pages(data: bytes) -> list[str]:
    """Text of uncompressed PDF content streams, one string per stream (page).

    A minimal default for text-only PDFs; pass a real decoder for anything richer.
    """
    pages = []
    for m in _STREAM.finditer(data):
        parts = []
        for show in _SHOW.finditer(m.group(1)):
            if show.group("s") is not None:
                parts.append(_unescape(show.group("s")))
            else:
                parts.extend(_unescape(s.group("s")) for s in _ARRAY_STR.finditer(show.group("a")))
        if parts:
            pages.append("".join(parts))
    return pages


def extension(path: str) -> str:
    name = path.rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[-1] if "." in name else ""


def csv_text(data: bytes, path: str) -> str | None:
    """CSV rule: roll-call files keep only the speech column, other files join all cells."""
    rows = list(csv.reader(io.StringIO(data.decode("utf-8", errors="replace"))))
    if not rows:
        return None if "rollcall" in path.lower() else ""
    header, body = rows[0], rows[1:]

    def cell(row: list[str], i: int) -> str:
        v = row[i] if i < len(row) else ""
        return v if v != "" else MISSING_CELL

    if "rollcall" in path.lower():
        if SPEECH_COLUMN not in header:
            return None
        i = header.index(SPEECH_COLUMN)
        return "\n".join(cell(r, i) for r in body)
    return "\n".join(" ".join(cell(r, i) for i in range(max(len(header), len(r)))) for r in body)


def file_text(path: str, data: bytes, pdf_decoder: PdfDecoder | None) -> str | None:
    ext = extension(path)
    if ext == "csv":
        return csv_text(data, path)
    if ext == "pdf" and pdf_decoder is not None:
        return "\n".join(pdf_decoder(data))
    return None


def ingest_transcripts(files: DataFrame, pdf_decoder: PdfDecoder | None = simple_pdf_pages) -> DataFrame:
    """``(path, content)`` per landed file by the per-extension rules."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({
                "path": b["path"],
                "content": [file_text(p, bytes(c), pdf_decoder) for p, c in zip(b["path"], b["content"])],
            })

    return files.select("path", "content").mapInPandas(convert, schema)


def extract_documents(files: DataFrame, pdf_decoder: PdfDecoder = simple_pdf_pages) -> DataFrame:
    """PDF files only: pages joined by newlines."""
    pdfs = files.where(F.lower(F.col("path")).endswith(".pdf") & F.col("path").endswith(".pdf"))
    return ingest_transcripts(pdfs, pdf_decoder)

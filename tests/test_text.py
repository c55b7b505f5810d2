"""News parsing, search and the term jobs: reference SQL, plus a plain-Python
brute force of the headline and transcript pipelines."""

import csv
import io
import json

import pandas as pd
import pytest
import regex
from marketlens.sources.transcripts import simple_pdf_pages
TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")


def brute_transcripts(tables_dir):
    files = pd.read_parquet(f"{tables_dir}/transcript_files.parquet")
    out = {}
    for r in files.itertuples():
        name = r.path.rsplit("/", 1)[-1]
        ext = name.rsplit(".", 1)[-1] if "." in name else ""
        data = bytes(r.content)
        if ext == "csv":
            rows = list(csv.reader(io.StringIO(data.decode("utf-8"))))
            header, body = rows[0], rows[1:]

            def fix(v):
                return v if v != "" else "NA"

            if "rollcall" in r.path.lower():
                out[r.path] = "\n".join(fix(b[header.index("flex-auto")]) for b in body) if "flex-auto" in header else None
            else:
                out[r.path] = "\n".join(" ".join(fix(v) for v in b) for b in body)
        elif ext == "pdf":
            out[r.path] = "\n".join(simple_pdf_pages(data))
        else:
            out[r.path] = None
    return out


def test_extract_documents_joins_pages_of_pdfs_only(spark):
    from marketlens.sources.transcripts import extract_documents

    files = spark.createDataFrame([("a.pdf", bytearray(b"one|two")), ("b.csv", bytearray(b"x"))], "path string, content binary")
    got = extract_documents(files, lambda data: data.decode().split("|")).collect()
    assert [(r.path, r.content) for r in got] == [("a.pdf", "one\ntwo")]

"""Find credentials in texts, linking parts that are only telling together.

Assignments, access identifiers and long hexadecimal strings are reported by their own
shape. A bare mixed string or a service address is weak evidence: millions of texts hold
some. Such candidates are joined with the scopes that access identifiers, assigned
secrets and addresses span in the text, and reported only where the complementary parts
of a credential overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns with the group that must have the given length; letters count as ASCII only.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: A bare secret: 32 characters or more that mix lower case, upper case and digits.
_BARE = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/=_-])")
_ENDPOINT = re.compile(r"(?:https?|s3|ftp|postgres|mysql|mongodb|amqp|redis)://[^\s\"'<>]+", re.A)
KINDS = [*STRONG, "secret", "endpoint"]

Span = tuple[int, int, str]


def _mixed(text: str) -> bool:
    return any(c.islower() for c in text) and any(c.isupper() for c in text) and any(c.isdigit() for c in text)


def _near(spans: list[Span], scopes: list[Span], reach: int) -> np.ndarray:
    """Which spans overlap a scope widened by ``reach``: an interval join that only asks
    for existence, by counting the scopes that open before and close before each span."""
    opens = np.sort([s[0] - reach for s in scopes])
    closes = np.sort([s[1] + reach for s in scopes])
    start, end = np.array([s[:2] for s in spans]).reshape(-1, 2).T
    return np.searchsorted(opens, end, "left") > np.searchsorted(closes, start, "right")


def _inside(spans: list[Span], others: list[Span]) -> list[Span]:
    """Spans that touch none of the others."""
    return [s for s, hit in zip(spans, _near(spans, others, 0)) if not hit] if spans and others else spans


def find_spans(text: str | None, reach: int = 256) -> list[Span]:
    """``start, end, kind`` of all credentials of a text, in code points."""
    text = text or ""
    found: dict[str, list[Span]] = {}
    for kind, (pattern, group, least) in STRONG.items():
        found[kind] = [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    secrets = endpoints = []
    if found["access"] or found["assign"]:
        strong = [s for spans in found.values() for s in spans]
        endpoints = [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
        if found["access"]:
            bare = [(*m.span(), "secret") for m in _BARE.finditer(text) if _mixed(m[0])]
            bare = _inside(bare, strong + endpoints)
            secrets = [s for s, hit in zip(bare, _near(bare, found["access"], reach)) if hit] if bare else []
        keys = found["assign"] + secrets
        if endpoints and keys:
            endpoints = [s for s, hit in zip(endpoints, _near(endpoints, keys, reach)) if hit]
        else:
            endpoints = []
    return sorted([s for spans in found.values() for s in spans] + secrets + endpoints,
                  key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_credentials(docs: DataFrame, reach: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials in each document: the id and ``spans``, an array of ``kind, start, end``.

    Kinds are ``assign`` (a named value), ``access`` (an access identifier), ``hex`` (a
    long hexadecimal string), and the linked ``secret`` (a bare mixed string within
    ``reach`` characters of an access identifier) and ``endpoint`` (an address within
    ``reach`` of a secret, bare or assigned). Positions are code points, ends exclusive.
    Whole texts are read; null and empty texts have no spans. Every input row gives one
    row, repeated and missing ids included. Other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t.as_py(), reach)] for t in batch.column("text")]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"id": batch.column("id"), "spans": pa.array(spans, kind)})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(scan, "id long, spans array<struct<kind string, start bigint, end bigint>>")
    return found.withColumnRenamed("id", id_col)


def credential_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's self-evident credentials, their digest, and all spans."""
    found = scan_credentials(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    strong = F.filter("spans", lambda s: s.kind.isin(*STRONG))
    return found.select(
        "doc_id", *map(count, STRONG), F.sha2(joined(strong), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))

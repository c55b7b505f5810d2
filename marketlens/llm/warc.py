"""Normalise web archives that were compressed as one gzip stream.

Archive tools expect each WARC record to be a gzip member of its own, so that a record
can be read without what precedes it. :func:`normalise` inflates each whole-file stream
once, compresses every record by itself and writes an index of their offsets beside the
archive. :func:`read_records` uses the index to read records in parallel.

Files are read and written through ``pyarrow.fs``, which knows local, HDFS and object-store URIs.
A file appears under its final name only when it is complete, so a repeated task leaves
the same result.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "archive string, offset long, length long"
_READ = 1 << 20
_END = b"\r\n\r\n"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute local path, and the path in it."""
    return fs.FileSystem.from_uri(uri.replace("file:///", "/") if uri.startswith("file:") else uri)


def headers(record: bytes) -> dict[str, str]:
    """The named fields of a WARC record, names in lower case."""
    lines = record.partition(_END)[0].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Split inflated archive bytes into records; each keeps its trailing blank lines."""
    held = bytearray()
    size = None
    for part in stream:
        held += part
        while True:
            if size is None:
                head = held.find(_END)
                if head < 0:
                    break
                size = head + len(_END) + int(headers(bytes(held[: head + len(_END)]))["content-length"]) + len(_END)
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
            size = None
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflate(content: bytes | pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, a piece at a time."""
    file = content if isinstance(content, pa.NativeFile) else pa.BufferReader(content)
    piece = file.read(_READ)
    while piece:
        stream = zlib.decompressobj(31)
        while not stream.eof:
            if not piece:
                raise EOFError("the gzip stream is cut off")
            yield stream.decompress(piece, 8 * _READ)
            piece = stream.unconsumed_tail or stream.unused_data or file.read(_READ)


def _open_archive(path: str) -> pa.NativeFile:
    """Open a file by the path that Spark lists, in which nothing is escaped."""
    local = path.startswith("file:")
    store, name = file_system("/" + path[5:].lstrip("/") if local else quote(path, safe=":/@[]"))
    return store.open_input_stream(name, compression=None)


def _output_name(path: str) -> str:
    """The file name without its ending, and a hash that tells equal names of folders apart."""
    name = re.sub(r"(\.warc)?\.gz$", "", path.rpartition("/")[2])
    return f"{re.sub(r'[^A-Za-z0-9._-]', '_', name)}-{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def normalise(spark: SparkSession, archives: str, output: str, pattern: str = "*.gz") -> DataFrame:
    """Rewrite every archive in a folder with one gzip member per record.

    Each archive becomes ``<name>-<hash of its path>.warc.gz`` with a sidecar ``.cdx`` of
    ``offset length record-id`` lines in the folder ``output``. Returns the index:
    ``archive, offset, length`` per record. Archives of any size are read as streams, and
    their records are rewritten as they are inflated. An empty archive gives no records.
    """
    target = output.rstrip("/")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = _output_name(path)
                store, folder = file_system(target)
                attempt = f"{folder}/.{name}-{uuid.uuid4().hex}"
                found, at = [], 0
                with _open_archive(path) as source, store.open_output_stream(attempt, compression=None) as out:
                    for record in records(inflate(source)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        found.append((at, len(member), headers(record).get("warc-record-id", "")))
                        at += len(member)
                store.move(attempt, f"{folder}/{name}.warc.gz")
                with store.open_output_stream(f"{attempt}.cdx", compression=None) as out:
                    out.write("".join(f"{a} {n} {i}\n" for a, n, i in found).encode())
                store.move(f"{attempt}.cdx", f"{folder}/{name}.cdx")
                offsets, lengths = [f[0] for f in found], [f[1] for f in found]
                yield pa.record_batch({"archive": pa.array([f"{target}/{name}.warc.gz"] * len(found), pa.string()),
                                       "offset": pa.array(offsets, pa.int64()), "length": pa.array(lengths, pa.int64())})

    store, folder = file_system(target)
    store.create_dir(folder, recursive=True)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(archives)
    return files.select("path").mapInArrow(rewrite, INDEX)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives that :func:`normalise` wrote to a folder."""
    lines = spark.read.option("pathGlobFilter", "*.cdx").text(folder).select(
        F.regexp_replace(F.input_file_name(), r"\.cdx$", ".warc.gz").alias("archive"), F.split("value", " ").alias("f"))
    return lines.select("archive", F.col("f")[0].cast("long").alias("offset"), F.col("f")[1].cast("long").alias("length"))


def read_records(index: DataFrame) -> DataFrame:
    """``headers`` (names in lower case) and ``payload`` of every indexed record. The
    payload of an HTTP response is its body. Records are read by range, one at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = file = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    store, path = file_system(name)
                    file = store.open_input_file(path)
                record = gzip.decompress(file.read_at(row["length"], row["offset"]))
                fields = headers(record)
                block = record.partition(_END)[2][: -len(_END)]
                http = fields.get("content-type", "").startswith("application/http")
                found.append((list(fields.items()), block.partition(_END)[2] if http else block))
                if sum(len(p) for _, p in found) > 16 * _READ:
                    yield _records(found)
                    found = []
            yield _records(found)

    ordered = index.repartition(2 * int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive", F.floor(F.col("offset") / (64 * _READ)))
    return ordered.sortWithinPartitions("archive", "offset").mapInArrow(read, "headers map<string,string>, payload binary")


def _records(found: list) -> pa.RecordBatch:
    return pa.record_batch({"headers": pa.array([f[0] for f in found], pa.map_(pa.string(), pa.string())),
                            "payload": pa.array([f[1] for f in found], pa.binary())})


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """One WARC record per row of ``page_id, url, html``, as ``record`` text.

    Of pages with equal content of ``least_bytes`` or more, the one with the smallest id
    is a response and the others revisit it; all other pages are responses. Null content
    is empty, a null address is left blank, and rows that repeat an id have the same type.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html"))
    first = pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select(F.col("digest").alias("of"), "first")
    pages = pages.join(first, F.col("digest") == F.col("of"), "left")
    revisit = F.coalesce(F.col("first") != F.coalesce("page_id", F.lit((1 << 63) - 1)), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    page = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), F.lit("Content-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    fields = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("page_id"))), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        F.when(revisit, line("WARC-Refers-To", page(F.col("first")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), line("WARC-Payload-Length", F.col("size")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    return pages.select(F.concat(fields, block, F.lit("\r\n\r\n")).alias("record"))


def describe_pages(read: DataFrame) -> DataFrame:
    """Type, size and digest of the payload of each page record, as read back. For
    responses the last two come from the payload, for revisits from the record's fields."""
    number = lambda name: F.regexp_extract(F.col("headers")[name], r"<urn:page:(-?\d+)>", 1).try_cast("long")
    kind = F.col("headers")["warc-type"]
    own = kind == "response"
    return read.select(
        number("warc-record-id").alias("page_id"),
        F.when(own, F.octet_length("payload")).otherwise(F.col("headers")["warc-payload-length"]).cast("long").alias("payload_bytes"),
        F.when(own, F.sha2("payload", 256)).otherwise(F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        kind.alias("record_type"), number("warc-refers-to").alias("refers_to"))

"""Whole-file gzip archives are rewritten record by record and read back unchanged."""

import gzip
import hashlib

import pytest

from marketlens.llm.warc import describe_pages, inflate, normalise, page_records, read_index, read_records, records


def test_round_trip(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 40
    rows = [(1, "http://a.example", long), (2, None, long), (3, "u", "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", "x" * 99)]
    made = [r.record.encode() for r in page_records(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    streams = tmp_path / "streams"
    streams.mkdir()
    (streams / "a.gz").write_bytes(gzip.compress(b"".join(made[:4])))
    (streams / "b.gz").write_bytes(gzip.compress(made[4]) + gzip.compress(made[5]))
    (streams / "c.gz").write_bytes(gzip.compress(b""))
    out = str(tmp_path / "out")
    assert normalise(spark, str(streams), out).count() == 6
    index = read_index(spark, out)
    for r in index.collect():  # every record is a member of its own
        with open(r.archive.removeprefix("file://"), "rb") as file:
            file.seek(r.offset)
            assert gzip.decompress(file.read(r.length)) in made
    got = {r.page_id: tuple(r)[1:] for r in describe_pages(read_records(index)).collect()}
    describe = lambda text: (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
    assert got == {1: (*describe(long), "response", None), 2: (*describe(long), "revisit", 1),
                   3: (*describe("tiny"), "response", None), 4: (*describe("tiny"), "response", None),
                   5: (*describe(""), "response", None), None: (*describe("x" * 99), "response", None)}


def test_archives_of_similar_names_stay_apart(spark, tmp_path):
    paths = ["a/www.example.org-00000.warc.gz", "a/www.example.org-00001.warc.gz", "b/www.example.org-00000.warc.gz", "b/50% off.gz"]
    for i, path in enumerate(paths):
        file = tmp_path / "in" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 1\r\n\r\n%d\r\n\r\n" % i))
    out = str(tmp_path / "out")
    assert normalise(spark, str(tmp_path / "in" / "*"), out).count() == 4
    assert sorted(bytes(r.payload) for r in read_records(read_index(spark, out)).collect()) == [b"0", b"1", b"2", b"3"]


def test_cut_archives_are_errors():
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")
    assert len(list(records(inflate(whole)))) == 1
    with pytest.raises(EOFError):
        list(records(inflate(whole[:-12])))
    with pytest.raises(ValueError):
        list(records(inflate(gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nhello"))))

"""Credential spans. All credentials here are made up for the tests."""

import hashlib

from marketlens.llm.credentials import credential_report, find_spans, scan_credentials

ACCESS = "AKIA" + "ABCD1234" * 2
SECRET = "aB3" * 13 + "x"


def kinds(text):
    return [(k, text[a:b]) for a, b, k in find_spans(text)]


def test_patterns_match_left_to_right_before_lengths_count():
    assert kinds("é secret: token:abcdefgh") == []  # the value of the first match is too short
    assert kinds('Api_Key" = "abc.def"') == [("assign", 'Api_Key" = "abc.def')]
    assert kinds("toKen=abcdef Key ſecret=abcdef") == [("assign", "toKen=abcdef")]
    assert kinds(ACCESS[:19] + " " + ACCESS) == [("access", ACCESS)]
    assert kinds("token=" + "0a" * 12) == [("assign", "token=" + "0a" * 12), ("hex", "0a" * 12)]


def test_weak_parts_need_their_complement():
    url = "https://vault.example/login"
    assert kinds(f"{SECRET} and {url}") == []
    assert kinds(f"{ACCESS} {SECRET}") == [("access", ACCESS), ("secret", SECRET)]
    assert kinds(f"{ACCESS} {url}") == [("access", ACCESS)]
    assert kinds(f"{url} {ACCESS} {SECRET}") == [("endpoint", url), ("access", ACCESS), ("secret", SECRET)]
    assert kinds(f"{url} secret=abcdef") == [("endpoint", url), ("assign", "secret=abcdef")]
    assert kinds(f"{ACCESS}{' x' * 200} {SECRET}") == [("access", ACCESS)]


def test_rows_are_kept(spark):
    docs = spark.createDataFrame([(None, 1, "a"), ("", 2, "a"), ("token=abcdef", None, "a")], "text string, doc_id long, spans string")
    assert sorted((r.doc_id or 0, len(r.spans)) for r in scan_credentials(docs).collect()) == [(0, 1), (1, 0), (2, 0)]
    assert scan_credentials(docs.limit(0)).count() == 0


def test_report_of_the_sample_tables(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = credential_report(spark, sf_dir).collect()
    assert len(rows) == len(texts) and sum(r.n_assign for r in rows) > 0
    for r in rows:
        base = [f"{k}:{a}:{b}" for a, b, k in find_spans(texts[r.doc_id]) if k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(base)

"""Shards by jump consistent hashing against the published algorithm in plain Python."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from marketlens.llm.sharding import assign_shards, jump_shard, number_in_shards, sharded_documents, write_shards


def plain_jump(key, shards):
    key, shard, following = key % (1 << 64), -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        following = int((shard + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return shard


def test_equals_the_published_algorithm(spark):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *(k * 7919**3 % 2**63 - 2**62 for k in range(300))]
    frame = spark.createDataFrame([(k,) for k in keys], "key long")
    for shards in (1, 2, 16, 17, 1000, 100_000):
        got = {r.key: r.shard for r in frame.select("key", jump_shard(F.col("key"), shards).alias("shard")).collect()}
        assert got == {k: plain_jump(k, shards) for k in keys}


def test_growth_moves_rows_only_into_the_new_shard(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    rows = assign_shards(assign_shards(docs, 16), 17, name="grown").collect()
    moved = [r for r in rows if r.shard != r.grown]
    assert {r.grown for r in moved} == {16}
    assert 0.8 < len(moved) * 17 / len(rows) < 1.2
    assert max(Counter(r.shard for r in rows).values()) < 1.15 * len(rows) / 16


def test_slots_have_no_gaps_with_one_hot_shard(spark):
    rows = spark.range(0, 5000, 1, 13).select("id", F.when(F.col("id") % 3 == 0, 1 + F.col("id") % 7).otherwise(0).cast("int").alias("shard"))
    slots = {}
    for r in number_in_shards(rows).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == 5000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark, tmp_path):
    rows = [(None, None, 1), (None, None, 1), (None, "a", 2), (5, None, 3), (5, "", 4), (5, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    placed = assign_shards(docs)
    assert placed.columns == ["doc_id", "text", "shard"]
    got = [(r.doc_id, r.shard) for r in placed.collect()]
    assert len(got) == 6 and len({s for i, s in got if i == 5}) == 1
    assert number_in_shards(assign_shards(docs.limit(0))).count() == 0
    write_shards(docs, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 6


def test_sample_tables(spark, small_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = sharded_documents(spark, small_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    for shard in range(16):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 16) for r in rows)

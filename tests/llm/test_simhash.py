"""SimHash fingerprints, tree search and grouping against direct computation."""

import random

import numpy as np
import xxhash

from marketlens.llm.components import components
from marketlens.llm.simhash import fingerprint, fingerprint_groups, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    size = min(3, len(words))
    keys = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(k >> b & 1 for k in keys) > len(keys))


def plain_groups(keys, low, max_bits):
    """Smallest label that each key reaches over links of at most ``max_bits``."""
    keys = np.array(keys, np.uint64)
    near = np.bitwise_count(keys[:, None] ^ keys[None, :]) <= max_bits
    label = np.array(low)
    while True:
        new = np.where(near, label[None, :], label.max()).min(axis=1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_fingerprint():
    rng = random.Random(1)
    for n in [*range(0, 9), 200]:
        text = " \n".join(rng.choice(["The", "é", "x y", "ABC", "d"]) for _ in range(n))
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)
    assert fingerprint(None) == 0


def test_tree_finds_every_link(spark):
    rng = random.Random(2)
    keys = {rng.getrandbits(64) for _ in range(900)}
    keys |= {k ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for k in keys for _ in range(rng.randrange(3))}
    hub = rng.getrandbits(64)
    keys = sorted(keys | {hub ^ (1 << a) ^ (1 << b) for a in range(64) for b in range(a)})
    frame = spark.createDataFrame([(int(np.uint64(k).view(np.int64)),) for k in keys], "key long")
    linked = components(link_fingerprints(frame, 2, shard_size=300, sample_size=500)).collect()
    root = {r.node: r.root for r in linked}
    signed = [int(np.uint64(k).view(np.int64)) for k in keys]
    assert [root.get(k, k) for k in signed] == plain_groups(keys, signed, 2)


def test_dense_groups_that_no_point_splits_keep_their_links(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    keys = sorted({centre ^ sum(1 << b for b in rng.sample(range(64), 4)) for _ in range(4000)})
    signed = [int(np.uint64(k).view(np.int64)) for k in keys]
    linked = components(link_fingerprints(spark.createDataFrame([(k,) for k in signed], "key long"))).collect()
    root = {r.node: r.root for r in linked}
    assert [root.get(k, k) for k in signed] == plain_groups(keys, signed, 2)


def test_long_chains_are_one_component(spark):
    nodes = list(range(200))
    random.Random(4).shuffle(nodes)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    assert {(r.node, r.root) for r in components(edges).collect()} == {(n, 0) for n in range(1, 200)}


def test_odd_rows(spark):
    rows = [(4, None, 1), (9, "", 1), (None, "Some Text", 1), (7, "some  text", 1), (7, "some text", 1), (None, "alone", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == [("4", "4"), ("7", "7"), ("7", "7"), ("9", "4"), ("None", "7"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_groups_of_the_sample_tables(spark, small_dir):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    keys = [plain_fingerprint(t) for _, t in docs]
    expected = [(i, f"{k:016x}", g) for (i, _), k, g in zip(docs, keys, plain_groups(keys, [i for i, _ in docs], 2))]
    assert sorted(map(tuple, fingerprint_groups(spark, small_dir).collect())) == expected

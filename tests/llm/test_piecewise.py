"""Piecewise fingerprints: local edits change few letters, unrelated texts share none."""

import random

from pyspark.sql import functions as F

from marketlens.llm.piecewise import fingerprint_texts, likeness


def test_likeness_follows_shared_text(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "é", "und", "lamp", "q" + str(rng.random())]) for _ in range(n))
    rows = []
    for n in (60, 400, 5000):
        text = prose(n)
        cut = rng.randrange(len(text))
        rows += [("same", text, text), ("insert", text, text[:cut] + " new words " + text[cut:]),
                 ("half", text, text[: len(text) // 2] + prose(n)[: len(text) // 2]), ("other", text, prose(n))]
    rows += [("same", None, ""), ("same", "a", "a"), ("other", "x" * 90, prose(4000))]
    df = spark.createDataFrame(rows, "kind string, a string, b string")
    found = fingerprint_texts(df, {"a": "left", "b": "right"})
    got = found.select("kind", "left", "right", likeness(F.col("left"), F.col("right")).alias("near")).collect()
    assert len(got) == len(rows)
    for r in got:
        low, high = {"same": (1, 1), "insert": (0.85, 1), "half": (0.35, 0.8), "other": (0, 0.3)}[r.kind]
        assert low <= r.near <= high, r
    assert fingerprint_texts(df.limit(0), {"a": "left"}).count() == 0


def test_fingerprint_does_not_depend_on_neighbouring_rows(spark):
    texts = [" ".join(str(i * k % 97) for k in range(i * 7)) for i in range(60)]
    whole = fingerprint_texts(spark.createDataFrame([(t,) for t in texts], "t string").repartition(1), {"t": "f"})
    alone = fingerprint_texts(spark.createDataFrame([(t,) for t in texts[::2]], "t string").repartition(5), {"t": "f"})
    assert {r.f for r in alone.collect()} <= {r.f for r in whole.collect()}

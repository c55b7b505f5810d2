"""Stages of the corpus pipeline keep every clean document, with or without an id."""

import random

from corpus_pipeline import drop_contaminated, keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n):
    rng = random.Random(5)
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], SCHEMA)


def result(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_missing_and_repeated_ids_lose_no_text(spark, small_dir):
    texts = made_up_texts(40)
    rows = [(None, t) for t in texts[:20]] + [(7, t) for t in texts[20:]]
    copies = [(None, texts[25]), (9, texts[3]), (8, texts[3]), (7, texts[30])]
    kept = result(keep_one_of_each_group(spark, frame(spark, rows + copies), small_dir))
    assert kept == sorted([r for r in rows if r[1] != texts[3]] + [(8, texts[3])], key=str)


def test_contaminated_rows_go_alone(spark, tmp_path):
    texts = made_up_texts(6)
    spark.createDataFrame([(1, texts[0]), (2, texts[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, t) for t in texts[:3]] + [(7, t) for t in texts[3:]]
    kept = result(drop_contaminated(spark, frame(spark, rows), str(tmp_path)))
    assert kept == sorted(rows[1:3] + rows[4:], key=str)

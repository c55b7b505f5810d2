"""The 4-hour panel and its roll-ups against the shipped reference SQL."""

from marketlens.operators.dedupe import dedupe_articles, merge_copies, number_articles
from marketlens.operators.grid import article_grid
from marketlens.plans import panel
from marketlens.sqlref import reference_sql
from marketlens.tables import read_table
from tests.conftest import assert_same_rows


def test_dedupe_matches_sql(spark, sf_dir, duck):
    got = dedupe_articles(read_table(spark, sf_dir, "scraped_articles"))
    assert_same_rows(got, duck.sql(reference_sql("articles")).df(), ["text"])


def test_grid_matches_sql(spark, sf_dir, duck):
    arts = dedupe_articles(read_table(spark, sf_dir, "scraped_articles"))
    got = article_grid(arts)
    assert_same_rows(got, duck.sql(reference_sql("article_grid")).df(), ["block_start", "article_number"])


def test_block_summary_matches_sql(spark, sf_dir, duck):
    got = panel.block_summary(spark, sf_dir)
    assert_same_rows(got, duck.sql(reference_sql("block_summary")).df(), ["symbol", "block_start"])


def test_panel_matches_sql(spark, sf_dir, duck):
    got = panel.news_price_panel(spark, sf_dir)
    assert_same_rows(got, duck.sql(reference_sql("news_price_panel")).df(), ["symbol", "block_start", "article_number"])


def test_block_jobs_write_no_article_text(spark, small_dir):
    parts = panel.BlockParts(spark, small_dir)
    assert set(parts.articles.columns) == {"ts", "sentiment"}
    narrow = merge_copies(read_table(spark, small_dir, "scraped_articles"), ["ts", "sentiment"])
    exchanges = [line for line in narrow._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("article_text" in line or "body_partial" in line for line in exchanges)


def test_article_grid_needs_articles_only(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "scraped_articles").write.parquet(str(tmp_path / "scraped_articles.parquet"))
    assert panel.article_grid_job(spark, str(tmp_path)).count() == panel.article_grid_job(spark, small_dir).count()


def test_equal_beginnings_are_ordered_by_whole_texts(spark):
    """Made-up articles of one minute and of no time whose texts differ late, or not at all."""
    begin = "The same long introduction of a press release that all outlets copy. " * 2
    texts = [begin + end for end in ("c", "a", "B", "\u00e9", "")] + ["short", "Short"]
    rows = [(i, t, day, "10:00") for i, (t, day) in enumerate((t, day) for t in texts for day in ("2025-03-04", None))]
    raw = spark.createDataFrame([(i, t + (day or "-")) + (day, time) for i, t, day, time in rows] * 2,
                                "scrape_id long, article_text string, day string, publish_time string")
    raw = raw.selectExpr("*", "cast(day as date) publish_date", "cast(null as string) body_partial", "timestamp_ntz'2025-03-05' scraped_at",
                         "'t' article_title", "'o' source_title", "0.5D sentiment")
    got = [r.text for r in dedupe_articles(raw).orderBy("article_number").collect()]
    dated, undated = (sorted((t + (day or "-") for _, t, day, _ in rows if (day is None) == none), key=str.encode) for none in (False, True))
    assert got == dated + undated


def test_numbering_moves_no_texts(spark, small_dir):
    numbered = number_articles(read_table(spark, small_dir, "scraped_articles"), ["ts"])
    assert numbered.columns == ["digest", "ts", "article_number"]
    assert numbered.count() == panel.dedupe_articles_job(spark, small_dir).count()


def test_panel_rows_are_dealt_by_the_size_of_the_result(spark, monkeypatch):
    """Rows of one block that meet many symbols must not end in one task."""
    monkeypatch.setattr(panel, "PAIRS_PER_TASK", 100)
    rows = spark.range(200).selectExpr("'b' AS block_start", "id AS article_number")
    values = spark.range(10).selectExpr("'b' AS block_start", "concat('S', id) AS symbol")
    pairs = panel.per_symbol(rows, values).selectExpr("symbol", "article_number", "spark_partition_id() AS task").toPandas()
    assert len(pairs.drop_duplicates(["symbol", "article_number"])) == len(pairs) == 2000
    assert pairs.groupby("task").size().max() <= 200


def test_text_vectors_are_taken_before_texts_would_move(spark, small_dir):
    from marketlens.functions.text import length_share_vector
    from marketlens.operators.dedupe import with_texts

    raw = read_table(spark, small_dir, "scraped_articles")
    numbered = number_articles(raw, ["ts"])
    found = with_texts(numbered, raw, ["ts"], {"vec": length_share_vector("text", 16)})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "first(vec" in plan and "first(text" not in plan
    assert found.count() == numbered.count()

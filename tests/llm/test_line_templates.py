"""Lines are dropped by template, and the first document keeps them."""

from marketlens.llm.line_templates import documents_without_recurring_lines, drop_recurring_lines


def test_templates(spark):
    notice = "Order {} shipped to customer {} from the northern warehouse on time today as planned"
    own = ["rivers run to the sea at dusk", "a lamp stood on the stone wall", "nobody had seen the letter yet", "x", "x"]
    rows = [(i, f"{own[i]}\n\n{notice.format(i, 'c' + str(i * 7))}\nshort line", "s") for i in range(5)]
    rows += [(None, "short line", "s"), (9, None, "s"), (10, "", "s"), (10, "", "s"), (11, "only two\nshort lines", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    got = drop_recurring_lines(docs).collect()
    assert set(got[0].asDict()) == {"doc_id", "text", "tokens", "lines_dropped"} and len(got) == len(rows)
    texts = {r.doc_id: (r.text, r.lines_dropped) for r in got}
    assert texts[0] == (rows[0][1], 0)
    assert [texts[i] for i in (1, 2, 3, 4)] == [(own[i] + "\n", 2) for i in (1, 2, 3, 4)]
    assert (texts[None], texts[9], texts[10], texts[11]) == (("", 1), (None, 0), ("", 0), ("only two\nshort lines", 0))
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_fields_whose_values_recur_stay_variable(spark):
    months = ["January", "March", "April", "May", "June", "July", "August", "October"]
    posted = "Posted on {} {} by user {} in the local news section today"
    weekdays = ["Monday", "Tuesday", "Wednesday", "Thursday"]
    rare = "Posted on {} {} by {} staff at our small harbour office downtown"
    lines = [posted.format(i % 28, months[i % 8], i % 97) for i in range(2000)]
    lines += [rare.format(i, weekdays[i % 4], i % 3) for i in range(8)]
    docs = spark.createDataFrame([(i, f"{line}\n{i} {i + 1}") for i, line in enumerate(lines)], "doc_id long, text string")
    for rows in (docs, docs.where("doc_id < 20 or doc_id >= 2000")):
        kept = {r.doc_id: r.text for r in drop_recurring_lines(rows).collect()}
        assert {i for i, text in kept.items() if "Posted" in text} == {0, 2000}
        assert all(text.endswith(f"{i} {i + 1}") for i, text in kept.items())


def test_sample_tables_lose_only_recurring_lines(spark, sf_dir):
    before = {r.doc_id: r.text.split("\n") for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = documents_without_recurring_lines(spark, sf_dir).collect()
    holders = {}
    for i, lines in before.items():
        for line in lines:
            holders.setdefault(" ".join(line.split()), set()).add(i)
    repeated = {line for line, ids in holders.items() if len(ids) > 3 and line}
    assert len(rows) == len(before) and repeated
    for r in rows:
        kept = r.text.split("\n")
        assert not any(" ".join(k.split()) in repeated and min(holders[" ".join(k.split())]) < r.doc_id for k in kept)
        assert r.lines_dropped >= len(before[r.doc_id]) - len(kept)

"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix it.

Each stage takes ``(spark, docs, tables_dir)`` and returns documents for the next, which
reads them back from Parquet. ``tables_dir`` holds the side tables ``labels`` and
``benchmark``. Run it with :func:`run`, or take single stages from ``STAGES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.contamination import find_contamination
from marketlens.llm.line_templates import drop_recurring_lines
from marketlens.llm.mixing import mix_sources
from marketlens.llm.quality import score, train
from marketlens.llm.simhash import near_duplicates
from marketlens.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.5 or more."""
    model = train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs.select(COLUMNS), model).where("score >= 0.5").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines whose template recurs; ``n_chars`` follows the new text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Documents with a hash of id and text, since ids can be missing or repeated."""
    return docs.select(*COLUMNS, F.xxhash64("doc_id", "text").alias("row_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Documents without
    an id come last; different texts that share an id are documents of their own."""
    docs = _with_row_key(docs)
    groups = near_duplicates(docs, id_col="row_key").select("row_key", "component_id").distinct()
    members = docs.select("row_key", "doc_id").distinct().join(groups, "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return docs.join(kept, "row_key").dropDuplicates(["row_key"]).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    docs = _with_row_key(docs)
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="row_key")
    return docs.join(found.where("n_hit > 0").select("row_key").distinct(), "row_key", "left_anti").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, their sources mixed to target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

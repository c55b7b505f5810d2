"""Place rows in shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no table of ring
positions is kept, and every reader and writer can compute it. When shards are appended,
a key either stays where it is or moves to one of the new shards, so a store that grows
from n to n + 1 shards rewrites one row in n + 1. Everything is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

SHARDS = 16
#: Multiplier of the published algorithm's 64-bit generator.
MULTIPLIER = 2862933555777941757
#: A key makes about ln(shards) jumps; no more than this many are tried.
MAX_JUMPS = 256


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of a ``bigint`` key among ``shards``, numbered from 0.

    The products of the 64-bit generator are taken as decimals, which hold them exactly.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    unsigned = "decimal(20,0)"
    whole = F.lit(str(1 << 64)).cast(unsigned)
    state = key.cast(unsigned)
    start = F.struct(F.when(key < 0, state + whole).otherwise(state).cast(unsigned).alias("state"),
                     F.lit(-1).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))

    def jump(at: Column, _: Column) -> Column:
        state = ((at["state"] * F.lit(str(MULTIPLIER)).cast("decimal(19,0)") + 1) % whole).cast(unsigned)
        draw = F.floor(state / F.lit(str(1 << 33)).cast("decimal(10,0)")).cast("double") + 1
        landing = ((at["next"] + 1).cast("double") * (F.lit(float(1 << 31)) / draw)).cast("bigint")
        moved = F.struct(state.alias("state"), at["next"].alias("shard"), landing.alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    unfinished = F.raise_error(F.lit("a key made more jumps than allowed")).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS))), start, jump,
                       lambda at: F.when(at["next"] >= shards, at["shard"].cast("int")).otherwise(unfinished))


def stable_key(id_col: str, text_col: str) -> Column:
    """Hash of a row's id; rows without an id go by their text, so that they spread too."""
    return F.xxhash64(F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col)))


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                  name: str = "shard") -> DataFrame:
    """Add ``name``, the shard of each row's id.

    All rows and columns stay; a column of the new name is replaced. Rows that share an id
    share a shard. Null ids are placed by their text, and rows with neither id nor text
    share one shard. An empty table gives an empty result.
    """
    return docs.withColumn(name, jump_shard(stable_key(id_col, text_col), shards))


def number_in_shards(rows: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each shard, without gaps.

    Rows are numbered within their input partition first, and each partition's numbers
    then start where those of earlier partitions end. So no task holds a whole shard,
    however many rows it has. ``rows`` is written to the checkpoint folder once: pass only
    the columns that are needed.
    """
    columns = [c for c in rows.columns if c != name]
    placed = cut_lineage(rows.select(F.struct(*columns).alias("row"), F.col(shard).alias("shard"),
                                     F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")) - 1
    return placed.withColumn("place", place).join(starts, ["shard", "part"]).select(
        "row.*", (F.col("start") + F.col("place")).alias(name))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the rows to one folder per shard, ``shard=0`` and so on, overwriting ``path``."""
    assign_shards(docs, shards, id_col, text_col).write.mode("overwrite").partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard if one more were appended."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    placed = assign_shards(assign_shards(docs), SHARDS + 1, name="grown_shard")
    text = F.coalesce("text", F.lit(""))
    sized = placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "grown_shard")
    return number_in_shards(sized).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")

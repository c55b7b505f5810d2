"""Gapless global numbering under a total order, without a single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned on the order keys (balanced by sampling,
so a hot value of a leading key is split as long as later keys differ), sorted
inside each partition, and tagged with their partition and in-partition index.
That tagged frame is checkpointed so the tags are fixed; the per-partition counts
(one row per partition) then give each partition's offset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number",
                partitions: int | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    ``keep`` names the columns to return; others may take part in the order but are
    dropped before anything is written to the checkpoint folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the input feeds both the range-boundary sample and the checkpoint: keep it
    # in memory (spilling to disk) for those two passes only
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(*(keep or df.columns))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    df.unpersist()
    # in-partition position: the low 33 bits of the monotonic id
    tagged = tagged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # one row per partition: bounded by the partition count we chose, so it is
    # broadcast without a check
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_pos") + 1).drop("_part", "_mono", "_pos", "_off")

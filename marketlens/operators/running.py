"""Running sums over ordered rows of a key, spread over tasks however large the key is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def with_sums_before(df: DataFrame, by: list[str], order: Column, values: list[str]) -> DataFrame:
    """Add ``{value}_before``: the sum of each of ``values`` over the key's earlier rows.

    ``order`` must differ within a key. Rows are dealt to partitions by ranges of key and
    order; each partition adds up its own rows, and starts from the totals of the key's
    partitions before it. The rows are written to the checkpoint folder once.
    """
    dealt = cut_lineage(df.repartitionByRange(*by, order).withColumn("_part", F.spark_partition_id()))
    earlier_rows = Window.partitionBy(*by, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*by, "_part").agg(*[F.sum(v).alias(v) for v in values])
    starts = totals.select(*by, "_part", *[F.coalesce(F.sum(v).over(earlier_parts), F.lit(0)).alias(f"_start_{v}") for v in values])
    inner = dealt.select("*", *[F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)).alias(f"_inner_{v}") for v in values])
    return inner.join(starts, [*by, "_part"]).select(
        *df.columns, *[(F.col(f"_start_{v}") + F.col(f"_inner_{v}")).alias(f"{v}_before") for v in values])

"""Earlier rows of one long series, without joining it to itself.

The series is cut into stretches by position, and each stretch also gets the last rows
of the one before it. So every row finds its earlier row in its own stretch, rows move
once, and no task holds the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH = 2048


def with_earlier(df: DataFrame, pos: str, col: str, lag: int, name: str, by: list[str] | None = None,
                 stretch: int = STRETCH) -> DataFrame:
    """Add ``name`` = ``col`` of the row ``lag`` positions earlier, null if there is none.

    ``pos`` numbers all rows 1, 2, ... without gaps. With ``by``, the earlier row only
    counts if it is equal in those columns.
    """
    stretch = max(stretch, lag)
    own = F.expr(f"`{pos}` div {stretch}")
    serves_next = F.pmod(F.col(pos), F.lit(stretch)) >= stretch - lag
    dealt = df.withColumn("_own", own).withColumn("_in", F.explode(F.when(serves_next, F.array(own, own + 1)).otherwise(F.array(own))))
    series = Window.partitionBy("_in").orderBy(pos)
    earlier = F.lag(F.struct(F.col(col).alias("value"), *by or []), lag).over(series)
    same = F.lit(True)
    for key in by or []:
        same = same & F.col("_earlier")[key].eqNullSafe(F.col(key))
    out = dealt.withColumn("_earlier", earlier).where(F.col("_in") == F.col("_own"))
    return out.select(*df.columns, F.when(same, F.col("_earlier.value")).alias(name))

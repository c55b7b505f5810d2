"""Mix sources to target weights under a token budget.

Raising the token shares of the sources to a power between 1 (as they are) and 0 (all
alike) flattens the mix. The power is found by bisection, as flat as a target entropy
asks for and no flatter than a limit on repetition allows. Each source then delivers its
tokens in passes over blocks of documents. Each pass is a new permutation of the blocks of
all sources, and the last one stops where the budget of a source ends.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from marketlens.session import cut_lineage

BLOCK_TOKENS = 1 << 20
#: Parts of a block that are permuted, so that runs of one source stay short in training.
RUNS = 16


class Mix(NamedTuple):
    """The exponent found and the token share of each source under it."""

    exponent: float
    weights: np.ndarray


def _weights(shares: np.ndarray, exponent: float) -> np.ndarray:
    powers = np.where(shares > 0, np.maximum(shares, 1e-300) ** exponent, 0.0)
    return powers / powers.sum()


def _entropy(weights: np.ndarray) -> float:
    return float(-(weights * np.log(np.where(weights > 0, weights, 1))).sum())


def find_mix(tokens: np.ndarray, budget: float, entropy: float, max_passes: float) -> Mix:
    """The largest exponent whose weights reach ``entropy`` (a share of the most that the
    sources allow), raised if needed until no source is read more than ``max_passes``
    times. If even the natural shares read some source more often, they are returned."""
    shares = tokens / tokens.sum()
    most = np.log(max(1, (tokens > 0).sum()))

    def bisect(fits_below) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if fits_below(middle) else (low, middle)
        return (low + high) / 2

    passes = lambda x: (_weights(shares, x) * budget / np.maximum(tokens, 1)).max()
    exponent = 1.0 if _entropy(shares) >= entropy * most else bisect(lambda x: _entropy(_weights(shares, x)) >= entropy * most)
    if passes(exponent) > max_passes:
        exponent = 1.0 if passes(1.0) > max_passes else bisect(lambda x: passes(x) > max_passes)
    return Mix(exponent, _weights(shares, exponent))


def _block(place: str, blocks: str) -> Column:
    """Which of ``blocks`` equal ranges of hashes a document's hash lies in."""
    return F.floor((F.shiftrightunsigned(place, 32) * F.col(blocks)) / F.lit(float(1 << 32)))


def mix_sources(docs: DataFrame, budget: float = 1.0, entropy: float = 0.99, max_passes: float = 4.0, seed: int = 17,
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Repeat or leave out documents so that sources get their target share of tokens.

    ``budget`` is a multiple of the tokens (runs of non-blank characters) in ``docs``.
    The list of sources is held by the driver. Returns all columns of ``docs``, one row per
    time that a document is drawn, with
    ``mix_pass`` (from 0) and ``mix_order``: sorting by both gives the training order, in
    which runs of about ``BLOCK_TOKENS / RUNS`` tokens of one source follow each other.
    Each source meets its share up to one document. A null source is a source of its
    own. Texts without tokens cost nothing and are drawn once per whole pass; rows that
    are equal are drawn together. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    hashable = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in docs.dtypes if c in columns]
    place = F.xxhash64(F.lit(seed), *hashable)
    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"\S+")).cast("long")
    sizes = cut_lineage(docs.select(F.col(source_col).alias("s"), tokens.alias("n"), place.alias("place")))
    per_source = sizes.groupBy("s").agg(F.sum("n").alias("n")).orderBy(F.col("s").asc_nulls_first()).collect()
    total = np.array([r.n for r in per_source], float)
    if not total.sum():
        return docs.select(*columns, F.lit(0).alias("mix_pass"), place.alias("mix_order"))
    mix = find_mix(total, budget * total.sum(), entropy, max_passes)
    passes = mix.weights * budget * total.sum() / np.maximum(total, 1)
    blocks = np.ceil(total / BLOCK_TOKENS).astype(int).clip(1)
    plan = [(r.s, int(p), int(round((p - int(p)) * r.n)), int(b)) for r, p, b in zip(per_source, passes, blocks)]
    schema = T.StructType([
        T.StructField("s", sizes.schema["s"].dataType), T.StructField("whole", T.IntegerType()),
        T.StructField("rest", T.LongType()), T.StructField("blocks", T.LongType())])
    plan = docs.sparkSession.createDataFrame(plan, schema)

    # The last, partial pass of a source ends inside one block: find the block from the
    # sizes of all, then the document from the sizes in that one.
    block = _block("place", "blocks")
    dealt = sizes.join(F.broadcast(plan), sizes.s.eqNullSafe(plan.s)).select(sizes.s, "n", "place", "rest", block.alias("block"))
    of_source = Window.partitionBy("s").orderBy("block")
    ends = dealt.groupBy("s", "rest", "block").agg(F.sum("n").alias("n")).withColumn("after", F.sum("n").over(of_source))
    last = ends.where("after > rest and after - n <= rest").select(
        F.col("s").alias("s2"), F.col("block").alias("b2"), (F.col("rest") - F.col("after") + F.col("n")).alias("left"))
    unsigned = F.shiftrightunsigned("place", 1)  # ascending in the same order as the blocks
    inner = dealt.join(last, F.col("s").eqNullSafe(F.col("s2")) & (F.col("block") == F.col("b2")))
    inner = inner.withColumn("after", F.sum("n").over(Window.partitionBy("s", "block").orderBy(unsigned)))
    cut = inner.where("after > left").groupBy(F.col("s").alias("s3")).agg(F.min(unsigned).alias("cut"))
    plan = F.broadcast(plan.join(cut, F.col("s").eqNullSafe(F.col("s3")), "left").select(
        F.col("s").alias("_mix_source"), F.col("whole").alias("_mix_whole"), F.col("rest").alias("_mix_rest"),
        (F.col("blocks") * RUNS).alias("_mix_runs"),
        F.coalesce("cut", F.lit((1 << 63) - 1)).alias("_mix_cut")))

    own = docs.select(*columns, place.alias("mix_order"))
    drawn = own.join(plan, F.col(source_col).eqNullSafe(F.col("_mix_source")))
    partial = (F.col("_mix_rest") > 0) & (F.shiftrightunsigned("mix_order", 1) < F.col("_mix_cut"))
    drawn = drawn.withColumn("_mix_times", F.col("_mix_whole") + partial.cast("int")).where("_mix_times > 0")
    drawn = drawn.withColumn("mix_pass", F.explode(F.expr("sequence(0, _mix_times - 1)")))
    of_run = F.xxhash64(F.lit(seed), "mix_pass", "_mix_source", _block("mix_order", "_mix_runs"))
    inside = F.xxhash64("mix_pass", "mix_order").bitwiseAND(F.lit((1 << 32) - 1))
    order = F.shiftleft(F.shiftright(of_run, 32), 32).bitwiseOR(inside)
    return drawn.select(*columns, "mix_pass", order.alias("mix_order"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents after mixing their sources."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_order")

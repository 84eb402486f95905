"""Mix sources to target weights: exact quotas of blocks per source, dealt over output shards.

Every source is put into one random order, the same in each run, and taken from its start until its target
is met, a second time round where the target exceeds the source. That stream is cut into equal blocks of
words. A tree then deals all blocks over the shards: each node splits its shards in two and draws, without
replacement, how many blocks of each source go left. So every shard gets whole blocks, no block twice, and
the shards are as mixed as chance alone makes them. Inside a shard, documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.graphs import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: int) -> np.ndarray:
    """``total`` shared by weight; what exceeds ``max_repeats`` times a source's size goes to the others."""
    caps = max_repeats * sizes.astype(float)
    targets, unmet, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), float(total)
    while unmet.any():
        fair = left * weights / weights[unmet].sum()
        full = unmet & (fair > caps)
        if not full.any():
            targets[unmet] = fair[unmet]
            break
        targets[full] = caps[full]
        left -= caps[full].sum()
        unmet &= ~full
    return targets


def split_blocks(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); column sums are the quotas."""
    if n_shards == 1:
        return quotas[None]
    left = n_shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // n_shards)
    return np.vstack([split_blocks(drawn, left, rng), split_blocks(quotas - drawn, n_shards - left, rng)])


def plan_sources(
    sizes: dict[str | None, int], weights: Sequence[float], share: float, max_repeats: int,
    n_shards: int, blocks_per_shard: int, seed: int,
) -> list[tuple]:
    """Per source: name, size, target, and for each of its blocks the shard that gets it.

    Sources take ``weights`` in turn, in the order of their names, null last. A source with a target has at
    least one block.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    size = np.array([sizes[name] for name in names], np.int64)
    turn = np.resize(np.array(weights, float), len(names))
    targets = source_targets(size, turn, share * size.sum(), max_repeats)
    quotas = np.zeros(len(names), np.int64)
    if targets.sum():
        quotas = np.rint(targets / targets.sum() * n_shards * blocks_per_shard).astype(np.int64)
        quotas = np.where(targets > 0, np.maximum(quotas, 1), 0)
    rng = np.random.default_rng(seed)
    dealt = split_blocks(quotas, n_shards, rng)
    shards = [rng.permutation(np.repeat(np.arange(n_shards), dealt[:, s])).tolist() for s in range(len(names))]
    return list(zip(names, size.tolist(), targets.tolist(), shards))


PLAN = "of_source string, source_size long, target double, shards array<int>"


def draw_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
    n_shards: int = 16,
    blocks_per_shard: int = 64,
    seed: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` of every row, and the ``carried`` columns as one struct.

    ``copies`` lists the shards that get the document, one entry each time it is taken. The mix holds
    ``share`` times the words of all documents. A source misses its target by half a document at most. Words are
    runs without white space; a document without words, or with a null text, is never taken. Documents with a null
    source form a source of their own. Repeated rows count each. Other columns are ignored.

    The driver gets one row per source, as weights are a decision for each source; no row of a source is
    gathered anywhere, so one source may hold most of the corpus.
    """
    spark = docs.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("place"),
        *([F.struct(*carried).alias("carried")] if carried else []),
    )
    # Written down, so that every later step sees the same partition numbers. A large source spans many.
    dealt = checkpointed(
        rows.repartitionByRange(n_parts, "source", "place", "doc_id", "size").withColumn("part", F.spark_partition_id())
    )
    totals = dealt.groupBy("part", "source").agg(F.sum("size").alias("words"))  # partitions and sources, not their product
    sizes = {r[0]: r[1] for r in totals.groupBy("source").agg(F.sum("words")).collect()}
    plan = spark.createDataFrame(
        plan_sources(sizes, weights, share, max_repeats, n_shards, blocks_per_shard, seed), PLAN
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("part").alias("of_part"), "source", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    ).join(plan, F.col("source").eqNullSafe(F.col("of_source"))).drop("source")
    here = Window.partitionBy("part", "source").orderBy("place", "doc_id", "size")
    running = dealt.withColumn("here", F.sum("size").over(here.rowsBetween(Window.unboundedPreceding, 0)))
    placed = running.join(starts, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source")))
    copies = F.array_compact(F.array(*[_shard_of_copy(turn) for turn in range(max_repeats)]))
    return placed.select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), *(["carried"] if carried else [])
    )


def _shard_of_copy(turn: int) -> Column:
    """The shard whose block holds the document's middle in the given turn of its source; null beyond the target."""
    middle = turn * F.col("source_size") + F.col("before") + F.col("here") - F.col("size") / 2
    n_blocks = F.size("shards")
    block = F.least(F.floor(middle / F.col("target") * n_blocks).cast("int"), n_blocks - 1)
    return F.when((F.col("size") > 0) & (middle < F.col("target")), F.get("shards", block))


def mixed_shards(drawn: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """The mix itself: one row per copy with its ``shard``, each shard in one partition and shuffled inside.

    Write it with ``partitionBy("shard")``. Choose ``n_shards`` so that one task can sort a shard.
    """
    copies = drawn.select("*", F.posexplode("copies").alias("copy", "shard")).drop("copies")
    order = F.xxhash64(F.lit(seed), F.lit("shuffle"), "doc_id", "copy")
    return copies.repartition(n_shards, "shard").sortWithinPartitions("shard", order, "doc_id", "copy")


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document under ``root``: 150 % of all words, no document more than twice."""
    drawn = draw_mix(spark.read.parquet(f"{root}/documents.parquet"))
    taken = (F.col("size") * F.size("copies")).alias("taken")
    return drawn.select("doc_id", "size", "source_size", "target", taken, "copies")

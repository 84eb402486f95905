"""Contiguous shards of near-equal byte size, cut from a global prefix sum.

Documents are put in id order over many partitions. Each partition's total is summed, the few
totals are turned into starting offsets, and running sums inside the partitions then give every
document its place in the whole corpus without ever gathering it. A document goes to the shard
in whose equal share of all bytes its middle falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.graphs import checkpointed


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_by_bytes(docs: DataFrame, n_shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; shards follow the order of ``doc_id``.

    Shard sizes differ from the equal share by less than the largest document at either cut. ``slot``
    numbers a shard's rows from 0 without gaps. Null ids come first; rows with equal ids are ordered
    by checksum; a null text counts as empty; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id",
        byte_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written down, so that every later step sees the same partition numbers.
    dealt = checkpointed(
        rows.repartitionByRange(n_parts, "doc_id", "text_crc32").withColumn("part", F.spark_partition_id())
    )
    totals = dealt.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32")
    running = dealt.select(
        "*",
        F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("bytes_here"),
        F.row_number().over(inside).alias("rows_here"),
    )
    # Twice the middle of the document; decimal, as bytes times shards may pass 64 bits.
    middle = (2 * (F.col("bytes_before") + F.col("bytes_here")) - F.col("size")).cast("decimal(28,0)")
    placed = running.join(F.broadcast(offsets), "part").select(  # as many rows as partitions
        "doc_id",
        "size",
        "text_crc32",
        F.floor(middle * F.lit(n_shards) / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("rows_here") - 1).alias("place"),
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` in 16 shards of near-equal size (law ``bytes``)."""
    shards = shard_by_bytes(spark.read.parquet(f"{root}/documents.parquet"), 16)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

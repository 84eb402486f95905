"""Keyed Parquet stores with latest-version-wins upserts.

A store is a Parquet folder partitioned by ``bucket = pmod(xxhash64(key), n_buckets)``.
An upsert rewrites only the buckets its batch touches: it reads those buckets, keeps the
latest version per key over old and new rows, and replaces them with a dynamic partition
overwrite. Spark writes the new files to a staging folder and swaps them in at commit, so
a failed or repeated upsert leaves the store as it was or as one complete upsert made it.
Merging is idempotent: upserting the same batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.sources.tables import latest_per_key

BUCKET = "bucket"


def bucket_of(keys: Sequence[str], n_buckets: int) -> Column:
    """The store bucket of a key: stable across runs and engines' partitioning."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n_buckets)).cast("int")


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The store at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write(df: DataFrame, path: str, mode: str) -> None:
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def replace_buckets(rows: DataFrame, path: str) -> None:
    """Replace the buckets that ``rows`` has, which may come from these very buckets; others stay."""
    _write(rows, path, "overwrite")


def default_buckets(spark: SparkSession) -> int:
    """Bucket count sized like the session's shuffle: a bucket is one task's worth."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _latest_by_bucket(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    # The per-key pick runs first, so each task drops its own surplus versions and
    # copies of a key before anything is shuffled (a key may hold a large share of the
    # rows); only then are the surviving rows gathered by bucket, one task per bucket.
    return latest_per_key(df, [BUCKET, *keys], list(order)).repartition(n, BUCKET)


def overwrite_store(
    df: DataFrame, path: str, keys: Sequence[str], order: Sequence[Column], n_buckets: int
) -> None:
    """Replace the whole store with the latest row per key of ``df``."""
    keyed = df.withColumn(BUCKET, bucket_of(keys, n_buckets))
    (
        _latest_by_bucket(keyed, keys, order, n_buckets)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column],
    n_buckets: int,
    replace_keys: bool = False,
) -> list[int]:
    """Merge ``batch`` into the store at ``path``; return the buckets rewritten.

    ``order`` sorts versions of one key, best first (for example ``landed_at`` descending);
    it must end in a total order or the tied rows must be identical. With
    ``replace_keys`` every stored row of a key present in the batch is dropped and the
    batch rows of that key are kept as they are (several rows per key allowed), which
    suits child rows such as cart lines. The list of touched buckets (at most
    ``n_buckets`` small ints) is the only thing brought to the driver.
    """
    keyed = batch.withColumn(BUCKET, bucket_of(keys, n_buckets))
    touched = sorted(r[0] for r in keyed.select(BUCKET).distinct().collect())
    if not touched:
        return []
    stored = read_store(spark, path)
    n = len(touched)
    if stored is None:
        merged = keyed.repartition(n, BUCKET) if replace_keys else _latest_by_bucket(keyed, keys, order, n)
    else:
        old = stored.where(F.col(BUCKET).isin(touched))
        if replace_keys:
            old = old.join(keyed.select(*keys).distinct(), list(keys), "left_anti")
            merged = old.unionByName(keyed).repartition(n, BUCKET)
        else:
            merged = _latest_by_bucket(old.unionByName(keyed), keys, order, n)
    _write(merged, path, "overwrite")
    return touched

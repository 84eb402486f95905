"""Streaming jobs end equal to their batch counterparts, whatever the arrival order.

The landed table is split into several files written in shuffled order and read one
file per micro-batch; a stop half-way followed by a restart must give the same result.
"""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from shoplake import jobs, schemas
from shoplake.streaming import feeds
from shoplake.sources.tables import read_docs
from tests.compare import assert_same, spark_rows


def _split_files(spark, df, folder, parts=4):
    """Write ``df`` as ``parts`` files, newest arrivals first, to stress arrival order."""
    shuffled = df.withColumn("_part", F.pmod(F.xxhash64("landed_at"), F.lit(parts)))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode(
            "append"
        ).parquet(folder)
    return folder


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_cart_lines_stream_equals_bronze_items_with_restart(spark, root, scratch_dir):
    docs = read_docs(spark, root, "carts")
    src = _split_files(spark, docs, f"{scratch_dir}/carts.parquet")
    stream = feeds.read_stream(spark, src, schemas.doc_ddl("carts"), max_files_per_trigger=1)
    out = feeds.cart_lines(spark, stream, scratch_dir, 8)
    assert_same(out, spark_rows(jobs.bronze_cart_items(spark, root)))
    again = feeds.cart_lines(spark, feeds.read_stream(spark, src, schemas.doc_ddl("carts")),
                             scratch_dir, 8)
    assert again.count() == out.count()


def test_latest_carts_stream_equals_current_headers(spark, root, scratch_dir):
    docs = read_docs(spark, root, "carts")
    src = _split_files(spark, docs, f"{scratch_dir}/carts.parquet", parts=3)
    stream = feeds.read_stream(spark, src, schemas.doc_ddl("carts"), max_files_per_trigger=1)
    out = feeds.latest_carts(spark, stream, scratch_dir, 8)
    lake = jobs.Layers(spark, root)
    want = lake.carts.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), "total",
        "discountedTotal", "totalProducts", "totalQuantity",
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("line_count"), "landed_at",
    )
    assert_same(out, spark_rows(want))


def test_revenue_stream_equals_batch(spark, root, scratch_dir):
    docs = read_docs(spark, root, "carts")
    src = _split_files(spark, docs, f"{scratch_dir}/carts.parquet")
    stream = feeds.read_stream(spark, src, schemas.doc_ddl("carts"), max_files_per_trigger=1)
    catalogue = feeds.current_catalogue(read_docs(spark, root, "products"))
    out = feeds.revenue_by_category(spark, stream, catalogue, scratch_dir, 8)
    assert_same(out, spark_rows(jobs.revenue_by_category(spark, root)))


def test_daily_net_stream_follows_late_corrections(spark, root, scratch_dir):
    dates = spark.read.parquet(f"{root}/order_dates.parquet")
    shuffled = dates.withColumn("_p", F.pmod(F.xxhash64("recorded_at"), F.lit(3)))
    folder = f"{scratch_dir}/order_dates.parquet"
    for p in (2, 0, 1):
        shuffled.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    stream = feeds.read_stream(spark, folder, schemas.ORDER_DATES_DDL, max_files_per_trigger=1)
    out = feeds.daily_net(spark, stream, jobs.Layers(spark, root).fact_orders, scratch_dir, 8)
    want = jobs.sales_trend_daily(spark, root).select("day", "carts", "net")
    assert_same(out, spark_rows(want))


def test_api_stream_equals_batch_landing(spark, root):
    out = jobs.streaming_api_ingest(spark, root).select("entity", "id", "fetched_at")
    want = jobs.api_to_landing(spark, root).select("entity", "id", "fetched_at")
    assert_same(out, spark_rows(want))


def test_streams_resume_from_checkpoint_when_more_files_arrive(spark, root, scratch_dir):
    docs = read_docs(spark, root, "carts").withColumn(
        "_part", F.pmod(F.xxhash64("id", "landed_at"), F.lit(4))
    )
    folder = f"{scratch_dir}/carts.parquet"

    def land(parts):
        for p in parts:
            docs.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)

    def stream():
        return feeds.read_stream(spark, folder, schemas.doc_ddl("carts"), max_files_per_trigger=1)

    land([3, 1])
    first = feeds.revenue_by_category(spark, stream(), feeds.current_catalogue(
        read_docs(spark, root, "products")), scratch_dir, 8)
    assert first.count() > 0
    land([0, 2])
    catalogue = feeds.current_catalogue(read_docs(spark, root, "products"))
    out = feeds.revenue_by_category(spark, stream(), catalogue, scratch_dir, 8)
    assert_same(out, spark_rows(jobs.revenue_by_category(spark, root)))
    lines = feeds.cart_lines(spark, stream(), scratch_dir, 8)
    assert_same(lines, spark_rows(jobs.bronze_cart_items(spark, root)))

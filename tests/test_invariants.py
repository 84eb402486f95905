"""Laws that hold between queries, whatever the data."""

from __future__ import annotations

import os

import pyspark.sql.functions as F
import pytest

from shoplake import jobs
from shoplake.sources import files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_equal_array_elements_and_fact_totals_add_up(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = {r["entity"]: r for r in jobs.landing_row_counts(spark, root).collect()}
    assert jobs.bronze_cart_items(spark, root).count() == counts["carts"]["line_or_review_elements"]
    assert jobs.bronze_reviews(spark, root).count() == counts["products"]["line_or_review_elements"]
    by_category = jobs.revenue_by_category(spark, root).agg(F.sum("lines"), F.sum("net")).first()
    fact = jobs.fact_orders(spark, root).agg(
        F.count(F.lit(1)), F.sum(F.round(F.col("discounted_total") * 100))
    ).first()
    assert by_category[0] == fact[0]
    assert round(by_category[1] * 100) == fact[1]
    all_lines = jobs.silver_orders_all_lines(spark, root)
    matched = all_lines.where(F.col("category").isNotNull() | F.col("brand").isNotNull())
    assert matched.count() <= jobs.silver_orders(spark, root).count() <= all_lines.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_levels_add_up(spark, data_dir, folder):
    rows = jobs.category_brand_rollup(spark, f"{data_dir}/{folder}").collect()
    total = [r for r in rows if r["level"] == "total"]
    assert len(total) == 1
    assert sum(r["lines"] for r in rows if r["level"] == "category") == total[0]["lines"]
    assert sum(r["lines"] for r in rows if r["level"] == "detail") == total[0]["lines"]


def test_basket_sizes_cover_every_current_cart(spark, data_dir):
    root = f"{data_dir}/odd"
    sizes = jobs.basket_size_distribution(spark, root).agg(F.sum("carts")).first()[0]
    assert sizes == jobs.bronze_cart_header(spark, root).count()


def test_approximations_stay_within_their_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    approx = {r["category"]: r for r in jobs.approx_distinct_buyers_by_category(spark, root).collect()}
    exact = jobs.fact_orders(spark, root).groupBy("category").agg(
        F.countDistinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("lines")
    ).collect()
    for r in exact:
        assert approx[r["category"]]["lines"] == r["lines"]
        assert abs(approx[r["category"]]["buyers"] - r["buyers"]) <= 0.05 * r["buyers"]
    lake = jobs.Layers(spark, root)
    values = sorted(
        v[0] for v in jobs.analytics.cart_value_quantiles(lake.carts, quantiles=(0.5,))
        .select("value").collect()
    )
    nets = sorted(
        r[0] for r in lake.carts.where(F.size("products") > 0).select(
            F.aggregate("products", F.lit(0).cast("bigint"),
                        lambda a, x: a + F.coalesce(F.round(x["discountedTotal"] * 100).cast("bigint"),
                                                    F.lit(0).cast("bigint"))) / 100
        ).collect()
    )
    n = len(nets)
    rank = sum(1 for v in nets if v <= values[0])
    assert abs(rank - 0.5 * n) <= 0.01 * n + 1


def test_landing_folder_reads_like_the_file_table(spark, data_dir, scratch_dir):
    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_files.parquet")
    rows = landed.dropDuplicates(["path"]).collect()
    for row in rows:
        target = os.path.join(scratch_dir, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w") as fh:
            fh.write(row["content"])
    folder = files.read_landing_folder(spark, os.path.join(scratch_dir, "landing"))
    got = sorted((r["entity"], r["id"]) for r in files.records_from_files(folder).collect())
    table = spark.createDataFrame(rows, landed.schema)
    want = sorted((r["entity"], r["id"]) for r in files.records_from_files(table).collect())
    assert got == want

"""Physical plans: no Python in the hot path, no shuffle where none is needed."""

from __future__ import annotations

from shoplake import jobs, schemas
from shoplake.operators import bronze
from shoplake.sources import catalog
from shoplake.sources.tables import read_docs

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_batch_query(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ["fact_orders", "revenue_by_category", "customer_cohorts", "pii_leak_check",
                 "frequently_bought_together", "landing_validation_report", "ingest_api_envelope",
                 "landing_files_to_records", "reviewer_activity"]:
        text = plan(getattr(jobs, name)(spark, root))
        assert not any(node in text for node in PY_NODES), name


def test_bronze_tables_do_not_shuffle(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = {e: read_docs(spark, root, e) for e in ("carts", "products", "users")}
    tables = bronze.build(docs["carts"], docs["products"], docs["users"])
    for name, df in tables.items():
        assert "Exchange" not in plan(df), name


def test_order_lines_from_current_carts_shuffle_only_for_dedup_and_lookup(spark, data_dir):
    text = plan(jobs.silver_orders(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin [cart_id" not in text and "BroadcastHashJoin [cart_id" not in text


def test_single_run_date_read_is_a_partition_filter(spark, data_dir, scratch_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/cart_docs.parquet").limit(10)
    path = f"{scratch_dir}/bronze_cart_header"
    catalog.append_run_date(bronze.cart_header(df), path, 20260101)
    catalog.append_run_date(bronze.cart_header(df), path, 20260102)
    text = catalog.read_run_date(spark, path, 20260102)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in text
    assert catalog.read_run_date(spark, path, 20260102).count() == 10
    assert schemas.RUN_DATE not in catalog.read_run_date(spark, path, 20260102).columns


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(jobs.revenue_by_category(spark, f"{data_dir}/sf0.001"))
    product_scan = [line for line in text.splitlines() if "product_docs" in line]
    assert product_scan and all("description" not in line for line in product_scan)


def test_bronze_to_silver_joins_headers_and_lines_without_shuffle(spark, data_dir, scratch_dir):
    from shoplake.operators import silver
    from shoplake.plans import stages

    root = f"{scratch_dir}/lake"
    lake = stages.Lake(root, database=f"plan_{abs(hash(root)) % 10**8}", n_buckets=4)
    stages.landing_to_bronze(spark, stages.read_landing(spark, f"{data_dir}/sf0.001"), lake, 20260101)
    bronze = stages.read_bronze(spark, lake, 20260101)
    joined = bronze["bronze_cart_items"].join(bronze["bronze_cart_header"], ["cart_id", "user_id"])
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text and "Exchange hashpartitioning" not in text
    assert silver.orders(bronze["bronze_cart_header"], bronze["bronze_cart_items"],
                         bronze["bronze_products"]).count() > 0


def test_stage_join_can_split_a_hot_product(spark, data_dir, scratch_dir):
    """Spark splits a skewed key only if both sides of the join are shuffled for it."""
    from shoplake.operators import silver
    from shoplake.plans import stages

    root = f"{scratch_dir}/lake"
    lake = stages.Lake(root, database=f"plan_{abs(hash(root)) % 10**8}", n_buckets=4)
    stages.landing_to_bronze(spark, stages.read_landing(spark, f"{data_dir}/sf0.001"), lake, 20260101)
    bronze = stages.read_bronze(spark, lake, 20260101)
    orders = silver.orders(bronze["bronze_cart_header"], bronze["bronze_cart_items"], bronze["bronze_products"])
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(orders)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert text.count("Exchange hashpartitioning(product_id") == 2


def test_dedups_reduce_copies_of_a_key_before_the_shuffle(spark, data_dir):
    from pyspark.sql import functions as F

    from shoplake.operators import history
    from shoplake.sources.store import BUCKET, _latest_by_bucket, bucket_of
    from shoplake.sources.tables import current_records, read_table

    root = f"{data_dir}/sf0.001"
    docs = read_docs(spark, root, "carts")
    for df in (
        current_records(docs),
        _latest_by_bucket(docs.withColumn(BUCKET, bucket_of(["id"], 4)), ["id"],
                          [F.col("landed_at").desc()], 4),
    ):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text
    dates = read_table(spark, root, "order_dates", schemas.ORDER_DATES_DDL)
    assert "partial_max" in plan(history.current_order_dates(dates))
    assert "partial_first" in plan(history.price_change_history(read_docs(spark, root, "products")))

"""Erased customers leave every layer and nobody else does; backfilled months match loads of their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import bronze
from shoplake.plans import backfill, erasure, stages
from shoplake.sources import catalog
from shoplake.sources.tables import current_records, read_docs, read_table
from tests.compare import assert_same, bag, spark_rows
from tests.test_stages import _lake

IDS = [4000005, 4000001, 99]


def _landing(spark, root):
    tables = {t: read_docs(spark, root, e) for e, t in schemas.DOC_TABLES.items()}
    tables["partner_carts"] = read_table(spark, root, "partner_carts", schemas.doc_ddl("carts"))
    tables["site_reviews"] = read_table(spark, root, "site_reviews", schemas.SITE_REVIEWS_DDL)
    return tables


def _docs(landing):
    return {e: landing[t] for e, t in schemas.DOC_TABLES.items()}


def test_erasure_equals_a_lake_built_without_the_users(spark, data_dir, scratch_dir):
    landing = _landing(spark, f"{data_dir}/odd")
    # Made up for this test: a review under an erased user's email in another spelling.
    email = landing["user_docs"].where("id = 4000005 AND email IS NOT NULL").first()["email"]
    guest = (1, 5, 3, "fine", f"\t{email.upper()} ", dt.datetime(2026, 1, 1))
    landing["site_reviews"] = landing["site_reviews"].unionByName(
        spark.createDataFrame([guest], schemas.SITE_REVIEWS_DDL)
    )
    lake = _lake(scratch_dir)
    early = {e: d.where("landed_at < '2026-03-01'") for e, d in _docs(landing).items()}
    stages.landing_to_bronze(spark, early, lake, run_date=20260228)
    stages.landing_to_gold(spark, _docs(landing), lake, run_date=20260630, resume=False)
    out = f"{scratch_dir}/cleaned"
    report = erasure.erase_users(spark, landing, lake, IDS, out).collect()
    assert len(report) == 19 and all(r.removed >= 0 for r in report)
    removed = {r.table_name: r.removed for r in report}
    assert removed["user_docs"] and removed["cart_docs"] and removed["site_reviews"] and removed["fact_orders"]
    assert removed["product_docs"] == removed["bronze_products"] == 0

    cleaned = {name: spark.read.schema(table.schema).parquet(f"{out}/{name}") for name, table in landing.items()}
    for name, table in landing.items():
        assert cleaned[name].count() + removed[name] == table.count()
    theirs = {r[0] for r in landing["cart_docs"].where(F.col("userId").isin(IDS)).select("id").collect()}
    assert not theirs & {r[0] for r in cleaned["cart_docs"].select("id").collect()}

    # The same tables again, from landing data that never held these users.
    afresh = _lake(scratch_dir, "afresh")
    early = {e: d.where("landed_at < '2026-03-01'") for e, d in _docs(cleaned).items()}
    stages.landing_to_bronze(spark, early, afresh, run_date=20260228)
    stages.landing_to_gold(spark, _docs(cleaned), afresh, run_date=20260630, resume=False)
    for name in schemas.BRONZE_TABLES:
        for run_date in (20260228, 20260630):
            want = catalog.read_run_date_table(spark, afresh.database, name, run_date)
            assert_same(catalog.read_run_date_table(spark, lake.database, name, run_date), spark_rows(want))
    for name in schemas.SILVER_TABLES + schemas.GOLD_TABLES:
        assert_same(spark.read.parquet(lake.location(name)), spark_rows(spark.read.parquet(afresh.location(name))))

    again = erasure.erase_users(spark, cleaned, lake, IDS[::-1], f"{scratch_dir}/again").collect()
    assert {r.table_name: (r.removed, r.remaining) for r in again} == {r.table_name: (0, r.remaining) for r in report}


def test_carts_are_cleaned_without_a_shuffle_of_whole_documents(spark, data_dir):
    landing = _landing(spark, f"{data_dir}/sf0.01")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "10000")  # as if the tables were too large to broadcast
    try:
        plan = erasure.Erasure(IDS, landing).landing("cart_docs", landing["cart_docs"])._jdf.queryExecution().executedPlan()
        assert "BroadcastHashJoin [id" in plan.toString() and "SortMergeJoin [id" not in plan.toString().split("InMemoryRelation")[0]
    finally:
        spark.conf.set(limit, before)


def test_current_records_lose_the_erased_users_even_the_last_of_a_bucket(spark, data_dir, scratch_dir):
    landing = _landing(spark, f"{data_dir}/odd")
    lake, alone = _lake(scratch_dir), F.col("id") == 4000005
    elsewhere = F.pmod(F.xxhash64("id"), F.lit(4)) != F.pmod(F.xxhash64(F.lit(4000005).cast("long")), F.lit(4))
    landing["user_docs"] = landing["user_docs"].where(alone | elsewhere)
    stages.landing_to_gold(spark, _docs(landing), lake, run_date=20260630, resume=False)
    assert stages.read_current(spark, lake, "users").where(alone).count() == 1
    erasure.erase_users(spark, landing, lake, IDS, f"{scratch_dir}/cleaned")
    for entity, name in schemas.DOC_TABLES.items():
        cleaned = spark.read.schema(schemas.doc_ddl(entity)).parquet(f"{scratch_dir}/cleaned/{name}")
        stored = stages.read_current(spark, lake, entity)
        assert_same(stored, spark_rows(current_records(cleaned).select(stored.columns)))


def test_backfill_matches_loads_of_the_time_and_keeps_earlier_months(spark, data_dir, scratch_dir):
    docs = _docs(_landing(spark, f"{data_dir}/odd"))
    known = {e: d.where("landed_at < '2026-05-10'") for e, d in docs.items()}
    lake = _lake(scratch_dir)
    load = {e: current_records(d) for e, d in known.items()}
    other = bronze.build_table("bronze_users", load["users"])
    catalog.write_run_date(spark, other, lake.database, "bronze_users", lake.bronze("bronze_users"), 20260415)
    first = spark_rows(backfill.backfill_bronze(spark, known, lake))
    march = {
        name: bag(spark_rows(catalog.read_run_date_table(spark, lake.database, name, 20260331)))
        for name in schemas.BRONZE_TABLES
    }
    then = {e: current_records(d.where("landed_at < '2026-04-01'")) for e, d in docs.items()}
    for name, entity in bronze.TABLE_ENTITY.items():
        assert march[name] == bag(spark_rows(bronze.build_table(name, then[entity]))), name

    second = spark_rows(backfill.backfill_bronze(spark, docs, lake))
    assert {r for r in first if r[0] < 20260531} == {r for r in second if r[0] < 20260531}
    for name in schemas.BRONZE_TABLES:
        assert bag(spark_rows(catalog.read_run_date_table(spark, lake.database, name, 20260331))) == march[name]
    assert_same(catalog.read_run_date_table(spark, lake.database, "bronze_users", 20260415), spark_rows(other))


def test_backfill_clears_months_that_lost_their_rows(spark, data_dir, scratch_dir):
    docs = _docs(_landing(spark, f"{data_dir}/sf0.001"))
    lake = _lake(scratch_dir)
    table = bronze.build_table("bronze_users", current_records(docs["users"])).withColumn("run_date", F.lit(20260131))
    place = (lake.database, "bronze_users", lake.bronze("bronze_users"), [20260131, 20260228])
    assert catalog.write_run_dates(spark, table, *place) == {20260131: table.count(), 20260228: 0}
    assert catalog.write_run_dates(spark, table.limit(0), *place) == {20260131: 0, 20260228: 0}
    assert catalog.read_run_date_table(spark, lake.database, "bronze_users").count() == 0

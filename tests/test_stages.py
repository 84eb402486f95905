"""Stage jobs write the same tables as the in-memory layers, and reruns change nothing."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from shoplake import schemas
from shoplake.operators import silver
from shoplake.operators.bronze import TABLE_ENTITY
from shoplake.plans import incremental, stages
from shoplake.plans.layers import Layers
from shoplake.sources import catalog
from shoplake.sources.store import BUCKET, overwrite_store, upsert
from shoplake.sources.tables import current_records, read_docs
from tests.compare import assert_same, spark_rows


def _lake(scratch_dir, name="lake", buckets=4):
    root = f"{scratch_dir}/{name}"
    return stages.Lake(root, database=f"db_{abs(hash(root)) % 10**8}", n_buckets=buckets)


def test_landing_to_gold_matches_layers_and_reruns_unchanged(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    lake = _lake(scratch_dir)
    docs = stages.read_landing(spark, root)
    first = spark_rows(stages.landing_to_gold(spark, docs, lake, run_date=20260101))
    layers = Layers(spark, root)
    for name in schemas.BRONZE_TABLES:
        got = catalog.read_run_date(spark, lake.bronze(name), 20260101)
        assert_same(got, spark_rows(layers.bronze[name]))
    for name in schemas.SILVER_TABLES + schemas.GOLD_TABLES:
        assert_same(spark.read.parquet(lake.location(name)), spark_rows(layers.table(name)))
    again = spark_rows(stages.landing_to_gold(spark, docs, lake, run_date=20260101, resume=False))
    assert sorted(first) == sorted(again)
    counts = dict((t, n) for _, t, n in first)
    assert counts["fact_orders"] == counts["silver_orders"]


def test_second_run_date_does_not_multiply_rows(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    lake = _lake(scratch_dir)
    docs = stages.read_landing(spark, root)
    stages.landing_to_gold(spark, docs, lake, run_date=20260101)
    before = spark.read.parquet(lake.gold("fact_orders")).count()
    stages.landing_to_gold(spark, docs, lake, run_date=20260102)
    assert spark.read.parquet(lake.gold("fact_orders")).count() == before
    assert catalog.read_run_date(spark, lake.bronze("bronze_users")).count() == 2 * catalog.read_run_date(
        spark, lake.bronze("bronze_users"), 20260101).count()


def test_restart_after_first_stage_gives_same_tables(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    docs = stages.read_landing(spark, root)
    full = _lake(scratch_dir, "full")
    stopped = _lake(scratch_dir, "stopped")
    want = spark_rows(stages.landing_to_gold(spark, docs, full, run_date=20260101))
    stages.landing_to_gold(spark, docs, stopped, run_date=20260101, stop_after="landing_to_bronze")
    got = spark_rows(stages.landing_to_gold(spark, docs, stopped, run_date=20260101))
    assert sorted(want) == sorted(got)


def test_empty_load_clears_its_run_date(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    lake = _lake(scratch_dir)
    docs = stages.read_landing(spark, root)
    stages.landing_to_bronze(spark, docs, lake, run_date=20260101)
    empty = {e: d.where(F.lit(False)) for e, d in docs.items()}
    out = spark_rows(stages.landing_to_bronze(spark, empty, lake, run_date=20260101))
    assert all(n == 0 for _, n, _ in out)


@pytest.mark.parametrize("missing", stages.ENTITIES)
def test_each_entity_can_be_empty(spark, data_dir, scratch_dir, missing):
    docs = stages.read_landing(spark, f"{data_dir}/sf0.001")
    docs[missing] = docs[missing].limit(0)
    out = stages.landing_to_gold(spark, docs, _lake(scratch_dir), run_date=20260101)
    rows = {t: n for _, t, n in spark_rows(out)}
    assert set(rows) == set(schemas.BRONZE_TABLES + schemas.SILVER_TABLES + schemas.GOLD_TABLES)
    from_missing = {t for t, entity in TABLE_ENTITY.items() if entity == missing}
    assert {t for t in schemas.BRONZE_TABLES if rows[t] == 0} == from_missing


def test_register_tables_is_idempotent(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    lake = _lake(scratch_dir)
    stages.landing_to_gold(spark, stages.read_landing(spark, root), lake, run_date=20260101)
    first = sorted(spark_rows(stages.register_tables(spark, lake)))
    second = sorted(spark_rows(stages.register_tables(spark, lake)))
    assert first == second
    cols = {t: c for t, c, _ in first}
    assert cols["bronze_users"] == 28 and cols["fact_sales"] == 8 and cols["silver_user_profiles"] == 34
    parts = {t: p for t, _, p in first}
    assert parts["bronze_cart_items"] == "run_date" and parts["dim_users"] == ""
    n = catalog.sql_on(spark, lake.database, "SELECT count(*) FROM bronze_cart_items").first()[0]
    assert n == catalog.read_run_date(spark, lake.bronze("bronze_cart_items")).count()


def test_incremental_load_equals_full_load(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    docs = stages.read_landing(spark, root)
    carts = docs["carts"]
    t1 = carts.agg(F.percentile_approx("landed_at", 0.3)).first()[0]
    lake = incremental.IncrementalLake(f"{scratch_dir}/incr", f"incr_{abs(hash(scratch_dir)) % 10**8}", 4)
    incremental.load(spark, docs, lake, upto=t1)
    incremental.load(spark, docs, lake)
    incremental.load(spark, docs, lake)
    layers = Layers(spark, root)
    for name in schemas.BRONZE_TABLES:
        assert_same(incremental.read_bronze(spark, lake, name), spark_rows(layers.bronze[name]))


def test_upsert_equals_current_records_for_any_cutoff(spark, data_dir, scratch_dir):
    docs = read_docs(spark, f"{data_dir}/odd", "carts")
    want = spark_rows(current_records(docs))
    order = [F.col("landed_at").desc()]
    for q in (0.1, 0.7):
        cutoff = docs.agg(F.percentile_approx("landed_at", q)).first()[0]
        path = f"{scratch_dir}/store_{q}"
        overwrite_store(docs.where(F.col("landed_at") <= cutoff), path, ["id"], order, 4)
        later = docs.where(F.col("landed_at") > cutoff)
        upsert(spark, later, path, ["id"], order, 4)
        upsert(spark, later, path, ["id"], order, 4)
        assert_same(spark.read.parquet(path).drop(BUCKET).select(*docs.columns), want)


def test_reading_all_dates_of_appended_loads_multiplies_joins(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    layers = Layers(spark, root)
    for run_date in (20260101, 20260102):
        for name in schemas.BRONZE_TABLES:
            catalog.append_run_date(layers.bronze[name], f"{scratch_dir}/b/{name}", run_date)
    all_dates = {t: catalog.read_run_date(spark, f"{scratch_dir}/b/{t}") for t in schemas.BRONZE_TABLES}
    one_date = {t: catalog.read_run_date(spark, f"{scratch_dir}/b/{t}", 20260102)
                for t in schemas.BRONZE_TABLES}
    users = layers.silver_user_profiles.count()
    assert silver.build(all_dates)["silver_user_profiles"].count() == 8 * users
    assert silver.build(one_date)["silver_user_profiles"].count() == users
    orders = layers.silver_orders.count()
    assert silver.build(one_date)["silver_orders"].count() == orders


def test_another_session_registers_tables_with_the_written_bucket_count(spark, data_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    writer = stages.Lake(root, database=f"w_{abs(hash(root)) % 10**8}", n_buckets=3)
    stages.landing_to_gold(spark, stages.read_landing(spark, f"{data_dir}/sf0.001"), writer, 20260101)
    reader = stages.Lake(root, database=f"r_{abs(hash(root)) % 10**8}")
    assert reader.buckets(spark) == 3
    stages.register_tables(spark, reader)
    items = catalog.read_run_date_table(spark, reader.database, "bronze_cart_items", 20260101)
    header = catalog.read_run_date_table(spark, reader.database, "bronze_cart_header", 20260101)
    want = silver.orders(
        catalog.read_run_date_table(spark, writer.database, "bronze_cart_header", 20260101),
        catalog.read_run_date_table(spark, writer.database, "bronze_cart_items", 20260101),
        catalog.read_run_date_table(spark, writer.database, "bronze_products", 20260101),
    )
    got = silver.orders(header, items, catalog.read_run_date_table(
        spark, reader.database, "bronze_products", 20260101))
    assert_same(got, spark_rows(want))


def test_left_option_keeps_unmatched_lines_and_unreviewed_products(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    lake = _lake(scratch_dir, "left")
    stages.landing_to_bronze(spark, stages.read_landing(spark, root), lake, 20260101)
    counts = {r["table_name"]: r["row_count"]
              for r in stages.bronze_to_silver(spark, lake, 20260101, how="left").collect()}
    layers = Layers(spark, root, how="left")
    for name in ("silver_products", "silver_orders"):
        assert_same(spark.read.parquet(lake.silver(name)), spark_rows(layers.table(name)))
        assert counts[name] == layers.table(name).count()
    assert counts["silver_orders"] >= Layers(spark, root).silver_orders.count()


def test_incremental_load_stopped_half_way_recovers_on_rerun(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    docs = stages.read_landing(spark, root)
    lake = incremental.IncrementalLake(f"{scratch_dir}/incr", f"half_{abs(hash(scratch_dir)) % 10**8}", 4)
    # A stop after the carts were merged but before bronze and the watermark were written.
    upsert(spark, docs["carts"], lake.current("carts"), ["id"], [F.col("landed_at").desc()], 4)
    assert incremental.read_watermarks(spark, lake) == {}
    incremental.load(spark, docs, lake)
    layers = Layers(spark, root)
    for name in ("bronze_cart_header", "bronze_cart_items", "bronze_reviews", "bronze_users"):
        assert_same(incremental.read_bronze(spark, lake, name), spark_rows(layers.bronze[name]))


def test_a_rerun_sees_new_documents_another_date_and_other_options(spark, data_dir, scratch_dir):
    docs = stages.read_landing(spark, f"{data_dir}/odd")
    early = {**docs, "carts": docs["carts"].where("pmod(id, 4) = 0")}
    lake = _lake(scratch_dir, "rerun")

    def run(landed, run_date, **options):
        stages.landing_to_gold(spark, landed, lake, run_date=run_date, **options)
        return spark.read.parquet(lake.gold("fact_orders")).count()

    want = Layers(spark, f"{data_dir}/odd").fact_orders.count()
    assert run(early, 20260101) < want
    assert run(docs, 20260101) == want
    assert run(early, 20260102) < want
    assert run(docs, 20260101) == want
    assert run(docs, 20260101, how="left") == Layers(spark, f"{data_dir}/odd", how="left").fact_orders.count()


def test_a_lagging_feed_loses_nothing(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    docs = stages.read_landing(spark, root)
    lake = incremental.IncrementalLake(f"{scratch_dir}/lag", f"lag_{abs(hash(scratch_dir)) % 10**8}", 4)
    first = {**docs, "carts": docs["carts"].where(F.lit(False))}
    incremental.load(spark, first, lake)  # users and products are there before any cart
    incremental.load(spark, docs, lake)
    layers = Layers(spark, root)
    for name in ("bronze_cart_header", "bronze_users"):
        assert_same(incremental.read_bronze(spark, lake, name), spark_rows(layers.bronze[name]))

"""Tables built from landed files and API responses, appended loads, and the work folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake import jobs, session
from shoplake.sources.tables import current_records, read_docs


def test_landed_files_fill_the_bronze_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    counts = {r.table_name: r.row_count for r in jobs.landed_files_to_bronze(spark, root).collect()}
    valid = jobs.landing_files_to_records(spark, root).groupBy("entity").agg(F.countDistinct("id").alias("n"))
    ids = {r.entity: r.n for r in valid.collect()}
    assert len(counts) == 7
    assert (counts["bronze_cart_header"], counts["bronze_products"], counts["bronze_users"]) == (
        ids["carts"], ids["products"], ids["users"])


def test_api_responses_reach_the_star_schema(spark, data_dir):
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.api_to_gold(spark, f"{data_dir}/odd").collect()}
    assert len(counts) == 17
    assert counts["landing", "carts"] == counts["bronze", "bronze_cart_header"] > 0
    assert counts["gold", "fact_orders"] == counts["silver", "silver_orders"]


def test_appended_loads_keep_both_versions_of_a_cart(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = read_docs(spark, root, "carts")
    early = F.col("landed_at") <= F.lit("2026-04-01T00:00:00Z").cast("timestamp")
    ids = [{r.id for r in current_records(docs.where(part)).select("id").collect()} for part in (early, ~early)]
    appended = jobs.append_silver_orders(spark, root)
    assert appended.columns == jobs.silver_orders(spark, root).columns
    assert ids[0] & ids[1] and appended.count() > jobs.silver_orders(spark, root).count()


class Context:
    """As much of a session as the choice of the work folder looks at."""

    def __init__(self, master):
        self.master = master

    def getConf(self):
        return {}

    def getCheckpointDir(self):
        return None


@pytest.mark.parametrize("master", ["spark://host:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.work_dir(type("Session", (), {"sparkContext": Context(master)})())

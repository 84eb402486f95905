"""Landing jobs: from raw API responses to a keyed landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources import api
from shoplake.sources.tables import read_json_records

ENTITIES = ("carts", "products", "users")


def api_to_landing(
    spark: SparkSession, pages: DataFrame, lake_root: str, strict: bool = False
) -> DataFrame:
    """Write the latest record per entity and id as one JSON Lines dataset per entity.

    Each line of ``<lake>/landing_api/<entity>`` is one record exactly as the API sent it,
    so it can be read back with the entity's declared schema. Unusable responses go to
    ``<lake>/quarantine/api_responses`` with their reason. The store is rebuilt from all
    responses on every run, so a rerun replaces it and never duplicates a record. With
    ``strict`` a non-200 response fails the load before anything is written. Records
    landed per entity are reported in ``<lake>/_reports/api_landed``. Returns
    ``(entity, id, fetched_at, record)`` of the landed records.
    """
    records = api.ingest_envelopes(pages, strict=strict)
    latest = api.latest_records(records).select("entity", "id", "fetched_at", "record")
    api.rejected_responses(pages).write.mode("overwrite").parquet(
        f"{lake_root}/quarantine/api_responses"
    )
    for entity in ENTITIES:
        (
            latest.where(F.col("entity") == entity)
            .select("record")
            .write.mode("overwrite")
            .text(f"{lake_root}/landing_api/{entity}")
        )
    landed_counts(spark, lake_root).coalesce(1).write.mode("overwrite").parquet(
        f"{lake_root}/_reports/api_landed"
    )
    return latest


def read_landed(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The landed JSON records per entity, as input of the stage jobs.

    There is one record per id already, so their arrival time decides nothing and stays empty.
    """
    return {
        entity: read_json_records(spark, f"{lake_root}/landing_api/{entity}", entity, strict=False)
        .withColumn("landed_at", F.lit(None).cast("timestamp"))
        for entity in ENTITIES
    }


def landed_counts(spark: SparkSession, lake_root: str) -> DataFrame:
    """Records landed per entity in the API landing store."""
    frames = [
        spark.read.text(f"{lake_root}/landing_api/{e}").agg(
            F.lit(e).alias("entity"), F.count(F.lit(1)).alias("records")
        )
        for e in ENTITIES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Incremental bronze load: only documents landed since the last run are processed.

State lives beside the tables under ``<lake>/incremental``:

    current/<entity>   keyed store of the current record per id, partitioned by bucket
    bronze/<table>     the seven bronze tables, partitioned by the bucket of their id
    _watermark         per entity the latest ``landed_at`` already merged, written last

A run reads the rows of each entity newer than its watermark (and not newer than ``upto``), upserts them
into the current-record stores, and rebuilds only the touched buckets of the bronze
tables from those stores. A re-landed id therefore replaces every bronze row of its
earlier version (lines, reviews, company and location), and repeats change nothing.
The watermark is committed after the tables, so a run stopped half-way is simply run
again: the merges are idempotent, so nothing is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake import schemas
from shoplake.operators import bronze
from shoplake.sources import catalog
from shoplake.sources.store import BUCKET, upsert

ENTITIES = ("carts", "products", "users")


class IncrementalLake:
    """Locations of the incremental bronze state under a lake root."""

    def __init__(self, root: str, database: str, n_buckets: int):
        self.root = root.rstrip("/") + "/incremental"
        self.database = database
        self.n_buckets = n_buckets

    def current(self, entity: str) -> str:
        return f"{self.root}/current/{entity}"

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    @property
    def watermark_path(self) -> str:
        return f"{self.root}/_watermark"


def read_watermarks(spark: SparkSession, lake: IncrementalLake) -> dict[str, dt.datetime]:
    """The latest ``landed_at`` merged so far per entity; entities never loaded are missing."""
    try:
        return {r["entity"]: r["landed_at"] for r in spark.read.parquet(lake.watermark_path).collect()}
    except AnalysisException:
        return {}


def _write_watermarks(
    spark: SparkSession, lake: IncrementalLake, marks: Mapping[str, dt.datetime]
) -> None:
    spark.createDataFrame(list(marks.items()), "entity string, landed_at timestamp").coalesce(
        1
    ).write.mode("overwrite").parquet(lake.watermark_path)


def _clear_buckets(spark, lake: IncrementalLake, table: str, df: DataFrame, buckets) -> None:
    # A dynamic overwrite only replaces buckets that received rows. A touched bucket
    # whose rows all disappeared is cleared by a static partition insert of nothing.
    name = f"incremental_{table}"
    data_ddl = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != BUCKET
    )
    catalog.register_external_table(
        spark, lake.database, name, lake.bronze(table), f"{data_ddl}, {BUCKET} int", [BUCKET]
    )
    cols = ", ".join(f"`{f.name}`" for f in df.schema.fields if f.name != BUCKET)
    for b in buckets:
        spark.sql(
            f"INSERT OVERWRITE TABLE `{lake.database}`.`{name}` PARTITION ({BUCKET} = {int(b)}) "
            f"SELECT {cols} FROM `{lake.database}`.`{name}` WHERE false"
        )


def _rebuild(spark, lake: IncrementalLake, table: str, touched: list[int], options) -> None:
    entity = bronze.TABLE_ENTITY[table]
    current = spark.read.parquet(lake.current(entity)).where(F.col(BUCKET).isin(touched))
    df = bronze.build_table(table, current, keep=[BUCKET], **options)
    df.repartition(len(touched), BUCKET).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BUCKET).parquet(lake.bronze(table))
    written = {r[0] for r in df.select(BUCKET).distinct().collect()}
    empty = [b for b in touched if b not in written]
    if empty:
        _clear_buckets(spark, lake, table, df, empty)


def load(
    spark: SparkSession,
    docs: Mapping[str, DataFrame],
    lake: IncrementalLake,
    upto: dt.datetime | None = None,
    **bronze_options,
) -> DataFrame:
    """Merge documents landed after the watermark (and up to ``upto``) into bronze.

    ``upto`` must not pass the time up to which landing is complete, or documents that
    land later with an earlier ``landed_at`` would be skipped; without it the run takes
    everything landed so far. Each entity has its own watermark, as one feed may lag behind
    the others; it never moves backwards. Returns
    ``(table_name, row_count)`` of the seven bronze tables after the run.
    """
    marks = read_watermarks(spark, lake)
    touched: dict[str, list[int]] = {}
    for entity in ENTITIES:
        batch = docs[entity]
        since = marks.get(entity)
        if since is not None:
            batch = batch.where(F.col("landed_at") > F.lit(since))
        if upto is not None:
            batch = batch.where(F.col("landed_at") <= F.lit(upto))
        touched[entity] = upsert(
            spark, batch, lake.current(entity), ["id"], [F.col("landed_at").desc()],
            lake.n_buckets,
        )
        if touched[entity]:
            latest = upto or batch.agg(F.max("landed_at")).first()[0]
            marks[entity] = max(latest, since or latest)
    for table, entity in bronze.TABLE_ENTITY.items():
        if touched[entity]:
            _rebuild(spark, lake, table, touched[entity], bronze_options)
    if marks:
        _write_watermarks(spark, lake, marks)
    return table_counts(spark, lake)


def read_bronze(spark: SparkSession, lake: IncrementalLake, table: str) -> DataFrame:
    """An incrementally loaded bronze table, without its storage bucket."""
    return spark.read.parquet(lake.bronze(table)).drop(BUCKET)


def table_counts(spark: SparkSession, lake: IncrementalLake) -> DataFrame:
    rows = []
    for table in schemas.BRONZE_TABLES:
        try:
            n = spark.read.parquet(lake.bronze(table)).count()
        except AnalysisException:
            n = 0
        rows.append((table, n))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")

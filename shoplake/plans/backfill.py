"""Bronze tables as they stood at the end of each past month, rebuilt from the raw archive.

Each landed version is first given the months for which it was the current one. That happens once per
entity and is written down; every bronze table is then a single pass over it that writes all months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import utc_month
from shoplake.operators import bronze
from shoplake.plans.stages import BUCKETED_BRONZE, Lake
from shoplake.sources import catalog
from shoplake.sources.tables import latest_per_key


def landing_months(docs: Mapping[str, DataFrame]) -> list[dt.date]:
    """First days of the UTC months in which a record of any entity landed, in order."""
    months = set()
    for landed in docs.values():
        months |= {r[0] for r in landed.select(utc_month("landed_at")).distinct().collect()}
    return sorted(months)


def run_date_of(month: dt.date) -> int:
    """The last day of the month as ``yyyymmdd``."""
    next_month = (month + dt.timedelta(days=31)).replace(day=1)
    return int((next_month - dt.timedelta(days=1)).strftime("%Y%m%d"))


def current_at_month_ends(docs: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each record's last version of a month, with ``run_dates``: the month ends it was current at.

    Such a version stays current until the month of the record's next one.
    """
    dated = docs.withColumn("_month", utc_month("landed_at"))
    versions = latest_per_key(dated, ["id", "_month"], [F.col("landed_at").desc()])
    by_id = Window.partitionBy("id").orderBy("_month")  # at most one row per month
    spans = dated.select("id", "_month").distinct().withColumn("_until", F.lead("_month").over(by_id))
    ends = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(run_date_of(m)).alias("run_date")) for m in months])
    held = F.filter(
        ends, lambda e: (e["month"] >= F.col("_month")) & (F.col("_until").isNull() | (e["month"] < F.col("_until")))
    )
    return versions.join(spans, ["id", "_month"]).withColumn("run_dates", held["run_date"]).drop("_month", "_until")


def backfill_bronze(spark: SparkSession, docs: Mapping[str, DataFrame], lake: Lake, **bronze_options) -> DataFrame:
    """Write one run date per month with landings into each bronze table; other run dates stay as they are.

    ``docs`` maps 'carts', 'products' and 'users' to all landed versions. Returns ``(run_date, table_name,
    row_count)`` for every month and table, 0 where nothing had landed yet.
    """
    months = landing_months(docs)
    if not months:
        return spark.createDataFrame([], "run_date int, table_name string, row_count bigint")
    run_dates = [run_date_of(m) for m in months]
    lake.pin_buckets(spark)
    for entity, landed in docs.items():
        current_at_month_ends(landed, months).write.mode("overwrite").parquet(lake.month_ends(entity))
    rows = []
    for name, entity in bronze.TABLE_ENTITY.items():
        ddl = f"{schemas.doc_ddl(entity)}, run_dates array<int>"
        versions = spark.read.schema(ddl).parquet(lake.month_ends(entity))
        at_ends = versions.withColumn(schemas.RUN_DATE, F.explode("run_dates"))
        table = bronze.build_table(name, at_ends, keep=[schemas.RUN_DATE], **bronze_options)
        written = catalog.write_run_dates(
            spark, table, lake.database, name, lake.bronze(name), run_dates,
            bucket_by=BUCKETED_BRONZE.get(name, ()), n_buckets=lake.buckets(spark),
        )
        rows += [(run_date, name, n) for run_date, n in written.items()]
    return spark.createDataFrame(rows, "run_date int, table_name string, row_count bigint")

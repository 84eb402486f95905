"""Erase chosen customers from the landing data and from every layer built from it.

A person is followed from user ids to emails and carts: all versions of their user records go, all carts
that ever named them, and all reviews under any of their emails, also those nested inside product documents.
Stored bronze tables lose the rows that came from these records, and so does the store of current records.
Only run dates and buckets that hold such rows are rewritten; silver and gold, which are replaced by every run, are built again from the cleaned bronze.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.functions import same_email
from shoplake.plans import stages
from shoplake.sources import catalog
from shoplake.sources.store import BUCKET, replace_buckets

REPORT = "layer string, table_name string, removed bigint, remaining bigint"


class Erasure:
    """What identifies the erased customers in each table.

    The driver holds the ids it was given and the emails of these users, which belong to the request; carts
    are matched by joins, as one customer can own a large share of them. Most rows of these carts name the
    customer. Only the carts that also have rows under another user are joined with whole rows: they are few,
    so the rows need no shuffle.
    """

    def __init__(self, user_ids: Collection[int], landing: Mapping[str, DataFrame]):
        self.user_ids = sorted(set(user_ids))
        users = landing["user_docs"].where(self._is_user("id")).select(same_email("email")).distinct()
        self.emails = sorted(r[0] for r in users.collect() if r[0])
        self.carts = {
            name: landing[name].where(self._is_user("userId")).select("id").distinct()
            for name in ("cart_docs", "partner_carts")
        }
        self.moved: list[DataFrame] = []  # in memory until ``close``

    def _is_user(self, column: str) -> Column:
        return F.coalesce(F.col(column).cast("bigint").isin(self.user_ids), F.lit(False))

    def _is_email(self, email: str | Column) -> Column:
        return F.coalesce(same_email(email).isin(self.emails), F.lit(False))

    def _moved(self, others: DataFrame, carts: DataFrame) -> DataFrame:
        """Those of ``carts`` that ``others`` has, counted so that Spark knows their size when it plans a join."""
        (key,) = carts.columns
        moved = others.select(key).distinct().join(carts, key, "left_semi").persist()
        moved.count()
        self.moved.append(moved)
        return moved

    def close(self) -> None:
        for moved in self.moved:
            moved.unpersist()

    def landing(self, name: str, table: DataFrame) -> DataFrame:
        """A landing table without the erased data; product documents only lose reviews."""
        if name == "user_docs":
            return table.where(~self._is_user("id"))
        if name in self.carts:
            others = table.where(~self._is_user("userId"))
            return others.join(self._moved(others, self.carts[name]), "id", "left_anti").select(table.columns)
        if name == "site_reviews":
            return table.where(~self._is_email("email"))
        kept = F.filter("reviews", lambda r: ~self._is_email(r["reviewerEmail"]))
        return table.withColumn("reviews", kept)

    def bronze(self, name: str, table: DataFrame) -> tuple[DataFrame, DataFrame] | None:
        """The rows of a bronze table to keep and those to remove; None where it holds no personal data."""
        if name == "bronze_products":
            return None
        if name == "bronze_reviews":
            return table.where(~self._is_email("reviewer_email")), table.where(self._is_email("reviewer_email"))
        theirs = self._is_user("user_id")
        if name not in ("bronze_cart_header", "bronze_cart_items"):
            return table.where(~theirs), table.where(theirs)
        ids = self.carts["cart_docs"].select(F.col("id").try_cast("int").alias("cart_id")).where("cart_id IS NOT NULL")
        others = table.where(~theirs)
        moved = self._moved(others, ids)
        kept = others.join(moved, "cart_id", "left_anti").select(table.columns)
        return kept, table.where(theirs).unionByName(others.join(moved, "cart_id", "left_semi").select(table.columns))


def erase_users(
    spark: SparkSession, landing: Mapping[str, DataFrame], lake: stages.Lake, user_ids: Collection[int], out: str
) -> DataFrame:
    """Erase ``user_ids`` from the landing tables and the lake; ``layer, table_name, removed, remaining``.

    ``landing`` holds ``user_docs``, ``cart_docs``, ``product_docs``, ``partner_carts`` and ``site_reviews``.
    Their cleaned versions are written under ``out``, never in place, so a stopped run can be repeated.
    ``lake`` has been through all stages at least once; its silver and gold are built again from the latest
    run date. Bronze counts cover all stored run dates. Unknown ids do nothing.
    """
    erased = Erasure(user_ids, landing)
    report = []
    for name, table in landing.items():
        before = table.count()
        remaining = catalog.overwrite(spark, erased.landing(name, table), f"{out}/{name}")
        report.append(("landing", name, before - remaining, remaining))
    for entity in schemas.DOC_TABLES:
        _clean_current_records(spark, lake, erased, entity)
    for name in schemas.BRONZE_TABLES:
        report.append(("bronze", name, *_clean_bronze(spark, lake, erased, name)))
    before = {name: spark.read.parquet(lake.location(name)).count() for name in schemas.SILVER_TABLES + schemas.GOLD_TABLES}
    latest = catalog.stored_run_dates(spark, lake.database, "bronze_products")[-1]
    for r in stages.bronze_to_silver(spark, lake, latest).collect():
        report.append(("silver", r[0], before[r[0]] - r[1], r[1]))
    for r in stages.silver_to_gold(spark, lake).collect():
        report.append(("gold", r[0], before[r[0]] - r[1], r[1]))
    erased.close()
    return spark.createDataFrame(report, REPORT)


def _clean_current_records(spark: SparkSession, lake: stages.Lake, erased: Erasure, entity: str) -> None:
    """Remove the erased data from the store of current records, bucket by bucket where there is any."""
    path, ddl = lake.current(entity), schemas.doc_ddl(entity)
    stored = spark.read.schema(f"{ddl}, {BUCKET} int").parquet(path)
    kept = erased.landing(schemas.DOC_TABLES[entity], stored)
    parts = F.sum(F.greatest(F.size("reviews"), F.lit(0))) if entity == "products" else F.count(F.lit(1))
    before, after = ({r[0]: r[1] for r in table.groupBy(BUCKET).agg(parts).collect()} for table in (stored, kept))
    touched = [bucket for bucket, n in before.items() if after.get(bucket) != n]
    if touched:
        replace_buckets(kept.where(F.col(BUCKET).isin(touched)), path)
    for bucket in set(touched) - set(after):  # the write leaves alone what it has no rows for
        spark.createDataFrame([], ddl).write.mode("overwrite").parquet(f"{path}/{BUCKET}={bucket}")


def _clean_bronze(spark: SparkSession, lake: stages.Lake, erased: Erasure, name: str) -> tuple[int, int]:
    """Remove the erased rows from every run date that has any; rows removed and remaining."""
    table = spark.table(f"{lake.database}.{name}")
    total = table.count()
    split = erased.bronze(name, table)
    if split is None:
        return 0, total
    kept, removed = split
    touched = {r[0]: r[1] for r in removed.groupBy(schemas.RUN_DATE).count().collect()}
    if touched:
        catalog.write_run_dates(
            spark, kept.where(F.col(schemas.RUN_DATE).isin(list(touched))), lake.database, name, lake.bronze(name),
            sorted(touched), bucket_by=stages.BUCKETED_BRONZE.get(name, ()), n_buckets=lake.buckets(spark),
        )
    return sum(touched.values()), total - sum(touched.values())

"""The bronze, silver and gold layers as one lazily built set of DataFrames.

``Layers`` plans every table from the landed document tables under a root without
writing anything, so any query can be run straight from landing data. Each table is
built once per instance and shared by everything that reads it, so Spark can reuse
the same exchanges (for example the per-id dedup of carts) within one query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import bronze, gold, history, silver
from shoplake.sources.tables import current_records, read_docs, read_table


class Layers:
    """All layer tables planned from the landed tables under ``root``.

    ``how`` is the join mode of the product lookups: ``"inner"`` (lines without a
    catalogue product and products without reviews drop out) or ``"left"`` (kept).
    """

    def __init__(self, spark: SparkSession, root: str, how: str = "inner", **bronze_options):
        self.spark = spark
        self.root = root
        self.how = how
        self.bronze_options = bronze_options

    # Landing

    def raw(self, entity: str) -> DataFrame:
        return read_docs(self.spark, self.root, entity)

    @cached_property
    def carts(self) -> DataFrame:
        """Current carts with the line fields the layers use (the thumbnail is dropped).

        The line array is rebuilt from its field arrays before the per-id dedup, so the
        Parquet scan reads only those leaf columns and the dedup shuffle does not carry
        the thumbnail URL of every line. Sizes, positions and null elements are kept.
        """
        fields = [
            F.col(f"products.{name}").alias(name)
            for name in ("id", "title", "price", "quantity", "total", "discountPercentage",
                         "discountedTotal")
        ]
        lean = self.raw("carts").withColumn("products", F.arrays_zip(*fields))
        return current_records(lean)

    @cached_property
    def full_carts(self) -> DataFrame:
        """Current carts with every line field, for checks that compare whole lines."""
        return current_records(self.raw("carts"))

    @cached_property
    def products(self) -> DataFrame:
        return current_records(self.raw("products"))

    @cached_property
    def users(self) -> DataFrame:
        return current_records(self.raw("users"))

    def current(self, entity: str) -> DataFrame:
        return {"carts": self.carts, "products": self.products, "users": self.users}[entity]

    @cached_property
    def order_dates(self) -> DataFrame:
        feed = read_table(self.spark, self.root, "order_dates", schemas.ORDER_DATES_DDL)
        return history.current_order_dates(feed)

    # Bronze

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        return bronze.build(self.carts, self.products, self.users, **self.bronze_options)

    @cached_property
    def review_metrics(self) -> DataFrame:
        return silver.review_metrics(self.bronze["bronze_reviews"])

    # Silver

    @cached_property
    def silver_user_profiles(self) -> DataFrame:
        return silver.user_profiles_from_users(self.users, **self.bronze_options)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.rated_products_from_docs(self.products, self.how, **self.bronze_options)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.orders_from_carts(self.carts, self.bronze["bronze_products"], self.how)

    @property
    def silver(self) -> dict[str, DataFrame]:
        return {
            "silver_user_profiles": self.silver_user_profiles,
            "silver_products": self.silver_products,
            "silver_orders": self.silver_orders,
        }

    # Gold

    @cached_property
    def gold(self) -> dict[str, DataFrame]:
        return gold.build(self.silver)

    @property
    def fact_orders(self) -> DataFrame:
        return self.gold["fact_orders"]

    @property
    def dim_users(self) -> DataFrame:
        return self.gold["dim_users"]

    @property
    def dim_products(self) -> DataFrame:
        return self.gold["dim_products"]

    def table(self, name: str) -> DataFrame:
        """Any layer table by its published name."""
        if name in self.bronze:
            return self.bronze[name]
        if name in schemas.SILVER_TABLES:
            return self.silver[name]
        return self.gold[name]

"""Products as they were: validity periods of past versions, and the version an order saw.

One product can have very many versions and sit on a large share of all order lines. Rows of a product are
therefore put in time order hour by hour: no task holds more than one hour of one product, and each hour
starts from what the hours before it left, which is one row per product and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRACKED = ("title", "category", "brand", "price")


def latest_before(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the last non-null ``value`` among earlier rows of the same ``key``.

    ``order`` names the columns that put rows in order; the first one is a timestamp. Rows with a null key
    get null.
    """
    rows = rows.withColumn("_hour", F.date_trunc("hour", order[0]))
    here = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    hours = rows.groupBy(key, "_hour").agg(F.max_by(value, place).alias("_last"))
    hours = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    return (
        rows.withColumn(name, F.last(value, ignorenulls=True).over(here))
        .join(hours, [key, "_hour"], "left")
        .withColumn(name, F.when(F.col(key).isNotNull(), F.coalesce(name, "_carried")))
        .drop("_hour", "_carried")
    )


def product_versions(product_docs: DataFrame) -> DataFrame:
    """``product_id, landed_at, version`` of every landed version; copies of a landing count once."""
    versions = product_docs.select(
        F.col("id").alias("product_id"), "landed_at", F.struct("landed_at", *TRACKED).alias("version")
    )
    return versions.dropDuplicates(["product_id", "landed_at"])


def product_history(product_docs: DataFrame) -> DataFrame:
    """One row per product and period in which title, category, brand and price all stayed the same.

    Periods of a product are numbered from 1 and follow each other without gaps; the last one is current
    and has no end. Any difference is a change, case and white space included; null equals null.
    """
    rows = product_versions(product_docs).select(
        "product_id", "landed_at", F.struct(*[F.col(f"version.{c}").alias(c) for c in TRACKED]).alias("values")
    )
    compared = latest_before(rows, "product_id", ["landed_at"], "values", "previous")
    starts = compared.where(~F.col("previous").eqNullSafe(F.col("values"))).select(
        "product_id", "landed_at", "values", F.date_trunc("hour", "landed_at").alias("_hour")
    )
    here = Window.partitionBy("product_id", "_hour").orderBy("landed_at")
    by_hour = Window.partitionBy("product_id").orderBy("_hour")
    hours = starts.groupBy("product_id", "_hour").agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"))
    hours = hours.select(
        "product_id",
        "_hour",
        F.coalesce(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("first").over(by_hour).alias("_next"),
    )
    numbered = starts.select(
        "*", F.row_number().over(here).alias("_place"), F.lead("landed_at").over(here).alias("_end")
    ).join(hours, ["product_id", "_hour"])
    ends = F.coalesce("_end", "_next")
    return numbered.select(
        "product_id",
        (F.col("_before") + F.col("_place")).cast("int").alias("version"),
        "values.*",
        F.col("landed_at").alias("valid_from"),
        ends.alias("valid_to"),
        ends.isNull().alias("is_current"),
    )


def lines_as_ordered(carts: DataFrame, order_dates: DataFrame, product_docs: DataFrame) -> DataFrame:
    """Every line of the current carts with an order date, next to the catalogue entry of that moment.

    The entry is the product's latest version that had landed by the order date; lines of products unknown
    until then keep nulls. Lines and versions are put in one time order per product, so the work grows with
    their sum, not with lines times versions.
    """
    dated = carts.select(F.col("id").alias("cart_id"), "products").join(
        order_dates.select(F.col("cart_id"), "order_date"), "cart_id"
    )
    lines = dated.select("cart_id", "order_date", F.posexplode("products").alias("pos", "line")).select(
        F.col("line.id").alias("product_id"),
        F.col("order_date").alias("landed_at"),
        F.struct("cart_id", (F.col("pos") + 1).alias("line_no"), F.col("line.price").alias("price")).alias("line"),
        F.lit(1).alias("after"),  # a version that lands at the very moment of the order counts
    )
    moments = product_versions(product_docs).withColumn("after", F.lit(0)).unionByName(lines, allowMissingColumns=True)
    seen = latest_before(moments, "product_id", ["landed_at", "after"], "version", "entry")
    return seen.where(F.col("line").isNotNull()).select(
        "line.cart_id",
        "line.line_no",
        "product_id",
        F.col("landed_at").alias("order_date"),
        "line.price",
        F.col("entry.landed_at").alias("version_at"),
        F.col("entry.title").alias("catalogue_title"),
        "entry.category",
        "entry.brand",
        F.col("entry.price").alias("catalogue_price"),
    )

"""Operators over the arrival history of feeds: corrections and version changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_order_dates(order_dates: DataFrame) -> DataFrame:
    """One order date per cart: the row recorded last wins, then the greatest date.

    Rows with a null order date are ignored. ``row_count`` counts the remaining rows of
    the cart, exact repeats included. Both come from one grouped aggregate that is
    partial before the shuffle, so however many rows one cart has, each task sends one
    row per cart.
    """
    dated = order_dates.where(F.col("order_date").isNotNull())
    picked = dated.groupBy("cart_id").agg(
        F.max(F.struct("recorded_at", "order_date")).alias("last"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return picked.select(
        "cart_id",
        F.col("last.order_date").alias("order_date"),
        F.col("last.recorded_at").alias("recorded_at"),
        "row_count",
    )


def order_date_corrections(order_dates: DataFrame) -> DataFrame:
    """Carts whose current order date differs from the first one recorded.

    The first row is the earliest recorded (ties to the greatest date), the current row
    the latest recorded (ties to the greatest date). Exact repeats count once, which does
    not change either pick. One grouped aggregate per cart: ``min``/``max`` of
    ``(recorded_at, order_date)`` structs pick both rows without sorting.
    """
    dated = order_dates.where(F.col("order_date").isNotNull())
    first_key = F.struct(F.col("recorded_at"), (-F.unix_micros("order_date")).alias("neg"))
    picked = dated.groupBy("cart_id").agg(
        F.min_by(F.struct("order_date", "recorded_at"), first_key).alias("first"),
        F.max(F.struct("recorded_at", "order_date")).alias("last"),
    )
    return picked.where(
        F.col("first.order_date") != F.col("last.order_date")
    ).select(
        "cart_id",
        F.col("first.order_date").alias("first_date"),
        F.col("last.order_date").alias("corrected_date"),
        F.col("first.recorded_at").alias("first_recorded"),
        F.col("last.recorded_at").alias("corrected_recorded"),
        (
            (F.unix_micros("last.recorded_at") - F.unix_micros("first.recorded_at"))
            / F.lit(3_600_000_000.0)
        ).alias("delay_hours"),
    )


def price_change_history(product_docs: DataFrame) -> DataFrame:
    """Price changes between consecutive landed versions of each product.

    Exact repeats (same id and landed_at) are identical rows, so one of them stands for
    the version. A null price on one side only is a change. The versions of one product
    are few, so each window partition stays small.
    """
    # Exact repeats are dropped by a partial aggregate first, so a product landed many
    # times over sends one row per version and task; the window then sees its versions.
    versions = product_docs.select("id", "landed_at", "price").dropDuplicates(["id", "landed_at"])
    w = Window.partitionBy("id").orderBy("landed_at")
    with_prev = versions.select(
        F.col("id").alias("product_id"),
        "landed_at",
        F.lag("landed_at").over(w).alias("_prev_at"),
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    return with_prev.where(
        F.col("_prev_at").isNotNull()
        & (F.col("_prev_at") != F.col("landed_at"))
        & ~F.col("old_price").eqNullSafe(F.col("new_price"))
    ).drop("_prev_at")

"""Who was active on which day, kept as bitmaps from which any span of days can be counted.

A bitmap holds one bit for each of 32,768 neighbouring customer ids. Merging bitmaps counts a customer
once however many days and orders they had, exactly, and never reads the orders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import utc_day


def daily_activity(cart_header: DataFrame, order_dates: DataFrame) -> DataFrame:
    """``day, bucket, customers``: one bitmap per UTC day of an order date and range of customer ids.

    Carts without an order date or a buyer are left out; carts without lines count.
    """
    orders = cart_header.where("user_id IS NOT NULL").join(order_dates.select("cart_id", "order_date"), "cart_id")
    return orders.groupBy(
        utc_day("order_date").alias("day"), F.bitmap_bucket_number("user_id").alias("bucket")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("customers"))


def count_customers(activity: DataFrame, first: str, last: str) -> DataFrame:
    """``customers``: how many different customers were active from day ``first`` to day ``last``."""
    span = activity.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    merged = span.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return merged.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("customers"))


def rolling_customers(activity: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per calendar day from the first to the last active one, the customers of the spans that end with it.

    Every range of ids gets a row for each day, since customers of earlier days still count on days without
    an order. The window moves over one range's days, so its work depends on days and ids, not on orders.
    """
    first, last = activity.agg(F.min("day"), F.max("day")).first()
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    grid = activity.select("bucket").distinct().select("bucket", F.explode(days).alias("day"))
    filled = grid.join(activity, ["bucket", "day"], "left").withColumn("n_day", F.unix_date("day"))
    counts = []
    for span in spans:
        window = Window.partitionBy("bucket").orderBy("n_day").rangeBetween(1 - span, 0)
        counts.append(F.bitmap_count(F.bitmap_or_agg("customers").over(window)).alias(f"customers_{span}d"))
    names = [f"customers_{span}d" for span in spans]
    return filled.select("day", *counts).groupBy("day").agg(*[F.sum(name).alias(name) for name in names])

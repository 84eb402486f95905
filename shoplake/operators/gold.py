"""Gold layer: the star schema published for analysis.

All four tables are projections of silver tables; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import cents, full_name


def dim_users(profiles: DataFrame) -> DataFrame:
    """User dimension: 11 profile columns with a derived ``full_name``."""
    return profiles.select(
        "user_id",
        full_name("first_name", "last_name").alias("full_name"),
        "age", "gender", "role", "company_name", "job_title", "home_city", "country",
        "lat", "lng",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: 9 columns of each rated product."""
    return products.select(
        "product_id", "title", "category", "brand", "price", "quantity_in_stock",
        "avg_rating", "review_count", "product_sku",
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Order-line fact: silver order columns reordered, cart-level ones in lower case.

    ``total``, ``discountedtotal``, ``totalproducts`` and ``totalquantity`` belong to the
    cart and repeat on each of its lines; never sum them across lines.
    """
    return orders.select(
        "cart_id", "user_id", "product_id",
        F.col("totalProducts").alias("totalproducts"),
        F.col("totalQuantity").alias("totalquantity"),
        "title", "category", "brand", "quantity", "price", "discount_pct",
        "discounted_total",
        F.col("discountedTotal").alias("discountedtotal"),
        "line_total", "total",
    )


def fact_sales(facts: DataFrame) -> DataFrame:
    """The documented sales fact, one row per order line.

    Sales is the line's discounted total; the discount is the line total minus the
    discounted total, computed in whole cents so float noise does not leak in.
    """
    return facts.select(
        "cart_id", "user_id", "product_id",
        F.col("discounted_total").alias("sales_amount"),
        F.col("quantity").alias("quantity_sold"),
        ((cents("line_total") - cents("discounted_total")) / F.lit(100))
        .cast("double").alias("discount_amount"),
        F.col("totalproducts").alias("total_products"),
        F.col("totalquantity").alias("total_quantity"),
    )


def build(silver_tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four gold tables from the three silver tables."""
    facts = fact_orders(silver_tables["silver_orders"])
    return {
        "dim_users": dim_users(silver_tables["silver_user_profiles"]),
        "dim_products": dim_products(silver_tables["silver_products"]),
        "fact_orders": facts,
        "fact_sales": fact_sales(facts),
    }

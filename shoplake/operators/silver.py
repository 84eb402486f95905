"""Silver layer: bronze tables joined into user profiles, rated products and order lines.

Joins are declared as plain equi-joins and left to Catalyst and adaptive execution: the
product lookup is broadcast only when its measured size is under the broadcast threshold,
and otherwise runs as a sort-merge join whose skewed partitions (one product sits on
many lines) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import bronze
from shoplake.schemas import BRONZE_COLUMNS

ORDER_COLUMNS = [
    "product_id", "cart_id", "user_id", "total", "discountedTotal", "totalProducts",
    "totalQuantity", "title", "price", "quantity", "line_total", "discounted_total",
    "discount_pct", "category", "brand",
]


def review_metrics(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: unrounded mean of non-null stars and their count.

    A product whose reviews all lack a rating gets a null mean and a count of 0. Runs as
    a partial aggregate before the shuffle, so each task ships one row per product.
    """
    return reviews.groupBy("product_id").agg(
        F.avg("product_rating").alias("avg_rating"),
        F.count("product_rating").alias("review_count"),
    )


def user_profiles(users: DataFrame, companies: DataFrame, locations: DataFrame) -> DataFrame:
    """Users with company and home location, inner-joined on ``user_id``.

    Users are on the left, so ``user_id`` keeps its int type.
    """
    comp = companies.select(
        "user_id", F.col("city").alias("company_city"), "company_name", "job_title"
    )
    loc = locations.select(
        "user_id", F.col("city").alias("home_city"), "country", "lat", "lng"
    )
    return users.join(comp, "user_id", "inner").join(loc, "user_id", "inner").select(
        *BRONZE_COLUMNS["bronze_users"],
        "company_city", "company_name", "job_title", "home_city", "country", "lat", "lng",
    )


def rated_products(products: DataFrame, metrics: DataFrame, how: str = "inner") -> DataFrame:
    """Products with their review metrics appended.

    ``how="inner"`` drops products without review elements; ``how="left"`` keeps them
    with a null mean and a review count of 0.
    """
    out = products.join(metrics, "product_id", how)
    if how != "inner":
        out = out.withColumn("review_count", F.coalesce("review_count", F.lit(0).cast("bigint")))
    return out.select(*BRONZE_COLUMNS["bronze_products"], "avg_rating", "review_count")


def user_profiles_from_users(users: DataFrame, **options) -> DataFrame:
    """``user_profiles`` computed straight from current user records, without joins.

    The three bronze user tables are projections of the same current record, keyed by
    the same unique id, so their inner join keeps each record whose int ``user_id`` is
    non-null once. Projecting the profile from the record gives the same rows without
    two shuffles.
    """
    profile = bronze.users(
        users,
        salt=options.get("salt"),
        extra_masked=options.get("extra_masked", ()),
        strict=options.get("strict", False),
        keep=["company", "address"],
    ).where(F.col("user_id").isNotNull())
    return profile.select(
        *BRONZE_COLUMNS["bronze_users"],
        F.col("company.address.city").alias("company_city"),
        F.col("company.name").alias("company_name"),
        F.col("company.title").alias("job_title"),
        F.col("address.city").alias("home_city"),
        F.col("address.country").alias("country"),
        F.col("address.coordinates.lat").cast("double").alias("lat"),
        F.col("address.coordinates.lng").cast("double").alias("lng"),
    )


def rated_products_from_docs(docs: DataFrame, how: str = "inner", **options) -> DataFrame:
    """``rated_products`` computed inside each current product record, without a shuffle.

    The review metrics of a product come from its own review array: the mean and count
    of the non-null ratings. ``how="inner"`` keeps products with at least one review
    element, ``how="left"`` keeps every product. As with the join on ``product_id``, a
    product whose id does not fit 32 bits matches no metrics.
    """
    # Stars are typed as in the review table: a value outside 32 bits counts as null.
    rated = F.filter(
        F.coalesce(F.col("reviews"), F.array()), lambda r: r["rating"].try_cast("int").isNotNull()
    )
    stars = F.aggregate(rated, F.lit(0.0), lambda acc, r: acc + r["rating"].try_cast("int"))
    count = F.size(rated).cast("bigint")
    products = bronze.products(docs, strict=options.get("strict", False), keep=["reviews"])
    matched = F.col("product_id").isNotNull()
    out = products.select(
        *BRONZE_COLUMNS["bronze_products"],
        F.when(matched & (count > 0), stars / count).alias("avg_rating"),
        F.when(matched, count).otherwise(F.lit(0).cast("bigint")).alias("review_count"),
        F.size("reviews").alias("_elements"),
    )
    if how == "inner":
        out = out.where(matched & (F.col("_elements") > 0))
    return out.drop("_elements")


def _with_catalogue(lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    lookup = products.select("product_id", "category", "brand")
    return lines.join(lookup, "product_id", how).select(*ORDER_COLUMNS)


def orders(
    header: DataFrame, items: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Cart lines with their cart header and the product's category and brand.

    Lines join the header on ``(cart_id, user_id)``, so lines with a null user drop out.
    Then the catalogue joins on ``product_id``: ``how="inner"`` drops lines naming no
    product, ``how="left"`` keeps them with null category and brand. Title and price come
    from the line. Identical lines stay separate rows.
    """
    joined = items.join(header, ["cart_id", "user_id"], "inner")
    return _with_catalogue(joined, products, how)


def orders_from_carts(carts: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """``orders`` computed straight from current cart records, without the header join.

    Among current records ``cart_id`` is unique (one record per id, and an id that does
    not fit 32 bits becomes null and matches nothing), so joining a cart's lines back to
    its header on ``(cart_id, user_id)`` only keeps lines whose two ids are non-null and
    repeats the header values. Carrying the header onto each line while exploding gives
    the same rows with no shuffle of the largest table.
    """
    carry = [
        ("total", "total", "double"),
        ("discountedTotal", "discountedTotal", "double"),
        ("totalProducts", "totalProducts", "int"),
        ("totalQuantity", "totalQuantity", "int"),
    ]
    lines = bronze.cart_lines(carts, carry).where(
        F.col("cart_id").isNotNull() & F.col("user_id").isNotNull()
    )
    return _with_catalogue(lines, products, how)


def build(bronze_tables: dict[str, DataFrame], how: str = "inner") -> dict[str, DataFrame]:
    """The three silver tables from the seven bronze tables of one load."""
    b = bronze_tables
    return {
        "silver_user_profiles": user_profiles(
            b["bronze_users"], b["bronze_user_companies"], b["bronze_user_locations"]
        ),
        "silver_products": rated_products(
            b["bronze_products"], review_metrics(b["bronze_reviews"]), how
        ),
        "silver_orders": orders(
            b["bronze_cart_header"], b["bronze_cart_items"], b["bronze_products"], how
        ),
    }

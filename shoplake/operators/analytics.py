"""Sales, customer and rating analytics over the gold tables.

Money is summed as whole cents (``round(x * 100)`` per line, half away from zero) and
divided by 100 at the end, so results do not depend on float noise or summation order.
Cart-level columns of the fact repeat on every line and are never summed.

Wherever a result joins the fact to a dimension on a key that can be hot (one account
owns a tenth of all carts), the fact is first reduced to one row per key by a partial
aggregate, so the join never sees the hot key more than once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import band, cents, from_cents, utc_day, utc_month


def _money(prefix: str = "") -> list:
    return [
        F.sum(cents("line_total")).alias(f"{prefix}gross_cents"),
        F.sum(cents("discounted_total")).alias(f"{prefix}net_cents"),
    ]


def sales_by_product(facts: DataFrame) -> DataFrame:
    """Per product id and title: distinct carts, lines, units, gross and net.

    Lines are summed per cart first, so a product that sits on very many lines is spread
    over many tasks until only partial sums are left.
    """
    per_cart = facts.groupBy("product_id", "title", "cart_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), *_money()
    )
    return per_cart.groupBy("product_id", "title").agg(
        F.count("cart_id").alias("carts"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("net_cents").alias("net_cents"),
    ).select(
        "product_id", "title", "carts", "lines", "units",
        from_cents("gross_cents").alias("gross"), from_cents("net_cents").alias("net"),
    )


def revenue_by_category(facts: DataFrame) -> DataFrame:
    """Per exact category value: lines, units, gross, net and discount (gross - net)."""
    return facts.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        *_money(),
    ).select(
        "category", "lines", "units",
        from_cents("gross_cents").alias("gross"),
        from_cents("net_cents").alias("net"),
        from_cents(F.col("gross_cents") - F.col("net_cents")).alias("discount"),
    )


def top_customers(facts: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest net spend; ties go to the lower ``user_id``.

    The ranking runs as a distributed top-k (each task keeps its best ``k``), so only
    ``k`` ids reach the user table: they pick its rows there (a broadcast of ``k`` ids), and
    no other user is moved.
    """
    per_user = facts.groupBy("user_id").agg(
        F.sum(cents("discounted_total")).alias("net_cents"),
        F.countDistinct("cart_id").alias("carts"),
    )
    top = per_user.orderBy(F.col("net_cents").desc_nulls_last(), F.col("user_id").asc()).limit(k)
    names = users.select("user_id", "full_name").join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    ranked = top.join(F.broadcast(names), "user_id", "left")
    w = Window.orderBy(F.col("net_cents").desc_nulls_last(), F.col("user_id").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"),
        "user_id", "full_name", "carts", from_cents("net_cents").alias("net"),
    )


def product_rating_analysis(products: DataFrame) -> DataFrame:
    """Per category: rated products, reviews, review-weighted mean, lowest and highest mean."""
    agg = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("review_count").cast("bigint").alias("reviews"),
        F.sum(F.col("avg_rating") * F.col("review_count")).alias("_weighted"),
        F.min("avg_rating").alias("min_product_rating"),
        F.max("avg_rating").alias("max_product_rating"),
    )
    return agg.select(
        "category", "products", "reviews",
        F.when(F.col("reviews") > 0, F.col("_weighted") / F.col("reviews")).alias("mean_rating"),
        "min_product_rating", "max_product_rating",
    )


def _per_cart(facts: DataFrame) -> DataFrame:
    """Partial sums per cart, keyed by a bigint ``cart_id`` to match the date feed."""
    return facts.groupBy(F.col("cart_id").cast("bigint").alias("cart_id")).agg(
        F.sum("quantity").alias("units"),
        F.sum(cents("discounted_total")).alias("net_cents"),
    )


def sales_trend(facts: DataFrame, order_dates: DataFrame, grain: str = "month") -> DataFrame:
    """Distinct carts, units and net per UTC month (or day) of the cart's order date.

    The fact is reduced to one row per cart before joining the dates, and a cart falls
    in exactly one period, so carts per period is a plain count of cart rows.
    """
    period = {"month": utc_month, "day": utc_day}[grain]
    dated = _per_cart(facts).join(
        order_dates.select("cart_id", "order_date"), "cart_id", "inner"
    )
    return dated.groupBy(period("order_date").alias(grain)).agg(
        F.count(F.lit(1)).alias("carts"),
        F.sum("units").cast("bigint").alias("units"),
        from_cents(F.sum("net_cents")).alias("net"),
    )


def revenue_by_brand(facts: DataFrame) -> DataFrame:
    """Per exact brand value (brandless together): products, lines, units and net."""
    return facts.groupBy("brand").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        from_cents(F.sum(cents("discounted_total"))).alias("net"),
    )


def _per_user(facts: DataFrame) -> DataFrame:
    return facts.groupBy("user_id").agg(
        F.countDistinct("cart_id").alias("carts"),
        F.sum(cents("discounted_total")).alias("net_cents"),
    )


def revenue_by_country(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Customers, carts and net per home country of the buyer.

    A cart belongs to one user, so summing each user's distinct carts gives the distinct
    carts of the country.
    """
    joined = _per_user(facts).join(users.select("user_id", "country"), "user_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("carts").cast("bigint").alias("carts"),
        from_cents(F.sum("net_cents")).alias("net"),
    )


def revenue_by_age_gender(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Customers and net per ten-year age band and gender of the buyer."""
    joined = _per_user(facts).join(users.select("user_id", "age", "gender"), "user_id", "left")
    return joined.groupBy(band("age", 10).alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("customers"),
        from_cents(F.sum("net_cents")).alias("net"),
    )


def customer_summary(facts: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Per customer: carts, lines, units, gross, net, categories, first and last order.

    One pass over the fact: lines are first summed per (user, cart, category), so the
    order-date join moves at most one row per category of a cart, and the per-user
    distinct counts of carts and categories run over those reduced rows. Reading the
    fact once matters: two branches needing different columns would each repeat the
    per-id dedup of the cart documents.
    """
    reduced = facts.groupBy(
        "user_id", F.col("cart_id").cast("bigint").alias("cart_id"), "category"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        *_money(),
    )
    dated = reduced.join(order_dates.select("cart_id", "order_date"), "cart_id", "left")
    return dated.groupBy("user_id").agg(
        F.countDistinct("cart_id").alias("carts"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("net_cents").alias("net_cents"),
        F.countDistinct("category").alias("categories"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ).select(
        "user_id", "carts", "lines", "units",
        from_cents("gross_cents").alias("gross"), from_cents("net_cents").alias("net"),
        "categories", "first_order", "last_order",
    )


def category_brand_rollup(facts: DataFrame) -> DataFrame:
    """Lines and net per (category, brand), per category and in total.

    ``grouping_id`` tells a subtotal's null brand apart from a real null brand. Subtotals are
    made from the sums per category and brand, not from the lines.
    """
    detail = facts.groupBy("category", "brand").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(cents("discounted_total")).alias("net_cents")
    )
    agg = detail.rollup("category", "brand").agg(
        F.grouping_id().alias("_g"),
        F.sum("lines").alias("lines"),
        F.sum("net_cents").alias("net_cents"),
    )
    level = (
        F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "category").otherwise("total")
    )
    return agg.select(
        level.alias("level"), "category", "brand", "lines", from_cents("net_cents").alias("net")
    )


def frequently_bought_together(facts: DataFrame, min_carts: int = 2) -> DataFrame:
    """Pairs of different products held by at least ``min_carts`` carts together.

    A pair can reach ``min_carts`` only if each product alone does, so products below
    the bar are dropped before the carts are paired. Pairs are formed inside one cart
    only (an equi-join on ``cart_id``), and pair counts are pre-aggregated in each task.
    """
    holds = facts.select("cart_id", "product_id").where(
        F.col("product_id").isNotNull() & F.col("cart_id").isNotNull()
    ).distinct()
    per_product = holds.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    frequent = per_product.where(F.col("carts") >= min_carts).select("product_id")
    kept = holds.join(frequent, "product_id", "left_semi")
    a = kept.select("cart_id", F.col("product_id").alias("product_a"))
    b = kept.select("cart_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "cart_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("carts"))
        .where(F.col("carts") >= min_carts)
    )
    ca = per_product.select(F.col("product_id").alias("product_a"), F.col("carts").alias("carts_a"))
    cb = per_product.select(F.col("product_id").alias("product_b"), F.col("carts").alias("carts_b"))
    return pairs.join(ca, "product_a").join(cb, "product_b").select(
        "product_a", "product_b", "carts", "carts_a", "carts_b"
    )


def _line_cents_sum(lines_col: str, field_name: str):
    return F.aggregate(
        F.col(lines_col),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(cents(x[field_name]), F.lit(0).cast("bigint")),
    )


def basket_size_distribution(carts: DataFrame) -> DataFrame:
    """How many current carts have each number of line elements, with their net.

    Sizes and values are computed inside each cart's array, so the only shuffle is the
    final partial aggregate by size. Null and empty arrays have size 0 and net 0.
    """
    sized = carts.select(
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("lines_in_cart"),
        F.coalesce(_line_cents_sum("products", "discountedTotal"), F.lit(0)).alias("net_cents"),
    ).withColumn(
        "lines_in_cart", F.greatest(F.col("lines_in_cart"), F.lit(0))
    )
    return sized.groupBy("lines_in_cart").agg(
        F.count(F.lit(1)).alias("carts"),
        from_cents(F.sum("net_cents")).alias("net"),
    )


def rating_gap(products: DataFrame) -> DataFrame:
    """Catalogue rating against the mean of review stars, per rated product."""
    return products.where(
        F.col("product_rating").isNotNull() & F.col("avg_rating").isNotNull()
    ).select(
        "product_id", "category", "product_rating", "avg_rating", "review_count",
        (F.col("avg_rating") - F.col("product_rating")).alias("gap"),
    )


def stock_demand_risk(products: DataFrame, facts: DataFrame, threshold: int = 10) -> DataFrame:
    """Products with stock at or below ``threshold`` that have sold, with units and carts."""
    sold = facts.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.countDistinct("cart_id").alias("carts"),
    )
    low = products.where(F.col("quantity_in_stock") <= threshold).select(
        "product_id", "title", "quantity_in_stock", "availability_status"
    )
    return low.join(sold, "product_id", "inner").select(
        "product_id", "title", "quantity_in_stock", "availability_status", "units_sold", "carts",
        F.when(
            F.col("units_sold") != 0,
            F.col("quantity_in_stock").cast("double") / F.col("units_sold"),
        ).alias("stock_cover"),
    )


def discount_depth_revenue(facts: DataFrame, width: int = 5) -> DataFrame:
    """Lines, units, gross, net and discount per band of line discount percentage."""
    return facts.groupBy(band("discount_pct", width).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        *_money(),
    ).select(
        "band", "lines", "units",
        from_cents("gross_cents").alias("gross"),
        from_cents("net_cents").alias("net"),
        from_cents(F.col("gross_cents") - F.col("net_cents")).alias("discount"),
    )


def top_products_per_category(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest net in each category; ties to the lower id.

    Spark turns ``row_number() <= k`` into a window group limit, so each task keeps only
    its best ``k`` per category before the shuffle, however many products a category has.
    """
    per_product = facts.groupBy("category", "product_id").agg(
        F.sum(cents("discounted_total")).alias("net_cents"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    w = Window.partitionBy("category").orderBy(
        F.col("net_cents").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", from_cents("net_cents").alias("net"), "units")
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer (digest of the trimmed, lower-cased email): reviews, products, stars, span."""
    key = F.lower(F.regexp_replace("reviewer_email", r"^\s+|\s+$", ""))
    keyed = reviews.select(
        key.alias("_email"), "product_id", "product_rating", "review_date"
    ).where(F.col("_email").isNotNull() & (F.col("_email") != ""))
    return keyed.groupBy(F.sha2("_email", 256).alias("reviewer_key")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("product_id").alias("products"),
        F.avg("product_rating").alias("mean_rating"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def repeat_customer_rate(header: DataFrame) -> DataFrame:
    """Customers, those with at least two distinct carts, their share and carts counted."""
    per_user = header.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.countDistinct("cart_id").alias("distinct_carts"),
        F.count(F.lit(1)).alias("rows"),
    )
    agg = per_user.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("distinct_carts") >= 2, 1)).alias("repeat_customers"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("carts"),
    )
    return agg.select(
        "customers", "repeat_customers",
        F.when(F.col("customers") > 0, F.col("repeat_customers") / F.col("customers"))
        .alias("repeat_rate"),
        "carts",
    )


def customer_cohorts(header: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Active customers and carts per first-order month and months since.

    Carts are first reduced to one row per (user, month), so the per-user window that
    finds the cohort runs over a user's active months, not over their carts.
    """
    dated = header.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("cart_id").cast("bigint").alias("cart_id")
    ).join(order_dates.select("cart_id", "order_date"), "cart_id", "inner")
    monthly = dated.groupBy("user_id", utc_month("order_date").alias("month")).agg(
        F.countDistinct("cart_id").alias("carts")
    )
    cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return cohort.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("carts").cast("bigint").alias("carts"),
    )


def approx_distinct_buyers_by_category(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers (HyperLogLog++, relative error ``rsd``) and exact lines."""
    return facts.groupBy("category").agg(
        F.approx_count_distinct("user_id", rsd).alias("buyers"),
        F.count(F.lit(1)).alias("lines"),
    )


def cart_value_quantiles(
    carts: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of cart net value over current non-empty carts.

    ``percentile_approx`` keeps a mergeable summary per task, returns observed values and
    guarantees a rank error of at most ``1/accuracy`` of the cart count.
    """
    values = carts.where(F.size("products") > 0).select(
        from_cents(_line_cents_sum("products", "discountedTotal")).alias("value")
    )
    agg = values.agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("_vals"),
        F.count(F.lit(1)).alias("carts"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return agg.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))).alias("_z"),
        "carts",
    ).select(F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "carts")


def users_by_location(users: DataFrame) -> DataFrame:
    """Users, those with a company and mean age per (country, home city)."""
    return users.groupBy("country", "home_city").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("company_name").alias("with_company"),
        F.avg("age").alias("mean_age"),
    )


def _email_key(c: str) -> F.Column:
    """Digest of an email trimmed of surrounding white space and lower-cased."""
    normal = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(normal != "", F.sha2(normal, 256))


def verified_reviews(reviews: DataFrame, user_docs: DataFrame, facts: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, and those written by a customer who bought it.

    Reviewers and users are matched by the digest of their normalised email, so no
    clear-text email is joined or returned. A review counts as verified when a current
    user with that email has at least one fact line for the product. Buyers are first
    reduced to distinct (user, product) pairs, so a hot product or account reaches the
    joins once per pair. Reviews without a usable email count as reviews only.
    """
    keyed = reviews.select("product_id", _email_key("reviewer_email").alias("key"))
    users = user_docs.select(
        F.col("id").try_cast("int").alias("user_id"), _email_key("email").alias("key")
    ).where(F.col("user_id").isNotNull() & F.col("key").isNotNull())
    buyers = facts.select("user_id", "product_id").distinct()
    verified = buyers.join(users, "user_id").select("product_id", "key").distinct() \
        .withColumn("_verified", F.lit(1))
    flagged = keyed.join(verified, ["product_id", "key"], "left")
    return flagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("_verified").alias("verified"),
    ).select(
        "product_id", "reviews", "verified",
        (F.col("verified") / F.col("reviews")).alias("verified_share"),
    )


def dashboard_cube(facts: DataFrame, users: DataFrame, order_dates: DataFrame) -> DataFrame:
    """Carts, customers, units, gross and net by month, country and category, with every subtotal.

    Lines are summed per cart and category before the dates, countries and subtotals come in.
    The flags ``all_*`` tell a subtotal apart from a group whose own value is null.
    """
    reduced = facts.groupBy("user_id", F.col("cart_id").cast("bigint").alias("cart_id"), "category").agg(
        F.sum("quantity").alias("units"), *_money()
    )
    placed = (
        reduced.join(order_dates.select("cart_id", utc_month("order_date").alias("month")), "cart_id", "left")
        .join(users.select("user_id", "country"), "user_id", "left")
    )
    return placed.cube("month", "country", "category").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in (
            ("month", "all_months"), ("country", "all_countries"), ("category", "all_categories"))],
        F.countDistinct("cart_id").alias("carts"),
        F.countDistinct("user_id").alias("customers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        from_cents(F.coalesce(F.sum("gross_cents"), F.lit(0))).alias("gross"),
        from_cents(F.coalesce(F.sum("net_cents"), F.lit(0))).alias("net"),
    ).where(F.col("carts") > 0)

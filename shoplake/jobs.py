"""Ready-to-run jobs: each takes a session and the root holding the landed tables.

Every function reads the landed tables under ``root`` (``cart_docs``, ``product_docs``,
``user_docs``, ``order_dates``, ``api_pages``, ``landed_files``), plans its result with
Spark and returns it as a DataFrame; nothing is collected to the driver. Jobs that write
tables put them under the session's checkpoint directory unless told otherwise.
"""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import activity, analytics, history, matching, profile, quality, silver, versions
from shoplake.plans import backfill, erasure, landing, models, stages
from shoplake.plans.layers import Layers
from shoplake.session import lake_root, short_hash
from shoplake.sources import api, files
from shoplake.sources.catalog import append, sql_on
from shoplake.sources.store import default_buckets
from shoplake.sources.tables import current_records, landing_history, read_docs, read_table, table_path
from shoplake.streaming import feeds

# Bronze, silver and gold tables


def bronze_cart_header(spark: SparkSession, root: str) -> DataFrame:
    """One typed header row per current cart, totals as sent."""
    return Layers(spark, root).bronze["bronze_cart_header"]


def bronze_cart_items(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per line element of each current cart."""
    return Layers(spark, root).bronze["bronze_cart_items"]


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    """One flat, typed row per current product."""
    return Layers(spark, root).bronze["bronze_products"]


def bronze_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per review element of each current product."""
    return Layers(spark, root).bronze["bronze_reviews"]


def bronze_users(spark: SparkSession, root: str) -> DataFrame:
    """One pseudonymised row per current user."""
    return Layers(spark, root).bronze["bronze_users"]


def bronze_user_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company name, job title and company city per current user."""
    return Layers(spark, root).bronze["bronze_user_companies"]


def bronze_user_locations(spark: SparkSession, root: str) -> DataFrame:
    """Home city, country and coordinates per current user."""
    return Layers(spark, root).bronze["bronze_user_locations"]


def review_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean review stars and rated-review count per reviewed product."""
    return Layers(spark, root).review_metrics


def silver_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Users joined with company and home location."""
    return Layers(spark, root).silver_user_profiles


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed products with their review metrics."""
    return Layers(spark, root).silver_products


def silver_products_all(spark: SparkSession, root: str) -> DataFrame:
    """Every product with review metrics, unreviewed ones kept."""
    return Layers(spark, root, how="left").silver_products


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines with header, category and brand; unknown products drop out."""
    return Layers(spark, root).silver_orders


def silver_orders_all_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines with header, category and brand; unknown products kept."""
    return Layers(spark, root, how="left").silver_orders


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension."""
    return Layers(spark, root).dim_users


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return Layers(spark, root).dim_products


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact."""
    return Layers(spark, root).fact_orders


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Documented sales fact."""
    return Layers(spark, root).gold["fact_sales"]


# Analytics


def sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Carts, lines, units, gross and net per product."""
    return analytics.sales_by_product(Layers(spark, root).fact_orders)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units, gross, net and discount per category."""
    return analytics.revenue_by_category(Layers(spark, root).fact_orders)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest net spend."""
    lake = Layers(spark, root)
    return analytics.top_customers(lake.fact_orders, lake.dim_users, k=10)


def product_rating_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Review-based rating statistics per category."""
    return analytics.product_rating_analysis(Layers(spark, root).dim_products)


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Carts, units and net per calendar month of the order date."""
    lake = Layers(spark, root)
    return analytics.sales_trend(lake.fact_orders, lake.order_dates, grain="month")


def sales_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Carts, units and net per UTC day of the order date."""
    lake = Layers(spark, root)
    return analytics.sales_trend(lake.fact_orders, lake.order_dates, grain="day")


def revenue_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Products, lines, units and net per brand."""
    return analytics.revenue_by_brand(Layers(spark, root).fact_orders)


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customers, carts and net per buyer home country."""
    lake = Layers(spark, root)
    return analytics.revenue_by_country(lake.fact_orders, lake.dim_users)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Spend, categories and order span per customer."""
    lake = Layers(spark, root)
    return analytics.customer_summary(lake.fact_orders, lake.order_dates)


def category_brand_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Lines and net per category and brand with subtotals and a total."""
    return analytics.category_brand_rollup(Layers(spark, root).fact_orders)


def frequently_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least two carts."""
    return analytics.frequently_bought_together(Layers(spark, root).fact_orders, min_carts=2)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Carts and net per number of lines in the cart."""
    return analytics.basket_size_distribution(Layers(spark, root).carts)


def rating_gap(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rating against review mean per product."""
    return analytics.rating_gap(Layers(spark, root).silver_products)


def stock_demand_risk(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock products that are selling."""
    lake = Layers(spark, root)
    return analytics.stock_demand_risk(lake.bronze["bronze_products"], lake.fact_orders, 10)


def discount_depth_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per five-point band of line discount."""
    return analytics.discount_depth_revenue(Layers(spark, root).fact_orders)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products of each category."""
    return analytics.top_products_per_category(Layers(spark, root).fact_orders, k=5)


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, products, stars and span per pseudonymised reviewer."""
    return analytics.reviewer_activity(Layers(spark, root).bronze["bronze_reviews"])


def revenue_by_age_gender(spark: SparkSession, root: str) -> DataFrame:
    """Customers and net per age band and gender."""
    lake = Layers(spark, root)
    return analytics.revenue_by_age_gender(lake.fact_orders, lake.dim_users)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers with more than one cart."""
    return analytics.repeat_customer_rate(Layers(spark, root).bronze["bronze_cart_header"])


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active customers and carts per first-order month and month offset."""
    lake = Layers(spark, root)
    return analytics.customer_cohorts(lake.bronze["bronze_cart_header"], lake.order_dates)


def approx_distinct_buyers_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers and exact lines per category."""
    return analytics.approx_distinct_buyers_by_category(Layers(spark, root).fact_orders)


def cart_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cart net value."""
    return analytics.cart_value_quantiles(Layers(spark, root).carts)


def users_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Users, company presence and mean age per country and city."""
    return analytics.users_by_location(Layers(spark, root).dim_users)


def verified_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per product and the share written by customers who bought it."""
    lake = Layers(spark, root)
    return analytics.verified_reviews(lake.bronze["bronze_reviews"], lake.users, lake.fact_orders)


def guest_reviewer_matches(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose name nearly equals the name in a guest reviewer's email."""
    lake = Layers(spark, root)
    site = read_table(spark, root, "site_reviews", schemas.SITE_REVIEWS_DDL).select("email")
    nested = lake.bronze["bronze_reviews"].select(F.col("reviewer_email").alias("email"))
    return matching.guest_matches(site.unionByName(nested), lake.raw("users"), lake.users)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales figures by month, country and category, with every subtotal."""
    lake = Layers(spark, root)
    return analytics.dashboard_cube(lake.fact_orders, lake.dim_users, lake.order_dates)


# History of the feeds


def current_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """One order date per cart, the latest correction winning."""
    return Layers(spark, root).order_dates


def order_date_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Carts whose order date was corrected, with old and new date and the delay."""
    feed = read_table(spark, root, "order_dates", schemas.ORDER_DATES_DDL)
    return history.order_date_corrections(feed)


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Price changes between consecutive landed versions of each product."""
    return history.price_change_history(read_docs(spark, root, "products"))


def dim_products_history(spark: SparkSession, root: str) -> DataFrame:
    """Every past title, category, brand and price of a product and when it held."""
    return versions.product_history(read_docs(spark, root, "products"))


def order_lines_as_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Order lines next to the catalogue entry of their product at the moment of the order."""
    lean = F.arrays_zip(F.col("products.id").alias("id"), F.col("products.price").alias("price"))
    carts = current_records(read_docs(spark, root, "carts").select("id", "landed_at", lean.alias("products")))
    return versions.lines_as_ordered(carts, Layers(spark, root).order_dates, read_docs(spark, root, "products"))


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers active per day, week and month, for every day; who was active when is stored."""
    lake = Layers(spark, root)
    path = f"{_lake(spark, root).root}/activity/daily"
    activity.daily_activity(lake.bronze["bronze_cart_header"], lake.order_dates).write.mode("overwrite").parquet(path)
    return activity.rolling_customers(spark.read.parquet(path))


# Data quality


def gold_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank and different values of every gold column; the mergeable profiles are stored."""
    path = f"{_lake(spark, root).root}/quality/profiles/{uuid4().hex}"
    for name, table in Layers(spark, root).gold.items():
        profile.column_profiles(table, name).write.mode("append").parquet(path)
    return profile.merged_profiles(spark.read.parquet(path))


UNIQUE_KEYS = [
    ("bronze_cart_header", "cart_id"),
    ("bronze_products", "product_id"),
    ("bronze_users", "user_id"),
    ("dim_users", "user_id"),
    ("dim_products", "product_id"),
]

REQUIRED_COLUMNS = [
    ("bronze_cart_header", "user_id"),
    ("bronze_cart_items", "quantity"),
    ("dim_users", "user_id"),
    ("dim_users", "full_name"),
    ("dim_products", "product_id"),
    ("dim_products", "category"),
    ("dim_products", "brand"),
    ("fact_orders", "cart_id"),
    ("fact_orders", "user_id"),
    ("fact_orders", "product_id"),
    ("fact_orders", "line_total"),
]


def _tables(lake: Layers, names) -> dict[str, DataFrame]:
    return {name: lake.table(name) for name in {t for t, _ in names}}


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key columns whose non-null values repeat; failing values go to a results table."""
    lake = Layers(spark, root)
    tables = _tables(lake, UNIQUE_KEYS)
    failing = [
        quality.duplicate_values(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows"
        )
        for t, c in UNIQUE_KEYS
    ]
    _write_results(spark, root, "unique_failures", failing)
    return quality.check_unique(tables, UNIQUE_KEYS)


# Columns identifying a row of each checked table, for the results of failed checks.
ROW_KEYS = {
    "bronze_cart_header": ["cart_id"],
    "bronze_cart_items": ["cart_id", "product_id"],
    "dim_users": ["user_id"],
    "dim_products": ["product_id"],
    "fact_orders": ["cart_id", "product_id"],
}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of columns that should always be filled; failing row keys are written."""
    lake = Layers(spark, root)
    tables = _tables(lake, REQUIRED_COLUMNS)
    failing = [quality.null_keys(tables[t], t, c, ROW_KEYS[t]) for t, c in REQUIRED_COLUMNS]
    _write_results(spark, root, "not_null_failures", failing)
    return quality.check_not_null(tables, REQUIRED_COLUMNS)


def _write_results(spark: SparkSession, root: str, name: str, frames) -> None:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out.write.mode("overwrite").parquet(f"{_lake(spark, root).root}/quality/{name}")


def _carts_by_source(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    partner = read_table(spark, root, "partner_carts", schemas.doc_ddl("carts"))
    return {"shop": current_records(read_docs(spark, root, "carts")), "partner": current_records(partner)}


def cart_discount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Shop and partner carts with lines whose discount percentage does not fit their totals."""
    return quality.cart_discount_anomalies(_carts_by_source(spark, root))


def stale_catalogue_titles(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines that carry another title than the current catalogue, per product."""
    return quality.stale_catalogue_titles(_carts_by_source(spark, root), Layers(spark, root).products)


def landing_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, current records and nested elements per landed entity."""
    lake = Layers(spark, root)
    entities = ("carts", "products", "users")
    return quality.landing_row_counts(
        {e: lake.raw(e) for e in entities}, {e: lake.current(e) for e in entities}
    )


def landing_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Values in current landing records that the bronze layer cannot type."""
    lake = Layers(spark, root)
    flags = quality.validation_flags(lake.carts, lake.products, lake.users)
    quality.validation_quarantine(flags).write.mode("overwrite").parquet(
        f"{_lake(spark, root).root}/quarantine/validation"
    )
    return quality.landing_validation_report(flags)


def cart_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Current carts whose header totals disagree with their lines."""
    return quality.cart_total_reconciliation(Layers(spark, root).carts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Line products and buyers missing from the current catalogue and user list."""
    lake = Layers(spark, root)
    return quality.orphan_references(lake.carts, lake.products, lake.users)


def duplicate_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current carts listing the very same line more than once."""
    return quality.duplicate_cart_lines(Layers(spark, root).full_carts)


def gold_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose user or product has no dimension row."""
    lake = Layers(spark, root)
    return quality.gold_referential_integrity(lake.fact_orders, lake.dim_users, lake.dim_products)


def line_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Cart lines priced differently from the current catalogue, per product."""
    lake = Layers(spark, root)
    return quality.line_price_drift(
        lake.bronze["bronze_cart_items"], lake.bronze["bronze_products"]
    )


def pii_leak_check(spark: SparkSession, root: str) -> DataFrame:
    """Clear-text personal identifiers found in the user tables; expected empty."""
    lake = Layers(spark, root)
    tables = {
        "bronze_users": lake.bronze["bronze_users"],
        "silver_user_profiles": lake.silver_user_profiles,
        "dim_users": lake.dim_users,
    }
    return quality.pii_leak_check(lake.raw("users"), tables)


# Stage jobs that write the lake under the session's work folder


def _lake(spark: SparkSession, root: str) -> stages.Lake:
    return stages.Lake(lake_root(spark, root), database=f"shoplake_{short_hash(root)}")


def current_landing_records(spark: SparkSession, root: str) -> DataFrame:
    """Current record per entity and id with its arrival history; writes the keyed store."""
    docs = stages.read_landing(spark, root)
    stages.land_current_records(spark, docs, _lake(spark, root))
    return landing_history(docs)


def landing_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven bronze tables for today's run date; row counts per table."""
    return stages.landing_to_bronze(spark, stages.read_landing(spark, root), _lake(spark, root))


def backfill_bronze_history(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the bronze tables as they stood at the end of each month; rows per month and table."""
    return backfill.backfill_bronze(spark, stages.read_landing(spark, root), _side_lake(spark, root, "history"))


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Load bronze for today's run date, then write the three silver tables."""
    lake = _lake(spark, root)
    run_date = stages.today_utc()
    stages.landing_to_bronze(spark, stages.read_landing(spark, root), lake, run_date)
    return stages.bronze_to_silver(spark, lake, run_date)


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Build bronze and silver for today's run date, then publish the four gold tables."""
    lake = _lake(spark, root)
    run_date = stages.today_utc()
    stages.landing_to_bronze(spark, stages.read_landing(spark, root), lake, run_date)
    stages.bronze_to_silver(spark, lake, run_date)
    return stages.silver_to_gold(spark, lake)


def landing_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Run all three stages for today's run date and register every table by name."""
    lake = _lake(spark, root)
    out = stages.landing_to_gold(spark, stages.read_landing(spark, root), lake, resume=False)
    stages.register_tables(spark, lake)
    return out


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build the lake, then register every layer table by name."""
    lake = _lake(spark, root)
    stages.landing_to_gold(spark, stages.read_landing(spark, root), lake)
    return stages.register_tables(spark, lake)


def erase_users(spark: SparkSession, root: str, user_ids: Collection[int] = (4000001, 4000005)) -> DataFrame:
    """Erase customers from the landing tables and a freshly built lake; rows removed and remaining per table."""
    lake = _side_lake(spark, root, f"erased_{uuid4().hex[:12]}")
    stages.landing_to_gold(spark, stages.read_landing(spark, root), lake, resume=False)
    landed = {t: read_docs(spark, root, e) for e, t in schemas.DOC_TABLES.items()}
    landed["partner_carts"] = read_table(spark, root, "partner_carts", schemas.doc_ddl("carts"))
    landed["site_reviews"] = read_table(spark, root, "site_reviews", schemas.SITE_REVIEWS_DDL)
    return erasure.erase_users(spark, landed, lake, user_ids, f"{lake.root}/landing")


# A sample of the SQL users run against the registered tables: net revenue and buyers
# per category and brand, with the share of lines whose product has review metrics.
SAMPLE_ADHOC_SQL = """
SELECT f.category, f.brand, count(*) AS lines, count(DISTINCT f.user_id) AS buyers,
       sum(round(f.discounted_total * 100)) / 100 AS net,
       avg(CASE WHEN p.product_id IS NULL THEN 0.0 ELSE 1.0 END) AS rated_share
FROM fact_orders f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY f.category, f.brand
"""


def adhoc_sql(spark: SparkSession, root: str, sql: str = SAMPLE_ADHOC_SQL) -> DataFrame:
    """Run SQL text against the registered bronze, silver and gold tables by name."""
    lake = _lake(spark, root)
    stages.landing_to_gold(spark, stages.read_landing(spark, root), lake)
    stages.register_tables(spark, lake)
    return sql_on(spark, lake.database, sql)


# SQL models


def union_all_cte(spark: SparkSession, root: str) -> DataFrame:
    """Every landed cart's buyer id plus one NULL, as a bag union in a CTE."""
    view = f"cart_docs_{_short(root)}"
    read_docs(spark, root, "carts").createOrReplaceTempView(view)
    return models.buyer_ids(spark, view)


def filter_equals(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the buyer-id model equal to the busiest account id."""
    return models.filter_equals(union_all_cte(spark, root), "id", models.DEFAULT_BUYER)


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the buyer-id model with a non-null id."""
    return models.filter_not_null(union_all_cte(spark, root), "id")


def sql_models_build(spark: SparkSession, root: str) -> DataFrame:
    """Build both SQL models and report their unique and not-null test failures."""
    return models.build_models(
        spark, read_docs(spark, root, "carts"), prefix=f"m{_short(root)}_"
    )


def _short(root: str) -> str:
    return short_hash(root)


# API responses and landed files


def _api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages", schemas.API_PAGES_DDL)


def ingest_api_envelope(spark: SparkSession, root: str) -> DataFrame:
    """One row per record element of every usable API response."""
    return api.ingest_envelopes(_api_pages(spark, root))


def rejected_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """API responses that yield no records, with the reason."""
    return api.rejected_responses(_api_pages(spark, root))


def api_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the latest record per entity and id from the API responses; quarantine the rest."""
    return landing.api_to_landing(spark, _api_pages(spark, root), _lake(spark, root).root)


def landing_files_to_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed files with the id read from the record; the others go to quarantine."""
    landed = read_table(spark, root, "landed_files", schemas.LANDED_FILES_DDL)
    files.quarantined_files(landed).write.mode("overwrite").parquet(
        f"{_lake(spark, root).root}/quarantine/landed_files"
    )
    return files.records_from_files(landed)


def landed_files_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed JSON files of both layouts into the seven bronze tables; rows per table."""
    landed = read_table(spark, root, "landed_files", schemas.LANDED_FILES_DDL)
    lake = _side_lake(spark, root, "files")
    files.quarantined_files(landed).write.mode("overwrite").parquet(f"{lake.root}/quarantine/landed_files")
    latest = files.latest_files(landed)
    docs = {entity: files.typed_records(latest, entity) for entity in stages.ENTITIES}
    return stages.landing_to_bronze(spark, docs, lake).select("table_name", "row_count")


def api_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Take the API responses through landed JSON, bronze and silver to the star schema; rows per table."""
    lake = _side_lake(spark, root, "api")
    landing.api_to_landing(spark, _api_pages(spark, root), lake.root)
    docs = landing.read_landed(spark, lake.root)
    layers = stages.landing_to_gold(spark, docs, lake, resume=False)
    landed = landing.landed_counts(spark, lake.root)
    return landed.select(
        F.lit("landing").alias("layer"), F.col("entity").alias("table_name"), F.col("records").alias("row_count")
    ).unionByName(layers)


def append_silver_orders(
    spark: SparkSession, root: str, cutoff: str = "2026-04-01T00:00:00Z"
) -> DataFrame:
    """Order lines of two loads of carts, landed up to ``cutoff`` and after it, appended to one table."""
    landed = read_docs(spark, root, "carts")
    catalogue = Layers(spark, root).bronze["bronze_products"]
    early = F.col("landed_at") <= F.lit(cutoff).cast("timestamp")
    path = f"{_lake(spark, root).root}/appended/{uuid4().hex}"
    for load in (landed.where(early), landed.where(~early)):
        append(silver.orders_from_carts(current_records(load), catalogue), path)
    return spark.read.parquet(path)


def _side_lake(spark: SparkSession, root: str, source: str) -> stages.Lake:
    """A lake of its own for tables built from another source than the landed documents."""
    return stages.Lake(f"{_lake(spark, root).root}_{source}", database=f"shoplake_{short_hash(root)}_{source}")


# Streaming jobs: the landed table is replayed as a stream of its files


def _stream_root(spark: SparkSession, root: str) -> str:
    return _lake(spark, root).root


def _buckets(spark: SparkSession) -> int:
    return default_buckets(spark)


def _doc_stream(spark: SparkSession, root: str, entity: str) -> DataFrame:
    path = table_path(root, schemas.DOC_TABLES[entity])
    return feeds.read_stream(spark, path, schemas.doc_ddl(entity))


def streaming_latest_carts(spark: SparkSession, root: str) -> DataFrame:
    """Current cart headers kept from the stream of landed cart documents."""
    return feeds.latest_carts(spark, _doc_stream(spark, root, "carts"), _stream_root(spark, root),
                              _buckets(spark))


def streaming_cart_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bronze cart lines kept current from the cart document stream."""
    return feeds.cart_lines(spark, _doc_stream(spark, root, "carts"), _stream_root(spark, root),
                            _buckets(spark))


def streaming_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category kept current from the cart stream."""
    catalogue = feeds.current_catalogue(read_docs(spark, root, "products"))
    return feeds.revenue_by_category(
        spark, _doc_stream(spark, root, "carts"), catalogue, _stream_root(spark, root),
        _buckets(spark),
    )


def streaming_daily_net(spark: SparkSession, root: str) -> DataFrame:
    """Daily net revenue updated as order dates and corrections stream in."""
    dates = feeds.read_stream(spark, table_path(root, "order_dates"), schemas.ORDER_DATES_DDL)
    return feeds.daily_net(spark, dates, Layers(spark, root).fact_orders,
                           _stream_root(spark, root), _buckets(spark))


def streaming_api_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keyed landing store fed by the stream of API responses."""
    pages = feeds.read_stream(spark, table_path(root, "api_pages"), schemas.API_PAGES_DDL)
    return feeds.api_ingest(spark, pages, _stream_root(spark, root), _buckets(spark))


def streaming_api_failures(spark: SparkSession, root: str) -> DataFrame:
    """Responses and failures of the shop API per hour and entity, from the stream of responses."""
    pages = feeds.read_stream(spark, table_path(root, "api_pages"), schemas.API_PAGES_DDL)
    return feeds.api_failures(spark, pages, _stream_root(spark, root))


def streaming_quiet_carts(spark: SparkSession, root: str) -> DataFrame:
    """Carts left unchanged for a week, from the stream of landed carts."""
    return feeds.quiet_carts(spark, _doc_stream(spark, root, "carts"), _stream_root(spark, root))

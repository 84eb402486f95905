"""Data-quality checks over landing records and published tables.

Each check returns a small report DataFrame. The offending values, row keys or record
ids come from ``duplicate_values``, ``null_keys`` and ``validation_quarantine``, so a
failure can be written to a results table and traced without rerunning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import cents, field, iso_timestamp, unpadded_date

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Per ``(table, column)``: non-null values occurring more than once, and their rows."""
    reports = []
    for table, column in columns:
        dup = (
            tables[table].where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        reports.append(dup.agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("duplicated_values"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        ))
    return _union(reports).withColumn("passed", F.col("duplicated_values") == 0)


def fail_on_failure(report: DataFrame, what: str) -> DataFrame:
    """``report`` unchanged, except that reading a row whose ``passed`` is false fails.

    Use it to stop a run on any failed check: the failure names the table and column.
    """
    failure = F.raise_error(F.concat(
        F.lit(f"{what} failed for "), F.col("table_name"), F.lit("."), F.col("column_name")
    ))
    return report.withColumn(
        "passed", F.when(F.col("passed"), F.lit(True)).otherwise(failure.cast("boolean"))
    )


def duplicate_values(table: DataFrame, column: str) -> DataFrame:
    """The duplicated non-null values of one column with their counts, for a results table."""
    return (
        table.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def null_keys(table: DataFrame, table_name: str, column: str, keys: Sequence[str]) -> DataFrame:
    """Keys (as text) of the rows where ``column`` is null, for a results table."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return table.where(F.col(column).isNull()).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        key.alias("row_key"),
    )


def check_not_null(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Per ``(table, column)``: rows where the column is null and all rows of the table.

    All columns of one table are counted in a single pass.
    """
    by_table: dict[str, list[str]] = {}
    for table, column in columns:
        by_table.setdefault(table, []).append(column)
    reports = []
    for table, cols in by_table.items():
        counts = tables[table].agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
        )
        stacked = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_rows"))
            for i, c in enumerate(cols)
        ])
        reports.append(counts.select(F.explode(stacked).alias("_c"), "_rows").select(
            F.lit(table).alias("table_name"),
            F.col("_c.column_name").alias("column_name"),
            F.col("_c.null_rows").cast("bigint").alias("null_rows"),
            F.col("_rows").alias("row_count"),
        ))
    return _union(reports).withColumn("passed", F.col("null_rows") == 0)


def landing_row_counts(raw: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity: raw landed rows, current records and (carts, products) array elements.

    Each count is a one-row aggregate tagged with its entity; the rows are brought
    together by a union and a group-by on the entity.
    """
    elements = {"carts": "products", "products": "reviews"}
    none = F.lit(None).cast("bigint")
    parts = []
    for entity in ("carts", "products", "users"):
        parts.append(raw[entity].agg(
            F.lit(entity).alias("entity"), F.count(F.lit(1)).alias("raw_rows"),
            none.alias("current_records"), none.alias("line_or_review_elements"),
        ))
        arr = elements.get(entity)
        nested = (
            F.coalesce(F.sum(F.coalesce(F.size(arr), F.lit(0))), F.lit(0)).cast("bigint")
            if arr else none
        )
        parts.append(current[entity].agg(
            F.lit(entity).alias("entity"), none.alias("raw_rows"),
            F.count(F.lit(1)).alias("current_records"), nested.alias("line_or_review_elements"),
        ))
    return _union(parts).groupBy("entity").agg(
        F.max("raw_rows").alias("raw_rows"),
        F.max("current_records").alias("current_records"),
        F.max("line_or_review_elements").alias("line_or_review_elements"),
    )


def _outside_int(c) -> F.Column:
    return (c < INT_MIN) | (c > INT_MAX)


def validation_flags(carts: DataFrame, products: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Offending records or elements per check, as ``(entity, id)`` rows.

    The flags are the values the bronze layer cannot type: they become nulls there.
    """
    lines = F.coalesce(F.col("products"), F.array())
    line_units = F.aggregate(
        lines, F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("bigint")),
    )
    review_dates = F.filter(
        F.coalesce(F.col("reviews"), F.array()),
        lambda r: r["date"].isNotNull() & iso_timestamp(r["date"]).isNull(),
    )
    line_ids = F.filter(lines, lambda x: _outside_int(x["id"]))
    flags = {
        "cart_null_user": ("carts", carts.where(F.col("userId").isNull())),
        "cart_null_lines": ("carts", carts.where(F.col("products").isNull())),
        "cart_empty_lines": ("carts", carts.where(F.size("products") == 0)),
        "cart_header_mismatch": ("carts", carts.where(
            F.col("products").isNotNull() & (
                ~F.col("totalProducts").eqNullSafe(F.size("products").cast("bigint"))
                | ~F.col("totalQuantity").eqNullSafe(line_units)
            )
        )),
        "product_bad_created_at": ("products", products.where(
            field("meta.createdAt").isNotNull() & iso_timestamp(field("meta.createdAt")).isNull()
        )),
        "product_bad_review_date": (
            "products",
            products.select("id", F.explode(review_dates).alias("_r")),
        ),
        "user_bad_birth_date": ("users", users.where(
            F.col("birthDate").isNotNull() & unpadded_date("birthDate").isNull()
        )),
        "user_empty_email": ("users", users.where(
            F.regexp_replace("email", r"^\s+|\s+$", "") == ""
        )),
    }
    out = {name: df.select(F.lit(entity).alias("entity"), "id") for name, (entity, df) in flags.items()}
    out["id_out_of_int_range"] = _union([
        carts.where(_outside_int(F.col("id")) | _outside_int(F.col("userId")))
        .select(F.lit("carts").alias("entity"), "id"),
        carts.select("id", F.explode(line_ids).alias("_l")).select(F.lit("carts").alias("entity"), "id"),
        products.where(_outside_int(F.col("id"))).select(F.lit("products").alias("entity"), "id"),
        users.where(_outside_int(F.col("id"))).select(F.lit("users").alias("entity"), "id"),
    ])
    return out


def validation_quarantine(flags: Mapping[str, DataFrame]) -> DataFrame:
    """Offending record ids per check, for a quarantine table."""
    return _union([
        df.select(F.lit(name).alias("check_name"), "entity", "id") for name, df in flags.items()
    ])


def landing_validation_report(flags: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: its name, the entity checked and the number of offenders."""
    entity_of = {
        "id_out_of_int_range": "all",
    }
    reports = []
    for name, df in flags.items():
        entity = entity_of.get(name) or name.split("_")[0] + "s"
        reports.append(df.agg(
            F.lit(name).alias("check_name"), F.lit(entity).alias("entity"),
            F.count(F.lit(1)).alias("offending"),
        ))
    return _union(reports)


def cart_total_reconciliation(carts: DataFrame) -> DataFrame:
    """Current carts whose header totals disagree with the sums of their lines."""
    zero = F.lit(0).cast("bigint")

    def summed(fn):
        return F.aggregate(F.col("products"), zero, lambda acc, x: acc + F.coalesce(fn(x), zero))

    sums = carts.where(F.col("products").isNotNull()).select(
        F.col("id").alias("cart_id"),
        F.size("products").cast("bigint").alias("line_count"),
        F.col("totalProducts").alias("header_products"),
        summed(lambda x: x["quantity"]).alias("line_units"),
        F.col("totalQuantity").alias("header_quantity"),
        summed(lambda x: cents(x["total"])).alias("line_total_cents"),
        cents("total").alias("header_total_cents"),
        summed(lambda x: cents(x["discountedTotal"])).alias("line_net_cents"),
        cents("discountedTotal").alias("header_net_cents"),
    )
    differ = (
        ~F.col("line_count").eqNullSafe(F.col("header_products"))
        | ~F.col("line_units").eqNullSafe(F.col("header_quantity"))
        | ~F.col("line_total_cents").eqNullSafe(F.col("header_total_cents"))
        | ~F.col("line_net_cents").eqNullSafe(F.col("header_net_cents"))
    )
    return sums.where(differ)


def orphan_references(carts: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Line product ids missing from the catalogue and buyer ids missing from the users.

    One pass over the carts: every line (and every empty cart, once) yields a product
    key and a user key, both counted by a single grouped aggregate that is partial
    before the shuffle, so a hot product or account reaches the anti-join once. Empty
    carts count for their buyer's carts but add no lines.
    """
    lines = carts.select(
        F.col("id").alias("cart_id"), "userId", F.posexplode_outer("products.id").alias("line", "pid")
    )
    keys = lines.select(
        "cart_id", "line",
        F.explode(F.array(
            F.struct(F.lit("product").alias("kind"), F.col("pid").alias("key")),
            F.struct(F.lit("user").alias("kind"), F.col("userId").alias("key")),
        )).alias("_k"),
    ).select("cart_id", "line", "_k.kind", "_k.key").where(F.col("key").isNotNull())
    counted = keys.groupBy("kind", "key").agg(
        F.count("line").alias("lines"), F.countDistinct("cart_id").alias("carts")
    )
    known = products.select(F.lit("product").alias("kind"), F.col("id").alias("key")).unionByName(
        users.select(F.lit("user").alias("kind"), F.col("id").alias("key"))
    )
    return counted.join(known, ["kind", "key"], "left_anti").select(
        "kind", F.col("key").alias("missing_id"), "lines", "carts"
    )


def duplicate_cart_lines(carts: DataFrame) -> DataFrame:
    """Groups of identical line elements (all eight fields, nulls equal) within a cart.

    Grouping by the whole line struct treats nulls as equal, as grouping always does.
    """
    lines = carts.select(F.col("id").alias("cart_id"), F.explode("products").alias("line"))
    return (
        lines.groupBy("cart_id", "line").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            "cart_id", F.col("line.id").alias("product_id"), "copies",
            F.col("line.quantity").alias("quantity"),
        )
    )


def gold_referential_integrity(
    facts: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Fact rows, and distinct keys, with no matching dimension row; null keys count.

    The fact is read once: rows are counted per (product, user) pair, and both checks
    sum that one aggregate, whose shuffle Spark reuses for the two branches.
    """
    pairs = facts.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("rows"))

    def check(name: str, key: str, dim: DataFrame) -> DataFrame:
        per_key = pairs.groupBy(key).agg(F.sum("rows").alias("rows"))
        absent = per_key.join(dim.select(key), key, "left_anti")
        return absent.agg(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
    return check("product", "product_id", products).unionByName(check("user", "user_id", users))


# Clear-text personal identifiers of a landed user record, as source paths.
PERSONAL_IDENTIFIERS = [
    "email", "phone", "ip", "macAddress", "ssn", "ein", "userAgent", "crypto.wallet",
    "password", "bank.cardNumber",
]


def pii_leak_check(user_docs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): distinct clear-text identifiers found among its values.

    Every string column of each table is unpivoted and deduplicated before the join, so
    frequent values (a gender, a country) reach the join once per task.
    """
    idents = user_docs.select(
        F.explode(F.array(*[field(p) for p in PERSONAL_IDENTIFIERS])).alias("value")
    ).where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    values = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])
        values.append(df.select(F.explode(pairs).alias("_p")).select(
            F.lit(name).alias("table_name"),
            F.col("_p.c").alias("column_name"),
            F.col("_p.v").alias("value"),
        ).where(F.col("value").isNotNull()).distinct())
    found = _union(values).join(idents, "value", "left_semi")
    return found.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("leaked_values")
    )


def line_price_drift(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalogue product: cart lines priced differently from the current catalogue.

    Cart lines carry the price the shop showed when the cart was made; the catalogue
    holds today's price. Lines are first counted per (product, line price), so a
    product on many lines reaches the catalogue join once per distinct price and task.
    Output per product with lines: lines, drifted_lines (line price differs from the
    catalogue price, a null on one side only counting as different), the lowest and
    highest line price, and the catalogue price.
    """
    per_price = lines.where(F.col("product_id").isNotNull()).groupBy("product_id", "price").agg(
        F.count(F.lit(1)).alias("n")
    )
    catalogue = products.select("product_id", F.col("price").alias("catalogue_price"))
    joined = per_price.join(catalogue, "product_id", "inner")
    drifted = ~F.col("price").eqNullSafe(F.col("catalogue_price"))
    return joined.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(drifted, F.col("n"))), F.lit(0)).cast("bigint").alias("drifted_lines"),
        F.min("price").alias("min_line_price"),
        F.max("price").alias("max_line_price"),
        F.first("catalogue_price").alias("catalogue_price"),
    )


def cart_discount_anomalies(carts_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Carts with lines whose discount percentage does not explain their discounted total.

    Amounts are whole cents, percentages whole hundredths. A line is anomalous if its total less
    the percentage misses the discounted total by more than a cent; lines lacking one of the
    three are not. Everything is computed inside the cart's own row, so nothing is shuffled.
    """
    frames = []
    for source, carts in carts_by_source.items():
        gap = F.transform(  # in ten-thousandths of a cent, exact
            "products",
            lambda line: F.abs(
                cents(line["total"]) * (10_000 - cents(line["discountPercentage"]))
                - cents(line["discountedTotal"]) * 10_000
            ),
        )
        frames.append(carts.select(
            F.lit(source).alias("source"), F.col("id").alias("cart_id"), F.col("userId").alias("user_id"),
            F.size("products").cast("bigint").alias("lines"),
            F.filter(gap, lambda g: g > 10_000).alias("_gaps"),
        ).where(F.size("_gaps") > 0))
    return _union(frames).select(
        "source", "cart_id", "user_id", "lines",
        F.size("_gaps").cast("bigint").alias("anomalous_lines"),
        (F.array_max("_gaps") / 10_000).alias("largest_gap"),
    )


def stale_catalogue_titles(carts_by_source: Mapping[str, DataFrame], products: DataFrame) -> DataFrame:
    """Per product, the cart lines whose title is not exactly the catalogue's.

    Lines are counted per product and title, and carts per product and range of titles, before
    they meet the catalogue, so a product on very many lines reaches the join as a few rows.
    """
    lines = _union([
        carts.select(F.lit(source).alias("source"), F.col("id").alias("cart_id"), F.inline("products"))
        .select("source", "cart_id", F.col("id").alias("product_id"), "title")
        for source, carts in carts_by_source.items()
    ]).where(F.col("product_id").isNotNull())
    catalogue = products.select(F.col("id").alias("product_id"), F.col("title").alias("catalogue_title"))

    def stale(title: str) -> Column:
        return F.coalesce(F.col(title) != F.col("catalogue_title"), F.lit(False))

    per_title = lines.groupBy("product_id", "title").agg(F.count(F.lit(1)).alias("n"))
    titles = per_title.join(catalogue, "product_id").groupBy("product_id", "catalogue_title").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(stale("title"), F.col("n"))).alias("stale_lines"),
        F.count_if(stale("title")).alias("stale_titles"),
    ).where(F.col("stale_lines") > 0)
    # A cart has a stale line exactly if its least or greatest title differs from the catalogue's.
    per_cart = lines.groupBy("product_id", "source", "cart_id").agg(
        F.min("title").alias("low"), F.max("title").alias("high")
    )
    per_range = per_cart.groupBy("product_id", "low", "high").agg(F.count(F.lit(1)).alias("n"))
    carts = per_range.join(catalogue, "product_id").where(stale("low") | stale("high")) \
        .groupBy("product_id").agg(F.sum("n").alias("carts"))
    return titles.join(carts, "product_id").select(
        "product_id", "catalogue_title", "lines", "stale_lines", "stale_titles", "carts"
    )

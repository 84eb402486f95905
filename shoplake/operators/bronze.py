"""Bronze layer: current landing records flattened and typed into seven tables.

Every function is a projection (plus one ``explode``) over the current records of one
entity, so none of them shuffles: the seven tables of a load cost one pass per entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import (
    bracket_list,
    conform,
    digest,
    element,
    field,
    iso_timestamp,
    unpadded_date,
)

# User fields replaced by their SHA-256 digest, as (output column, source path).
MASKED_USER_FIELDS = [
    ("email_address", "email"),
    ("phone_number", "phone"),
    ("ip_address", "ip"),
    ("mac_address", "macAddress"),
    ("ssn", "ssn"),
    ("ein", "ein"),
    ("user_agent", "userAgent"),
]
MASKED_WALLET = ("crypto_wallet_hash", "crypto.wallet")


def cart_header(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per cart with its ids and the four totals exactly as sent.

    ``keep`` names input columns passed through unchanged at the end (every builder
    here takes it), for example a storage bucket.
    """
    return conform(carts, [
        ("cart_id", "id", "int"),
        ("user_id", "userId", "int"),
        ("total", "total", "double"),
        ("discountedTotal", "discountedTotal", "double"),
        ("totalProducts", "totalProducts", "int"),
        ("totalQuantity", "totalQuantity", "int"),
        *_kept(keep),
    ])


def _kept(keep: Sequence[str]) -> list[tuple[str, str, None]]:
    return [(k, k, None) for k in keep]


CART_ITEM_FIELDS = [
    ("product_id", "id", "int"),
    ("title", "title", "string"),
    ("price", "price", "double"),
    ("quantity", "quantity", "int"),
    ("line_total", "total", "double"),
    ("discounted_total", "discountedTotal", "double"),
    ("discount_pct", "discountPercentage", "double"),
]


def cart_lines(
    carts: DataFrame, carry: Sequence[tuple[str, str, str]] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """One row per line element with the cart and user ids, plus any ``carry`` columns.

    ``carry`` holds extra ``(name, source, type)`` header columns to repeat on each line.
    Null and empty arrays give no rows; identical elements give identical rows.
    """
    exploded = carts.select(
        "id", "userId", *[src for _, src, _ in carry], *keep, F.explode("products").alias("_line")
    )
    return conform(exploded, [
        ("cart_id", "id", "int"),
        ("user_id", "userId", "int"),
        *carry,
        *[(name, f"_line.{src}", t) for name, src, t in CART_ITEM_FIELDS],
        *_kept(keep),
    ])


def cart_items(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line element of each cart, carrying the cart and user ids."""
    return cart_lines(carts, keep=keep)


def products(docs: DataFrame, strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One flat row per product; ``strict`` fails on an unparseable meta timestamp."""
    return conform(docs, [
        ("product_id", "id", "int"),
        ("title", "title", None),
        ("category", "category", None),
        ("price", "price", "double"),
        ("discount_percentage", "discountPercentage", "double"),
        ("product_rating", "rating", "double"),
        ("quantity_in_stock", "stock", "int"),
        ("tag_1", element("tags", 0), None),
        ("tag_2", element("tags", 1), None),
        ("brand", "brand", None),
        ("product_sku", "sku", None),
        ("weight", "weight", "double"),
        ("product_width", field("dimensions.width"), "double"),
        ("product_height", field("dimensions.height"), "double"),
        ("product_depth", field("dimensions.depth"), "double"),
        ("warranty_information", "warrantyInformation", None),
        ("shipping_information", "shippingInformation", None),
        ("availability_status", "availabilityStatus", None),
        ("return_policy", "returnPolicy", None),
        ("minimum_order_quantity", "minimumOrderQuantity", "int"),
        ("created_at", iso_timestamp(field("meta.createdAt"), strict), None),
        ("updated_at", iso_timestamp(field("meta.updatedAt"), strict), None),
        ("bar_code", field("meta.barcode"), None),
        ("qr_code", field("meta.qrCode"), None),
        ("product_image", bracket_list("images"), None),
        ("product_thumbnail", "thumbnail", None),
        *_kept(keep),
    ])


def reviews(docs: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """One row per review element, name and email as given; ``strict`` fails on an unparseable date."""
    exploded = docs.select("id", *keep, F.explode("reviews").alias("_r"))
    return conform(exploded, [
        ("product_id", "id", "int"),
        ("product_rating", "_r.rating", "int"),
        ("comment", "_r.comment", None),
        ("review_date", iso_timestamp(field("_r.date"), strict), None),
        ("reviewer_name", "_r.reviewerName", None),
        ("reviewer_email", "_r.reviewerEmail", None),
        *_kept(keep),
    ])


def users(
    docs: DataFrame,
    salt: str | None = None,
    extra_masked: Sequence[tuple[str, str]] = (),
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per user with personal identifiers replaced by SHA-256 digests.

    Password, bank, address and company are not carried. ``salt`` and ``extra_masked``
    (more ``(output, source path)`` pairs, appended at the end) are off by default.
    """
    masked = [(name, digest(field(src), salt), None) for name, src in MASKED_USER_FIELDS]
    wallet_name, wallet_src = MASKED_WALLET
    return conform(docs, [
        ("user_id", "id", "int"),
        ("first_name", "firstName", None),
        ("last_name", "lastName", None),
        ("maiden_name", "maidenName", None),
        ("age", "age", "int"),
        ("gender", "gender", None),
        ("user_name", "username", None),
        ("role", "role", None),
        ("birth_date", unpadded_date("birthDate", strict), None),
        ("image", "image", None),
        *masked,
        ("blood_group", "bloodGroup", None),
        ("height", "height", "double"),
        ("weight", "weight", "double"),
        ("eye_color", "eyeColor", None),
        ("hair_color", field("hair.color"), None),
        ("hair_type", field("hair.type"), None),
        ("university", "university", None),
        ("crypto_coin", field("crypto.coin"), None),
        (wallet_name, digest(field(wallet_src), salt), None),
        ("crypto_network", field("crypto.network"), None),
        *[(name, digest(field(src), salt), None) for name, src in extra_masked],
        *_kept(keep),
    ])


def user_companies(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per user with company name, job title and company city."""
    return conform(docs, [
        ("user_id", "id", "bigint"),
        ("company_name", field("company.name"), None),
        ("job_title", field("company.title"), None),
        ("city", field("company.address.city"), None),
        *_kept(keep),
    ])


def user_locations(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per user with home city, country and coordinates."""
    return conform(docs, [
        ("user_id", "id", "bigint"),
        ("city", field("address.city"), None),
        ("country", field("address.country"), None),
        ("lat", field("address.coordinates.lat"), "double"),
        ("lng", field("address.coordinates.lng"), "double"),
        *_kept(keep),
    ])


# The entity each bronze table is built from.
TABLE_ENTITY = {
    "bronze_cart_header": "carts",
    "bronze_cart_items": "carts",
    "bronze_products": "products",
    "bronze_reviews": "products",
    "bronze_users": "users",
    "bronze_user_companies": "users",
    "bronze_user_locations": "users",
}


def _with_checked_ids(current: DataFrame) -> DataFrame:
    """Fails on rows whose own, buyer's or lines' product ids do not fit 32 bits."""

    def wide(c: Column) -> Column:
        return F.coalesce(~c.between(-(2**31), 2**31 - 1), F.lit(False))

    bad = wide(F.col("id"))
    if "userId" in current.columns:
        bad = bad | wide(F.col("userId"))
        bad = bad | F.coalesce(F.exists("products.id", wide), F.lit(False))
    failure = F.raise_error(F.concat(F.lit("id beyond 32 bits in record "), F.col("id").cast("string")))
    return current.withColumn("id", F.when(bad, failure.cast("bigint")).otherwise(F.col("id")))


def build_table(name: str, current: DataFrame, keep: Sequence[str] = (), **options) -> DataFrame:
    """One bronze table from the current records of its entity.

    With ``strict`` a value that does not fit its column fails the query: dates, and ids that
    need more than 32 bits.
    """
    strict = options.get("strict", False)
    if strict:
        current = _with_checked_ids(current)
    if name == "bronze_cart_header":
        return cart_header(current, keep)
    if name == "bronze_cart_items":
        return cart_items(current, keep)
    if name == "bronze_products":
        return products(current, strict=strict, keep=keep)
    if name == "bronze_reviews":
        return reviews(current, keep, strict)
    if name == "bronze_users":
        return users(
            current,
            salt=options.get("salt"),
            extra_masked=options.get("extra_masked", ()),
            strict=strict,
            keep=keep,
        )
    if name == "bronze_user_companies":
        return user_companies(current, keep)
    if name == "bronze_user_locations":
        return user_locations(current, keep)
    raise ValueError(f"unknown bronze table {name!r}")


def build(carts: DataFrame, products_: DataFrame, users_: DataFrame, **options) -> dict[str, DataFrame]:
    """The seven bronze tables from the current records of the three entities."""
    current = {"carts": carts, "products": products_, "users": users_}
    return {
        name: build_table(name, current[entity], **options)
        for name, entity in TABLE_ENTITY.items()
    }

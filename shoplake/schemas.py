"""Declared schemas of the landing documents and the published tables.

Landing data is read against these schemas instead of being inferred: inference costs a
full pass over the input, and a batch in which no record carries an optional field (for
example ``brand``) would otherwise lose that column and break every later step.
"""

from __future__ import annotations

from pyspark.sql import types as T

_COORDS = "struct<lat: double, lng: double>"
_ADDRESS = (
    "struct<address: string, city: string, state: string, stateCode: string, "
    f"postalCode: string, coordinates: {_COORDS}, country: string>"
)

CART_LINE_DDL = (
    "struct<id: bigint, title: string, price: double, quantity: bigint, total: double, "
    "discountPercentage: double, discountedTotal: double, thumbnail: string>"
)

CART_DDL = (
    f"id bigint, products array<{CART_LINE_DDL}>, total double, discountedTotal double, "
    "userId bigint, totalProducts bigint, totalQuantity bigint"
)

REVIEW_DDL = (
    "struct<rating: bigint, comment: string, date: string, reviewerName: string, "
    "reviewerEmail: string>"
)

PRODUCT_DDL = (
    "id bigint, title string, description string, category string, price double, "
    "discountPercentage double, rating double, stock bigint, tags array<string>, "
    "brand string, sku string, weight double, "
    "dimensions struct<width: double, height: double, depth: double>, "
    "warrantyInformation string, shippingInformation string, availabilityStatus string, "
    f"reviews array<{REVIEW_DDL}>, returnPolicy string, minimumOrderQuantity bigint, "
    "meta struct<createdAt: string, updatedAt: string, barcode: string, qrCode: string>, "
    "images array<string>, thumbnail string"
)

USER_DDL = (
    "id bigint, firstName string, lastName string, maidenName string, age bigint, "
    "gender string, email string, phone string, username string, password string, "
    "birthDate string, image string, bloodGroup string, height double, weight double, "
    "eyeColor string, hair struct<color: string, type: string>, ip string, "
    f"address {_ADDRESS}, macAddress string, university string, "
    "bank struct<cardExpire: string, cardNumber: string, cardType: string, "
    "currency: string, iban: string>, "
    f"company struct<department: string, name: string, title: string, address: {_ADDRESS}>, "
    "ein string, ssn string, userAgent string, "
    "crypto struct<coin: string, wallet: string, network: string>, role string"
)

# Landed documents carry the arrival time next to the record itself.
LANDED_AT_DDL = "landed_at timestamp"

ENTITY_DDL = {"carts": CART_DDL, "products": PRODUCT_DDL, "users": USER_DDL}

DOC_TABLES = {"carts": "cart_docs", "products": "product_docs", "users": "user_docs"}


def record_schema(entity: str) -> T.StructType:
    """Schema of one record of ``entity`` ('carts', 'products' or 'users')."""
    return T.StructType.fromDDL(ENTITY_DDL[entity])


def doc_ddl(entity: str) -> str:
    """DDL of a landed document table: the record plus ``landed_at``."""
    return f"{ENTITY_DDL[entity]}, {LANDED_AT_DDL}"


API_PAGES_DDL = (
    "response_id bigint, entity string, request_url string, status int, "
    "fetched_at timestamp, body string"
)
LANDED_FILES_DDL = "path string, entity string, modified_at timestamp, content string"
SITE_REVIEWS_DDL = (
    "review_id bigint, product_id bigint, rating bigint, comment string, email string, reviewed_at timestamp"
)
ORDER_DATES_DDL = "cart_id bigint, order_date timestamp, recorded_at timestamp"


# Column lists of the published tables, in output order.

BRONZE_COLUMNS = {
    "bronze_cart_header": [
        "cart_id", "user_id", "total", "discountedTotal", "totalProducts", "totalQuantity",
    ],
    "bronze_cart_items": [
        "cart_id", "user_id", "product_id", "title", "price", "quantity", "line_total",
        "discounted_total", "discount_pct",
    ],
    "bronze_products": [
        "product_id", "title", "category", "price", "discount_percentage", "product_rating",
        "quantity_in_stock", "tag_1", "tag_2", "brand", "product_sku", "weight",
        "product_width", "product_height", "product_depth", "warranty_information",
        "shipping_information", "availability_status", "return_policy",
        "minimum_order_quantity", "created_at", "updated_at", "bar_code", "qr_code",
        "product_image", "product_thumbnail",
    ],
    "bronze_reviews": [
        "product_id", "product_rating", "comment", "review_date", "reviewer_name",
        "reviewer_email",
    ],
    "bronze_users": [
        "user_id", "first_name", "last_name", "maiden_name", "age", "gender", "user_name",
        "role", "birth_date", "image", "email_address", "phone_number", "ip_address",
        "mac_address", "ssn", "ein", "user_agent", "blood_group", "height", "weight",
        "eye_color", "hair_color", "hair_type", "university", "crypto_coin",
        "crypto_wallet_hash", "crypto_network",
    ],
    "bronze_user_companies": ["user_id", "company_name", "job_title", "city"],
    "bronze_user_locations": ["user_id", "city", "country", "lat", "lng"],
}

BRONZE_TABLES = list(BRONZE_COLUMNS)
SILVER_TABLES = ["silver_user_profiles", "silver_products", "silver_orders"]
GOLD_TABLES = ["dim_users", "dim_products", "fact_orders", "fact_sales"]

# Bronze tables are stored per load date under this partition column.
RUN_DATE = "run_date"

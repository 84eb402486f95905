"""Hand-built records for the awkward cases each layer must get right.

All names, emails and other values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import analytics, bronze, gold, quality, silver
from shoplake.plans import models
from shoplake.sources import api, files
from shoplake.sources.tables import current_records

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)
T1 = dt.datetime(2026, 1, 2, 12, 0, 0)


def line(pid, qty=1, total=10.0, net=9.0):
    return (pid, f"item {pid}", 10.0, qty, total, 10.0, net, "thumb")


def carts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.doc_ddl("carts"))


def product(pid, reviews=None, tags=None, brand="acme", images=None, created="2025-01-01T00:00:00.000Z"):
    return (pid, f"p{pid}", "long text", "cat", 5.0, 1.0, 4.5, 3, tags, brand, "sku", 1.0,
            (1.0, 2.0, 3.0), "w", "s", "In Stock", reviews, "r", 1,
            (created, created, "bar", "qr"), images, "thumb", T0)


def test_carts_lines_duplicates_and_unknown_products(spark):
    carts = carts_df(spark, [
        (1, [line(10), line(10), line(99)], 30.0, 27.0, 7, 3, 3, T0),
        (2, [], 0.0, 0.0, 7, 0, 0, T0),
        (3, None, None, None, 8, None, None, T0),
        (4, [line(10)], 10.0, 9.0, None, 1, 1, T0),
        (5, [line(10)], 10.0, 9.0, 7, 1, 1, T0),
        (5, [line(10, qty=2)], 20.0, 18.0, 7, 1, 2, T1),
        (3_000_000_000, [line(10)], 10.0, 9.0, 7, 1, 1, T0),
    ])
    current = current_records(carts)
    header = bronze.cart_header(current)
    items = bronze.cart_items(current)
    assert header.count() == 6
    assert header.where(F.col("cart_id").isNull()).count() == 1
    assert items.count() == 3 + 1 + 1 + 1
    products = bronze.products(spark.createDataFrame([product(10)], schemas.doc_ddl("products")))
    inner = silver.orders(header, items, products)
    left = silver.orders(header, items, products, how="left")
    fused = silver.orders_from_carts(current, products)
    assert sorted(map(tuple, inner.collect())) == sorted(map(tuple, fused.collect()))
    assert inner.count() == 3
    assert left.count() == 4
    assert left.where(F.col("category").isNull()).count() == 1
    assert inner.where("cart_id = 5").first()["quantity"] == 2
    sizes = {r["lines_in_cart"]: r["carts"] for r in analytics.basket_size_distribution(current).collect()}
    assert sizes == {3: 1, 0: 2, 1: 3}


def test_review_metrics_and_rated_products(spark):
    def r(stars):
        return (stars, "ok", "2025-06-01T10:00:00.000Z", "Ann", "ann@example.com")

    docs = spark.createDataFrame([
        product(1, reviews=[r(5), r(None), r(3)]),
        product(2, reviews=[r(None)]),
        product(3, reviews=[]),
        product(4, reviews=None),
    ], schemas.doc_ddl("products"))
    reviews = bronze.reviews(docs)
    metrics = {x["product_id"]: (x["avg_rating"], x["review_count"]) for x in silver.review_metrics(reviews).collect()}
    assert metrics == {1: (4.0, 2), 2: (None, 0)}
    rated = silver.rated_products(bronze.products(docs), silver.review_metrics(reviews))
    assert sorted(x["product_id"] for x in rated.collect()) == [1, 2]
    kept = silver.rated_products(bronze.products(docs), silver.review_metrics(reviews), how="left")
    assert {x["product_id"]: x["review_count"] for x in kept.collect()} == {1: 2, 2: 0, 3: 0, 4: 0}


def test_tags_images_and_timestamps(spark):
    docs = spark.createDataFrame([
        product(1, tags=[], images=["a", "b"]),
        product(2, tags=["x"], images=None, created="2025-13-41T99:00:00Z"),
        product(3, tags=["x", "y", "z"], images=[]),
    ], schemas.doc_ddl("products"))
    rows = {x["product_id"]: x for x in bronze.products(docs).collect()}
    assert (rows[1]["tag_1"], rows[1]["tag_2"], rows[1]["product_image"]) == (None, None, "[a, b]")
    assert (rows[2]["tag_1"], rows[2]["tag_2"], rows[2]["product_image"]) == ("x", None, None)
    assert (rows[3]["tag_2"], rows[3]["product_image"]) == ("y", "[]")
    assert rows[2]["created_at"] is None
    assert rows[1]["created_at"] == dt.datetime(2025, 1, 1)
    with pytest.raises(Exception):
        bronze.products(docs, strict=True).collect()


def _user(uid, email, last="Doe", birth="1990-1-2", company=("Dept", "Co", "Eng", None)):
    address = ("1 Main", "Springfield", "ST", "ST", "00000", (1.0, 2.0), "Nowhere")
    comp = None if company is None else (*company[:3], address)
    return (uid, "Jo", last, "", 30, "female", email, "555", "jo", "secret", birth, "img",
            "A+", 1.7, 60.0, "blue", ("brown", "wavy"), "10.0.0.1", address, "aa:bb",
            "Uni", ("01/30", "4111", "visa", "EUR", "DE00"), comp, "12-345", "123-45-6789",
            "agent", ("btc", "0xwallet", "main"), "user", T0)


def test_users_digests_dates_names_and_companies(spark):
    docs = spark.createDataFrame([
        _user(1, None), _user(2, ""), _user(3, "abc", last=None, birth="x", company=None),
    ], schemas.doc_ddl("users"))
    users = {x["user_id"]: x for x in bronze.users(docs).collect()}
    assert users[1]["email_address"] is None
    assert users[2]["email_address"] == hashlib.sha256(b"").hexdigest()
    assert users[3]["email_address"] == hashlib.sha256(b"abc").hexdigest()
    assert users[1]["birth_date"] == dt.date(1990, 1, 2) and users[3]["birth_date"] is None
    profiles = silver.user_profiles(
        bronze.users(docs), bronze.user_companies(docs), bronze.user_locations(docs)
    )
    assert profiles.count() == 3
    dims = {x["user_id"]: x for x in gold.dim_users(profiles).collect()}
    assert dims[1]["full_name"] == "Jo Doe" and dims[3]["full_name"] is None
    assert dims[3]["company_name"] is None
    leaks = quality.pii_leak_check(docs, {"bronze_users": bronze.users(docs)})
    assert leaks.count() == 0
    salted = bronze.users(docs, salt="pepper").where("user_id = 3").first()["email_address"]
    assert salted == hashlib.sha256(b"pepperabc").hexdigest()


def test_top_customers_ties_go_to_lower_user(spark):
    facts = spark.createDataFrame(
        [(1, 7, 1, 5.0), (2, 3, 1, 5.0), (3, 9, 1, 1.0)],
        "cart_id int, user_id int, product_id int, discounted_total double",
    )
    users = spark.createDataFrame([(3, "C"), (7, "S")], "user_id int, full_name string")
    top = analytics.top_customers(facts, users, k=2).collect()
    assert [(r["rank"], r["user_id"], r["full_name"]) for r in top] == [(1, 3, "C"), (2, 7, "S")]


def test_unique_and_not_null_checks_find_planted_faults(spark):
    first = spark.createDataFrame([(1,), (None,)], "id bigint")
    second = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id bigint")
    u1 = quality.check_unique({"m": first}, [("m", "id")]).first()
    n1 = quality.check_not_null({"m": first}, [("m", "id")]).first()
    assert (u1["duplicated_values"], n1["null_rows"]) == (0, 1)
    u2 = quality.check_unique({"m": second}, [("m", "id")]).first()
    n2 = quality.check_not_null({"m": second}, [("m", "id")]).first()
    assert (u2["duplicated_values"], u2["duplicate_rows"], n2["null_rows"]) == (1, 2, 2)


def test_sql_models_union_and_filters(spark):
    carts = carts_df(spark, [
        (1, [], 0.0, 0.0, 5, 0, 0, T0), (2, [], 0.0, 0.0, 5, 0, 0, T0),
        (3, [], 0.0, 0.0, None, 0, 0, T0),
    ])
    report = {(r["model"], r["test"]): r["failures"]
              for r in models.build_models(spark, carts, value=5, prefix="edge_").collect()}
    assert report == {
        ("first_model", "unique"): 1, ("first_model", "not_null"): 2,
        ("second_model", "unique"): 1, ("second_model", "not_null"): 0,
    }
    carts.createOrReplaceTempView("edge_carts")
    assert models.buyer_ids(spark, "edge_carts").count() == 4
    assert models.filter_equals(models.buyer_ids(spark, "edge_carts"), "id", None).count() == 0


def test_api_envelopes_positions_rejects_and_strict(spark):
    # Responses below are made up for the test, including the truncated one.
    pages = spark.createDataFrame([
        (1, "carts", "u", 200, T0, json.dumps({"carts": [{"id": 1}, {"id": "2"}, {"id": 1}], "total": 3})),
        (2, "carts", "u", 200, T1, '{"carts": [{"id": 1, "x": 2}'),
        (3, "users", "u", 500, T0, '{"message": "boom"}'),
        (4, "users", "u", 200, T0, '{"products": []}'),
        (5, "products", "u", 200, T0, '{"products": []}'),
    ], schemas.API_PAGES_DDL)
    rows = api.ingest_envelopes(pages).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"], r["id"]) for r in rows] == [(1, 0, 1), (1, 1, None), (1, 2, 1)]
    reasons = {r["response_id"]: r["reason"] for r in api.rejected_responses(pages).collect()}
    assert reasons == {2: "unparseable", 3: "status", 4: "no_array"}
    latest = api.latest_records(api.ingest_envelopes(pages)).collect()
    assert [(r["id"], r["position"]) for r in latest] == [(1, 2)]
    with pytest.raises(Exception):
        api.ingest_envelopes(pages, strict=True).collect()


def test_landed_files_layouts_and_quarantine(spark):
    record = {"id": 7, "products": [], "userId": 1, "extra": True}
    landed = spark.createDataFrame([
        ("landing/carts/cart_id=7.json", "carts", T0, json.dumps(record)),
        ("landing/carts/cart_id=7.json", "carts", T0, json.dumps(record, indent=2)),
        ("landing/carts/cart_id=8.json", "carts", T0, json.dumps(record)),
        ("landing/carts/cart_id=9.json", "carts", T0, json.dumps({"id": "9"})),
        ("landing/carts/cart_id=10.json", "carts", T0, ""),
        ("landing/carts/cart_id=11.json", "carts", T0, '{"id": 11, "pro'),
    ], schemas.LANDED_FILES_DDL)
    valid = files.records_from_files(landed).collect()
    assert sorted((r["id"], r["path_id_matches"]) for r in valid) == [(7, False), (7, True), (7, True)]
    reasons = sorted(r["reason"] for r in files.quarantined_files(landed).collect())
    assert reasons == ["bad_id", "empty", "unparseable"]
    typed = files.typed_records(landed, "carts")
    assert typed.count() == 3 and typed.first()["userId"] == 1
    with pytest.raises(Exception):
        files.records_from_files(landed, fail_fast=True).collect()


def test_failing_check_can_stop_the_run(spark):
    ids = spark.createDataFrame([(1,), (1,)], "id bigint")
    report = quality.check_unique({"m": ids}, [("m", "id")])
    assert report.first()["passed"] is False
    with pytest.raises(Exception):
        quality.fail_on_failure(report, "unique").collect()
    ok = quality.check_unique({"m": ids.limit(1)}, [("m", "id")])
    assert quality.fail_on_failure(ok, "unique").first()["passed"] is True


def test_verified_reviews_match_buyers_by_normalised_email(spark):
    def review(email):
        return (5, "ok", "2025-06-01T10:00:00.000Z", "Ann", email)

    docs = spark.createDataFrame([
        product(10, reviews=[review(" ANN@example.com"), review("bob@example.com"), review(None)]),
    ], schemas.doc_ddl("products"))
    users = spark.createDataFrame([_user(1, "ann@example.com "), _user(2, "bob@example.com")],
                                  schemas.doc_ddl("users"))
    facts = spark.createDataFrame([(1, 1, 10), (2, 1, 10), (3, 2, 99)],
                                  "cart_id int, user_id int, product_id int")
    row = analytics.verified_reviews(bronze.reviews(docs), users, facts).first()
    assert (row["product_id"], row["reviews"], row["verified"]) == (10, 3, 1)
    assert row["verified_share"] == pytest.approx(1 / 3)


def test_leak_check_finds_a_planted_clear_text_identifier(spark):
    docs = spark.createDataFrame([_user(1, "abc"), _user(2, "x@example.com")], schemas.doc_ddl("users"))
    # The first name column is overwritten with a clear-text email, made up for the test.
    leaky = bronze.users(docs).withColumn("first_name", F.lit("x@example.com"))
    rows = quality.pii_leak_check(docs, {"bronze_users": leaky}).collect()
    assert [(r["table_name"], r["column_name"], r["leaked_values"]) for r in rows] == [
        ("bronze_users", "first_name", 1)
    ]


def test_json_text_must_be_one_value(spark):
    bodies = ['{"carts": ["a", null, {"id": 1}]}', '{"carts": []} xx', '{"carts": []}{"carts": []}', '\n{"carts": [2]}\n']
    pages = spark.createDataFrame(
        [(i, "carts", "u", 200, T0, body) for i, body in enumerate(bodies)], schemas.API_PAGES_DDL
    )
    records = [(r.response_id, r.position, r.record) for r in api.ingest_envelopes(pages).collect()]
    assert sorted(records) == [(0, 0, '"a"'), (0, 1, "null"), (0, 2, '{"id":1}'), (3, 0, "2")]
    assert {(r.response_id, r.reason) for r in api.rejected_responses(pages).collect()} == {
        (1, "unparseable"), (2, "unparseable")}
    contents = {"a": '\n\t{"id": 1}\n', "b": '{"id": 2}{"id": 3}', "c": '{"id": 3} xx', "d": "[1]", "e": " \n"}
    landed = spark.createDataFrame([(p, "carts", T0, c) for p, c in contents.items()], schemas.LANDED_FILES_DDL)
    assert {(r.path, r.id, r.reason) for r in files.parse_files(landed).collect() if r.reason is None} == {("a", 1, None)}
    reasons = {r.path: r.reason for r in files.quarantined_files(landed).collect()}
    assert reasons == {"b": "unparseable", "c": "unparseable", "d": "not_object", "e": "empty"}


def test_records_keep_numbers_and_repeated_names_as_sent(spark):
    digits = "123456789012345678901234567890123456789012345"
    bodies = {
        1: '{"carts": [{"id": 5.0}, {"id": 6, "n": %s, "x": 0.10}]}' % digits,
        2: '{"carts": [{"id": 7, "a": 1, "a": 2},\n {"id": 8, "é": "ü😀"}, "t", null, 3]}',
        3: '{"carts": ["{}", [1.50], true]}',
        4: '{"carts": [{"id": 1}]}]',
        5: "{'carts': [{'id': 1}]}",
    }
    pages = spark.createDataFrame(
        [(i, "carts", "u", 200, T0, body) for i, body in bodies.items()], schemas.API_PAGES_DDL
    )
    got = {(r.response_id, r.position): (r.id, r.record) for r in api.ingest_envelopes(pages).collect()}
    assert got[1, 0] == (None, '{"id":5.0}') and got[1, 1][0] == 6 and digits in got[1, 1][1]
    assert got[2, 0] == (7, '{"id":7,"a":1,"a":2}') and json.loads(got[2, 1][1]) == {"id": 8, "é": "ü😀"}
    assert [got[2, n][1] for n in (2, 3, 4)] == ['"t"', "null", "3"]
    assert [json.loads(got[3, n][1]) for n in range(3)] == ["{}", [1.5], True]
    assert {r.response_id: r.reason for r in api.rejected_responses(pages).collect()} == dict.fromkeys((4, 5), "unparseable")
    landed = spark.createDataFrame([("p", "carts", T0, '{"id":1,"a":1,"a":2}')], schemas.LANDED_FILES_DDL)
    assert [r.id for r in files.records_from_files(landed).collect()] == [1]


def test_times_without_a_date_are_null_and_without_a_zone_utc(spark):
    from shoplake.functions import iso_timestamp

    texts = ["10:15:00", "2025-03-01T10:00:00", "2025-03-01", "2025-03-01T10:00:00.000Z", "2025-03-01T10:00:00+02:00", "x", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        rows = table.select("i", F.unix_seconds(iso_timestamp("t")).alias("s")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    ten = 1740823200
    assert [r.s for r in rows] == [None, ten, ten - 36000, ten, ten - 7200, None, None]


def test_strict_mode_fails_on_review_dates_and_wide_ids(spark):
    bad_review = product(1, reviews=[(5, "c", "someday", "n", "e@x")])
    with pytest.raises(Exception, match="someday"):
        bronze.build_table(
            "bronze_reviews", spark.createDataFrame([bad_review], schemas.doc_ddl("products")), strict=True
        ).collect()
    wide = carts_df(spark, [(1, [line(3_000_000_000)], 1.0, 1.0, 7, 1, 1, T0)])
    with pytest.raises(Exception, match="32 bits"):
        bronze.build_table("bronze_cart_items", wide, strict=True).collect()


def test_orphan_users_count_lines_without_a_product_id(spark):
    carts = carts_df(spark, [(1, [line(10), line(None)], 1.0, 1.0, 7, 2, 2, T0)])
    none = spark.createDataFrame([], "id bigint")
    rows = {(r.kind, r.missing_id, r.lines, r.carts) for r in quality.orphan_references(carts, none, none).collect()}
    assert rows == {("product", 10, 1, 1), ("user", 7, 2, 1)}

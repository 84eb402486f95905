"""Column helpers: rounding to cents, UTC calendar days, bands, digests, names."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from shoplake.functions import (
    band,
    bracket_list,
    cents,
    digest,
    element,
    from_cents,
    full_name,
    unpadded_date,
    utc_day,
    utc_month,
)


def test_cents_round_half_away_from_zero_and_back(spark):
    df = spark.createDataFrame(
        [(0.125,), (-0.125,), (27.450000000000003,), (0.1 + 0.2,), (None,)], "x double"
    )
    got = [r[0] for r in df.select(cents("x")).collect()]
    assert got == [13, -13, 2745, 30, None]
    assert df.select(from_cents(cents("x"))).first()[0] == 0.13


def test_utc_day_ignores_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql(
            "SELECT timestamp_micros(unix_micros(TIMESTAMP '2026-03-01 00:30:00 UTC')) AS ts, "
            "timestamp_micros(unix_micros(TIMESTAMP '1969-12-31 23:59:59 UTC')) AS old"
        )
        row = df.select(utc_day("ts"), utc_month("ts"), utc_day("old")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == dt.date(2026, 3, 1)
    assert row[1] == dt.date(2026, 3, 1)
    assert row[2] == dt.date(1969, 12, 31)


def test_bands_lists_names_dates_and_digests(spark):
    df = spark.createDataFrame(
        [(4.99, 37, ["a", "b"], "Jo", "Doe", "1990-1-2", "abc"),
         (5.0, None, None, "Jo", None, "1990-02-30", None)],
        "pct double, age int, tags array<string>, first string, last string, birth string, email string",
    )
    rows = df.select(
        band("pct", 5), band("age", 10), bracket_list("tags"), element("tags", 1),
        full_name("first", "last"), unpadded_date("birth"), digest("email"),
    ).collect()
    assert tuple(rows[0]) == (0, 30, "[a, b]", "b", "Jo Doe", dt.date(1990, 1, 2),
                              hashlib.sha256(b"abc").hexdigest())
    assert tuple(rows[1]) == (5, None, None, None, None, None, None)
    assert df.select(F.size(F.col("tags"))).count() == 2


def test_work_folder_is_the_configured_checkpoint_folder(spark):
    from shoplake.session import lake_root, work_dir

    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    assert lake_root(spark, "/a") == lake_root(spark, "/a") != lake_root(spark, "/b")
    assert lake_root(spark, "/a").startswith(configured.rstrip("/"))


def test_locations_compare_with_and_without_scheme():
    from shoplake.sources.catalog import same_location

    assert same_location("hdfs://namenode:8020/lake/x", "/lake/x")
    assert same_location("file:/tmp/a/", "/tmp/a")
    assert same_location("file:///tmp/a", "file:/tmp/a")
    assert same_location("s3a://b1/lake/x", "s3a://b1/lake/x/")
    assert not same_location("s3a://b1/lake/x", "s3a://b2/lake/x")
    assert not same_location("/tmp/a", "/tmp/b")

"""Product history, lines as ordered, customer activity and column profiles on small and odd inputs."""

from __future__ import annotations

import bisect
import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake import jobs
from shoplake.operators import activity, profile, versions

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
PRODUCTS = "id long, landed_at timestamp, title string, category string, brand string, price double"


def product_rows(rng: random.Random) -> list[tuple]:
    """One product with 3,000 versions within a few days and some with one or two."""
    rows = [(1, START + dt.timedelta(minutes=2 * i), "t", rng.choice(["c", "C", None]), None, 1.0) for i in range(3000)]
    rows += [(i, START + dt.timedelta(days=i), f"t{i}", "c", "b", None) for i in range(2, 9)]
    rows += [(3, START + dt.timedelta(days=9), "t3", "c", "b", None), (3, START + dt.timedelta(days=9), "t3", "c", "b", None)]
    return rows


def test_history_has_no_gaps_and_one_current_row(spark):
    rows = product_rows(random.Random(1))
    table = spark.createDataFrame(random.Random(2).sample(rows, len(rows)), PRODUCTS)
    got = {}
    for r in versions.product_history(table).collect():
        got.setdefault(r.product_id, []).append(r)
    assert set(got) == {r[0] for r in rows}
    for product, periods in got.items():
        periods.sort(key=lambda r: r.version)
        assert [r.version for r in periods] == list(range(1, len(periods) + 1))
        assert [r.valid_to for r in periods[:-1]] == [r.valid_from for r in periods[1:]]
        assert [r.is_current for r in periods] == [False] * (len(periods) - 1) + [True] and periods[-1].valid_to is None
        landed = sorted({r[1:] for r in rows if r[0] == product}, key=lambda r: r[0])
        changes = [r for n, r in enumerate(landed) if not n or r[1:] != landed[n - 1][1:]]
        assert [tuple(r)[2:6] for r in periods] == [r[1:] for r in changes]


def test_lines_find_the_version_of_their_moment(spark):
    rng = random.Random(3)
    rows = product_rows(rng)
    products = spark.createDataFrame(rows, PRODUCTS)
    carts, dates = [], []
    for cart in range(400):
        lines = [(rng.choice([1, 1, 1, 2, 3, 99, None]), float(n)) for n in range(rng.randrange(4))]
        carts.append((cart, lines or None))
        at = rng.choice(rows)[1] if cart % 3 else START + dt.timedelta(seconds=rng.randrange(10**6) - 10**5)
        dates.append((cart, at))
    out = versions.lines_as_ordered(
        spark.createDataFrame(carts, "id long, products array<struct<id: long, price: double>>"),
        spark.createDataFrame(dates[:-20], "cart_id long, order_date timestamp"),
        products,
    ).collect()
    landed = {}
    for row in sorted(set(rows), key=lambda r: r[1]):
        landed.setdefault(row[0], []).append(row)
    want = set()
    for (cart, lines), (_, at) in zip(carts[:-20], dates):
        for n, (product, price) in enumerate(lines or [], 1):
            known = landed.get(product, [])
            place = bisect.bisect_right([r[1] for r in known], at)
            entry = known[place - 1][1:] if place else (None,) * 5
            want.add((cart, n, product, at.replace(tzinfo=None), price, entry[0] and entry[0].replace(tzinfo=None), *entry[1:]))
    assert {tuple(r) for r in out} == want and len(out) == len(want)


def test_any_span_of_days_can_be_counted(spark):
    rng = random.Random(4)
    orders = [(n, rng.choice([7, 7, rng.randrange(10**6), None]), START + dt.timedelta(days=rng.randrange(50))) for n in range(900)]
    header = spark.createDataFrame([o[:2] for o in orders], "cart_id int, user_id int")
    dates = spark.createDataFrame([(o[0], o[2]) for o in orders], "cart_id long, order_date timestamp")
    daily = activity.daily_activity(header, dates).cache()
    for _ in range(5):
        first = rng.randrange(50)
        last = first + rng.randrange(20)
        days = [(START + dt.timedelta(days=d)).date() for d in (first, last)]
        want = {user for _, user, at in orders if user is not None and days[0] <= at.date() <= days[1]}
        assert activity.count_customers(daily, *map(str, days)).first()[0] == len(want)
    assert activity.rolling_customers(daily.limit(0)).collect() == []


def test_profiles_merge_and_stay_within_five_percent(spark):
    table = spark.range(60_000).select(
        F.col("id").cast("int").alias("n"),
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("é"), (F.col("id") % 20_000).cast("string"))).alias("text"),
        F.element_at(F.array(F.lit(""), F.lit(" \t "), F.lit("a"), F.lit("A")), (F.col("id") % 4 + 1).cast("int")).alias("few"),
        (F.col("id") % 7 / 4).alias("x"),
    )
    parts = [table.where(F.col("n") % 2 == part) for part in (0, 1)] + [table.limit(0)]
    profiles = profile.column_profiles(parts[0], "t")
    for part in parts[1:]:
        profiles = profiles.unionByName(profile.column_profiles(part, "t"))
    got = {r.column_name: tuple(r)[2:] for r in profile.merged_profiles(profiles).collect()}
    exact = {"n": 60_000, "text": table.select("text").distinct().count() - 1, "few": 4, "x": 7}
    assert {c: row[:3] for c, row in got.items()} == {
        "n": (60_000, 0, 0), "text": (60_000, 20_000, 0), "few": (60_000, 0, 30_000), "x": (60_000, 0, 0),
    }
    assert all(abs(got[c][3] - n) <= max(1, 0.05 * n) for c, n in exact.items())


def test_gold_profile_covers_every_column(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table_name, r.column_name): r for r in jobs.gold_profile(spark, root).collect()}
    gold = jobs.Layers(spark, root).gold
    assert set(got) == {(t, c) for t, df in gold.items() for c in df.columns} and len(got) == 43
    for name, df in gold.items():
        exact = df.agg(*[F.countDistinct(c).alias(c) for c in df.columns], F.count("*").alias("rows_")).first()
        for c in df.columns:
            assert got[name, c].row_count == exact["rows_"]
            assert abs(got[name, c].distinct_values - exact[c]) <= max(1, 0.05 * exact[c])

"""Streams that watch the API and idle carts across restarts; names matched within two edits."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators.matching import SHORT, close_names
from shoplake.reference_sql import reference_sql
from shoplake.sources.tables import read_docs
from shoplake.streaming import feeds
from tests.compare import assert_same, bag, duck, spark_rows

WEEK = dt.timedelta(days=7)
SECOND = dt.timedelta(seconds=1)
CARTS = "id long, landed_at timestamp, userId long, discountedTotal double, products array<string>"


def test_api_hours_survive_restarts_and_late_responses(spark, data_dir, scratch_dir):
    root = f"{data_dir}/odd"
    pages = spark.read.parquet(f"{root}/api_pages.parquet")
    day = F.unix_date(F.to_date("fetched_at"))
    folder = f"{scratch_dir}/api_pages.parquet"
    first = pages.agg(F.min(day)).first()[0]
    last = pages.agg(F.max(day)).first()[0]
    # Two days a file: the second day of each waits for the next file, so it comes late.
    files = [pages.where((day + F.pmod("response_id", F.lit(2)).cast("int")).between(d, d + 1)) for d in range(first, last + 2, 2)]
    seen = 0
    for n, file in enumerate(files[:8] + [pages.where("false")]):
        file.coalesce(1).write.mode("append").parquet(folder)
        seen += file.count()
        if n % 4 == 0:
            stream = feeds.read_stream(spark, folder, schemas.API_PAGES_DDL, max_files_per_trigger=1)
            out = feeds.api_failures(spark, stream, scratch_dir)
            assert out.agg(F.sum("responses")).first()[0] == seen
    kept = spark.read.schema(schemas.API_PAGES_DDL).parquet(folder)
    want = kept.groupBy(F.date_trunc("hour", "fetched_at"), "entity").agg(
        F.count("*"), F.count_if(F.col("status") != 200), F.avg((F.col("status") != 200).cast("int"))
    )
    assert_same(out, spark_rows(want))


def test_quiet_carts_are_reported_once_and_in_time(spark, scratch_dir):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    landings = {
        1: [start, start + WEEK],  # exactly a week later: in time
        2: [start, start + WEEK + SECOND],  # too late: reported, then quiet again
        3: [start, start + 3 * WEEK],
        4: [start + 2 * WEEK],
        5: [start + 3 * WEEK],  # nothing newer lands more than a week later
        6: [start + 2 * WEEK + SECOND],
    }
    rows = sorted((at, cart) for cart, times in landings.items() for at in times)
    folder = f"{scratch_dir}/carts.parquet"
    found = []
    for batch in (rows[:3], rows[3:6], rows[6:], []):
        docs = [(cart, at, cart * 10, 1.5, [None, "x"] if cart % 2 else None) for at, cart in batch] * 2  # landed twice
        spark.createDataFrame(docs, CARTS).coalesce(1).write.mode("append").parquet(folder)
        stream = feeds.read_stream(spark, folder, CARTS, max_files_per_trigger=1)
        reports = [tuple(r) for r in feeds.quiet_carts(spark, stream, scratch_dir).collect()]
        assert set(found) <= set(reports) and len(set(reports)) == len(reports)
        found = reports
    quiet = {(1, start + WEEK), (2, start), (2, start + WEEK + SECOND), (3, start)}
    newest = start + 3 * WEEK
    quiet |= {(cart, at) for cart in (4, 6) for at in landings[cart] if newest > at + WEEK}
    assert {(r[0], r[1].replace(tzinfo=dt.timezone.utc)) for r in found} == quiet
    assert {r[0]: r[2:] for r in found}[2] == (20, 1.5, 0) and {r[0]: r[2:] for r in found}[3] == (30, 1.5, 2)


def test_stores_keep_their_buckets_when_the_session_changes(spark, data_dir, scratch_dir):
    docs = read_docs(spark, f"{data_dir}/sf0.001", "carts")
    folder = f"{scratch_dir}/carts.parquet"
    out = None
    for n, part in enumerate(docs.randomSplit([0.5, 0.5], seed=3)):
        part.coalesce(1).write.mode("append").parquet(folder)
        stream = feeds.read_stream(spark, folder, schemas.doc_ddl("carts"))
        out = feeds.latest_carts(spark, stream, scratch_dir, n_buckets=4 + 3 * n)
    assert out.count() == docs.select("id").distinct().count()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_brute_force(spark):
    rng = random.Random(8)

    def spoil(name: str) -> str:
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "é", "a"]) + name[at + rng.randrange(2) :]
        return name

    lengths = [0, 1, 2, 3, 5, 9, *range(SHORT - 3, SHORT + 5), 70]
    names = ["".join(rng.choice("abé") for _ in range(n)) for n in lengths for _ in range(4)]
    others = names + [spoil(name) for name in names for _ in range(4)]
    got = close_names(
        spark.createDataFrame([(n,) for n in [*names, None]], "guest string"),
        spark.createDataFrame([(n,) for n in [*others, None]], "customer string"),
    )
    want = {(a, b, edits(a, b)) for a in set(names) for b in set(others) if edits(a, b) <= 2}
    assert bag(spark_rows(got)) == bag(want) and len(want) > 2 * len(names)


def test_keys_of_close_names_are_not_gathered_in_one_place(spark):
    """Spark would broadcast them, judging by the small tables that the names come from."""
    names = spark.range(100).select(F.col("id").cast("string"))
    plan = close_names(names, names)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_guest_matches_find_someone(data_dir):
    """The comparison with the reference SQL would mean little on an empty result."""
    assert duck(f"{data_dir}/sf0.01").execute(reference_sql("guest_reviewer_matches")).fetchone()

"""Stage jobs: landing to bronze, bronze to silver, silver to gold, and all three in order.

Paths are derived from one lake root:

    <lake>/landing_current/<entity>   current record per id (keyed store, by bucket)
    <lake>/bronze/<table>             partitioned by run_date
    <lake>/silver/<table>             replaced on every run
    <lake>/gold/<table>               replaced on every run
    <lake>/_stages                    the latest run's input and its finished stages
    <lake>/_reports/landing_rows      raw landed rows per entity and run date
    <lake>/_meta/buckets              bucket count the tables were written with

Each stage reads what the previous one committed, so a stopped run restarts from the
first unfinished stage, and a rerun replaces tables instead of appending to them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake import schemas
from shoplake.operators import bronze, gold, silver
from shoplake.sources import catalog
from shoplake.sources.store import default_buckets, overwrite_store
from shoplake.sources.tables import read_docs

ENTITIES = ("carts", "products", "users")
STAGES = ("landing_to_bronze", "bronze_to_silver", "silver_to_gold")
PROGRESS_DDL = "run string, finished int"

# Cart headers and lines are bucketed alike on their join keys, so bronze to silver joins
# them bucket by bucket without shuffling either table. Products are not bucketed: one
# product sits on very many lines, and Spark can split such a key only where both sides of
# a join are shuffled.
BUCKETED_BRONZE = {
    "bronze_cart_header": ("cart_id", "user_id"),
    "bronze_cart_items": ("cart_id", "user_id"),
}


def today_utc() -> int:
    return int(dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d"))


class Lake:
    """Locations and catalog database of one lake."""

    def __init__(self, root: str, database: str = "shoplake", n_buckets: int | None = None):
        self.root = root.rstrip("/")
        self.database = database
        self.n_buckets = n_buckets

    @property
    def meta(self) -> str:
        """Settings the tables were written with (the bucket count)."""
        return f"{self.root}/_meta/buckets"

    def buckets(self, spark: SparkSession) -> int:
        """The lake's bucket count: as given, as pinned by an earlier run, or the default."""
        if self.n_buckets:
            return self.n_buckets
        try:
            return int(spark.read.parquet(self.meta).first()["n_buckets"])
        except AnalysisException:
            return default_buckets(spark)

    def pin_buckets(self, spark: SparkSession) -> int:
        """Record the bucket count, so later sessions read and register tables alike."""
        n = self.buckets(spark)
        spark.createDataFrame([(n,)], "n_buckets int").coalesce(1).write.mode("overwrite") \
            .parquet(self.meta)
        self.n_buckets = n
        return n

    def current(self, entity: str) -> str:
        return f"{self.root}/landing_current/{entity}"

    def month_ends(self, entity: str) -> str:
        """Landed versions with the month ends they were current at, as the last backfill saw them."""
        return f"{self.root}/landing_month_ends/{entity}"

    def bronze(self, table: str) -> str:
        return f"{self.root}/bronze/{table}"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def landing_report(self) -> str:
        """Raw landed rows per entity, as counted at the start of each bronze run."""
        return f"{self.root}/_reports/landing_rows"

    @property
    def progress(self) -> str:
        """The latest run: a fingerprint of its input and options, and the stages it finished."""
        return f"{self.root}/_stages"

    def location(self, table: str) -> str:
        if table in schemas.BRONZE_TABLES:
            return self.bronze(table)
        if table in schemas.SILVER_TABLES:
            return self.silver(table)
        return self.gold(table)


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def land_current_records(
    spark: SparkSession, docs: Mapping[str, DataFrame], lake: Lake
) -> dict[str, int]:
    """Write the current record per id of each entity to the lake's landing store.

    Returns the raw landed rows per entity, observed while the store is written, so the
    counts cost no extra pass over the landing data.
    """
    raw_rows = {}
    for entity in ENTITIES:
        counted, seen = catalog.observed(docs[entity])
        overwrite_store(
            counted, lake.current(entity), ["id"], [F.col("landed_at").desc()], lake.buckets(spark)
        )
        raw_rows[entity] = catalog.observed_rows(seen, lambda entity=entity: docs[entity])
    return raw_rows


def landing_to_bronze(
    spark: SparkSession,
    docs: Mapping[str, DataFrame],
    lake: Lake,
    run_date: int | None = None,
    **bronze_options,
) -> DataFrame:
    """Flatten, type and pseudonymise current landing records into seven bronze tables.

    ``docs`` maps 'carts', 'products' and 'users' to landed document DataFrames read
    with declared schemas. The current records are written once to the landing store,
    which cuts the lineage: the seven table writes then read that compact store instead
    of deduplicating the raw landing data seven times. The run date's partition of each
    table is replaced (and cleared when empty); other dates are left alone. Returns
    ``(table_name, row_count, run_date)`` per bronze table.
    """
    run_date = run_date or today_utc()
    lake.pin_buckets(spark)
    landed = land_current_records(spark, docs, lake)
    report = [(e, n, int(run_date)) for e, n in landed.items()]
    spark.createDataFrame(report, "entity string, raw_rows bigint, run_date int").coalesce(1) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(schemas.RUN_DATE).parquet(lake.landing_report)
    current = {e: read_current(spark, lake, e) for e in ENTITIES}
    tables = bronze.build(current["carts"], current["products"], current["users"], **bronze_options)
    rows = []
    for name, df in tables.items():
        written = catalog.write_run_date(
            spark, df, lake.database, name, lake.bronze(name), run_date,
            bucket_by=BUCKETED_BRONZE.get(name, ()), n_buckets=lake.buckets(spark),
        )
        rows.append((name, written))
    return _counts(spark, rows).withColumn(schemas.RUN_DATE, F.lit(int(run_date)))


def read_current(spark: SparkSession, lake: Lake, entity: str) -> DataFrame:
    """The landing store of one entity, read with its declared schema (so even empty)."""
    ddl = f"{schemas.doc_ddl(entity)}, bucket int"
    return spark.read.schema(ddl).parquet(lake.current(entity)).drop("bucket")


def read_bronze(spark: SparkSession, lake: Lake, run_date: int) -> dict[str, DataFrame]:
    """The seven bronze tables of one run date (a partition filter on each).

    Tables registered in this session are read through the catalog, which keeps their
    schema even when the date holds no rows; others are read from their paths.
    """
    out = {}
    for t in schemas.BRONZE_TABLES:
        if spark.catalog.tableExists(f"{lake.database}.{t}"):
            out[t] = catalog.read_run_date_table(spark, lake.database, t, run_date)
        else:
            out[t] = catalog.read_run_date(spark, lake.bronze(t), run_date)
    return out


def bronze_to_silver(
    spark: SparkSession, lake: Lake, run_date: int, how: str = "inner"
) -> DataFrame:
    """Join one run date of bronze into the three silver tables, replacing them.

    Only the requested date is read, so repeated loads never multiply rows. ``how``
    ``"left"`` keeps lines without a catalogue product and products without reviews.
    """
    tables = silver.build(read_bronze(spark, lake, run_date), how=how)
    rows = []
    for name, df in tables.items():
        rows.append((name, catalog.overwrite(spark, df, lake.silver(name), lake.database, name)))
    return _counts(spark, rows)


def silver_to_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish the star schema from silver, replacing the previous gold tables."""
    silver_tables = {t: spark.read.parquet(lake.silver(t)) for t in schemas.SILVER_TABLES}
    rows = []
    for name, df in gold.build(silver_tables).items():
        rows.append((name, catalog.overwrite(spark, df, lake.gold(name), lake.database, name)))
    return _counts(spark, rows)


def run_fingerprint(docs: Mapping[str, DataFrame], run_date: int, options: Mapping) -> str:
    """What a run depends on: its landed documents (count and hash of ids and arrivals), date and options."""
    parts = [str(run_date), repr(sorted(options.items()))]
    for entity in ENTITIES:
        landed = docs[entity].agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("id", "landed_at").cast("decimal(38,0)"))
        )
        parts.append(f"{entity}: {tuple(landed.first())}")
    return "; ".join(parts)


def _finished_stages(spark: SparkSession, lake: Lake, run: str) -> int:
    """How many leading stages the latest run finished, if it was this one and stopped half-way."""
    try:
        latest = spark.read.schema(PROGRESS_DDL).json(lake.progress).first()
    except AnalysisException:
        return 0
    unfinished = latest is not None and latest["run"] == run and latest["finished"] < len(STAGES)
    return latest["finished"] if unfinished else 0


def _record_progress(spark: SparkSession, lake: Lake, run: str, finished: int) -> None:
    spark.createDataFrame([(run, finished)], PROGRESS_DDL).coalesce(1).write.mode("overwrite") \
        .json(lake.progress)


def landing_to_gold(
    spark: SparkSession,
    docs: Mapping[str, DataFrame],
    lake: Lake,
    run_date: int | None = None,
    resume: bool = True,
    how: str = "inner",
    stop_after: str | None = None,
    **bronze_options,
) -> DataFrame:
    """Run the three stages in order for one run date.

    Each stage starts only after the previous one is recorded as finished. With ``resume``
    a run that stopped half-way goes on after its last finished stage, but only if the latest
    run had the same landed documents, run date and options; any other run starts over, and
    so does one after a finished run. ``stop_after`` ends the run after the named
    stage, as an interrupted run would. Returns ``(layer, table_name, row_count)`` for
    every table written for this run date, and registers all of them by name.
    """
    run_date = run_date or today_utc()
    run = run_fingerprint(docs, run_date, {"how": how, **bronze_options})
    done = _finished_stages(spark, lake, run) if resume else 0
    _record_progress(spark, lake, run, done)
    written: dict[str, int] = {}
    for place, stage in enumerate(STAGES[done:], done + 1):
        if stage == "landing_to_bronze":
            counts = landing_to_bronze(spark, docs, lake, run_date, **bronze_options)
        elif stage == "bronze_to_silver":
            counts = bronze_to_silver(spark, lake, run_date, how=how)
        else:
            counts = silver_to_gold(spark, lake)
        # The counts were taken while writing and sit on the driver already.
        written.update({r["table_name"]: r["row_count"] for r in counts.collect()})
        _record_progress(spark, lake, run, place)
        if stage == stop_after:
            break
    return layer_counts(spark, lake, run_date, known=written)


def layer_counts(
    spark: SparkSession, lake: Lake, run_date: int, known: Mapping[str, int] | None = None
) -> DataFrame:
    """Row counts of every table of the lake that exists, bronze for one run date.

    Tables in ``known`` (counted while they were written) are not read again.
    """
    known = known or {}
    rows = []
    layers = [("bronze", schemas.BRONZE_TABLES), ("silver", schemas.SILVER_TABLES),
              ("gold", schemas.GOLD_TABLES)]
    for layer, names in layers:
        for name in names:
            if name in known:
                rows.append((layer, name, known[name]))
                continue
            try:
                if layer == "bronze":
                    n = catalog.read_run_date(spark, lake.bronze(name), run_date).count()
                else:
                    n = spark.read.parquet(lake.location(name)).count()
            except AnalysisException:
                continue
            rows.append((layer, name, n))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def register_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Register every written bronze, silver and gold table by name; existing ones stay.

    Returns ``(table_name, columns, partitioned_by)`` per registered layer table, where
    ``columns`` counts data columns including the partition column.
    """
    for name in schemas.BRONZE_TABLES + schemas.SILVER_TABLES + schemas.GOLD_TABLES:
        path = lake.location(name)
        if spark.catalog.tableExists(f"{lake.database}.{name}"):
            if name in schemas.BRONZE_TABLES:
                # Already registered: keep its definition, only discover run dates
                # written since (for example by another session).
                spark.catalog.recoverPartitions(f"{lake.database}.{name}")
            continue
        try:
            fields = spark.read.parquet(path).schema.fields
        except AnalysisException:
            continue
        if name in schemas.BRONZE_TABLES:
            data_ddl = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}" for f in fields if f.name != schemas.RUN_DATE
            )
            catalog.register_external_table(
                spark, lake.database, name, path, f"{data_ddl}, {schemas.RUN_DATE} int",
                partition_keys=[schemas.RUN_DATE], bucket_by=BUCKETED_BRONZE.get(name, ()),
                n_buckets=lake.buckets(spark),
            )
        else:
            catalog.register_external_table(spark, lake.database, name, path)
    names = schemas.BRONZE_TABLES + schemas.SILVER_TABLES + schemas.GOLD_TABLES
    return catalog.registered_tables(spark, lake.database).where(F.col("table_name").isin(names))


def read_landing(spark: SparkSession, source_root: str) -> dict[str, DataFrame]:
    """The landed document tables under ``source_root``, read with declared schemas."""
    return {e: read_docs(spark, source_root, e) for e in ENTITIES}

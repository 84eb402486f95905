"""Structured Streaming jobs over the landing feeds.

Every job reads its feed with ``readStream`` against a declared schema, checkpoints its
progress (and state) under a work folder, and writes through ``foreachBatch`` into
keyed Parquet stores with latest-version-wins merges. A micro-batch replayed after a
restart merges to the same result, so the sinks are exactly-once in effect. Arrival
order does not matter: a version that lands after a newer one never replaces it.

Aggregates that must follow re-landed carts keep per-bucket partial results: each
micro-batch recomputes only the buckets whose carts changed, and the published totals
are the sum of the (few) per-bucket partials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake import schemas
from shoplake.functions import cents, utc_day
from shoplake.operators import bronze
from shoplake.sources import api
from shoplake.sources.store import BUCKET, bucket_of, upsert
from shoplake.sources.tables import current_records


def read_stream(
    spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table (a file or a folder of files) as a stream of its files."""
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    # The file source lists a folder; a glob on the table's own name also covers a
    # table stored as a single file.
    pattern = f"{parent}/{name[:-1]}[{name[-1]}]"
    reader = spark.readStream.schema(ddl).option("basePath", parent)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def run_until_done(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    keep_batch: bool = True,
) -> None:
    """Process everything available now through ``sink``, then stop.

    The same call resumes from ``checkpoint`` after a stop, and with no new input it
    changes nothing. Use a processing-time trigger instead to run continuously. With
    ``keep_batch`` each micro-batch is kept (memory, then disk) while its sink runs, as
    the sinks run several actions on it. Output of a stateful operator is not kept this
    way; its sink writes the batch out once instead.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        if not keep_batch:
            sink(batch, epoch)
            return
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sink(batch, epoch)
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace_buckets(spark, df: DataFrame, path: str, touched: list[int]) -> None:
    """Replace the touched buckets of a derived table with ``df``'s rows for them.

    Buckets that end up without rows are written as a single null marker row, which
    readers drop, so stale rows can never survive in a bucket that was recomputed.
    """
    present = {r[0] for r in df.select(BUCKET).distinct().collect()}
    missing = [b for b in touched if b not in present]
    out = df.withColumn("_marker", F.lit(False))
    if missing:
        markers = spark.createDataFrame([(b,) for b in missing], f"{BUCKET} int")
        for f in df.schema.fields:
            if f.name != BUCKET:
                markers = markers.withColumn(f.name, F.lit(None).cast(f.dataType))
        out = out.unionByName(markers.withColumn("_marker", F.lit(True)))
    out.repartition(max(len(touched), 1), BUCKET).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BUCKET).parquet(path)


def read_derived(spark: SparkSession, path: str) -> DataFrame | None:
    df = _read(spark, path)
    if df is None:
        return None
    return df.where(~F.col("_marker")).drop("_marker", BUCKET)


class StreamPaths:
    def __init__(self, root: str, name: str):
        self.base = f"{root.rstrip('/')}/streams/{name}"

    def __getattr__(self, part: str) -> str:
        return f"{self.base}/{part}"

    def pinned(self, spark: SparkSession, n_buckets: int) -> int:
        """The bucket count the stream's stores were first written with; ``n_buckets`` on the first run.

        A row's bucket depends on it, so a session with other settings must go on with the same count.
        """
        stored = _read(spark, self.buckets)
        if stored is None:
            stored = spark.createDataFrame([(n_buckets,)], "n_buckets int")
            stored.coalesce(1).write.parquet(self.buckets)
        return stored.first()[0]


# Latest cart headers: per-cart state in a streaming aggregation.

HEADER_FIELDS = ["userId", "total", "discountedTotal", "totalProducts", "totalQuantity"]


def latest_carts(
    spark: SparkSession, carts: DataFrame, root: str, n_buckets: int
) -> DataFrame:
    """Keep the current header of every cart from a stream of landed cart documents.

    The streaming aggregation keeps, per cart id, the header fields and line count of
    the latest ``landed_at`` (``max_by``); its state is checkpointed, and every update is
    upserted into a keyed store by cart id. Returns the store as a DataFrame.
    """
    paths = StreamPaths(root, "latest_carts")
    n_buckets = paths.pinned(spark, n_buckets)
    record = F.struct(
        "landed_at", *HEADER_FIELDS,
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("line_count"),
    )
    latest = carts.groupBy("id").agg(F.max_by(record, "landed_at").alias("r"))

    def sink(batch: DataFrame, epoch: int) -> None:
        # The updated rows are written once, so the stateful batch runs a single time;
        # the merge then reads them back as often as it needs.
        batch.select("id", "r.*").write.mode("overwrite").parquet(paths.staged)
        rows = batch.sparkSession.read.parquet(paths.staged)
        upsert(batch.sparkSession, rows, paths.store, ["id"], [F.col("landed_at").desc()],
               n_buckets)

    run_until_done(latest, sink, paths.checkpoint, output_mode="update", keep_batch=False)
    store = _read(spark, paths.store)
    if store is None:
        return spark.createDataFrame([], LATEST_CARTS_DDL)
    return store.select(
        F.col("id").alias("cart_id"), F.col("userId").alias("user_id"), "total",
        "discountedTotal", "totalProducts", "totalQuantity",
        F.greatest("line_count", F.lit(0)).alias("line_count"), "landed_at",
    )


LATEST_CARTS_DDL = (
    "cart_id bigint, user_id bigint, total double, discountedTotal double, "
    "totalProducts bigint, totalQuantity bigint, line_count int, landed_at timestamp"
)


# Current cart documents as a keyed store, and tables derived from touched buckets.

def _merge_carts(batch: DataFrame, store: str, n_buckets: int) -> list[int]:
    return upsert(batch.sparkSession, batch, store, ["id"], [F.col("landed_at").desc()], n_buckets)


def cart_lines(spark: SparkSession, carts: DataFrame, root: str, n_buckets: int) -> DataFrame:
    """Keep bronze cart lines current from a stream of cart documents.

    Each micro-batch merges its documents into the current-cart store, then rebuilds the
    lines of the touched buckets from that store: a re-landed cart's lines replace its
    earlier lines, and an older version arriving late changes nothing.
    """
    paths = StreamPaths(root, "cart_lines")
    n_buckets = paths.pinned(spark, n_buckets)

    def sink(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        touched = _merge_carts(batch, paths.carts, n_buckets)
        if not touched:
            return
        current = session.read.parquet(paths.carts).where(F.col(BUCKET).isin(touched))
        lines = bronze.cart_items(current, keep=[BUCKET])
        _replace_buckets(session, lines, paths.lines, touched)

    run_until_done(carts, sink, paths.checkpoint)
    out = read_derived(spark, paths.lines)
    if out is None:
        return spark.createDataFrame([], _bronze_ddl("bronze_cart_items"))
    return out.select(*schemas.BRONZE_COLUMNS["bronze_cart_items"])


def _bronze_ddl(table: str) -> str:
    types = {
        "cart_id": "int", "user_id": "int", "product_id": "int", "title": "string",
        "price": "double", "quantity": "int", "line_total": "double",
        "discounted_total": "double", "discount_pct": "double",
    }
    return ", ".join(f"{c} {types[c]}" for c in schemas.BRONZE_COLUMNS[table])


def revenue_by_category(
    spark: SparkSession, carts: DataFrame, catalogue: DataFrame, root: str, n_buckets: int
) -> DataFrame:
    """Revenue per category, kept current as carts land and re-land on a stream.

    ``catalogue`` is the static bronze product table. Each micro-batch merges its carts
    into the current-cart store and recomputes per-bucket category partials for the
    touched buckets only; the result sums the partials per category. After every
    micro-batch the updated totals are also written to ``streams/revenue_by_category/totals``
    under ``root`` for readers that follow the stream.
    """
    paths = StreamPaths(root, "revenue_by_category")
    n_buckets = paths.pinned(spark, n_buckets)
    lookup_path = paths.catalogue
    catalogue.select("product_id", "category", "brand").write.mode("overwrite").parquet(lookup_path)

    def sink(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        touched = _merge_carts(batch, paths.carts, n_buckets)
        if not touched:
            return
        current = session.read.parquet(paths.carts).where(F.col(BUCKET).isin(touched))
        lookup = session.read.parquet(lookup_path)
        _replace_buckets(session, _category_partials(current, lookup), paths.partials, touched)
        # Publish the updated totals after every micro-batch; they sum buckets x
        # categories partial rows, so this stays small however many carts there are.
        _category_totals(read_derived(session, paths.partials)).write.mode("overwrite").parquet(
            paths.totals
        )

    run_until_done(carts, sink, paths.checkpoint)
    partials = read_derived(spark, paths.partials)
    if partials is None:
        return spark.createDataFrame(
            [], "category string, lines bigint, units bigint, gross double, net double, discount double"
        )
    return _category_totals(partials)


def _category_totals(partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("category").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("gross_cents").alias("gross_cents"),
        F.sum("net_cents").alias("net_cents"),
    )
    return totals.select(
        "category", "lines", "units",
        (F.col("gross_cents") / 100).alias("gross"),
        (F.col("net_cents") / 100).alias("net"),
        ((F.col("gross_cents") - F.col("net_cents")) / 100).alias("discount"),
    )


def _category_partials(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines, units and cents per (bucket, category) of the current carts given."""
    carry = [
        ("total", "total", "double"),
        ("discountedTotal", "discountedTotal", "double"),
        ("totalProducts", "totalProducts", "int"),
        ("totalQuantity", "totalQuantity", "int"),
    ]
    lines = bronze.cart_lines(current, carry, keep=[BUCKET]).where(
        F.col("cart_id").isNotNull() & F.col("user_id").isNotNull()
    )
    joined = lines.join(lookup.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy(BUCKET, "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(cents("line_total")).alias("gross_cents"),
        F.sum(cents("discounted_total")).alias("net_cents"),
    )


def daily_net(
    spark: SparkSession, order_dates: DataFrame, facts: DataFrame, root: str, n_buckets: int
) -> DataFrame:
    """Daily net revenue by order date as dates and late corrections stream in.

    ``facts`` is the static order-line fact. Its per-cart net is stored once, bucketed
    by cart id. Each micro-batch merges its order-date rows into the current-date store
    (latest ``recorded_at`` wins, then the greatest date; no watermark, so a correction
    is applied however late it comes) and recomputes the daily partials of the touched
    buckets only. After every micro-batch the updated daily totals are also written to
    ``streams/daily_net/totals`` under ``root``.
    """
    paths = StreamPaths(root, "daily_net")
    n_buckets = paths.pinned(spark, n_buckets)
    per_cart = facts.groupBy(F.col("cart_id").cast("bigint").alias("cart_id")).agg(
        F.sum(cents("discounted_total")).alias("net_cents")
    ).withColumn(BUCKET, bucket_of(["cart_id"], n_buckets))
    per_cart.repartition(n_buckets, BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
        paths.cart_net
    )
    order = [F.col("recorded_at").desc(), F.col("order_date").desc()]

    def sink(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        dated = batch.where(F.col("order_date").isNotNull()).select(
            "cart_id", "order_date", "recorded_at"
        )
        touched = upsert(session, dated, paths.dates, ["cart_id"], order, n_buckets)
        if not touched:
            return
        dates = session.read.parquet(paths.dates).where(F.col(BUCKET).isin(touched))
        nets = session.read.parquet(paths.cart_net).where(F.col(BUCKET).isin(touched))
        joined = dates.join(nets, ["cart_id", BUCKET], "inner")
        partials = joined.groupBy(BUCKET, utc_day("order_date").alias("day")).agg(
            F.count(F.lit(1)).alias("carts"), F.sum("net_cents").alias("net_cents")
        )
        _replace_buckets(session, partials, paths.partials, touched)
        _daily_totals(read_derived(session, paths.partials)).write.mode("overwrite").parquet(
            paths.totals
        )

    run_until_done(order_dates, sink, paths.checkpoint)
    partials = read_derived(spark, paths.partials)
    if partials is None:
        return spark.createDataFrame([], "day date, carts bigint, net double")
    return _daily_totals(partials)


def _daily_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day").agg(
        F.sum("carts").cast("bigint").alias("carts"),
        (F.sum("net_cents") / 100).alias("net"),
    )


def api_ingest(spark: SparkSession, pages: DataFrame, root: str, n_buckets: int) -> DataFrame:
    """Land API responses into the keyed landing store as they arrive on a stream.

    Usable responses are split into records and upserted by (entity, id): the latest
    fetch wins, then the higher response id, then the later array position. Unusable
    responses are written to a quarantine folder per micro-batch, never failing it.
    """
    paths = StreamPaths(root, "api_ingest")
    n_buckets = paths.pinned(spark, n_buckets)
    order = [F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("position").desc()]

    def sink(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        records = api.ingest_envelopes(batch).where(F.col("id").isNotNull())
        upsert(session, records, paths.store, ["entity", "id"], order, n_buckets)
        api.rejected_responses(batch).withColumn("epoch", F.lit(epoch)).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(
            paths.quarantine
        )

    run_until_done(pages, sink, paths.checkpoint)
    store = _read(spark, paths.store)
    if store is None:
        return spark.createDataFrame([], "entity string, id bigint, fetched_at timestamp, record string")
    return store.select("entity", "id", "fetched_at", "record")


def api_failures(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Responses and failures of the API per UTC hour and entity, from the stream of its responses.

    A response may come up to a day after later ones. Until then its hour is open: its counts stay in the
    stream's state and every change replaces the published row. After that the hour is closed and its state
    dropped. Counts only grow, so when a micro-batch is replayed the highest ones are the latest.
    """
    paths = StreamPaths(root, "api_failures")
    keys = ["hour", "entity"]
    counts = (
        pages.select("fetched_at", "entity", (F.col("status") != 200).alias("bad"))
        .withWatermark("fetched_at", "1 day")
        .groupBy(F.window("fetched_at", "1 hour").alias("span"), "entity")
        .agg(F.count(F.lit(1)).alias("responses"), F.count_if("bad").alias("failed"))
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.select(F.col("span.start").alias("hour"), "entity", "responses", "failed").write.mode("overwrite").parquet(
            paths.staged
        )
        session = batch.sparkSession
        # One bucket: a few rows an hour, however many responses there are.
        upsert(session, session.read.parquet(paths.staged), paths.hours, keys, [F.col("responses").desc()], 1)

    run_until_done(counts, sink, paths.checkpoint, output_mode="update", keep_batch=False)
    hours = _read(spark, paths.hours)
    if hours is None:
        hours = spark.createDataFrame([], "hour timestamp, entity string, responses bigint, failed bigint")
    return hours.select(*keys, "responses", "failed", (F.col("failed") / F.col("responses")).alias("failure_rate"))


QUIET_CARTS_DDL = "cart_id bigint, landed_at timestamp, user_id bigint, discountedTotal double, line_count int"


def quiet_carts(spark: SparkSession, carts: DataFrame, root: str, hours: int = 7 * 24) -> DataFrame:
    """Landings after which a cart was left unchanged for more than ``hours``, from the stream of carts.

    Landings of a cart at most ``hours`` apart form one session. It ends, and its last landing is reported
    once, as soon as any cart lands later than that; until then only that last landing is kept as state.
    Carts arrive in the order of ``landed_at``. The end of the wait is judged to the millisecond.
    """
    paths = StreamPaths(root, "quiet_carts")
    landing = F.struct(
        "landed_at", F.col("userId").alias("user_id"), "discountedTotal",
        F.greatest(F.coalesce(F.size("products"), F.lit(0)), F.lit(0)).alias("line_count"),
    )
    # A landing exactly ``hours`` later is in time, so a session lasts a microsecond more.
    session = F.session_window("landed_at", f"{hours} hours 1 microsecond")
    quiet = (
        carts.withColumn("landing", landing)
        .withWatermark("landed_at", "0 seconds")
        .groupBy(F.col("id").alias("cart_id"), session)
        .agg(F.max_by("landing", "landing.landed_at").alias("landing"))
        .select("cart_id", "landing.*")
    )
    query = (
        quiet.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.reports)
    )
    query.awaitTermination()
    return spark.read.schema(QUIET_CARTS_DDL).parquet(paths.reports)


def current_catalogue(product_docs: DataFrame) -> DataFrame:
    """The static bronze product table from landed product documents."""
    return bronze.products(current_records(product_docs))

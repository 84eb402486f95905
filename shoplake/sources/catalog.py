"""Writing layer tables and making them queryable by name.

Bronze tables are stored per load date under ``run_date=YYYYMMDD``; silver and gold are
replaced on every run. All of them are registered as external Parquet tables in the
session catalog so that users can query them with SQL by name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import itertools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from py4j.protocol import Py4JJavaError

from shoplake.schemas import RUN_DATE

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_observation_ids = itertools.count()


def observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills in while the write that uses it runs."""
    seen = Observation(f"shoplake_rows_{next(_observation_ids)}")
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def observed_rows(seen: Observation, written: Callable[[], DataFrame]) -> int:
    """Rows counted by ``observed``, or those of ``written()`` if the counter never ran.

    Where Spark finds an input empty it drops the counter together with the scan, and asking for its
    metrics fails.
    """
    try:
        return int(seen.get["rows"])
    except (Py4JJavaError, KeyError):
        return written().count()


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _qualified(database: str, table: str) -> str:
    return f"{_ident(database)}.{_ident(table)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")


def register_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    schema_ddl: str | None = None,
    partition_keys: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> bool:
    """Register Parquet files at ``path`` as ``database.table`` unless it already exists.

    Returns True when the table was created. Partitions already written under ``path``
    are discovered right after creation, so a new partitioned table is not empty. With
    ``bucket_by`` the table is bucketed on those columns into ``n_buckets``, so joins of
    tables bucketed alike on the same keys need no shuffle.
    """
    ensure_database(spark, database)
    if spark.catalog.tableExists(f"{database}.{table}"):
        return False
    columns = f"({schema_ddl})" if schema_ddl else ""
    partitioned = (
        f"PARTITIONED BY ({', '.join(_ident(k) for k in partition_keys)})" if partition_keys else ""
    )
    bucketed = (
        f"CLUSTERED BY ({', '.join(_ident(k) for k in bucket_by)}) INTO {int(n_buckets)} BUCKETS"
        if bucket_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_qualified(database, table)} {columns} USING parquet "
        f"{partitioned} {bucketed} LOCATION '{path}'"
    )
    if partition_keys:
        try:
            spark.catalog.recoverPartitions(f"{database}.{table}")
        except (AnalysisException, Py4JJavaError):
            pass  # nothing written under the path yet, so there is nothing to discover
    return True


def write_run_date(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    run_date: int,
    bucket_by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> int:
    """Replace partition ``run_date`` of a bronze table with ``df``, leaving other dates.

    The insert names the partition statically, so Spark clears that date even when
    ``df`` is empty, and an interrupted rerun of the date can simply be repeated. A
    bucketed table is first hash-partitioned on its bucket columns, which is the hash
    Spark buckets by, so each task writes exactly one bucket file. Returns the rows
    written, counted while writing.
    """
    _register_bronze(spark, df, database, table, path, bucket_by, n_buckets)
    if bucket_by:
        df = df.repartition(int(n_buckets), *bucket_by)
    counted, seen = observed(df)
    _insert(spark, counted, database, table, f"{RUN_DATE} = {int(run_date)}", df.columns)
    return observed_rows(seen, lambda: read_run_date_table(spark, database, table, run_date))


def write_run_dates(
    spark: SparkSession,
    df: DataFrame,
    database: str,
    table: str,
    path: str,
    run_dates: Sequence[int],
    bucket_by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> dict[int, int]:
    """Replace several run dates of a bronze table in one write, leaving all others.

    ``df`` carries its ``run_date`` as a column and holds no other dates than ``run_dates``. It may read the
    very partitions that it replaces. A date without rows ends up empty. Returns the rows written per date.
    """
    data = df.drop(RUN_DATE)
    _register_bronze(spark, data, database, table, path, bucket_by, n_buckets)
    if bucket_by:
        df = df.repartition(int(n_buckets), *bucket_by)
    seen = Observation(f"shoplake_rows_{next(_observation_ids)}")
    counted = df.observe(seen, *[F.count_if(F.col(RUN_DATE) == d).alias(str(d)) for d in run_dates])
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        _insert(spark, counted, database, table, RUN_DATE, [*data.columns, RUN_DATE])
    finally:
        spark.conf.set(mode, before)
    try:
        rows = {d: int(seen.get[str(d)]) for d in run_dates}
    except (Py4JJavaError, KeyError):  # see observed_rows
        rows = dict.fromkeys(run_dates, 0) | {r[0]: r[1] for r in df.groupBy(RUN_DATE).count().collect()}
    stored = stored_run_dates(spark, database, table)
    for d in run_dates:
        if not rows[d] and d in stored:  # a write leaves alone what it has no rows for
            write_run_date(spark, data.limit(0), database, table, path, d, bucket_by, n_buckets)
    return rows


def stored_run_dates(spark: SparkSession, database: str, table: str) -> list[int]:
    """The run dates that a registered bronze table holds, in order."""
    partitions = spark.sql(f"SHOW PARTITIONS {_qualified(database, table)}").collect()
    return sorted(int(r[0].removeprefix(f"{RUN_DATE}=")) for r in partitions)


def _register_bronze(spark, data: DataFrame, database: str, table: str, path: str, bucket_by, n_buckets) -> None:
    data_ddl = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in data.schema.fields)
    register_external_table(
        spark, database, table, path, f"{data_ddl}, {RUN_DATE} int", partition_keys=[RUN_DATE],
        bucket_by=bucket_by, n_buckets=n_buckets,
    )
    registered = table_location(spark, database, table)
    if not same_location(registered, path):
        raise ValueError(
            f"{database}.{table} is registered at {registered}, not at {path}; "
            "use another database for this lake"
        )


def _insert(spark, rows: DataFrame, database: str, table: str, partition: str, columns: Sequence[str]) -> None:
    view = f"_shoplake_insert_{table}"
    rows.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {_qualified(database, table)} PARTITION ({partition}) "
            f"SELECT {', '.join(_ident(c) for c in columns)} FROM {_ident(view)}"
        )
    finally:
        spark.catalog.dropTempView(view)


_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?")


def _bare_path(location: str) -> str:
    return _SCHEME.sub("", location).rstrip("/") or "/"


def same_location(a: str, b: str) -> bool:
    """Whether two locations name the same folder.

    The catalog stores qualified paths (``hdfs://namenode:8020/lake/x``, ``file:/lake/x``)
    for what callers may write as ``/lake/x``: when either side has no scheme only the
    paths are compared, otherwise scheme and authority must agree too.
    """
    def norm(x: str) -> str:
        return x.replace("file:///", "file:/").rstrip("/")

    if _SCHEME.match(a) and _SCHEME.match(b):
        if norm(a).startswith("file:") and norm(b).startswith("file:"):
            return _bare_path(a) == _bare_path(b)
        return norm(a) == norm(b)
    return _bare_path(a) == _bare_path(b)


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The storage location of a registered table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_qualified(database, table)}").collect()
    for row in rows:
        if row[0] == "Location":
            return row[1]
    raise ValueError(f"{database}.{table} has no location")


def append_run_date(df: DataFrame, path: str, run_date: int) -> None:
    """Append ``df`` under ``run_date`` of a path, keeping earlier loads of that date too."""
    df.withColumn(RUN_DATE, F.lit(int(run_date))).write.mode("append").partitionBy(
        RUN_DATE
    ).parquet(path)


def read_run_date(spark: SparkSession, path: str, run_date: int | None = None) -> DataFrame:
    """A bronze table without its ``run_date`` column: one date, or all when None.

    A single date is a partition filter, so only that folder is listed and read.
    """
    df = spark.read.parquet(path)
    if run_date is not None:
        df = df.where(F.col(RUN_DATE) == int(run_date))
    return df.drop(RUN_DATE)


def read_run_date_table(
    spark: SparkSession, database: str, table: str, run_date: int | None = None
) -> DataFrame:
    """A registered bronze table without ``run_date``; its schema holds even when empty."""
    df = spark.table(_qualified(database, table))
    if run_date is not None:
        df = df.where(F.col(RUN_DATE) == int(run_date))
    return df.drop(RUN_DATE)


def append(df: DataFrame, path: str) -> None:
    """Append to an unpartitioned Parquet table; duplicates are kept."""
    df.write.mode("append").parquet(path)


def overwrite(
    spark: SparkSession, df: DataFrame, path: str, database: str | None = None, table: str | None = None
) -> int:
    """Replace a Parquet table, and register it by name when ``database`` is given.

    Returns the rows written, counted while writing.
    """
    counted, seen = observed(df)
    counted.write.mode("overwrite").parquet(path)
    if database and table:
        register_external_table(spark, database, table, path)
        spark.catalog.refreshTable(f"{database}.{table}")
    return observed_rows(seen, lambda: spark.read.parquet(path))


def materialize_model(
    spark: SparkSession, name: str, sql: str, materialized: str = "view", database: str | None = None
) -> DataFrame:
    """Store a named SQL model as a temporary view (default) or as a table.

    Later models read it by name, so models must be built in the order of their
    references. Returns the model as a DataFrame.
    """
    df = spark.sql(sql)
    if materialized == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if materialized == "table":
        target = _qualified(database, name) if database else _ident(name)
        df.write.mode("overwrite").saveAsTable(target)
        return spark.table(target)
    raise ValueError(f"unknown materialization {materialized!r}")


def sql_on(spark: SparkSession, database: str, text: str) -> DataFrame:
    """Run SQL text with ``database`` as the current one, so tables resolve by bare name.

    The statement is analysed immediately, so the previous current database is restored
    before returning and the result stays bound to the tables it named.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def registered_tables(spark: SparkSession, database: str) -> DataFrame:
    """Registered tables of ``database``: name, data columns and partition columns."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        cols = spark.catalog.listColumns(f"{database}.{t.name}")
        parts = [c.name for c in cols if c.isPartition]
        rows.append((t.name, len(cols), ",".join(parts)))
    return spark.createDataFrame(rows, "table_name string, columns int, partitioned_by string")

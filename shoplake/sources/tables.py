"""Reading the landed tables and reducing their history to current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or directory."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ddl: str | None = None) -> DataFrame:
    """Read a Parquet table, against a declared schema when ``ddl`` is given."""
    reader = spark.read
    if ddl is not None:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(root, name))


def read_docs(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The landed document table of ``entity`` ('carts', 'products' or 'users')."""
    return read_table(spark, root, schemas.DOC_TABLES[entity], schemas.doc_ddl(entity))


def read_json_records(
    spark: SparkSession, path: str, entity: str, multiline: bool = False, strict: bool = True
) -> DataFrame:
    """Read a folder of JSON records of ``entity`` against its declared schema.

    ``multiline`` reads one pretty-printed document per file instead of one record per
    line; using the wrong layout gives corrupt or missing records, so it is explicit.
    ``strict`` fails on the first record that does not fit the schema; otherwise such a
    record is read with nulls. Ids always come from the record, never from file names.
    """
    return (
        spark.read.schema(schemas.record_schema(entity))
        .option("multiLine", multiline)
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .json(path)
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``order`` (a list of Columns).

    Written as ``row_number() = 1`` over a window so that Spark applies its window group
    limit: each map task already keeps only its own best row per key before the shuffle,
    and the shuffle moves at most one row per key and task. The tie order must make the
    pick deterministic, or the tied rows must be identical.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def current_records(docs: DataFrame, key: str = "id", at: str = "landed_at") -> DataFrame:
    """The current version of every record: per ``key`` the row with the latest ``at``.

    Rows equal in key and arrival time are copies, so which copy survives does not
    matter. A later arrival wins whatever the row order in the files.
    """
    return latest_per_key(docs, [key], [F.col(at).desc()])


def current_docs(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Current records of one landed entity, ``landed_at`` kept."""
    return current_records(read_docs(spark, root, entity))


def landing_history(docs: dict[str, DataFrame]) -> DataFrame:
    """Per entity and id: current ``landed_at``, arrivals, distinct versions, first arrival.

    One partial aggregate per entity; no row is moved except one summary per id and task.
    """
    frames = []
    for entity, df in docs.items():
        frames.append(df.groupBy("id").agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("arrivals"),
            F.countDistinct("landed_at").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
        ).select(F.lit(entity).alias("entity"), "id", "landed_at", "arrivals", "versions",
                 "first_landed_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

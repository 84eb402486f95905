"""Landed JSON files: one record per file, on one line or pretty-printed.

Files are parsed against the declared schema of their entity, so the layout does not
matter and unknown extra fields are ignored. A file is valid when its content is one
JSON object whose ``id`` is a JSON integer; anything else is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.sources.api import is_one_json_value
from shoplake.sources.tables import latest_per_key

_CORRUPT = "_corrupt_record"


def _parsed(entity: str) -> Column:
    ddl = f"{schemas.ENTITY_DDL[entity]}, {_CORRUPT} string"
    return F.from_json(
        F.col("content"), ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Each file with ``id`` (or null) and ``reason`` (null when valid).

    Reasons, first match wins: 'empty' (blank content), 'unparseable' (not valid JSON,
    for example truncated), 'not_object' (valid JSON but not an object), 'bad_id' (id
    missing, null or not an integer). Other fields that do not fit their declared type
    read as null in the typed record; they do not make the file invalid.
    """
    content = F.col("content")
    blank = F.lit(" \t\r\n")
    is_object = F.btrim(content, blank).startswith("{")
    id_only = F.from_json(content, "id bigint")["id"]
    reason = (
        F.when(F.btrim(content, blank) == "", "empty")
        .when(~is_one_json_value(content), "unparseable")
        .when(~is_object, "not_object")
        .when(id_only.isNull(), "bad_id")
    )
    return files.select(*files.columns, id_only.alias("id"), reason.alias("reason"))


def records_from_files(files: DataFrame, fail_fast: bool = False) -> DataFrame:
    """One row per valid file: path, entity, modified_at, id, and path_id_matches.

    ``id`` comes from the record, never from the path; ``path_id_matches`` says whether
    the number after ``_id=`` in the path agrees. With ``fail_fast`` the first invalid
    file stops the query with its path and reason.
    """
    parsed = parse_files(files)
    keep = F.col("reason").isNull()
    if fail_fast:
        keep = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid landed file "), F.col("path"),
                                   F.lit(": "), F.col("reason"))),
        ).otherwise(keep)
    path_id = F.regexp_extract("path", r"_id=(-?[0-9]+)", 1)
    return parsed.where(keep).select(
        "path", "entity", "modified_at", "id",
        F.coalesce(path_id.try_cast("bigint") == F.col("id"), F.lit(False)).alias("path_id_matches"),
    )


def quarantined_files(files: DataFrame) -> DataFrame:
    """Invalid files with their path, entity and reason."""
    return parse_files(files).where(F.col("reason").isNotNull()).select(
        "path", "entity", "modified_at", "reason"
    )


def latest_files(files: DataFrame) -> DataFrame:
    """The valid file that holds the current record of each entity and id.

    The latest ``modified_at`` wins, then the greatest path, then the greatest content.
    """
    valid = parse_files(files).where(F.col("reason").isNull())
    order = [F.col(c).desc() for c in ("modified_at", "path", "content")]
    return latest_per_key(valid, ["entity", "id"], order).select(*files.columns)


def typed_records(files: DataFrame, entity: str) -> DataFrame:
    """The valid records of one entity, typed by its declared schema."""
    parsed = parse_files(files.where(F.col("entity") == entity)).withColumn(
        "_record", _parsed(entity)
    )
    fields = [f.name for f in schemas.record_schema(entity).fields]
    return parsed.where(F.col("reason").isNull()).select(
        *[F.col(f"_record.{f}").alias(f) for f in fields], F.col("modified_at").alias("landed_at")
    )


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files of a landing folder as ``(path, entity, modified_at, content)`` rows.

    Each file is read whole, so a pretty-printed record stays one record; the entity is
    the folder name (``carts``, ``products`` or ``users``).
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select(
        F.col("path"),
        F.regexp_extract("path", r"/(carts|products|users)/[^/]*$", 1).alias("entity"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )

"""Shop API responses: split envelopes into records, quarantine what cannot be used.

A usable response has status 200 and a body that is a JSON object holding an array
under the key named like its entity (``{"carts": [...], "total": .., ...}``). Each element
stays JSON text, so every record keeps all of its fields and numbers as they were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTITY_KEYS = ("carts", "products", "users")


# Spark's reader also takes single quotes and NaN, which are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing but white space around it.

    The text is read as the first element of an array that has one more; anything left over after the value
    changes that array. An object may repeat a name.
    """
    array = F.from_json(F.concat(F.lit("["), text, F.lit('\n, "end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(array) == 2) & (F.get(array, F.lit(1)) == "end"), F.lit(False))


def _entity_array(body: Column) -> Column:
    """Elements of the array under the entity's key as JSON text, null without such an array.

    Objects keep all names, repeated ones too, and all digits of their numbers.
    """
    out = F.lit(None).cast("array<string>")
    parsed = F.try_parse_json(body)
    for key in ENTITY_KEYS:
        exact = F.from_json(body, f"{key} array<string>", STRICT_JSON)[key]
        variants = F.try_variant_get(parsed, f"$.{key}", "array<variant>")
        typed = F.transform(variants, lambda e: F.coalesce(F.to_json(e), F.lit("null")))
        texts = F.when(exact.isNotNull(), F.zip_with(exact, F.coalesce(typed, F.array()), _element_text))
        out = F.when(F.col("entity") == key, texts).otherwise(out)
    return out


def _element_text(exact: Column, typed: Column) -> Column:
    """JSON text of an element, given its exact text, which lacks the quotes of a string, and its typed one.

    Bodies in which an object repeats a name have no typed texts. Their plain strings get their quotes back
    unless they read as JSON themselves.
    """
    is_object = exact.startswith("{") & F.coalesce(typed.startswith("{"), F.lit(True))
    quoted = F.to_json(F.array(exact))
    untyped = F.when(exact.isNull(), "null").when(is_one_json_value(exact), exact)
    return F.when(is_object, exact).otherwise(
        F.coalesce(typed, untyped, F.substring(quoted, F.lit(2), F.length(quoted) - 2))
    )


def classify(pages: DataFrame) -> DataFrame:
    """Each response with its entity array (or null) and reject reason (or null).

    Reasons, first match wins: 'status' (not 200), 'unparseable' (body not valid JSON),
    'no_array' (valid JSON, but no array under the entity's key).
    """
    valid_json = is_one_json_value(F.col("body"))
    arr = _entity_array(F.col("body"))
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(~valid_json, "unparseable")
        .when(arr.isNull(), "no_array")
    )
    return pages.select(*pages.columns, arr.alias("records"), reason.alias("reason"))


def ingest_envelopes(pages: DataFrame, strict: bool = False) -> DataFrame:
    """One row per element of each usable response: its position, id and JSON text.

    ``id`` is the element's id when it is a JSON integer, else null. Nothing is
    deduplicated: a page fetched twice gives its records twice. With ``strict`` any
    response whose status is not 200 fails the query.
    """
    classified = classify(pages)
    keep = F.col("reason").isNull()
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("API response "), F.col("response_id").cast("string"),
            F.lit(" has status "), F.col("status").cast("string"),
        ))
        keep = F.when(F.col("status") != 200, failure).otherwise(keep)
    usable = classified.where(keep)
    return usable.select(
        "response_id", "entity", "fetched_at",
        F.posexplode("records").alias("position", "record"),
    ).select(
        "response_id", "entity", "fetched_at", F.col("position").cast("int").alias("position"),
        element_id(F.col("record")).alias("id"), "record",
    )


def element_id(record: Column) -> Column:
    """The ``id`` of a JSON object's text when it is a JSON integer, else null.

    Spark's JSON reader reads a bigint only from an integer literal: a string such as
    "12", a float or an integer beyond 64 bits gives null.
    """
    return F.from_json(record, "id bigint")["id"]


def rejected_responses(pages: DataFrame) -> DataFrame:
    """Responses that yield no records, with the reason, for retry and audit."""
    return classify(pages).where(F.col("reason").isNotNull()).select(
        "response_id", "entity", "status", "request_url", "reason"
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Per (entity, id): the record of the latest fetch.

    Ties go to the higher ``response_id``, then to the later array position. Records
    without an integer id are not keyed and are left out.
    """
    from shoplake.sources.tables import latest_per_key

    keyed = records.where(F.col("id").isNotNull())
    order = [F.col("fetched_at").desc(), F.col("response_id").desc(), F.col("position").desc()]
    return latest_per_key(keyed, ["entity", "id"], order)

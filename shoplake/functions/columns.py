"""Column expressions shared by every layer.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def conform(df: DataFrame, mapping: Iterable[tuple[str, str | Column, str | None]]) -> DataFrame:
    """Select, rename and type columns in one projection.

    ``mapping`` holds ``(output_name, source, type)`` triples. ``source`` is a column name,
    a dotted struct path or a Column; ``type`` is a Spark SQL type name or None to keep the
    source type. Casts use ``try_cast``: a value that does not fit (for example a 64-bit id
    outside the 32-bit range) becomes null instead of failing the whole load.
    """
    cols = []
    for name, source, dtype in mapping:
        c = F.col(source) if isinstance(source, str) else source
        if dtype is not None:
            c = c.try_cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def field(path: str) -> Column:
    """A nested struct field by dotted path; a null parent gives null."""
    head, *rest = path.split(".")
    c = F.col(head)
    for part in rest:
        c = c.getField(part)
    return c


def element(array_col: str | Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when the array is shorter or null."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.get(c, F.lit(index))


def bracket_list(array_col: str | Column) -> Column:
    """Render an array of strings as ``[a, b]``, unquoted; a null array stays null."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(c, ", "), F.lit("]")))


def iso_timestamp(c: str | Column, strict: bool = False) -> Column:
    """ISO-8601 text to a timestamp; unparseable text gives null, or fails when ``strict``.

    Text with a ``Z`` or an offset is an exact instant; text without a zone is UTC, whatever
    the session's zone. A time of day without a date is not a timestamp.
    """
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    # A zone can only follow a time of day, which the text must have after its date.
    zoned = c.rlike(r"[T ][0-9:.]+\s*(Z|[A-Za-z+-].*)$")
    full = F.when(zoned, c).when(c.rlike(r"[T ][0-9]"), F.concat(c, F.lit("Z"))).otherwise(F.concat(c, F.lit("T00:00:00Z")))
    dated = F.when(c.rlike(r"^[+-]?[0-9]{4,6}(-|$)"), full)
    if strict:
        failure = F.raise_error(F.concat(F.lit("not an ISO-8601 timestamp: "), c)).cast("string")
        return F.when(c.isNotNull(), F.coalesce(dated, failure)).cast("timestamp")
    return dated.try_cast("timestamp")


def unpadded_date(c: str | Column, strict: bool = False) -> Column:
    """Year-month-day text without zero padding (``1990-1-2``) to a date.

    Anything else gives null, or fails the query when ``strict``.
    """
    c = F.col(c) if isinstance(c, str) else c
    if strict:
        return F.to_date(c, "yyyy-M-d")
    return F.try_to_date(c, "yyyy-M-d")


def digest(c: str | Column, salt: str | None = None) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text exactly as given; null stays null.

    With a ``salt``, the salt is prefixed before hashing, so equal values still match
    each other but can no longer be looked up in a table of unsalted digests.
    """
    c = F.col(c) if isinstance(c, str) else c
    if salt:
        c = F.when(c.isNotNull(), F.concat(F.lit(salt), c))
    return F.sha2(c, 256)


def same_email(email: str | Column) -> Column:
    """An email in lower case without surrounding white space; null where nothing is left."""
    email = F.col(email) if isinstance(email, str) else email
    return F.nullif(F.regexp_replace(F.lower(email), r"(?U)^\s+|\s+$", ""), F.lit(""))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; null when either part is null."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(" "), last)


def cents(c: str | Column) -> Column:
    """A money amount as whole cents: ``round(x * 100)`` half away from zero, as bigint.

    Amounts arrive as binary doubles (27.450000000000003); summing whole cents and
    dividing by 100 at the end keeps totals exact and independent of summation order.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(100)).cast("bigint")


def from_cents(c: str | Column) -> Column:
    """Whole cents back to a money amount as double."""
    c = F.col(c) if isinstance(c, str) else c
    return (c / F.lit(100)).cast("double")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")


def band(c: str | Column, width: int) -> Column:
    """``floor(c / width) * width`` as int; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("int")


def rename(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns, keeping their order."""
    return df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])

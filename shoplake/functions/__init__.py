"""Reusable column expressions: casts, struct paths, dates, digests and money."""

from shoplake.functions.columns import (
    band,
    bracket_list,
    cents,
    conform,
    digest,
    element,
    field,
    from_cents,
    full_name,
    iso_timestamp,
    rename,
    same_email,
    unpadded_date,
    utc_day,
    utc_month,
)

__all__ = [
    "band",
    "bracket_list",
    "cents",
    "conform",
    "digest",
    "element",
    "field",
    "from_cents",
    "full_name",
    "iso_timestamp",
    "rename",
    "same_email",
    "unpadded_date",
    "utc_day",
    "utc_month",
]

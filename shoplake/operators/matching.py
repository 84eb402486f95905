"""Customers who may be behind guest reviews: names that differ by a typing error or two.

Names are compared only if they share a key that any two names so close must share, so the work grows with
the number of names, not with its square:

* Short names: what is left after removing up to two characters. Two names within two edits have such a
  remainder in common, and names that do are at most four edits apart.
* Long names: one of three pieces. Two edits leave at least one piece as it was, moved by two places at
  most; pieces of long names are long enough to be rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import digest, same_email

MAX_EDITS = 2
SHORT = 30  # longest name compared by remainders, whose number grows with the square of the length


def plain_name(name: Column) -> Column:
    """A name in lower case without dots and white space."""
    return F.regexp_replace(F.lower(name), r"(?U)[.\s]", "")


def _remainders(name: Column) -> Column:
    """All texts left by removing none, one or two characters; place 0 stands for removing none."""

    def without(i: Column, j: Column) -> Column:
        return F.concat(
            F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, j - i - 1), F.substring(name, j + 1, F.length(name))
        )

    places = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(F.sequence(i, F.length(name)), lambda j: without(i, j)))))


def _piece(name: Column, length: Column, number: int, shift: Column | int) -> Column:
    """Piece ``number`` of a name of ``length`` characters, as found in ``name`` ``shift`` places further on."""
    start = F.floor(length * number / 3)
    size = F.floor(length * (number + 1) / 3) - start
    text = F.substring(name, (start + 1 + shift).cast("int"), size.cast("int"))
    return F.concat_ws(" ", length.cast("string"), F.lit(str(number)), text)


def _pieces(name: Column) -> Column:
    """Keys of a long name: its length, and the number and text of each piece."""
    return F.array(*[_piece(name, F.length(name), n, 0) for n in range(3)])


def _possible_pieces(name: Column) -> Column:
    """Keys under which a long name may find the names within two edits."""
    moves = range(-MAX_EDITS, MAX_EDITS + 1)
    return F.array_distinct(F.array(*[_piece(name, F.length(name) + m, n, s) for m in moves for n in range(3) for s in moves]))


def _keyed(names: DataFrame, column: str, long_keys) -> DataFrame:
    name, length = F.col(column), F.length(column)
    none = F.array().cast("array<string>")
    short = F.when(length <= SHORT, _remainders(name)).otherwise(none)
    # A name just below the limit can be close to one above it, so it gets both kinds of keys.
    long = F.when(length > SHORT - MAX_EDITS, long_keys(name)).otherwise(none)
    keys = names.select(column, F.explode(F.concat(short, long)).alias("key"))
    return keys.select(column, F.xxhash64("key").alias("key"))  # chance matches are too far apart and drop out


def close_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """``name, other, edits`` for all pairs of different texts in the two one-column tables within two edits.

    Accents make characters different. Nulls match nothing.
    """
    left = _keyed(names.toDF("name").where("name IS NOT NULL").distinct(), "name", _possible_pieces)
    right = _keyed(others.toDF("other").where("other IS NOT NULL").distinct(), "other", _pieces)
    edits = F.levenshtein("name", "other", MAX_EDITS)
    # Names have about a hundred keys each, which Spark does not foresee: unasked, it would broadcast them.
    pairs = left.join(right.hint("merge"), "key")
    return pairs.select("name", "other", edits.alias("edits")).where("edits >= 0").distinct()


def guest_matches(review_emails: DataFrame, user_docs: DataFrame, users: DataFrame) -> DataFrame:
    """``guest_key, user_id, edits, reviews`` per guest and customer whose names are at most two edits apart.

    ``review_emails`` has one ``email`` per review. A guest is an email that no version of a user record has;
    its name is what stands before the first ``@``. Emails leave only as digests. ``users`` holds the current
    records; those without a first or last name match nobody.
    """
    reviewers = review_emails.select(same_email("email").alias("email")).where("email IS NOT NULL")
    counted = reviewers.groupBy("email").agg(F.count(F.lit(1)).alias("reviews"))
    accounts = user_docs.select(same_email("email").alias("email")).where("email IS NOT NULL").distinct()
    guests = counted.join(accounts, "email", "left_anti").select(
        digest("email").alias("guest_key"), plain_name(F.substring_index("email", "@", 1)).alias("name"), "reviews"
    )
    customers = users.select(
        F.col("id").alias("user_id"),
        plain_name(F.concat(F.nullif("firstName", F.lit("")), F.nullif("lastName", F.lit("")))).alias("other"),
    )
    pairs = close_names(guests.select("name"), customers.select("other"))
    return guests.join(pairs, "name").join(customers, "other").select("guest_key", "user_id", "edits", "reviews")

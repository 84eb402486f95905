"""Fixed-size bitmaps that tell tasks which keys cannot match, before anything is shuffled.

A bitmap has the same size whatever it is built from, so it can always be sent to every task. It
has no false negatives; when very many keys fill it, it merely lets more rows through to the join
that decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import mix

BITS = 23  # one megabyte


def bitmap(keys: DataFrame) -> np.ndarray:
    """Bitmap of the single 64-bit column of ``keys``; at most 2**17 words reach the driver."""
    (name,) = keys.columns

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(_places(batch[name].drop_null().to_numpy()))
            yield pa.RecordBatch.from_pydict({"word": place >> 6, "bit": np.int64(1) << (place & 63)})

    words = (
        keys.mapInArrow(places, "word bigint, bit bigint").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    )
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _places(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.view(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False where the key is certainly not in the bitmap."""
    place = _places(keys)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def may_match(bits: np.ndarray, key: Column) -> Column:
    """``may_hold`` for a 64-bit column; only the key travels to Python. False for null."""

    @F.pandas_udf("boolean")
    def check(keys: pd.Series) -> pd.Series:
        known = keys.notna()
        return known & may_hold(bits, keys.fillna(0).to_numpy(np.int64))

    return check(key)

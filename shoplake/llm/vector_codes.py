"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are integers (floor of ``SCALE`` times the value), so every sum and distance is exact and the
result does not depend on how rows are spread over tasks. The nearest entry is found without comparing a
part with all entries. Each dimension keeps its entries' coordinates sorted, next to masks of the entries
up to each place. The distance to some near entry is the radius: in every dimension two searches cut out
the slice within it, two prefix masks give the slice's entries, and the masks of all dimensions ANDed leave
the few entries whose exact distance counts. The true nearest entry is always among them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.graphs import checkpointed

SCALE = 256
LIMIT = 2**24  # larger integers are cut to this, so that sums of squares fit 64 bits
MAX_ENTRIES = 64  # one bit each


class Slices:
    """The entries of one part's codebook, ready to be found by slices of sorted coordinates."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        masks = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self.masks = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), masks])
        self.order = order

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per part, a mask of the entries at most ``radius`` away in every dimension."""
        found = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            found &= self.masks[high, d] ^ self.masks[low, d]
        return found

    def _radius(self, parts: np.ndarray) -> np.ndarray:
        """Distance to the best of the entries that follow the part in one dimension each, rounded up."""
        best = None
        for d in range(parts.shape[1]):
            place = np.searchsorted(self.sorted[:, d], parts[:, d]).clip(max=len(self.entries) - 1)
            error = ((self.entries[self.order[place, d]] - parts) ** 2).sum(axis=1)
            best = error if best is None else np.minimum(best, error)
        return np.ceil(np.sqrt(best)).astype(np.int64) + 1

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each part (the lower one of a tie) and the squared distance."""
        found = self.within(parts, self._radius(parts))
        number = np.zeros(len(parts), np.int64)
        error = np.full(len(parts), np.iinfo(np.int64).max)
        for e in range(len(self.entries)):
            rows = np.flatnonzero(found >> np.uint64(e) & np.uint64(1))
            distance = ((parts[rows] - self.entries[e]) ** 2).sum(axis=1)
            better = distance < error[rows]
            number[rows[better]], error[rows[better]] = e, distance[better]
        return number, error


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def integers(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` components each as rows of integers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(-1, size)


def _nearest(batch: pa.RecordBatch, codebooks: np.ndarray, slices: list[Slices]):
    """Per part: the part's integers, the numbers of their nearest entries, and the squared distances."""
    n_parts, _, width = codebooks.shape
    rows = integers(batch.column("vector"), n_parts * width)
    for p, part in enumerate(slices):
        cut = np.ascontiguousarray(rows[:, p * width : (p + 1) * width])
        yield cut, *part.nearest(cut)


def kept_vectors(table: DataFrame, n_parts: int) -> tuple[DataFrame, int]:
    """``vec_id, label, vector`` of the rows that can be coded, and their length.

    Null vectors and those with null or non-finite components are left out. All others must have the
    length of the first one by ``vec_id``, a multiple of ``n_parts``; vectors of another length fit no
    codebook and are left out too.
    """
    rows = table.select("vec_id", "label", F.col("embedding").alias("vector")).where(usable(F.col("vector")))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % n_parts == 0))
    first = rows.select(F.size("vector"), "vec_id").orderBy(F.asc_nulls_last("vec_id"), F.size("vector")).first()
    size = first[0] if first else 0
    return rows.where(F.size("vector") == size), size


def train_codebooks(vectors: DataFrame, size: int, n_parts: int, n_entries: int, rounds: int) -> np.ndarray:
    """Integer codebooks of shape (part, entry, dimension).

    They start as the parts of the first ``n_entries`` vectors by ``vec_id`` (fewer if there are fewer).
    Each round gives every part to its nearest entry and moves the entry to the floored mean of its parts;
    an entry without parts stays. A task sends one sum per entry and dimension, whatever its rows.
    """
    if not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook holds 1 to {MAX_ENTRIES} entries")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(n_entries).select("vector").toArrow()
    width = size // n_parts
    start = integers(first.column(0).combine_chunks(), size).reshape(-1, n_parts, width)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    for _ in range(rounds):
        sums = np.zeros(codebooks.shape[:2] + (width + 1,), np.int64)
        for cell, total in _entry_sums(vectors, codebooks).collect():  # at most one row per cell of ``sums``
            sums.flat[cell] = total
        used = sums[..., -1] > 0
        codebooks[used] = sums[..., :-1][used] // sums[..., -1][used][:, None]
    return codebooks


def _entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``cell, total``: per part and entry the sum of each dimension, then the number of parts."""
    shape = codebooks.shape[0], codebooks.shape[1], codebooks.shape[2] + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(part) for part in codebooks]
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for p, (cut, number, _) in enumerate(_nearest(batch, codebooks, slices)):
                np.add.at(sums[p], number, np.column_stack([cut, np.ones(len(cut), np.int64)]))
        cells = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(cells), pa.array(sums.flat[cells])], names=["cell", "total"])

    sent = vectors.select("vector").mapInArrow(add_up, "cell long, total long")
    return sent.groupBy("cell").agg(F.sum("total").alias("total"))


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error``: entry numbers in part order, two hex digits each, and squared distance."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(part) for part in codebooks]
        for batch in batches:
            numbers, errors = zip(*[found[1:] for found in _nearest(batch, codebooks, slices)])
            digits = np.column_stack(numbers).astype(np.uint8).tobytes().hex()
            step = 2 * len(codebooks)
            codes = pa.array([digits[i : i + step] for i in range(0, len(digits), step)], pa.string())
            columns = [batch.column("vec_id"), batch.column("label"), codes, pa.array(np.sum(errors, axis=0))]
            yield pa.record_batch(columns, names=["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    out = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.mapInArrow(encode, out)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all integers, joined by commas in the order part, entry, dimension."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    table: DataFrame, n_parts: int = 16, n_entries: int = MAX_ENTRIES, rounds: int = 2
) -> DataFrame:
    """Codes of all usable vectors of ``table(vec_id, embedding, label)``.

    Returns ``vec_id, code, error, label_error, codebooks_sha256``, where ``label_error`` is the error of
    all rows with the same label (null labels count as one). ``kept_vectors`` says which rows are left out;
    an empty table gives no rows. Repeated rows are coded each. Other columns are ignored.
    """
    vectors, size = kept_vectors(table, n_parts)
    codebooks = train_codebooks(vectors, size, n_parts, n_entries, rounds) if size else np.zeros((n_parts, 1, 1), np.int64)
    coded = checkpointed(encode_vectors(vectors, codebooks))
    # Summed per label first: the join then meets one row per label, and Spark broadcasts or splits by size.
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def corpus_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of 16 parts with 64 entries each for all vectors under ``root``."""
    return compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))

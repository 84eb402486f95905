"""Draw documents that resemble a target text collection, each with a chance given by its weight.

A document's weight is the sum of its words' gains, held in one array over hashed word buckets: how much
more often the target uses the bucket than the corpus does. Adding independent Gumbel noise and taking the
highest scores is the same as drawing without replacement in proportion to the weights' exponentials.

The lowest score that still wins is found exactly, without sorting the losers. Every task reports the
median of its remaining keys. Their median, weighted by how many keys each stands for, has at least a
quarter of all remaining keys on either side, so comparing with it discards that many for certain. Only
the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.graphs import checkpointed
from shoplake.llm.words import split_words

N_BUCKETS = 10_000
KEYS_PER_TASK = 2_000_000  # what one task holds while it looks for its median: 32 MB

# Words are runs of digits, letters and all characters beyond ASCII.
NOT_WORD = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CRC = np.array([zlib.crc32(bytes([byte ^ 0xFF])) ^ 0xFF000000 for byte in range(256)], np.uint32)
_LONG_WORD = 64

Key = tuple[int, int]
FIRST: Key = (-(2**63), -(2**63))


def crc32_of_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of many byte ranges: one byte of all ranges at a time, very long ranges singly."""
    order = np.argsort(start - end, kind="stable")  # longest first
    begin, length = start[order], (end - start)[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    n_long = int(np.searchsorted(-length, -_LONG_WORD, "left"))
    for i in range(n_long):
        crc[i] = zlib.crc32(data[begin[i] : begin[i] + length[i]]) ^ 0xFFFFFFFF
    for at in range(min(_LONG_WORD, int(length.max(initial=0)))):
        live = slice(n_long, int(np.searchsorted(-length, -at, "left")))  # ranges that have this byte
        crc[live] = _CRC[(crc[live] ^ data[begin[live] + at]) & 0xFF] ^ (crc[live] >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts: first text, number of texts, and for every word its text in the run and its bucket."""
    for words in split_words(texts, breaks=NOT_WORD):
        crc = crc32_of_spans(_LOWER[words.data], words.start, words.end)
        yield words.first_row, words.n_rows, words.row, (crc % N_BUCKETS).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all ``text`` fall into each bucket. A task sends one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, bucket in word_buckets(batch.column(0)):
                seen += np.bincount(bucket, minlength=N_BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], names=["bucket", "words"])

    sent = texts.select("text").mapInArrow(count, "bucket long, words long")
    counts = np.zeros(N_BUCKETS, np.int64)
    for bucket, words in sent.groupBy("bucket").agg(F.sum("words")).collect():  # at most N_BUCKETS rows
        counts[bucket] = words
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log ratio of its smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + N_BUCKETS, int(target.sum()) + N_BUCKETS
    ratios = [
        float((t + 1) * all_corpus) / float((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist())
    ]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight`` of every row: its words and the sum of their gains."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.zeros(batch.num_rows, np.int64)
            weight = np.zeros(batch.num_rows, np.int64)
            for first, n, row, bucket in word_buckets(batch.column("text")):
                features[first : first + n] = np.bincount(row, minlength=n)
                weight[first : first + n] = np.bincount(row, gains[bucket], minlength=n)  # exact below 2**53
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(features), pa.array(weight)],
                names=["doc_id", "n_features", "weight"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a standard Gumbel number, rounded down, that only the id and the seed decide."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _median(a: np.ndarray, b: np.ndarray) -> Key:
    """The middle pair in the order of ``a``, then ``b``."""
    middle = len(a) // 2
    value = np.partition(a, middle)[middle]
    ties = b[a == value]
    place = middle - int((a < value).sum())
    return int(value), int(np.partition(ties, place)[place])


SIDES = "n_below long, below_a long, below_b long, n_equal long, n_above long, above_a long, above_b long"


def _sides(keys: DataFrame, low: Key, high: Key | None, pivot: Key) -> list:
    """One row per task: its keys between ``low`` and ``high`` below, at and above the pivot, with medians."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        below, above, equal = [], [], 0
        for batch in batches:
            a, b = (column.to_numpy() for column in batch.columns)
            inside = (a > low[0]) | ((a == low[0]) & (b > low[1]))
            if high is not None:
                inside &= (a < high[0]) | ((a == high[0]) & (b < high[1]))
            less = inside & ((a < pivot[0]) | ((a == pivot[0]) & (b < pivot[1])))
            same = inside & (a == pivot[0]) & (b == pivot[1])
            equal += int(same.sum())
            below.append((a[less], b[less]))
            more = inside & ~less & ~same
            above.append((a[more], b[more]))
        row = []
        for side in (below, above):
            a, b = (np.concatenate(part) for part in zip(*side)) if side else (np.zeros(0), np.zeros(0))
            row += [len(a), *(_median(a, b) if len(a) else (0, 0))]
        row.insert(3, equal)
        names = [field.split()[0] for field in SIDES.split(", ")]
        yield pa.record_batch([pa.array([value], pa.int64()) for value in row], names=names)

    return keys.mapInArrow(split, SIDES).collect()


def _weighted_median(medians: list[tuple[Key, int]]) -> Key:
    medians = sorted(pair for pair in medians if pair[1])
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in medians:
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def kth_key(keys: DataFrame, n_keys: int, k: int, keys_per_task: int = KEYS_PER_TASK) -> Key:
    """The ``k``-th smallest of the pairs ``keys(a, b)``, counted from 1; neither column holds nulls.

    Each round reads the keys once and discards at least a quarter of what remains; when little of what is
    read still counts, the rest is written down on its own, so all rounds together read a few times the
    keys. The driver gets one row per ``keys_per_task`` keys.
    """
    low, high, pivot, written, remaining = FIRST, None, FIRST, n_keys, n_keys
    while True:
        if remaining * 8 < written:
            pair = F.struct("a", "b")
            left = keys.where(pair > F.struct(F.lit(low[0]).alias("a"), F.lit(low[1]).alias("b")))
            if high is not None:
                left = left.where(pair < F.struct(F.lit(high[0]).alias("a"), F.lit(high[1]).alias("b")))
            keys, written = checkpointed(left), remaining
        found = _sides(keys.coalesce(max(1, math.ceil(written / keys_per_task))), low, high, pivot)
        below, equal = sum(r.n_below for r in found), sum(r.n_equal for r in found)
        if below < k <= below + equal:
            return pivot
        if k <= below:
            high, remaining = pivot, below
            pivot = _weighted_median([((r.below_a, r.below_b), r.n_below) for r in found])
        else:
            k -= below + equal
            low, remaining = pivot, sum(r.n_above for r in found)
            pivot = _weighted_median([((r.above_a, r.above_b), r.n_above) for r in found])


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in the order of the columns ``a`` and ``b``.

    Rows are dealt over tasks by ranges of that order; each task numbers its own, after the totals of the
    tasks before it.
    """
    n_parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = checkpointed(rows.repartitionByRange(n_parts, "a", "b").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = dealt.groupBy("part").agg(F.count("*").alias("n"))
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    here = dealt.withColumn("here", F.row_number().over(Window.partitionBy("part").orderBy("a", "b")))
    placed = here.join(F.broadcast(offsets), "part")  # as many rows as partitions
    return placed.withColumn("rank", F.col("before") + F.col("here")).drop("part", "before", "here")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null if it was not drawn.

    Draws ``percent`` of the documents with at least ``min_words`` words, rounded down: the highest scores,
    ties to the smaller id. A null text has no words. Null ids come last among ties. Repeated rows are drawn
    each for themselves. An empty target gives every word a gain all the same; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    last = F.lit(2**63 - 1)
    scored = checkpointed(
        weigh_documents(docs, gains)
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
        .withColumns({"a": -F.col("score"), "b": F.coalesce("doc_id", last)})
    )
    long_enough = F.col("n_features") >= min_words
    n_keys = scored.where(long_enough).count()
    n_drawn = percent * n_keys // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n_drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    a, b = kth_key(scored.where(long_enough).select("a", "b"), n_keys, n_drawn, keys_per_task)
    wins = long_enough & ((F.col("a") < a) | ((F.col("a") == a) & (F.col("b") <= b)))
    drawn = ranked(scored.where(wins))
    rank = F.when(F.col("rank") <= n_drawn, F.col("rank"))  # copies of the last winner can exceed the number
    others = scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))
    return drawn.select(*columns, rank.alias("rank")).unionByName(others)


def corpus_resample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents under ``root``, drawn to resemble its benchmark texts."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))

"""Near-duplicate groups by HyperMinHash sketches.

Each document's set of word shingles is summed up in 128 registers. A register keeps the least
hash of its share of the shingles as a leading-zero count and ten mantissa bits, 16 bits in all;
a register without shingles borrows from another one, picked by a fixed random order. Bands of
four registers put documents into buckets. There every document is compared with the bucket's
least one, first by the sketches' estimate of the Jaccard similarity, corrected for chance matches
of the short registers, then on the full sets.

Documents of buckets that are not connected by then (many texts sharing one long passage, say) get
new buckets from the rarest shingles of their sets, one of which any two similar sets share. Two documents
are compared in the bucket of the rarest shingle they share, so what each has from there on bounds what
they have in common. Variants of one text that are too far apart for a link rarely get past this bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.graphs import checkpointed, connected_components
from shoplake.llm.words import Words, mix, shingles, split_words

REGISTER_BITS = 7
REGISTERS = 1 << REGISTER_BITS
MANTISSA_BITS = 10

_random = np.random.default_rng(20260102)
# Where an empty register looks for a value: for each try, one register per register.
BORROW = np.array([_random.permutation(REGISTERS) for _ in range(REGISTERS)]).T
# Registers behind each bucket key. A pair at 80 % similarity misses all keys with a chance of 5 in 100 million.
BANDS = np.arange(REGISTERS).reshape(-1, 4)
KEY_WEIGHTS = _random.integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)

# Chance that the registers of two unrelated sets agree: equal leading-zero counts, equal mantissa.
CHANCE = 1 / 3 / 2**MANTISSA_BITS


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, with the text each belongs to.

    A text of fewer than ``k`` words has one shingle, its whole word sequence; one without words none.
    """
    hashes, at = shingles(words, k)
    rows = words.row[at]
    bounds = words.row_starts()
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    if len(short):
        whole = words.hash[bounds[short]].copy()
        for j in range(1, k - 1):
            more = sizes[short] > j
            whole[more] = mix(whole[more]) + words.hash[bounds[short][more] + j]
        hashes = np.concatenate([hashes, mix(whole ^ sizes[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        hashes, rows = hashes[order], rows[order]
    ends = np.searchsorted(rows, np.arange(words.n_rows + 1))
    for first, last in zip(ends[:-1], ends[1:]):
        hashes[first:last].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def registers(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """``n_rows`` x 128 registers of sorted shingle sets; all 0 for an empty set."""
    out = np.zeros((n_rows, REGISTERS), np.uint16)
    bucket = hashes >> np.uint64(64 - REGISTER_BITS)
    least = np.ones(len(hashes), bool)  # sorted: the first of a bucket is its least
    least[1:] = (bucket[1:] != bucket[:-1]) | (rows[1:] != rows[:-1])
    value = (hashes[least] << np.uint64(REGISTER_BITS)) | np.uint64(1)
    zeros = (64 - np.frexp(value.astype(np.float64))[1]).clip(0, 62).astype(np.uint64)
    mantissa = (value << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out[rows[least], bucket[least]] = ((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa
    own = out.copy()
    row, register = np.nonzero((out == 0) & out.any(1)[:, None])
    for source in BORROW:
        if not len(row):
            break
        out[row, register] = own[row, source[register]]
        still = out[row, register] == 0
        row, register = row[still], register[still]
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimate for each pair of rows of registers, without the matches due to chance."""
    return ((a == b).mean(1) - CHANCE) / (1 - CHANCE)


def _batches(id_column: str, make: Callable[[Words], dict[str, pa.Array]], k_lower: bool):
    """A ``mapInArrow`` function: what ``make`` computes from the words of ``text``, beside the id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], lower=k_lower):
                ids = batch[id_column].slice(words.first_row, words.n_rows)
                yield pa.RecordBatch.from_pydict({id_column: ids} | make(words))

    return run


def sketch(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id, n_shingles, key_sum, key_xor, registers`` per row; equal keys mean equal shingle sets."""

    def make(words: Words) -> dict[str, pa.Array]:
        hashes, rows = shingle_sets(words, k)
        ends = np.searchsorted(rows, np.arange(words.n_rows + 1))
        again = np.append(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), np.uint64(0))
        filled = ends[:-1] < ends[1:]
        total, parity = np.zeros((2, words.n_rows), np.uint64)
        if filled.any():
            total[filled] = np.add.reduceat(again, ends[:-1][filled])
            parity[filled] = np.bitwise_xor.reduceat(np.append(hashes, np.uint64(0)), ends[:-1][filled])
        rows_of_registers = registers(hashes, rows, words.n_rows)
        return {
            "n_shingles": pa.array(np.diff(ends).astype(np.int64)),
            "key_sum": pa.array(total.view(np.int64)),
            "key_xor": pa.array(parity.view(np.int64)),
            "registers": pa.array([r.tobytes() for r in rows_of_registers], pa.binary()),
        }

    return docs.select("doc_id", "text").mapInArrow(
        _batches("doc_id", make, True),
        "doc_id bigint, n_shingles bigint, key_sum bigint, key_xor bigint, registers binary",
    )


def full_sets(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id`` and its sorted shingle hashes as packed 64-bit integers."""

    def make(words: Words) -> dict[str, pa.Array]:
        hashes, rows = shingle_sets(words, k)
        ends = np.searchsorted(rows, np.arange(words.n_rows + 1))
        return {"shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())}

    return docs.select("doc_id", "text").mapInArrow(
        _batches("doc_id", make, True), "doc_id bigint, shingles binary"
    )


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def bucket_keys(sketches: DataFrame) -> DataFrame:
    """``(bucket, doc_id)`` for every band of every sketch."""
    salts = mix(np.arange(len(BANDS), dtype=np.uint64))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                chosen = _registers(part["registers"])[:, BANDS].astype(np.uint64)
                made = mix(mix((chosen * KEY_WEIGHTS).sum(2, dtype=np.uint64)) ^ salts)
                ids = np.repeat(part["doc_id"].to_numpy(), len(BANDS))
                yield pa.RecordBatch.from_pydict({"bucket": made.ravel().view(np.int64), "doc_id": ids})

    return sketches.select("doc_id", "registers").mapInArrow(keys, "bucket bigint, doc_id bigint")


def likely_pairs(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose sizes allow the similarity and whose estimate is within five standard errors of it."""
    of_a = sketches.select(F.col("doc_id").alias("a"), F.col("registers").alias("r_a"), F.col("n_shingles").alias("n_a"))
    of_b = sketches.select(F.col("doc_id").alias("b"), F.col("registers").alias("r_b"), F.col("n_shingles").alias("n_b"))
    both = (
        pairs.join(of_a, "a")
        .join(of_b, "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select("a", "b", "r_a", "r_b", F.least("n_a", "n_b").alias("n"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = percent / 100
        for batch in batches:
            similarity = estimated_jaccard(_registers(batch["r_a"]), _registers(batch["r_b"]))
            own = REGISTERS * -np.expm1(-batch["n"].to_numpy() / REGISTERS)  # registers that did not borrow
            error = np.sqrt(wanted * (1 - wanted) / own)
            yield batch.select(["a", "b"]).filter(pa.array(similarity >= wanted - 5 * error))

    return both.mapInArrow(keep, "a bigint, b bigint")


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets have ``100 * intersection >= percent * union``."""
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                merged = np.concatenate([a, b])
                merged.sort()
                common = int((merged[1:] == merged[:-1]).sum())
                linked.append(100 * common >= percent * (len(merged) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.select("a", "b", "set_a", "set_b").mapInArrow(keep, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id bigint, text string``).

    Words are compared without the case of A to Z. Two documents are linked if the Jaccard similarity
    of their sets of ``k``-word shingles is at least ``percent`` / 100; a group is everything reachable
    by links and named by its least ``doc_id``, the one to keep. Texts without words are linked with
    nothing. Equal sets are one node of the graph from the start. Null ids keep their row and form no
    group; other columns are ignored. A pair at 80 % similarity shares no band with a chance of about 5
    in 100 million; more similar pairs less.
    """
    sketched = checkpointed(sketch(docs, k))
    filled = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = checkpointed(
        filled.groupBy("key_sum", "key_xor")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers")).alias("least"))
        .select("key_sum", "key_xor", "least.*")
    )
    named = classes.join(_components(docs, classes, k, percent), "doc_id", "left").select(
        "key_sum", "key_xor", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sketched.drop("registers")
        .join(named, ["key_sum", "key_xor"], "left")
        .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _components(docs: DataFrame, classes: DataFrame, k: int, percent: int) -> DataFrame:
    """``doc_id, component`` of every document that a confirmed link connects to another."""
    members = _open_buckets(bucket_keys(classes).withColumn("component", F.col("doc_id")))
    met = members.select("doc_id").distinct()
    sets = checkpointed(full_sets(docs.join(met, "doc_id", "left_semi"), k))

    def linked(pairs: DataFrame) -> DataFrame:
        return checkpointed(confirmed_pairs(likely_pairs(pairs, classes, percent), sets, percent))

    first = members.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    pairs = members.join(first, "bucket").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    groups = _named(linked(pairs))
    members = _open_buckets(_with_component(members.drop("component"), groups))
    if members.isEmpty():
        return groups
    rare = _by_rare_shingles(sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), percent)
    members = _open_buckets(_linkable(_open_buckets(_with_component(rare, groups)), percent))
    links = linked(_pairs_apart(members, percent))
    # The groups found so far are the nodes that the new links connect.
    for end in ("a", "b"):
        links = _with_component(links.withColumnRenamed(end, "doc_id"), groups).drop("doc_id")
        links = links.withColumnRenamed("component", end)
    merged = _named(links).select(F.col("doc_id").alias("component"), F.col("component").alias("merged"))
    nodes = groups.union(merged.select("component", "component")).distinct()
    return nodes.join(merged, "component", "left").select("doc_id", F.coalesce("merged", "component").alias("component"))


def _by_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``bucket, doc_id, n, n_left``: each document under the rarest shingles of its set.

    Two sets of the wanted similarity share a shingle among the rarest of each, as many as a set may lack
    and one more. So nothing is missed, and a passage that very many documents have brings together only
    those that have little else. Shingles of one document alone count among its rarest but need no bucket.
    ``n_left`` counts the document's shingles from the bucket's on, from rare to common.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                packed = part["shingles"].to_pylist()
                ids = np.repeat(part["doc_id"].to_numpy(), [len(p) // 8 for p in packed])
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "shingle": np.frombuffer(b"".join(packed), np.int64)})

    rows = sets.select("doc_id", "shingles").mapInArrow(unpack, "doc_id bigint, shingle bigint")
    common = rows.groupBy("shingle").agg(F.count("*").alias("found")).where("found > 1")
    shared = (  # a set, as rows of documents may repeat
        rows.join(common, "shingle")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("found", "shingle"))).alias("rarest"))
        .withColumn("n_shared", F.size("rarest"))
    )
    sizes = sets.select("doc_id", (F.octet_length("shingles") / 8).cast("long").alias("n"))
    n_rare = F.col("n_shared") - F.ceil(F.col("n") * percent / 100) + 1
    return (
        sizes.join(shared, "doc_id")
        .withColumn("n_rare", n_rare.cast("int"))
        .where("n_rare > 0")
        .select(F.posexplode(F.slice("rarest", F.lit(1), F.col("n_rare"))["shingle"]).alias("at", "bucket"), "doc_id", "n", "n_shared")
        .select("bucket", "doc_id", "n", (F.col("n_shared") - F.col("at")).alias("n_left"))
    )


def _linkable(members: DataFrame, percent: int) -> DataFrame:
    """Members whose shingles left suffice for a link with the smallest set of their bucket, hence with any."""
    least = members.groupBy("bucket").agg(F.min("n").alias("least"))
    enough = (100 + percent) * F.col("n_left") >= percent * (F.col("n") + F.col("least"))
    return members.join(least, "bucket").where(enough).select(*members.columns)


def _pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one bucket but two components whose shingles left suffice for a link.

    One of the two is outside the bucket's largest component, so that its members do not meet each other.
    """
    counts = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = counts.groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    outside = members.join(largest, "bucket").where("component <> largest")
    outside = outside.select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "n", "n_left")))
    enough = (100 + percent) * F.least("n_left", "n_left_a") >= percent * (F.col("n") + F.col("n_a"))
    return (
        members.join(outside, "bucket")
        .where((F.col("component") != F.col("component_a")) & enough)
        .select(F.least("doc_id", "doc_id_a").alias("a"), F.greatest("doc_id", "doc_id_a").alias("b"))
        .distinct()
    )


def _named(links: DataFrame) -> DataFrame:
    """``doc_id, component`` of the ends of ``links``."""
    return checkpointed(connected_components(links).select(F.col("node").alias("doc_id"), "component"))


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the component of their ``doc_id``, which is the document itself where no link ends."""
    return rows.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _open_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold documents of two components or more."""
    several = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return checkpointed(members.join(several.where("low < high"), "bucket", "left_semi"))


def corpus_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``, on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), k=4)

"""Removal of passages that already occurred earlier in the corpus, found through fixed blocks.

Every text is cut into blocks of half a window, and the blocks are indexed by their hash. Any
repeated window holds one whole block of its first occurrence, so probing the index with the rolling
hash of every position finds all places where a repeat can be. Around these hits the texts are
compared by whole windows, which extends each hit to the longest exact repeat: every word under a
window that also starts earlier is removed.

Hashes are exchanged in packed form, one row per run of texts and bucket, at about six bytes per
word. A passage found many times in one run is sent once, so a passage that half of all documents
share does not pile up in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bitmaps import bitmap, may_match
from shoplake.llm.graphs import checkpointed
from shoplake.llm.words import Words, mix, shingles, split_words

WINDOW = 20
BUCKET_BYTES = 12_000_000  # text behind one bucket of the exchange

PACKED = "bucket int, settled boolean, docs binary, counts binary, places binary, hashes binary"


def _planes(values: np.ndarray) -> bytes:
    """Integers with their bytes grouped by significance, which the shuffle then compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack(bucket: int, settled: bool, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> dict:
    """One row of the exchange; ``docs`` may repeat and is stored as runs."""
    new = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    return {
        "bucket": bucket,
        "settled": settled,
        "docs": _planes(docs[new]),
        "counts": _planes(np.diff(np.append(new, len(docs))).astype(np.uint32)),
        "places": _planes(places.astype(np.uint32)),
        "hashes": _planes(hashes),
    }


PACKED_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("settled", pa.bool_())]
    + [(name, pa.binary()) for name in ("docs", "counts", "places", "hashes")]
)


def _packed_rows(
    n_buckets: int, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray, codes: np.ndarray,
    settled: np.ndarray, sent: np.ndarray,
) -> pa.RecordBatch:
    """Exchange rows of one run of texts: what is settled here, and what is ``sent`` to its hash's bucket."""
    rows = []
    if settled.any():
        rows.append(_pack(int(docs[0]) % n_buckets, True, docs[settled], places[settled], codes[:0]))
    sent = np.flatnonzero(sent)
    bucket = ((hashes[sent] >> np.uint64(40)) % np.uint64(n_buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    ranked = bucket[order]
    cuts = np.flatnonzero(ranked[1:] != ranked[:-1]) + 1  # only buckets that get something
    for part in np.split(order, cuts) if len(order) else []:
        chosen = sent[part]
        rows.append(_pack(int(bucket[part[0]]), False, docs[chosen], places[chosen], codes[chosen] if len(codes) else codes))
    return pa.RecordBatch.from_pylist(rows, PACKED_SCHEMA)


def _unpacked(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of every entry of packed rows."""
    docs = [np.repeat(_from_planes(r["docs"], np.int64), _from_planes(r["counts"], np.uint32)) for r in rows]
    return np.concatenate(docs), np.concatenate([_from_planes(r["places"], np.uint32) for r in rows])


def _flagged_places(
    packed: DataFrame, n_buckets: int, flag: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    """``doc_id`` and, packed, the settled places and those that ``flag(codes, docs, places)`` picks in each bucket."""

    def decide(table: pa.Table) -> pa.Table:
        found = []
        for settled in (True, False):
            rows = table.filter(pc.equal(table["settled"], settled)).to_pylist()
            if rows:
                docs, places = _unpacked(rows)
                if not settled:
                    kind = np.uint32 if len(rows[0]["hashes"]) == len(rows[0]["places"]) else np.uint64
                    chosen = flag(np.concatenate([_from_planes(r["hashes"], kind) for r in rows]), docs, places)
                    docs, places = docs[chosen], places[chosen]
                found.append((docs, places))
        docs, places = (np.concatenate(part) for part in zip(*found))
        # Back to the documents, many of them in one row.
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        none = np.zeros(len(docs), bool)
        batch = _packed_rows(n_buckets, docs, places, mix(docs.view(np.uint64)), places[:0], none, ~none)
        return pa.Table.from_batches([batch])

    def gather(table: pa.Table) -> pa.Table:
        docs, places = _unpacked(table.select(["docs", "counts", "places"]).to_pylist())
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order]
        first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
        offsets = pa.py_buffer((np.append(first, len(docs)) * 4).astype(np.int32))
        per_doc = pa.Array.from_buffers(pa.binary(), len(first), [None, offsets, pa.py_buffer(places)])
        return pa.table({"doc_id": docs[first], "places": per_doc})

    chosen = packed.groupBy("bucket").applyInArrow(decide, PACKED)
    return checkpointed(chosen.groupBy("bucket").applyInArrow(gather, "doc_id bigint, places binary"))


def _same_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, where each group of equal hashes starts in it, and the groups' sizes."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return order, first, np.diff(np.append(first, len(ranked)))


def _runs(batch: pa.RecordBatch, k: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each run of texts: words, and hash, first word, document and place of all their ``k``-word windows."""
    for words in split_words(batch["text"]):
        hashes, at = shingles(words, k)
        if len(at):
            ids = batch["doc_id"].to_numpy()[words.first_row : words.first_row + words.n_rows]
            yield words, hashes, at, ids[words.row[at]], (at - words.row_starts()[words.row[at]]).astype(np.uint32)


def anchor_hits(docs: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """``doc_id, places``: where a run of half a window equals an indexed block elsewhere.

    Runs found twice in one run of texts count as hits at once. A hash is 32 bits here beside its
    bucket; a chance match only has one more window compared in full later.
    """
    block = window // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _, ids, places in _runs(batch, block):
                order, first, size = _same_hash(hashes)
                is_block = np.logical_or.reduceat((places % block == 0)[order], first)
                codes = hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE)
                codes[order[first]] |= is_block.astype(np.uint32)
                settled, sent = np.zeros((2, len(hashes)), bool)
                settled[order] = np.repeat(size > 1, size)
                sent[order[first]] = True
                yield _packed_rows(n_buckets, ids, places, hashes, codes, settled, sent)

    def indexed(codes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        order, first, size = _same_hash(codes >> np.uint32(1))
        hit = (size > 1) & np.logical_or.reduceat((codes[order] & np.uint32(1)) == 1, first)
        return np.sort(order[np.repeat(hit, size)])

    return _flagged_places(docs.select("doc_id", "text").mapInArrow(probe, PACKED), n_buckets, indexed)


def _later(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that are not the first of their hash, and the first ones; rows with one id are one document."""
    order = np.lexsort((places, docs, hashes))
    ranked = hashes[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = (docs[order] != docs[first]) | (places[order] != places[first])
    return np.sort(order[later]), order[new]


def repeated_windows(hit_docs: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """``doc_id, places``: windows around the hits (column ``places``) whose words also start earlier."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, hashes, at, ids, places in _runs(batch, window):
                starts = words.row_starts()
                near = np.zeros(len(words.hash) + 1, np.int64)
                for row in range(words.n_rows):
                    hits = np.frombuffer(batch["places"][words.first_row + row].as_buffer(), np.uint32)
                    near[starts[row] + hits + 1] = 1
                near = np.cumsum(near)
                close = near[at + window - window // 2 + 1] > near[at]
                if not close.any():
                    continue
                hashes, ids, places = hashes[close], ids[close], places[close]
                settled, sent = np.zeros((2, len(hashes)), bool)
                later, first = _later(hashes, ids, places)
                settled[later], sent[first] = True, True
                # All 64 bits: nothing compares the words themselves later.
                yield _packed_rows(n_buckets, ids, places, hashes, hashes, settled, sent)

    packed = hit_docs.select("doc_id", "text", "places").mapInArrow(compare, PACKED)
    return _flagged_places(packed, n_buckets, lambda *windows: _later(*windows)[0])


def _without(words: Words, row: int, gone: np.ndarray) -> str:
    """Text of ``row`` without the words marked ``gone`` and the white space after them."""
    first = np.searchsorted(words.row, row)
    start = np.append(words.start[first : first + len(gone)], words.bounds[row + 1])
    turns = start[np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))]
    edges = np.concatenate([[words.bounds[row]], turns, [words.bounds[row + 1]]]).tolist()
    return b"".join(words.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Texts without the words under the windows that start at ``places``, and ``n_removed``; other columns as they are."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"]):
                texts, removed = [], []
                for row, n_words in enumerate(np.diff(words.row_starts())):
                    edges = np.zeros(n_words + 1, np.int64)
                    places = batch["places"][words.first_row + row]
                    if places.is_valid:
                        places = np.frombuffer(places.as_buffer(), np.uint32)
                        np.add.at(edges, places, 1)
                        np.add.at(edges, places + window, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    texts.append(_without(words, row, gone))
                    removed.append(int(gone.sum()))
                others = batch.slice(words.first_row, words.n_rows).drop_columns(["text", "places"])
                yield pa.RecordBatch.from_arrays(
                    [*others.columns, pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                    [*others.schema.names, "text", "n_removed"],
                )

    kept = docs.drop("text", "places").schema.add("text", "string").add("n_removed", "long")
    return docs.mapInArrow(cut, kept)


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, places``: packed starts of all windows of ``window`` words that also start earlier.

    Earlier means in a document of smaller ``doc_id``, or before it in the same one. Rows with the same
    id and text count as one document. Rows with a null id are left out. Two different windows are
    taken for equal with a chance of one in 2**64 a pair.
    """
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)
    hits = anchor_hits(known, window, n_buckets)
    around = known.where(may_match(bitmap(hits.select("doc_id")), F.col("doc_id"))).join(hits, "doc_id")
    return repeated_windows(around, window, n_buckets)


def without_repeats(docs: DataFrame, window: int = WINDOW, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id, text, n_removed`` of every row, each repeated passage kept at its first place only.

    Texts keep their white space elsewhere; a null text stays null. Columns named in ``carried`` come
    along in a struct of that name; others are ignored.
    """
    repeats = repeated_passages(docs, window)
    rows = docs.select("doc_id", "text", *([F.struct(*carried).alias("carried")] if carried else []))
    # Only texts that may change are moved.
    touched = may_match(bitmap(repeats.select("doc_id")), F.col("doc_id")) & F.col("text").isNotNull()
    rows = rows.withColumn("touched", touched)
    changed = _cut(rows.where("touched").drop("touched").join(repeats, "doc_id", "left"), window)
    return rows.where("NOT touched").drop("touched").withColumn("n_removed", F.lit(0).cast("long")).unionByName(changed)


def corpus_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the kept words for every document under ``root``."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    text = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    n_kept = F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)
    return kept.select(
        "doc_id", (n_kept + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2(text, 256).alias("kept_sha256")
    )

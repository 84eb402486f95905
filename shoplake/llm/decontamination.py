"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of five words are joined on it. For every such pair
the longest common runs are marked first, each word at most once, down to the shortest length, as
running Karp-Rabin greedy string tiling does. The share of the item's words under these tiles is its
coverage: it stays high when a document quotes the item's passages in another order.

An item of fewer than five words is one seed of its own length, so a document must quote it whole.

Common runs are assembled from the shared five-word seeds themselves: seeds that follow one another in
both texts form one longer match. So after the seeds are joined no text is read or moved again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bitmaps import bitmap, may_hold
from shoplake.llm.words import Words, shingles, split_words

SEED_WORDS = 5
COVERAGE = 0.8

Found = tuple[int, np.ndarray, np.ndarray]  # length of some runs of words, their hashes, where each begins

SEEDS = "id bigint, n_words int, place int, length int, seed bigint"


def seeds(texts: DataFrame, id_column: str, find: Callable[[Words], Iterator[Found]]) -> DataFrame:
    """``id, n_words, place, length, seed`` of the runs of words that ``find`` picks (A to Z without case)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch["text"], lower=True):
                starts = words.row_starts()
                ids = batch["id"].slice(words.first_row, words.n_rows)
                for length, hashes, at in find(words):
                    row = words.row[at]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": ids.take(pa.array(row)),
                            "n_words": np.diff(starts)[row].astype(np.int32),
                            "place": (at - starts[row]).astype(np.int32),
                            "length": np.full(len(at), length, np.int32),
                            "seed": hashes.view(np.int64),
                        }
                    )

    return texts.select(F.col(id_column).alias("id"), "text").where("id IS NOT NULL").mapInArrow(run, SEEDS)


def item_seeds(k: int) -> Callable[[Words], Iterator[Found]]:
    """All runs of ``k`` words; a text of fewer words is one run."""

    def find(words: Words) -> Iterator[Found]:
        yield k, *shingles(words, k)
        sizes = np.diff(words.row_starts())
        for length in range(1, k):
            hashes, at = shingles(words, length)
            whole = sizes[words.row[at]] == length
            yield length, hashes[whole], at[whole]

    return find


def document_seeds(wanted: dict[int, np.ndarray]) -> Callable[[Words], Iterator[Found]]:
    """Runs of each length in ``wanted`` that its bitmap may hold.

    Runs shorter than the longest length stand for whole items, so the first place in a text is enough.
    """

    def find(words: Words) -> Iterator[Found]:
        for length, bits in wanted.items():
            hashes, at = shingles(words, length)
            chosen = may_hold(bits, hashes.view(np.int64))
            hashes, at = hashes[chosen], at[chosen]
            if length < max(wanted):
                order = np.lexsort((at, hashes, words.row[at]))
                hashes, at = hashes[order], at[order]
                row = words.row[at]
                first = np.append(True, (np.diff(row) != 0) | (hashes[1:] != hashes[:-1]))[: len(at)]
                hashes, at = hashes[first], at[first]
            yield length, hashes, at

    return find


def tile(item_places: np.ndarray, doc_places: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item place, document place, length)`` from the places of shared ``k``-word seeds.

    Longest matches first (ties: earlier in the item, then in the document); no word of either text lies
    under two tiles; what a tile leaves of an overlapping match competes again if still ``k`` words long.
    """
    order = np.lexsort((item_places, doc_places - item_places))
    item, doc = item_places[order].astype(np.int64), doc_places[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(item) != 1) | (np.diff(doc) != 1)))
    lengths = np.diff(np.append(first, len(item))) + k - 1
    matches = sorted(zip((-lengths).tolist(), item[first].tolist(), doc[first].tolist()))
    item_used, doc_used = set(), set()
    tiles = []
    while matches:
        rest = []
        longest = -matches[0][0]
        for at, (negative, i, d) in enumerate(matches):
            if -negative < longest:
                rest += matches[at:]
                break
            free = [i + j not in item_used and d + j not in doc_used for j in range(longest)]
            if all(free):
                tiles.append((i, d, longest))
                item_used.update(range(i, i + longest))
                doc_used.update(range(d, d + longest))
                continue
            edges = np.flatnonzero(np.diff(np.array([False, *free, False], np.int8)))
            rest += [(int(a - b), i + int(a), d + int(a)) for a, b in zip(edges[::2], edges[1::2]) if b - a >= k]
        matches = sorted(rest)
    return tiles


def contaminated(
    docs: DataFrame, benchmark: DataFrame, k: int = SEED_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """``doc_id, item_id, item_words, tiled_words, n_tiles`` of documents that quote a benchmark item.

    A pair is returned if tiles of at least ``k`` words cover the share ``coverage`` of the item's words.
    Items of fewer than ``k`` words must appear whole. Items without words, null texts and null ids match
    nothing. Rows with equal id count as one document, repeated items as one item; other columns are
    ignored. A bitmap of fixed size for each length drops the seeds that no item has before anything is
    shuffled; an exact join follows.
    """
    items = seeds(benchmark, "item_id", item_seeds(k)).select(
        F.col("id").alias("item_id"),
        F.col("n_words").alias("item_words"),
        F.col("place").alias("item_place"),
        "length",
        "seed",
    )
    items = items.distinct()
    lengths = {k} | {row.length for row in items.select("length").distinct().collect()}  # k at most
    wanted = {length: bitmap(items.where(F.col("length") == length).select("seed")) for length in sorted(lengths)}
    found = seeds(docs, "doc_id", document_seeds(wanted)).select(
        F.col("id").alias("doc_id"), F.col("place").alias("doc_place"), "length", "seed"
    )
    shared = found.distinct().join(items, ["length", "seed"])
    # Tiles consist of shared seeds: where those cannot cover enough of the item, nothing can.
    pairs = (
        shared.groupBy("doc_id", "item_id", "item_words", "length")
        .agg(F.collect_list(F.struct("item_place", "doc_place")).alias("shared"))
        .where(F.size(F.array_distinct("shared.item_place")) * F.col("length") >= coverage * F.col("item_words"))
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiled, count = [], []
            for places, length in zip(batch["shared"], batch["length"].to_pylist()):
                pairs_of_places = places.values.flatten()
                tiles = tile(pairs_of_places[0].to_numpy(), pairs_of_places[1].to_numpy(), length)
                tiled.append(sum(size for _, _, size in tiles))
                count.append(len(tiles))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], batch["item_words"], pa.array(tiled, pa.int32()), pa.array(count, pa.int32())],
                ["doc_id", "item_id", "item_words", "tiled_words", "n_tiles"],
            )

    return pairs.mapInArrow(
        judge, "doc_id bigint, item_id bigint, item_words int, tiled_words int, n_tiles int"
    ).where(F.col("tiled_words") >= coverage * F.col("item_words"))


def corpus_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents under ``root`` that contain a benchmark item, with the item and its coverage."""
    return contaminated(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )

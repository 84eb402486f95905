"""Resampling, vector codes and source mixing against plain Python on small made-up inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm.mixing import draw_mix, mixed_shards, source_targets, split_blocks
from shoplake.llm.resampling import crc32_of_spans, kth_key, resample
from shoplake.llm.vector_codes import Slices, compress_vectors
from tests.llm.conftest import DOCS, sentence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(word.encode()) % 10_000 for word in words]


def expected_resample(texts: dict, target: list) -> dict:
    found = {i: features(text) for i, text in texts.items()}
    s, t = Counter(b for f in found.values() for b in f), Counter(b for text in target for b in features(text))
    big_s, big_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000))))

    rows = {}
    for i, f in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long_enough[: 10 * len(long_enough) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_resample_equals_plain_python(spark, docs_of, rng):
    texts = {i: sentence(rng, rng.randrange(60)) for i in range(600)}
    texts |= {i: texts[i - 600] for i in range(600, 700)}  # copies
    texts |= {700: None, 701: "", 702: "ÀÉ mixed-CASE " * 9, 703: "x" * 70_000 + " y" * 30, 704: "\x00 \x7f --- " * 30}
    target = [sentence(rng, 40), None, "mixed case y " * 20]
    docs = docs_of(texts).withColumns({"weight": F.lit("clash"), "a": F.lit(1)}).repartition(7)
    items = spark.createDataFrame(list(enumerate(target)), "item_id long, text string")
    want = expected_resample(texts, target)
    for keys_per_task in (50, 2_000_000):
        rows = resample(docs, items, keys_per_task=keys_per_task).collect()
        assert {r.doc_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(texts)
    few = resample(docs_of({1: "a b", 2: None}), items).collect()
    assert [r.rank for r in few] == [None, None]
    assert resample(docs_of({}), items).collect() == []
    assert resample(docs_of(texts), items.limit(0)).where("rank IS NOT NULL").count() == sum(
        row[3] is not None for row in want.values()
    )


def test_resample_draws_repeated_rows_and_null_ids_each(spark, docs_of):
    rows = resample(docs_of([(5, "a " * 30)] * 45 + [(None, "b " * 30)] * 5), docs_of({1: "a"})).collect()
    assert len(rows) == 50
    assert sorted(r.rank for r in rows if r.rank) == [1, 2, 3, 4, 5]


def test_kth_key_is_exact_with_ties(spark, rng):
    pairs = [(rng.randrange(5), rng.randrange(40)) for _ in range(500)] + [(2, 7)] * 200
    keys = spark.createDataFrame(pairs, "a long, b long").repartition(9)
    for k in (1, 2, 350, 699, 700):
        assert kth_key(keys, len(pairs), k, keys_per_task=60) == sorted(pairs)[k - 1]


def test_crc32_of_spans():
    rng = np.random.default_rng(3)
    data = rng.integers(0, 256, 9000).astype(np.uint8)
    start = rng.integers(0, 8000, 300)
    end = start + np.concatenate([rng.integers(0, 9, 200), rng.integers(50, 900, 100)])
    assert crc32_of_spans(data, start, end).tolist() == [zlib.crc32(data[s:e]) for s, e in zip(start, end)]


def expected_codes(rows: list, n_entries: int, n_parts: int) -> tuple:
    kept = [(i, v, label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[0])
    x = np.array([[math.floor(256 * c) for c in v] for _, v, _ in kept]).reshape(len(kept), n_parts, -1)
    books = x[:n_entries].transpose(1, 0, 2).copy()
    for turn in range(3):
        distance = ((x[:, :, None, :] - books[None]) ** 2).sum(-1)
        number = distance.argmin(-1)
        if turn == 2:
            break
        for p in range(n_parts):
            for e in range(books.shape[1]):
                mine = x[number[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(0) // len(mine)
    error = distance.min(-1).sum(-1)
    by_label = Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return sorted(
        (i, bytes(number[r].astype(np.uint8)).hex(), int(error[r]), by_label[label], digest)
        for r, (i, _, label) in enumerate(kept)
    )


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("n", [3, 400])
def test_vector_codes_equal_brute_force(spark, n):
    rng = np.random.default_rng(n)
    near = np.round(rng.normal(size=(n, 32)) * 3) / 100  # few different values, so ties are common
    rows = [(i * 3, near[i].astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    rows += [(10_000 + i, rows[0][1], 1) for i in range(200)]  # copies
    rows += [(-1, None, 1), (-2, [None] * 32, 1), (-3, [math.nan] * 32, 1), (-4, [math.inf] + [0.0] * 31, None)]
    table = spark.createDataFrame(rows, VECTORS).withColumns({"code": F.lit(1), "vector": F.lit(2)}).repartition(5)
    got = sorted(tuple(r) for r in compress_vectors(table).collect())
    assert got == expected_codes(rows, 64, 16)


def test_vector_codes_of_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], VECTORS)).collect() == []
    rows = [(1, [0.5] * 16, 1), (1, [0.5] * 16, 1), (2, [0.5] * 32, 1), (3, [], 1), (4, [1e30] * 16, 1), (5, [0.1] * 7, 2)]
    got = compress_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 4]  # vectors of the first one's length, repeated rows each


def test_slices_always_hold_the_nearest_entry():
    rng = np.random.default_rng(5)
    entries, parts = rng.integers(-9, 9, (64, 3)), rng.integers(-12, 12, (500, 3))
    number, error = Slices(entries).nearest(parts)
    distance = ((parts[:, None] - entries) ** 2).sum(-1)
    assert (number == distance.argmin(1)).all() and (error == distance.min(1)).all()


def test_targets_share_the_excess():
    sizes, weights = np.array([100, 1000, 1000]), np.array([5.0, 2.0, 1.0])
    targets = source_targets(sizes, weights, 1.5 * 2100, 2)
    assert targets.tolist() == pytest.approx([200, 1966.6667, 983.3333])
    assert source_targets(np.array([0, 10]), np.array([5.0, 2.0]), 15, 2).tolist() == [0, 15]


def test_blocks_are_dealt_evenly_and_whole():
    quotas = np.array([500, 3, 0, 97])
    dealt = split_blocks(quotas, 7, np.random.default_rng(1))
    assert dealt.sum(0).tolist() == quotas.tolist() and (dealt >= 0).all()
    assert set(dealt.sum(1)) <= {85, 86}


def test_mix_meets_its_targets(spark, rng):
    sources = ["hot"] * 8 + ["b", "c", "é", None]
    docs = [(i, sentence(rng, rng.randrange(1, 60)), "en", rng.choice(sources), 0) for i in range(3000)]
    docs += [(3000, None, "en", "b", 0), (3001, " \n", "en", "c", 0), (3002, "w " * 900, "en", "b", 0), (None, "n", "en", "b", 0)]
    table = spark.createDataFrame(docs, DOCS).withColumns({"size": F.lit("clash"), "part": F.lit(0)})
    drawn = draw_mix(table, carried=["text"]).cache()
    rows = drawn.collect()
    size = {d[0]: len((d[1] or "").split()) for d in docs}
    source = {d[0]: d[3] for d in docs}
    assert {r.doc_id: r.size for r in rows} == size and len(rows) == len(docs)
    words = Counter()
    for i, n in size.items():
        words[source[i]] += n
    order = ["b", "c", "hot", "é", None]
    want = source_targets(np.array([words[s] for s in order]), np.array([5.0, 2, 1, 5, 2]), 1.5 * sum(words.values()), 2)
    taken = Counter()
    for r in rows:
        assert len(r.copies) <= 2 and (r.size or not r.copies)
        assert (r.source_size, r.target) == (words[source[r.doc_id]], pytest.approx(want[order.index(source[r.doc_id])]))
        taken[source[r.doc_id]] += r.size * len(r.copies)
    longest = {s: max(n for i, n in size.items() if source[i] == s) for s in order}
    assert all(abs(taken[s] - want[n]) <= longest[s] / 2 for n, s in enumerate(order))

    again = draw_mix(table.repartition(13)).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in rows}

    mix = mixed_shards(drawn, 16).withColumn("task", F.spark_partition_id()).collect()
    assert len(mix) == sum(len(r.copies) for r in rows)
    assert all(len({r.task for r in mix if r.shard == s}) == 1 for s in range(16))
    per_shard = Counter()
    for r in mix:
        per_shard[r.shard] += r.size
    assert max(per_shard.values()) < 1.3 * min(per_shard.values())
    assert all(len((r.carried.text or "").split()) == r.size for r in mix)


def test_mix_of_nothing(spark):
    assert draw_mix(spark.createDataFrame([], DOCS)).collect() == []
    assert [r.copies for r in draw_mix(spark.createDataFrame([(1, None, "en", None, 0)], DOCS)).collect()] == [[]]

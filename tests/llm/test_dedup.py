"""Near-duplicates, repeated passages and benchmark leaks against brute-force versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import near_dedup
from shoplake.llm.decontamination import contaminated, tile
from shoplake.llm.graphs import connected_components
from shoplake.llm.near_dedup import BANDS, REGISTERS, near_duplicate_groups
from shoplake.llm.substring_dedup import without_repeats
from tests.llm.conftest import sentence


def least_reachable(nodes, edges):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def odd_texts(rng: random.Random) -> dict[int, str | None]:
    """Near copies at all distances, exact copies, and texts with hardly any words."""
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "ONE", 5: "one two", 6: "one  two\n"}
    for base in range(6):
        words = sentence(rng, rng.choice([6, 40, 300])).split()
        for copy in range(7):
            edited = list(words)
            for _ in range(copy * len(words) // 60):
                edited[rng.randrange(len(edited))] = "changed"
            texts[len(texts)] = " ".join(edited)
    shared = sentence(rng, 60)
    for _ in range(30):
        texts[len(texts)] = f"{shared} {sentence(rng, 40)}"
    return texts


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (500, 500)]
    got = connected_components(spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == least_reachable({n for e in edges for n in e}, edges)


def test_near_duplicates_equal_brute_force(docs_of, rng):
    texts = odd_texts(rng)
    k, sets = 4, {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    links = [
        (a, b)
        for a, b in combinations(texts, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = least_reachable(texts, links)
    rows = near_duplicate_groups(docs_of(texts).withColumn("component", F.lit(1)), k=k).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in texts
    }


def test_near_duplicates_of_an_empty_table(docs_of):
    assert near_duplicate_groups(docs_of({})).collect() == []


def test_bucket_keys_miss_no_pair_at_the_threshold():
    agrees = np.random.default_rng(5).random((20_000, REGISTERS)) < 0.8  # one row per pair of documents
    met = np.zeros(len(agrees), bool)
    for band in BANDS:
        met |= agrees[:, band].all(1)
    assert met.all()


def test_texts_that_share_a_long_passage_are_told_apart(docs_of, rng):
    passage = sentence(rng, 200)
    texts = {i: f"{passage} {sentence(rng, 40 if i % 4 else 12)}" for i in range(60)}  # only the short ends are close
    rows = near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i if i % 4 else 0 for i in texts}


def test_variants_too_far_apart_for_a_link_are_rarely_compared(docs_of, rng, monkeypatch):
    base, texts, edits = sentence(rng, 200).split(), {}, Counter()
    for i in range(240):
        words = list(base)
        for at in rng.sample(range(5, 195, 10), 7 if i % 8 else 1):
            words[at] = f"edit{edits[at] // 2}"  # two texts share each edit, so hardly any has shingles of its own
            edits[at] += 1
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(196)} for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    compared, likely_pairs = [], near_dedup.likely_pairs

    def counted(pairs, *args):
        compared.append(pairs.count())
        return likely_pairs(pairs, *args)

    monkeypatch.setattr(near_dedup, "likely_pairs", counted)
    rows = near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == least_reachable(texts, links)
    assert sum(compared[1:]) < 10 * len(texts)


def without_later_windows(texts, k):
    seen, kept = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        gone = set()
        for at in range(len(words) - k + 1):
            window = tuple(words[at : at + k])
            gone |= set(range(at, at + k)) if window in seen else set()
            seen.add(window)
        kept[i] = [w for at, w in enumerate(words) if at not in gone]
    return kept


def test_repeated_passages_equal_brute_force(docs_of, rng):
    passages = [sentence(rng, n) for n in (19, 20, 21, 55)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: passages[3]}
    for i in range(3, 40):
        parts = [sentence(rng, rng.randrange(1, 30)), rng.choice(passages), sentence(rng, rng.randrange(1, 9))]
        rng.shuffle(parts)
        texts[i] = "\n".join(parts)
    texts[40] = "same " * 50  # a text that repeats itself
    expected = without_later_windows(texts, 20)
    rows = without_repeats(docs_of(list(texts.items())[::-1]).withColumn("places", F.lit("x"))).collect()
    assert {r.doc_id: (r.text or "").split() for r in rows} == expected
    assert all(r.n_removed == len((texts[r.doc_id] or "").split()) - len(expected[r.doc_id]) for r in rows)


def test_repeated_rows_are_one_document(docs_of, rng):
    text = sentence(rng, 60)
    rows = without_repeats(docs_of([(1, text), (1, text), (None, text)])).collect()
    assert [(r.text, r.n_removed) for r in rows] == [(text, 0)] * 3


def test_windows_with_nearly_equal_hashes_are_kept(docs_of):
    head = " ".join(f"w{i}" for i in range(18))
    # Made-up endings for which the hashes of the 20 words differ in their last 16 bits only.
    texts = {1: f"{head} n4644 n1959", 2: f"{head} n5019 n1488"}
    assert {r.doc_id: r.text for r in without_repeats(docs_of(texts)).collect()} == texts


def test_untouched_text_keeps_its_white_space(docs_of, rng):
    passage = sentence(rng, 25)
    texts = {1: passage, 2: f"  head\t{passage}\n\n tail  end "}
    rows = {r.doc_id: r.text for r in without_repeats(docs_of(texts)).collect()}
    assert rows == {1: passage, 2: "  head\ttail  end "}


def test_tiles_mark_each_word_once_longest_first():
    # The item "0..11" appears in the document as 6..11 then 0..7, which overlap in 6 and 7.
    item = np.array([*range(6, 9), *range(0, 5)])
    doc = np.array([*range(0, 3), *range(6, 11)])
    # Seeds of four words: matches of 6 and 8 words.
    assert tile(item, doc, 4) == [(0, 6, 8), (8, 2, 4)]


def plain_tiles(item: list[str], doc: list[str], k: int) -> tuple[int, int]:
    """Words under tiles and number of tiles, by trying every pair of places again for each tile."""
    item_free, doc_free = [True] * len(item), [True] * len(doc)
    covered = count = 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]:
                    if not (item_free[i + n] and doc_free[d + n]):
                        break
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < k:
            return covered, count
        item_free[i : i + n] = doc_free[d : d + n] = [False] * n
        covered, count = covered + n, count + 1


def test_leaks_equal_a_plain_version(docs_of, spark, rng):
    def text(n: int) -> str:  # few different words, so that runs repeat and overlap
        return " ".join(rng.choice(["a", "b", "C"]) for _ in range(n))

    items = {i: text(rng.choice([1, 2, 3, 4, 5, 7, 12])) for i in range(25)} | {90: "the end", 91: "", 92: "nowhere"}
    texts = {i: text(rng.choice([0, 1, 3, 5, 9, 20, 40])) for i in range(40)} | {80: "It is THE END of it. The end", 81: "end the"}
    expected = set()
    for item_id, item in items.items():
        wanted = item.lower().split()
        for doc_id, doc in texts.items():
            covered, count = plain_tiles(wanted, doc.lower().split(), max(1, min(5, len(wanted))))
            if wanted and covered >= 0.8 * len(wanted):
                expected.add((doc_id, item_id, len(wanted), covered, count))
    table = spark.createDataFrame([*items.items(), (90, "the end")], "item_id bigint, text string")
    rows = contaminated(docs_of([*texts.items(), (80, texts[80])]), table).collect()
    assert {tuple(row) for row in rows} == expected and len(rows) == len(expected)
    assert contaminated(docs_of({}), table).collect() == []


def test_leaks_are_found_in_any_order_and_clean_texts_are_not(docs_of, spark, rng):
    words = sentence(rng, 30).split()
    item, other = " ".join(words), sentence(rng, 20)
    moved = " ".join([*words[15:], "between", *words[:15]])
    texts = {
        1: f"{sentence(rng, 50)} {item.upper()} {sentence(rng, 9)}",
        2: f"{sentence(rng, 10)} {moved}",
        3: " ".join(words[:20]) + sentence(rng, 40),  # two thirds of the item
        4: sentence(rng, 300),
        5: None,
        6: "",
    }
    benchmark = spark.createDataFrame(
        [(1, item), (2, other), (2, other), (3, None), (4, "too short"), (None, item)], "item_id bigint, text string"
    )
    rows = contaminated(docs_of(texts).withColumn("item_id", F.lit(9)), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.tiled_words, r.n_tiles) for r in rows} == {(1, 1, 30, 1), (2, 1, 30, 2)}
    assert contaminated(docs_of(texts), benchmark.limit(0)).collect() == []

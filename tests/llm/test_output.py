"""Shards, chat formatting, token ids and the whole pipeline on small made-up inputs."""

from __future__ import annotations

import hashlib
import random
import struct
import tracemalloc
import zlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm.chat_format import SEGMENT, Renderer, each_turn_alone, format_turns, read_back, turn_template, unescape
from shoplake.llm.pieces import REMEMBERED_LENGTH, Encoder, default_model, encode_texts, load_model
from shoplake.llm.shards import shard_by_bytes
from tests.llm.conftest import sentence


def test_shards_are_contiguous_and_near_equal(docs_of, rng):
    texts = {i: "é" * rng.randrange(200) for i in range(500)} | {500: None, 501: "x" * 3000}
    rows = shard_by_bytes(docs_of(texts).withColumn("size", F.lit("clash")), 7).orderBy("doc_id").collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    total = dict.fromkeys(range(7), 0)
    slots: dict[int, list[int]] = {}
    for r in rows:
        total[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(found == list(range(len(found))) for found in slots.values())
    assert all(abs(t - sum(sizes.values()) / 7) <= max(sizes.values()) for t in total.values())
    assert shard_by_bytes(docs_of({}), 7).collect() == []


TURNS = "conv_id bigint, turn bigint, role string, text string"


def test_conversations_read_back_as_they_were(spark, rng):
    marks = ["###", "####", "</turn>", "\\", "\\h", ": ", "\n", "", "### assistant: x </turn>\n", "é😀"]
    talk = {i: [(t, rng.choice(["user", "assistant", "a: b"]), rng.choice(marks) + rng.choice(marks)) for t in range(n)]
            for i, n in enumerate([1, 2, 5, 3 * SEGMENT + 2])}
    talk[9] = [(0, "", "")]
    rows = [(i, *turn) for i, turns in talk.items() for turn in turns]
    rng.shuffle(rows)
    rows = [(i, t, r or None, x or None) for i, t, r, x in rows]
    spans = format_turns(spark.createDataFrame(rows, TURNS).withColumn("piece", F.lit(1)))
    got = {r.conv_id: r for r in read_back(spans).collect()}
    assert set(got) == set(talk) and not spans.where("rewritten").count()
    for i, turns in talk.items():
        said = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        whole = turn_template([(role, text) for _, role, text in turns])
        assert (got[i].n_turns, got[i].turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert got[i].formatted_chars == len(whole)


def test_templates_that_rewrite_history_are_marked():
    def last_only(messages):  # shows only the last turn in full
        return "".join(f"[{text if m == len(messages) - 1 else '...'}]" for m, (_, text) in enumerate(messages))

    def numbered(messages):  # depends on how many turns came before
        return "".join(f"{m}:{text};" for m, (_, text) in enumerate(messages))

    renderer = Renderer(last_only)
    assert [renderer.add("user", text)[3] for text in ("one", "two", "three")] == [False, True, True]
    renderer = Renderer(each_turn_alone(numbered))  # which is not true
    assert any(renderer.add("user", "same")[3] for _ in range(SEGMENT + 1))
    renderer = Renderer(turn_template)
    piece, start, end, _ = renderer.add("user", "x ### y")
    assert unescape(piece[start:end]) == "x ### y"


def test_long_conversations_are_rendered_with_their_whole_history():
    talk = [("user", f"text {i}") for i in range(2 * SEGMENT + 5)]

    def numbered(messages):
        return "".join(f"{m}:{text};" for m, (_, text) in enumerate(messages))

    def trimmed(messages):  # forgets what is too long ago
        return numbered(messages[-SEGMENT - 8 :])

    renderer = Renderer(numbered)
    rows = [renderer.add(*turn) for turn in talk]
    assert "".join(piece for piece, *_ in rows) == numbered(talk) and not any(row[3] for row in rows)
    assert all(piece[start:end] == text for (piece, start, end, _), (_, text) in zip(rows, talk))
    renderer = Renderer(trimmed)
    assert [renderer.add(*turn)[3] for turn in talk] == [i >= SEGMENT + 8 for i in range(len(talk))]


def test_ids_equal_the_library_and_decode(docs_of, rng):
    from sentencepiece import SentencePieceProcessor

    model = load_model(default_model())
    encoder, library = Encoder(model), SentencePieceProcessor(model_file=default_model())
    alphabet = "aaeeinorst  \n\t.,éßñ漢字😀\x00　ABC019▁"
    texts = ["", " ", "   a", "a   ", "\n\n", "the theatre", " " * 40 + "x", "in" * 300]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += [sentence(rng, 30) for _ in range(100)]
    rows = encode_texts(docs_of([*enumerate(texts), (-1, None)]), model).collect()
    assert {r.doc_id: r.ids for r in rows} == dict(enumerate(map(library.encode, texts))) | {-1: []}
    assert all(r.exact == ("▁" not in (texts[r.doc_id] if r.doc_id >= 0 else "")) for r in rows)
    assert encoder.decode(library.encode("à la\ncarte")) == "à la\ncarte"


def field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer."""

    def whole(n: int) -> bytes:
        return bytes([n & 127 | 128]) + whole(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, float):
        return whole(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return whole(number << 3) + whole(value)
    return whole(number << 3 | 2) + whole(len(value)) + value


def test_unigram_ids_with_a_normaliser_equal_the_library(docs_of, rng, scratch_dir):
    from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

    texts = set("▁abcdefi.é") | {"▁" * rng.randrange(2) + "".join(rng.choices("abcdefié", k=rng.randint(2, 5))) for _ in range(300)}
    pieces = [(b"<unk>", 0.0, 2), (b"<s>", 0.0, 3), (b"</s>", 0.0, 3)]
    pieces += [(b"<0x%02X>" % value, 0.0, 6) for value in range(256)]
    pieces += [(text.encode(), -rng.randrange(100, 9000) / 512, 1) for text in sorted(texts)]
    model_file = b"".join(field(1, field(1, p) + field(2, score) + field(3, kind)) for p, score, kind in pieces)
    model_file += field(2, field(3, 1) + field(35, 1))  # unigram with byte fallback
    model_file += SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    for name, spaces in (("kept", 0), ("single", 1)):
        path = f"{scratch_dir}/{name}.model"
        with open(path, "wb") as file:
            file.write(model_file + field(3, field(3, 1) + field(4, spaces) + field(5, 1)))
        model, library = load_model(path), SentencePieceProcessor(model_file=path)
        assert len(model.rules) > 1000 and not model.byte_pair
        alphabet = ["a", "b", "c", "d", "e", "f", "ﬁ", "é", "e\u0301", "Ａ", " ", "  ", "\t", "\u3000", "漢", "½", "\u200b", "."]
        texts = ["", " ", "  ", "ﬁ  e\u0301 ", "abcdef" * 60] + ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(600)]
        encoder = Encoder(model)
        for text in texts:
            assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text), text
        together = Encoder(model).encode_all(texts)
        assert [np.frombuffer(ids, np.int32).tolist() for ids in together] == library.encode(texts)
        ids = library.encode("abc ﬁ e\u0301")
        assert encoder.decode(ids) == "abc fi é"


def test_memory_of_an_encoder_is_bounded(docs_of, rng):
    encoder = Encoder(load_model(default_model()))
    word = "".join(rng.choices("abcdefghij", k=20_000))
    encoder.encode(word)
    assert all(len(known) <= REMEMBERED_LENGTH for table in (encoder, encoder.begun) for known in table)
    table = docs_of([(1, word), (1, word), (None, "a b")]).withColumn("ids", F.lit("clash"))
    rows = encode_texts(table, encoder.model).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1] and all(r.exact for r in rows)
    assert encode_texts(table.limit(0), encoder.model).collect() == []


def test_an_encoder_stays_small_over_many_new_words(rng):
    encoder = Encoder(load_model(default_model()))
    words = ["".join(rng.choices("aeinorst", k=20)) for _ in range(20_000)]
    tracemalloc.start()
    try:
        packed = [encoder.encode_all(words[at : at + 1000]) for at in range(0, len(words), 1000)]
        size = sum(map(len, sum(packed, [])))
        del packed
        assert size and tracemalloc.get_traced_memory()[0] < 25e6  # bytes
    finally:
        tracemalloc.stop()


def test_many_new_words_are_read_side_by_side(rng, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=default_model())
    letters = ["a", "e", "n", "r", "s", "t", "th", "ing", ".", ",", "é", "ß", "漢", "😀", "\x00", "\U000e0041"]
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(20)) for _ in range(300)]
    encoder = Encoder(load_model(default_model()))
    monkeypatch.setattr(encoder, "path", None)  # reads one word after the other
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.encode_all(texts)] == library.encode(texts)


def test_pipeline_keeps_clean_documents_and_their_columns(docs_of, spark, rng, scratch_dir):
    random.seed(3)
    clean = {i: sentence(rng, 90) for i in range(40)}
    item = sentence(rng, 25)
    passage = sentence(rng, 60)
    texts = clean | {
        50: clean[7],
        51: clean[8] + " more",
        52: "short",
        53: f"{sentence(rng, 60)} {item} {sentence(rng, 10)}",
        54: f"{passage} {sentence(rng, 90)}",
        55: f"{sentence(rng, 90)} {passage}",
    }
    docs = docs_of(texts).withColumn("carried", F.lit("own")).withColumn("places", F.lit(1))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "carried", "places"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == set(clean) | {54, 55}
    assert all(kept[i].text == text for i, text in clean.items())
    assert passage in kept[54].text and passage.split()[30] not in kept[55].text
    assert kept[55].n_chars == len(kept[55].text)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(kept)

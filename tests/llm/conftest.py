"""Helpers for small corpora. All texts in these tests are made up for them."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(n))


@pytest.fixture()
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture()
def docs_of(spark):
    """A ``documents`` table from ``{doc_id: text}`` or a list of pairs."""

    def make(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in pairs], DOCS)

    return make

"""Toxicity by a chain of linear classifiers.

Each category of a chain has a logistic regression over the words of a text and their first letters,
which also catch bent and compounded forms. It also sees the probabilities of the categories before
it, so that a related category informs the next one. While training, those probabilities come from
models that did not see the document (out-of-fold predictions); otherwise the later models would
trust them more than they deserve.

The models are fitted on a bounded sample of the labelled rows; all documents are scored, as whole
texts, where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shoplake.llm.words import SPACE, span_hashes, split_words

FEATURE_BITS = 18
STEM_BYTES = (5, 7)
FOLDS = 3
# Most labelled documents the models are fitted on, picked by a hash of their id.
TRAINING_ROWS = 12_000
# A word counts if its share of documents differs between the classes by so many standard errors:
# texts hold far more words than there are labels, and a model of all of them learns names by heart.
LEAST_DEVIATION = 5.0

# White space and ASCII punctuation end a word here.
BREAKS = SPACE.copy()
BREAKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


@dataclass(frozen=True)
class Linear:
    """Weights of the hashed words, of the earlier categories' log-odds, and the constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float


@dataclass(frozen=True)
class Chain:
    """Fitted models in the order of their categories."""

    categories: tuple[str, ...]
    models: tuple[Linear, ...]


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts: its first row, distinct features text by text, and where each text's begin."""
    for words in split_words(texts, lower=True, breaks=BREAKS):
        found = [words.hash]
        for size in STEM_BYTES:
            stems = span_hashes(words.data, words.start, np.minimum(words.end, words.start + size), lower=True)
            found.append(stems + np.uint64(size))
        keys = np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)
        rows = np.tile(words.row, len(found)).astype(np.uint64)
        distinct = np.unique((rows << np.uint64(FEATURE_BITS)) | keys)
        row = (distinct >> np.uint64(FEATURE_BITS)).astype(np.int64)
        features = (distinct & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)
        yield words.first_row, features, np.searchsorted(row, np.arange(words.n_rows + 1))


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0.0, np.cumsum(values))[begins])


def _odds(model: Linear, features: np.ndarray, begins: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return _sums(model.words[features], begins) + earlier @ model.earlier + model.constant


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def telling_features(features: np.ndarray, row: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Which of all possible features are clearly more frequent in one class than in the other."""
    positive = np.bincount(features, target[row], 1 << FEATURE_BITS)
    found = np.bincount(features, minlength=1 << FEATURE_BITS)
    n, n_positive = len(target), target.sum()
    if not 0 < n_positive < n:
        return np.zeros(1 << FEATURE_BITS, bool)
    share = found / n
    gap = positive / n_positive - (found - positive) / (n - n_positive)
    error = np.sqrt(share * (1 - share) * (1 / n_positive + 1 / (n - n_positive)))
    return np.abs(gap) > LEAST_DEVIATION * np.maximum(error, 1e-12)


def fit_linear(
    features: np.ndarray, begins: np.ndarray, earlier: np.ndarray, target: np.ndarray, steps: int = 200
) -> Linear:
    """Logistic regression by full-batch gradient steps, each weight at its own pace (Adagrad)."""
    row = np.repeat(np.arange(len(target)), np.diff(begins))
    telling = telling_features(features, row, target)
    kept = telling[features]
    columns = np.cumsum(telling) - 1  # the few telling features, numbered anew
    row, chosen, n_words = row[kept], columns[features[kept]], int(telling.sum())
    begins = np.searchsorted(row, np.arange(len(target) + 1))
    weights = np.zeros(n_words + earlier.shape[1] + 1)
    pace = np.full(len(weights), 1e-8)
    for _ in range(steps):
        odds = _sums(weights[:n_words][chosen], begins) + earlier @ weights[n_words:-1] + weights[-1]
        miss = (_probability(odds) - target) / max(1, len(target))
        slope = np.concatenate([np.bincount(chosen, miss[row], n_words), earlier.T @ miss, [miss.sum()]])
        slope[:-1] += 1e-4 * weights[:-1]
        pace += slope**2
        weights -= 0.5 * slope / np.sqrt(pace)
    words = np.zeros(1 << FEATURE_BITS)
    words[telling] = weights[:n_words]
    return Linear(words, weights[n_words:-1].copy(), float(weights[-1]))


def _rows(features: np.ndarray, begins: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(begins)
    return features[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[chosen]))


def fit_chain(labelled: DataFrame, categories: Sequence[str]) -> Chain:
    """Fit one model per category on ``labelled`` (``doc_id``, ``text``, a 0/1 column per category).

    Rows with a null in a category are left out; a null text has no words. ``TRAINING_ROWS`` rows at
    most are used, chosen by a hash of ``doc_id``. Without any rows every probability is one half.
    """
    known = labelled.select("doc_id", "text", *categories).dropna(subset=list(categories))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, begins in text_features(batch["text"]):
                part = batch.slice(first, len(begins) - 1).drop_columns(["text"])
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(features))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "features"])

    table = sample.mapInArrow(extract, sample.drop("text").schema.add("features", ArrayType(IntegerType()))).toArrow()
    lists = table["features"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    begins, features = lists.offsets.to_numpy().astype(np.int64), lists.values.to_numpy()
    fold = np.arange(len(begins) - 1) % FOLDS  # rows come in the order of a hash
    earlier, models = np.zeros((len(fold), 0)), []
    for place, category in enumerate(categories):
        target = table[category].to_numpy().astype(float)
        models.append(fit_linear(features, begins, earlier, target))
        if place + 1 < len(categories):
            unseen = np.zeros(len(fold))
            for f in range(FOLDS):
                inside, outside = fold == f, fold != f
                model = fit_linear(*_rows(features, begins, outside), earlier[outside], target[outside])
                unseen[inside] = _odds(model, *_rows(features, begins, inside), earlier[inside])
            earlier = np.column_stack([earlier, np.tanh(unseen / 4)])
    return Chain(tuple(categories), tuple(models))


def score_texts(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and a probability ``p_<category>`` for every row; a null text has no words."""
    chain_of_task = docs.sparkSession.sparkContext.broadcast(chain)  # a few megabytes, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = chain_of_task.value
        for batch in batches:
            for first, features, begins in text_features(batch["text"]):
                earlier, columns = np.zeros((len(begins) - 1, 0)), []
                for model in chain.models:
                    odds = _odds(model, features, begins, earlier)
                    columns.append(pa.array(_probability(odds)))
                    earlier = np.column_stack([earlier, np.tanh(odds / 4)])
                ids = batch["doc_id"].slice(first, len(begins) - 1)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", *(f"p_{c}" for c in chain.categories)])

    return docs.select("doc_id", "text").mapInArrow(
        score, ", ".join(["doc_id bigint", *(f"p_{c} double" for c in chain.categories)])
    )


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` with its probabilities of being poor and toxic, and the verdict ``toxic``.

    The chain runs from poor quality to toxicity, the two categories the labels tell apart.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("poor"), "toxic"
    )
    # Only the sample's texts are looked up, not those of all labelled documents.
    sample = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    chain = fit_chain(docs.join(sample, "doc_id"), ("poor", "toxic"))
    return score_texts(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)

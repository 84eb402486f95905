"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, works on everything the step
before kept, and returns a table with the columns of ``documents`` (the last one: token ids). ``run``
writes the result of each step as Parquet under the shared checkpoint folder and reads it again, so a
lost executor costs one step at most.

Steps name the documents they drop and keep the rest, so a row with a null id is never dropped. Rows
with equal ids are judged as one document.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import contaminated
from shoplake.llm.near_dedup import near_duplicate_groups
from shoplake.llm.pieces import default_model, encode_texts, load_model
from shoplake.llm.quality_rules import judge_quality
from shoplake.llm.substring_dedup import without_repeats
from shoplake.session import work_dir


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` is in ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the labels under ``sf_dir``."""
    verdicts = judge_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, verdicts.where("NOT kept")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, similarity of 0.8 or more."""
    return without(docs, near_duplicate_groups(docs).where("NOT kept")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without passages of 20 words or more that occurred earlier; ``n_chars`` follows the text."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = without_repeats(docs, carried=others)
    columns = {name: F.col(f"carried.`{name}`") for name in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in others:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(columns["n_chars"])
    kinds = {field.name: field.dataType for field in docs.schema}
    return cut.select(*(columns[name].cast(kinds[name]).alias(name) for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote no item of the benchmark under ``sf_dir``."""
    return without(docs, contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, load_model(default_model()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs

"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule compares one measure of a text with a cutoff. Labelled documents serve as holdout:
for every stratum (language), rule and candidate cutoff, the good documents the rule would
reject are counted, and an exact binomial test decides whether the true share of good
documents rejected can exceed the rule's limit. The test level is divided by the number of
tests (Bonferroni), so with probability ``1 - error`` no chosen cutoff breaks its limit. The
strictest cutoff that passes is used; a rule without one is switched off in that stratum.

Everything is built-in DataFrame functions, one pass over each text, no shuffle of texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.graphs import checkpointed

WHITE_SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def default_rules() -> dict[str, tuple[str, list[float]]]:
    """Rule name -> (SQL expression over the measures, candidate cutoffs from lenient to strict)."""
    steps = [0.5, 0.3, 0.2, 0.1, 0.05, 0.02]
    return {
        "symbols": ("try_divide(n_symbols, word_chars)", steps),
        "shouting": ("try_divide(n_capitals, word_chars)", [0.7, 0.5, 0.4, 0.3, 0.2]),
        "repeated_words": ("try_divide(n_repeat_words, n_words)", steps),
        "repeated_lines": ("try_divide(n_dup_lines, n_lines)", steps),
    }


@dataclass(frozen=True)
class Risk:
    """Each rule may reject at most ``limit`` of a stratum's good documents, but for ``error`` of all runs."""

    limit: float = 0.01
    error: float = 0.05
    rules: dict[str, tuple[str, list[float]]] = field(default_factory=default_rules)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over one whole text; every count of a null text is 0."""
    text = F.coalesce(text, F.lit(""))
    return {
        "words": F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""),
        "lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")) != ""),
        "n_symbols": (F.size(F.split(text, SYMBOLS)) - 1).cast("long"),
        "n_capitals": (F.size(F.split(text, "[\\p{Lu}!]")) - 1).cast("long"),
    }


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and wherever ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the array, first find included.

    Most texts repeat no window and need no more than a distinct count. In the others the windows
    are sorted by fingerprint, so equal ones become neighbours: n log n work for a long text.
    """
    windows = F.slice(
        bound(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))),
        1,
        F.greatest(F.size(words) - 2, F.lit(0)),
    )
    return bound(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            bound(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), _covered)
        ),
    )


def _covered(windows: Column) -> Column:
    """Number of words under the windows whose fingerprint equals a neighbour's."""
    twins = F.filter(
        windows, lambda w, i: F.coalesce(w["h"] == F.get(windows, i - 1)["h"], F.lit(False))
        | F.coalesce(w["h"] == F.get(windows, i + 1)["h"], F.lit(False))
    )
    return F.size(F.array_distinct(F.flatten(F.transform(twins, lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))))


def with_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and the measures of every document."""
    measures = text_measures(F.col("text"))
    split = docs.select("doc_id", "lang", *(c.alias(name) for name, c in measures.items()))
    return split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def log_binomial_tail(n: Column, k: Column, p: float) -> Column:
    """Logarithm of the chance of at most ``k`` hits in ``n`` trials of chance ``p``, summed term by term."""
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(state["total"], term)
        total = top + F.log(F.exp(state["total"] - top) + F.exp(term - top))
        return F.struct(term.alias("term"), total.alias("total"))

    start = F.struct(first.alias("term"), first.alias("total"))
    hits = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(hits, start, add, lambda state: state["total"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: Risk) -> DataFrame:
    """``(stratum, rule, cutoff)``: the strictest cutoff of each rule that keeps its limit.

    The holdout is every labelled good document (``quality`` = 1) that passes the base rules. A
    document labelled twice counts once, and as good only if no label calls it bad.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("least")).where("least = 1").select("doc_id")
    holdout = measured.where(~F.col("base_failed")).join(good, "doc_id", "left_semi")
    tried = F.array(
        *(
            F.struct(
                F.lit(rule).alias("rule"), F.lit(float(c)).alias("cutoff"), F.coalesce(F.expr(value) > c, F.lit(False)).cast("long").alias("hit")
            )
            for rule, (value, cutoffs) in risk.rules.items()
            for c in cutoffs
        )
    )
    counts = (
        holdout.select(F.coalesce("lang", F.lit("")).alias("stratum"), F.inline(tried))
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.count("*").alias("n"), F.sum("hit").alias("k"))
    )
    tests = counts.agg(F.count("*").alias("n_tests"))
    safe = log_binomial_tail(F.col("n"), F.col("k"), risk.limit) <= F.log(F.lit(risk.error) / F.col("n_tests"))
    return (
        counts.join(F.broadcast(tests))  # one row
        .where((F.col("k") <= F.col("n") * risk.limit) & safe)
        .groupBy("stratum", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, risk: Risk | None = None) -> DataFrame:
    """One row per document: ``doc_id``, the measures, ``base_failed``, ``kept`` and the ``broken`` rules.

    A document is kept if it passes the base rules (enough words, not mostly repeated ones) and
    exceeds no chosen cutoff of its language. A null text has no words and fails the base rules; a
    null language is a stratum of its own; repeated rows are judged alike; other columns are ignored.
    Without labels for a language only the base rules apply there.
    """
    risk = risk or Risk()
    measured = checkpointed(with_measures(docs))
    cutoffs = (
        choose_cutoffs(measured, labels, risk)
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))  # one per rule
    )
    broken = F.filter(
        F.array(
            *(
                F.when(F.expr(value) > F.col("cutoffs")[rule], F.lit(rule))
                for rule, (value, _) in risk.rules.items()
            )
        ),
        lambda rule: rule.isNotNull(),
    )
    return (
        measured.withColumn("stratum", F.coalesce("lang", F.lit("")))
        .join(cutoffs, "stratum", "left")
        .withColumn("broken", broken)
        .select(
            "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"), "broken"
        )
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document under ``root``, with the measures behind it."""
    return judge_quality(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    )

"""Quality rules for documents, run as a short-circuit cascade.

Each rule is a condition that rejects a document. Rules are timed on a sample, then ordered by
the share of documents they reject per second of work, so that most bad documents leave before
the dear rules run. The order changes only the cost: a document is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import SPACE, let, settled, window_hashes, words_of
from eventide.session import table_path


@dataclass(frozen=True)
class Rule:
    """A named condition on the columns of ``text_measures`` that rejects a document."""

    name: str
    rejects: Callable[[], Column]


def _share(matches: Callable[[Column], Column]) -> Column:
    return F.size(F.filter("words", matches)) / F.greatest(F.size("words"), F.lit(1))


def _stutters() -> Column:
    """Share of words that equal the word before."""
    same = F.zip_with(F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), "words", lambda a, b: a == b)
    return F.size(F.filter(same, lambda x: x)) / F.greatest(F.size("words"), F.lit(1))


#: Scripts that set no spaces between words, so that counts of words say little.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _unspaced() -> Column:
    """Characters of the text in scripts without spaces."""
    return F.length(F.regexp_replace(F.coalesce("text", F.lit("")), f"[^{UNSPACED}]+", ""))


def _letterless(word: Column) -> Column:
    """Whether a word has no letter of any script. Case tells most words apart without a search."""
    return (F.lower(word) == F.upper(word)) & ~word.rlike(r"\p{L}")


#: Clean prose stays far from every limit here.
RULES = [
    Rule("symbols", lambda: F.col("n_symbols") > 0.1 * F.col("n_words")),
    Rule("word_length", lambda: ~(F.col("word_chars") / F.greatest("n_words", F.lit(1))).between(2, 12)
         & (2 * _unspaced() < F.col("word_chars"))),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") > 0.4 * F.size(F.split(F.coalesce("text", F.lit("")), "\n"))),
    Rule("letterless_words", lambda: _share(_letterless) > 0.3),
    Rule("capitals", lambda: _share(lambda w: (w == F.upper(w)) & (w != F.lower(w)) & (F.length(w) > 1)) > 0.5),
    Rule("stutter", lambda: _stutters() > 0.25),
]

REPEATED_PASSAGES = Rule("repeated_passages", lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
BASE_RULES = [Rule("too_short", lambda: F.col("n_words") < 10), REPEATED_PASSAGES]
#: For corpora with scripts that set no spaces, where a long text may be one word.
BASE_RULES_ANY_SCRIPT = [Rule("too_short", lambda: (F.col("n_words") < 10) & (_unspaced() < 20)), REPEATED_PASSAGES]


def repeated_words(words: Column, size: int = 5) -> Column:
    """Words that lie in a run of ``size`` words found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeats = let(by_hash, lambda rows: F.filter(rows, lambda r, i: (F.get(rows, i - 1)["hash"] == r["hash"])
                                                     | (F.get(rows, i + 1)["hash"] == r["hash"])))
        places = F.sort_array(F.transform(repeats, lambda r: r["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-size).alias("last"))
        return F.aggregate(places, start, lambda acc, at: F.struct(
            (acc["words"] + F.least(F.lit(size), at - acc["last"])).alias("words"), at.alias("last")))["words"]

    return let(window_hashes(words, size), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0))


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words`` and the counts that rules read. A null text counts as one without words."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    return (docs.withColumn("words", words_of(F.col(text)))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("n_repeat_words", repeated_words(F.col("words")).cast("long")))


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 1000, seed: int = 3) -> list[Rule]:
    """The rules by falling share of rejected documents per second, measured on a sample."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = text_measures(docs.sample(share, seed=seed)).persist()
    try:
        rows = sample.count()
        if not rows:
            return rules
        worth = {}
        for rule in rules:
            began = time.monotonic()
            rejected = sample.select(F.count_if(rule.rejects())).first()[0]
            worth[rule.name] = rejected / rows / (time.monotonic() - began)
        return sorted(rules, key=lambda r: -worth[r.name])
    finally:
        sample.unpersist()


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a document, null when none does; later rules don't run."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.rejects(), F.lit(rule.name)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES, base: list[Rule] = BASE_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, counts, ``base_failed`` (by the rules ``base``: too short or mostly repeated) and ``kept``.

    Empty and null texts fail for want of words. Rows are judged one by one, so repeated rows
    get equal verdicts and an empty table gives an empty result. Other columns play no part.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rules = order_rules(docs, rules)
    measured = text_measures(docs)
    judged = measured.withColumn("base_failed", first_rejection(base).isNotNull()).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(first_rejection(rules).isNull()))
    return settled(judged.select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                 "base_failed", "kept"))


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    return judge_quality(spark.read.parquet(table_path(sf_dir, "documents")))

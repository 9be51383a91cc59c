"""Quality rules as a short-circuit cascade.

Each rule is a condition over counts of the whole text. A bounded sample tells
what a rule costs and how many texts it rejects; the rules then run in order of
rejections per cost, and a rejected text skips the rules that follow. The order
changes the time a run takes, never its result.

A NULL text has no words and fails the base rule, as an empty one does.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.corpus import WORD_BREAKS, read_corpus

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

#: Conditions that reject a text that passed the base rule.
RULES = {
    "symbols": "n_symbols * 10 > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "n_dup_lines * 10 > 3 * size(split(text, '\\n', -1))",
    "few_letters": r"length(regexp_replace(text, '[^\\p{L}]+', '')) * 10 < word_chars * 6",
    # A twentieth of the words; from 2,000 words on, where texts repeat more, as many as grow with the square root.
    "few_distinct_words": "size(array_distinct(words)) * 20 < n_words "
    "AND power(size(array_distinct(words)), 2) < 5 * n_words",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """(doc_id, text, words, and the counts the rules use)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    worded = texts.withColumn("words", F.array_remove(F.split("text", WORD_BREAKS), "")).withColumn(
        "n_words", F.size("words").cast("long")
    )
    windows = worded.withColumn(
        "windows",
        F.expr(
            "IF(n_words < 3, CAST(array() AS array<bigint>), transform(sequence(0, size(words) - 3), "
            "i -> xxhash64(words[i], words[i + 1], words[i + 2])))"
        ),
    )
    # Only texts that repeat a window at all pay for sorting their windows.
    ordered = windows.withColumn(
        "ordered",
        F.expr(
            "IF(size(array_distinct(windows)) = size(windows), NULL, "
            "array_sort(transform(windows, (w, i) -> struct(w AS w, i AS i))))"
        ),
    )
    repeated = (
        "filter(transform(ordered, (o, k) -> IF("
        "(k > 0 AND ordered[greatest(k - 1, 0)].w = o.w) OR "
        "(k < size(ordered) - 1 AND ordered[least(k + 1, size(ordered) - 1)].w = o.w), o.i, -1)), i -> i >= 0)"
    )
    lines = F.expr(f"filter(split(text, '\\n', -1), l -> length(translate(l, '{_BREAKS}', '')) > 0)")
    return (
        ordered.withColumn("lines", lines)
        .withColumn("word_chars", F.length(F.translate("text", _BREAK_CHARS, "")).cast("long"))
        .withColumn("n_symbols", (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn(
            "n_repeat_words",
            F.expr(
                "IF(ordered IS NULL, 0L, CAST(size(array_distinct(flatten("
                f"transform({repeated}, i -> array(i, i + 1, i + 2))))) AS BIGINT))"
            ),
        )
        .drop("windows", "ordered", "lines")
    )


_BREAK_CHARS = " \t\n\x0b\x0c\r"
_BREAKS = r" \t\n\u000B\u000C\r"


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )


def order_rules(counts: DataFrame, rules: dict[str, str], sample_rows: int = 500) -> list[str]:
    """Rule names by rejections per second on at most ``sample_rows`` texts."""
    spark = counts.sparkSession
    sample = spark.createDataFrame(counts.limit(sample_rows).collect(), counts.schema).cache()
    sample.count()
    worth = {}
    for name, condition in rules.items():
        began = time.perf_counter()
        rejected = sample.where(condition).count()
        worth[name] = (rejected + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: dict[str, str], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a text; NULL if none does."""
    verdict = F.when(F.expr(rules[order[0]]), F.lit(order[0]))
    for name in order[1:]:
        verdict = verdict.when(F.expr(rules[name]), F.lit(name))
    return verdict


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """(doc_id, counts, base_failed, kept): one row per input row."""
    counts = text_counts(docs)
    order = order_rules(counts, rules)
    return counts.withColumn("base_failed", base_failed()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & cascade(rules, order).isNull()).alias("kept"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of every document of a folder of tables."""
    return judge_quality(read_corpus(spark, folder))

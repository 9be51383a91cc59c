"""URL filter: fixed host and path rules, and a model for all other URLs.

The model is a logistic regression on hashed character n-grams of host and
path, trained on a small table of URLs with known verdicts.

A NULL URL or one without ``://`` has an empty host and path; no rule fits it
and the model judges it by its intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.corpus import read_corpus

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4, 5)
GRAM_SLOTS = 1 << 14
MAX_TRAINING_ROWS = 5_000


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """(page_id, url, host, path)."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    return (
        urls.select("page_id", "url", rest.alias("rest"))
        .withColumn("host", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), UPPER, LOWER))
        .withColumn("path", F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1))
        .drop("rest")
    )


def fitting_rule(rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` (an attribute) of the longest rule that fits; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(
            rule.path
        )
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Hashed n-grams, those of host and path kept apart by their first character."""
    parts = [
        f"IF(length({part}) < {size - 2}, array(), transform(sequence(0, length({part}) + 2 - {size}), "
        f"i -> concat('{part[0]}', substring(concat('^', {part}, '$'), i + 1, {size}))))"
        for part in ("host", "path")
        for size in GRAM_SIZES
    ]
    return HashingTF(inputCol="grams", outputCol="gram_terms", numFeatures=GRAM_SLOTS, binary=True).transform(
        urls.withColumn("grams", F.expr(f"concat({', '.join(parts)})"))
    ).drop("grams")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit on (host, path, blocked); None when only one verdict occurs."""
    rows = _grams(labelled.select("host", "path", F.col("blocked").cast("double").alias("blocked"))).cache()
    if rows.select("blocked").distinct().count() < 2:
        return None
    model = LogisticRegression(featuresCol="gram_terms", labelCol="blocked", regParam=0.01, maxIter=30).fit(rows)
    rows.unpersist()
    return model


def judge_urls(urls: DataFrame, model: LogisticRegressionModel | None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, p_block); without a model, URLs that no rule fits are allowed."""
    parts = with_host_and_path(urls)
    if model is None:
        scored = parts.withColumn("p_block", F.lit(0.0))
    else:
        model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("url_probability")
        scored = model.transform(_grams(parts)).withColumn("p_block", vector_to_array("url_probability")[1])
    learnt = F.when(F.col("p_block") >= 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(
        "page_id",
        "host",
        "path",
        fitting_rule(rules, "name").alias("rule"),
        F.coalesce(fitting_rule(rules, "verdict"), learnt).alias("verdict"),
        "p_block",
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL.

    The table of known verdicts holds up to MAX_TRAINING_ROWS of the URLs that
    a rule decides.
    """
    pages = read_corpus(spark, folder, "pages")
    known = (
        with_host_and_path(pages)
        .withColumn("blocked", fitting_rule(RULES, "verdict") == "block")
        .where("blocked IS NOT NULL")
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(MAX_TRAINING_ROWS)
    )
    return judge_urls(pages, train_url_model(known))

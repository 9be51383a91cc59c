"""Personal data in whole texts: fixed formats, and look-alikes chosen by boosted trees.

Spans of four fixed formats are always reported. Generous generators propose
every other span that could be a contact or a number. Gradient-boosted trees
score them by format and context, and proposals above a threshold calibrated on
held-out texts are added.

The trees learn from all texts. Known addresses and phone numbers, written in
other ways at their own places, are personal data; cut too short to be any, they
are not. Other proposals count as not personal unless they are written like a
known span: those may well be personal data that nobody marked, so neither the
trees nor the threshold learn from them. Examples that look alike to the trees
become one with their joint weight, so training stays small for any number of texts.

All work is done by built-in functions inside the row of a text. Offsets count
code points and exclude the end. NULL texts have no spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.config import fresh_dir
from meteoflow.llm.corpus import read_corpus
from meteoflow.sources.tables import remove_own_folder

# Patterns start where a run of their first characters starts (or where the last
# match ended) and never give characters back, so that long runs take linear time.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CONTACT = r"(?:\G|(?<![^\s()\[\]]))[^\s@()\[\]]++(?:\x20?[(\[]at[)\]]\x20?|@)[^\s@()\[\]]*[^\s@()\[\].,;:!?]"
NUMBER = r"(?:\G|(?<![0-9]))[0-9](?:[\x20()./-]{0,2}[0-9]){6,24}+"

_DIGITS = "regexp_replace(s.found, '[^0-9]', '')"
#: Fixed formats: pattern, strings of which a text must hold one, and what a match must pass.
FORMATS = {
    "email": (EMAIL, ("@",), "true"),
    "ip": (IP, (".",), r"forall(split(s.found, '\\.'), p -> length(ltrim('0', p)) <= 3 AND CAST(right(concat('000', p), 3) AS INT) <= 255)"),
    "card": (CARD, ("",), f"length({_DIGITS}) BETWEEN 14 AND 19 AND luhn_check({_DIGITS})"),
    "phone": (PHONE, ("+",), f"length({_DIGITS}) BETWEEN 10 AND 15"),
}
PROPOSALS = {"contact": (CONTACT, ("@", "at")), "number": (NUMBER, ("",))}

#: Spans sort by their start, then by kind.
SPAN = "struct<start:int,kind:int,end:int,found:string>"
_IS_CONTACT = f"s.kind = {len(FORMATS)}"
_NUMBER = f"IF({_IS_CONTACT}, '', s.found)"
#: What the trees see of a proposal ``s`` in ``open_text``: how it is written,
FORMAT_FEATURES = {
    "contact": _IS_CONTACT,
    "has_domain": rf"{_IS_CONTACT} AND s.found RLIKE '[)\\]@][^)\\]@]*[^)\\]@.]\\.[^)\\]@.]+$'",
    "digits": f"length(regexp_replace({_NUMBER}, '[^0-9]', ''))",
    "first_digits": f"length(regexp_extract({_NUMBER}, '^[0-9]+', 0))",
    "last_digits": f"length(regexp_extract({_NUMBER}, '[0-9]+$', 0))",
    "dots": f"length(regexp_replace({_NUMBER}, '[^.]', ''))",
    "dashes": f"length(regexp_replace({_NUMBER}, '[^-]', ''))",
    "spaces": f"length(regexp_replace({_NUMBER}, '[^ ]', ''))",
    "other_marks": f"length(regexp_replace({_NUMBER}, '[0-9 .-]', ''))",
}
#: and what stands around it.
FEATURES = FORMAT_FEATURES | {
    "after_letter": r"substring(open_text, greatest(s.start - 1, 1), 2) RLIKE '\\p{L} '",
    "before_letter": r"substring(open_text, s.end + 1, 2) RLIKE '^ \\p{L}'",
    "before_end": r"substring(open_text, s.end + 1, 1) RLIKE '^([.,;:]|$)'",
}
FEATURES = {name: f"CAST({sql} AS DOUBLE)" for name, sql in FEATURES.items()}

_LOCAL_NUMBER = r"regexp_replace(s.found, '^\\+([0-9]{1,3}[ .-]+)?', '')"
#: Other ways to write a known span ``s``, and ways to cut it too short.
OTHER_FORMS = {
    "email": [f"replace(s.found, '@', '{at}')" for at in (" (at) ", "(at)", " [at] ", "[at]")],
    "phone": [
        form
        for number in ("substring(s.found, 2)", _LOCAL_NUMBER)
        for form in (number, *(f"regexp_replace(ltrim('(', {number}), '[ ().-]+', '{mark}')" for mark in "- ."))
    ],
}
CUT_FORMS = {
    "email": [f"regexp_replace(s.found, '@([^.]+).*', '{at}$1')" for at in (" (at) ", "(at)", " [at] ", "[at]")],
    "phone": [rf"regexp_extract({form}, '^([^0-9]*[0-9]){{7,9}}', 0)" for form in OTHER_FORMS["phone"]],
}
#: A rewritten phone number without its country code can be too short to be told from other numbers.
LONG_ENOUGH = f"{_IS_CONTACT} OR length({_DIGITS}) >= 10"
#: Characters kept on both sides of a span to learn from.
CONTEXT = 30
PRECISION = 0.95
#: Steps of a score within 1; the threshold lies on one of them.
SCORE_STEPS = 1_000


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_spans(pattern: str, needs: Sequence[str], kind: int, text: str = "text") -> str:
    """SQL for all matches of ``pattern`` in the column ``text`` with their offsets.

    Splitting gives what lies between the matches, so lengths add up to offsets.
    """
    possible = " OR ".join(f"contains({text}, '{part}')" for part in needs)
    return f"""IF({possible}, aggregate(
        zip_with(split({text}, {_literal(pattern)}, -1), regexp_extract_all({text}, {_literal(pattern)}, 0),
            (gap, found) -> named_struct('gap', gap, 'found', found)),
        CAST(named_struct('at', 0, 'spans', array()) AS struct<at:int,spans:array<{SPAN}>>),
        (seen, x) -> CAST(IF(x.found IS NULL, seen, named_struct(
            'at', seen.at + length(x.gap) + length(x.found),
            'spans', array_append(seen.spans, named_struct(
                'start', seen.at + length(x.gap), 'kind', {kind},
                'end', seen.at + length(x.gap) + length(x.found), 'found', x.found)))) AS struct<at:int,spans:array<{SPAN}>>),
        seen -> seen.spans), CAST(array() AS array<{SPAN}>))"""


def _proposed() -> str:
    """SQL for all proposals in ``open_text``."""
    found = [find_spans(*PROPOSALS[name], len(FORMATS) + k, "open_text") for k, name in enumerate(PROPOSALS)]
    return f"concat({', '.join(found)})"


def with_spans(docs: DataFrame) -> DataFrame:
    """Adds ``base`` (spans of the fixed formats, sorted) and ``proposed`` (others, between them).

    ``open_text`` is the text with line feeds in place of ``base``, so that a
    proposal ends where a known span begins.
    """
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind, (name, (pattern, needs, passes)) in enumerate(FORMATS.items()):
        texts = texts.withColumn(name, F.expr(f"filter({find_spans(pattern, needs, kind)}, s -> {passes})"))
    blank = r"overlay(seen PLACING repeat('\n', s.end - s.start) FROM s.start + 1 FOR s.end - s.start)"
    return (
        texts.withColumn("base", F.expr(f"array_sort(concat({', '.join(FORMATS)}))"))
        .withColumn("open_text", F.expr(f"aggregate(base, text, (seen, s) -> {blank})"))
        .withColumn("proposed", F.expr(_proposed()))
    )


@dataclass(frozen=True)
class SpanModel:
    """Score of a proposal ``s`` as SQL, and the least score that counts as personal data."""

    score: str
    threshold: float


def _tree_sql(node) -> str:
    """A fitted regression tree as nested IFs over the features."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    split = node.split()
    feature = list(FEATURES.values())[split.featureIndex()]
    return f"IF({feature} <= {split.threshold()!r}, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})"


def _in_context(spans: str) -> str:
    """SQL for ``spans`` of ``open_text``, each with the text around it, in which its offsets count."""
    start = f"least(s.start, {CONTEXT})"
    return f"""transform({spans}, s -> named_struct(
        'open_text', substring(open_text, s.start - {start} + 1, {start} + s.end - s.start + {CONTEXT}),
        's', named_struct('start', {start}, 'kind', s.kind, 'end', {start} + s.end - s.start, 'found', s.found)))"""


def _rewritten(known: DataFrame, forms: dict[str, list[str]]) -> DataFrame:
    """(name, open_text, s, weight): proposals that hold a span of ``known`` in one of ``forms``.

    All forms of a span weigh as much as one proposal.
    """
    kinds = list(FORMATS)
    written = " ".join(f"WHEN {kinds.index(name)} THEN array({', '.join(ways)})" for name, ways in forms.items())
    return (
        known.selectExpr(
            "name",
            "left(open_text, s.start) AS before",
            "substring(open_text, s.end + 1) AS after",
            f"array_distinct(CASE s.kind {written} END) AS forms",
        )
        .select("name", "before", "after", (1 / F.size("forms")).alias("weight"), F.explode("forms").alias("form"))
        .selectExpr("name", "weight", "length(before) AS start", "length(before) + length(form) AS end",
                    "concat(before, form, after) AS open_text")
        .withColumn("proposed", F.expr(f"filter({_proposed()}, s -> s.start < end AND s.end > start)"))
        .select("name", "open_text", F.explode("proposed").alias("s"), "weight")
    )


def training_examples(docs: DataFrame, folder: str) -> DataFrame:
    """(held_out, personal, features..., weight): what all texts teach, one row for examples that are alike.

    The spans of all texts are found once and written to ``folder``. A row that
    comes twice, with id and text, counts once.
    """
    texts = with_spans(docs.select(F.xxhash64("doc_id", "text").alias("name"), "text"))
    spans = texts.selectExpr("name", f"{_in_context('base')} AS base", f"{_in_context('proposed')} AS proposed")
    spans.dropDuplicates(["name"]).write.parquet(folder)
    spans = docs.sparkSession.read.parquet(folder)

    def described(found: DataFrame, personal: float) -> DataFrame:
        return (
            found.selectExpr(
                "pmod(xxhash64(name, 'fold'), 3) = 0 AS held_out",
                f"{personal}D AS personal",
                "weight",
                *[f"{sql} AS {name}" for name, sql in FEATURES.items()],
            )
            .groupBy("held_out", "personal", *FEATURES)
            .agg(F.round(F.sum("weight"), 6).alias("weight"))
        )

    known = spans.select("name", F.inline("base"))
    others = spans.select("name", F.inline("proposed")).withColumn("weight", F.lit(1.0))
    personal = described(_rewritten(known, OTHER_FORMS).where(LONG_ENOUGH), 1.0)
    others = described(others.unionByName(_rewritten(known, CUT_FORMS)), 0.0)
    written_alike = personal.select(*FORMAT_FEATURES).distinct()
    return personal.unionByName(others.join(written_alike, list(FORMAT_FEATURES), "left_anti"))


def train_span_model(docs: DataFrame) -> SpanModel | None:
    """Fit on the proposals in all texts; None when they are all alike."""
    folder = fresh_dir(docs.sparkSession, "personal-data")
    rows = training_examples(docs, folder).repartition(2, *FEATURES).sortWithinPartitions(*FEATURES, "personal").cache()
    kinds = rows.where("NOT held_out").select("personal").distinct().count()
    if kinds < 2:
        rows.unpersist()
        remove_own_folder(docs.sparkSession, folder)
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    trees = GBTClassifier(labelCol="personal", weightCol="weight", maxIter=8, maxDepth=3, seed=1)
    model = trees.fit(vectors.where("NOT held_out"))
    scored = (
        model.transform(vectors.where("held_out"))
        .select((F.floor(vector_to_array("rawPrediction")[1] * SCORE_STEPS) / SCORE_STEPS).alias("score"), "personal", "weight")
        .groupBy("score")
        .agg(F.sum(F.col("personal") * F.col("weight")).alias("right"), F.sum("weight").alias("all"))
        .orderBy(F.desc("score"))
        .collect()
    )
    rows.unpersist()
    remove_own_folder(docs.sparkSession, folder)
    threshold, right, total = float("inf"), 0.0, 0
    for row in scored:
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row["score"]
    weights = model.treeWeights
    terms = [f"{weight!r}D * {_tree_sql(tree._call_java('rootNode'))}" for weight, tree in zip(weights, model.trees)]
    return SpanModel(" + ".join(terms), threshold - 1e-9)


def find_personal_data(docs: DataFrame, model: SpanModel | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """(``keep``..., text, base, spans): one row per input row.

    ``spans`` holds ``base`` and what the model adds.
    """
    # Other columns travel in one struct, where no name can clash.
    spans = with_spans(docs.select(F.struct(*[F.col(c) for c in keep]).alias("kept_row"), "text"))
    kept = [F.col(f"kept_row.`{c}`").alias(c) for c in keep if c != "text"]
    if model is None or model.threshold == float("inf"):
        return spans.select(*kept, "text", "base", F.col("base").alias("spans"))
    return (
        spans.withColumn("likely", F.expr(f"array_sort(filter(proposed, s -> {model.score} >= {model.threshold!r}D))"))
        .withColumn(
            "added",
            F.expr("filter(likely, (s, i) -> NOT exists(slice(likely, 1, i), o -> o.start < s.end AND o.end > s.start))"),
        )
        .select(*kept, "text", "base", F.expr("array_sort(concat(base, added))").alias("spans"))
    )


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = ", ".join(f"'{name}'" for name in [*FORMATS, *PROPOSALS])
    return F.expr(
        f"array_join(transform({spans}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')"
    )


def redacted(spans: str = "spans") -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    names = ", ".join(f"'{name}'" for name in [*FORMATS, *PROPOSALS])
    return F.expr(
        f"""aggregate({spans}, named_struct('at', 0, 'out', CAST(array() AS array<string>)),
            (seen, s) -> IF(s.start < seen.at, named_struct('at', greatest(seen.at, s.end), 'out', seen.out),
                named_struct('at', s.end, 'out', concat(seen.out, array(
                    substring(text, seen.at + 1, s.start - seen.at),
                    concat('[', element_at(array({names}), s.kind + 1), ']'))))),
            seen -> concat(array_join(seen.out, ''), substring(text, seen.at + 1)))"""
    )


def inspect_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_corpus(spark, folder)
    counts = [
        F.expr(f"CAST(size(filter(base, s -> s.kind = {kind})) AS BIGINT)").alias(f"n_{name}")
        for kind, name in enumerate(FORMATS)
    ]
    return find_personal_data(docs, train_span_model(docs)).select(
        "doc_id",
        *counts,
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
        (F.size("spans") > 0).alias("has_personal_data"),
    )

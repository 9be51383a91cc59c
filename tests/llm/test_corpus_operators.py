"""Every corpus operator against a plain version on small and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflow.llm import (
    contamination,
    near_duplicates,
    personal_data,
    quality,
    repeated_passages,
    shards,
    suffix_index,
    tokens,
    toxicity,
    url_filter,
)


def texts_of(corpus):
    return [(r.doc_id, (r.text or "")) for r in corpus.select("doc_id", "text").collect()]


def key(row):
    return tuple((v is None, str(v)) for v in row)


def same(found, expected):
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def words(text):
    return text.encode().split()


def test_long_texts_encode_like_whole_ones(corpus, nothing):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    encoding = tokens._encoding(ranks)
    encoded = tokens.encode_texts(corpus, ranks, chunk_chars=300, overlap_chars=40)
    found = tokens.decode_ids(encoded, ranks).collect()
    same(
        [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found],
        [(i, encoding.encode_ordinary(text), text.encode()) for i, text in texts_of(corpus)],
    )
    assert tokens.encode_texts(nothing, ranks).count() == 0


def test_repeated_passages(corpus, nothing):
    rows = [(i, words(text)) for i, text in texts_of(corpus)]
    seen = Counter(tuple(w[k : k + 35]) for _, w in rows for k in range(len(w) - 34))
    expected = []
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        kept = b" ".join(word for k, word in enumerate(w) if k not in gone).decode()
        expected.append((i, len(w), len(gone), kept))
    same(repeated_passages.remove_repeated_passages(corpus).collect(), expected)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_strings_of_earlier_documents(corpus, nothing):
    rows = [(i, text.encode()) for i, text in texts_of(corpus)]
    order = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for at, (_, data) in zip(order, rows):
        for k in range(len(data) - 49):
            first[data[k : k + 50]] = min(at, first.get(data[k : k + 50], at))
    expected = []
    for at, (i, data) in zip(order, rows):
        gone = {k + j for k in range(len(data) - 49) if first[data[k : k + 50]] < at for j in range(50)}
        kept = bytes(byte for k, byte in enumerate(data) if k not in gone)
        expected.append((i, len(data), len(gone), sum(k - 1 not in gone for k in gone), kept))
    found = suffix_index.remove_earlier_strings(corpus).collect()
    same([(*r[:4], bytes(r.kept)) for r in found], expected)
    assert suffix_index.remove_earlier_strings(nothing).count() == 0


def test_copied_and_rival_segments_in_batches_of_any_size(spark):
    rng = random.Random(3)
    listed = sorted({(rng.randrange(9), rng.randrange(4), rng.randrange(12)) for _ in range(150)})
    first = {}
    for anchor, content, doc in listed:
        first.setdefault((anchor, content), doc)
    rivals = Counter(anchor for anchor, _ in first)
    copied = Counter((d, c) for a, c, d in listed if d > first[a, c])
    compared = Counter((d, c) for (a, c), d in first.items() if rivals[a] > 1)
    rows = spark.createDataFrame(listed, "anchor long, content long, doc long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in (1, 3, 10000):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            found = suffix_index.sort_segments(rows).collect()
            assert Counter((r.doc, c) for r in found for c in r.copied) == copied
            assert Counter((r.doc, c) for r in found for c in r.compared) == compared
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(corpus, nothing, width, percent):
    sets = []
    for i, text in texts_of(corpus):
        w = [word.lower() for word in words(text)]
        sets.append((i, {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()))
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    expected = []
    for g, (i, x) in zip(group, sets):
        ids = [j for h, (j, _) in zip(group, sets) if h == g and j is not None]
        expected.append((i, len(x), min(ids, default=None)))
    same(near_duplicates.similar_groups(corpus, width, percent).collect(), expected)
    assert near_duplicates.similar_groups(nothing, width, percent).count() == 0


def test_reordered_test_items_leak(spark, nothing):
    item = [f"w{k}" for k in range(40)]
    texts = {
        1: "intro " + " ".join(item) + " end",
        2: " ".join(item[20:]).upper() + " -- between, -- " + " ".join(item[:20]),
        3: " ".join(item[:25]),
        4: " ".join(item[::-1]),
        5: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id long, text string")
    same(contamination.find_leaks(docs, items).collect(), [(1, 7, 1.0, 1), (2, 7, 1.0, 2)])
    assert contamination.find_leaks(nothing, items).count() == 0
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0


def test_quality_counts(corpus, nothing):
    expected = []
    for i, text in texts_of(corpus):
        w = words(text)
        triples = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if triples[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected.append((i, len(w), sum(len(x.decode()) for x in w), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated)))
    found = quality.judge_quality(corpus).collect()
    same([r[:6] for r in found], expected)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert quality.judge_quality(nothing).count() == 0


def test_long_texts_need_distinct_words(spark):
    rng = np.random.default_rng(3)
    rows = [(n, " ".join(f"word{chr(97 + k // 8)}{chr(97 + k % 8)}" for k in rng.integers(0, most, n)))
            for n, most in ((1_999, 60), (3_000, 60), (3_001, 140))]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept) for r in found} == {
        1_999: (False, False), 3_000: (False, False), 3_001: (False, True)}


def test_personal_data_spans(spark, nothing):
    # Made-up contacts and numbers.
    rows = [
        (1, "é a.b@c.example.com, 10.0.0.255 and 10.0.0.256"),
        (2, "card 4111 1111 1111 1111 or 4111 1111 1111 1112; +49 (30) 123-45678."),
        (3, "a@b a@b.c_x@d.e " + "1" * 5000 + " " + "1 " * 3000),
        (4, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, None).select("doc_id", personal_data.listed("base")).collect()
    same(found, [(1, "email:2:19,ip:21:31"), (2, "card:5:24,phone:49:67"), (3, "email:4:9,email:9:15"), (4, "")])
    clean = personal_data.find_personal_data(docs, None).select(personal_data.redacted()).first()[0]
    assert clean == "é [email], [ip] and 10.0.0.256"
    assert personal_data.train_span_model(nothing) is None


def test_spans_with_one_start_are_listed_by_kind(spark):
    # Made-up addresses that begin like another kind of personal data.
    texts = [("10.0.0.1@example.com",), ("+12025550143@example.com",)]
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "text string"), None, keep=())
    assert {r[0] for r in found.select(personal_data.listed("base")).collect()} == {
        "email:0:20,ip:0:8", "email:0:24,phone:0:12"
    }


def test_personal_data_written_in_other_ways(spark):
    # Made-up contacts and numbers. Most phones lack the '+', as in many real texts.
    rng = np.random.default_rng(2)
    words = ["quiet", "river", "stone", "and", "lamp", "over", "was"]

    def text(*found):
        return " ".join(" ".join([*rng.choice(words, 6), x]) for x in found) + " " + " ".join(rng.choice(words, 3))

    rows = []
    for k in range(300):
        a, b, c = (int(n) for n in rng.integers(1000, 9999, 3))
        plus = "+" if k % 3 == 0 else ""
        at = "@" if k % 3 == 0 else " (at) "
        rows.append((k, text(f"{plus}1 ({a % 900 + 100}) 555-{b}", f"{words[k % 7]}.{c % 90}{at}mail{k % 9}.example.com",
                             f"{a}{b}{c}{a}7", f"2024-04-0{k % 9 + 1} 12:{k % 50 + 10}")))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = {
        "call 1 (212) 555-0143 now": "call [number] now",
        "call (212) 555-0143, or not": "call ([number], or not",
        "10.0.0.1 1 (212) 555-0143 10.0.0.2": "[ip] [number] [ip]",
        "ask jo.lamp (at) example.org.": "ask [contact].",
        "ask (jo(at)example.org) or river": "ask ([contact]) or river",
        "пишите: иван@почта.example": "пишите: [contact]",
        "on 2024-04-08 12:30 we met (at) noon": "on 2024-04-08 12:30 we met (at) noon",
        "order 1234567890123456 was over": "order 1234567890123456 was over",
    }
    unseen = spark.createDataFrame(list(enumerate(held_out)), "doc_id long, text string")
    found = personal_data.find_personal_data(unseen, personal_data.train_span_model(docs))
    assert {r.text: r.clean for r in found.select("text", personal_data.redacted().alias("clean")).collect()} == held_out


def test_every_text_teaches_what_personal_data_looks_like(spark, workdir):
    # Made-up numbers, one in each text.
    docs = spark.range(5_000).selectExpr("id AS doc_id", "concat('order ', 1000000000 + id, ' was over') AS text")
    examples = personal_data.training_examples(docs.union(docs.limit(10)), workdir).collect()
    assert sum(r.weight for r in examples) == 5_000
    assert len(examples) == 2


def test_shards_hold_their_limit(corpus, nothing):
    found = shards.place_in_shards(corpus, 2_000)
    same([(r.doc_id, r.n_bytes) for r in found.collect()], [(i, len(text.encode())) for i, text in texts_of(corpus)])
    full = found.groupBy("shard").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")).collect()
    assert all(r.bytes <= 2_000 or r.n == 1 for r in full)
    prefixes = {r.shard.split("-")[0] for r in full}
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)
    assert shards.place_in_shards(nothing).count() == 0


def test_toxicity_on_held_out_texts(spark, nothing):
    # Made-up words stand for insults.
    rng = np.random.default_rng(1)
    rows = []
    for k in range(400):
        toxic = k % 4 == 0
        plain = [f"plain{w}" for w in rng.integers(0, 60, 30)]
        rows.append((k, " ".join(plain + ["scoundrel" if k % 8 else "wretched"] * toxic), int(toxic), int(k % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    chain = toxicity.train_chain(docs, docs.where("doc_id < 300"))
    held_out = toxicity.score_texts(docs.where("doc_id >= 300"), chain).collect()
    assert np.mean([r.toxic == (r.doc_id % 4 == 0) for r in held_out]) > 0.95
    assert toxicity.reject_toxic(docs, chain).columns == docs.columns
    assert toxicity.score_texts(nothing, chain).count() == 0
    assert toxicity.train_chain(nothing, docs) is None


def test_url_rules(spark):
    urls = ["http://A.example.net/en/x?q", "https://x.net/", "http://b.example.com/de/", "http://net.org/fr/a#b", "x", None,
            "http://notnet/", "http://x.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, None).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("x.net", "/", "net/"), ("b.example.com", "/de/", "example.com/de/"),
        ("net.org", "/fr/a", "org/fr/"), ("", "", None), ("", "", None), ("notnet", "/", None), ("x.net", "", None)]
    assert [r.verdict for r in found] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]


def test_toxicity_training_makes_no_python_object_of_every_word(corpus, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    labels = corpus.where("doc_id IS NOT NULL").selectExpr("doc_id", "doc_id % 2 AS quality", "doc_id % 4 < 2 AS toxic")

    def refuse(self, *args):
        raise AssertionError("texts arrive as Python objects")

    monkeypatch.setattr(DataFrame, "collect", refuse)
    monkeypatch.setattr(DataFrame, "toPandas", refuse)
    assert len(toxicity.train_chain(corpus, labels.dropDuplicates(["doc_id"])).models) == 2

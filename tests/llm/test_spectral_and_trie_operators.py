"""SimHash groups, conversation tries, whitening and text cuts against plain versions on small and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from meteoflow.llm import prefix_trie, simhash, tokens, whitening


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))


def plain_groups(fingerprints):
    """Smallest reachable index per index, links at three or fewer differing bits."""
    group = list(range(len(fingerprints)))
    for a in range(len(fingerprints)):
        for b in range(a):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_groups_of_texts(corpus, nothing):
    rows = [(r.doc_id, r.text or "") for r in corpus.select("doc_id", "text").collect()]
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    prints = [plain_fingerprint(text) for _, text in rows]
    expected = [(rows[k][0], f"{prints[k]:016x}", rows[g][0]) for k, g in enumerate(plain_groups(prints))]
    found = [tuple(row) for row in simhash.near_duplicates(corpus).collect()]
    assert Counter(found) == Counter(expected)
    assert simhash.near_duplicates(nothing).count() == 0


def test_long_texts_are_hashed_in_blocks():
    text = ("Ab c\tdé " * 900 + "x" * 500).encode()
    blocks = np.concatenate(list(simhash._shingle_hashes(text, block=97)))
    whole = np.concatenate(list(simhash._shingle_hashes(text)))
    assert blocks.tolist() == whole.tolist()
    assert simhash.fingerprint(text) == plain_fingerprint(text.decode())


def test_chains_of_close_fingerprints_form_one_group(spark):
    """Walks of single and triple bit flips around one value, next to unrelated values and both extremes."""
    rng = np.random.default_rng(3)
    values = [0, (1 << 64) - 1, 7]
    for _ in range(4):
        value = int(rng.integers(1 << 63))
        for _ in range(60):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                value ^= 1 << int(bit)
            values.append(value)
    values = list(dict.fromkeys(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame([(v, k % 5 + 1) for k, v in enumerate(signed)], "fingerprint long, copies long")
    found = dict(map(tuple, simhash.linked_fingerprints(nodes).collect()))
    groups = plain_groups(values)
    assert {v for v in found} == {signed[k] for k, g in enumerate(groups) if groups.count(g) > 1}
    pairs = {(groups[signed.index(v)], component) for v, component in found.items()}
    assert len(pairs) == len({g for g, _ in pairs}) == len({c for _, c in pairs})


CHAT = "conv_id long, turn long, role string, text string, path string, node string"


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up conversations: shared openings, copies, a long one, missing turns, roles and texts."""
    rng = np.random.default_rng(8)
    rows = []
    for conv in range(160):
        for turn in range(int(rng.integers(0, 7))):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "é" * int(rng.integers(0, 3))))
    rows += [(7, None, None, None), (7, None, "user", None), (7, 0, "user", "é"), (900, 3, "user", "alone")]
    rows += [(1000, turn, "user", str(turn % 3)) for turn in range(90)] + [(None, 0, "user", "no conversation")]
    return spark.createDataFrame([(*row, "x", "x") for row in rows], CHAT).repartition(3)



def test_simhash_sends_no_listed_variants_through_the_driver(spark):
    nodes = spark.range(1000).selectExpr("xxhash64(id) AS fingerprint", "1L AS copies")
    plan = simhash._meetings(nodes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def plain_nodes(paths):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * (int(path[-1][-8:], 16) if path else 0)
            leaves[path[:depth]] += not children[path]
    return Counter(
        (
            min(convs),
            len(path),
            min(members[path[:-1]]) if path else None,
            len(convs),
            children[path],
            leaves[path],
            saved[path],
            hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


@pytest.mark.parametrize("shard_turns", [10, 200, 1 << 14])
def test_prefix_nodes_for_any_shard_size(chats, shard_turns):
    paths = prefix_trie.with_shared_openings(prefix_trie.turn_paths(chats))
    expected = plain_nodes([(row.conv_id, tuple(row.path)) for row in paths.collect()])
    found = prefix_trie.prefix_nodes(paths, shard_turns).collect()
    assert Counter(map(tuple, found)) == expected


def test_conversations_open_like_the_first_of_their_hundred(chats):
    plain = {row.conv_id: row.path for row in prefix_trie.turn_paths(chats).collect()}
    assert None not in plain
    rows = sorted((r for r in chats.collect() if r.conv_id == 1000), key=lambda r: r.turn)
    assert [int(step[-8:], 16) for step in plain[1000]] == [len(r.text) for r in rows]
    found = {row.conv_id: row.path for row in prefix_trie.with_shared_openings(prefix_trie.turn_paths(chats)).collect()}
    for conv, path in plain.items():
        shared = zlib.crc32(str(conv).encode()) % 6
        assert found[conv] == plain.get(conv - conv % 100, [])[:shared] + path[shared:]


def test_no_conversations_have_no_trie(chats):
    assert prefix_trie.prefix_nodes(prefix_trie.turn_paths(chats.limit(0))).count() == 0


def test_closing_parentheses_across_blocks():
    rng = np.random.default_rng(1)
    depth = [0]
    for _ in range(3000):
        depth.append(int(rng.integers(1, depth[-1] + 2)))
    opens = 2 * np.arange(len(depth)) - np.array(depth)
    steps = np.full(2 * len(depth), -1)
    steps[opens] = 1
    stack, expected = [], {}
    for at, step in enumerate(steps):
        if step > 0:
            stack.append(at)
        else:
            expected[stack.pop()] = at
    assert prefix_trie.find_close(np.cumsum(steps), opens).tolist() == [expected[at] for at in opens]


def test_whitening_agrees_with_a_dense_solver(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)) * np.linspace(3, 0.5, 12)
    rows = [(k, vector.tolist(), k) for k, vector in enumerate(vectors)] + [(5, vectors[5].tolist(), 0)]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [1e300] * 12, [1.0] * 3]
    frame = spark.createDataFrame(rows + [(-1, v, 0) for v in odd], "vec_id long, embedding array<double>, x long")
    found = whitening.whiten(frame, 5).toPandas()
    assert len(found) == 301 * 5 and (found.vec_id >= 0).all() and (found.n == 301).all()

    x = np.floor(64 * np.array([row[1] for row in rows])).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    white = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    for vec_id, group in found.drop_duplicates(["vec_id", "component"]).groupby("vec_id"):
        group = group.sort_values("component")
        assert np.abs(group.whitened.to_numpy()) == pytest.approx(np.abs(white[vec_id]), abs=1e-9)
        assert (group.deviation == ((301 * x[vec_id] - x.sum(axis=0)) ** 2).sum()).all()
        assert list(group.explained) == pytest.approx(values[::-1][:5] / values.sum(), rel=1e-10)
    assert found.identity_error.iloc[0] < 1e-10


def test_whitening_without_variation(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0])] * 3, schema)).count() == 0
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 0.0]) for k in range(9)], schema)
    assert {row.component for row in whitening.whiten(line).collect()} == {1}


def test_eigenpairs_beyond_the_first_subspace():
    rng = np.random.default_rng(4)
    data = rng.normal(size=(900, 200)) * np.linspace(2, 0.5, 200)
    matrix = data.T @ data / len(data)
    values, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, 200, 8)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:8], rel=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12


def test_white_space_around_cuts_is_encoded_as_in_whole_texts(spark):
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE))
    rng = np.random.default_rng(6)
    parts = ["\n\n", "\r\n", "\t\t", "  ", " ", "word", "it's", "42", "é!", "  ", "\x1f"]
    texts = ["".join(rng.choice(parts, 900)) for _ in range(40)] + ["\n" * 2000, " a" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = tokens.encode_texts(docs, ranks, chunk_chars=100, overlap_chars=30, decode=True).collect()
    encoding = tokens._encoding(ranks)
    assert len(found) == len(texts)
    for row in found:
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()

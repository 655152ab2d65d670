"""Ranked search, vector search and the conversation trie against brute force. Texts and
turns are made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtape.llm import queries
from fixtape.llm.conversation_trie import number_turns, prefix_trie, share_heads, subtree_totals
from fixtape.llm.lexical_search import ranked_search
from fixtape.llm.vector_search import chi_square_quantile, nearest_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _ranked(docs, items, k):
    """Every document scored for every item."""
    own = {i: Counter(TERM.findall((t or "").translate(LOWER))) for i, t in docs}
    own = {i: c for i, c in own.items() if c}
    n, total = len(own), sum(c.total() for c in own.values())
    df = Counter(t for c in own.values() for t in c)
    out = set()
    for item, text in items:
        scored = []
        for i, c in own.items():
            m = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                scored.append((-score, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_ranked_search_equals_brute_force(spark, sf001):
    docs, items = queries.documents(spark, sf001), spark.read.parquet(f"{sf001}/benchmark.parquet")
    want = _ranked([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 10)
    found = [tuple(r) for r in queries.ranked_documents(spark, sf001).select("item_id", "rank", "doc_id", "score").collect()]
    assert len(found) == len(set(found)) and set(found) == want and want


def test_ranked_search_of_odd_rows(spark):
    texts = [None, "", "!?", "Ünï x1", "x1 X1-x1", "x1 X1-x1", "b " * 5000 + "x1", "b c"]
    items = [(1, "X1!"), (2, None), (3, "--"), (4, "ünï"), (5, "b, c. x1"), (5, "ünï"), (6, "Ünï")]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id x1")], "doc_id long, text string").withColumn("n", F.lit(1))
    found = ranked_search(docs, spark.createDataFrame(items, "item_id long, text string"), k=3)
    merged = [(i, t) for i, t in items if i != 5] + [(5, "b, c. x1 ünï")]
    rows = {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()}
    assert rows == {r for r in _ranked([*enumerate(texts), (99, "no id x1")], merged, 3) if r[2] != 99}
    assert ranked_search(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).collect() == []


def _recall(spark, vectors, ask, k):
    ids, rows = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], float)
    found = defaultdict(list)
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    for r in nearest_vectors(df, F.expr(ask), k).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r)
    hits = total = 0
    for q in found:
        scores = rows.astype(np.float32).astype(float) @ rows[ids == q][0].astype(np.float32).astype(float)
        order = [i for i in np.lexsort((ids, -scores.round(12))) if ids[i] != q][:k]
        assert [r["rank"] for r in found[q]] == list(range(1, len(order) + 1))
        assert all(abs(r["score"] - scores[ids == r["vec_id"]][0]) < 1e-9 for r in found[q])
        hits += len({r["vec_id"] for r in found[q]} & set(ids[order].tolist()))
        total += len(order)
    return hits / total, len(found)


def test_vector_search_finds_the_nearest(spark, sf01):
    vectors = [tuple(r)[:2] for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    recall, n = _recall(spark, vectors, "vec_id % 20 = 0", 20)
    assert recall >= 0.9 and n == sum(i % 20 == 0 for i, _ in vectors)


def test_vector_search_in_many_cells_with_copies_and_lengths(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((300, 16))
    rows = centres[rng.integers(0, 300, 9000)] + rng.standard_normal((9000, 16)) * 0.3
    rows *= np.where(rng.random(9000) < 0.1, 5, 1)[:, None]
    rows[:2500] = rows[0]  # one vector very many times
    recall, n = _recall(spark, list(enumerate(rows.tolist())), "vec_id % 100 = 0", 10)
    assert recall >= 0.9 and n == 90


def test_vector_search_of_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [0.5]),
            (8, [0.0, 3.0]), (8, [0.0, 3.0]), (None, [1.0, 1.0]), (9, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("class", F.lit("x"))
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in nearest_vectors(df, F.col("vec_id") < 8, 20).collect()}
    assert found == {(0, 1): (9, 1.0), (0, 2): (7, 0.5), (0, 3): (8, 0.0), (7, 1): (0, 0.5), (7, 2): (9, 0.5), (7, 3): (8, 0.0)}
    assert nearest_vectors(df.limit(0), F.lit(True)).collect() == []
    assert abs(chi_square_quantile(0.95, 2) - -2 * math.log(0.05)) < 1e-6


def _trie(turns):
    """Nodes of the rebuilt conversations by plain loops."""
    talks = defaultdict(list)
    for conv, turn, role, text in turns:
        talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(own)] for c, own in talks.items()}
    rebuilt = {}
    for c, own in talks.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(talks.get(c - c % 5, [])[:h] + own[h:])
    members = defaultdict(set)
    for c, own in rebuilt.items():
        for d in range(len(own) + 1):
            members[own[:d]].add(c)
    kids = Counter(node[:-1] for node in members if node)
    saved, leaves = Counter(), Counter()
    for node, own in members.items():
        size = len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(own) - 1) * size
            leaves[node[:d]] += node not in kids
    return Counter((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), kids[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(map(str, sorted(c for c in own if rebuilt[c] == node))).encode()).hexdigest())
                   for node, own in members.items())


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def test_shared_prefixes_equal_brute_force(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text")
    found = queries.shared_prefixes(spark, sf001).select(COLUMNS).collect()
    assert Counter(map(tuple, found)) == _trie([tuple(r) for r in turns.collect()])


def test_shared_prefixes_of_odd_rows(spark):
    rng = random.Random(3)
    turns = [(c, t, rng.choice(["user", None]), rng.choice(["a", "é", None, ""])) for c in range(60) if c % 15 for t in range(rng.randint(1, 9))]
    turns += [(7, t, "user", str(t % 3)) for t in range(200)] + turns[:40] + [(3, None, "user", "first"), (3, None, None, None)]
    turns += [(c, 0, "user", "same") for c in range(5000, 14000, 2)]
    df = spark.createDataFrame(turns + [(None, 1, "user", "no id")], "conv_id long, turn long, role string, text string")
    build = lambda rows: prefix_trie(*share_heads(number_turns(rows.withColumn("n", F.lit(1))))).select(COLUMNS)
    assert Counter(map(tuple, build(df).collect())) == _trie(turns)
    assert build(df.limit(0)).collect() == []


def test_subtree_totals_of_chains_and_bushes(spark):
    rng = random.Random(8)
    parent = {0: None} | {i: i - 1 for i in range(1, 150)} | {i: rng.randrange(max(0, i - 60), i) for i in range(150, 500)}
    want = Counter()
    for i in parent:
        at = i
        while at is not None:
            want[at] += i
            at = parent[at]
    tree = spark.createDataFrame([(i, p, i) for i, p in parent.items()], "node long, parent long, v long")
    assert {r["node"]: r["v"] for r in subtree_totals(tree, ["v"]).collect()} == {i: want[i] for i in parent}


def test_long_conversations_take_no_more_jobs(spark):
    """Deep tries need as few Spark jobs as flat ones. Turns are made up for the test."""
    def jobs(length: int) -> int:
        turns = spark.range(40 * length).selectExpr("id % 40 as conv_id", "id div 40 as turn", "'user' as role", "string(id % 7) as text")
        spark.sparkContext.setJobGroup(f"trie {length}", "")
        assert prefix_trie(*share_heads(number_turns(turns))).count() > length
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trie {length}"))

    few = jobs(2)
    assert 0 < jobs(300) <= few + 3

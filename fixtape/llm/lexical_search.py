"""Ranked lexical search for a set of queries by buckets of impact vectors.

A document is a vector with one impact for each of its terms, which grows with the term's
frequency and falls with the document's length; a query's score is the sum of these impacts
times the terms' weights, all in integers. The best documents of every query are found
without scoring all of them:

1. One pass over the texts counts each document's terms and keeps those that a query holds.
2. Each task orders the vectors of its documents by length (norm) and cuts them into
   buckets of similar length. By the Cauchy-Schwarz inequality a bucket whose longest vector,
   times the query's length, stays below the query's k-th best score so far is skipped, and
   with it all buckets behind it.
3. Inside a bucket the same bound, applied to the query's heaviest terms one at a time,
   gives the range in which a document's share of that term must lie. Documents outside it
   are left out, and the others are scored exactly.
4. The best of all tasks are merged, at most ``k`` per task and query.

Queries are searched in blocks of ``QUERY_BLOCK``, so that what a task holds of them is
bounded; no documents are shuffled.

Defined results for odd rows: null and empty texts have no terms and count as no document;
null, empty and termless queries find nothing; rows with the same query id are one query
with the terms of all; rows with a repeated document id are ranked one by one; rows with a
null document id count in the statistics and are not ranked; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixtape.session import shared_dir

QUERY_BLOCK = 1024
#: Bytes of a text that are split at once.
CHUNK = 1 << 22
#: Vector entries that a task orders at once, and documents in one bucket of them.
BLOCK_ENTRIES = 1 << 22
BUCKET = 4096
#: The shortest vector of a bucket has at least this share of the length of the longest.
SIMILAR = 0.9
#: Terms of a query whose share bounds the documents of a bucket.
FOCUS = 3
#: Room for rounding errors of the bounds, which are taken in floating point.
SLACK = 1 + 1e-9

#: A-Z become lower case; ASCII characters other than letters and digits become blanks.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    text, start = (text or b"").translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + CHUNK)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: id, ``n`` terms, and the number and frequency of those in the vocabulary."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                n, found = 0, Counter()
                for part in terms(text):
                    n += len(part)
                    found.update(filter(vocabulary.__contains__, part))
                rows.append((n, [vocabulary[t] for t in found], list(found.values())))
            yield pd.DataFrame(rows, columns=["n", "terms", "tf"]).assign(id=frame["id"])[["id", "n", "terms", "tf"]]

    return docs.select(F.col("id"), F.col("text").cast("binary").alias("text")).mapInPandas(
        count, "id long, n long, terms array<int>, tf array<int>")


class _Search:
    """The best documents of a block of queries among those that one task has seen."""

    def __init__(self, queries: list[np.ndarray], weight: np.ndarray, k: int) -> None:
        self.queries, self.weight, self.k = queries, weight, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)  # scores, ids
        self.least = np.zeros(len(queries), np.int64)
        # A weight is shared between both vectors, so that the longest match is the closest.
        self.root = np.sqrt(weight)
        self.norm = np.array([math.sqrt(weight[q].sum()) for q in queries])
        self.focus = [q[np.argsort(-weight[q], kind="stable")[:FOCUS]] for q in queries]

    def add(self, ids: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search documents given by their ids and by entries (owner, term, impact)."""
        value = self.root[term] * impact
        norm = np.sqrt(np.bincount(owner, value * value, len(ids)))
        order = np.argsort(-norm, kind="stable")
        place = np.empty(len(ids), int)
        place[order] = np.arange(len(ids))
        norm, at = norm[order], place[owner]
        by_place = np.argsort(at, kind="stable")
        at, term, impact, value = at[by_place], term[by_place], impact[by_place], value[by_place]
        start, open_queries = 0, np.arange(len(self.queries))
        while start < len(ids) and norm[start] > 0:
            # Documents of one task come longest first, so a query that is done stays done.
            open_queries = open_queries[self.norm[open_queries] * norm[start] * SLACK >= self.least[open_queries]]
            if not len(open_queries):
                break
            end = min(start + BUCKET, int(np.searchsorted(-norm, -norm[start] * SIMILAR, "right")))
            part = slice(*np.searchsorted(at, [start, end]))
            by_term = np.argsort(term[part], kind="stable")
            rows = at[part][by_term] - start
            share = value[part][by_term] / norm[start + rows]
            ends = np.searchsorted(term[part][by_term], np.arange(len(self.weight) + 1))
            for q in open_queries:
                self._bucket(q, norm[start], ids[order[start:end]], rows, share, impact[part][by_term], ends)
            start = end

    def _bucket(self, q: int, longest: float, ids: np.ndarray, rows: np.ndarray, share: np.ndarray, impact: np.ndarray,
                ends: np.ndarray) -> None:
        alive = np.ones(len(ids), bool)
        cosine = min(self.least[q] / (self.norm[q] * longest * SLACK), 1.0) if self.norm[q] else 1.0
        for f in self.focus[q]:
            own = self.root[f] / self.norm[q]
            spread = math.sqrt(max(1 - cosine * cosine, 0) * max(1 - own * own, 0))
            low, high = own * cosine - spread - 1e-9, 1.0 if own >= cosine else own * cosine + spread
            within = np.full(len(ids), low <= 0)
            of_term = slice(ends[f], ends[f + 1])
            within[rows[of_term]] = (share[of_term] >= low) & (share[of_term] <= high + 1e-9)
            alive &= within
        if not alive.any():
            return
        score = np.zeros(len(ids), np.int64)
        for t in self.queries[q]:
            of_term = slice(ends[t], ends[t + 1])  # a document has one entry for a term
            score[rows[of_term]] += self.weight[t] * impact[of_term]
        good = np.flatnonzero(alive & (score > 0) & (score >= self.least[q]))
        if len(good):
            scores, found = np.r_[self.best[q][0], score[good]], np.r_[self.best[q][1], ids[good]]
            top = np.lexsort((found, -scores))[:self.k]
            self.best[q] = scores[top], found[top]
            self.least[q] = scores[top[-1]] if len(top) == self.k else 0


def _search_block(docs: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    found = [sorted({t for part in terms(text) for t in part}) for text in queries["text"]]
    vocabulary = {t: i for i, t in enumerate(sorted({t for own in found for t in own}))}
    numbers = [np.array([vocabulary[t] for t in own], int) for own in found]
    items = queries["item"].tolist()
    vectors = _vectors(docs, vocabulary).checkpoint()
    n_docs, n_terms = vectors.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for row in vectors.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count("*").alias("df")).collect():
        holding[row["t"]] = row["df"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding], np.int64)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, held, size = _Search(numbers, weight, k), [], 0

        def flush() -> None:
            frame = pd.concat(held, ignore_index=True)
            tf = np.concatenate(frame["tf"].to_numpy()).astype(np.int64)
            length = np.array([10 + 90 * n * n_docs // n_terms for n in frame["n"].tolist()], np.int64)
            owner = np.repeat(np.arange(len(frame)), frame["tf"].str.len())
            state.add(frame["id"].to_numpy(np.int64), owner, np.concatenate(frame["terms"].to_numpy()).astype(int),
                      1_000_000_000 * tf // (1000 * tf + 8 * length[owner]))
            held.clear()

        for frame in frames:
            held.append(frame)
            size += int(frame["tf"].str.len().sum())
            if size > BLOCK_ENTRIES:
                flush()
                size = 0
        if sum(map(len, held)):
            flush()
        for item, (scores, ids) in zip(items, state.best):
            yield pd.DataFrame({"item_id": pd.array([item] * len(ids), "Int64"), "doc_id": ids, "score": scores})

    return vectors.filter("id is not null and size(terms) > 0").mapInPandas(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item: item_id, ``rank``
    (from 1), doc_id and ``score``; equal scores are in order of the document's id."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).groupBy("item").agg(
        F.array_join(F.collect_set("text"), " ").cast("binary").alias("text"))
    n_blocks = -(-asked.count() // QUERY_BLOCK)
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(n_blocks):
        queries = asked.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block).orderBy("item").toPandas()
        best = best.union(_search_block(texts, queries.astype({"item": "Int64"}), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")

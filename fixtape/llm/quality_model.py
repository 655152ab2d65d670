"""Quality classifier: a factorisation machine over words, structure and metadata.

A text's features are its distinct words, hashed to 65,536 places, statistics of its
structure (share of upper case, digits, symbols, blanks and line breaks, word length,
distinct words, size), cut into levels, and numeric metadata columns by order of magnitude.
The machine adds a weight for every feature and, for every pair, the product of two short
vectors. By the sum-of-squares identity all pairs are scored in time linear in the number
of features.

It is fitted to at most about ``sample`` labelled texts, chosen by a hash of their id, and
scores every text over its whole length. Defined results for odd rows: null and empty texts
are scored by their structure alone; missing metadata is a level of its own; of several
labels of an id the highest counts; without any label every score is 0.5; rows with repeated
or null ids are scored one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.llm.text import broadcast_if_small
from fixtape.session import shared_dir

WORD_PLACES = 1 << 16
LEVELS = 32
MOST_STATISTICS = 32
FACTORS = 8
CHUNK = 1 << 24

_BYTES = np.arange(256)
#: Kinds of bytes whose share of a text is a feature.
KINDS = np.array([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b"#*$%&|<>")),
    np.isin(_BYTES, list(b".,;:!?")), _BYTES == 10, _BYTES == 32, _BYTES >= 128], float)


def features(text: str | None, metadata: Sequence[float] = ()) -> np.ndarray:
    """Feature numbers of a text: its hashed words, then one level of each statistic."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, n_words, repeats = set(), 0, 0
    counts = np.zeros(256)
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK]
        counts += np.bincount(np.frombuffer(part, np.uint8), minlength=256)
        found = part.lower().split()
        n_words += len(found)
        repeats += sum(map(bytes.__eq__, found, found[1:]))
        words.update(found)
    shares = [*(KINDS @ counts / max(len(data), 1)), repeats / max(n_words, 1), len(words) / max(n_words, 1)]
    sizes = [n_words, 8 * len(data) / max(n_words, 1), *metadata]
    levels = [int(np.sqrt(s) * (LEVELS - 1)) for s in shares] + [
        LEVELS - 1 if x is None or np.isnan(x) else min(LEVELS - 2, int(np.log2(max(x, 0) + 1))) for x in sizes]
    structure = WORD_PLACES + np.arange(len(levels)) * LEVELS + levels
    return np.r_[np.unique([crc32(w) % WORD_PLACES for w in words]).astype(int), structure].astype(np.int32)


def _values(rows: list[np.ndarray]) -> np.ndarray:
    """Feature values: words share a length of one, each statistic has one of its own."""
    return np.concatenate([np.where(r < WORD_PLACES, 1 / np.sqrt(max((r < WORD_PLACES).sum(), 1)), 1.0) for r in rows])


def power(rows: list[np.ndarray], bias: float, weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The machine's output for every row of features."""
    index, x = np.concatenate(rows), _values(rows)[:, None]
    starts = np.cumsum([0, *map(len, rows[:-1])])
    v = vectors[index] * x
    total = np.add.reduceat(v, starts)
    pairs = (total ** 2 - np.add.reduceat(v ** 2, starts)).sum(1) / 2
    return bias + np.add.reduceat(weights[index] * x[:, 0], starts) + pairs


def fit(rows: list[np.ndarray], labels: np.ndarray, steps: int = 500, rate: float = 0.05, damping: float = 1e-4,
        batch: int = 128) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and pair vectors by AdaGrad on the logistic loss."""
    size, random = WORD_PLACES + MOST_STATISTICS * LEVELS, np.random.default_rng(7)
    rate_1 = np.clip(labels.mean(), 0.01, 0.99)
    bias, weights, vectors = float(np.log(rate_1 / (1 - rate_1))), np.zeros(size), random.normal(0, 0.02, (size, FACTORS))
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(max(5, -(-steps * batch // len(rows)))):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), batch):
            some = [rows[i] for i in order[at:at + batch]]
            error = 1 / (1 + np.exp(-np.clip(power(some, bias, weights, vectors), -30, 30))) - labels[order[at:at + batch]]
            lengths, index, x = [len(r) for r in some], np.concatenate(some), _values(some)
            v, e = vectors[index] * x[:, None], np.repeat(error, lengths) * x
            total = np.repeat(np.add.reduceat(v, np.cumsum([0, *lengths[:-1]])), lengths, axis=0)
            places, inverse = np.unique(index, return_inverse=True)
            summed = lambda g: np.bincount(inverse, g, len(places)) / len(some)
            grad_w = summed(e) + damping * weights[places]
            grad_v = np.stack([summed(e * (total - v)[:, f]) for f in range(FACTORS)], 1) + damping * vectors[places]
            seen_w[places] += grad_w ** 2
            seen_v[places] += grad_v ** 2
            weights[places] -= rate * grad_w / np.sqrt(seen_w[places])
            vectors[places] -= rate * grad_v / np.sqrt(seen_v[places])
            bias -= rate * error.mean()
    return bias, weights.astype(np.float32), vectors.astype(np.float32)


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, metadata: Sequence[str] = ("n_chars",), sample: int = 8000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per input row: the id and ``score``, the probability of label 1. Labels are
    learned only from rows of ``docs`` for which ``learn`` holds."""
    spark = docs.sparkSession
    shared_dir(spark)
    numbers = F.array(*(F.col(c).cast("double") for c in metadata)).cast("array<double>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), numbers.alias("numbers"), learn.alias("learn"))

    @F.pandas_udf("array<int>")
    def read(text: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series([features(t, x) for t, x in zip(text, row)])

    known = labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col).cast("int")).alias("label")).checkpoint()
    share = sample / max(known.count(), 1)
    drawn = known.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    seen = (texts.filter("learn").join(broadcast_if_small(drawn), "id").select("label", read("text", "numbers").alias("x"))
            .toPandas())
    if seen.empty:
        return docs.select(F.col(id_col).alias(id_col), F.lit(0.5).alias("score"))
    model = spark.sparkContext.broadcast(fit([np.asarray(x) for x in seen["x"]], seen["label"].to_numpy(float)))

    @F.pandas_udf("double")
    def score(text: pd.Series, row: pd.Series) -> pd.Series:
        return pd.Series([float(1 / (1 + np.exp(-power([features(t, x)], *model.value)[0]))) for t, x in zip(text, row)], dtype="float64")

    return texts.select(F.col("id").alias(id_col), score("text", "numbers").alias("score"))

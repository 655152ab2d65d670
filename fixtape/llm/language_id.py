"""Language identification with a string kernel.

Two texts are as similar as the share of character sequences that occur in both: their
sequences of one to three characters, hashed to 8,192 places, are compared by presence and
normalised (a blended-spectrum presence kernel). The kernel to a few hundred landmark texts
gives every text its Nystroem features, and one ridge regression per language on them
tells that language from the rest. Texts are scored in batches by matrix products.

The classifier is fitted to about ``per_language`` labelled texts of each language, chosen
by a hash of their id; every text is scored over its whole length. Defined results for odd
rows: a null text or one without a letter is ``und`` with score 0, as is every text if
there is nothing to learn from; ties go to the first language in alphabetical order; rows
with repeated or null ids are scored one by one; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.llm.text import parts

PLACES = 1 << 13
BATCH = 128
#: Odd multipliers that spread the characters of a sequence over 32 bits.
SPREAD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
#: Every letter in lower case; all other characters count as one blank.
def _letter(code: int) -> int:
    return ord(chr(code).lower()[0]) if chr(code).isalpha() else 32


LETTER = np.array([_letter(c) for c in range(1 << 16)], np.uint32)


def letters_of(text: str) -> np.ndarray:
    """The text's characters as numbers; those above U+FFFF are looked up one by one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    found = LETTER[codes & 0xFFFF]
    high = codes > 0xFFFF
    found[high] = [_letter(c) for c in codes[high].tolist()]
    return found


def presence(text: str | None) -> np.ndarray:
    """Which places the text's character sequences take; none for a text without letters."""
    found = np.zeros(PLACES, bool)
    text, letters = text or "", False
    for part in parts(text):
        codes = letters_of(part)
        letters |= bool((codes != 32).any())
        codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
        for n in (1, 2, 3):
            mixed = sum(codes[k:len(codes) - n + 1 + k] * SPREAD[k] for k in range(n)) if len(codes) >= n else codes[:0]
            found[(mixed * SPREAD[n - 1]) >> np.uint32(19)] = True
    return found if letters else np.zeros(PLACES, bool)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Normalised number of common places of every row of a with every row of b."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    size = lambda x: np.sqrt(np.maximum(x.sum(1), 1))
    return a @ b.T / size(a)[:, None] / size(b)


def fit(rows: np.ndarray, languages: np.ndarray, landmarks: int, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Landmark rows and, per language, the weights of the kernel values with them."""
    names = np.unique(languages)
    chosen = rows[np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int)]
    values, vectors = np.linalg.eigh(kernel(chosen, chosen).astype(float))
    good = values > 1e-6 * values.max()
    features = vectors[:, good] / np.sqrt(values[good])  # kernel values to Nystroem features
    x = np.c_[kernel(rows, chosen) @ features, np.ones(len(rows))]
    target = np.where(languages[:, None] == names, 1.0, -1.0)
    weights = np.linalg.solve(x.T @ x + ridge * np.eye(x.shape[1]), x.T @ target)
    return chosen, np.r_[features @ weights[:-1], weights[-1:]]


def identify_language(docs: DataFrame, learn: Column, per_language: int = 400, landmarks: int = 256, ridge: float = 0.1,
                      id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score`` (0 to 1). Languages are
    learned only from rows for which ``learn`` holds."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), learn.alias("learn"))
    labelled = texts.filter("learn and lang is not null and text is not null")
    shares = {r["lang"]: per_language / r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    unknown = (F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if not shares:
        return docs.select(F.col(id_col).alias(id_col), *unknown)

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(presence(t)).tobytes() for t in column])

    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
    sample = labelled.filter(drawn).select("lang", packed("text").alias("places")).toPandas()
    rows = np.unpackbits(np.frombuffer(b"".join(sample["places"]), np.uint8)).reshape(-1, PLACES)
    learned = rows.any(1)
    if not learned.any():
        return docs.select(F.col(id_col).alias(id_col), *unknown)
    languages = sample["lang"].to_numpy(str)[learned]
    order = np.random.default_rng(7).permutation(learned.sum())
    chosen, weights = fit(rows[learned][order], languages[order], landmarks, ridge)
    model = spark.sparkContext.broadcast((chosen.astype(np.float32), weights, np.unique(languages)))

    @F.pandas_udf("lang_pred string, score double")
    def classify(column: pd.Series) -> pd.DataFrame:
        landmark_rows, w, names = model.value
        out = []
        for at in range(0, len(column), BATCH):
            batch = np.array([presence(t) for t in column.iloc[at:at + BATCH]])
            margins = kernel(batch, landmark_rows) @ w[:-1] + w[-1]
            best, known = margins.argmax(1), batch.any(1)
            score = np.where(known, np.clip((margins.max(1) + 1) / 2, 0, 1), 0.0)
            out.append(pd.DataFrame({"lang_pred": np.where(known, names[best], "und"), "score": score}))
        return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"lang_pred": [], "score": []})

    return texts.select(F.col("id").alias(id_col), classify("text").alias("found")).select(id_col, "found.*")

"""Every operator on odd input: nulls in any column, empty, blank and very long texts,
repeated rows, empty tables and extra columns whose names could clash."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from fixtape.llm import token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ROWS = [
    (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n ", "en", None, 4),
    (4, "the quick brown fox jumps over the lazy dog\n" * 5000, "en", "a", 220000),
    (5, "word" * 60000, "en", "a", 240000), (6, "ein kurzer text", "de", "b", 15), (6, "ein kurzer text", "de", "b", 15),
    (None, "no id here, but a text", "en", "b", 22), (7, "日本語の文章です。漢字とかな。", None, "b", 15),
    (8, "emoji \U0001f600 and é and é", "fr", "b", 20), (9, "12345 %% 678", "en", "b", 12),
]
EXTRA = ("id", "h", "line", "words", "label", "learn", "cell", "key", "n", "fingerprint", "dropped_lines", "score")


def _labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (6, 1, 0), (None, 1, 1), (9, None, None)],
                                 "doc_id long, quality int, toxic int")


def test_token_files_hold_odd_rows(spark, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for name, rows in (("all", docs), ("none", docs.limit(0))):
        token_files.write_tokens(rows, f"{scratch}/{name}", tokenizer, end_id=2)
    found = token_files.token_digests(token_files.read_tokens(spark, f"{scratch}/all")).collect()
    assert len(found) == len(ROWS)
    assert {r["n_tokens"] for r in found if r["doc_id"] in (1, 2, 3)} == {1}
    assert token_files.read_tokens(spark, f"{scratch}/none").collect() == []


def test_pipeline_stages_keep_the_columns(spark, scratch):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert docs.schema["n_chars"].dataType.simpleString() == "bigint"
        docs = docs.checkpoint()
    kept = {r["doc_id"] for r in docs.collect()}
    assert {4, 5, 6, 7, 8} <= kept and not kept & {1, 2, 3, 9}

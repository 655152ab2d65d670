"""The corpus operators applied to the stored tables with their production settings.

Each function takes the session and the folder of the tables and covers every document
over its whole text. Labels are learned on one set of id folds and can be tested on the
rest (column ``held_out``).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.llm import conversation_trie, token_files
from fixtape.llm.decontamination import benchmark_overlaps
from fixtape.llm.language_id import identify_language
from fixtape.llm.lexical_search import ranked_search
from fixtape.llm.line_dedup import repeated_lines
from fixtape.llm.packing import pack_documents
from fixtape.llm.pseudonyms import pseudonymise
from fixtape.llm.quality_model import score_quality
from fixtape.llm.quality_rules import apply_quality_rules
from fixtape.llm.simhash import simhash_groups
from fixtape.llm.text import documents, fold
from fixtape.llm.vector_search import nearest_vectors
from fixtape.session import configure, run_dir, table_path

END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def _labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    return apply_quality_rules(documents(spark, tables_dir))


def pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced. The secret key
    comes from the setting ``fixtape.pseudonym.key``. Without one a random key is drawn, which
    links equal values in this session only."""
    if not spark.conf.get("fixtape.pseudonym.key", ""):
        spark.conf.set("fixtape.pseudonym.key", secrets.token_hex(32))
    return pseudonymise(documents(spark, tables_dir), spark.conf.get("fixtape.pseudonym.key"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly."""
    return repeated_lines(documents(spark, tables_dir))


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, if with some other words."""
    return benchmark_overlaps(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out."""
    held_out = fold(F.col("doc_id"), 4) == 2
    return identify_language(documents(spark, tables_dir), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out."""
    held_out = fold(F.col("doc_id"), 5) == 0
    scores = score_quality(documents(spark, tables_dir), _labels(spark, tables_dir), ~held_out)
    return _judged(scores, held_out, 0.3)


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place,
    length and checksum. The tokenizer is found in the folder ``TOKENIZER_DIR``."""
    path = run_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return token_files.token_digests(token_files.read_tokens(spark, path))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash_groups(documents(spark, tables_dir), width=4, radius=4)


def packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(documents(spark, tables_dir))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by their words."""
    return ranked_search(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")), k=10)


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = configure(spark).read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def shared_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, rebuilt so that neighbours start alike: what each
    shared beginning saves and which conversations end there."""
    turns = conversation_trie.number_turns(configure(spark).read.parquet(table_path(tables_dir, "conversations")))
    return conversation_trie.prefix_trie(*conversation_trie.share_heads(turns))

"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that its
predecessor kept and the folder of the stored tables; all but the last return documents
with their own columns. ``run`` applies them one after another, writing every stage's
result to the shared folder and reading it back, so that a lost executor costs no more
than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.llm.decontamination import benchmark_overlaps
from fixtape.llm.language_id import identify_language
from fixtape.llm.line_dedup import drop_repeated_lines
from fixtape.llm.packing import pack_documents
from fixtape.llm.simhash import simhash_groups
from fixtape.llm.text import documents
from fixtape.session import configure, run_dir, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told. The labels of all are learned."""
    found = identify_language(docs, F.lit(True)).filter("lang_pred = 'und'").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs)
    return cleaned.filter(~((F.col("n_dropped_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    others = simhash_groups(docs, width=4, radius=4).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = benchmark_overlaps(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    folder = run_dir(configure(spark), "corpus")
    docs = documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

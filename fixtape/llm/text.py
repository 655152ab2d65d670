"""Column expressions and table access shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.session import configure, table_path

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored corpus: doc_id, text, lang, source, n_chars."""
    return configure(spark).read.parquet(table_path(tables_dir, "documents"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def parts(text: str, size: int = 1 << 22) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut before a blank so that no word is split."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of a table of a few numbers per row if it has at most ``max_rows``
    rows; a larger one is joined by shuffling. The table is counted, so it should be
    written or checkpointed before."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

"""A stored index that tells which files of a log archive cannot hold a search text.

The index lists, for every data file, the sequences of three characters that occur in its
lines. A text of three or more characters can only be in files that list all of its
sequences; the search reads those files and compares the lines themselves, so the index
never changes a result. Files that were added, replaced or extended since the last update
are always read. Shorter texts are searched in every file.

The archive is a Parquet file or folder of lines with the columns of ``fix_lines``. The
index is two Parquet tables in a folder of its own: ``grams`` (sorted by sequence, so a
search reads few of its pages) and ``files``. An update appends the new files only; it is
valid once its rows in ``files`` are written, so one that was broken off is repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.schemas import FIX_LINES

WIDTH = 3
FILE = "path string, size bigint, modified timestamp"
GRAMS = f"gram string, {FILE}"
FILE_COLUMNS = ["path", "size", "modified"]


def _file_columns() -> list[Column]:
    m = F.col("_metadata")
    return [m["file_path"].alias("path"), m["file_size"].alias("size"), m["file_modification_time"].alias("modified")]


def archive_files(spark: SparkSession, archive: str) -> DataFrame:
    """Every data file of the archive with its size and time; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(archive)
    return files.select(*_file_columns())


def text_grams(text: Column) -> Column:
    """The different sequences of ``WIDTH`` characters in a text (none in shorter ones)."""
    chars = F.split(text, "")
    found = F.transform(F.array(chars), lambda c: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(c) - WIDTH + 1, F.lit(1))),
        lambda i: F.array_join(F.slice(c, i, WIDTH), "")))[0]
    return F.when(F.char_length(text) >= WIDTH, F.array_distinct(found))


def indexed_files(spark: SparkSession, index: str) -> DataFrame:
    """The files covered by the index as they were when it read them."""
    return _stored(spark, f"{index}/files", FILE)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def _lines_of(spark: SparkSession, archive: str, paths: Sequence[str]) -> DataFrame:
    """Lines of some files. The filter on the file's path drops the others before the scan."""
    lines = spark.read.schema(FIX_LINES).option("recursiveFileLookup", True).parquet(archive)
    return lines.filter(F.col("_metadata.file_path").isin(list(paths)))


def update_index(spark: SparkSession, archive: str, index: str) -> int:
    """Add the files that the index does not cover yet; returns how many there were."""
    new = archive_files(spark, archive).join(indexed_files(spark, index), FILE_COLUMNS, "left_anti").collect()
    if not new:
        return 0
    run = uuid.uuid4().hex
    lines = _lines_of(spark, archive, [f["path"] for f in new]).select("value", *_file_columns())
    grams = lines.select(F.explode(text_grams(F.col("value"))).alias("gram"), *FILE_COLUMNS).distinct()
    grams.repartitionByRange("gram").sortWithinPartitions("gram").write.parquet(f"{index}/grams/{run}")
    spark.createDataFrame(new, FILE).coalesce(1).write.parquet(f"{index}/files/{run}")
    return len(new)


def possible_files(spark: SparkSession, archive: str, index: str, needles: Sequence[str]) -> list[str]:
    """Paths of the files that may hold one of ``needles``."""
    wanted = spark.createDataFrame([(n,) for n in needles], "needle string").select("needle", text_grams(F.col("needle")).alias("grams"))
    present = archive_files(spark, archive)
    if wanted.filter("grams is null").limit(1).count():
        return [f["path"] for f in present.select("path").collect()]
    sought = wanted.select("needle", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    names = sorted({r["gram"] for r in sought.select("gram").collect()})
    listed = _stored(spark, f"{index}/grams", GRAMS).filter(F.col("gram").isin(names))
    held = (listed.join(F.broadcast(sought), "gram").groupBy("needle", "n", *FILE_COLUMNS)
            .agg(F.count_distinct("gram").alias("found")).filter("found = n").select(*FILE_COLUMNS))
    unread = present.join(indexed_files(spark, index), FILE_COLUMNS, "left_anti")
    return [f["path"] for f in present.join(held.union(unread), FILE_COLUMNS, "left_semi").select("path").collect()]


def search_archive(spark: SparkSession, archive: str, index: str, needles: Sequence[str | None]) -> DataFrame:
    """One row per needle and line whose raw text contains it, literally and with the same
    case: needle, line_id, file, value. An empty needle keeps every line, a null one none,
    and a repeated one counts once."""
    needles = sorted({n for n in needles if n is not None})
    lines = _lines_of(spark, archive, possible_files(spark, archive, index, needles) if needles else [])
    held = F.filter(F.array(*[F.lit(n) for n in needles]).cast("array<string>"), lambda n: F.contains(F.col("value"), n))
    return lines.select(F.explode(held).alias("needle"), "line_id", "file", "value")

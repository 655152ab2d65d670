"""Fuzzy de-duplication of lines across documents by MinHash.

1. For the search every line is cut into character shingles: from each word start the next
   ``SHINGLE_CHARS`` characters, over two words at most. In scripts whose characters take
   three bytes, which seldom use blanks, each character is a word.
2. A MinHash signature of ``bands * rows`` values is taken over the shingle hashes, in one
   aggregation that also merges equal lines. Lines that agree in all rows of a band meet
   in a bucket. A changed letter spoils two shingles, so the search is wide: ten bands of
   two rows let lines meet with probability 0.96 if they share 0.53 of their shingles, and
   with 0.9999 if they share 0.78.
3. Lines that meet are linked if the Jaccard similarity of their sequences of five
   characters, taken at every character, is at least ``threshold``. In every bucket all lines
   are compared, but for those that other links already join; a task holds a few buckets, or
   two blocks of a large one, and only gives the links that join similar lines.
4. Components of these links are found by distributed union-find. Of each component, and
   of each set of equal lines, the first line in order of (document, line number) stays.

Search keys, groups and components are Spark joins and aggregations. Lines are identified by a 128-bit
hash of their text; the search alone goes by its first half.

Defined results for odd rows: null texts stay null; blank lines always stay;
lines of fewer than ``min_bytes`` repeat only lines equal to them; a document whose lines all go keeps an
empty text; rows with the same id are one document, whose equal line numbers stay or go
together; rows with a null id are left as they are; extra columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixtape.llm.components import connected_components
from fixtape.llm.text import broadcast_if_small
from fixtape.session import run_dir, shared_dir

SHINGLE_CHARS = 12
GRAM_CHARS = 5
#: Characters of lines that a task compares at a time, unless one group has more.
MOST_CHARS = 1 << 20
#: Odd numbers that make a hash of the characters of a sequence.
_FACTORS = np.random.default_rng(5).integers(1 << 62, size=GRAM_CHARS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(line: Column) -> Column:
    """Each word of a line with the one that follows it: an array of (w, x)."""
    spaced = F.when(F.octet_length(line) > 2 * F.length(line), F.regexp_replace(line, r"(\S)", "$1 ")).otherwise(line)
    words = F.split(F.lower(spaced), " ")
    return F.arrays_zip(words.alias("w"), F.slice(words, 2, F.size(words)).alias("x"))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line that is not blank: id, line_no, line and its hash h of two numbers."""
    return docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line")).filter(
        F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("h", _line_hash(F.col("line")))


def _line_hash(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit("second"), line).alias("b"))


def _search_keys(lines: DataFrame, bands: int, rows: int) -> DataFrame:
    """(h, bytes, keys) for every distinct line, by the first half of its hash, one key for each band.

    The shingle hashes are exploded and their minima under ``bands * rows`` random
    exclusive-or masks are kept in one hash aggregation; for hashes, such a mask makes
    every shingle equally likely to come first.
    """
    hashed = lines.select(F.col("h.a").alias("h"), F.octet_length("line").cast("long").alias("bytes"), F.inline(
        _shingles(F.col("line")))).select("h", "bytes", F.xxhash64(F.substring(F.concat_ws(" ", "w", "x"), 1, SHINGLE_CHARS)).alias("s"))
    mask = lambda k: F.xxhash64(F.lit(f"mask {k}"))
    minima = hashed.groupBy("h").agg(F.max("bytes").alias("bytes"), *(
        F.min(F.col("s").bitwiseXOR(mask(k))).alias(f"m{k}") for k in range(bands * rows)))
    return minima.select("h", "bytes", F.array(*(F.xxhash64(
        F.lit(b), *(F.col(f"m{b * rows + r}") for r in range(rows))) for b in range(bands))).alias("keys"))


def _line_grams(lines: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The different sequences of ``GRAM_CHARS`` characters of all ``lines``, line by line and
    numbered from 0, and how many of them each line has."""
    letters = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    line = np.repeat(np.arange(len(lines)), lines.str.len())
    n = max(len(letters) - GRAM_CHARS + 1, 0)
    hashes = sum(letters[k:k + n] * factor for k, factor in enumerate(_FACTORS))
    whole = line[:n] == line[GRAM_CHARS - 1:]
    numbers, known = pd.factorize(hashes[whole])
    places = pd.unique(line[:n][whole] * max(len(known), 1) + numbers)
    return places % max(len(known), 1), np.bincount(places // max(len(known), 1), minlength=len(lines))


def _spanning_links(grams: np.ndarray, sizes: np.ndarray, seen: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that join all lines of a group that are connected by similar pairs.

    A line is compared with all lines of similar size that no link has reached yet, so copies
    cost little. ``sizes`` ascend; ``seen`` is a scratch array of zeros, one for every gram."""
    ends = np.cumsum(sizes)
    own = lambda k: grams[ends[k] - sizes[k]:ends[k]]
    rest, n, links, reached = np.arange(len(sizes)), sizes, [], []
    left, starts = grams, ends - sizes
    while len(rest):
        if not reached:
            reached.append(rest[0])
            left, rest, n, starts = left[n[0]:], rest[1:], n[1:], starts[1:] - n[0]
            continue
        line = reached.pop()
        low, high = np.searchsorted(n, [sizes[line] * threshold - 1e-6, sizes[line] / threshold + 1e-6])
        if low == high:
            continue
        seen[own(line)] = 1
        common = np.add.reduceat(seen[left[starts[low]:starts[high - 1] + n[high - 1]]], starts[low:high] - starts[low], dtype=np.int64)
        seen[own(line)] = 0
        alike = np.zeros(len(rest), bool)
        alike[low:high] = common >= threshold * (sizes[line] + n[low:high] - common)
        if alike.any():
            links += [(line, other) for other in rest[alike]]
            reached += rest[alike].tolist()
            left, rest, n = left[np.repeat(~alike, n)], rest[~alike], n[~alike]
            starts = np.cumsum(n) - n
    return links


def _compare(threshold: float):
    """A function for ``mapInPandas`` that links similar lines of every group, from rows
    (group, h, line) in order of their groups."""
    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        grams, sizes = _line_grams(frame["line"])
        ends, groups, h = np.cumsum(sizes), frame["group"].to_numpy(), frame["h"].to_numpy()
        seen, links = np.zeros(grams.max(initial=0) + 1, np.int8), []
        cuts = np.r_[0, np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            order = first + np.argsort(sizes[first:last], kind="stable")
            order = order[sizes[order] > 0]
            if len(order) > 1:
                own = np.concatenate([grams[ends[k] - sizes[k]:ends[k]] for k in order])
                links += [(h[order[a]], h[order[b]]) for a, b in _spanning_links(own, sizes[order], seen, threshold)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def in_parts(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        chars = frame["line"].str.len().cumsum()
        part = chars.groupby(frame["group"]).transform("first") // MOST_CHARS
        for _, some in frame.groupby(part, sort=False):
            yield linked(some)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in frames:
            last = frame["group"] == frame["group"].iloc[-1]  # more of its lines may follow
            if last.all() and held and held[-1]["group"].iloc[0] == frame["group"].iloc[0]:
                held.append(frame)
                continue
            yield from in_parts(pd.concat([*held, frame[~last]], ignore_index=True))
            held = [frame[last]]
        if held:
            yield from in_parts(pd.concat(held, ignore_index=True))

    return compare


def _bucket_links(members: DataFrame, lines: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links (a, b) that join all similar ``lines(a, line)`` that share a bucket of
    ``members(key, n, bytes, h)``, which has ``n`` lines.

    The lines of a bucket of more than ``block`` bytes are dealt over blocks of about that
    size, and every two blocks make a group. However large a bucket is, all its pairs are
    compared, by many tasks, and each group gives fewer links than it has lines."""
    last = F.least(F.floor(F.col("bytes") / block), F.col("n") - 1).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "h"), F.col("last") + 1).cast("int")
    others = F.filter(F.sequence(F.lit(0), "last"), lambda k: (k != F.col("own")) | (F.col("last") == 0))
    dealt = members.join(lines, F.col("h") == F.col("a")).withColumn("last", last).withColumn("own", own).select(
        "key", "own", "h", F.lower("line").alias("line"), F.explode(others).alias("other"))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group")
    # Few bytes make many pairs, so the number of tasks does not follow from the bytes.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.select(group, "h", "line").repartition(tasks, "group").sortWithinPartitions("group").mapInPandas(
        _compare(threshold), "a long, b long")


def _different_buckets(members: DataFrame) -> DataFrame:
    """``members(key, h, ...)`` of one bucket out of all those that hold the same lines. Near copies
    meet in most bands, and comparing them once finds all their links."""
    held = members.groupBy("key").agg(F.bit_xor("h").alias("a"), F.bit_xor(F.xxhash64("h")).alias("b"))
    return members.join(held.groupBy("a", "b").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def similar_lines(lines: DataFrame, threshold: float = 0.8, bands: int = 10, rows: int = 2, block: int = 1 << 20) -> DataFrame:
    """Groups of similar ``lines(h, line)``: the hash of every line that resembles another,
    and ``component``, a number that its whole group shares.

    Lines are searched by the first half of their hash. Different lines that agree in it,
    a few in 10^11, are left out of the search and repeat only lines equal to them."""
    spark, folder = lines.sparkSession, run_dir(lines.sparkSession, "line_keys")
    _search_keys(lines, bands, rows).write.parquet(folder)
    keyed = spark.read.schema("h long, bytes long, keys array<long>").parquet(folder).select("h", "bytes", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).filter("n > 1").checkpoint()
    met = keyed.drop("bytes").join(broadcast_if_small(shared), "key").checkpoint()
    _remove(spark, folder)  # the largest table of the search; what met is written now
    met = _different_buckets(met).checkpoint()
    wanted = met.select(F.col("h").alias("met")).distinct().checkpoint()
    known = lines.join(broadcast_if_small(wanted), F.col("h.a") == F.col("met"), "left_semi").groupBy("h.a").agg(
        F.min("h.b").alias("b"), F.max("h.b").alias("other"), F.first("line").alias("line")).filter("b = other").drop("other").checkpoint()
    found = connected_components(_bucket_links(met, known, threshold, block))
    return found.join(known.select(F.col("a").alias("node"), "b"), "node").select(F.struct(F.col("node").alias("a"), "b").alias("h"), "component")


def repeated_lines(docs: DataFrame, threshold: float = 0.8, min_bytes: int = 20, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly: id, line_no and
    ``line_group``, the hash that names its component."""
    shared_dir(docs.sparkSession)
    lines = _lines(docs, id_col, text_col)
    groups = similar_lines(lines.filter(F.octet_length(F.trim("line")) >= min_bytes).select("h", "line"), threshold)
    places = lines.select("id", "line_no", "h").checkpoint()
    # One row per distinct line first, so that a line found everywhere is no hot join key.
    firsts = places.groupBy("h").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("n"))
    grouped = firsts.join(groups, "h", "left").withColumn("line_group", F.coalesce(
        F.when(F.col("component").isNotNull(), F.struct(F.col("component").alias("a"), F.lit(0).cast("long").alias("b"))), "h"))
    kept = grouped.groupBy("line_group").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).filter("n > 1")
    known = grouped.join(kept, "line_group").select("h", "line_group", "kept")
    return places.join(known, "h").filter(F.struct("id", "line_no") != F.col("kept")).select(
        F.col("id").alias(id_col), "line_no", F.format_string("%016x%016x", "line_group.a", "line_group.b").alias("line_group"))


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8, min_bytes: int = 20, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents with all columns, their repeated lines taken out of the text, and
    ``n_dropped_lines``."""
    drops = repeated_lines(docs, threshold, min_bytes, id_col, text_col).groupBy(F.col(id_col).alias("dropped_id")).agg(
        F.collect_set("line_no").alias("dropped_lines"))
    gone = drops["dropped_lines"]
    kept = F.array_join(F.filter(F.split(docs[text_col], "\n"), lambda line, i: ~F.array_contains(gone, i)), "\n")
    text = F.when(gone.isNull(), docs[text_col]).otherwise(kept).alias(text_col)
    return docs.join(drops, docs[id_col] == drops["dropped_id"], "left").select(
        *(text if c == text_col else docs[c] for c in docs.columns if c != "n_dropped_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_dropped_lines"))

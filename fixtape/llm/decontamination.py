"""Benchmark decontamination by spaced seeds.

A spaced seed is a mask over consecutive words that ignores some positions. Hashing only
the positions that count lets a passage be found although words in it were replaced: a
substitution breaks the masks that look at it and not those that skip it.

1. Texts and benchmark items become lower-case words of letters and digits.
2. At every word position the hash of each mask is taken, and the documents' hashes are
   joined with the items'. Each hit says which item lies at which shift in the document.
3. Around every hit the item is laid over the document at that shift. It counts as found
   if some ``window`` consecutive words (all, for a shorter item) agree in a share of at
   least ``min_equal``.

All steps are Spark expressions and joins. The hashes of the items are broadcast only if
they are few; otherwise the join shuffles.

Items of fewer than 8 words have masks of their own length: all their words or, from 5 words
on, all but any one, which is what ``min_equal`` then allows. In texts that are mostly of
characters of three bytes, as in Chinese or Japanese, each character is a word.

Defined results for odd rows: null and empty texts and items match nothing; equal items are all reported; rows
with the same document id are searched one by one and reported once; rows with a null id
are not reported; other columns of the inputs are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.llm.text import broadcast_if_small
from fixtape.session import shared_dir

#: A word counts where the mask has a 1. A passage of 13 words holds a hit in spite of
#: any one replaced word, and of most choices of two.
MASKS = ("111011", "1101011", "10110101", "11000111")


#: Items with fewer words are searched by masks of their length.
SHORT = 8


def short_masks(n: int) -> tuple[str, ...]:
    """Masks for items of exactly ``n`` words."""
    return ("1" * n,) if n < 5 else tuple("1" * k + "0" + "1" * (n - k - 1) for k in range(n))


def _tokens(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    spaced = F.when(F.octet_length(text) > 2 * F.length(text), F.regexp_replace(text, r"(\p{L})", "$1 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def _seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(id, pos, seed) for every mask at every position of ``rows(id, tokens)``."""
    span = max(map(len, masks), default=1)
    shifted = F.arrays_zip(*(F.slice("tokens", k + 1, F.size("tokens")).alias(f"t{k}") for k in range(span)))
    hashes = F.array(*(F.when(F.col(f"t{len(m) - 1}").isNotNull(), F.xxhash64(
        F.lit(m), *(F.col(f"t{k}") for k in range(len(m)) if m[k] == "1"))) for m in masks))
    at = rows.select("id", F.posexplode(shifted).alias("pos", "t")).select("id", "pos", "t.*")
    return at.select("id", "pos", F.explode(hashes).alias("seed")).filter("seed is not null")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, masks: tuple[str, ...] = MASKS, window: int = 13,
                       min_equal: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document, item and place where the item was found: the document's id,
    ``item_id``, ``start`` (word position in the document), ``n_words`` that the item covers
    there and ``n_equal`` of them that agree."""
    shared_dir(docs.sparkSession)
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = items.select(F.col(item_id_col).alias("id"), _tokens(F.col(item_text_col)).alias("tokens")).distinct()
    n_words = F.size("tokens")
    lengths = sorted(r["n"] for r in known.filter((n_words > 0) & (n_words < SHORT)).select(n_words.alias("n")).distinct().collect())
    seeds = _seeds(known.filter(n_words >= SHORT), masks)
    for n in lengths:
        seeds = seeds.union(_seeds(known.filter(n_words == n), short_masks(n)))
    seeds = seeds.select("seed", F.col("id").alias("item"), F.col("pos").alias("item_pos")).checkpoint()
    used = (*masks, *(m for n in lengths for m in short_masks(n)))
    hits = (_seeds(texts.select("id", _tokens(F.col("text")).alias("tokens")), used)
            .join(broadcast_if_small(seeds), "seed")
            .select("id", "item", (F.col("pos") - F.col("item_pos")).alias("shift")).distinct()
            .groupBy("id").agg(F.collect_set(F.struct("item", "shift")).alias("hits")).checkpoint())

    laid = (texts.join(broadcast_if_small(hits, 100_000), "id").select("id", "hits", _tokens(F.col("text")).alias("words"))
            .select("id", "words", F.explode("hits").alias("hit")).select("id", "hit.item", "hit.shift", "words")
            .join(known.select(F.col("id").alias("item"), "tokens"), "item"))
    ahead = F.greatest(-F.col("shift"), F.lit(0))
    start = F.greatest("shift", F.lit(0))
    length = F.least(F.size("tokens") - ahead, F.size("words") - start)
    overlap = laid.select("id", "item", start.alias("start"), F.size("tokens").alias("item_words"), F.zip_with(
        F.slice("words", start + 1, length), F.slice("tokens", ahead + 1, length),
        lambda a, b: F.when(a == b, 1).otherwise(0)).alias("same"))
    add = lambda flags: F.aggregate(flags, F.lit(0), lambda n, x: n + x)
    size = F.least(F.lit(window), F.col("item_words"))
    agrees = F.exists(F.sequence(F.lit(1), F.size("same") - size + 1), lambda i: add(
        F.slice("same", i, size)) >= size * min_equal)
    return overlap.filter((F.size("same") >= size) & F.when(F.size("same") >= size, agrees)).select(
        F.col("id").alias(id_col), F.col("item").alias("item_id"), "start",
        F.size("same").alias("n_words"), add(F.col("same")).alias("n_equal")).distinct()

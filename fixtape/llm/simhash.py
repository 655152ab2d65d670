"""Near-duplicate documents by SimHash, compared bit-sliced.

Fingerprints: each document's word shingles are hashed to 64 bits; a fingerprint bit is
set if more than half of the hashes have it. Two documents are linked if their
fingerprints differ in at most ``radius`` bits, and the components of these links are the
groups of near-duplicates. No link is missed:

* equal fingerprints are merged first, so copies cost one row;
* a fingerprint is cut into ``radius + 2`` segments, and two linked ones agree in at
  least two of them, so all pairs of segments serve as search keys;
* fingerprints that share a key are compared in cells of bounded size. A key that very
  many share is split into blocks, and every two blocks meet in a cell of their own.

A cell is compared vertically: bit plane p holds bit p of 64 fingerprints in one machine
word. Adding the difference planes with carry-save counters updates 64 distances at once,
and a word is abandoned as soon as all its distances exceed the radius.

Defined results for odd rows: null, empty and blank texts have fingerprint zero and are
linked like any other; a text of fewer words than a shingle is one shingle; rows with a
repeated id keep one row each and a null id is never a group's name unless all its ids
are null; other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtape.llm.components import connected_components
from fixtape.session import shared_dir

#: Fingerprints in one block of a search key that very many share.
BLOCK = 1024
#: Words of 64 distances that are updated together; bounds the memory of a comparison.
CHUNK = 1 << 16


def _word_lists(data: bytes, overlap: int, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text in lists of about ``size`` bytes, each starting with the last
    ``overlap`` words before it."""
    carry: list[bytes] = []
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        found = carry + data[start:end].split()
        yield found
        carry, start = found[-overlap:] if overlap else [], end


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of a text, as a signed 64-bit number."""
    from xxhash import xxh64_intdigest

    data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes.lower() changes A-Z only
    total, n = np.zeros(64, np.int64), 0
    for words in _word_lists(data, width - 1):
        grams = list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
        if grams:
            hashes = np.array([xxh64_intdigest(g, 42) for g in grams], "<u8")
            total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            n += len(grams)
    if not n and (words := data.split()):
        return int(np.uint64(xxh64_intdigest(b" ".join(words), 42)).astype(np.int64))
    bits = np.packbits(total * 2 > n, bitorder="little") if n else np.zeros(8, np.uint8)
    return int(bits.view("<i8")[0])


def _planes(words: np.ndarray) -> np.ndarray:
    """Transpose words of 64 numbers each into 64 bit planes: (n, 64) to (64, n)."""
    bits = np.unpackbits(words.view(np.uint8).reshape(len(words), 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")[:, :, 0]


def _beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose vertical counter is greater than the radius."""
    more, equal = over.copy(), ~over
    for k in reversed(range(len(counters))):
        if radius >> k & 1:
            equal &= counters[k]
        else:
            more |= equal & counters[k]
            equal &= ~counters[k]
    return more


def close_pairs(cell: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all values of the same cell that differ in at most ``radius``
    bits. ``cell`` is sorted and ``values`` are unsigned 64-bit numbers."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    n_words = -(-sizes // 64)
    first = np.cumsum(n_words) - n_words
    which = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(cell)) - starts[which]
    slot = (first[which] + place // 64) * 64 + place % 64
    owner = np.full(n_words.sum() * 64, -1)
    owner[slot] = np.arange(len(cell))
    lanes = np.zeros(len(owner), "<u8")
    lanes[slot] = values
    planes = _planes(lanes.reshape(-1, 64))
    # Every value meets every word of its own cell.
    meets = n_words[which]
    query = np.repeat(np.arange(len(cell)), meets)
    word = np.arange(len(query)) - np.repeat(np.cumsum(meets) - meets, meets) + first[which][query]
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for at in range(0, len(query), CHUNK):
        q, w = query[at:at + CHUNK], word[at:at + CHUNK]
        counters = [np.zeros(len(q), "<u8") for _ in range(radius.bit_length())]
        over = np.zeros(len(q), "<u8")
        for p in range(64):
            carry = planes[p, w] ^ -(values[q] >> np.uint64(p) & np.uint64(1))
            for k, c in enumerate(counters):
                counters[k], carry = c ^ carry, c & carry
            over |= carry
            if p % 8 == 7 and p > 8:
                alive = np.flatnonzero(~_beyond(counters, over, radius))
                q, w, over = q[alive], w[alive], over[alive]
                counters = [c[alive] for c in counters]
        near = ~_beyond(counters, over, radius)
        hit, lane = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        i, j = q[hit], owner[w[hit] * 64 + lane]
        found.append((i[j > i], j[j > i]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest one that the pairs connect it to."""
    label = np.arange(n)
    while True:
        low, before = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


def _link_cells(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Stars (a, b) that connect the linked fingerprints of each cell; rows arrive sorted
    by cell, and a cell that may go on in the next frame is held back."""
    held = None
    for frame in frames:
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        last = frame["cell"].iloc[-1] if len(frame) else None
        whole = int(np.searchsorted(frame["cell"].to_numpy(), last)) if len(frame) else 0
        held = frame.iloc[whole:]
        if whole:
            yield _stars(frame.iloc[:whole], radius)
    if held is not None and len(held):
        yield _stars(held, radius)


def _stars(frame: pd.DataFrame, radius: int) -> pd.DataFrame:
    values = frame["fingerprint"].to_numpy()
    i, j = close_pairs(frame["cell"].to_numpy(), values.view("<u8"), radius)
    label = _smallest_linked(len(values), i, j)
    linked = label != np.arange(len(values))
    return pd.DataFrame({"a": values[linked], "b": values[label[linked]]}).drop_duplicates()


def linked_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other."""
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    part = lambda k: F.shiftrightunsigned("fingerprint", edges[k]).bitwiseAND(F.lit((1 << edges[k + 1] - edges[k]) - 1))
    keys = F.array(*(F.xxhash64(F.lit(i), part(i), F.lit(j), part(j)) for i, j in combinations(range(radius + 2), 2)))
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    meets = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64(
        "key", F.least(own, other), F.greatest(own, other)))
    return (keyed.join(shared, "key").select("fingerprint", F.explode(meets).alias("cell"))
            .repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(lambda frames: _link_cells(frames, radius), "a long, b long"))


def simhash_groups(docs: DataFrame, width: int = 4, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per input row: the id, its fingerprint (16 hex digits) and ``component_id``,
    the smallest id of its group of near-duplicates."""
    shared_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    marked = docs.select(F.col(id_col).alias("id"), of_text(F.col(text_col).cast("string")).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(linked_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = named.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Best-fit packing of documents into training sequences of several permitted lengths.

Each task packs the documents of its own partition, in windows of ``window`` pieces, so no
rows are shuffled and memory is bounded. A text longer than the longest sequence is cut
into pieces between words; every piece takes its words and one separator. In a window the
pieces are placed from the longest to the shortest:

* a piece goes to the open sequence that it fills best;
* if none has room, a sequence of the length that costs least is opened: the cost of a
  sequence of length c is ``c + c * c / quadratic + fixed``, divided by what the piece and
  those still to be placed can fill of it;
* at the end each sequence is cut down to the shortest permitted length that holds it.

Defined results for odd rows: a null, empty or blank text is a piece of one separator;
rows with repeated or null ids are packed one by one; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (256, 512, 1024, 2048, 4096)
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "sequence_id long, length int, used int, position int, {id} long, piece int, n_tokens int, text string"


def pieces(text: str, most: int) -> Iterator[tuple[int, str]]:
    """(tokens, text) of the pieces of a text, each with room for a separator."""
    n = len(text.encode("utf-8", "surrogatepass").split())
    if n < most:
        yield n + 1, text
        return
    start, k, end = 0, 0, 0
    for word in WORDS.finditer(text):
        if k == most - 1:
            yield k + 1, text[start:word.start()]
            start, k = word.start(), 0
        k += 1
    yield k + 1, text[start:]


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, fixed: float = 64,
             quadratic: float = 65536) -> list[tuple[int, list[int]]]:
    """Sequences as (length, positions in ``sizes``); every size fits the longest length."""
    lengths = sorted(lengths)
    left, bins, room = sum(sizes), [], []  # room: sorted (free tokens, number of the sequence)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            cost = lambda c: (c + c * c / quadratic + fixed) / min(c, left)
            free, b = min((c for c in lengths if c >= sizes[i]), key=cost), len(bins)
            bins.append([])
        bins[b].append(i)
        left -= sizes[i]
        if free > sizes[i]:
            insort(room, (free - sizes[i], b))
    used = [sum(sizes[i] for i in b) for b in bins]
    return [(next(c for c in lengths if c >= n), b) for n, b in zip(used, bins)]


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, fixed: float = 64, quadratic: float = 65536,
                   window: int = 8192, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its sequence (``sequence_id``, its ``length`` and the tokens
    ``used`` of it), the piece's ``position`` there, the document's id, the number of the
    ``piece`` in the document, ``n_tokens`` and its text."""
    names = [c.split()[0] for c in COLUMNS.format(id=id_col).split(", ")]

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        next_id, held = TaskContext.get().partitionId() << 40, []

        def flush() -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for length, members in best_fit([x[2] for x in held], lengths, fixed, quadratic):
                used = sum(held[i][2] for i in members)
                rows += [(next_id, length, used, k, *held[i]) for k, i in enumerate(members)]
                next_id += 1
            held.clear()
            return pd.DataFrame(rows, columns=names).astype({id_col: "Int64"})

        for frame in frames:
            for doc_id, text in zip(frame["id"], frame["text"]):
                for k, (n, part) in enumerate(pieces(text, max(lengths))):
                    held.append((None if pd.isna(doc_id) else int(doc_id), k, n, part))
                    if len(held) == window:
                        yield flush()
        if held:
            yield flush()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        pack, COLUMNS.format(id=id_col))

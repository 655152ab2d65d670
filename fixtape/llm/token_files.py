"""Token ids in a compact binary format, written and read by Spark.

Documents are dealt into ranges of ascending id, and each range is written as blocks of
about a million ids. A block is one row of a Parquet table, so that Spark's committer
makes it appear once, whichever executors are lost. It holds

* ``vocabulary``: the ids that occur, most frequent first; an id is stored as its rank;
* ``control``: two bits per value, its number of bytes less one, four values to a byte;
* ``data``: the ranks' bytes without leading zeros, low byte first;
* ``doc_ids`` and ``lengths``: whose ids these are, in order;
* ``part`` and ``block``: the place of the block in the whole.

Frequent ids take one byte. Decoding looks the control bytes up in a table of byte masks
and fills all values of a block at once. The tokenizer must treat words between white
space on their own, as one that drops white space does: each word is encoded once per
Python worker and then looked up.

Defined results for odd rows: a null text counts as empty and has only the end id; rows
with equal ids stay next to each other in the order of a hash of their text; rows with a
null id come first; other columns of the input are ignored.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK_IDS = 1 << 20
CACHED_WORDS = 1_000_000
SCHEMA = ("part int, block int, n_tokens long, doc_ids array<long>, lengths array<int>, "
          "vocabulary binary, control binary, data binary")

#: For each control byte, which of the 16 bytes of four values are stored.
BYTE_MASKS = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]


#: The characters that stand for the 256 bytes in a byte-level vocabulary: printable ones
#: for themselves, the others in order from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _Lookup(dict):
    """A dictionary that makes and keeps what it lacks."""

    def __init__(self, make) -> None:
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[key] = value = self.make(key)
        return value


class WordEncoder:
    """Ids of texts as little-endian 32-bit numbers, under a byte-level vocabulary of
    lower-case words. Words and their pieces are kept once they have been seen."""

    _of_worker: dict[str, WordEncoder] = {}

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = regex.compile("|".join(
            regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)").search
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
        self.pieces = _Lookup(self._encode_piece)
        self.words = _Lookup(self._encode_word)

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this Python worker, which serves many tasks."""
        if path not in cls._of_worker:
            cls._of_worker[path] = cls(path)
        return cls._of_worker[path]

    def _encode_piece(self, piece: str) -> bytes:
        chars = piece if piece.isascii() else piece.encode("utf-8").decode("latin-1").translate(BYTE_CHARS)
        return np.array([t.id for t in self.model.tokenize(chars)], "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Only pieces that the tokenizer encodes apart from each other are kept apart."""
        if self.special(word) or not word.isprintable():
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if not word.isascii():
            word = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
        return b"".join([self.pieces[p] for p in self.split(word.lower() if word.isascii() else word)])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(vocabulary, control, data) of unsigned 32-bit ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), "<u4")
    rank[order] = np.arange(len(order))
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[:len(ids)] = rank[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4, 4)[BYTE_MASKS[control]]
    return order.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(vocabulary: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ids that :func:`encode_block` was given."""
    masks = BYTE_MASKS[np.frombuffer(control, np.uint8)]
    ranks = np.zeros(masks.shape, np.uint8)
    ranks[masks] = np.frombuffer(data, np.uint8)
    return np.frombuffer(vocabulary, "<u4")[ranks.reshape(-1).view("<u4")[:n]]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts, each with ``end_id`` behind it if given, to blocks in ``path``."""
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder, part, block = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def flush() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame([(part, block, len(ids), doc_ids, [len(x) // 4 for x in held], *encode_block(ids))],
                                columns=[c.split()[0] for c in SCHEMA.split(", ")])

        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(encoder.encode(text) + end)
                size += len(held[-1])
                if size >= BLOCK_IDS * 4:
                    yield flush()
                    doc_ids, held, size, block = [], [], 0, block + 1
        if held:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(blocks, SCHEMA).write.parquet(path)


def read_tokens(spark, path: str) -> DataFrame:
    """One row per document: doc_id, ``start`` (ids of all documents before it) and its
    ids as little-endian unsigned 32-bit numbers (``ids``, binary)."""
    stored = spark.read.schema(SCHEMA).parquet(path)
    # One number per part of the file, whose count is that of the written partitions.
    totals = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(totals):
        starts[part], total = total, total + totals[part]

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                raw = decode_block(row.vocabulary, row.control, row.data, row.n_tokens).tobytes()
                ends = np.cumsum(np.asarray(row.lengths, np.int64))
                begins = ends - row.lengths
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, "Int64"), "start": begins + starts[row.part] + row.before,
                                    "ids": [raw[b * 4:e * 4] for b, e in zip(begins, ends)]})

    sizes = stored.select("part", "block", "n_tokens")
    earlier = sizes.groupBy("part").agg(F.collect_list(F.struct("block", "n_tokens")).alias("all"))
    before = F.aggregate(F.filter("all", lambda x: x["block"] < F.col("block")), F.lit(0).cast("long"),
                         lambda n, x: n + x["n_tokens"])
    return stored.join(earlier, "part").withColumn("before", before).drop("all").mapInPandas(
        documents, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document: doc_id, start, ``n_tokens`` and the crc32 of its ids' bytes."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))

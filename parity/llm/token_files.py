"""Token-id files: equal-length sequences in the Arrow file format, with random access.

A file holds record batches of fixed-size lists: ``input_ids`` (16-bit ids when the
vocabulary allows, else 32-bit) and ``mask`` (which positions hold a token). Documents
follow one another; only a file's last sequence is padded. Every batch but the last has
the same number of sequences, so a position is found by division and read from the
mapped file without copying or scanning. A Parquet index beside the files says where
each document lies. Only files named in the index count: it is written by Spark's
committed tasks, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parity.llm.words import _BYTE_VALUES, run_hashes, text_chunks

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 64
INDEX_SCHEMA = "file string, doc_id long, file_start long, n_tokens long"


_BLANK = 1
_SOLID = 2
_WIDE = 4
_WIDE_SPACE = 8
_LETTER = 16
_STOP = 32
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[32] = _BLANK
_KIND[33:127] = _SOLID
_KIND[128:] = _WIDE
_KIND[[0xC2, 0xE1, 0xE2, 0xE3]] = _WIDE | _WIDE_SPACE
_KIND[65:91] |= _LETTER
_KIND[97:123] |= _LETTER
_KIND[list(b",.;:!?")] |= _STOP


def _split_points(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their byte-level BPE tokens.

    The pre-tokenizer starts a new piece there in any context: at a punctuation mark after
    an ASCII letter, and at a single blank between two characters that are not white
    space. Where both of these lie beyond ASCII, the next must not begin like a Unicode space.
    """
    kind = _KIND[raw]
    before, at, after = kind[:-2], kind[1:-1], kind[2:]
    solid = ((before | after) & _SOLID) > 0
    cut = np.zeros(len(raw), dtype=bool)
    cut[1:-1] = (at == _BLANK) & (before >= _SOLID) & (after >= _SOLID) & (solid | ((after & _WIDE_SPACE) == 0))
    cut[1:] |= ((kind[1:] & _STOP) > 0) & ((kind[:-1] & _LETTER) > 0)
    inner = offsets[1:-1]
    cut[inner[inner < len(raw)]] = False
    cut[inner[inner > 0] - 1] = False
    begins = offsets[:-1][np.diff(offsets) > 0]
    cut[begins] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Prose repeats its words, and the tokenizer library spends its time on every
    occurrence. Pieces are told apart by 64-bit hashes. Two tables of slots lead from a
    hash to the piece's ids; a piece that loses both its slots is simply encoded again.
    The store starts anew when it holds ``max_pieces``.
    """

    SLOT_BITS = 22

    def __init__(self, path: str, max_pieces: int = 2_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.max_pieces = max_pieces
        self._clear()

    def _clear(self) -> None:
        self.slots = np.zeros((2, 1 << self.SLOT_BITS), dtype=np.int32)
        self.known, self.used = 1, 0  # piece 0 stands for an empty slot
        self.keys = np.zeros(1 << 16, dtype=np.uint64)
        self.at = np.zeros(1 << 16, dtype=np.int64)
        self.count = np.zeros(1 << 16, dtype=np.int64)
        self.ids = np.zeros(1 << 18, dtype=self.dtype)

    def _slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64), (keys & np.uint64((1 << self.SLOT_BITS) - 1)).astype(np.int64)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> np.ndarray:
        """Add distinct pieces and return their numbers."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        flat = np.fromiter(chain.from_iterable(ids), dtype=self.dtype, count=int(count.sum()))
        lo, hi, end = self.known, self.known + len(keys), self.used + len(flat)
        while hi > len(self.keys):
            self.keys, self.at, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.keys, self.at, self.count))
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.keys[lo:hi], self.count[lo:hi], self.at[lo:hi] = keys, count, self.used + np.cumsum(count) - count
        self.ids[self.used : end] = flat
        self.known, self.used = hi, end
        new = np.arange(lo, hi)
        one, two = self._slots(keys)
        free = self.slots[0][one] == 0
        self.slots[0][one[free]] = new[free]
        self.slots[1][two[~free]] = new[~free]
        return new

    def _pieces(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of the piece in each byte range."""
        hashes = run_hashes(_BYTE_VALUES[raw], starts, ends)
        one, two = self._slots(hashes)
        piece = self.slots[0][one]
        miss = np.flatnonzero(self.keys[piece] != hashes)
        piece[miss] = self.slots[1][two[miss]]
        miss = miss[self.keys[piece[miss]] != hashes[miss]]
        if len(miss):
            distinct, example, inverse = np.unique(hashes[miss], return_index=True, return_inverse=True)
            data, where = raw.tobytes(), miss[example]
            texts = [data[s:e].decode("utf-8", "replace") for s, e in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
            piece[miss] = self._learn(distinct, texts)[inverse]
        return piece

    def encode(self, raw: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``raw``, each followed by ``end_id``, and the count of each text."""
        if self.known > self.max_pieces:
            self._clear()
        texts = len(offsets) - 1
        starts = _split_points(raw, offsets)
        ends = np.append(starts[1:], len(raw))[: len(starts)]
        first = np.searchsorted(starts, offsets)
        piece = self._pieces(raw, starts, ends)
        count = self.count[piece]
        total = np.concatenate([[0], np.cumsum(count)])
        per_text = total[first[1:]] - total[first[:-1]]
        out = np.full(int(total[-1]) + texts, end_id, dtype=self.dtype)
        within = np.repeat(self.at[piece] - total[:-1], count) + np.arange(int(total[-1]))
        keep = np.ones(len(out), dtype=bool)
        keep[np.cumsum(per_text + 1) - 1] = False
        out[keep] = self.ids[within]
        return out, per_text + 1


class SequenceWriter:
    """Packs a stream of ids into one file of fixed-size sequences."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self.filesystem, self.path = fs.FileSystem.from_uri(path)
        self.length, self.rest = length, np.zeros(0, dtype=dtype)
        ids = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("input_ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.filesystem.open_output_stream(self.path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def _write(self, ids: np.ndarray, tokens: int) -> None:
        mask = np.arange(len(ids)) < tokens
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.rest = np.concatenate([self.rest, ids])
        size = self.length * BATCH_SEQUENCES
        full = len(self.rest) // size * size
        for lo in range(0, full, size):
            self._write(self.rest[lo : lo + size], size)
        self.rest = self.rest[full:]

    def close(self) -> None:
        if tokens := len(self.rest):
            padded = np.zeros(-(-tokens // self.length) * self.length, dtype=self.rest.dtype)
            padded[:tokens] = self.rest
            self._write(padded, tokens)
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences and tokens of one file."""

    def __init__(self, path: str):
        filesystem, local = fs.FileSystem.from_uri(path)
        source = pa.memory_map(local) if isinstance(filesystem, fs.LocalFileSystem) else filesystem.open_input_file(local)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("input_ids").type.list_size
        self._batch = lru_cache(maxsize=4)(self.reader.get_batch)

    def sequence(self, n: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view of the file) and mask of sequence ``n``."""
        batch, row = self._batch(n // BATCH_SEQUENCES), n % BATCH_SEQUENCES
        flat = batch.column("input_ids").flatten().to_numpy(zero_copy_only=True)
        mask = batch.column("mask").flatten()[row * self.length : (row + 1) * self.length]
        return flat[row * self.length : (row + 1) * self.length], mask

    def tokens(self, start: int, count: int) -> np.ndarray:
        """The ``count`` ids from position ``start`` on; a view unless batches are crossed."""
        size, parts = self.length * BATCH_SEQUENCES, []
        while count > 0:
            flat = self._batch(start // size).column("input_ids").flatten().to_numpy(zero_copy_only=True)
            parts.append(flat[start % size : start % size + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
            if not len(parts[-1]):
                raise EOFError("the file ends before the asked tokens")
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.zeros(0, np.uint16)


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, length: int = SEQUENCE_LENGTH, order: tuple[str, ...] = ("doc_id",)) -> None:
    """Encode ``docs`` (doc_id, text) into token files under ``path``, in the order of the columns ``order``.

    Rows are range-partitioned by these, so file names sort like the rows in them. NULL
    texts are empty documents (their end id alone), NULLs come first in the order, repeated
    rows are documents of their own, and other columns are ignored. An empty table gives
    an empty index. ``tokenizer`` is a byte-level BPE file that every executor can read.
    """
    fs.FileSystem.from_uri(path)[0].create_dir(fs.FileSystem.from_uri(path)[1], recursive=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, at = _encoder(tokenizer), None, 0
        name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            for lo, hi, raw, offsets in text_chunks(batch.column(1)):
                writer = writer or SequenceWriter(f"{path}/{name}", encoder.dtype, length)
                ids, count = encoder.encode(raw, offsets, end_id)
                writer.add(ids)
                starts = at + np.cumsum(count) - count
                at += len(ids)
                yield pa.record_batch([pa.array([name] * (hi - lo)), batch.column(0).slice(lo, hi - lo), pa.array(starts), pa.array(count)], names=["file", "doc_id", "file_start", "n_tokens"])
        if writer:
            writer.close()

    places = [f"_place{i}" for i in range(len(order))]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(c).alias(p) for c, p in zip(order, places, strict=True)])
    ordered = rows.repartitionByRange(*places).sortWithinPartitions(*places)
    ordered.mapInArrow(encode, INDEX_SCHEMA).write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, from the token files under ``path``.

    ``start`` counts the tokens of all documents before it. The checksum is taken over the
    ids as little-endian unsigned 32-bit integers, as read back from the files.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(maxsize=2)(lambda name: SequenceFile(f"{path}/{name}"))
        for batch in batches:
            files, starts, counts = (batch.column(i).to_pylist() for i in (0, 2, 3))
            sums = [zlib.crc32(opened(f).tokens(s, n).astype("<u4")) for f, s, n in zip(files, starts, counts, strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(sums, pa.int64())], names=[*batch.schema.names, "ids_crc32"])

    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    offsets = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    found = index.mapInArrow(read, f"{INDEX_SCHEMA}, ids_crc32 long")
    return found.join(offsets, "file").select("doc_id", (F.col("offset") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32")

"""Pack tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open windows.  A document's full windows
leave at once; its rest goes to the open window where it fits best.  When it fits
nowhere, the fullest window is topped up with the start of the rest and emitted.
At the end of the partition the open windows are merged: their contents fill
whole sequences, and the remainder takes sequences whose lengths are powers of
two.  No sequence needs padding, memory is bounded by the open windows, and no
row is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.llm.tokens import default_tokenizer, word_encoder
from roomwatch.sources.tables import read_table

LENGTH = 1024
OPEN_WINDOWS = 32

# A piece is (document id, start in the document, ids, tokens of the document).
Piece = tuple[object, int, np.ndarray, int]


class Packer:
    """Places pieces in open windows; yields lists of pieces that form a sequence."""

    def __init__(self, length: int = LENGTH, open_windows: int = OPEN_WINDOWS):
        self.length = length
        self.open_windows = open_windows
        self.windows: list[list[Piece]] = []
        self.free: list[int] = []

    def add(self, doc_id: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        total, start = len(ids), 0
        while total - start >= self.length:
            yield [(doc_id, start, ids[start:start + self.length], total)]
            start += self.length
        while start < total:
            rest = total - start
            fits = [(free, i) for i, free in enumerate(self.free) if free >= rest]
            if fits:
                at = min(fits)[1]
            elif len(self.windows) < self.open_windows:
                at = len(self.windows)
                self.windows.append([])
                self.free.append(self.length)
            else:
                at = self.free.index(min(self.free))
            taken = min(rest, self.free[at])
            # A copy, so that an open window does not keep its documents' other tokens in memory.
            self.windows[at].append((doc_id, start, ids[start:start + taken].copy(), total))
            self.free[at] -= taken
            start += taken
            if not self.free[at]:
                yield self.windows.pop(at)
                self.free.pop(at)

    def merged(self) -> Iterator[list[Piece]]:
        """The open windows' contents as full sequences, then as powers of two."""
        left = sum(self.length - f for f in self.free)
        room = min(left, self.length) if left >= self.length else 1 << (left.bit_length() - 1) if left else 0
        size, sequence = room, []
        for doc_id, start, ids, total in (p for w in self.windows for p in w):
            at = 0
            while at < len(ids):
                taken = min(room, len(ids) - at)
                sequence.append((doc_id, start + at, ids[at:at + taken], total))
                at += taken
                room -= taken
                if not room:
                    yield sequence
                    left -= size
                    size = room = self.length if left >= self.length else 1 << (left.bit_length() - 1) if left else 0
                    sequence = []
        self.windows, self.free = [], []


def _packed(tokenizer: str, length: int, open_windows: int, id_type: pa.DataType):
    def batch(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        rows = [(d, s, len(ids), n, first + i, ids.tobytes()) for i, q in enumerate(sequences) for d, s, ids, n in q]
        sizes = [[len(p[2]) for p in q] for q in sequences]
        offsets = np.concatenate([np.cumsum([0, *s[:-1]]) for s in sizes]) if sizes else []
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [id_type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), pa.array(offsets, pa.int64())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "ids", "offset"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer), Packer(length, open_windows)
        next_id = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                part = whole.slice(at, 200)
                encoded = encoder.encode(part.column(1).to_pylist())
                full = [q for d, ids in zip(part.column(0).to_pylist(), encoded, strict=True) for q in packer.add(d, ids)]
                yield batch(full, next_id)
                next_id += len(full)
        yield batch(list(packer.merged()), next_id)
    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: where it lies in its document and sequence, and its ids.

    ``length`` is a power of two.  ``ids`` are little-endian unsigned 32-bit integers.  Every
    document ends with id 0, which is all that a null or empty text holds.
    Repeated rows are packed each.  An empty table gives no rows.
    """
    kept = docs.select("doc_id", "text")
    id_field = kept.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    return kept.mapInArrow(_packed(tokenizer, length, open_windows, to_arrow_type(id_field)),
                           f"doc_id {id_field.simpleString()}, start long, length long, doc_tokens long, "
                           "sequence_id long, ids binary, offset long")


def packed_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The packing plan with a checksum in place of each piece's ids."""
    pieces = pack_documents(docs, tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens made of the whole corpus."""
    return packed_pieces(read_table(spark, data_dir, "documents"))

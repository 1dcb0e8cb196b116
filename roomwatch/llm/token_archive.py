"""Files of compressed token ids.

Ids are range-coded in blocks of 4,096.  For each id the model has two guesses: the
id that last followed the two ids before it, and the one that last followed the id before
it.  Adaptive counts, kept for each degree of trust in the guesses, mix them with the
order-0 distribution of the segment's ids for all others.  Every block starts from the
same state and has its own checksum, so a damaged block harms no other.  Numpy codes
the blocks of a segment side by side, one id of each at a time.

A file is a row of segments, each with the ids and lengths of its documents, the
order-0 distribution, then its blocks.  Files follow each other in the order of document ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwatch.llm.binary_files import write_bytes
from roomwatch.llm.tokens import default_tokenizer, word_encoder
from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.session import run_dir
from roomwatch.sources.tables import read_table

BLOCK = 4096
# Ids after which a task closes a segment: as many blocks are coded side by side.
SEGMENT = 1 << 23
# Segments in a file, which so stays well under the 2 GB that Spark reads at once.
FILE_SEGMENTS = 50
MAGIC = b"TIDS"
# Ids have at most this many bits; an order-0 table divides as many parts between them.
ID_BITS = 19

_SLOT_BITS = 12
_TRUST = 4
_CHOICE_BITS = 13
_WORD = np.uint64(32)
_LEAST = np.uint64(1 << 32)
# Ids of each block after which the choices take in their new counts.
_SETTLE = 16


class _Order0:
    """How often each id comes in a segment, as parts of ``1 << ID_BITS``."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids.astype(np.uint32), sizes.astype(np.uint32)
        self.size = np.zeros(int(ids[-1]) + 1, np.uint64)
        self.size[ids] = sizes
        self.start = np.cumsum(self.size) - self.size

    @classmethod
    def of(cls, ids: np.ndarray) -> _Order0:
        counts = np.bincount(ids)
        known = np.flatnonzero(counts)
        return cls(known, counts[known] * ((1 << ID_BITS) - len(known)) // len(ids) + 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> _Order0:
        steps, sizes = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return cls(np.cumsum(steps), sizes)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.concatenate([np.diff(self.ids, prepend=np.uint32(0)), self.sizes]).astype("<u4").tobytes())

    def places(self) -> np.ndarray:
        """The id at each part."""
        return np.repeat(self.ids, self.sizes)


class _Model:
    """The adaptive state of ``n`` blocks; all tables are flat, block after block."""

    def __init__(self, n: int):
        self.slots = np.arange(n, dtype=np.int64) << _SLOT_BITS
        self.contexts = np.arange(n, dtype=np.int64) * (2 * _TRUST)
        self.after_two = np.zeros(n << _SLOT_BITS, np.uint32)  # above the bits of the id, how often in a row it was right
        self.after_one = np.zeros(n << _SLOT_BITS, np.uint32)
        self.counts = np.ones(n * 2 * _TRUST * 3, np.uint32)
        self.one = self.two = np.zeros(n, np.uint32)

    def settle(self) -> None:
        """Divide ``1 << _CHOICE_BITS`` between the two guesses and all other ids, by their counts in each context."""
        counts = self.counts.reshape(-1, 3)
        first, second = counts[:, 0], counts[:, 0] + counts[:, 1]
        unit = np.float64((1 << _CHOICE_BITS) - 3) / (second + counts[:, 2])
        self.first, self.second = (first * unit).astype(np.uint64) + np.uint64(1), (second * unit).astype(np.uint64) + np.uint64(2)

    def guess(self) -> None:
        """Set both guesses of each block and where the choice between them ends."""
        mixed = self.one * np.uint32(2654435761)
        self.slot_one = (mixed >> np.uint32(32 - _SLOT_BITS)) + self.slots
        self.slot_two = ((mixed + self.two * np.uint32(2246822519)) >> np.uint32(32 - _SLOT_BITS)) + self.slots
        found, self.guess_one = self.after_two.take(self.slot_two), self.after_one.take(self.slot_one)
        self.guess_two, self.trusted = found & np.uint32((1 << ID_BITS) - 1), found >> np.uint32(ID_BITS)
        self.context = self.contexts + (self.trusted + self.trusted + (self.guess_one == self.guess_two))
        self.ends = self.first.take(self.context), self.second.take(self.context)

    def learn(self, ids: np.ndarray, choice: np.ndarray) -> None:
        trusted = np.minimum(self.trusted + np.uint32(1), np.uint32(_TRUST - 1)) * (choice == 0)
        self.after_two[self.slot_two] = ids | trusted << np.uint32(ID_BITS)
        self.after_one[self.slot_one] = ids
        self.counts[self.context * 3 + choice] += np.uint32(1)
        self.two, self.one = self.one, ids


class _Coder:
    """Range coder state of all blocks: 64-bit intervals, moved on by 32-bit words."""

    def __init__(self, n: int, words: np.ndarray | None = None, starts: np.ndarray | None = None):
        self.low = np.zeros(n, np.uint64)
        self.range = np.full(n, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.words, self.out = words, []
        if words is not None:
            self.at = starts + 2
            self.code = words[starts].astype(np.uint64) << _WORD | words[starts + 1]

    def target(self) -> np.ndarray:
        """Where the coded values lie, out of ``1 << 32``."""
        return np.minimum((self.code - self.low) // (self.range >> _WORD), _LEAST - np.uint64(1))

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Code the parts of ``size`` from ``start`` out of ``1 << 32``."""
        unit = self.range >> _WORD
        self.low += unit * start
        self.range = unit * size
        rows = np.flatnonzero(self.range < _LEAST)
        if not len(rows):
            return
        low, width = self.low[rows], self.range[rows]
        # An interval across a word's border is cut there, so that its first word is settled.
        rest = _LEAST - (low & np.uint64(0xFFFFFFFF))
        width = np.minimum(width, rest)
        if self.words is None:
            self.out.append((rows.astype(np.uint32), (low >> _WORD).astype(np.uint32)))
        else:
            at = self.at[rows]
            self.code[rows] = self.code[rows] << _WORD | self.words.take(at, mode="clip")
            self.at[rows] = at + 1
        self.low[rows], self.range[rows] = low << _WORD, width << _WORD

    def finished(self) -> list[np.ndarray]:
        every = np.arange(len(self.low))
        last = [(every, self.low >> _WORD), (every, self.low & np.uint64(0xFFFFFFFF))]
        rows, words = (np.concatenate(x).astype(np.uint32) for x in zip(*self.out, *last, strict=True))
        return np.split(words[np.argsort(rows, kind="stable")], np.cumsum(np.bincount(rows))[:-1])


def _code(coder: _Coder, order0: _Order0, blocks: int, steps: int, ids: np.ndarray | None) -> np.ndarray:
    """Encode the ids of all blocks, or decode them if there are none; a row holds one id of each block."""
    model = _Model(blocks)
    places = order0.places() if ids is None else None
    out = np.zeros((steps, blocks), np.uint32) if ids is None else ids
    bits, all_choices, zero = np.uint64(ID_BITS), np.uint64(1 << _CHOICE_BITS), np.uint64(0)
    for step in range(steps):
        if step % _SETTLE == 0:
            model.settle()
        model.guess()
        first, second = model.ends
        others = all_choices - second
        if ids is None:
            target = coder.target()
            part = target >> bits
            by_two, by_one = part < first, part < second
            other = places.take((target - (second << bits)).astype(np.uint32) // others.astype(np.uint32), mode="clip")
            out[step] = np.where(by_two, model.guess_two, np.where(by_one, model.guess_one, other))
            now = out[step]
        else:
            now = ids[step]
            by_two = now == model.guess_two
            by_one = by_two | (now == model.guess_one)
        start = np.where(by_two, zero, np.where(by_one, first << bits, (second << bits) + others * order0.start.take(now, mode="clip")))
        size = np.where(by_two, first << bits, np.where(by_one, (second - first) << bits, others * order0.size.take(now, mode="clip")))
        coder.narrow(start, size)
        model.learn(now, 2 - by_one.view(np.int8) - by_two.view(np.int8))
    return out


def encode_segment(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A segment of whole documents."""
    total = sum(map(len, texts))
    blocks, steps = -(-total // BLOCK), min(total, BLOCK)
    padded = np.zeros(blocks * steps, np.uint32)
    ids = np.concatenate(texts, out=padded[:total], casting="unsafe")
    if ids.max() >= 1 << ID_BITS:
        raise ValueError(f"token ids must be below {1 << ID_BITS}")
    order0, coder = _Order0.of(padded), _Coder(blocks)
    _code(coder, order0, blocks, steps, np.ascontiguousarray(padded.reshape(blocks, steps).T))
    coded, table = coder.finished(), order0.to_bytes()
    sums = [zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK]) for i in range(blocks)]
    body = b"".join([np.array([d is not None for d in doc_ids], np.uint8).tobytes(),
                     np.array([d or 0 for d in doc_ids], np.int64).tobytes(), np.array([len(t) for t in texts], np.int64).tobytes(),
                     np.array([len(c) for c in coded], np.uint32).tobytes(), np.array(sums, np.uint32).tobytes(),
                     np.array([len(table), zlib.crc32(table)], np.uint32).tobytes(), table,
                     *(c.astype("<u4").tobytes() for c in coded)])
    return MAGIC + np.array([len(body), len(texts), len(ids)], np.int64).tobytes() + body


def _segment_head(data: bytes, at: int) -> tuple[int, int, int]:
    """Bytes, documents and ids of the segment at a place of a file."""
    if data[at:at + 4] != MAGIC:
        raise ValueError(f"no segment at byte {at}")
    size, docs, total = np.frombuffer(data, np.int64, 3, at + 4).tolist()
    return size, docs, total


def segment_ids(data: bytes) -> int:
    """The number of ids in a file, without decoding them."""
    at = ids = 0
    while at < len(data):
        size, _, total = _segment_head(data, at)
        at, ids = at + 29 + size, ids + total
    return ids


def decode_segments(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of every document in a file; raises on a damaged block."""
    at = 0
    while at < len(data):
        size, docs, total = _segment_head(data, at)
        at += 28
        body, blocks = data[at:at + size], -(-total // BLOCK)
        at += size + 1  # the separator that the writer puts after each segment
        known, doc_ids = np.frombuffer(body, np.uint8, docs), np.frombuffer(body, np.int64, docs, docs)
        lengths = np.frombuffer(body, np.int64, docs, 9 * docs)
        words, sums = (np.frombuffer(body, np.uint32, blocks, 17 * docs + 4 * i * blocks) for i in (0, 1))
        at_table = 17 * docs + 8 * blocks
        size, crc = np.frombuffer(body, np.uint32, 2, at_table).tolist()
        table = body[at_table + 8:at_table + 8 + size]
        if zlib.crc32(table) != crc:
            raise ValueError("the order-0 table of a segment is damaged")
        coded = np.frombuffer(body[at_table + 8 + size:], np.uint32)
        starts, steps = np.concatenate([[0], np.cumsum(words[:-1], dtype=np.int64)]), min(total, BLOCK)
        ids = _code(_Coder(blocks, coded, starts), _Order0.from_bytes(table), blocks, steps, None).T.reshape(-1)[:total]
        for i, crc in enumerate(sums.tolist()):
            if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK]) != crc:
                raise ValueError(f"block {i} of a segment is damaged")
        ends = np.cumsum(lengths)
        for i in range(docs):
            yield (int(doc_ids[i]) if known[i] else None), ids[ends[i] - lengths[i]:ends[i]]


def _segments(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, texts, size = word_encoder(tokenizer), [], [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                doc_ids += batch.column(0).to_pylist()
                texts += encoder.encode(batch.column(1).to_pylist())
                size = sum(map(len, texts))
                if size >= SEGMENT:
                    yield pa.RecordBatch.from_pydict({"segment": [encode_segment(doc_ids, texts)]})
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield pa.RecordBatch.from_pydict({"segment": [encode_segment(doc_ids, texts)]})
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenise ``docs(doc_id, text)`` and write files in ascending order of integer ids, nulls first.

    Each document ends with id 0, which is all that a null or empty text holds.
    Repeated rows are written each.  An empty table writes no segment.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_bytes(ordered.mapInArrow(_segments(tokenizer), "segment binary"), "segment", path, maxRecordsPerFile=FILE_SEGMENTS)


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many ids each file holds, by the heads of its segments."""
    for batch in batches:
        sizes = [segment_ids(content.as_py()) for content in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["path", "size"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, content in zip(batch.column(0), batch.column(1), strict=True):
            start, rows = before.as_py(), []
            for doc_id, ids in decode_segments(content.as_py()):
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                start += len(ids)
                if len(rows) == 1000:
                    yield _document_rows(rows)
                    rows = []
            yield _document_rows(rows)


def _document_rows(rows: list[tuple]) -> pa.RecordBatch:
    names, types = ["doc_id", "start", "n_tokens", "ids"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all before it."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # One row for each file: a single ordered task suffices.  Files are numbered by task, and within it.
    order = [F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"part-(\d+)", r"-c(\d+)[^/]*$")]
    before = F.coalesce(F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = files.mapInArrow(_file_sizes, "path string, size long").select("path", before.alias("before")).checkpoint()
    placed, _ = checked_broadcast(sizes)
    return (files.join(placed, "path").select("before", "content")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the corpus's token files, read back with a checksum."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

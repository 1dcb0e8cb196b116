"""An interpolated modified Kneser-Ney bigram model: counted by Spark, read by memory-mapping.

Counting.  Every task hashes the words of its texts, counts its own bigrams
and sends them, packed and sorted, to shards chosen by the bigram's hash, so
that no word is hot however common it is.  A shard's counts give the model's
bigram entries and partial statistics of each word, which a second, smaller
aggregation adds up.

Storage.  The model is two sets of files, for words and for bigrams.  Each file
holds one range of hashes in order, then the values in the same order.  Workers
memory-map them, so the executor's workers share one copy in the page cache and
none holds the model in its own memory.

Smoothing.  p(w|h) = (c(hw) - D) / c(h) + back(h) p(w), where p(w) comes from the
number of different words that w follows, interpolated with a uniform share
for unseen words.  Every bigram is stored, those seen once as well; ``back`` gets
what the discounts D take from them, so each distribution sums to one.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.llm.binary_files import local_folder, opened_folder, write_bytes
from roomwatch.llm.folds import in_fold
from roomwatch.llm.hashing import mix, word_hashes
from roomwatch.session import run_dir
from roomwatch.sources.tables import read_table

# Text per counting shard and per file: a million or two of bigrams, which a worker sorts or packs in about 100 MB.
SHARD_BYTES = 8 << 20
# Tokens whose bigrams a task counts before it sends them on.
TASK_TOKENS = 2_500_000
# Packed bigrams in a batch that a task sends.
BATCH_BYTES = 4 << 20

START = np.uint64(1)
END = np.uint64(2)

_PAIRS = "shard int, pairs binary"
_SHARD = "kind string, key long, bin int, n long, followers long, once long, twice long, more long, before long, " \
         "entries binary"


@dataclass(frozen=True)
class LanguageModel:
    """Where the model's files lie, and its global figures."""

    path: str
    tokens: int
    words: int
    unseen: float
    bins: int


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(context, word, bounds)`` of every token; each text's last token is its end."""
    hashes, bounds = word_hashes(texts)
    lengths = np.diff(bounds)
    ends = np.cumsum(lengths + 1) - 1
    words = np.empty(len(hashes) + len(lengths), np.uint64)
    at_end = np.zeros(len(words), bool)
    at_end[ends] = True
    words[at_end] = END
    words[~at_end] = hashes
    context = np.empty_like(words)
    context[1:] = words[:-1]
    context[np.concatenate([[0], ends[:-1] + 1])[:len(lengths)].astype(np.int64)] = START
    return context, words, np.concatenate([[0], ends + 1])


def pair_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word)


def counted(context: np.ndarray, word: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct (context, word) pairs in order, with the sum of their counts."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.ones(len(word), bool)
    first[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
    starts = np.flatnonzero(first)
    if counts is None:
        sums = np.diff(np.append(starts, len(word)))
    else:
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
    return context[starts], word[starts], sums.astype(np.int64)


def _packed(context: np.ndarray, word: np.ndarray, counts: np.ndarray) -> bytes:
    steps = np.diff(context, prepend=np.uint64(0))
    return b"".join([np.int64(len(word)).tobytes(), steps.tobytes(), word.tobytes(), counts.astype(np.uint32).tobytes()])


def _unpacked(blob: bytes) -> tuple[np.ndarray, ...]:
    n = int(np.frombuffer(blob, np.int64, 1)[0])
    return (np.cumsum(np.frombuffer(blob, np.uint64, n, 8), dtype=np.uint64), np.frombuffer(blob, np.uint64, n, 8 + 8 * n),
            np.frombuffer(blob, np.uint32, n, 8 + 16 * n).astype(np.int64))


def _task_pairs(shards: int):
    def batch_of(ids: list[int], pairs: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(pairs, pa.binary())], ["shard", "pairs"])

    def packed(waiting: list) -> Iterator[pa.RecordBatch]:
        word, shard = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting.clear()
        order = np.argsort(shard, kind="stable")
        ids, starts = np.unique(shard[order], return_index=True)
        # Shard by shard and in small batches, so that neither side holds a second copy of all pairs.
        named, pairs, size = [], [], 0
        for i, own in zip(ids.tolist(), np.split(order, starts[1:]), strict=True):
            named.append(i)
            # The word before, or the start of a text after the end of another; the last token is an end too.
            before = word[own - 1]
            pairs.append(_packed(*counted(np.where(before == END, START, before), word[own])))
            size += len(pairs[-1])
            if size >= BATCH_BYTES:
                yield batch_of(named, pairs)
                named, pairs, size = [], [], 0
        if named:
            yield batch_of(named, pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                context, word, _ = sentences(whole.column(0).slice(at, 500))
                waiting.append((word, (pair_hash(context, word) % np.uint64(shards)).astype(np.int32)))
                size += len(word)
                if size >= TASK_TOKENS:
                    yield from packed(waiting)
                    size = 0
        if size:
            yield from packed(waiting)

    return run


def _bin(keys: np.ndarray, bins: int) -> np.ndarray:
    """The file of a hash: an equal part of the hash range for each."""
    return ((keys >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int32)


def _merged_shard(bins: int):
    """A shard's bigrams, and what it knows of each word."""
    def rows(**columns) -> pa.Table:
        n = len(next(iter(columns.values())))
        types = {"kind": pa.string(), "bin": pa.int32(), "entries": pa.binary()}
        names = ["kind", "key", "bin", "n", "followers", "once", "twice", "more", "before", "entries"]
        return pa.table({c: pa.array(columns[c], types.get(c, pa.int64())) if c in columns
                         else pa.nulls(n, types.get(c, pa.int64())) for c in names})

    def merge(table: pa.Table) -> pa.Table:
        context, word, counts = counted(*(np.concatenate(x) for x in zip(
            *(_unpacked(b.as_py()) for b in table.column("pairs")), strict=True)))
        words, where = np.unique(np.concatenate([context, word]), return_inverse=True)
        of_context, of_word = where[:len(context)], where[len(context):]

        def total(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(at, values, len(words)).astype(np.int64)

        stats = rows(kind=["word"] * len(words), key=words.view(np.int64), n=total(of_word, counts),
                     followers=total(of_context, counts), once=total(of_context, counts == 1),
                     twice=total(of_context, counts == 2), more=total(of_context, counts > 2),
                     before=total(of_word, np.ones(len(counts))))
        histogram = rows(kind=["histogram"], n=[len(counts)], once=[int((counts == 1).sum())],
                         twice=[int((counts == 2).sum())], more=[int((counts == 3).sum())],
                         before=[int((counts == 4).sum())])
        pair = pair_hash(context, word)
        order = np.argsort(_bin(pair, bins), kind="stable")
        ids, starts = np.unique(_bin(pair, bins)[order], return_index=True)
        blobs = [_packed_entries(pair[p], counts[p]) for p in np.split(order, starts[1:])] if len(ids) else []
        return pa.concat_tables([stats, histogram, rows(kind=["pairs"] * len(ids), bin=ids, entries=blobs)])

    return merge


def _packed_entries(pair: np.ndarray, n: np.ndarray) -> bytes:
    return np.concatenate([pair, n.astype(np.uint64)]).tobytes()


def discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two and more, from the
    numbers of items seen once to four times; 0.5, 1 and 1.5 where too few exist."""
    if not (n1 and n2 and n3):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return tuple(min(max(d, 0.1), top) for d, top in zip(found, (0.9, 1.9, 2.9), strict=True))


def _sorted_file(columns: int):
    """Pack one bin's rows: the number of keys, keys in order, then each value column."""
    def pack(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        values = [table.column(f"v{i}").to_numpy().astype(np.float64)[order] for i in range(columns)]
        blob = b"".join([np.int64(len(keys)).tobytes(), keys[order].tobytes(), *(v.tobytes() for v in values)])
        return pa.table({"bin": pa.array([table.column("bin")[0].as_py()], pa.int32()), "file": pa.array([blob], pa.binary())})
    return pack


def _pair_file(d1: float, d2: float, d3: float):
    """Pack one bin's bigrams with their discounted counts."""
    def pack(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint64).reshape(2, -1) for x in table.column("entries")]
        pair, n = np.concatenate(parts, axis=1)
        order = np.argsort(pair)
        left = n.astype(np.float64) - np.select([n == 1, n == 2], [d1, d2], d3)
        blob = b"".join([np.int64(len(pair)).tobytes(), pair[order].tobytes(), left[order].tobytes()])
        return pa.table({"bin": pa.array([table.column("bin")[0].as_py()], pa.int32()), "file": pa.array([blob], pa.binary())})
    return pack


def train(docs: DataFrame, path: str, text: str = "text") -> LanguageModel:
    """Count all of ``docs`` and write the model below ``path``.

    Null and empty texts hold one token, their end.  Repeated rows count each
    time.  An empty table gives a model that knows no word.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = bins = size // SHARD_BYTES + 1
    pairs = docs.select(text).mapInArrow(_task_pairs(shards), _PAIRS)
    merged = pairs.groupBy("shard").applyInArrow(_merged_shard(bins), _SHARD)
    merged.write.partitionBy("kind").parquet(f"{path}/counts")
    merged = spark.read.schema(_SHARD).parquet(f"{path}/counts")
    n1, n2, n3, n4 = merged.where("kind = 'histogram'").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("once", "twice", "more", "before"))).first()
    d1, d2, d3 = discounts(n1, n2, n3, n4)
    sums = ("n", "followers", "once", "twice", "more", "before")
    words = merged.where("kind = 'word'").groupBy("key").agg(*(F.sum(c).alias(c) for c in sums))
    words.write.parquet(f"{path}/totals")
    words = spark.read.parquet(f"{path}/totals")
    seen = [F.count_if(F.col("before") == i).alias(f"b{i}") for i in (1, 2, 3, 4)]
    tokens, vocabulary, kinds, *b = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                                              F.coalesce(F.sum("before"), F.lit(0)), *seen).first()
    e1, e2, e3 = discounts(*b)
    off = (F.when(F.col("before") == 1, e1).when(F.col("before") == 2, e2).when(F.col("before") > 2, e3).otherwise(0.0))
    spare = (words.agg(F.sum(off)).first()[0] or 0.0) / kinds if kinds else 1.0
    unseen = spare / (vocabulary + 1)
    back = ((d1 * F.col("once") + d2 * F.col("twice") + d3 * F.col("more")) / F.col("followers"))
    key_bin = F.floor(F.shiftrightunsigned("key", 32) * bins / 2.0 ** 32).cast("int")
    values = words.select(
        "key", key_bin.alias("bin"), F.col("n").cast("double").alias("v0"),
        ((F.col("before") - off) / max(kinds, 1) + unseen).alias("v1"),
        F.when(F.col("followers") > 0, back).otherwise(1.0).alias("v2"), F.col("followers").cast("double").alias("v3"))
    write_bytes(values.groupBy("bin").applyInArrow(_sorted_file(4), "bin int, file binary"), "file", f"{path}/words", ["bin"])
    write_bytes(merged.where("kind = 'pairs'").groupBy("bin").applyInArrow(_pair_file(d1, d2, d3), "bin int, file binary"),
                "file", f"{path}/pairs", ["bin"])
    return LanguageModel(path, tokens, vocabulary, unseen, bins)


def model_files(folder: str, bins: int) -> list[str | None]:
    """The path of each bin's file, None for bins without one."""
    found: list[str | None] = [None] * bins
    for name in os.listdir(folder):
        if name.startswith("bin="):
            file = next(x for x in os.listdir(f"{folder}/{name}") if x.startswith("part-"))
            found[int(name[4:])] = f"{folder}/{name}/{file}"
    return found


def _found_in(path: str, wanted: np.ndarray, out: np.ndarray) -> None:
    """Fill in the columns of ``out`` for the wanted keys that the file holds."""
    with open(path, "rb") as opened, mmap.mmap(opened.fileno(), 0, access=mmap.ACCESS_READ) as pages:
        n = int.from_bytes(pages[:8], "little")
        keys = np.frombuffer(pages, np.uint64, n, 8)
        values = np.frombuffer(pages, np.float64, n * len(out), 8 + 8 * n).reshape(-1, n)
        at = np.minimum(np.searchsorted(keys, wanted), n - 1)
        hit = keys[at] == wanted
        out[:, hit] = values[:, at[hit]]
        # The map can only close once no array refers to it.
        del keys, values


def lookup(files: list[str | None], keys: np.ndarray, missing: tuple[float, ...]) -> np.ndarray:
    """Value rows of every key, ``missing`` where the model has none.

    Each file is mapped only while it is searched.  So a worker has one map open however many
    files there are, and never comes to hold the whole model.
    """
    wanted, where = np.unique(keys, return_inverse=True)
    out = np.repeat(np.array(missing)[:, None], len(wanted), axis=1)
    edges = np.searchsorted(_bin(wanted, len(files)), np.arange(len(files) + 1))
    for i, file in enumerate(files):
        if file is not None and edges[i] < edges[i + 1]:
            _found_in(file, wanted[edges[i]:edges[i + 1]], out[:, edges[i]:edges[i + 1]])
    return out[:, where]


def _scored(model: LanguageModel, folder: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_files, pair_files = (model_files(f"{opened_folder(folder)}/{x}", model.bins) for x in ("words", "pairs"))
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                context, word, bounds = sentences(batch.column(batch.num_columns - 1))
                n, lower, _, _ = lookup(word_files, word, (0.0, model.unseen, 1.0, 0.0))
                _, _, back, followers = lookup(word_files, context, (0.0, 0.0, 1.0, 0.0))
                (left,) = lookup(pair_files, pair_hash(context, word), (0.0,))
                p = left / np.maximum(followers, 1) + back * lower
                base = np.log10((n + 1) / (model.tokens + model.words + 1))
                starts = bounds[:-1]
                columns = [np.diff(bounds), np.add.reduceat((n > 0).astype(np.int64), starts),
                           np.add.reduceat(base, starts), np.add.reduceat(np.log10(p), starts)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *map(pa.array, columns)],
                    [*batch.schema.names[:-1], "n_tokens", "n_known", "base_score", "score"])
    return score


def score(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with the text's tokens, known tokens and log10 probabilities.

    ``base_score`` is the add-one unigram score, ``score`` the model's.
    Perplexity is ``10 ** (-score / n_tokens)``.  Null and empty texts score
    their end alone; repeated rows are scored each.
    """
    kept = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    folder = local_folder(docs.sparkSession, model.path)
    return kept.mapInArrow(_scored(model, folder),
                           f"{schema}, n_tokens long, n_known long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus, for finding junk;
    every seventh or so is held out of the training text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold("doc_id", 7, 2))
    model = train(docs.where(~F.col("held_out")), run_dir(spark, "language-model"))
    scored = score(docs, model, keep=("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")

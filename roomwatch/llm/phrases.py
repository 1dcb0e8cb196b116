"""Collocations: phrases whose words occur together more often than their parts suggest.

Texts are indexed in shards of bounded size, where they lie, so no text is shuffled.  A
shard is an FM-index over word numbers, limited in depth: its rows are the places of the
text ordered by the next few words, which is all that counting short phrases needs.  A
phrase is an interval of rows.  The words noted before the rows of an interval are the
phrase's extensions to the left; a second index over the reversed text gives those to the
right.  Both intervals of a phrase are kept in step, so it can grow at either end.

A shard yields each of its phrases once, with its count.  Spark adds the counts up, so the
totals are exact however the texts are spread.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwatch.llm.hashing import separators
from roomwatch.sources.tables import read_table

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
# A phrase gives way to a longer one that covers this percentage of its occurrences.
COVERED_PERCENT = 50
# Bytes of text in a shard, about.
SHARD_BYTES = 5 << 20
ROWS_OUT = 1 << 17

SPACES = separators((0x20, 0x20), (0x09, 0x09))
# Punctuation and line ends, which no phrase crosses: . , ; : ! ? and 0x0A to 0x0D.
BREAKS = separators(*((ord(c), ord(c)) for c in ".,;:!?"), (0x0A, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All texts as one sequence of word numbers from 1, with 0 around every piece, and the words."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    heads = np.unique(offsets[:-1] - offsets[0])
    heads = heads[heads < len(data)]
    inside = ~(SPACES | BREAKS)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(1, np.int64), pa.array([], pa.large_binary())
    ends = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]])])
    words = words.dictionary_encode()
    piece = np.cumsum(BREAKS[data], dtype=np.int64)[starts] + np.searchsorted(heads, starts, side="right")
    shift = np.cumsum(np.diff(piece, prepend=piece[0] - 1) > 0)
    sequence = np.zeros(len(starts) + shift[-1] + 1, np.int64)
    sequence[np.arange(len(starts)) + shift] = words.indices.to_numpy().astype(np.int64) + 1
    return sequence, words.dictionary


def context_order(sequence: np.ndarray, depth: int) -> np.ndarray:
    """All places ordered by the next ``depth`` numbers."""
    width = max(1, int(sequence.max()).bit_length())
    step, order = 63 // width, np.arange(len(sequence))
    for first in reversed(range(0, depth, step)):
        key = np.zeros(len(sequence), np.int64)
        for k in range(first, min(first + step, depth)):
            key = key << width | np.roll(sequence, -k)
        order = order[np.argsort(key[order], kind="stable")]
    return order


class Index:
    """A depth-limited FM-index: ``before`` holds the number before each row's place, ``step`` the row of that place."""

    def __init__(self, sequence: np.ndarray, depth: int):
        self.before = sequence[context_order(sequence, depth) - 1]
        self.step = np.empty(len(sequence), np.int64)
        self.step[np.argsort(self.before, kind="stable")] = np.arange(len(sequence))

    def extend(self, rows: np.ndarray, other: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every extension of the phrases at intervals ``[rows, rows + counts)``.

        ``other`` holds the first rows of the phrases in the opposite index.  Returns the
        extended phrases' ``(parent, number, rows, other, counts)``, without those across a piece's end.
        """
        parent = np.repeat(np.arange(len(rows)), counts)
        at = np.arange(len(parent)) + np.repeat(rows - np.cumsum(counts) + counts, counts)
        key = parent * (int(self.before.max(initial=0)) + 1) + self.before[at]
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        found = np.diff(np.append(first, len(key)))
        head = order[first]
        parent, number, rows = parent[head], self.before[at[head]], self.step[at[head]]
        # In the opposite index an interval's rows follow the order of these numbers.
        other = other[parent] + first - (np.cumsum(counts) - counts)[parent]
        real = number > 0
        return parent[real], number[real], rows[real], other[real], found[real]


def phrases(sequence: np.ndarray, depth: int) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """For each length up to ``depth``, the phrases' numbers by position, their counts, and the shorter phrases they extend.

    Phrases of an even length grow at the left, those of an odd length at the right.
    """
    counts = np.bincount(sequence)
    rows = np.cumsum(counts) - counts
    numbers = np.flatnonzero(counts)
    parent = numbers = numbers[numbers > 0]
    places, counts, ahead = [numbers], counts[numbers], rows[numbers]
    back = ahead
    yield places, counts, parent
    if depth < 2:
        return
    left, right = Index(sequence, depth), Index(sequence[::-1], depth)
    for length in range(2, depth + 1):
        if length % 2:
            parent, number, back, ahead, counts = right.extend(back, ahead, counts)
            places = [*(p[parent] for p in places), number]
        else:
            parent, number, ahead, back, counts = left.extend(ahead, back, counts)
            places = [number, *(p[parent] for p in places)]
        yield places, counts, parent


def _entries(words: pa.Array | bytes, counts: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(words, pa.array(counts).cast(pa.string()).cast(pa.binary()), b"\t")


def _shard(lang: str, texts: pa.Array, max_words: int) -> Iterator[pa.RecordBatch]:
    sequence, words = numbered_words(texts)
    words, prefix = words.cast(pa.binary()), lang.encode() + b"\t"
    yield pa.RecordBatch.from_pydict({"phrase": [prefix.decode()], "entries": [f"\t{np.count_nonzero(sequence)}"]})
    levels = phrases(sequence, max_words) if len(words) else iter(())
    for places, counts, _ in levels:
        named = pc.binary_join_element_wise(*(words.take(pa.array(p - 1)) for p in places), b" ")
        entries = _entries(b"", counts)
        if len(places) % 2 == 0 and len(places) < max_words:
            longer, more, parent = next(levels)
            bounds = np.searchsorted(parent, np.arange(len(counts) + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), _entries(words.take(pa.array(longer[-1] - 1)), more))
            joined = pc.if_else(pa.array(np.diff(bounds) > 0), pc.binary_join(lists, b" "), pa.scalar(None, pa.binary()))
            entries = pc.binary_join_element_wise(entries, joined, b" ", null_handling="skip")
        named = pc.binary_join_element_wise(prefix, named, b"")
        yield from pa.Table.from_arrays([named.view(pa.string()), entries.view(pa.string())], ["phrase", "entries"]).to_batches(ROWS_OUT)


def _counted(max_words: int, shard_bytes: int):
    """Phrase counts of every shard, in few small rows.

    A phrase is named by its language, a tab and its words.  Its entries are words that may follow it, each with a
    tab and the count of the phrase so extended; the first entry adds no word.  The phrase without words counts all.
    """
    def run(batches):
        waiting, sizes = defaultdict(list), defaultdict(int)
        for batch in batches:
            langs = batch.column(0)
            for lang in pc.unique(langs).to_pylist():
                texts = batch.column(1).filter(pc.equal(langs, lang)).cast(pa.large_string())
                ends = np.cumsum(pc.binary_length(texts).to_numpy())
                at = 0
                while at < len(texts):
                    # As many texts as fill the shard, one at least.
                    room = shard_bytes - sizes[lang] + (ends[at - 1] if at else 0)
                    to = max(at + 1, int(np.searchsorted(ends, room, side="right")))
                    waiting[lang].append(texts.slice(at, to - at))
                    sizes[lang] += int(ends[to - 1] - (ends[at - 1] if at else 0))
                    at = to
                    while at < len(texts) and sizes[lang] or sum(sizes.values()) >= shard_bytes:
                        fullest = max(sizes, key=sizes.get)
                        sizes.pop(fullest)
                        yield from _shard(fullest, pa.concat_arrays(waiting.pop(fullest)), max_words)
        for lang, texts in waiting.items():
            yield from _shard(lang, pa.concat_arrays(texts), max_words)
    return run


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang, phrase, size, n``: all phrases of 1 to ``max_words`` words that occur ``min_count`` times in a language.

    A row of size 0 with an empty phrase holds the language's number of words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_counted(max_words, shard_bytes), "phrase string, entries string")
    # Shards have added up their own counts, so another round before the shuffle would save little.
    entry = counted.repartition("phrase").select("phrase", F.explode(F.split("entries", " ")).alias("entry"))
    totals = (entry.groupBy("phrase", F.substring_index("entry", "\t", 1).alias("next"))
              .agg(F.sum(F.substring_index("entry", "\t", -1).cast("long")).alias("n")))
    words = F.array_remove(F.concat(F.split(F.substring_index("phrase", "\t", -1), " "), F.array("next")), "")
    return (totals.where((F.col("n") >= min_count) | F.endswith("phrase", F.lit("\t")))
            .select(F.regexp_extract("phrase", "(?s)^(.*)\t", 1).alias("lang"), F.array_join(words, " ").alias("phrase"),
                    F.size(words).alias("size"), "n"))


def find_collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
                      shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language of ``docs(lang, text)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  ``a`` counts the phrase, ``n`` all
    words of its language.  Cut in two, a phrase scores a million times a * a / (l * r), rounded down,
    where ``l`` and ``r`` count the parts; its weakest cut counts.  Phrases mostly covered by
    a longer one are left out.  A-Z count as a-z.  Null texts are empty, null languages are
    ``und``, repeated rows count as often as they occur, and an empty table gives no phrases.
    """
    counts = phrase_counts(docs, max_words, min_count, shard_bytes).checkpoint()
    known = counts.where("size > 0").select("lang", "phrase", "n")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    # 38 decimal digits hold a million times the square of any count up to 10^15.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    share = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
    scored = (cuts.withColumn("score", share).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: part(start, length))))
    longer = (found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("n"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < COVERED_PERCENT * F.col("a"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))

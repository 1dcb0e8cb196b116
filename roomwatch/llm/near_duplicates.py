"""Documents whose sets of word shingles have a Jaccard similarity of at least a threshold.

The join is exact and rests on a pigeonhole argument.  Sets of at most N
shingles that are similar enough differ in at most H shingles, H being a fixed
share of N.  Split the universe of shingles into segments by hash.  If two sets
differ in at most H shingles over more than H segments, some segment holds the
same shingles in both, so one signature per segment finds every similar pair.

* Size bands.  N is the top of a band of set sizes; a set also signs for the next
  band when a partner could lie there.
* One-deletion neighbourhoods.  A segment may instead sign every subset that
  lacks one shingle.  It then also matches across one difference, counts for
  two segments, and is less often matched by chance.  ``allocate`` weighs the
  additional signatures against the chance matches, band by band.
* Slack.  There are more segments than the argument needs, so similar sets share
  more signatures than one.  A set may therefore ignore as many matches as its
  slack, and ignores the ones that cost most: empty segments, which are never
  signed, and signatures that many unrelated texts share because of a common
  passage.  A shingle alone in a one-deletion segment takes one of the slack: a
  partner without it has an empty segment there, so this one difference costs two.
* Thin sets.  Sets with more empty segments than slack, mostly those of short
  texts, may share nothing but empty segments with each other.  They also sign
  a segment that is never empty: their shingles of lowest hash.  The lowest two
  that similar sets share are among the lowest 2 + d of either, d being the
  number of its shingles that a partner may lack.  So a thin set signs every two
  of these; a large one, for which those would be many, signs each alone.

A sketch of 512 bits, each the parity of the shingles that fall on it, rules out most
chance matches.  Two sketches never differ in more bits than the sets do in
shingles, so no similar pair is lost.

Texts with equal sets are one class throughout.  Large groups of near copies are
joined first through one comparison for each text, with the text it shares most
signatures with; afterwards only pairs between different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwatch.llm.hashing import mix, word_hashes
from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.operators.graph import connected_components
from roomwatch.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BAND_RATIO = 1.6
# Weight of one chance match against one signature when segments are allocated.
CHANCE_COST = 20.0

# 64-bit words of the parity sketch that rules pairs out before their sets are compared.
SKETCH = [f"parity{i}" for i in range(8)]

# Shingles in a signature of a thin set, and the most missing shingles for which so many are combined.
LOWEST = 2
MOST_MISSING = 10

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: each text's distinct shingles in ascending order.

    A text of fewer words has one shingle, its whole sequence; one without words
    or a null has none.
    """
    hashes, bounds = word_hashes(texts)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[:len(hashes) - i] = mix(rolled[:len(hashes) - i] + hashes[i:] + _GOLDEN) if i else hashes + _GOLDEN
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        if last - first >= words:
            sets.append(np.unique(rolled[first:last - words + 1]))
        elif last > first:
            whole = reduce(lambda x, y: mix(x + y), hashes[first:last, None], np.full(1, last - first, np.uint64))
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    return (np.concatenate(sets) if sets else hashes[:0]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One id for each distinct set: the mixed sum of its shingles' hashes and its size."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ _GOLDEN), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64) * _GOLDEN)


def band_of(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(BAND_RATIO) + 1e-9).astype(np.int64)


def band_top(band: int) -> int:
    return int(np.ceil(BAND_RATIO ** (band + 1)))


def allocate(top: int, similarity: float = SIMILARITY) -> tuple[int, int, int]:
    """``(segments, deletions, slack)`` for sets of at most ``top`` shingles.

    ``deletions`` of the segments also sign their one-deletion neighbourhoods.
    """
    differ = int(2 * top * (1 - similarity) / (1 + similarity) + 1e-9)
    slack = 2 + differ // 4
    needed = differ + 1 + slack

    def cost(deletions: int) -> float:
        segments = needed - deletions
        apart = 2 * top / 3 / segments  # differences in a segment when a third of the union is shared
        chance = np.exp(-apart)
        return (segments + deletions * top / segments
                + CHANCE_COST * chance * (segments - deletions + deletions * (1 + apart)))

    deletions = min(range(needed // 2 + 1), key=cost)
    return needed - deletions, deletions, slack


def lowest_signatures(shingles: np.ndarray, starts: np.ndarray, size: np.ndarray, top: int,
                      similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(sums, rows)``: combinations of the lowest shingles of sets of one band, and the set of each.

    ``starts`` and ``size`` say where each set lies in ``shingles``.  Any two different sets that are similar
    share a combination.
    """
    together = 1
    if top * (1 - similarity) <= MOST_MISSING:
        # Different sets that are similar share at least this many.
        together = max(1, min(LOWEST, int(np.ceil(similarity / (1 - similarity) - 1e-9)))) if similarity < 1 else LOWEST
    width = np.minimum(size, together + np.floor(size * (1 - similarity) + 1e-9).astype(np.int64))
    for w in np.unique(width[width >= together]).tolist():
        rows = np.flatnonzero(width == w)
        chosen = np.array(list(combinations(range(w), together)))
        low = mix(shingles[starts[rows][:, None] + np.arange(w)] ^ _GOLDEN)
        yield low[:, chosen].sum(axis=2, dtype=np.uint64).ravel(), np.repeat(rows, len(chosen))


def _signatures(shingles: np.ndarray, bounds: np.ndarray, ids: np.ndarray, size: np.ndarray, band: np.ndarray,
                similarity: float) -> Iterator[tuple[np.ndarray, ...]]:
    """``(key, set, size, band, weight, slack)`` columns of the given sets in the given bands."""
    plans = {b: allocate(band_top(b), similarity) for b in np.unique(band).tolist()}
    segments, deletions, slack = (np.array([plans[b][i] for b in band.tolist()], np.int64) for i in range(3))
    owner = np.repeat(np.arange(len(ids)), size)
    segment = ((shingles >> np.uint64(32)) * segments[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])]))
    parts = mix(shingles ^ _GOLDEN)
    sums = np.add.reduceat(parts, starts)
    own, seg = owner[starts], segment[starts]
    weight = np.where(seg < deletions[own], 2, 1)
    filled = np.bincount(own, weight, len(ids)).astype(np.int64)
    left = slack - (segments + deletions - filled)  # empty segments use up slack
    counts = np.diff(np.append(starts, len(owner)))
    alone = np.bincount(own[(counts == 1) & (seg < deletions[own])], minlength=len(ids))
    left -= np.minimum(alone, np.floor(size * (1 - similarity) + 1e-9).astype(np.int64))  # a partner lacks no more than that

    def rows(sums: np.ndarray, own: np.ndarray, seg: np.ndarray) -> tuple[np.ndarray, ...]:
        key = mix(sums + (band[own] * 1_000_003 + seg).astype(np.uint64) * _GOLDEN)
        return key, ids[own], size[own], band[own], np.where(seg < deletions[own], 2, 1), np.clip(left[own], -1, 99)

    yield rows(sums, own, seg)
    near = np.repeat((seg < deletions[own]) & (counts > 1), counts)
    yield rows((np.repeat(sums, counts) - parts)[near], owner[near], segment[near])
    thin, first = left < 0, np.cumsum(size) - size
    for b in np.unique(band[thin]).tolist():
        at = np.flatnonzero(thin & (band == b))
        for sums, rows_of in lowest_signatures(shingles, first[at], size[at], band_top(b), similarity):
            # Numbered after all segments.
            yield rows(sums, at[rows_of], np.full(len(sums), 1_000_000))


def _signed(words: int, similarity: float):
    """Signatures of every set, each set once for a task however often it repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                shingles, bounds = shingle_sets(whole.column(0).slice(at, 500), words)
                ids, size = set_ids(shingles, bounds), np.diff(bounds)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= (size > 0) & np.array([i not in seen for i in ids.tolist()], bool)
                seen.update(ids[new].tolist())
                band = band_of(size)
                for higher in (0, 1):
                    take = new if not higher else new & (band_of(np.floor(size / similarity + 1e-9)) > band)
                    if not take.any():
                        continue
                    for columns in _signatures(shingles[np.repeat(take, size)], bounds, ids[take], size[take],
                                               band[take] + higher, similarity):
                        key, own, n, b, weight, slack = columns
                        about = n << 24 | b << 16 | (band_of(n) == b) << 10 | weight << 8 | (slack + 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key.view(np.int64)), pa.array(own.view(np.int64)), pa.array(about.astype(np.int64))],
                            ["key", "id", "about"])
    return run


def _sized(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = shingle_sets(batch.column(1), words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.diff(bounds)), pa.array(set_ids(shingles, bounds).view(np.int64))],
                ["doc_id", "text_id", "n_shingles", "id"])
    return run


def parities(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each set's parity sketch, one row of words for each set."""
    bits = 64 * len(SKETCH)
    at = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * bits + (shingles % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(at, minlength=(len(bounds) - 1) * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, bits), axis=1).view(np.int64)


def _spelled(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = shingle_sets(batch.column(0), words)
            ids = pa.array(set_ids(shingles, bounds).view(np.int64))
            sets = pa.LargeListArray.from_arrays(bounds, shingles.view(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, sets, *map(pa.array, parities(shingles, bounds).T.copy())],
                                             ["id", "shingles", *SKETCH])
    return run


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets really are similar, as edges."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    percent = round(similarity * 100)
    return (both.withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _star_pairs(keys: DataFrame) -> DataFrame:
    """For each text, the leader that it shares most signatures with; a signature's leader is its least text."""
    led = keys.withColumn("leader", F.min("id").over(Window.partitionBy("key"))).where("id != leader")
    return (led.groupBy("id", "leader").count().groupBy("id").agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
            .select(F.col("id").alias("a"), "b"))


def _cross_pairs(keys: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Every pair of texts of different groups that share a signature on which neither spends its slack."""
    own = Window.partitionBy("key")
    open_keys = (keys.withColumn("sharers", F.count("*").over(own)).withColumn("groups", F.min("group").over(own) != F.max("group").over(own))
                 .where("groups"))
    # In one order for all texts, so that the last signature two similar texts share is kept by both.
    costly = Window.partitionBy("id", "band").orderBy(F.desc("sharers"), "key").rowsBetween(Window.unboundedPreceding, 0)
    kept = open_keys.withColumn("spent", F.sum("weight").over(costly)).where("spent > slack").select("key", "id", "group", "home", "size")
    kept = kept.join(sets.select("id", *SKETCH), "id")
    a, b = kept.alias("a"), kept.alias("b")
    close = F.least("a.size", "b.size") >= similarity * F.greatest("a.size", "b.size") - 1e-9
    differ = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH))
    close &= differ <= (F.col("a.size") + F.col("b.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.group") < F.col("b.group"))
                   & (F.col("a.home") | F.col("b.home")) & close)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def grouped_texts(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """``doc_id, text_id, n_shingles, component_id, kept`` of every row of ``docs(doc_id, text)``.

    ``component_id`` is the least id that similar texts lead to, the document's
    own included.  Null texts and texts without words have an empty set and stay
    alone.  Repeated rows are copies like any others.  A null id is returned, but
    names no group unless all ids of the group are null.

    ``text_id`` is the text's ``xxhash64``.  ``kept`` marks one id and text of each
    group, the least id's, and every text without words.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.mapInArrow(_sized(words), f"doc_id {id_type}, text_id long, n_shingles long, id long").checkpoint()
    signed = docs.select("text").mapInArrow(_signed(words, similarity), "key long, id long, about long")
    own = Window.partitionBy("key")
    keys = (signed.withColumn("low", F.min("id").over(own)).withColumn("high", F.max("id").over(own))
            .where("low != high").select("key", "id", "about").distinct()
            .select("key", "id", F.shiftright("about", 24).alias("size"),
                    F.shiftright("about", 16).bitwiseAND(255).alias("band"),
                    (F.shiftright("about", 10).bitwiseAND(1) == 1).alias("home"),
                    F.shiftright("about", 8).bitwiseAND(3).alias("weight"),
                    (F.col("about").bitwiseAND(255) - 1).alias("slack")))
    # A similar partner shares more segments than the slack, so texts that share fewer have none.
    keys = (keys.withColumn("shared", F.sum("weight").over(Window.partitionBy("id", "band")))
            .where("shared > slack").drop("shared").checkpoint())
    # One text for each set, by id and text: ids can be null or name several texts.  Null ids come last.
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_id")
    first = sized.where("n_shingles > 0").groupBy("id").agg(F.min(row).alias("row"))
    wanted, _ = checked_broadcast(first.join(keys.select("id").distinct(), "id")
                                  .select(F.col("row.doc_id").alias("_doc"), F.col("row.text_id").alias("_text")).checkpoint(), 1_000_000)
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text"))
    sets = (docs.join(wanted, same, "left_semi").select("text").mapInArrow(_spelled(words), "id long, shingles array<long>, " + ", ".join(f"{c} long" for c in SKETCH))
            .dropDuplicates(["id"]).checkpoint())
    stars = _similar(_star_pairs(keys), sets, similarity).checkpoint()
    found = connected_components(stars).select(F.col("node").alias("id"), F.col("component").alias("group"))
    keys = keys.join(found, "id", "left").withColumn("group", F.coalesce("group", "id"))
    edges = stars.unionByName(_similar(_cross_pairs(keys, sets, similarity), sets, similarity))
    groups = connected_components(edges).select(F.col("node").alias("id"), "component")
    named = (first.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    least = named.groupBy("component").agg(F.min("row").alias("least"))
    named = named.join(least, "component").select("id", "least")
    chosen = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("text_id") == F.col("least.text_id"))
    return (sized.join(named, "id", "left")
            .select("doc_id", "text_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("least.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    ((F.col("n_shingles") == 0) | chosen).alias("kept")))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row, as ``grouped_texts`` finds them."""
    return grouped_texts(docs, similarity, words).select("doc_id", "n_shingles", "component_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies, for keeping one of each."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))

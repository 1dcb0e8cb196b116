"""Hard negatives: for each anchor and positive, the closest rows of other labels that are not too close.

Every anchor meets every row, in blocks of bounded size.  Most rows are ruled out without
their score.  A vector is cut into segments, of which only the mean and the deviation are
kept.  Over a segment of n components, the product of two vectors lies within
n * mean * mean plus or minus the product of the deviations, so the summaries bound the
score from both sides.  Where they can't rule a pair out, more and more segments are
replaced by their components, which tightens the bounds.  Only what is left is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomwatch.operators.broadcast import checked_broadcast

POSITIVES = 5
NEGATIVES = 3
# Negatives score between these percentages of the positive's score.
LOWEST_PERCENT = 50
HIGHEST_PERCENT = 95
# Components are rounded down to whole steps of one in this many, which makes scores exact.
STEPS = 256
# Scores of vectors up to this length, in steps, are exact.
LONGEST = 1 << 26
# Beyond any score.
ANY = 1 << 60
SEGMENT = 8
# Share of the segments that are replaced by their components, from the first bounds to the last.
REFINED = (0, 0.5, 0.75)
ANCHOR_BLOCK = 1024
ROW_BLOCK = 8192
# Rows of a block compared at a time; each time leaves a higher bar for the next.
CHUNK = 1024


def summaries(vectors: np.ndarray, refined: float) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose products with those of other vectors give the middle and half width of the bounds.

    The first share of the segments is kept as components, the others as mean and deviation.
    """
    split = int(refined * vectors.shape[1] / SEGMENT) * SEGMENT
    edges = np.arange(split, vectors.shape[1], SEGMENT)
    sizes = np.diff(np.append(edges, vectors.shape[1]))
    means = np.add.reduceat(vectors, edges, axis=1) / sizes
    apart = (vectors[:, split:] - np.repeat(means, sizes, axis=1)) ** 2
    return np.hstack([vectors[:, :split], means * np.sqrt(sizes)]), np.sqrt(np.add.reduceat(apart, edges - split, axis=1))


def bounds(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of each a with each b, given their summaries."""
    middle, apart = a[0] @ b[0].T, a[1] @ b[1].T
    # Scores are whole numbers, so this much covers the rounding of the summaries.
    apart += 0.25
    return middle - apart, middle + apart


def best_in_ranges(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The k best allowed rows within each range of each anchor, ties by id.

    ``low`` and ``high`` hold the ranges by anchor, ``allowed`` the pairs by anchor and row.  Returns the ranges'
    places in ``low.ravel()``, the rows and their scores, and the number of pairs scored.
    """
    need, top = low.astype(np.float64), high.max(axis=1, keepdims=True)
    place, row, score = (np.zeros(0, np.int64) for _ in range(3))
    ours, theirs = ([summaries(side, share) for share in REFINED] for side in (anchors, rows))
    scored = 0
    for at in range(0, len(rows), CHUNK):
        part = slice(at, at + CHUNK)
        left = allowed[:, part]
        for a, b in zip(ours, theirs, strict=True):
            lower, upper = bounds(a, (b[0][part], b[1][part]))
            left = left & (upper >= need.min(axis=1, keepdims=True)) & (lower <= top)
        i, j = np.nonzero(left)
        scored += len(i)
        if 8 * len(i) > left.size:
            exact = (anchors @ rows[part].T)[i, j]
        else:
            exact = np.einsum("ij,ij->i", anchors[i], rows[part][j])
        fits, r = np.nonzero((exact[:, None] >= need[i]) & (exact[:, None] <= high[i]))
        place = np.concatenate([place, i[fits] * low.shape[1] + r])
        row, score = np.concatenate([row, j[fits] + at]), np.concatenate([score, exact[fits].astype(np.int64)])
        order = np.lexsort((ids[row], -score, place))
        place = place[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        number = np.arange(len(place)) - np.repeat(first, np.diff(np.append(first, len(place))))
        place, row, score = place[number < k], row[order][number < k], score[order][number < k]
        full = number[number < k] == k - 1
        need.ravel()[place[full]] = score[full]
    return place, row, score, scored


def _table(table: pa.Table) -> tuple[np.ndarray, ...]:
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("id").to_numpy(), table.column("label").to_numpy(), values.reshape(len(table), -1)


def _search(k: int, same_label: bool):
    """The k best rows for each range of every anchor of a block, among a block of rows."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "range", "id", "score")})
        a_ids, a_labels, a = _table(anchors)
        ids, labels, vectors = _table(rows)
        same = a_labels[:, None] == labels
        ranges = anchors.column("ranges").to_pylist()
        # An anchor with fewer ranges than others gets some that nothing fits.
        width = max(map(len, ranges))
        name, low, high = (np.array([[r[field] for r in own] + [empty] * (width - len(own)) for own in ranges], np.int64)
                           for field, empty in (("name", 0), ("low", ANY), ("high", -ANY)))
        allowed = same & (a_ids[:, None] != ids) if same_label else ~same
        place, row, score, _ = best_in_ranges(a, vectors, ids, allowed, low, high, k)
        return pa.table({"anchor_id": a_ids[place // width], "range": name.ravel()[place], "id": ids[row], "score": score})
    return run


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, range, id, score, rank``: the k best rows for each range of each anchor.

    ``anchors(id, label, vector, ranges)`` and ``rows(id, label, vector)`` are dealt into blocks;
    a task holds one block of each.
    """
    sizes = [df.groupBy(F.size("vector").alias("dims")).count().withColumnRenamed("count", f"n_{side}")
             for side, df in (("anchors", anchors), ("rows", rows))]
    blocks = sizes[0].join(sizes[1], "dims").select(
        "dims", F.ceil(F.col("n_anchors") / ANCHOR_BLOCK).alias("anchor_blocks"), F.ceil(F.col("n_rows") / ROW_BLOCK).alias("row_blocks"))
    # One row for each length of vector that occurs on both sides.
    blocks, _ = checked_broadcast(blocks.checkpoint())

    def dealt(df: DataFrame, own: str, other: str, own_count: Column, other_count: Column) -> DataFrame:
        # Both sides may come from one table; new names keep their columns apart.
        return (df.select(*(F.col(c).alias(c) for c in df.columns)).withColumn("dims", F.size("vector")).join(blocks, "dims")
                .withColumn(own, F.pmod(F.xxhash64("id"), own_count))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), other_count - 1)))
                .drop("anchor_blocks", "row_blocks").groupBy("dims", "anchor_block", "row_block"))

    a, r = F.col("anchor_blocks"), F.col("row_blocks")
    met = (dealt(anchors, "anchor_block", "row_block", a, r).cogroup(dealt(rows, "row_block", "anchor_block", r, a))
           .applyInArrow(_search(k, same_label), "anchor_id long, range long, id long, score long"))
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _range(name: Column, low: Column, high: Column) -> Column:
    return F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows(vec_id, label, embedding)`` holds all vectors and ``is_anchor`` picks the anchors.  An
    anchor's positives are the rows of its label with the highest scores; each gets the highest scoring
    rows of other labels within ``LOWEST_PERCENT`` to ``HIGHEST_PERCENT`` of its own score.  Scores are
    inner products of the components in whole steps.  Ties go to the smaller id.

    Rows without an id or label, and vectors that are null, empty, too long for exact scores, or hold
    null or non-finite components take no part.  Vectors of different sizes don't meet.  Of rows that share an id, the one with
    the least label and vector counts.
    """
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * STEPS)
    # A null, infinite or missing component makes the sum fail the test.
    sound = F.aggregate(steps, F.lit(0.0), lambda total, x: total + x * x) < float(LONGEST) ** 2
    vector = F.transform(steps, lambda x: F.floor(x))
    known = (rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(sound)
             .select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"), is_anchor.alias("anchor"))
             .groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
             .select("id", "row.*").checkpoint())
    anchors, others = known.where("anchor").drop("anchor"), known.drop("anchor")
    near = (_best(anchors.withColumn("ranges", F.array(_range(F.lit(0), F.lit(-ANY), F.lit(ANY)))), others, positives, same_label=True)
            .select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint())
    # Whole numbers from LOWEST_PERCENT to HIGHEST_PERCENT of the positive's score.
    low = F.expr(f"-floor(-{LOWEST_PERCENT} * cast(positive_score as decimal(20,0)) / 100)")
    high = F.expr(f"floor({HIGHEST_PERCENT} * cast(positive_score as decimal(20,0)) / 100)")
    ranges = near.groupBy("id").agg(F.collect_list(_range(F.col("positive_id"), low, high)).alias("ranges"))
    far = _best(anchors.join(ranges, "id"), others, negatives, same_label=False)
    return (far.select(F.col("anchor_id").alias("id"), F.col("range").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                       F.col("score").alias("negative_score"))
            .join(near, ["id", "positive_id"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

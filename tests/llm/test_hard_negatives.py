"""Hard negatives against exact scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from roomwatch.llm import hard_negatives
from roomwatch.llm.hard_negatives import best_in_ranges, bounds, mine_hard_negatives, summaries

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, every):
    known = {}
    for vec_id, label, vector in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            steps = [int(np.floor(256 * float(np.float32(x)))) for x in vector]
            known[vec_id] = min(known.get(vec_id, (label, steps)), (label, steps))
    result = set()
    for a, (label, vector) in known.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other, strict=True)), i) for i, (_, other) in known.items()
                        if len(other) == len(vector) and i != a)
        for s, p in [(-s, i) for s, i in scores if known[i][0] == label][:5]:
            fits = [(-t, i) for t, i in scores if known[i][0] != label and 50 * s <= -100 * t <= 95 * s]
            result |= {(a, p, rank, i, s, t) for rank, (t, i) in enumerate(fits[:3], 1)}
    return result


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 10))
    rows = [(i, int(random.integers(0, 4)), (centres[random.integers(0, 6)] + random.normal(size=10) / 3).tolist()) for i in range(400)]
    # Ties, repeated rows and ids, other sizes, and rows that take no part.
    rows += [(400 + i, 1, rows[0][2]) for i in range(20)] + rows[:3] + [(10, 0, rows[5][2]), (21, 2, [0.0] * 10), (None, 1, rows[1][2])]
    rows += [(500 + i, i % 2, random.normal(size=3).tolist()) for i in range(30)]
    rows += [(600, None, rows[2][2]), (601, 1, None), (602, 1, []), (603, 1, [None] * 10), (604, 1, [float("nan")] * 10),
             (605, 1, [float("inf")] * 10)]
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 90)
    table = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(1) for c in ("id", "range", "score", "rank", "vector")})
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(rows, 10)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_summaries_bound_every_score_and_save_scoring():
    random = np.random.default_rng(4)
    centres = random.normal(size=(50, 64))
    vectors = np.floor(256 * (centres[random.integers(0, 50, 6000)] + random.normal(size=(6000, 64)) / 5))
    scores = vectors[:20] @ vectors.T
    for refined in hard_negatives.REFINED:
        low, high = bounds(summaries(vectors[:20], refined), summaries(vectors, refined))
        assert (low <= scores).all() and (scores <= high).all()
    anything = np.full((20, 1), hard_negatives.ANY)
    place, row, score, scored = best_in_ranges(vectors[:20], vectors, np.arange(6000), np.ones((20, 6000), bool), -anything, anything, 5)
    assert score.tolist() == np.sort(scores)[:, :-6:-1].astype(int).ravel().tolist()
    assert (scores[place, row] == score).all() and scored < scores.size / 4

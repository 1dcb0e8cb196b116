"""Collocations against plain counting, over small tables with odd rows."""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from roomwatch.llm.phrases import find_collocations, numbered_words, phrases


def counted(rows, max_words):
    """Phrase counts and number of words by language, word by word."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return found, total


def expected(rows, max_words, min_count, top):
    result = []
    found, total = counted(rows, max_words)
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for phrase, a in often.items():
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            inside = any(len(q) > len(phrase) and 2 * b >= a and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))
                         for q, b in often.items())
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def table(spark, rows):
    docs = spark.createDataFrame(rows, "lang string, text string")
    return docs.withColumns({name: F.lit(1) for name in ("n", "phrase", "size", "rank", "words")})


def random_rows(seed=5):
    random = np.random.default_rng(seed)
    names = ["The", "the", "é", "x y", "\U0001f600", *(f"w{i}" for i in range(12))]
    gaps = [" ", "  ", "\t", " ", " ", ", ", ".", "\n", " ", " "]
    rows = []
    for lang in ["en", "en", "en", "de", None]:
        for size in [0, 1, 2, 300, 700]:
            rows.append((lang, "".join(names[min(w, 16)] + gaps[g] for w, g in zip(
                random.geometric(0.2, size) - 1, random.integers(0, 10, size), strict=True))))
    return rows


def test_collocations_match_plain_counting(spark):
    rows = random_rows()
    rows += [("en", None), ("en", ""), ("fr", " ., "), ("en", "z" * 30000), ("es", "again and again " * 3000), rows[3]]
    for max_words, shard_bytes in [(2, 1 << 20), (3, 500), (5, 2000)]:
        got = find_collocations(table(spark, rows).repartition(3), max_words, 4, 40, shard_bytes).collect()
        assert sorted(map(tuple, got)) == expected(rows, max_words, 4, 40)


def test_equal_scores_rank_by_bytes(spark):
    rows = [("en", "b b1. a a1. \U0001f600 x. ￮ x1.")] * 10
    got = find_collocations(table(spark, rows)).orderBy("rank").collect()
    assert [r.phrase for r in got] == ["a a1", "b b1", "￮ x1", "\U0001f600 x"]


def test_no_rows(spark):
    assert find_collocations(table(spark, [])).count() == 0


def test_index_counts_every_phrase():
    import pyarrow as pa
    texts = [text for _, text in random_rows(9)]
    sequence, words = numbered_words(pa.array(texts))
    names = [w.decode() for w in words.to_pylist()]
    found = {}
    for places, counts, _ in phrases(sequence, 4):
        for *numbers, n in zip(*places, counts, strict=True):
            found[tuple(names[i - 1] for i in numbers)] = n
    assert found == counted([(None, t) for t in texts], 4)[0]["und"]

import numpy as np

from roomwatch.operators.baselines import clip_histogram, clip_histograms


def clip_plain(values, sigmas=3.0):
    kept = list(values)
    rounds = 0
    while True:
        m = sum(kept) / len(kept)
        sd = (sum((v - m) ** 2 for v in kept) / len(kept)) ** 0.5
        if sd == 0:
            break
        new = [v for v in kept if abs(v - m) <= sigmas * sd]
        if len(new) == len(kept):
            break
        kept = new
        rounds += 1
    return m, sd, len(kept), len(values) - len(kept), rounds


def test_histogram_clipping_matches_value_by_value():
    rng = np.random.default_rng(3)
    for _ in range(200):
        vals = list(rng.integers(15, 35, size=rng.integers(1, 60)))
        vals += list(rng.choice([850, -127, 3000000000, 25], size=rng.integers(0, 4)))
        uniq, counts = np.unique(vals, return_counts=True)
        got = clip_histogram(uniq, counts)
        exp = clip_plain(vals)
        assert np.allclose(got[:2], exp[:2]) and got[2:] == exp[2:], (vals, got, exp)


def test_many_groups_at_once_equal_one_by_one():
    rng = np.random.default_rng(5)
    groups, values, counts, singles = [], [], [], []
    for g in range(50):
        vals = rng.integers(10, 40, size=rng.integers(1, 30))
        if g % 3 == 0:
            vals = np.append(vals, 850)
        u, c = np.unique(vals, return_counts=True)
        groups += [g] * len(u)
        values += list(u)
        counts += list(c)
        singles.append(clip_histogram(u, c))
    m, sd, kept, dropped, rounds = clip_histograms(np.array(groups), np.array(values), np.array(counts))
    for g, s in enumerate(singles):
        assert np.isclose(m[g], s[0]) and np.isclose(sd[g], s[1])
        assert (kept[g], dropped[g], rounds[g]) == s[2:]

"""URL verdicts against a plain reading of the rules and a tree grown page by page."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roomwatch.llm.url_filters import MIN_PAGES, MIN_SHARE, RULES, alike, judge_urls

# Made-up addresses.
ODD = [None, "", "no address", "http://", "HTTP://WWW.Example.COM/en/1?x=/a", "http://com/", "http://com", "http://xcom/en/", "a://b://c/d",
       "http://www.example.com/en", "http://a.www.example.com/en/", "http://notexample.com/en/", "http://x.net/es/#/fr/", "http://x.net?/es/",
       "http://İ.net/fr/\n/x", "http://h/" + "a/" * 3000, "http://h/" + "x" * 50000, "http://x.com//en//1"]


def plain(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def table(spark, rows, schema="page_id long, url string"):
    return spark.createDataFrame(rows, schema).withColumns({c: F.lit(1) for c in ("host", "path", "n", "rule", "node", "template")})


def test_rules_decide_first(spark):
    urls = [*ODD, ODD[4], *(f"http://www.{d}/{lang}/{i}" for d in ("example.com", "x.net", "y.org") for lang in ("en", "es", "fr") for i in range(8))]
    got = judge_urls(table(spark, [*enumerate(urls), (None, "http://y.org/a"), (0, None)])).collect()
    assert len(got) == len(urls) + 2
    for row in got:
        if row.page_id is not None:
            assert (row.host, row.path, row.rule) == plain(urls[row.page_id])
            assert row.verdict == RULES.get(row.rule, "allow")
    assert judge_urls(table(spark, [])).count() == 0


def test_unlabelled_pages_follow_their_template(spark):
    random = np.random.default_rng(1)
    urls, bad = [], []
    for host in ("a.org", "b.org"):
        for i in range(600):
            section = ["news", "help", "win", "bonus"][random.integers(0, 4)]
            urls.append(f"http://{host}/{section}/{random.integers(0, 10**6)}/{'play' if section in ('win', 'bonus') else 'read'}")
            bad.append(section in ("win", "bonus"))
    # One page in five has a label; the rest is held out.
    rows = [(i, url, bad[i] if i % 5 == 0 else None) for i, url in enumerate(urls)]
    got = judge_urls(table(spark, rows, "page_id long, url string, bad boolean"), {}, F.col("bad")).collect()
    assert all((r.verdict == "block") == bad[r.page_id] for r in got)
    assert {r.template for r in got} == {"/bonus|win/*/play", "/help|news/*/read"}


def templates(pages):
    """The templates of one host's ``(segments, blocked)``, by recursion over the tree."""
    def ways(rows, depth):
        count = Counter(r[0][depth] if depth < len(r[0]) else "/" for r in rows)
        return {s for s, n in count.items() if s == "/" or (n >= MIN_PAGES and n >= MIN_SHARE * len(rows))}

    def grow(groups, depth):
        """``groups`` are the rows of the branches that make up one node."""
        named = set().union(*(ways(g, depth) for g in groups))
        branches = {}
        for row in (r for g in groups for r in g):
            step = row[0][depth] if depth < len(row[0]) else "/"
            branches.setdefault(step if step in named else "*", []).append(row)
        for row in branches.pop("/", []):
            yield row, ""
        if "*" in branches:
            yield from ((row, "/*" + rest) for row, rest in grow([branches.pop("*")], depth + 1))
        merged = []
        for name in sorted(branches, key=lambda b: (-len(branches[b]), b)):
            on = ways(branches[name], depth + 1)
            kinds = Counter((s if s in on else "*", r[1]) for r in branches[name] for s in [(r[0] + ["/"])[depth + 1]])
            for group in merged:
                if alike(group[1], kinds):
                    group[0].append(name)
                    group[1].update(kinds)
                    break
            else:
                merged.append(([name], kinds))
        for names, _ in merged:
            yield from ((row, "/" + "|".join(sorted(names)) + rest) for row, rest in grow([branches[n] for n in names], depth + 1))
    return grow([pages], 0)


def test_templates_match_a_tree_grown_page_by_page(spark):
    random = np.random.default_rng(8)
    rows = []
    for i in range(3000):
        depth = random.integers(0, 5)
        path = [f"s{min(random.geometric(0.3), 9)}" if random.random() < 0.8 else str(random.integers(0, 10**6)) for _ in range(depth)]
        told = None if random.random() < 0.5 else bool(path and path[0] in ("s2", "s4"))
        rows.append((i, "http://h.org/" + "/".join(path), told))
    got = judge_urls(table(spark, rows, "page_id long, url string, bad boolean"), {}, F.col("bad")).collect()
    pages = [([s for s in url[12:].split("/") if s], told, i) for i, url, told in rows]
    assert {r.page_id: r.template for r in got} == {row[2]: template for row, template in templates(pages)}
    assert len({r.template for r in got}) > 20

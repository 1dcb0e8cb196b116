"""URL filter: explicit rules, and for all other pages the record of their host's path templates.

Each host's paths form a tree that is grown one segment at a time.  Segments that lead a
fair share of a node's pages stay as they are; all others, such as numbers and titles, become
the wildcard ``*``.  Sibling branches whose pages go on alike, and carry alike labels,
are merged by a statistical test.  A page's way through the tree is its template.

Pages with a known verdict label their template.  A template is rejected when nearly all
of its labelled pages are blocked; with few labels its purity leans towards that of
all labelled pages, so a handful of blocked pages rejects nothing.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.session import run_dir
from roomwatch.sources.tables import read_table

# What is known beforehand: host and path, and the verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# A segment keeps its name if it leads at least so many pages of its node, and this share of them.
MIN_PAGES = 5
MIN_SHARE = 0.05
# Deeper segments of a path all become one last wildcard.
MAX_DEPTH = 8
# Branches merge unless a difference this large is rarer by chance than this.
SIGNIFICANCE = 0.05
# Purity from which a template is rejected, and the number of labels that the overall share weighs as much as.
PURITY = 0.8
PRIOR_LABELS = 10

END = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What lies between the host and the query or fragment; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule whose host is the page's or a parent of it, and whose path the page's begins with."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        at = rule.index("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule[:at]) & path.startswith(rule[at:])
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _same_shares(a: Counter, b: Counter) -> bool:
    """Whether two counts could come from one distribution, by Hoeffding's bound."""
    n, m = a.total(), b.total()
    if not n or not m:
        return True
    allowed = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
    return all(abs(a[kind] / n - b[kind] / m) < allowed for kind in a | b)


def alike(a: Counter, b: Counter) -> bool:
    """Whether branches, as counts of ``(way on, blocked)``, lead on alike, are labelled as often and blocked as often."""
    def counted(counts: Counter, kind) -> Counter:
        total = Counter()
        for key, n in counts.items():
            total[kind(*key)] += n
        total.pop("left out", None)
        return total

    kinds = (lambda way, blocked: way, lambda way, blocked: blocked is None,
             lambda way, blocked: "left out" if blocked is None else blocked)
    return all(_same_shares(counted(a, kind), counted(b, kind)) for kind in kinds)


def merge_branches(table: pa.Table) -> pa.Table:
    """Names for the branches of one node: those that are alike share one.

    A node has few named branches, and each of them few ways on, so its table is small.
    """
    branches = {}
    for row in table.select(["branch", "next", "blocked", "n"]).to_pylist():
        branches.setdefault(row["branch"], Counter())[row["next"], row["blocked"]] = row["n"]
    groups = []
    for name in sorted(branches, key=lambda b: (-sum(branches[b].values()), b)):
        for members, counts in groups:
            if alike(counts, branches[name]):
                members.append(name)
                counts.update(branches[name])
                break
        else:
            groups.append(([name], Counter(branches[name])))
    merged = [(name, "|".join(sorted(members))) for members, _ in groups for name in members if len(members) > 1]
    first = table.slice(0, 1)
    return pa.table({"host": pa.array([first["host"][0].as_py()] * len(merged), pa.string()),
                     "node": pa.array([first["node"][0].as_py()] * len(merged), pa.string()),
                     "branch": pa.array([name for name, _ in merged], pa.string()),
                     "merged": pa.array([group for _, group in merged], pa.string())})


def _looked_up(rows: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    table, _ = checked_broadcast(table)
    return rows.join(table, keys, "left")


def _written(df: DataFrame, path: str) -> DataFrame:
    """The rows by way of a file, which unlike a checkpoint forgets what the planner derived about them.

    Those facts about columns would multiply with every level of the tree.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to the rows of ``pages(host, path, blocked, ...)``; ``blocked`` is null where unknown."""
    kept = pages.columns
    # ``branch`` is the last step taken below ``node``; it may still be merged with others.
    rows = pages.withColumns({"segments": F.filter(F.split("path", "/"), lambda s: s != ""), "node": F.lit(""), "branch": F.lit("")})
    folder = run_dir(pages.sparkSession, "url-templates")
    for depth in range(MAX_DEPTH + 1):
        rows = _written(rows.withColumn("segment", F.coalesce(F.get("segments", F.lit(depth)), F.lit(END))), f"{folder}/{depth}")
        place = ["host", "node", "branch"]
        counts = rows.groupBy(*place, "segment", "blocked").agg(F.count("*").alias("n")).checkpoint()
        sizes = counts.groupBy(*place).agg(F.sum("n").alias("pages"))
        named = (counts.groupBy(*place, "segment").agg(F.sum("n").alias("n")).join(sizes, place)
                 .where((F.col("segment") == END) | ((F.col("n") >= MIN_PAGES) & (F.col("n") >= MIN_SHARE * F.col("pages"))))
                 .select(*place, "segment", F.col("segment").alias("next")).checkpoint())
        ways = (counts.join(named, [*place, "segment"], "left").withColumn("next", F.coalesce("next", F.lit("*")))
                .groupBy(*place, "next", "blocked").agg(F.sum("n").alias("n")))
        merged = (ways.where("branch not in ('', '*', '/')").groupBy("host", "node")
                  .applyInArrow(merge_branches, "host string, node string, branch string, merged string").checkpoint())
        step = F.when(F.col("branch").isin("", END), F.col("node")).otherwise(F.concat("node", F.lit("/"), F.coalesce("merged", "branch")))
        rows = _looked_up(rows, merged, place).withColumn("node", step).drop("merged", "branch")
        named = _looked_up(named, merged, place).withColumn("node", step).select("host", "node", "segment", "next").distinct()
        rows = _looked_up(rows, named, ["host", "node", "segment"]).withColumn("branch", F.coalesce("next", F.lit("*"))).drop("next")
        if counts.where(F.col("segment") != END).isEmpty():
            break
    rest = F.when(F.col("branch") == END, F.lit("")).otherwise(F.lit("/**"))
    return rows.select(*kept, F.concat("node", rest).alias("template"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, blocked: Column | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, purity`` of every row of ``pages(page_id, url)``.

    ``rules`` maps a host and path to ``allow`` or ``block``; the longest that fits a page
    decides.  All other pages are judged by their template.  ``blocked`` may tell the
    verdict of further pages, which then label templates as those with a rule do.

    A null url, or one without ``://``, has an empty host and path.  Null page ids and repeated rows
    are judged like any other row, and repeated rows count as often as they occur.  A template without labelled pages has no
    purity and passes.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), (F.lit(None) if blocked is None else blocked)
                        .cast("boolean").alias("told")).withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    action = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None).cast("string")
    rows = rows.withColumn("action", action).withColumn("blocked", F.coalesce(F.col("action") == "block", "told")).drop("told")
    rows = path_templates(rows).checkpoint()

    labels = rows.groupBy("host", "template").agg(F.count("blocked").alias("labelled"), F.count_if("blocked").alias("n_blocked"))
    labels = labels.where("labelled > 0").checkpoint()
    total, bad = labels.agg(F.sum("labelled"), F.sum("n_blocked")).first()
    # A list of bad pages alone says nothing about the rest.
    prior = min(bad / total, 0.5) if total else 0.0
    purity = (F.col("n_blocked") + PRIOR_LABELS * prior) / (F.col("labelled") + PRIOR_LABELS)
    judged = _looked_up(rows, labels.select("host", "template", purity.alias("purity")), ["host", "template"])
    learned = F.when(F.col("purity") >= PURITY, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("action", learned).alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be used for training data."""
    return judge_urls(read_table(spark, data_dir, "pages"))

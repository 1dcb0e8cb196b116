"""Personal data in texts: fixed patterns, and identifiers learned from their contexts.

E-mail and IP addresses, card and phone numbers are found by pattern; these are the
seeds.  The two words before a seed are its context.  A context that mostly
precedes seeds of one kind ("call me", "mail to") is likely to announce that kind, and
other identifiers that it precedes, such as phone numbers in an unusual form, are
likely to be of it.  What a context finds teaches further contexts over a few rounds,
and identifiers in contexts of high confidence are reported with the context's kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the conditions on the character before a match keep the
# search linear in the text's length; they find the same matches as plain repeats.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Runs of identifier characters with a digit in them.
IDENTIFIER = r"(?<![A-Za-z0-9@._+#/-])(?=[A-Za-z@._+#/-]*+[0-9])[A-Za-z0-9@._+#/-]*[A-Za-z0-9]"
LEAST_DIGITS = 4

OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Different known values that a context must precede, and the share of what it precedes that must be of one kind.
LEAST_SEEDS = 5
CONFIDENCE = 0.6
ROUNDS = 2
# Characters before a match in which its context is looked for.
REACH = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "email":
        return F.lit(True)
    return F.length(_digits(value)) >= LEAST_DIGITS


def _context(before: Column) -> Column:
    """The last two words before a match in lower case; null if there are fewer."""
    parts = F.array_remove(F.split(F.lower(F.substring(before, -REACH, REACH)), r"[^\p{L}\p{N}]+"), "")
    return F.when(F.size(parts) > 1, F.array_join(F.slice(parts, -2, 2), " "))


def _placed(text: str, kind: str, pattern: str) -> Column:
    """Matches with their places: the text between matches tells where each begins."""
    pairs = F.arrays_zip(F.split(text, pattern).alias("before"), F.col(kind).alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair.before)
        end = start + F.length(pair.value)
        match = F.struct(start.alias("start"), end.alias("end"), pair.value.alias("value"), pair.before.alias("before"))
        return F.when(pair.value.isNull(), done).otherwise(
            F.struct(end.alias("at"), F.concat(done.found, F.array(match)).alias("found")))

    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done.found)
    valid = F.filter(placed, lambda m: _valid(kind, m.value))
    rank = KINDS.index(kind) if kind in KINDS else len(KINDS)
    spans = F.transform(valid, lambda m: F.struct(
        m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"), F.xxhash64(F.lower(m.value)).alias("value"),
        _context(m.before).alias("context")))
    return F.when(F.size(kind) > 0, spans).otherwise(F.array().cast(
        "array<struct<start:int,rank:int,end:int,value:bigint,context:string>>"))


def pattern_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, spans``: every match of the patterns and every other identifier."""
    patterns = {**PATTERNS, "identifier": IDENTIFIER}
    text = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Most texts lack what a kind can't do without, and need no search for it.
    needs = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    found = text.select("*", *(F.when(needs.get(kind, F.lit(True)), F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(kind)
                               for kind, p in patterns.items()))
    return found.select("doc_id", "text_id", F.concat(*(_placed("text", k, p) for k, p in patterns.items())).alias("spans"))


def _confident(contexts: DataFrame) -> DataFrame:
    """``context, score, learned``: the contexts that mostly precede values known to be of one kind."""
    kinds = [F.when((F.col(f"known{k}") >= LEAST_SEEDS) & (F.col(f"weight{k}") >= CONFIDENCE * F.col("total")),
                    F.struct((F.col(f"weight{k}") / F.col("total")).alias("score"), F.lit(k).alias("learned"))) for k in range(len(KINDS))]
    return contexts.select("context", F.array_max(F.array(*kinds)).alias("best")).where("best is not null").select("context", "best.*")


def learned_contexts(spans: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``context, learned``: contexts of high confidence with the rank of their kind.

    At first only pattern matches are known.  In each round identifiers take the score of their best confident
    context, and so become known to all other contexts, which may turn confident in their turn.  A context keeps
    the score that it was accepted with, so it never gains by what it found itself.
    """
    kinds = range(len(KINDS))
    edges = (spans.select(F.inline("spans")).where("context is not null")
             .groupBy("context", "value", "rank").agg(F.lit(1).alias("one")).drop("one").checkpoint())
    seeds = (edges.groupBy("context").agg(F.count("*").alias("total"), *(F.count_if(F.col("rank") == k).alias(f"seeds{k}") for k in kinds))
             .where(F.col("total") >= LEAST_SEEDS).checkpoint())
    unknown = edges.where(F.col("rank") == len(KINDS)).select("context", "value")
    sure = _confident(seeds.select("context", "total", *(F.col(f"seeds{k}").alias(f"{name}{k}") for k in kinds for name in ("known", "weight")))).checkpoint()
    for _ in range(rounds):
        near, _ = checked_broadcast(sure)
        found = unknown.join(near, "context").groupBy("value").agg(F.max(F.struct("score", "learned")).alias("best")).select("value", "best.*")
        gained = unknown.join(found, "value").groupBy("context").agg(
            *(F.count_if(F.col("learned") == k).alias(f"found{k}") for k in kinds),
            *(F.sum(F.when(F.col("learned") == k, F.col("score")).otherwise(0.0)).alias(f"gained{k}") for k in kinds))
        more = _confident(seeds.join(gained, "context").join(near, "context", "left_anti").select(
            "context", "total", *((F.col(f"seeds{k}") + F.col(f"found{k}")).alias(f"known{k}") for k in kinds),
            *((F.col(f"seeds{k}") + F.col(f"gained{k}")).alias(f"weight{k}") for k in kinds))).checkpoint()
        if more.isEmpty():
            break
        sure = sure.unionByName(more)
    return sure.select("context", "learned")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with ``base`` and ``learned`` spans of ``start, rank, end``.

    ``rank`` is the kind's place in ``KINDS``; places are code points, ends exclusive.  A
    learned span never overlaps a base span.  Null and empty texts have none.  Rows
    with equal id and text give one row, rows with equal ids and different texts one each.
    """
    spans = pattern_spans(docs).checkpoint()
    contexts, _ = checked_broadcast(learned_contexts(spans))
    rows = spans.dropDuplicates(["doc_id", "text_id"]).select("doc_id", "text_id", F.inline_outer("spans"))
    rows = rows.join(contexts, "context", "left")
    base = F.when(F.col("rank") < len(KINDS), F.struct("start", "rank", "end"))
    more = F.when(F.col("rank") == len(KINDS), F.when(F.col("learned").isNotNull(), F.struct("start", F.col("learned").alias("rank"), "end")))
    found = rows.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(base)).alias("base"),
                                                  F.sort_array(F.collect_list(more)).alias("more"))
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (m.start < b.end) & (b.start < m.end)))
    return found.select("doc_id", "text_id", "base", free.alias("learned"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets.

    All rows and columns stay; a null text stays null.
    """
    found = find_personal_data(docs).where((F.size("base") > 0) | (F.size("learned") > 0))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"),
                         F.sort_array(F.concat("base", "learned")).alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_id"))
    names = F.array(*(F.lit(f"<{k}>") for k in KINDS))

    def step(done: Column, span: Column) -> Column:
        # Of overlapping spans the first names the kind, and all are hidden.
        kept = F.substring(F.col("text"), done.at + 1, F.greatest(span.start - done.at, F.lit(0)))
        tag = F.when(span.start >= done.at, F.get(names, span["rank"])).otherwise("")
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.concat(done.out, kept, tag).alias("out"))

    masked = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda done: F.concat(done.out, F.substring(F.col("text"), done.at + 1, F.length("text"))))
    text = F.when(F.col("_spans").isNotNull() & F.col("text").isNotNull(), masked).otherwise(F.col("text"))
    return docs.join(found, same, "left").withColumn("text", text).select(*docs.columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, and of which kind."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column | str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s.start, s.end)), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("base", "learned"))).alias("spans"))

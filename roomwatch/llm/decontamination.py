"""Benchmark passages in documents, found by winnowing.

Both sides hash every run of four words and keep the least hash of every window of
seven runs.  Two texts that share ten words share such a window and so its least
hash, whatever surrounds it: no shared span of ten words can be missed.  A
fingerprint travels with the hashes of the words around it, so a match is extended
and verified word by word without reading the document again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomwatch.llm.words import words
from roomwatch.operators.broadcast import checked_broadcast
from roomwatch.sources.tables import read_table

SPAN = 10
RUN = 4
WINDOW = SPAN - RUN + 1


def _shifted(column: str, by: int) -> Column:
    return F.slice(column, by + 1, F.greatest(F.size(column), F.lit(1)))


def _least_hashes(df: DataFrame) -> DataFrame:
    """Add ``least``: for every span of ten of ``hashes``, the least hash of its runs of four words."""
    def both(a: Column, b: Column) -> Column:
        return F.xxhash64(a, b)

    def least(a: Column, b: Column) -> Column:
        return F.least(a, b)

    df = df.withColumn("two", F.zip_with("hashes", _shifted("hashes", 1), both))
    df = df.withColumn("least1", F.zip_with("two", _shifted("two", 2), both))
    df = df.withColumn("least2", F.zip_with("least1", _shifted("least1", 1), least))
    df = df.withColumn("least4", F.zip_with("least2", _shifted("least2", 2), least))
    df = df.withColumn("least", F.zip_with("least4", _shifted("least4", WINDOW - 4), least))
    return df.withColumn("least", F.slice("least", 1, F.greatest(F.size("hashes") - (SPAN - 1), F.lit(0)))).drop(
        "two", "least1", "least2", "least4")


def _spans(hashes: Column, length: int) -> Column:
    """The hash of every span of ``length`` consecutive elements."""
    return F.when(F.size(hashes) >= length, F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (length - 1)), lambda i: F.xxhash64(F.slice(hashes, i, length))))


def _hashed(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, words(F.col("text")).alias("words")).select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))


def benchmark_spans(benchmark: DataFrame) -> DataFrame:
    """``span, length, least, items``: each distinct window of the items, with the items that hold it."""
    items = _least_hashes(_hashed(benchmark, "item_id").where(F.size("hashes") > 0))
    short = items.where(F.size("hashes") < SPAN).select(
        "item_id", F.xxhash64("hashes").alias("span"), F.size("hashes").alias("length"), F.lit(None).cast("long").alias("least"))
    long = (items.where(F.size("hashes") >= SPAN).withColumn("span", _spans(F.col("hashes"), SPAN))
            .select("item_id", F.inline(F.arrays_zip("span", "least"))).select("item_id", "span", F.lit(SPAN).alias("length"), "least"))
    return (long.unionByName(short).groupBy("span", "length", "least")
            .agg(F.collect_set(F.coalesce(F.col("item_id").cast("string"), F.lit(""))).alias("items")))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_id, n_words, n_hit, items``: the words inside benchmark windows, and whose they are.

    A window is ten consecutive words of an item, or all words of a shorter item.
    Null texts and items have no words and match nothing.  Rows with equal id and text
    give one row, rows with equal ids and different texts one each.
    """
    spans = benchmark_spans(benchmark).checkpoint()
    document = ["doc_id", "text_id", "n_words"]
    split = _hashed(docs.withColumn("text_id", F.xxhash64("text")), "doc_id", "text_id").withColumn("n_words", F.size("hashes"))
    # A fingerprint is kept where the least hash changes, and every seventh span of a run
    # that repeats it, so the spans that follow each kept one cover all.
    marked = _least_hashes(split).withColumn("marks", F.transform("least", lambda x, i: F.struct(i.alias("i"), x.alias("x"))))
    marked = marked.withColumn("marks", F.filter(F.zip_with(
        "marks", F.concat(F.array(F.lit(None).cast("long")), "least"),
        lambda m, before: F.when((m.x != before) | before.isNull() | (m.i % WINDOW == 0), m)), lambda m: m.isNotNull()))
    around = F.transform("marks", lambda m: F.struct(m.i.alias("at"), m.x.alias("least"),
                                                     F.slice("hashes", m.i + 1, SPAN + WINDOW - 1).alias("near")))
    # One more row keeps documents without a match.
    itself = F.array(F.struct(F.lit(-1).alias("at"), F.xxhash64("doc_id").alias("least"), F.array().cast("array<bigint>").alias("near")))
    prints = marked.select(*document, F.inline(F.concat(itself, around)))
    wanted, _ = checked_broadcast(spans.where("least is not null").select("least").distinct().withColumn("known", F.lit(True)))
    matched = prints.join(wanted, "least", "left").where("known or at < 0")
    found = matched.select(*document, "at", F.posexplode_outer(F.when(F.col("at") >= 0, _spans(F.col("near"), SPAN))).alias("i", "span"))
    found = found.select(*document, (F.col("at") + F.col("i")).alias("start"), "span", F.lit(SPAN).alias("length"))
    # Items shorter than a window are few lengths at most; each is looked up as a span of its own.
    for (length,) in spans.where(F.col("length") < SPAN).select("length").distinct().collect():
        own = split.select(*document, F.posexplode(_spans(F.col("hashes"), length)).alias("start", "span"))
        few, _ = checked_broadcast(spans.where(F.col("length") == length).select("span").distinct())
        found = found.unionByName(own.join(few, "span", "left_semi").withColumn("length", F.lit(length)))
    named, _ = checked_broadcast(spans.groupBy("span", "length").agg(F.first("items").alias("items")))
    hits = (found.join(named, ["span", "length"], "left").where("items is not null or start is null")
            .select(*document, "start", (F.col("start") + F.col("length")).alias("end"), "items").distinct())
    before = Window.partitionBy(*document).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    return (hits.withColumn("new", F.greatest(new, F.lit(0))).groupBy(*document)
            .agg(F.coalesce(F.sum("new"), F.lit(0)).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

"""The alert rule file: typing, validation and inspection.

A rule has an id, an open humidity band, an open temperature band, a code
and a message.  A band is active only when ``lo < hi``, so ``-999,-999``
switches a measure off while ``-999`` alone is an ordinary bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomwatch.functions.numbers import parse_decimal, parse_int, strip_ascii_space
from roomwatch.sources.schemas import RULE_COLUMNS

BOUND_COLUMNS = ["humidity_min", "humidity_max", "temperature_min", "temperature_max"]

# Measure name, lower bound column, upper bound column, average column.
MEASURE_BANDS = [
    ("temperature", "temperature_min", "temperature_max", "t_avg"),
    ("humidity", "humidity_min", "humidity_max", "h_avg"),
]


def _band_open(lo: str, hi: str):
    return F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) < F.col(hi))


def typed_rules(raw: DataFrame) -> DataFrame:
    """Type the rule file's text columns and flag rows that can serve.

    Texts are trimmed of surrounding ASCII white space.  id and code take
    integer text only; bounds take decimal text with optional fraction and
    exponent; anything else is null.  ``usable`` is true when the code is
    present and at least one band is open (``lo < hi``).  Every input row is
    kept, repeats included.
    """
    clean = {c: strip_ascii_space(F.col(c)) for c in RULE_COLUMNS}
    typed = raw.select(
        parse_int(clean["id"]).alias("id"),
        *[parse_decimal(clean[c]).alias(c) for c in BOUND_COLUMNS],
        parse_int(clean["code"]).alias("code"),
        clean["message"].alias("message"),
    )
    usable = F.col("code").isNotNull() & (
        _band_open("temperature_min", "temperature_max") | _band_open("humidity_min", "humidity_max"))
    return typed.withColumn("usable", F.coalesce(usable, F.lit(False)))


def rule_bands(rules: DataFrame) -> DataFrame:
    """One row per open band of each rule row: the input columns plus
    ``measure``, ``lo`` and ``hi``.  Closed and incomplete bands are dropped."""
    bands = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(lo).alias("lo"), F.col(hi).alias("hi"))
        for m, lo, hi, _ in MEASURE_BANDS])
    return (rules.select("*", F.explode(bands).alias("band"))
            .select(*rules.columns, "band.measure", "band.lo", "band.hi")
            .where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") < F.col("hi"))))


def lookup_any_bound(rules: DataFrame, humidity: float = 50, temperature: float = 20) -> DataFrame:
    """Rules where any bound admits the given values: a min at or below the
    value or a max at or above it, on either measure.  A null comparison
    counts as false.  This is a spot check, not the alert test."""
    cond = ((F.col("humidity_min") <= humidity) | (F.col("humidity_max") >= humidity)
            | (F.col("temperature_min") <= temperature) | (F.col("temperature_max") >= temperature))
    return rules.where(F.coalesce(cond, F.lit(False))).select(*RULE_COLUMNS)


def band_overlaps(rules: DataFrame) -> DataFrame:
    """Pairs of distinct bands on the same measure whose open intervals meet.

    Bands come from rows with an id and a code; equal (id, code, lo, hi)
    tuples count once.  Pairs are ordered by (id, code, lo, hi) so each pair
    appears once; lo and hi are the intersection.  The rule file is small and
    does not grow with the data, so the self-join is bounded.
    """
    bands = (rule_bands(rules.where(F.col("id").isNotNull() & F.col("code").isNotNull()))
             .select("measure", "id", "code", "lo", "hi").distinct())
    a = bands.select(*[F.col(c).alias(f"{c}_a" if c != "measure" else c)
                       for c in ["measure", "id", "code", "lo", "hi"]])
    b = bands.select(*[F.col(c).alias(f"{c}_b" if c != "measure" else c)
                       for c in ["measure", "id", "code", "lo", "hi"]])
    key_a = F.struct("id_a", "code_a", "lo_a", "hi_a")
    key_b = F.struct("id_b", "code_b", "lo_b", "hi_b")
    lo = F.greatest("lo_a", "lo_b")
    hi = F.least("hi_a", "hi_b")
    return (a.join(b, "measure")
            .where((key_a < key_b) & (lo < hi))
            .select("measure", "id_a", "code_a", "lo_a", "hi_a", "id_b", "code_b", "lo_b", "hi_b",
                    lo.alias("lo"), hi.alias("hi")))


def validation_report(raw: DataFrame) -> DataFrame:
    """Every problem of the raw rule file, one row per (row_text, problem).

    row_text is the seven raw fields joined by ``|`` with null written as
    empty; n_rows counts raw rows with that text.  Problems: bad_id,
    bad_code, bad_bound, missing_bound, inverted_band, duplicate_id,
    duplicate_row and empty_message.
    """
    trimmed = {c: strip_ascii_space(F.col(c)) for c in RULE_COLUMNS}
    row_text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in RULE_COLUMNS])
    rows = raw.select(row_text.alias("row_text"), trimmed["id"].alias("trimmed_id"),
                      *[trimmed[c].alias(f"t_{c}") for c in RULE_COLUMNS])
    per_text = rows.groupBy("row_text", *[f"t_{c}" for c in RULE_COLUMNS], "trimmed_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    per_text = per_text.withColumn("n_same_text", F.sum("n_rows").over(Window.partitionBy("row_text")))
    ids_with_variants = (per_text.where(F.col("trimmed_id").isNotNull())
                         .groupBy("trimmed_id")
                         .agg(F.countDistinct("row_text").alias("n_variants"))
                         .where(F.col("n_variants") > 1)
                         .select("trimmed_id", F.lit(True).alias("dup_id")))
    t = {c: F.col(f"t_{c}") for c in RULE_COLUMNS}

    def numeric(c):
        return parse_decimal(t[c])

    def empty(c):
        return t[c].isNull() | (t[c] == "")

    bad_bound = F.lit(False)
    missing_bound = F.lit(False)
    for c in BOUND_COLUMNS:
        bad_bound = bad_bound | (~empty(c) & numeric(c).isNull())
        missing_bound = missing_bound | empty(c)
    inverted = F.lit(False)
    for _, lo, hi, _ in MEASURE_BANDS:
        both = numeric(lo).isNotNull() & numeric(hi).isNotNull()
        off = (numeric(lo) == -999) & (numeric(hi) == -999)
        inverted = inverted | F.coalesce(both & (numeric(lo) >= numeric(hi)) & ~off, F.lit(False))
    problems = [
        ("bad_id", parse_int(t["id"]).isNull()),
        ("bad_code", parse_int(t["code"]).isNull()),
        ("bad_bound", bad_bound),
        ("missing_bound", missing_bound),
        ("inverted_band", inverted),
        ("duplicate_id", F.coalesce(F.col("dup_id"), F.lit(False))),
        ("duplicate_row", F.col("n_same_text") > 1),
        ("empty_message", t["message"].isNull() | (t["message"] == "")),
    ]
    flags = F.array(*[F.struct(F.lit(name).alias("problem"), F.coalesce(cond, F.lit(False)).alias("hit"))
                      for name, cond in problems])
    return (per_text.join(ids_with_variants, "trimmed_id", "left")
            .select("row_text", "n_rows", F.explode(flags).alias("p"))
            .where("p.hit")
            .groupBy("row_text", F.col("p.problem").alias("problem"))
            .agg(F.sum("n_rows").alias("n_rows")))

"""Ordered per-key sequences that stay parallel when one key is hot.

A window partitioned only by sensor puts every reading of a sensor in one
task; one sensor may send a third of all records.  The helpers here split
each key's sequence into buckets (for sensors, slices of event time), work
inside each (key, bucket) with ordinary window functions, and fix the bucket
edges from a per-bucket summary.  The summary has one row per non-empty
bucket, so its size follows the time span covered, not the number of rows.

Every helper needs ``order`` to be a total order within a key (end it with
the record id) and ``bucket`` to be non-decreasing along that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(BUCKET, bucket)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the values of the preceding
    row of the same key in ``order``, null for a key's first row.

    Needs the bucket column (:func:`with_bucket`).  Inside a bucket the
    previous row comes from ``lag``; a bucket's first row takes the last row
    of the nearest earlier non-empty bucket of its key.  The carry is joined
    on (key, bucket), the partitioning the window already produced, so the
    readings are shuffled once.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    lagged = df.select("*", *[F.lag(c).over(inner).alias("_lag_" + c) for c in cols],
                       F.row_number().over(inner).alias("_rn"))
    last_of_bucket = (df.groupBy(*keys, BUCKET)
                      .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _order_struct(order)).alias("_last")))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last_of_bucket.select(*keys, BUCKET, F.lag("_last").over(by_bucket).alias("_carry"))
    joined = lagged.join(carry, [*keys, BUCKET])
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col("_lag_" + c)).alias(prefix + c)
          for c in cols])


def with_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key.

    Also adds ``_rn`` (position inside the bucket) and ``_n`` (rows in the
    bucket).  Positions inside a bucket come from ``row_number``; each
    bucket's starting position is a running sum over the bucket summary.
    """
    keys = list(keys)
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(inner))
    counts = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*keys, BUCKET, "_n",
                           F.coalesce(F.sum("_n").over(by_bucket), F.lit(0)).alias("_before"))
    return (numbered.join(starts, [*keys, BUCKET])
            .withColumn(name, F.col("_before") + F.col("_rn")).drop("_before"))


def with_trailing_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       rows: int, mean_name: str, count_name: str) -> DataFrame:
    """Mean of ``value`` over each row and up to ``rows - 1`` rows before it.

    Inside a bucket a bounded window frame does the work.  The first rows of
    a bucket also need the last rows of earlier buckets: the last
    ``rows - 1`` rows of every bucket are sent forward by position to the
    rows they precede and summed there.  Only those few rows per bucket move
    in the extra join.  Needs the bucket column.
    """
    keys = list(keys)
    back = rows - 1
    seq = with_sequence(df, keys, order, "_seq")
    inner = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(-back, 0)
    local = seq.select("*", F.sum(value).over(inner).alias("_s"), F.count(value).over(inner).alias("_c"))
    tails = (seq.where(F.col("_rn") > F.col("_n") - back)
             .select(*keys, F.col("_seq").alias("_src"), F.col(value).alias("_v"),
                     F.explode(F.sequence(F.lit(1), F.lit(back))).alias("_step"))
             .withColumn("_target", F.col("_src") + F.col("_step")))
    heads = seq.where(F.col("_rn") <= back).select(*keys, BUCKET, "_seq", F.col("_rn").alias("_hrn"))
    on = [heads[k] == tails[k] for k in keys] + [heads["_seq"] == tails["_target"]]
    extra = (heads.join(tails, on).drop(*[tails[k] for k in keys])
             .where(F.col("_step") >= F.col("_hrn"))
             .groupBy(*keys, BUCKET, "_hrn")
             .agg(F.sum("_v").alias("_xs"), F.count("_v").alias("_xc")))
    out = local.join(extra.withColumnRenamed("_hrn", "_rn"), [*keys, BUCKET, "_rn"], "left")
    total = F.coalesce("_s", F.lit(0)) + F.coalesce("_xs", F.lit(0))
    n = F.col("_c") + F.coalesce("_xc", F.lit(0))
    return (out.withColumn(mean_name, F.when(n > 0, total / n))
            .withColumn(count_name, n.cast("int"))
            .drop("_s", "_c", "_xs", "_xc", "_seq", "_rn", "_n"))


def with_run_id(df: DataFrame, keys: Sequence[str], order: Sequence[str], starts: Column,
                name: str = "run_id") -> DataFrame:
    """Number runs: ``name`` is the position of the row that opened the run.

    ``starts`` is a boolean column, true where a new run begins (true for a
    key's first row).  Inside a bucket the run is the running maximum of
    start positions; rows before the bucket's first start inherit the last
    start of earlier buckets.  Needs the bucket column.
    """
    keys = list(keys)
    seq = with_sequence(df.withColumn("_start", starts), keys, order, "_seq")
    upto = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = seq.withColumn("_local", F.max(F.when(F.col("_start"), F.col("_seq"))).over(upto))
    bucket_last = seq.groupBy(*keys, BUCKET).agg(F.max(F.when(F.col("_start"), F.col("_seq"))).alias("_b"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.select(*keys, BUCKET, F.max("_b").over(before).alias("_carry"))
    return (local.join(carry, [*keys, BUCKET])
            .withColumn(name, F.coalesce("_local", "_carry"))
            .drop("_start", "_local", "_carry", "_rn", "_n"))

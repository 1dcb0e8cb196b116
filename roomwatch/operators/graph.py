"""Connected components by iterated minimum-label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Nodes that are tried as hubs of many groups.
COMMON_NODES = 1000


def star_edges(memberships: DataFrame, group_cols: list[str], node: str, sizes: DataFrame) -> DataFrame:
    """Edges linking every member of a group to one of them, the group's hub.

    Members of one group are connected through the star, so the components
    are those of the all-pairs graph without emitting all pairs.  ``sizes`` holds each node's
    number of memberships ``n``.  A group's hub is its most frequent member, if that is one of the ``COMMON_NODES``
    most frequent ones of all, else the least.  Many groups so share a hub, and their edges repeat and are kept once.
    """
    common = sizes.select(node, "n").orderBy(F.desc("n"), node).limit(COMMON_NODES)
    ranked = (memberships.select(*group_cols, node).join(F.broadcast(common), node, "left")
              .withColumn("_rank", F.struct(-F.coalesce("n", F.lit(0)), node)))
    hub = F.min("_rank").over(Window.partitionBy(*group_cols))[node]
    return ranked.select(F.col(node).alias("src"), hub.alias("dst")).where(F.col("src") != F.col("dst")).distinct()


def linked_members(memberships: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Nodes linked by sharing groups: ``node, component, size``, for every node that shares a group with another.

    ``component`` is the least node of those connected, and ``size`` their number.  Nodes travel as numbers, since their
    names take several times the space.  Rows without a node or with a null in ``group_cols`` belong to no group.
    """
    known = memberships.select(*group_cols, node).dropna().checkpoint()
    names = known.groupBy(node).agg(F.count("*").alias("n")).checkpoint()
    for seed in range(100):
        number = F.xxhash64(node, F.lit(seed)).alias("_number")
        numbered = names.select("*", number)
        if numbered.groupBy("_number").count().where("count > 1").isEmpty():
            break
    else:
        raise RuntimeError(f"no unique numbers for the values of {node}; is its type one whose equal values differ in their bytes?")
    labels = connected_components(star_edges(known.select(*group_cols, number), group_cols, "_number", numbered))
    named = numbered.join(labels.withColumnRenamed("node", "_number"), "_number").select(node, "component").checkpoint()
    totals = named.groupBy("component").agg(F.min(node).alias("_least"), F.count("*").alias("size"))
    return named.join(totals, "component").select(node, F.col("_least").alias("component"), "size")


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label every node of an undirected edge list with the least node of its
    component.  Returns ``node, component``.

    Each round moves labels one hop along the edges and then jumps each label
    to its own label; the loop stops when no label changes.  A node's label of
    the round before travels with it, so the test reads the new labels alone.
    The labels are checkpointed every round to the session's checkpoint folder,
    so the plan does not grow with the number of rounds.  Raises if the labels
    have not settled after ``max_rounds`` rounds rather than return partial
    components.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    # The first hop needs no join: every node's label is its own id.
    hop = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    labels = hop.select("node", F.least("node", "label").alias("label")).checkpoint()
    for _ in range(max_rounds):
        hop = (both.join(labels.withColumnRenamed("node", "src"), "src")
               .select(F.col("dst").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")))
        step = (labels.withColumn("old", F.col("label")).unionByName(hop)
                .groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        target = labels.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        step = (step.join(target, "label")
                .select("node", F.least("label", "label_of_label").alias("label"), "old").checkpoint())
        labels = step.select("node", "label")
        if step.where(F.col("label") != F.col("old")).isEmpty():
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    return labels.select("node", F.col("label").alias("component"))

"""Vectors whose cosine is at least a threshold, joined through low-dimensional blocks.

Vectors are scaled to length one, so a cosine of at least c means a squared
distance of at most 2 - 2c.  A fixed random rotation spreads that distance evenly over
the coordinates, which are then split into blocks.  Each block gets a budget in
proportion to its dimensions; since the budgets add up to the allowed distance, two
close vectors stay within budget in at least one block.

Every block is a range join of its own.  Its first two coordinates place a vector in
a grid of cells as wide as the budget's radius, so partners lie in the same cell or in
one beside it.  A cell's vectors are split into tiles of bounded size, each packed into
one row, and tiles are compared in pairs, which keeps a crowded cell from landing in one task.
Tasks read the tiles where they lie: each vector is written once for every block, however many
tiles it is compared with.  Equal vectors are compared once and counted as often as they occur.

A pair counts only in the first block where it is within budget, so the union over the
blocks needs no list of pairs: tasks return each vector's number of links and
enough links to connect what is connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwatch.operators.graph import connected_components
from roomwatch.sources.tables import read_table

COSINE = 0.9
BLOCK_SIZE = 16
# Vectors that a tile holds, about.
TILE = 4096
# Bytes of tiles that a task holds while it pairs them with others, about.
PART_BYTES = 64_000_000


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def blocks_of(size: int) -> list[slice]:
    return [slice(i, min(i + BLOCK_SIZE, size)) for i in range(0, size, BLOCK_SIZE)]


def _cells(cosine: float):
    """The grid cell of each vector in each block, named by the vector's size too."""
    def run(batches):
        for batch in batches:
            ids, sizes = batch.column(0), np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                units = unit_vectors(np.array(batch.column(1).take(pa.array(rows)).to_pylist(), np.float64)) @ rotation(size)
                for number, block in enumerate(blocks_of(size)):
                    # Slightly wider than the budget's radius, against rounding.
                    width = np.sqrt((2 - 2 * cosine) * (block.stop - block.start) / size) * (1 + 1e-6) + 1e-9
                    cell = np.floor(units[:, block][:, :2] / width).astype(np.int64)
                    y = cell[:, 1] if cell.shape[1] > 1 else np.zeros(len(rows), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows)), pa.array(np.full(len(rows), size)), pa.array(np.full(len(rows), number)),
                         pa.array(cell[:, 0]), pa.array(y)], ["id", "size", "block", "x", "y"])
    return run


def connected_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least number of each node's component, for nodes 0 to n - 1."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _packed(table: pa.Table) -> pa.Table:
    """One tile's vectors as a single row."""
    vectors = table.column("vector").combine_chunks().flatten().to_numpy()
    place = {c: table.column(c)[:1] for c in ("size", "block", "x", "y", "tile")}
    return pa.table(place | {"ids": [table.column("id").to_numpy().tobytes()], "copies": [table.column("copies").to_numpy().tobytes()],
                             "vectors": [vectors.tobytes()]})


def _linked(cosine: float):
    """Links of each pair of tiles: each vector's number, and a star over each component."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield compare({c: batch.column(c)[row] for c in batch.schema.names})

    def compare(pair: dict) -> pa.RecordBatch:
        size, number, alone = (pair[c].as_py() for c in ("size", "block", "alone"))
        sides = ("",) if alone else ("", "_2")
        ids, copies, vectors = (np.concatenate([np.frombuffer(pair[c + side].as_buffer(), kind) for side in sides])
                                for c, kind in (("ids", np.int64), ("copies", np.int64), ("vectors", np.float64)))
        units = unit_vectors(vectors.reshape(-1, size))
        turned, blocks = units @ rotation(size), blocks_of(size)
        left = np.arange(len(pair["ids"].as_buffer()) // 8)
        right = left if alone else np.arange(len(left), len(ids))
        found = []
        for at in range(0, len(left), 512):
            i, j = np.nonzero(units[left[at:at + 512]] @ units[right].T >= cosine)
            i, j = left[at:at + 512][i], right[j]
            # Within a tile every pair shows twice.
            i, j = i[i < j], j[i < j]
            for part in range(0, len(i), 50_000):
                p, q = i[part:part + 50_000], j[part:part + 50_000]
                apart = (turned[p] - turned[q]) ** 2
                within = np.array([apart[:, b].sum(axis=1) <= (2 - 2 * cosine) * (b.stop - b.start) / size * (1 + 1e-9) + 1e-12
                                   for b in blocks])
                mine = within.argmax(axis=0) == number
                found.append((p[mine], q[mine]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (left[:0], left[:0])
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        hit = np.flatnonzero(links)
        hubs = ids[connected_labels(a, b, len(ids))[hit]]
        return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit].astype(np.int64)), pa.array(hubs)], ["id", "links", "hub"])
    return run


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors(vec_id, embedding)``.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing; nor do vectors of different sizes.  Repeated rows link like any equal
    vectors.  A null id is returned, but counts for no component's least id.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    large = F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    sound = (F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & (large > 0))
    # Scaled by the largest component, so that squares neither overflow nor vanish.
    rows = rows.withColumn("vector", F.when(sound, F.transform("vector", lambda x: x / large)))
    rows = rows.withColumn("id", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    known = (rows.where("id is not null").groupBy("id")
             .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.any_value("vector").alias("vector")).checkpoint())
    cells = known.select("id", "vector").mapInArrow(_cells(cosine), "id long, size long, block long, x long, y long").checkpoint()
    place = ["size", "block", "x", "y"]
    counts = cells.groupBy(*place).agg(F.count("*").alias("n"), F.ceil(F.count("*") / tile).alias("tiles")).checkpoint()
    tiled = (cells.join(counts, place).join(known.select("id", "copies", "vector"), "id")
             .withColumn("tile", F.pmod(F.xxhash64("id", F.lit(1)), F.col("tiles"))))
    parts = int((counts.agg(F.sum(F.col("n") * F.col("size") * 8)).first()[0] or 0) / PART_BYTES) + 8
    tiles = (tiled.select(*place, "tile", "id", "copies", "vector").groupBy(*place, "tile")
             .applyInArrow(_packed, "size long, block long, x long, y long, tile long, ids binary, copies binary, vectors binary")
             .repartition(parts).checkpoint())
    others = tiles.select(*(F.col(c).alias(f"{c}_2") for c in tiles.columns))
    dx, dy = F.col("x_2") - F.col("x"), F.col("y_2") - F.col("y")
    same = (dx == 0) & (dy == 0)
    # Half of the cells around each cell, so that two cells meet once.
    beside = ((dx == 0) & (dy == 1)) | ((dx == 1) & dy.between(-1, 1)) | (same & (F.col("tile") <= F.col("tile_2")))
    # Each task pairs two parts of the tiles as they were written; a shuffle would copy every tile for each of its partners.
    met = (tiles.hint("shuffle_replicate_nl").join(others, (F.col("size") == F.col("size_2")) & (F.col("block") == F.col("block_2")) & beside)
           .select("size", "block", (same & (F.col("tile") == F.col("tile_2"))).alias("alone"), "ids", "copies", "vectors",
                   "ids_2", "copies_2", "vectors_2"))
    found = met.mapInArrow(_linked(cosine), "id long, links long, hub long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    named = known.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id")).select("id", "copies", "links", "least", "component").checkpoint()
    named = (named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component")
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    return (rows.select("vec_id", "id").join(named, "id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("id").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal embeddings, for keeping one of each."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))

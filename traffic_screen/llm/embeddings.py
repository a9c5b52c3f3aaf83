"""Near-duplicate vectors by Euclidean p-stable hashing.

On the unit sphere a cosine of 0.9 is a distance of 0.447.  Each table cuts
normalised vectors into cells by rounded random projections; close vectors
meet in a cell of at least one table.  Vectors of a cell are compared exactly,
in double precision, tile by tile, so that a busy cell spreads over tasks.  A
pair that meets in several tables counts in the first of them.

Equal vectors are one node with a count; they link with each other anyway.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_screen.llm.components import connected_components
from traffic_screen.session import run_folder

LEAST_COSINE = 0.9
#: Tables, projections of each and the width of a cell: of pairs at cosine 0.9, 99.3 % meet in some table, of closer ones
#: more.  Unrelated vectors share a cell with odds of 0.005; for billions of vectors raise both numbers.
TABLES, PROJECTIONS, WIDTH = 20, 16, 4.0
#: Vectors of a tile's side.
SIDE = 1024


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1, in double precision."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # very large or small values would leave the range when squared
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def cells(rows: np.ndarray) -> np.ndarray:
    """The cell of each unit vector in each table, as a 32-bit hash."""
    rng = np.random.default_rng(rows.shape[1])
    lines = rng.standard_normal((rows.shape[1], TABLES * PROJECTIONS))
    codes = np.floor((rows @ lines + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64).view(np.uint64)
    key = np.full((len(rows), TABLES), rows.shape[1], np.uint64)
    for k in range(PROJECTIONS):
        key = (key ^ codes[:, k::PROJECTIONS]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return (key >> np.uint64(32)).astype(np.uint32)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, node, vector, cells and size of each vector; node is null for vectors that link with nothing."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            vectors = [None if v is None or None in v else np.array(v, np.float64) for v in part.column(1).to_pylist()]
            usable = [i for i, v in enumerate(vectors) if v is not None and len(v) and np.isfinite(v).all() and v.any()]
            node, raw, keys, size = ([None] * len(vectors) for _ in range(4))
            for n in {len(vectors[i]) for i in usable}:
                same = [i for i in usable if len(vectors[i]) == n]
                for i, cell in zip(same, cells(unit(np.stack([vectors[i] for i in same]))), strict=True):
                    small = vectors[i].astype(np.float32)
                    raw[i] = (small if (small == vectors[i]).all() else vectors[i]).tobytes()
                    node[i] = hashlib.md5(raw[i] + bytes([len(raw[i]) // n])).digest()
                    raw[i] = bytes([len(raw[i]) // n]) + raw[i]
                    keys[i], size[i] = cell.tobytes(), n
            columns = [part.column(0), *(pa.array(x, pa.binary()) for x in (node, raw, keys)), pa.array(size, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "vector", "cells", "size"])


def _read(raw: list[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(r, np.float32 if r[0] == 4 else np.float64, offset=1) for r in raw])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each tile; rows arrive tile by tile: tile, side, table, node, copies, vector, cells."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1), len(tiles)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if a == b:
                continue
            if held and held[0].column(0)[0].as_py() != tiles[a]:
                yield _links(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield _links(pa.Table.from_batches(held))


def _links(tile: pa.Table) -> pa.RecordBatch:
    side, table = tile["side"].to_numpy(), tile["table"][0].as_py()
    nodes, copies = tile["node"].to_pylist(), tile["copies"].to_numpy()
    rows = unit(_read(tile["vector"].to_pylist()))
    keys = np.stack([np.frombuffer(x, np.uint32) for x in tile["cells"].to_pylist()])[:, :table]
    within = (side == 2).all()  # a tile on the diagonal compares one set with itself
    one, two = (np.arange(len(side)),) * 2 if within else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    i, j = np.nonzero(rows[one] @ rows[two].T >= LEAST_COSINE)
    i, j = one[i], two[j]
    if within:
        i, j = i[i < j], j[i < j]
    for earlier in range(table):
        new = keys[i, earlier] != keys[j, earlier]
        i, j = i[new], j[new]
    links = np.bincount(i, copies[j], len(side)) + np.bincount(j, copies[i], len(side))
    group = np.arange(len(side))
    while True:  # the smallest row reachable within the tile
        before = group.copy()
        np.minimum.at(group, i, group[j])
        np.minimum.at(group, j, group[i])
        group = group[group]
        if (group == before).all():
            break
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array([nodes[k] for k in some], pa.binary()), pa.array([nodes[group[k]] for k in some], pa.binary()), pa.array(links[some].astype(np.int64))], ["a", "b", "links"]
    )


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors``.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing, as do vectors of different lengths.  Rows
    that repeat an id count as vectors of their own.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "near-vectors")
    vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(_place, "id long, node binary, vector binary, cells binary, size int").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    nodes = placed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vector").alias("vector"), F.min("cells").alias("cells"), F.min("size").alias("size"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    keys = nodes.select("node", "size", F.posexplode(F.expr(f"transform(sequence(0, {TABLES - 1}), t -> substring(cells, 4 * t + 1, 4))")).alias("table", "cell"))
    busy = keys.groupBy("size", "table", "cell").agg(F.ceil(F.count("*") / SIDE).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Blocks of a cell meet pairwise; side tells which of a tile's two blocks a row is from, 2 that the tile has one.
    tiles = (
        keys.join(busy, ["size", "table", "cell"])
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .selectExpr("node", "table", "xxhash64(size, table, cell, least(own, other), greatest(own, other)) as tile", "case when own = other then 2 when own < other then 0 else 1 end as side")
    )
    # The block on the diagonal only meets itself; in other tiles both sides are of different blocks.
    rows = tiles.join(nodes, "node").select("tile", "side", "table", "node", "copies", "vector", "cells")
    rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(_compare, "a binary, b binary, links long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(spark, links, folder)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    member = (
        placed.select("id", "node")
        .join(nodes.select("node", "copies"), "node", "left")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = member.where("node is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return member.join(smallest, "component", "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
        (F.coalesce("smallest", "id") == F.col("id")).alias("kept"),
    )

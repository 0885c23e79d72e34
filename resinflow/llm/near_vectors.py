"""Near-duplicate embeddings by dual traversal of cover trees, exact to the threshold.

A net of centres spreads the vectors over nodes that know their covering
radius. Two nodes meet in a task only if their radii leave room for a pair
within reach, and a vector joins a foreign node only if it may reach into it.
There each side becomes a tree whose levels halve the radius, and pairs of tree
nodes are dropped when too far apart, accepted whole when surely close, and
split or compared otherwise. Vectors of no structure prune little and are then
compared block by block; dense groups are accepted without looking at each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resinflow.llm.components import components, stored
from resinflow.llm.labels import HASH_RANGE
from resinflow.sources.tables import read_table

NODE_ROWS = 16384  # larger nodes send each vector to fewer others; a task holds two of them
SAMPLE = 4096
LEAF = 256
BLOCK = 512  # rows compared at once with another side
CHILDREN = 64
SLACK = 1e-6  # of a distance, for rounding; pairs this near to a bound are compared


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, from their cosines."""
    return np.sqrt(np.maximum(2 - 2 * (points @ centres.T), 0))


def spread_centres(points: np.ndarray, most: int, radius: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose points, each the farthest from those before, until all are within ``radius`` or ``most`` are chosen.

    Returns their places, each point's nearest choice and its distance.
    """
    chosen = [0]
    nearest, away = np.zeros(len(points), dtype=np.int64), distances(points, points[:1])[:, 0]
    while len(chosen) < most and away.max() > radius:
        chosen.append(int(away.argmax()))
        now = distances(points, points[chosen[-1:]])[:, 0]
        nearer = now < away
        nearest[nearer], away[nearer] = len(chosen) - 1, now[nearer]
    return np.array(chosen), nearest, away


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
    """A tree over ``rows`` whose children cover half the radius; where that takes over ``CHILDREN`` of them, a leaf."""
    away = distances(points[rows], centre[None])[:, 0]
    node = Node(rows, centre, float(away.max()) + SLACK)
    if len(rows) > LEAF and node.radius > 10 * SLACK:
        chosen, nearest, away = spread_centres(points[rows], CHILDREN + 1, node.radius / 2)
        if len(chosen) <= CHILDREN:
            node.children = [cover_tree(points, rows[nearest == k], points[rows[at]]) for k, at in enumerate(chosen)]
    return node


def near_pairs(points: np.ndarray, weight: np.ndarray, left: Node, right: Node,
               cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Dual traversal: how much weight each point is near to on the other side, and links that connect all near pairs.

    ``left`` and ``right`` are the same node, or cover different points.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    near, links = np.zeros(len(points), dtype=np.int64), [np.zeros((0, 2), np.int64)]
    waiting, held = [(left, right)], 0
    while waiting:
        a, b = waiting.pop()
        apart = float(distances(a.centre[None], b.centre[None])[0, 0])
        if apart > a.radius + b.radius + reach + SLACK:
            continue
        if (2 * a.radius if a is b else apart + a.radius + b.radius) < reach - SLACK:
            near[a.rows] += weight[b.rows].sum()
            links.append(np.stack([a.rows, np.full(len(a.rows), b.rows[0])], axis=1))
            if a is not b:
                near[b.rows] += weight[a.rows].sum()
                links.append(np.stack([b.rows, np.full(len(b.rows), a.rows[0])], axis=1))
        elif a is b and a.children:
            waiting += [(x, y) for k, x in enumerate(a.children) for y in a.children[k:]]
        elif a.children and (a.radius >= b.radius or not b.children):
            waiting += [(x, b) for x in a.children]
        elif b.children:
            waiting += [(a, y) for y in b.children]
        else:
            for start in range(0, len(a.rows), BLOCK):
                block = a.rows[start:start + BLOCK]
                close = points[block] @ points[b.rows].T >= cosine
                rows = np.flatnonzero(close.any(axis=1))
                some = close[rows]
                near[block[rows]] += some @ weight[b.rows]
                if a is not b:
                    near[b.rows] += weight[block[rows]] @ some
                at, to = np.nonzero(some)
                links.append(np.stack([block[rows[at]], b.rows[to]], axis=1))
                held += len(at)
                if held > 4 * len(points):  # fewer links connect the same points
                    links = [_forest(np.concatenate(links), len(points))]
                    held = len(links[0])
    return near, np.concatenate(links)


def _forest(links: np.ndarray, size: int) -> np.ndarray:
    """Links from each connected point to its component's smallest point."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[links[:, 0]], root[links[:, 1]])
        new = root.copy()
        np.minimum.at(new, root[links[:, 0]], low)
        np.minimum.at(new, root[links[:, 1]], low)
        new = new[new]
        if (new == root).all():
            return np.stack([np.arange(size), root], axis=1)[root != np.arange(size)]
        root = new


def _unit(column: pa.Array, size: int) -> np.ndarray:
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return points / np.linalg.norm(points / np.abs(points).max(axis=1, keepdims=True), axis=1, keepdims=True) \
        / np.abs(points).max(axis=1, keepdims=True)


def _near_classes(classes: DataFrame, size: int, cosine: float) -> DataFrame:
    """For classes of equal vectors of length ``size``: rows (``a``, ``n``) of near weight and (``a``, ``b``) of links."""
    count = classes.count()
    share = min(1.0, SAMPLE / max(1, count))
    sample = classes.where(F.pmod(F.xxhash64("id", F.lit(size)), F.lit(HASH_RANGE)) < share * HASH_RANGE).limit(2 * SAMPLE)
    sample = sample.union(classes.limit(1)).select("embedding").toArrow()["embedding"].combine_chunks()
    points = _unit(sample, size)
    centres = points[spread_centres(points, -(-count // (2 * NODE_ROWS)))[0]]
    sent = classes.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = distances(_unit(batch.column("embedding"), size), sent.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))],
                                                 names=[*batch.schema.names, "cell", "away"])

    kind = classes.schema["embedding"].dataType.simpleString()
    placed = stored(classes.mapInArrow(place, f"id long, weight long, embedding {kind}, cell long, away double"), "placed")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toArrow()
    parts, radius = np.zeros(len(centres), dtype=np.int64), np.zeros(len(centres))
    parts[cells["cell"].to_numpy()] = -(-cells["n"].to_numpy() // NODE_ROWS)
    radius[cells["cell"].to_numpy()] = cells["radius"].to_numpy()
    first = np.cumsum(parts) - parts
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to every pair of nodes in which it may find a near one."""
        for batch in batches:
            if not batch.num_rows:
                continue
            away = distances(_unit(batch.column("embedding"), size), sent.value)
            cell, ids = batch.column("cell").to_numpy(), batch.column("id").to_numpy()
            own = first[cell] + (ids * 2654435761 >> 16) % parts[cell]
            for other in np.flatnonzero(parts):
                rows = np.flatnonzero(away[:, other] <= radius[other] + reach)
                for node in range(first[other], first[other] + parts[other]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(own[rows], node)), pa.array(np.maximum(own[rows], node)), pa.array(own[rows]),
                         *batch.select(["id", "weight", "embedding"]).take(pa.array(rows)).columns],
                        names=["low", "high", "node", "id", "weight", "embedding"])

    def compare(table: pa.Table) -> pa.Table:
        points = _unit(table["embedding"].combine_chunks(), size)
        ids, weight, node = (table[name].to_numpy() for name in ("id", "weight", "node"))
        sides = [np.flatnonzero(node == k) for k in np.unique(node)]
        trees = [cover_tree(points, rows, points[rows[0]]) for rows in sides]
        if table["low"][0] == table["high"][0]:
            near, links = near_pairs(points, weight, trees[0], trees[0], cosine)
        elif len(trees) == 2:
            near, links = near_pairs(points, weight, trees[0], trees[1], cosine)
        else:
            near, links = np.zeros(len(ids), np.int64), np.zeros((0, 2), np.int64)
        some, links = np.flatnonzero(near), _forest(links, len(ids))
        return pa.table({"a": np.concatenate([ids[some], ids[links[:, 0]]]),
                         "b": pa.array([None] * len(some) + ids[links[:, 1]].tolist(), pa.int64()),
                         "n": np.concatenate([near[some], np.zeros(len(links), np.int64)])})

    sent_out = placed.mapInArrow(meet, f"low long, high long, node long, id long, weight long, embedding {kind}")
    return sent_out.groupBy("low", "high").applyInArrow(compare, "a long, b long, n long")


def near_vector_groups(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Links join vectors whose cosine, in double precision, is at least
    ``cosine``. Vectors that are null, empty, all zero or hold a null or
    non-finite component link with nothing, nor do vectors of different
    lengths. Every row counts as a vector, so a repeated row links with its like.
    """
    usable = F.expr("""embedding is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    # A class of equal vectors goes by a code of its components, so the vectors are not shuffled again.
    rows = rows.withColumn("id", F.when(F.col("usable"), F.xxhash64("embedding")))
    classes = stored(rows.where("usable").groupBy("id").agg(F.count("*").alias("weight"), F.first("embedding").alias("embedding")),
                     "vectors")
    found = None
    for (size,) in classes.select(F.size("embedding")).distinct().collect():
        part = _near_classes(classes.where(F.size("embedding") == size), size, cosine)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = stored(found, "near")
    near = found.where("b is null").groupBy("a").agg(F.sum("n").alias("near")).withColumnRenamed("a", "id")
    roots = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    joined = rows.select("vec_id", "id").join(near, "id", "left").join(roots, "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    least = joined.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return joined.join(least, "root", "left").select(
        "vec_id", F.coalesce(F.col("near") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"))

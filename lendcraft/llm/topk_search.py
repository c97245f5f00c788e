"""Exact top-k search by inner product with two cover trees.

Vectors are laid out in blocks of near ones, and every block carries a cover
tree. Queries are grouped in trees of their own. A pair of nodes is skipped when
the best inner product that their centres and covering radii allow stays below
the worst k-th score found so far in the query node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.dataset as dataset
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft.sources.workspace import run_folder

#: Vectors in a block, queries in a group, and points in a leaf of their trees.
BLOCK, GROUP, LEAF = 4096, 512, 128
#: Vectors sampled to choose the centres that blocks are laid out by, and these centres.
SAMPLE, CENTRES = 2048, 32


@dataclass
class Node:
    """A ball around a centre that holds the rows from first to last."""

    centre: np.ndarray
    radius: float
    first: int
    last: int
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree, and the order of rows in which each of its nodes is one range.

    The children of a node lie more than half its radius apart and cover all of it
    at that distance. Children with few points are put together in leaves.
    """
    order: list[np.ndarray] = []
    placed = 0

    def leaf(rows: np.ndarray) -> Node:
        nonlocal placed
        centre = vectors[rows].mean(0)
        radius = np.sqrt(((vectors[rows] - centre) ** 2).sum(1).max())
        order.append(rows)
        placed += len(rows)
        return Node(centre, float(radius), placed - len(rows), placed)

    def grow(rows: np.ndarray, centre: np.ndarray) -> Node:
        away = np.sqrt(((vectors[rows] - centre) ** 2).sum(1))
        radius = float(away.max())
        if len(rows) <= LEAF or radius == 0:
            return leaf(rows)
        first, rest, children, loose = placed, rows, [], []
        while len(rest) and len(children) + len(loose) < CENTRES:
            near = away <= radius / 2
            part = rest[near]
            if len(part) > LEAF // 4:
                children.append(grow(part, centre))
            else:
                loose.append(part)
            rest, away = rest[~near], away[~near]
            if len(rest):
                centre = vectors[rest[np.argmax(away)]]
                away = np.sqrt(((vectors[rest] - centre) ** 2).sum(1))
        others = np.concatenate([*loose, rest])
        children += [leaf(others[i : i + LEAF]) for i in range(0, len(others), LEAF)]
        whole = vectors[rows].mean(0)
        reach = np.sqrt(((vectors[rows] - whole) ** 2).sum(1).max())
        return Node(whole, float(reach), first, placed, children)

    rows = np.arange(len(vectors))
    root = grow(rows, vectors.mean(0))
    return root, np.concatenate(order)


def best_product(q: np.ndarray, q_radius: float, x: np.ndarray, x_radius: np.ndarray) -> np.ndarray:
    """The largest inner product between any points of a query ball and of other balls."""
    q_size, x_size = np.sqrt(q @ q), np.sqrt((x * x).sum(-1))
    bound = x @ q + q_size * x_radius + x_size * q_radius + q_radius * x_radius
    return bound + 1e-9 * (1 + (q_size + q_radius) * (x_size + x_radius))


class Search:
    """The best k candidates of a group of queries, refined one block at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.root, order = cover_tree(vectors)
        self.ids, self.vectors, self.k = ids[order], vectors[order], k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, node: Node) -> float:
        return self.scores[node.first : node.last, -1].min()

    def visit(self, ids: np.ndarray, vectors: np.ndarray, root: Node) -> None:
        """Compare the queries with a block, nearest node pairs first."""
        stack = [(self.root, root)]
        while stack:
            q, x = stack.pop()
            if best_product(q.centre, q.radius, x.centre, x.radius) < self.worst(q):
                continue
            if not q.children and not x.children:
                self._compare(q, ids[x.first : x.last], vectors[x.first : x.last])
                continue
            if x.children and (not q.children or x.radius >= q.radius):
                pairs = [(q, c) for c in x.children]
            else:
                pairs = [(c, x) for c in q.children]
            bounds = [float(best_product(a.centre, a.radius, b.centre, b.radius)) for a, b in pairs]
            stack += [pairs[i] for i in np.argsort(bounds, kind="stable")]

    def _compare(self, q: Node, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows = slice(q.first, q.last)
        scores = self.vectors[rows] @ vectors.T
        scores[self.ids[rows][:, None] == ids] = -np.inf
        hopeful = np.flatnonzero((scores >= self.scores[rows, -1:]).any(0))
        if not len(hopeful):
            return
        both = np.concatenate([self.scores[rows], scores[:, hopeful]], 1)
        names = np.concatenate([self.found[rows], np.broadcast_to(ids[hopeful], (len(both), len(hopeful)))], 1)
        names = np.where(both == -np.inf, np.iinfo(np.int64).max, names)
        order = np.lexsort((names, -both), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(both, order, 1)
        self.found[rows] = np.take_along_axis(names, order, 1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of a list column as rows of ``width``; shorter ones end in zeros."""
    sizes = np.array([len(v) for v in column], np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], size: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of consecutive rows, ``size`` at a time."""
    ids, points = np.zeros(0, np.int64), np.zeros((0, width))
    for batch in batches:
        for first in range(0, len(batch), size):
            piece = batch.slice(first, size)
            ids = np.concatenate([ids, piece.column("id").to_numpy(zero_copy_only=False)])
            points = np.concatenate([points, _matrix(piece.column("vector"), width)])
            if len(ids) >= size:
                yield ids[:size], points[:size]
                ids, points = ids[size:], points[size:]
    if len(ids):
        yield ids, points


def _layout(vectors: DataFrame, width: int) -> np.ndarray:
    """Centres far from each other, chosen in turn from a bounded sample of the vectors."""
    sample = vectors.select("vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    points = np.concatenate([np.zeros((0, width)), *(_matrix(c, width) for c in sample.column("vector").chunks)])
    if not len(points):
        return points
    chosen, away = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < CENTRES and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(1))
    return points[chosen]


def top_k(
    vectors: DataFrame, queries: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding",
    scale: float | None = None,
) -> DataFrame:
    """For each row where ``queries`` is true, the k other rows with the largest inner product.

    With ``scale``, components count as floor(scale * x), and scores are whole
    numbers, exact below 2**53. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; ties go to the smaller id, and fewer rows are returned where there
    are fewer. Vectors that are NULL or hold NULL or non-finite components take no
    part, nor do rows with a NULL id; shorter vectors count as filled with zeros.
    Rows with the query's id are never its results. Other columns are not read.
    """
    number = lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double") if scale else x.cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    usable = usable.withColumn("vector", F.transform("vector", number))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = _layout(usable, width)

    @F.arrow_udf("int")
    def nearest(batch: pa.Array) -> pa.Array:
        away = (centres**2).sum(1) - 2 * _matrix(batch, width) @ centres.T
        return pa.array(away.argmin(1).astype(np.int32))

    laid = usable.withColumn("cell", nearest("vector"))
    folder = f"{run_folder(vectors.sparkSession, 'topk_search')}/blocks"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _blocks(batches, BLOCK, width):
            centre = points.mean(0)
            radius = float(np.sqrt(((points - centre) ** 2).sum(1).max()))
            yield pa.RecordBatch.from_pylist([{
                "centre": centre.tolist(), "radius": radius, "ids": ids.astype(np.int64).tobytes(), "points": points.tobytes()}])

    order = ["cell", "id"]
    # small row groups, so that a search reads only the blocks it needs
    laid.select(*order, "vector").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "centre array<double>, radius double, ids binary, points binary"
    ).write.option("parquet.block.size", 1 << 20).parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        pieces = [
            part for file in dataset.dataset(root, filesystem=store, format="parquet").get_fragments() for part in file.split_by_row_group()
        ]
        balls = [part.to_table(columns=["centre", "radius"]).to_pydict() for part in pieces]
        for ids, points in _blocks(batches, GROUP, width):
            group = Search(ids.astype(np.int64), points, k)
            ball = group.root
            bounds = [
                best_product(ball.centre, ball.radius, np.array(b["centre"]), np.array(b["radius"])).max() for b in balls
            ]
            for at in np.argsort(bounds)[::-1]:
                if bounds[at] < group.worst(ball):
                    break
                for block in pieces[at].to_table(columns=["ids", "points"]).to_pylist():
                    names = np.frombuffer(block["ids"], np.int64)
                    rows = np.frombuffer(block["points"]).reshape(len(names), width)
                    tree, placed = cover_tree(rows)
                    group.visit(names[placed], rows[placed], tree)
            there = np.isfinite(group.scores)
            at, place = np.nonzero(there)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.ids[at]), pa.array((place + 1).astype(np.int32)), pa.array(group.found[there]),
                 pa.array(group.scores[there])], ["query_id", "rank", "id", "score"])

    asked = laid.where("asks").select(*order, "vector").repartitionByRange(*order).sortWithinPartitions(*order)
    return asked.mapInArrow(search, "query_id long, rank int, id long, score double")

"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

Rows are laid out by a tree after Brin 1995 (GNAT): each node has several split
points, and a row goes to the nearest one. For every pair of a split point and a
sibling's subtree, the node stores the range of distances between them. A search
asks for rows whose score lies in a window, that is, in an annulus around the query,
and skips each subtree whose ranges cannot meet it. Leaves are compared exactly.

Vectors get one more component that makes them equally long. Distances to a query
then fall exactly as inner products with it rise.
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

from lendcraft.llm.arrays import list_matrix
from lendcraft.sources.workspace import run_folder

#: Split points of a node, rows that a leaf should hold, and rows of a leaf compared at once.
FAN, LEAF, BLOCK = 16, 8192, 4096
#: Rows sampled to choose split points, and the fewest of them that a node is split by. They bound
#: the number of leaves; the leaves themselves hold every row.
SAMPLE, SPLIT_SAMPLE = 16_384, 8 * FAN
#: Anchors that one task searches for together.
GROUP = 256

_NONE = np.iinfo(np.int64).max


@dataclass
class Node:
    """Split points, what lies nearest to each (a node or the number of a leaf), and distance ranges.

    ``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to all rows under child j.
    """

    splits: np.ndarray
    children: list[Node | int]
    low: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    high: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two matrices."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def grow(sample: np.ndarray, rows: int, leaves: list[list[Node]], path: tuple[Node, ...] = ()) -> Node | int:
    """A tree over sampled points that stand for ``rows`` rows; ``leaves`` gets the path to every leaf."""
    splits = [0] if len(sample) else []
    away = distances(sample, sample[:1])[:, 0] if splits else np.zeros(1)
    if rows > LEAF and len(sample) >= SPLIT_SAMPLE:
        while len(splits) < FAN and away.max() > 0:
            splits.append(int(away.argmax()))
            away = np.minimum(away, distances(sample, sample[splits[-1:]])[:, 0])
    if len(splits) < 2:
        leaves.append(list(path))
        return len(leaves) - 1
    node = Node(sample[splits], [])
    nearest = distances(sample, node.splits).argmin(1)
    for child in range(len(splits)):
        part = sample[nearest == child]
        node.children.append(grow(part, rows * len(part) // len(sample), leaves, (*path, node)))
    return node


def leaf_numbers(tree: Node | int, points: np.ndarray) -> np.ndarray:
    """The leaf that each point belongs to."""
    if isinstance(tree, int):
        return np.full(len(points), tree, np.int32)
    nearest = distances(points, tree.splits).argmin(1)
    out = np.zeros(len(points), np.int32)
    for child in np.unique(nearest):
        here = nearest == child
        out[here] = leaf_numbers(tree.children[child], points[here])
    return out


def add_ranges(tree: Node | int, ranges: dict[int, tuple[np.ndarray, np.ndarray]], above: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Fill in the ranges of all nodes from those of the leaves, which list the split points above them in turn."""
    if isinstance(tree, int):
        nothing = np.zeros(0)
        return ranges.get(tree, (nothing, nothing))
    below = [add_ranges(child, ranges, above + len(tree.splits)) for child in tree.children]
    own = slice(above, above + len(tree.splits))
    # a child without rows can never hold a result
    tree.low = np.stack([low[own] if len(low) else np.full(len(tree.splits), np.inf) for low, _ in below], 1)
    tree.high = np.stack([high[own] if len(high) else np.full(len(tree.splits), -np.inf) for _, high in below], 1)
    held = [(low, high) for low, high in below if len(low)]
    if not held:
        return np.zeros(0), np.zeros(0)
    # leaves may lie at different depths; ranges up to this node are common to all
    reach = above + len(tree.splits)
    return np.min([low[:reach] for low, _ in held], 0), np.max([high[:reach] for _, high in held], 0)


class WindowSearch:
    """The best k rows in each of many score windows, refined one block of rows at a time.

    Window w asks for rows whose score with ``vectors[query[w]]`` lies between ``low[w]`` and
    ``high[w]``, with the query's label if ``same``, else with another one.
    """

    def __init__(self, ids, labels, vectors, query, low, high, k: int, same: bool, length: float):
        self.ids, self.labels, self.vectors, self.query = ids, labels, vectors, query
        self.low, self.high, self.k, self.same = low, high, k, same
        self.scores = np.full((len(query), k), -np.inf)
        self.found = np.full((len(query), k), _NONE)
        # squared distance = reach - 2 * score
        self.reach = (vectors * vectors).sum(1) + length * length
        self.slack = 1e-6 * (1 + length + np.sqrt(self.reach.max(initial=0)))

    def annulus(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distances between which rows may still change the result."""
        reach = self.reach[self.query[windows]]
        near = reach - 2 * self.high[windows]
        far = reach - 2 * np.maximum(self.low[windows], self.scores[windows, -1])
        return np.sqrt(np.maximum(near, 0)) - self.slack, np.where(far < 0, -1, np.sqrt(np.maximum(far, 0))) + self.slack

    def visit(self, tree: Node | int, windows: np.ndarray, blocks) -> None:
        """Search a subtree for these windows, nearest children first."""
        if isinstance(tree, int):
            for block in blocks(tree):
                self.compare(windows, *block)
            return
        asked = np.unique(self.query[windows])
        lifted = np.c_[self.vectors[asked], np.zeros(len(asked))]
        away = distances(lifted, tree.splits)[np.searchsorted(asked, self.query[windows])]
        least = np.stack([np.maximum(low - away, away - high).max(1) for low, high in zip(tree.low.T, tree.high.T, strict=True)], 1)
        most = np.stack([(away + high).min(1) for high in tree.high.T], 1)
        first = np.maximum(least, self.annulus(windows)[0][:, None]).min(0)
        for child in np.argsort(first, kind="stable"):
            near, far = self.annulus(windows)
            meets = (least[:, child] <= far) & (most[:, child] >= near)
            if meets.any():
                self.visit(tree.children[child], windows[meets], blocks)

    def compare(self, windows: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        """Score a block exactly and keep the best k of each window, ties to the smaller id."""
        query = self.query[windows]
        asked, row = np.unique(query, return_inverse=True)
        scores = self.vectors[asked] @ points.T
        allowed = ((self.labels[asked][:, None] == labels) == self.same) & (self.ids[asked][:, None] != ids)
        scores = np.where(allowed, scores, -np.inf)[row]
        floor = np.maximum(self.low[windows], self.scores[windows, -1])
        scores[(scores < floor[:, None]) | (scores > self.high[windows][:, None])] = -np.inf
        if scores.shape[1] > self.k:
            kth = np.partition(scores, -self.k, 1)[:, -self.k]
            scores[scores < kth[:, None]] = -np.inf
        at, column = np.nonzero(scores > -np.inf)
        changed = np.unique(at)
        if not len(changed):
            return
        old = windows[changed]
        place = np.r_[np.repeat(changed, self.k), at]
        score = np.r_[self.scores[old].ravel(), scores[at, column]]
        name = np.r_[self.found[old].ravel(), ids[column]]
        order = np.lexsort((name, -score, place))
        place, score, name = place[order], score[order], name[order]
        starts = np.searchsorted(place, changed)
        best = starts[:, None] + np.arange(self.k)
        self.scores[old], self.found[old] = score[best], name[best]


def _mine(anchors: pa.Table, tree: Node | int, blocks, width: int, length: float, positives: int, negatives: int, percent) -> pa.RecordBatch:
    """Positives and hard negatives of a group of anchors."""
    ids, labels = (anchors.column(c).to_numpy() for c in ("id", "label"))
    vectors = list_matrix(anchors.column("vector").combine_chunks(), width)
    every = np.arange(len(ids))
    any_score = np.full(len(ids), np.inf)
    near = WindowSearch(ids, labels, vectors, every, -any_score, any_score, positives, True, length)
    near.visit(tree, every, blocks)
    query, _ = there = np.nonzero(near.found != _NONE)
    score, positive = near.scores[there], near.found[there]
    low, high = (np.array([side * score / 100 for side in percent]))
    # bounds on whole scores, so that rounding cannot move one across
    low, high = (np.ceil(low - 1e-6), np.floor(high + 1e-6)) if np.all(score == np.rint(score)) else (low, high)
    far = WindowSearch(ids, labels, vectors, query, low, high, negatives, False, length)
    far.visit(tree, np.arange(len(query)), blocks)
    window, rank = there = np.nonzero(far.found != _NONE)
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (ids[query[window]], positive[window], (rank + 1).astype(np.int32), far.found[there], score[window], far.scores[there])],
        ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", scale: float | None = None,
) -> DataFrame:
    """Rows of other labels that score close to, but below, each anchor's best rows of its own label.

    An anchor's positives are the rows of its label with the largest inner products.
    For each of them, the negatives are the best rows of other labels whose score lies
    within ``percent`` of the positive's. Ties go to the smaller id. With ``scale``,
    components count as floor(scale * x), and scores are whole numbers, exact below 2**53.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; nothing for anchors without positives or
    without such negatives, as for positives of negative score. Rows with a NULL id, label
    or vector, or with NULL or non-finite components take no part. Shorter vectors count as
    filled with zeros. Repeated rows all take part, but never as results of their own id.
    """
    spark = vectors.sparkSession
    number = lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double") if scale else x.cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    ).where("id is not null and label is not null and vector is not null").where(F.forall("vector", finite))
    usable = usable.withColumn("vector", F.transform("vector", number)).withColumn("label", F.xxhash64("label"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows, asking, width, longest = usable.agg(
        F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.coalesce(F.max(squares), F.lit(0.0))).first()

    def lift(points: np.ndarray) -> np.ndarray:
        return np.c_[points, np.sqrt(np.maximum(longest - (points * points).sum(1), 0))]

    share = min(1.0, SAMPLE / max(rows, 1))
    chosen = usable.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(2 * SAMPLE).toArrow()
    sample = lift(np.concatenate([np.zeros((0, width)), *(list_matrix(c, width) for c in chosen.column("vector").chunks)]))
    paths: list[list[Node]] = []
    tree = grow(sample, rows, paths)

    @F.arrow_udf("int")
    def leaf(batch: pa.Array) -> pa.Array:
        return pa.array(leaf_numbers(tree, lift(list_matrix(batch, width))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = batch.column("leaf").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(leaves)) + 1, len(leaves)]
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                for start in range(first, last, BLOCK):
                    part = batch.slice(start, min(BLOCK, last - start))
                    points = list_matrix(part.column("vector"), width)
                    away = [distances(lift(points), node.splits) for node in paths[leaves[start]]]
                    yield pa.RecordBatch.from_pylist([{
                        "leaf": int(leaves[start]), "low": np.concatenate([np.zeros(0), *(d.min(0) for d in away)]).tolist(),
                        "high": np.concatenate([np.zeros(0), *(d.max(0) for d in away)]).tolist(),
                        "ids": part.column("id").to_numpy().tobytes(), "labels": part.column("label").to_numpy().tobytes(),
                        "points": points.tobytes()}])

    folder = f"{run_folder(spark, 'hard_negatives')}/leaves"
    laid = usable.withColumn("leaf", leaf("vector"))
    order = ["leaf", "id"]
    packed = laid.select(*order, "label", "vector").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "leaf long, low array<double>, high array<double>, ids binary, labels binary, points binary")
    # a row group holds few blocks, so that a search never has a whole leaf in memory
    packed.write.partitionBy("leaf").option("parquet.block.row.count.limit", 4).parquet(folder)
    if rows:
        ends = spark.read.parquet(folder).select("leaf", F.posexplode(F.arrays_zip("low", "high"))).groupBy("leaf", "pos").agg(
            F.min("col.low").alias("low"), F.max("col.high").alias("high")).orderBy("leaf", "pos").toPandas()
        add_ranges(tree, {int(n): (part["low"].to_numpy(), part["high"].to_numpy()) for n, part in ends.groupby("leaf")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)

        def read(number: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            files = dataset.dataset(f"{root}/leaf={number}", filesystem=store, format="parquet")
            for batch in files.to_batches(columns=["ids", "labels", "points"], batch_size=4, batch_readahead=1, fragment_readahead=1):
                for ids, labels, points in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    names = np.frombuffer(ids, np.int64)
                    yield names, np.frombuffer(labels, np.int64), np.frombuffer(points).reshape(len(names), width)

        for batch in batches:
            for start in range(0, len(batch), GROUP):
                group = pa.Table.from_batches([batch.slice(start, GROUP)])
                yield _mine(group, tree, read, width, float(np.sqrt(longest)), positives, negatives, percent)

    tasks = max(-(-asking // GROUP), min(spark.sparkContext.defaultParallelism, -(-asking // 32)), 1)
    asked = laid.where("asks").select(*order, "label", "vector").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    return asked.mapInArrow(
        search, "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")

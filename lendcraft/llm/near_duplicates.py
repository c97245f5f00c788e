"""Near-duplicate groups of documents by an LSH forest over MinHash signatures.

Every distinct shingle set gets one signature order per tree: eight MinHash
bytes packed into a bigint, so that sets sharing a longer prefix stand closer.
Sets that share ``MIN_DEPTH`` bytes in a tree form a region. First, the members
of a region are compared with its first and last member, which joins most of a
crowded one. Members of crowded regions that are still apart are then compared
with their neighbours in the order, that is, those with the longest common
prefix, however deep it reaches there. Whatever crowded regions leave apart after
that is joined exactly: two sets that are similar enough share one of their rarest
shingles, so all pairs that do are compared unless they are in one group already.
Where many members of a group share one, they are told apart by how they differ from
the group's centre: a set that is similar to a member, but not to the centre, shares
some of that member's differences.
Candidates that pass a signature check are confirmed on their full shingle sets,
and confirmed links make components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft.llm.arrays import SLICE_BYTES, mix, row_sums, text_slices, word_hashes
from lendcraft.operators.components import components
from lendcraft.sources.publish import publish_parquet
from lendcraft.sources.workspace import run_folder

TREES = 32
#: MinHash bytes in a tree's order, and the fewest that candidates share.
MAX_DEPTH, MIN_DEPTH = 8, 5
#: Regions up to this size are settled by comparisons with their first and last member.
SETTLED = 3
#: Neighbours to each side that members of larger regions are compared with.
NEIGHBOURS = 4
#: Up to this many members of a group that share a rare shingle are compared one by one.
FEW_MEMBERS = 16
#: Most frequent shingles whose counts every executor holds; all others count as rare.
#: The counts set only the order in which shingles are compared, not what is found.
FREQUENT_SHINGLES = 1 << 20
#: A pair is checked in full unless its signatures agree this much less than asked
#: for: over six standard deviations of the estimate.
MARGIN = 0.2

_SIGNATURE = "n_shingles long, set_a long, set_b long, trees array<long>"
_FRESH = TREES * MIN_DEPTH
_FACTORS = np.random.default_rng(7).integers(1, 1 << 31, (2, _FRESH), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    hashes, ends = word_hashes(data, offsets)
    counts = np.diff(ends)
    width = np.minimum(counts, words)
    total = hashes.copy()
    with np.errstate(over="ignore"):
        for k in range(1, words):
            # shorter texts add only the words they have
            reach = len(hashes) - k
            if reach <= 0:
                break
            inside = np.repeat(width, counts)[:reach] > k
            total[:reach] += np.where(inside, hashes[k:] * np.uint64(2 * k + 1), np.uint64(0))
    total = mix(total)
    sets = [
        np.unique(total[a : a + max(1, n - words + 1)]) if n else total[:0]
        for a, n in zip(ends[:-1], counts, strict=True)
    ]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else total[:0], np.r_[0, np.cumsum(sizes)]


def tree_orders(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each non-empty set, its place in every tree: eight MinHash bytes as one integer."""
    x = (flat >> np.uint64(32)).astype(np.uint32)
    low = np.empty((_FRESH, len(ends) - 1), np.uint8)
    with np.errstate(over="ignore"):
        for i in range(_FRESH):
            least = np.minimum.reduceat((x ^ _FACTORS[1, i]) * _FACTORS[0, i], ends[:-1])
            low[i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    trees = low.reshape(TREES, MIN_DEPTH, -1)
    # bytes beyond the shortest prefix are shared with trees further on
    deeper = np.stack([np.roll(trees[:, j], -(7 + 5 * j), axis=0) for j in range(MAX_DEPTH - MIN_DEPTH)], 1)
    packed = np.concatenate([trees, deeper], 1).transpose(2, 0, 1)
    return np.ascontiguousarray(packed).view(">i8")[:, :, 0].astype(np.int64)


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column("text")):
                flat, ends = shingle_sets(data, offsets, words)
                sizes = np.diff(ends)
                full = sizes > 0
                orders = np.zeros((len(sizes), TREES), np.int64)
                if full.any():
                    orders[full] = tree_orders(flat, np.r_[ends[:-1][full], ends[-1]])
                with np.errstate(over="ignore"):
                    sums = [row_sums(v, ends).view(np.int64) for v in (flat, mix(flat + np.uint64(1)))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(done, len(sizes)), pa.array(sizes), *map(pa.array, sums),
                        pa.ListArray.from_arrays(
                            np.arange(len(sizes) + 1, dtype=np.int32) * TREES, pa.array(orders.ravel())
                        ),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "trees"],
                )
                done += len(sizes)

    return sign


def _pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs with a < b of the columns node and other."""
    return met.where("node != other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _regions(nodes: DataFrame) -> DataFrame:
    """Members of regions of several nodes, with the region's first and last member."""
    prefix = F.shiftright("place", 8 * (MAX_DEPTH - MIN_DEPTH)).alias("prefix")
    entries = nodes.select("node", F.posexplode("trees").alias("tree", "place")).select("node", "tree", "place", prefix)
    ends = entries.groupBy("tree", "prefix").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("members")
    ).where("members > 1")
    return entries.join(ends, ["tree", "prefix"]).drop("prefix")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows close to each other in the order of one tree that share a region."""
    tail = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
        tree, place = (table.column(c).to_numpy() for c in ("tree", "place"))
        fresh = 0 if tail is None else len(tail)
        region = place >> (8 * (MAX_DEPTH - MIN_DEPTH))
        node = table.column("node")
        for step in range(1, min(NEIGHBOURS, len(table) - 1) + 1):
            near = np.flatnonzero((tree[step:] == tree[:-step]) & (region[step:] == region[:-step]))
            near = near[near + step >= fresh]
            yield pa.RecordBatch.from_arrays(
                [node.take(pa.array(near)).combine_chunks(), node.take(pa.array(near + step)).combine_chunks()], ["node", "other"])
        rows = table.slice(max(0, len(table) - NEIGHBOURS)).to_batches()
        tail = rows[0] if rows else None


def _shingle_counts(words: int):
    """How many texts of a slice hold each shingle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in text_slices(batch.column("text"), 8 * SLICE_BYTES):
                found, n = np.unique(shingle_sets(data, offsets, words)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    return count


def _frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts share, ascending, and in how many of all texts; the most frequent ones if there are too many."""
    counts = texts.select("text").mapInArrow(_shingle_counts(words), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    shared = publish_parquet(counts.where("n > 1"), f"{run_folder(texts.sparkSession, 'shingle_counts')}/counts")
    step = F.floor(F.log2("n") * 4)
    room, lowest = FREQUENT_SHINGLES, 1 << 20
    for at, shingles in sorted(map(tuple, shared.groupBy(step).count().collect()), reverse=True):
        room -= shingles
        if room < 0:
            break
        lowest = at
    found = shared.where(step >= lowest).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy()[order]


def _rarest(words: int, similarity: float, frequent: tuple[np.ndarray, np.ndarray]):
    """Each text's rarest shingles, as many as must hold one that a similar set shares.

    Similar sets of x <= y shingles have at least 2s / (1 + s) * x and s * y in
    common. So the larger one shares one of its first y - s * y + 1 shingles in
    any fixed order with the smaller one, which has it among its first
    x - 2s / (1 + s) * x + 1; the latter are marked as ``early``.
    """
    percent = round(similarity * 10_000)
    known, counts = frequent

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in text_slices(batch.column("text")):
                flat, ends = shingle_sets(data, offsets, words)
                sizes = np.diff(ends)
                often = np.zeros(len(flat), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                    often = np.where(known[at] == flat, counts[at], 0)
                row = np.repeat(np.arange(len(sizes)), sizes)
                flat = flat[np.lexsort((flat, often, row))]
                place = np.arange(len(flat)) - ends[row]
                in_larger = sizes - np.maximum(1, -(-percent * sizes // 10_000)) + 1
                in_smaller = sizes - np.maximum(1, -(-2 * percent * sizes // (10_000 + percent))) + 1
                taken = np.flatnonzero(place < in_larger[row])
                row, place = row[taken], place[taken]
                rows = pa.array(row + done)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").take(rows), batch.column("grouped").take(rows), pa.array(sizes[row]),
                        pa.array(flat[taken].view(np.int64)), pa.array(place), pa.array(place < in_smaller[row]),
                    ],
                    ["node", "grouped", "size", "shingle", "place", "early"],
                )
                done += len(sizes)

    return pick


def _meeting_groups(rarest: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different groups that share a rarest shingle, with their members that hold it.

    Only groups whose sizes and places allow a link between some of their members meet. The
    first shingle that two similar sets share leaves enough behind it in both of them.
    """
    least = F.lit(similarity - 1e-9)
    held = rarest.groupBy("shingle", "grouped").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.max(F.col("size") - F.col("place")).alias("left"),
        F.min(F.when(F.col("early"), F.col("size"))).alias("early"), F.count("*").alias("members"),
        F.min_by("node", F.struct("place", "node")).alias("centre"))
    a, b = (held.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in held.columns[2:]), F.col("grouped").alias(f"group_{side}")) for side in "ab")
    return a.where("early_a is not null").join(b, "shingle").where(
        (F.col("group_a") != F.col("group_b")) & (F.col("early_a") <= F.col("most_b")) & (F.col("most_a") >= least * F.col("least_b"))
        & (F.least("left_a", "left_b") >= _shared(similarity, F.col("early_a"), F.greatest("least_b", "early_a")))
    ).select("shingle", *(f"{c}_{side}" for c in ("group", "members", "centre") for side in "ab"))


def _shared(similarity: float, a: Column, b: Column) -> Column:
    """How many shingles similar sets of these sizes have in common, less a rounding error."""
    return F.lit(similarity / (1 + similarity)) * (a + b) - 1e-6


def _sharing_rare(met: DataFrame, rarest: DataFrame, similarity: float) -> DataFrame:
    """Pairs of members of meeting groups that share the groups' shingle and may be similar by size."""
    smaller, larger = (
        rarest.where(which).select("shingle", F.col("node").alias(f"node_{side}"), F.col("size").alias(f"size_{side}"),
                                   (F.col("size") - F.col("place")).alias(f"left_{side}"), F.col("grouped").alias(f"group_{side}"))
        for side, which in (("a", "early"), ("b", "true"))
    )
    near = met.select("shingle", "group_a", "group_b").join(smaller, ["shingle", "group_a"]).join(larger, ["shingle", "group_b"]).where(
        (F.col("size_a") <= F.col("size_b")) & (F.col("size_a") >= F.lit(similarity - 1e-9) * F.col("size_b"))
        & (F.least("left_a", "left_b") >= _shared(similarity, F.col("size_a"), F.col("size_b"))))
    return _pairs(near.select(F.col("node_a").alias("node"), F.col("node_b").alias("other")))


def _around_centres(met: DataFrame, rarest: DataFrame) -> DataFrame:
    """The larger of two meeting groups: its members and the other's, each with the group's centre."""
    larger = F.col("members_a") >= F.col("members_b")
    crowds = met.select(
        "shingle", F.greatest("members_a", "members_b").alias("members"), F.when(larger, F.col("centre_a")).otherwise(F.col("centre_b")).alias("centre"),
        *(F.when(larger, F.col(f"group_{x}")).otherwise(F.col(f"group_{y}")).alias(name) for x, y, name in (("a", "b", "crowd"), ("b", "a", "grouped"))))
    centres = crowds.groupBy("crowd").agg(F.max_by("centre", F.struct("members", "centre")).alias("centre"))
    outsiders = crowds.select("shingle", "crowd", "grouped").join(rarest, ["shingle", "grouped"]).select("crowd", "node", F.lit(False).alias("member"))
    members = rarest.select(F.col("grouped").alias("crowd"), "node", F.lit(True).alias("member"))
    return outsiders.union(members).distinct().join(centres, "crowd").where("node != centre")


def _differences(words: int, similarity: float):
    """The shingles that only a text or only its centre has, as many as must hold one that a similar text shares.

    With r = (1 - s) / (1 + s), sets x and y are similar if they differ in at most r * (x + y)
    shingles. So they share at least (dx + dy - r * (x + y)) / 2 of their dx and dy differences
    from a centre c. An outsider y that is not similar to c has dy > r * (y + c); of a member
    only dx >= |x - c| is known.
    """
    ratio = _difference_ratio(similarity)

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                texts, centres = (_sets(part.column(c), words) for c in ("text", "centre_text"))
                size, centre = (np.fromiter(map(len, sets), np.int64, len(part)) for sets in (texts, centres))
                apart = [np.r_[np.setdiff1d(x, c, True), np.setdiff1d(c, x, True)] for x, c in zip(texts, centres, strict=True)]
                differing = np.fromiter(map(len, apart), np.int64, len(part))
                member = part.column("member").to_numpy(zero_copy_only=False)
                shared = (differing + ratio * np.where(member, centre - size, -centre - size)) / 2
                taken = differing - np.maximum(1, np.ceil(shared - 1e-6).astype(np.int64)) + 1
                row = np.repeat(np.arange(len(part)), taken)
                place = np.arange(len(row)) - np.repeat(np.cumsum(taken) - taken, taken)
                shingle = np.concatenate([x[:n] for x, n in zip(apart, taken, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in ("crowd", "node", "member")), pa.array(size[row]),
                     pa.array(differing[row]), pa.array(differing[row] - place), pa.array(shingle.view(np.int64))],
                    ["crowd", "node", "member", "size", "differing", "left", "shingle"])

    return differ


def _difference_ratio(similarity: float) -> float:
    """The largest share of both sizes by which similar sets differ."""
    return (1 - similarity) / (1 + similarity) + 1e-9


def _sharing_differences(differences: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a group's members and outsiders that share enough differences from its centre to be similar."""
    member, outsider = (
        differences.where(which).select("crowd", "shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "size", "differing", "left")))
        for side, which in (("a", "member"), ("b", "not member")))
    size = F.col("size_a") + F.col("size_b")
    near = member.join(outsider, ["crowd", "shingle"]).where(
        (F.least("size_a", "size_b") >= F.lit(similarity - 1e-9) * F.greatest("size_a", "size_b"))
        & (2 * F.least("left_a", "left_b") >= F.col("differing_a") + F.col("differing_b") - F.lit(_difference_ratio(similarity)) * size - 1e-6))
    return _pairs(near.select(F.col("node_a").alias("node"), F.col("node_b").alias("other")))


def _alike(similarity: float):
    """Whether two signatures agree well enough for a full check."""
    least = int(_FRESH * max(0.0, similarity - MARGIN))

    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        left, right = (
            x.flatten().to_numpy(zero_copy_only=False).astype(">i8").view(np.uint8).reshape(len(a), TREES, MAX_DEPTH)
            for x in (a, b)
        )
        return pa.array((left == right)[:, :, :MIN_DEPTH].sum((1, 2)) >= least)

    return check


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The shingle set of each text."""
    sets = []
    for data, offsets in text_slices(texts):
        flat, ends = shingle_sets(data, offsets, words)
        sets += np.split(flat, ends[1:-1])
    return sets


def _linked(words: int, similarity: float):
    """Whether two texts' full shingle sets are similar enough."""
    percent = round(similarity * 10_000)

    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(a), 128):
            for x, y in zip(*(_sets(side.slice(i, 128), words) for side in (a, b)), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                found.append(both > 0 and 10_000 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return check


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through others.

    Words are runs without ASCII white space, A-Z lower-cased. Returns one row
    per input row: ``id``, ``n_shingles``, ``component`` (the smallest id of the
    group) and ``kept`` (whether the row is that document). Texts that are NULL,
    empty or blank have no shingles and stand alone. Rows with a NULL id get a
    NULL component, are never kept and link nothing. Of repeated rows each is
    returned. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = publish_parquet(
        texts.mapInArrow(_signatures(shingle_words), f"id {kind}, {_SIGNATURE}"), f"{folder}/signatures"
    )
    # equal sets are one node, named by its smallest document
    key = ["set_a", "set_b", "n_shingles"]
    nodes = publish_parquet(
        signed.where("n_shingles > 0 and id is not null").groupBy(*key)
        .agg(F.min("id").alias("node"), F.first("trees").alias("trees")),
        f"{folder}/nodes",
    )
    side = [nodes.select(F.col("node").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("trees").alias(f"t_{c}")) for c in "ab"]

    def alike(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose sizes and signatures allow a link."""
        return publish_parquet(
            pairs.join(side[0], "a").join(side[1], "b")
            .where(F.least("n_a", "n_b") >= F.lit(similarity - 1e-9) * F.greatest("n_a", "n_b"))
            .where(_alike(similarity)("t_a", "t_b")).select("a", "b"), f"{folder}/{name}_candidates")

    regions = publish_parquet(_regions(nodes), f"{folder}/regions")
    crowded = regions.where(F.col("members") > SETTLED)
    candidates = alike(_pairs(regions.select("node", F.explode(F.array("first", "last")).alias("other"))), "region")
    # texts move once, and only those that a pair may need; their number has no bound, so it is never broadcast
    wanted = candidates.select(F.col("a").alias("id")).union(candidates.select("b")).union(crowded.select("node")).distinct()
    full = publish_parquet(texts.join(wanted.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), f"{folder}/texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs whose full sets are similar enough."""
        links = (
            pairs.join(full.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(_linked(shingle_words, similarity)("text_a", "text_b")).select("a", "b")
        )
        return publish_parquet(links, f"{folder}/{name}_links")

    joined = components(spark, confirmed(candidates, "region"), f"{folder}/region_components")
    order = ["tree", "place", "node"]
    placed = crowded.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    close = _pairs(placed.mapInArrow(_neighbours, f"node {kind}, other {kind}"))
    group = [joined.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}")) for c in "ab"]
    apart = close.join(group[0], "a", "left").join(group[1], "b", "left").where(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    more = confirmed(alike(apart, "neighbour"), "neighbour").union(joined.select("component", "node"))
    joined = components(spark, more, f"{folder}/neighbour_components")
    # only regions whose members still belong to several groups can lack a link
    region = F.xxhash64("tree", F.shiftright("place", 8 * (MAX_DEPTH - MIN_DEPTH))).alias("region")
    placed = crowded.select("node", region).join(joined, "node", "left").select(
        "region", "node", F.coalesce("component", "node").alias("grouped"))
    mixed = placed.groupBy("region").agg(F.min("grouped").alias("least"), F.max("grouped").alias("most")).where("least != most")
    crowd = placed.join(mixed.select("region"), "region", "left_semi").select("node", "grouped").distinct()
    unsettled = full.join(crowd, F.col("id") == F.col("node")).select("id", "node", "grouped", "text")
    rarest = publish_parquet(
        unsettled.mapInArrow(
            _rarest(shingle_words, similarity, _frequent_shingles(unsettled, shingle_words)),
            f"node {kind}, grouped {kind}, size long, shingle long, place long, early boolean"),
        f"{folder}/rarest",
    )
    met = publish_parquet(_meeting_groups(rarest, similarity), f"{folder}/meeting_groups")
    few = F.greatest("members_a", "members_b") <= FEW_MEMBERS
    around = publish_parquet(_around_centres(met.where(~few), rarest), f"{folder}/centres")
    differences = publish_parquet(
        around.join(full.select(F.col("id").alias("node"), "text"), "node")
        .join(full.select(F.col("id").alias("centre"), F.col("text").alias("centre_text")), "centre")
        .mapInArrow(_differences(shingle_words, similarity),
                    f"crowd {kind}, node {kind}, member boolean, size long, differing long, left long, shingle long"),
        f"{folder}/differences",
    )
    to_centres = around.where("not member").select("node", F.col("centre").alias("other"))
    rare = _sharing_rare(met.where(few), rarest, similarity).union(_sharing_differences(differences, similarity)).union(_pairs(to_centres))
    last = confirmed(alike(rare.distinct(), "rare"), "rare").union(joined.select("component", "node"))
    found = components(spark, last, f"{folder}/components")
    groups = nodes.select(*key, "node").join(found, "node", "left").select(
        *key, F.coalesce("component", "node").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", *key).join(groups, key, "left").select(
        "id", "n_shingles", component.alias("component"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")
    )

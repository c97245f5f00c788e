"""Keyed tables maintained by merging batches, as a change log on plain Parquet.

A merge table is a folder of change sets, ``batch=<n>``, and snapshots,
``snapshot=<n>``; either counts once its ``_SUCCESS`` marker exists. Merging
batch ``n`` writes only that batch, reduced to one row per key, to
``batch=<n>``, so a micro-batch costs as much as the batch and not as much as
the table. Every row carries its merge order (``_o``); the key columns are
marked in the column metadata that Spark stores in the Parquet schema, so the
table describes its own key and no key is stored twice.

The current table is, per key, the row greatest in ``_o`` over the newest
snapshot and the change sets after it. Every ``compact_every`` batches the
merge also folds them into a new snapshot, so a read never has more than
``compact_every`` change sets to fold. Both folders are written from the same
inputs each time, so retrying batch ``n`` rewrites the same folders. A streaming
job names its micro-batches by stream and batch id: a retry finds its number
again, a stream with a new checkpoint gets new ones, and either is merged
exactly once without any transaction log.

Every reduction is one ``groupBy(key)`` with ``max_by``, which combines
map-side, so a hot key is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendcraft.sources import workspace

BATCH, SNAPSHOT = "batch=", "snapshot="
ORDER = "_o"
KEY_METADATA = "merge_key"
# Change sets folded into a new snapshot; a read folds at most this many.
COMPACT_EVERY = 32


def _folders(spark: SparkSession, path: str, prefix: str) -> dict[int, str]:
    """Folder names by number, committed or not. A change set's name may end in its source."""
    found = {}
    for name in workspace.list_children(spark, path):
        number = name.removeprefix(prefix).partition(".")[0]
        if name.startswith(prefix) and number.isdigit():
            found[int(number)] = name
    return found


def _is_committed(spark: SparkSession, path: str, name: str) -> bool:
    return workspace.path_exists(spark, f"{path}/{name}/_SUCCESS")


def _change_set(spark: SparkSession, path: str, version: int | str) -> tuple[int, str]:
    """Number and folder name of a change set.

    A number names itself. A source, such as one micro-batch of one stream, gets
    the number it had before, so that a retry rewrites it, or else the next one.
    """
    if isinstance(version, int):
        return version, f"{BATCH}{version:012d}"
    found = _folders(spark, path, BATCH)
    known = [n for n, name in found.items() if name.partition(".")[2] == version]
    number = known[0] if known else max(found, default=-1) + 1
    return number, f"{BATCH}{number:012d}.{version}"


def reduce_latest(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest.

    Struct comparison is field by field with NULL lowest.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def _mark_keys(df: DataFrame, keys: list[str]) -> list[Column]:
    return [F.col(c).alias(c, metadata={KEY_METADATA: True}) if c in keys else F.col(c) for c in df.columns]


def _fold(parts: DataFrame) -> DataFrame:
    """Tagged rows reduced to the greatest ``_o`` per key, tags kept."""
    keys = [f.name for f in parts.schema.fields if f.metadata.get(KEY_METADATA)]
    if not keys:
        raise ValueError("merge table has no key columns marked in its schema")
    folded = reduce_latest(parts, keys, [ORDER]).select(*parts.columns)
    return folded.select(*_mark_keys(folded, keys))


def _tagged_rows(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame | None:
    """The newest snapshot at or below ``upto`` and the change sets after it, unreduced."""
    snapshots = _folders(spark, path, SNAPSHOT)
    base = next((n for n in sorted(snapshots, reverse=True)
                 if (upto is None or n <= upto) and _is_committed(spark, path, snapshots[n])), -1)
    later = [name for n, name in sorted(_folders(spark, path, BATCH).items()) if n > base and (upto is None or n <= upto)]
    names = ([snapshots[base]] if base >= 0 else []) + [name for name in later if _is_committed(spark, path, name)]
    if not names:
        return None
    return spark.read.parquet(*[f"{path}/{name}" for name in names])


def read_current(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The current table; one never written is empty, or None without a ``schema``."""
    rows = _tagged_rows(spark, path)
    if rows is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return _fold(rows).drop(ORDER)


def compact(spark: SparkSession, path: str, upto: int) -> None:
    """Fold the table as of change set ``upto`` into ``snapshot=<upto>``."""
    rows = _tagged_rows(spark, path, upto)
    if rows is not None:
        _fold(rows).write.mode("overwrite").parquet(f"{path}/{SNAPSHOT}{upto:012d}")


def _write_changes(
    spark: SparkSession, path: str, tagged: DataFrame, version: int, name: str, compact_every: int | None
) -> None:
    _fold(tagged).write.mode("overwrite").parquet(f"{path}/{name}")
    if compact_every and version % compact_every == compact_every - 1:
        compact(spark, path, version)


def merge_batch(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    version: int | str,
    keys: list[str],
    order: list[Column | str],
    compact_every: int | None = COMPACT_EVERY,
) -> None:
    """Merge ``batch`` into the table at ``path`` as change set ``version``, a number or a source.

    For each key the row greatest in ``order`` wins, whether it comes from the
    table or the batch, so an older row never replaces a newer one and merging
    the same rows again changes nothing.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    tagged = batch.select(*_mark_keys(batch, keys), F.struct(*order_cols).alias(ORDER))
    _write_changes(spark, path, tagged, *_change_set(spark, path, version), compact_every)


def merge_replace(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    version: int | str,
    keys: list[str],
    compact_every: int | None = COMPACT_EVERY,
) -> None:
    """Merge where a batch row always replaces the stored row of its key.

    Used for running aggregates, whose newest value supersedes older ones: the
    order is the change set's number, so a later batch wins.
    """
    number, name = _change_set(spark, path, version)
    tagged = batch.select(
        *_mark_keys(batch, keys), F.struct(F.lit(number).cast("long").alias("batch")).alias(ORDER)
    )
    _write_changes(spark, path, tagged, number, name, compact_every)


def next_version(spark: SparkSession, path: str) -> int:
    return max(_folders(spark, path, BATCH), default=-1) + 1

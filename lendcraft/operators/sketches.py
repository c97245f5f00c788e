"""Approximate summaries and samples that stay cheap at any scale.

- ``heavy_hitters``: keys holding at least a given share of rows. Counts are
  combined map-side, so a dominant key is reduced to one row per partition
  before the shuffle; the total is one scalar.
- ``approx_distinct``: HyperLogLog++ (``approx_count_distinct``) per group;
  ``distinct_per_group`` is the exact two-shuffle count.
- ``approx_quantiles``: Greenwald-Khanna (``percentile_approx``) per group.
- ``bernoulli_sample``: each row kept independently with a probability, by a
  seeded hash of its key, so the sample never depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys with at least ``min_share`` of all rows, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("estimated_events"))
    total = df.count()
    return counts.where(F.col("estimated_events") >= F.lit(min_share * total)).select(key, "estimated_events")


def approx_distinct(df: DataFrame, group: list, column: str, rsd: float = 0.01, out: str = "distinct") -> DataFrame:
    return df.groupBy(*group).agg(F.approx_count_distinct(column, rsd).alias(out))


def distinct_per_group(df: DataFrame, group: list, column: str, out: str = "distinct") -> DataFrame:
    """Exact distinct non-NULL values per group, by deduplicating pairs first."""
    pairs = df.where(F.col(column).isNotNull()).select(*group, column).distinct()
    return pairs.groupBy(*group).agg(F.count(F.lit(1)).alias(out))


def approx_quantiles(
    df: DataFrame, group: list[str], column: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    qs = list(quantiles.values())
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("applications"),
        F.percentile_approx(column, qs, accuracy).alias("_q"),
    )
    return agg.select(*group, "applications", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Rows kept independently with probability ``fraction``, chosen by a hash of ``key``."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))

"""Feature normalization: z-score and min-max.

Statistics come from one aggregation pass (a single row of numbers, combined
map-side); scaling is then a narrow projection with the statistics as
literals, so no join or broadcast of the table is needed. NULL and NaN values
are left out of the statistics and stay NULL in the output; a constant column
scales to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _clean(name: str) -> Column:
    v = F.col(name).cast("double")
    return F.when(~F.isnan(v), v)


def column_statistics(df: DataFrame, columns: list[str]) -> dict[str, dict[str, float | None]]:
    aggs = []
    for c in columns:
        v = _clean(c)
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return {c: {s: row[f"{c}__{s}"] for s in ("mean", "std", "min", "max")} for c in columns}


def zscore(df: DataFrame, columns: list[str], keys: list[str], stats: dict | None = None) -> DataFrame:
    stats = stats or column_statistics(df, columns)
    out = []
    for c in columns:
        mean, std = stats[c]["mean"], stats[c]["std"]
        v = _clean(c)
        if mean is None:
            expr = F.lit(None).cast("double")
        elif not std:
            expr = F.when(v.isNotNull(), F.lit(0.0))
        else:
            expr = (v - F.lit(mean)) / F.lit(std)
        out.append(expr.alias(c))
    return df.select(*keys, *out)


def minmax(df: DataFrame, columns: list[str], keys: list[str], stats: dict | None = None) -> DataFrame:
    stats = stats or column_statistics(df, columns)
    out = []
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        v = _clean(c)
        if lo is None:
            expr = F.lit(None).cast("double")
        elif hi == lo:
            expr = F.when(v.isNotNull(), F.lit(0.0))
        else:
            expr = (v - F.lit(lo)) / F.lit(hi - lo)
        out.append(expr.alias(c))
    return df.select(*keys, *out)

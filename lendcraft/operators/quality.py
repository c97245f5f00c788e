"""Data-quality checks of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, NaNs (double columns only) and distinct values.

    NULLs and NaNs come from one pass over the table. Distinct values are counted
    from a scan of each column alone, so no row is copied once per column; they are
    exact, strings are compared exactly and NaN counts as one value.
    """
    aggs, distinct = [F.count(F.lit(1)).alias("_rows")], None
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        nan = F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.lit(False)
        aggs.append(F.count_if(nan).alias(f"x{i}"))
        values = df.select(c.alias("_value")).distinct().agg(F.count("_value").alias("distinct_values")).select(
            F.lit(f.name).alias("column_name"), "distinct_values")
        distinct = values if distinct is None else distinct.unionByName(values)
    stacked = ", ".join(f"'{f.name}', n{i}, x{i}" for i, f in enumerate(df.schema.fields))
    counted = df.agg(*aggs).select(
        F.col("_rows").alias("rows"), F.expr(f"stack({len(df.schema.fields)}, {stacked}) AS (column_name, nulls, nans)"))
    return counted.join(distinct, "column_name").select("column_name", "rows", "nulls", "nans", "distinct_values")

"""An anomaly model for rows that are unusual in combination, though each value alone looks normal.

Every value is replaced by its normal score, the standard normal quantile of its
rank in the history, so neither units nor single extreme rows matter. The joint
score is the squared Mahalanobis distance of a row's normal scores under the
correlations seen in the history.

Ranks come from a table of distinct values with their counts. It is range
partitioned, so each task counts within its own range and adds the totals of the
ranges before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcraft.functions import normal
from lendcraft.sources.publish import publish_parquet


def _usable(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def _field_values(df: DataFrame, fields: list[str]) -> DataFrame:
    """One row per field and value that is neither NULL nor NaN."""
    values = F.array(*(F.struct(F.lit(f).alias("field"), _usable(F.col(f).cast("double")).alias("value")) for f in fields))
    return df.select(F.inline(values)).where("value is not null")


@dataclass(frozen=True)
class JointModel:
    """What history says about the fields: value counts in ranges, and how normal scores go together.

    ``precision`` is the inverse of their correlation matrix; None if a field is constant or
    follows from the others, in which case no row gets a score.
    """

    fields: list[str]
    counts: DataFrame
    ranges: DataFrame
    rows: int
    precision: np.ndarray | None

    def normal_scores(self, asked: DataFrame | None = None) -> DataFrame:
        """``field``, ``value`` and ``z`` of the asked values, or of all values in the history."""
        rows = self.counts.select("field", "part", "value", "n", F.lit(asked is None).alias("asked"))
        if asked is not None:
            within = (F.col("value") <= F.col("highest")) & F.coalesce(F.col("value") > F.col("above"), F.lit(True))
            placed = asked.distinct().join(F.broadcast(self.ranges.withColumnRenamed("field", "_field")), (F.col("field") == F.col("_field")) & within)
            rows = rows.union(placed.select("field", "part", "value", F.lit(0).cast("long"), F.lit(True)))
        in_order = Window.partitionBy("field", "part").orderBy("value")
        up_to = F.sum("n").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        equal = F.sum("n").over(in_order.rangeBetween(Window.currentRow, Window.currentRow))
        ranked = rows.select("field", "part", "value", "asked", (up_to - equal).alias("below"), equal.alias("equal"))
        share = (F.lit(0.5) + F.col("before") + F.col("below") + F.col("equal") / 2) / F.lit(self.rows + 1)
        return ranked.where("asked").join(F.broadcast(self.ranges), ["field", "part"]).select("field", "value", normal.quantile(share).alias("z"))

    def with_scores(self, df: DataFrame, scores: DataFrame) -> DataFrame:
        """``df`` with a column ``z_<field>`` for each field."""
        for field in self.fields:
            own = scores.where(F.col("field") == field).select(F.col("value").alias("_value"), F.col("z").alias(f"z_{field}"))
            df = df.join(own, _usable(F.col(field).cast("double")) == F.col("_value"), "left").drop("_value")
        return df

    def joint_score(self, df: DataFrame, out: str = "joint_score") -> DataFrame:
        """``df`` with its distance from what the history leads to expect; NULL if a field is NULL or NaN."""
        if self.precision is None:
            return df.withColumn(out, F.lit(None).cast("double"))
        scored = self.with_scores(df, self.normal_scores(_field_values(df, self.fields)))
        z = [F.col(f"z_{field}") for field in self.fields]
        terms = [F.lit(float(w)) * z[i] * z[j] for (i, j), w in np.ndenumerate(self.precision)]
        return scored.select(*df.columns, sum(terms[1:], terms[0]).alias(out))


def fit_joint_model(history: DataFrame, fields: list[str], folder: str) -> JointModel:
    """Learn value ranks and correlations from the rows whose fields are all present; its tables go to ``folder``."""
    complete = history.select(*fields).dropna()
    counted = _field_values(complete, fields).groupBy("field", "value").agg(F.count("*").alias("n"))
    counts = publish_parquet(
        counted.repartitionByRange("field", "value").withColumn("part", F.spark_partition_id()), f"{folder}/value_counts")
    in_order = Window.partitionBy("field").orderBy("part")
    totals = counts.groupBy("field", "part").agg(F.sum("n").alias("n"), F.max("value").alias("highest"))
    # values above all of the history belong to the last range
    ranges = publish_parquet(totals.select(
        "field", "part", (F.sum("n").over(in_order) - F.col("n")).alias("before"), F.lag("highest").over(in_order).alias("above"),
        F.when(F.lead("part").over(in_order).isNull(), F.lit(float("inf"))).otherwise(F.col("highest")).alias("highest"),
    ), f"{folder}/value_ranges")
    rows = complete.count()
    model = JointModel(fields, counts, ranges, rows, None)
    if not rows:
        return model
    scored = model.with_scores(complete, model.normal_scores())
    pairs = [(i, j) for i in range(len(fields)) for j in range(i + 1)]
    means = scored.agg(*(F.avg(F.col(f"z_{fields[i]}") * F.col(f"z_{fields[j]}")) for i, j in pairs)).first()
    together = np.zeros((len(fields), len(fields)))
    for (i, j), mean in zip(pairs, means, strict=True):
        together[i, j] = together[j, i] = mean
    if np.linalg.cond(together) > 1e12:
        return model
    return JointModel(fields, counts, ranges, rows, np.linalg.inv(together))

"""Many ridge logistic regressions fitted together, with one pass over the data per step.

All models share their rows and differ in the groups of rows they learn from and in
their penalty: the folds of a cross-validation, or all quarters before a given one.
Each Newton step needs only the normal equations of every model. A task adds them up
over its rows in one matrix product per model, Spark sums them over the tasks, and
the driver solves systems as small as the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcraft.functions import scoring

MAX_STEPS, TOLERANCE = 30, 1e-8


@dataclass(frozen=True)
class Task:
    """A model to fit: the groups that it learns from and its penalty."""

    groups: frozenset[int]
    penalty: float


def _sums(rows: DataFrame, add_up, entries: int) -> np.ndarray:
    """Entry-wise sums of the arrays that ``add_up`` returns for each batch of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(entries)
        for batch in batches:
            total += add_up(batch)
        yield pa.RecordBatch.from_pydict({"entry": np.arange(entries), "value": total})

    out = np.zeros(entries)
    for entry, value in rows.mapInArrow(run, "entry long, value double").groupBy("entry").agg(F.sum("value")).collect():
        out[entry] = value
    return out


def fit_many(rows: DataFrame, features: list[str], tasks: list[Task], label: str = "label", group: str = "group") -> list[dict[str, float]]:
    """Coefficients of each task on the raw features, with ``intercept``.

    Minimizes mean log-loss + penalty / 2 x sum((coefficient x the feature's standard
    deviation in the task's rows)^2). ``rows`` should be cached; ``group`` numbers its
    rows from 0. Features that are constant in a task's rows get 0, as do all features
    of a task without rows.
    """
    data = rows.select(*(F.col(f).cast("double") for f in features), F.col(label).cast("double").alias("_label"), F.col(group).cast("int").alias("_group"))
    moments = data.groupBy("_group").agg(F.count("*"), *(F.sum(f) for f in features), *(F.sum(F.col(f) * F.col(f)) for f in features)).collect()
    width, size = len(features), 1 + max((m[0] for m in moments), default=0)
    counts, sums, squares = np.zeros(size), np.zeros((size, width)), np.zeros((size, width))
    for g, n, *values in moments:
        counts[g], sums[g], squares[g] = n, values[:width], values[width:]
    learns = np.array([[g in task.groups for g in range(size)] for task in tasks])
    n = learns @ counts
    shared = np.maximum(n, 1)[:, None]
    mean, scale = sums.sum(0) / max(counts.sum(), 1), np.zeros(width)
    scale = np.sqrt(np.maximum(squares.sum(0) / max(counts.sum(), 1) - mean**2, 0))
    scale[scale <= 1e-12 * (1 + np.abs(mean))] = 1.0
    own = np.sqrt(np.maximum(learns @ squares / shared - (learns @ sums / shared) ** 2, 0)) / scale
    constant = np.c_[np.zeros(len(tasks), bool), own < 1e-7]
    ridge = np.c_[np.zeros(len(tasks)), own**2] * np.array([task.penalty for task in tasks])[:, None]
    weights = np.zeros((len(tasks), width + 1))
    wide = width + 1

    for _ in range(MAX_STEPS):
        def equations(batch: pa.RecordBatch, weights=weights) -> np.ndarray:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(width + 2)]
            x = np.c_[np.ones(len(batch)), (np.stack(columns[:width], 1) - mean) / scale]
            y, groups = columns[-2:]
            out = np.zeros((len(tasks), wide + 1, wide))
            for i, w in enumerate(weights):
                used = learns[i][groups]
                z = x[used]
                p = 1 / (1 + np.exp(-np.clip(z @ w, -700, 700)))
                out[i, 0], out[i, 1:] = z.T @ (p - y[used]), (z * (p * (1 - p))[:, None]).T @ z
            return out.ravel()

        total = _sums(data, equations, len(tasks) * (wide + 1) * wide).reshape(len(tasks), wide + 1, wide)
        steps = np.zeros_like(weights)
        for i, (slope, *curve) in enumerate(total):
            used = ~constant[i]
            left = np.array(curve) / shared[i] + np.diag(ridge[i])
            right = slope / shared[i] + ridge[i] * weights[i]
            steps[i, used] = np.linalg.lstsq(left[np.ix_(used, used)], right[used], rcond=1e-12)[0]
        weights = weights - steps
        if np.abs(steps).max(initial=0) < TOLERANCE:
            break
    raw = weights[:, 1:] / scale
    starts = weights[:, 0] - raw @ mean
    return [{scoring.INTERCEPT: float(b), **dict(zip(features, map(float, w), strict=True))} for b, w in zip(starts, raw, strict=True)]


def areas(scored: DataFrame, keys: list[str], score: str = "score", label: str = "label", digits: int = 4) -> DataFrame:
    """Area under the ROC curve per ``keys``; ties count one half, and it is NULL with one label only.

    Scores are rounded to ``digits`` decimals and counted, so no task sorts more than
    the distinct rounded scores of one curve.
    """
    at = scored.groupBy(*keys, F.round(score, digits).alias("_at")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    below = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_pos") * (F.coalesce(F.sum("_neg").over(below), F.lit(0)) + F.col("_neg") / 2)
    pairs = F.sum("_pos").cast("double") * F.sum("_neg")
    return at.withColumn("_won", won).groupBy(*keys).agg(F.when(pairs > 0, F.sum("_won") / pairs).alias("auc"))


def score_by_group(models: dict[int, dict[str, float]], features: list[str], group: str = "group") -> Column:
    """The linear score of each row under the model for its group; NULL for groups without one."""
    score = F.lit(None).cast("double")
    for number, coefs in models.items():
        score = F.when(F.col(group) == number, scoring.linear_score(coefs, features)).otherwise(score)
    return score

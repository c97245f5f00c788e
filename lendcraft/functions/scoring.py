"""Scoring with a stored logistic model.

A stored model is a table of ``(model_id, feature, coefficient)`` rows, one per
feature plus ``intercept``, on the raw feature scale. Scoring is the closed form
``1 / (1 + exp(-(b + w . x)))`` written as a native expression, so it runs
inside whole-stage code generation and needs no model object on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft import schemas

INTERCEPT = "intercept"


def load_coefficients(
    coefficients: DataFrame, model_id: str | None = None
) -> dict[str, float]:
    """Coefficients of one stored model as ``{feature: coefficient}``.

    With no ``model_id`` the table must hold exactly one model.
    """
    rows = coefficients
    if model_id is not None:
        rows = rows.where(F.col("model_id") == model_id)
    ids = rows.select("model_id").distinct().limit(2).collect()
    if len(ids) != 1:
        raise ValueError("expected exactly one stored model")
    # one row per feature at most
    rows = rows.where(F.col("feature").isin([INTERCEPT, *schemas.FEATURES])).select("feature", "coefficient").distinct().collect()
    coefs = {r["feature"]: float(r["coefficient"]) for r in rows}
    if INTERCEPT not in coefs:
        raise ValueError("stored model has no intercept")
    return coefs


def linear_score(coefs: dict[str, float], features: list[str] | None = None) -> Column:
    names = features or schemas.FEATURES
    missing = [f for f in names if f not in coefs]
    if missing:
        raise ValueError(f"stored model has no coefficient for {', '.join(missing)}")
    expr = F.lit(coefs[INTERCEPT])
    for name in names:
        expr = expr + F.lit(coefs[name]) * F.col(name).cast("double")
    return expr


def probability(coefs: dict[str, float], features: list[str] | None = None) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(coefs, features)))


def probability_band(p: Column) -> Column:
    """0.1-wide band of a probability; p = 1 falls in band 0.9."""
    return F.least(F.floor(p * 10), F.lit(9)).cast("double") / F.lit(10.0)


def all_features_present(features: list[str] | None = None) -> Column:
    """No feature is NULL or NaN."""
    cond = F.lit(True)
    for name in features or schemas.FEATURES:
        c = F.col(name)
        ok = c.isNotNull()
        if name in schemas.DOUBLE_FEATURES:
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond

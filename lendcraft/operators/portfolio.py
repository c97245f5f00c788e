"""Simulated losses of a loan book whose defaults come together.

One factor moves the whole book: in a bad scenario every loan is likelier to
default. Given that factor, loans default independently, so the defaults among
loans of about equal size and risk follow a binomial distribution. The book is
therefore reduced to a table of such groups, and the work of a scenario doesn't
grow with the number of loans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.functions import normal

#: Loans in a group differ by at most 2% in exposure and by 0.05 in the normal quantile of their default probability.
EXPOSURE_STEP, THRESHOLD_STEP = 0.02, 0.05
#: Quantiles beyond this count as this; one in 10^15 is below it.
FARTHEST = 8.0
#: Stands for the quantile of loans that always default.
CERTAIN = 1000.0


def risk_groups(loans: DataFrame) -> DataFrame:
    """Groups of loans of about equal ``exposure`` and ``Default_Probability``.

    ``threshold`` is NULL for loans that never default. There are at most about
    350,000 groups, whatever the number of loans. All sums are of whole numbers,
    so they are the same in every run.
    """
    p = F.col("Default_Probability")
    threshold = F.when(p >= 1, CERTAIN).otherwise(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), normal.quantile(p))))
    placed = loans.where("exposure > 0").select("exposure", F.when(p > 0, threshold).alias("threshold"))
    return placed.groupBy(
        F.floor(F.log("exposure") / EXPOSURE_STEP).alias("size"), F.floor(F.col("threshold") / THRESHOLD_STEP).alias("risk")
    ).agg(
        F.count("*").alias("loans"), F.sum("exposure").alias("exposure"),
        F.sum(F.round(F.col("threshold") * 1e6).cast("long")).alias("millionths"),
    ).select("size", "risk", "loans", "exposure", (F.col("millionths") / F.col("loans") / 1e6).alias("threshold"))


def simulate_losses(spark: SparkSession, groups: pa.Table, correlation: float, scenarios: int, seed: int) -> DataFrame:
    """The ``loss`` of each ``scenario``.

    The common factor takes evenly spaced quantiles instead of random ones, which
    makes the distribution of losses more exact. A scenario has its own random numbers, so
    a repeated task gives the same losses.
    """
    ordered = groups.filter(pa.compute.is_valid(groups["threshold"])).sort_by([("size", "ascending"), ("risk", "ascending")])
    loans, threshold = ordered["loans"].to_numpy(), ordered["threshold"].to_numpy()
    exposure = ordered["exposure"].to_numpy() / np.maximum(loans, 1)
    grid = np.linspace(-10, 10, 16_001)
    below = np.array([NormalDist().cdf(x) for x in grid])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            losses = []
            for scenario in batch.column("scenario").to_pylist():
                factor = NormalDist().inv_cdf((scenario + 0.5) / scenarios)
                chance = np.interp((threshold - math.sqrt(correlation) * factor) / math.sqrt(1 - correlation), grid, below)
                losses.append(float(np.random.default_rng([seed, scenario]).binomial(loans, chance) @ exposure))
            yield pa.RecordBatch.from_arrays([batch.column("scenario"), pa.array(losses, pa.float64())], ["scenario", "loss"])

    return spark.range(scenarios).withColumnRenamed("id", "scenario").mapInArrow(run, "scenario long, loss double")


def loss_quantiles(
    loans: DataFrame, levels: list[float], correlation: float = 0.15, scenarios: int = 40_000, seed: int = 7
) -> DataFrame:
    """``loss`` and its share of the whole exposure at each level; both 0 for an empty book.

    ``loans`` has columns exposure (whole numbers) and Default_Probability. With 40,000
    scenarios the 99% quantile stays within the true 98.75% and 99.25% quantiles.
    """
    spark = loans.sparkSession
    groups = risk_groups(loans).toArrow()
    total = float(pa.compute.sum(groups["exposure"]).as_py() or 0)
    found = simulate_losses(spark, groups, correlation, scenarios, seed).agg(F.percentile("loss", F.array(*map(F.lit, levels))).alias("losses"))
    level = F.array(*map(F.lit, levels))[F.col("at")]
    return found.select(F.posexplode("losses").alias("at", "loss")).select(
        level.alias("level"), "loss", (F.col("loss") / F.lit(total) if total else F.lit(0.0)).alias("loss_share"))

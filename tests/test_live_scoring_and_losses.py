"""Scores of streamed applications and simulated losses of the loan book against plain Python."""

import math
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import normal
from lendcraft.operators import fraud, portfolio
from lendcraft.plans import credit_risk
from lendcraft.streaming import risk as risk_streams


def expected_scores(spark, root):
    coefs = credit_risk.stored_model(spark, root)
    latest = {}
    for loan in spark.read.parquet(f"{root}/loan_applications.parquet").collect():
        order = (loan.Submitted_At, loan.Application_Key)
        if loan.Loan_ID and (loan.Loan_ID not in latest or order > latest[loan.Loan_ID][0]):
            latest[loan.Loan_ID] = order, loan
    messages = spark.read.parquet(f"{root}/application_messages.parquet")
    scores = {}
    for row in fraud.parse_messages(messages, ["seq"], risk_streams.HISTORY_FIELDS).where("Loan_ID is not null").collect():
        loan = latest.get(row.Loan_ID, (None, None))[1]
        values = [row[f] if f in row and row[f] is not None else loan and loan[f] for f in schemas.FEATURES]
        missing = any(v is None or math.isnan(v) for v in values)
        x = None if missing else coefs["intercept"] + sum(coefs[f] * v for f, v in zip(schemas.FEATURES, values))
        scores[row.seq] = row.Loan_ID, None if missing else 1 / (1 + math.exp(min(-x, 700)))
    return scores


@pytest.mark.parametrize("scale", ["root", "odd_root"])
def test_live_scores_equal_plain_python(spark, request, scale):
    root = request.getfixturevalue(scale)
    expected = expected_scores(spark, root)
    found = risk_streams.live_risk_scoring(spark, root).collect()
    assert len(found) == len(expected) and any(r.Default_Probability is not None for r in found)
    for row in found:
        loan_id, p = expected[row.seq]
        assert row.Loan_ID == loan_id
        assert row.Default_Probability == (p if p is None else pytest.approx(p, rel=1e-9, abs=1e-300))
        assert row.Risk_Flag == (None if p is None else float(p > 0.5))


def test_a_restart_scores_only_new_messages(spark, odd_root, tmp_path):
    source, out = tmp_path / "tables", str(tmp_path / "out")
    (source / "application_messages.parquet").mkdir(parents=True)
    for name in ("loan_applications", "risk_coefficients"):
        shutil.copy(f"{odd_root}/{name}.parquet", source)
    messages = spark.read.parquet(f"{odd_root}/application_messages.parquet")
    assert risk_streams.live_risk_scoring(spark, str(source), out).count() == 0
    for part in (0, 1):
        messages.where(F.col("seq") % 2 == part).coalesce(2).write.mode("append").parquet(str(source / "application_messages.parquet"))
        found = risk_streams.live_risk_scoring(spark, str(source), out, max_files_per_trigger=1)
    assert sorted(found.collect()) == sorted(risk_streams.live_risk_scoring(spark, odd_root).collect())


def simulated(exposure, p, scenarios, seed=1):
    """Losses by drawing one number per loan and scenario."""
    rng = np.random.default_rng(seed)
    draws = [
        (math.sqrt(0.15) * rng.standard_normal((1000, 1)) + math.sqrt(0.85) * rng.standard_normal((1000, len(p))) < p) @ exposure
        for _ in range(scenarios // 1000)]
    return np.concatenate(draws)


def assert_within_bounds(rows, losses, total):
    assert [r.level for r in rows] == credit_risk.LOSS_LEVELS
    for row in rows:
        d = (1 - row.level) / 4
        low, high = np.quantile(losses, [row.level - d, row.level + d])
        assert low <= row.loss <= high
        assert row.loss_share == pytest.approx(row.loss / total)


def test_losses_of_the_loan_book(spark, odd_root):
    loans = credit_risk.expected_credit_loss(spark, odd_root).withColumn("t", normal.quantile(F.col("Default_Probability"))).toPandas()
    losses = simulated(loans.exposure.to_numpy(float), loans.t.to_numpy(float), 100_000)
    rows = credit_risk.portfolio_loss_distribution(spark, odd_root).collect()
    assert_within_bounds(rows, losses, loans.exposure.sum())
    assert rows == credit_risk.portfolio_loss_distribution(spark, odd_root).collect()


def test_losses_of_small_books(spark):
    """Invented books: certain and impossible defaults, one dominant loan, and none at all."""
    def found(rows):
        book = spark.createDataFrame(rows, "exposure long, Default_Probability double")
        return [(r.loss, r.loss_share) for r in portfolio.loss_quantiles(book, credit_risk.LOSS_LEVELS, scenarios=2000).collect()]

    assert found([]) == found([(0, 0.5)]) == [(0, 0)] * 3
    assert found([(300, 1.0), (100, 0.0)]) == [(300, 0.75)] * 3
    assert found([(1000, 0.2), (10, 0.0)]) == [(0, 0), (1000, 1000 / 1010), (1000, 1000 / 1010)]

"""Jointly fitted models and common patterns against plain Python."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.operators import logistic, risk
from lendcraft.plans import credit_risk, fraud


def newton(x, y, penalty):
    """Ridge logistic regression on the raw features, by Newton steps on standardized ones."""
    mean, scale = x.mean(0), x.std(0)
    z = np.c_[np.ones(len(x)), (x - mean) / scale]
    w, ridge = np.zeros(z.shape[1]), penalty * np.r_[0, np.ones(x.shape[1])]
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z.T * (p * (1 - p))) @ z / len(x) + np.diag(ridge), z.T @ (p - y) / len(x) + ridge * w)
    return np.r_[w[0] - (w[1:] / scale) @ mean, w[1:] / scale]


def auc(scores, labels):
    won = [(a > b) + (a == b) / 2 for a, x in zip(scores, labels) if x for b, y in zip(scores, labels) if not y]
    return sum(won) / len(won) if won else None


def test_models_fitted_together_equal_single_fits(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 2)) * [1, 1000] + [0, 5e4]
    y = (rng.random(900) < 1 / (1 + np.exp(-x[:, 0] - (x[:, 1] - 5e4) / 800))).astype(int)
    groups = np.arange(900) % 3
    rows = spark.createDataFrame([(float(a), float(b), int(c), int(g), 7.0) for (a, b), c, g in zip(x, y, groups)], "a double, b double, label int, group int, same double")
    tasks = [logistic.Task(frozenset(g), p) for g, p in [({0, 1}, 0.0), ({0, 1, 2}, 0.1), ({2}, 1.0), (set(), 1.0)]]
    *found, empty = logistic.fit_many(rows, ["a", "same", "b"], tasks)
    for task, coefs in zip(tasks, found):
        used = np.isin(groups, list(task.groups))
        assert [coefs[k] for k in ("intercept", "a", "b")] == pytest.approx(newton(x[used], y[used], task.penalty), rel=1e-6)
        assert coefs["same"] == 0
    assert set(empty.values()) == {0.0}


def test_areas_count_ties_half(spark):
    rows = [(0, 0.1, 0), (0, 0.1, 1), (0, 0.5, 1), (0, 0.3, 0), (0, 0.1, 0), (1, 1.0, 1), (1, 2.0, 1)]
    found = {r.k: r.auc for r in logistic.areas(spark.createDataFrame(rows, "k int, score double, label int"), ["k"]).collect()}
    assert found == {0: auc([0.1, 0.1, 0.5, 0.3, 0.1], [0, 1, 1, 0, 0]), 1: None}


def test_backtest_equals_single_quarters(spark, root, tmp_path):
    found = {r.quarter: r for r in credit_risk.risk_model_backtest(spark, root, out=str(tmp_path)).collect()}
    loans = spark.read.parquet(f"{root}/loan_applications.parquet").dropDuplicates(["Application_Key"])
    rows = risk.label_rejections(risk.drop_incomplete(loans)).withColumn("quarter", F.to_date(F.date_trunc("quarter", "Submitted_At"))).collect()
    quarters = sorted({r.quarter for r in rows})
    assert sorted(found) == quarters[1:]
    x, y = np.array([[r[f] for f in schemas.FEATURES] for r in rows], float), np.array([r.label for r in rows])
    at = np.array([r.quarter for r in rows])
    stored = credit_risk.stored_model(spark, root)
    for quarter in (quarters[1], quarters[-1]):
        row, before, now = found[quarter], at < quarter, at == quarter
        assert (row.training_rows, row.test_rows) == (before.sum(), now.sum())
        w = newton(x[before], y[before], 0.01)
        assert row.refit_auc == pytest.approx(auc(w[0] + x[now] @ w[1:], y[now]), rel=0.002)
        assert row.stored_auc == pytest.approx(auc(x[now] @ [stored[f] for f in schemas.FEATURES], y[now]), rel=0.002)
        assert row.promote == (row.refit_auc > row.stored_auc)


def test_tuning_selects_one_penalty(spark, odd_root):
    rows = credit_risk.risk_model_tuning(spark, odd_root).collect()
    assert [r.penalty for r in rows] == credit_risk.PENALTIES
    assert [r.selected for r in rows].count(True) == 1
    assert max(r.mean_auc for r in rows) == next(r.mean_auc for r in rows if r.selected)


def test_patterns_equal_brute_force(spark, odd_root):
    found = {r.pattern: (r.applications, r.frauds, r.lift) for r in fraud.fraud_patterns(spark, odd_root).collect()}
    borrowers = {r.Borrower_ID: r for r in spark.read.parquet(f"{odd_root}/borrowers.parquet").collect()}
    loans = {r.Application_Key: r for r in spark.read.parquet(f"{odd_root}/loan_applications.parquet").collect()}
    flags = {r.Application_Key: r.Fraud_Flag == "Fraud" for r in fraud.curated_fraud_features(spark, odd_root).collect()}
    counts, frauds = Counter(), Counter()
    for key, bad in flags.items():
        loan = loans[key].asDict() | {k: v for k, v in (borrowers[loans[key].Borrower_ID].asDict() if loans[key].Borrower_ID in borrowers else {}).items() if k in ("Customer_Segment", "City")}
        traits = [f"{t}={str(loan[t]).strip(' ').lower()}" for t in fraud.PATTERN_TRAITS if loan.get(t) is not None]
        for size in range(1, len(traits) + 1):
            for pattern in itertools.combinations(traits, size):
                counts[";".join(pattern)] += 1
                frauds[";".join(pattern)] += bad
    share = sum(flags.values()) / len(flags)
    expected = {p: (n, frauds[p], frauds[p] / n / share) for p, n in counts.items() if 100 * n >= len(flags)}
    assert set(found) == set(expected) and len(found) > 500
    for pattern, values in expected.items():
        assert found[pattern] == pytest.approx(values)


def test_patterns_of_missing_and_rarely_paired_values(spark):
    # b and c are common with every a, but some of their pairs are not
    values = [("x" if i % 2 else "y", str(i % 3) if i % 7 else None, str((i % 3 + (i % 11 == 0)) % 3), None, i % 5 == 0) for i in range(120)]
    rows = spark.createDataFrame(values, "a string, b string, c string, d string, bad boolean")
    found = {r.pattern: (r.rows, r.hits) for r in fraud.common_patterns(rows, ["a", "b", "c", "d"], "bad", 0.1).collect()}
    counts, hits = Counter(), Counter()
    for *traits, bad in values:
        held = [f"{t}={v}" for t, v in zip("abcd", traits, strict=True) if v is not None]
        for size in range(1, len(held) + 1):
            for pattern in itertools.combinations(held, size):
                counts[";".join(pattern)] += 1
                hits[";".join(pattern)] += bad
    assert found == {p: (n, hits[p]) for p, n in counts.items() if n >= 12}
    assert len(found) < len(counts)
    pairs = fraud._common_pairs(rows, ["a", "b", "c"], F.lit(12))
    assert sum(map(len, pairs.values())) == sum(p.count(";") == 1 for p in found)
    assert fraud.common_patterns(rows.limit(0), ["a", "b", "c", "d"], "bad").isEmpty()


def test_patterns_join_borrowers_once(spark, odd_root):
    # what the patterns are counted from is written once, not joined again for each count
    plan = fraud.fraud_patterns(spark, odd_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Borrower_ID" not in plan

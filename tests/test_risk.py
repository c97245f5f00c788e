import hashlib

import numpy as np
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.operators import risk
from lendcraft.plans import credit_risk


def _is_train(key: int) -> bool:
    return hashlib.md5(f"42:{key}".encode()).hexdigest()[:4] < "cccd"


def newton_fit(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    """Exact unpenalized logistic regression by Newton's method on standardized columns."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.hstack([np.ones((len(x), 1)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        grad = z.T @ (y - p)
        hess = (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(hess, grad)
        w += step
        if np.abs(step).max() < 1e-12:
            break
    coef = w[1:] / sd
    return np.concatenate([[w[0] - (coef * mu).sum()], coef])


def test_fit_matches_newton(spark, root):
    rows = credit_risk.training_split(spark, root)
    train = rows.where(F.col("split") == "train").select(*schemas.FEATURES, "label").toPandas()
    x, y = train[schemas.FEATURES].to_numpy(dtype=float), train["label"].to_numpy(dtype=float)
    exact = newton_fit(x, y)
    model = credit_risk.fit(rows)
    got = np.array([c for _, c in risk.coefficients(model)])
    test = rows.where(F.col("split") == "test").select("Application_Key", *schemas.FEATURES).toPandas()
    xt = np.hstack([np.ones((len(test), 1)), test[schemas.FEATURES].to_numpy(dtype=float)])
    p_exact = 1 / (1 + np.exp(-xt @ exact))
    scored = risk.score_risk(model, rows.where(F.col("split") == "test")).select(
        "Application_Key", "Default_Probability"
    ).toPandas().set_index("Application_Key").loc[test["Application_Key"]]
    assert np.abs(scored["Default_Probability"].to_numpy() - p_exact).max() < 1e-8
    assert np.allclose(got, exact, rtol=1e-6, atol=1e-6)


def brute_auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 600)
    scores = np.round(rng.random(600) * 0.5 + labels * 0.3, 2)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "Default_Probability double, label int")
    assert abs(risk.test_auc(df) - brute_auc(scores, labels)) < 0.01
    assert risk.test_auc(df.where(F.col("label") == 1)) is None


def test_stored_model_scores_closed_form(spark, root):
    coefs = credit_risk.stored_model(spark, root)
    scored = credit_risk.stored_model_scores(spark, root).select(*schemas.FEATURES, "Default_Probability").limit(50).collect()
    for r in scored:
        lin = coefs["intercept"] + sum(coefs[f] * float(r[f]) for f in schemas.FEATURES)
        assert abs(r["Default_Probability"] - 1 / (1 + np.exp(-lin))) < 1e-12


def test_refit_with_repayment_history_matches_newton(spark, root):
    from collections import defaultdict

    from lendcraft.sources import tables

    history = defaultdict(lambda: [0, 0, 0])
    for r in tables.read_table(spark, root, "repayments").select(
            "payment_id", "Application_Key", "status", "amount_paid").distinct().collect():
        h = history[r["Application_Key"]]
        h[0] += 1
        h[1] += (r["status"] or "").strip().lower() == "missed"
        h[2] += r["amount_paid"] or 0
    rows = credit_risk.training_split(spark, root).select("Application_Key", *schemas.FEATURES, "label", "split")
    data = rows.toPandas()
    extra = np.array([history.get(k, [0, 0, 0]) for k in data["Application_Key"]], dtype=float)
    x = np.hstack([data[schemas.FEATURES].to_numpy(dtype=float), extra])
    train = (data["split"] == "train").to_numpy()
    exact = newton_fit(x[train], data["label"].to_numpy(dtype=float)[train])
    p_exact = 1 / (1 + np.exp(-(np.hstack([np.ones((len(x), 1)), x]) @ exact)))
    expected = dict(zip(data["Application_Key"][~train], p_exact[~train]))
    got = {r[0]: r[1] for r in credit_risk.risk_model_with_repayment_features(spark, root).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-6


def test_published_scores_agree_with_full_book(spark, root):
    rows = credit_risk.training_split(spark, root)
    test_keys = {r[0] for r in rows.where(F.col("split") == "test").select("Application_Key").collect()}
    published = {r["Application_Key"]: r for r in credit_risk.credit_risk_scoring(spark, root).collect()}
    book = {r["Application_Key"]: r for r in credit_risk.batch_risk_scoring_full_book(spark, root).collect()}
    assert set(published) == test_keys
    assert set(book) == {r[0] for r in rows.select("Application_Key").collect()}
    for key, r in published.items():
        assert abs(r["Default_Probability"] - book[key]["Default_Probability"]) < 1e-9
        assert r["Risk_Flag"] == book[key]["Risk_Flag"] == (1.0 if r["Default_Probability"] > 0.5 else 0.0)
        assert book[key]["split"] == "test"


def test_evaluation_counts_and_auc_match_brute_force(spark, root):
    rows = credit_risk.training_split(spark, root)
    split_counts = dict(rows.groupBy("split").count().collect())
    got = credit_risk.risk_model_evaluation(spark, root).first()
    assert (got["training_rows"], got["test_rows"]) == (split_counts["train"], split_counts["test"])
    scored = risk.score_risk(credit_risk.fit(rows), rows.where(F.col("split") == "test")).select(
        "label", "Default_Probability").collect()
    pos = [r[1] for r in scored if r[0] == 1]
    neg = [r[1] for r in scored if r[0] == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(got["test_auc"] - wins / (len(pos) * len(neg))) < 1e-9

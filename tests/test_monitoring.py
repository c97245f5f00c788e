"""Anomaly, survival, calibration, theme and summary jobs against plain Python. Invented rows are marked as such."""

import bisect
import datetime as dt
import json
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from lendcraft.functions import normal, scoring
from lendcraft.operators import anomaly, themes, windows
from lendcraft.plans import credit_risk, reports
from lendcraft.streaming import fraud as streams

FIELDS = streams.ANOMALY_FIELDS


def test_normal_quantiles(spark):
    ps = [1e-300, 1e-12, 0.001, 0.0749, 0.3, 0.5, 0.925, 0.9251, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in [*ps, 0.0, 1.0]], "p double").select(normal.quantile(F.col("p")))
    found = [r[0] for r in df.collect()]
    assert found[:-2] == pytest.approx([statistics.NormalDist().inv_cdf(p) for p in ps], rel=1e-12)
    assert found[-2:] == [None, None]


@pytest.fixture(params=["root", "odd_root"])
def any_root(request):
    return request.getfixturevalue(request.param)


def test_joint_scores_equal_plain_python(spark, any_root):
    loans = {r.Application_Key: [r[f] for f in FIELDS] for r in spark.read.parquet(f"{any_root}/loan_applications.parquet").collect()}
    history = np.array([v for v in loans.values() if all(x is not None and not math.isnan(x) for x in v)], float)
    columns, n = [sorted(c) for c in history.T], len(history)

    def scores(values):
        ranks = [(bisect.bisect_left(c, v), bisect.bisect_right(c, v)) for c, v in zip(columns, values)]
        return np.array([statistics.NormalDist().inv_cdf((0.5 + (a + b) / 2) / (n + 1)) for a, b in ranks])

    z = np.array([scores(row) for row in history])
    inverse = np.linalg.inv(z.T @ z / n)
    alerts = {r.seq: r for r in streams.fraud.alerts_from_messages(spark.read.parquet(f"{any_root}/application_messages.parquet"), ["seq"]).collect()}
    found = streams.unusual_application_combinations(spark, any_root).collect()
    assert sorted(r.seq for r in found) == sorted(alerts)
    for row in found:
        values = [alerts[row.seq][f] for f in FIELDS]
        if any(v is None or math.isnan(v) for v in values):
            assert row.joint_score is None and not row.is_anomaly
        else:
            one = scores(values)
            assert row.joint_score == pytest.approx(one @ inverse @ one, rel=1e-6)
            assert row.is_anomaly == (row.joint_score > 18.47)


def test_rows_odd_only_in_combination_stand_out(spark, tmp_path):
    """Invented rows: two fields rise together, and the planted row has one high and one low, neither extreme."""
    history = spark.range(2000).select(F.col("id").cast("double").alias("a"), (F.col("id") + F.col("id") % 7).cast("double").alias("b"))
    model = anomaly.fit_joint_model(history, ["a", "b"], str(tmp_path / "model"))
    asked = spark.createDataFrame([(1500.0, 1500.0), (1500.0, 500.0), (1e9, 1e9), (None, 1.0)], "a double, b double")
    usual, odd, beyond, unknown = (r.joint_score for r in model.joint_score(asked).orderBy(F.col("a").isNull(), "a", F.desc("b")).collect())
    assert usual < 5 and odd > 1000 and unknown is None and beyond < 100
    constant = anomaly.fit_joint_model(history.withColumn("b", F.lit(1)), ["a", "b"], str(tmp_path / "constant"))
    assert constant.joint_score(asked).where("joint_score is not null").isEmpty()


def test_earlier_matches_equal_brute_force(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(5)
    rows = [(int(i), "ab"[int(i) % 2], start + dt.timedelta(hours=int(rng.integers(0, 60 * 4)) * 6), bool(rng.integers(0, 2))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k string, at timestamp, bad boolean")
    for days in (1, 30):
        found = {r.id: (r.n, r.latest) for r in windows.matches_before(df, "k", "at", F.col("bad"), days, "n", "latest").collect()}
        span = dt.timedelta(days=days)
        for i, key, at, _ in rows:
            earlier = [t for _, k, t, bad in rows if bad and k == key and dt.timedelta(0) < at - t <= span]
            n, latest = found[i]
            assert n == len(earlier)
            assert (latest and latest.astimezone(dt.timezone.utc)) == max(earlier, default=None)


def test_reapplications_do_not_depend_on_batches(spark, tmp_path):
    """Invented messages arrive in one file, and again as four files in reverse order with a restart after each."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(8)
    rows = []
    for seq in range(300):
        body = json.dumps({"Loan_ID": ["A", "a", "B", "", None][seq % 5], "CIBIL_Score": str(rng.choice([500, 700])), "n": seq // 2 if seq % 7 else 0})
        rows.append((seq, 0, start + dt.timedelta(hours=int(rng.integers(0, 2400))), bytearray(body.encode())))
    messages = spark.createDataFrame(rows, "seq long, partition_id int, enqueued_at timestamp, body binary").cache()
    messages.coalesce(1).write.parquet(str(tmp_path / "once" / "application_messages.parquet"))
    whole = sorted(tuple(r) for r in streams.reapplications_after_fraud_verdict(spark, str(tmp_path / "once")).collect())

    first = {}
    for seq, _, at, body in reversed(rows):
        first[bytes(body)] = (seq, json.loads(body)["Loan_ID"], at, json.loads(body)["CIBIL_Score"] == "500")
    expected = {}
    for seq, loan, at, _ in first.values():
        earlier = [t for _, other, t, bad in first.values() if bad and other == loan and dt.timedelta(0) < at - t <= dt.timedelta(30)]
        if loan and earlier:
            expected[seq] = (loan, len(earlier), max(earlier))
    assert {r[0]: (r[1], r[4], r[5].astimezone(dt.timezone.utc)) for r in whole} == expected and len(expected) > 50

    for part in (3, 2, 1, 0):
        messages.where(F.col("seq") % 4 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "parts" / "application_messages.parquet"))
        found = streams.reapplications_after_fraud_verdict(spark, str(tmp_path / "parts"), out=str(tmp_path / "out"))
    assert sorted(tuple(r) for r in found.collect()) == whole


def pooled(points):
    """Isotonic fit of (score, label sum, rows) in order of score: pooled neighbours until means rise."""
    pools = []
    for score, labels, rows in points:
        pools.append([labels, rows, [score]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    return [(score, labels / rows) for labels, rows, scores in pools for score in scores]


def test_calibration_equals_pooled_neighbours(spark, any_root):
    coefs = credit_risk.stored_model(spark, any_root)
    score = F.round(scoring.linear_score(coefs), 9).alias("score")
    rows = credit_risk.training_split(spark, any_root).select("Application_Key", "label", "split", score).collect()
    groups = {}
    for r in rows:
        if r.split == "train":
            total, n = groups.get(r.score, (0, 0))
            groups[r.score] = (total + r.label, n + 1)
    fitted = pooled([(s, *groups[s]) for s in sorted(groups)])
    found = {r.Application_Key: r for r in credit_risk.calibrated_risk_scores(spark, any_root).collect()}
    test = {r.Application_Key: r.score for r in rows if r.split == "test"}
    assert set(found) == set(test)
    xs, ys = zip(*fitted)
    for key, s in test.items():
        assert found[key].Default_Probability == pytest.approx(1 / (1 + math.exp(-s)))
        assert found[key].Calibrated_Probability == pytest.approx(np.interp(s, xs, ys), abs=1e-9)


def test_rolling_summaries(spark, any_root, tmp_path):
    loans = {r.Application_Key: r for r in spark.read.parquet(f"{any_root}/loan_applications.parquet").collect()}.values()
    day = lambda r: r.Submitted_At.astimezone(dt.timezone.utc).date()
    found = {r.day: r for r in reports.rolling_activity_summary(spark, any_root, out=str(tmp_path)).collect()}
    first, last = min(map(day, loans)), max(map(day, loans))
    assert sorted(found) == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for end, row in found.items():
        inside = [r for r in loans if end - dt.timedelta(30) < day(r) <= end]
        borrowers = len({r.Borrower_ID for r in inside})
        amounts = sorted(r.Loan_Amount for r in inside if r.Loan_Amount is not None)
        assert row.applications == len(inside)
        assert abs(row.active_borrowers - borrowers) <= max(1, 0.05 * borrowers)
        if not amounts:
            assert row.median_amount is None
            continue
        middle, slack = math.ceil(len(amounts) / 2), max(1, 0.02 * len(amounts))
        places = bisect.bisect_left(amounts, row.median_amount) + 1, bisect.bisect_right(amounts, row.median_amount)
        assert places[0] <= places[1] and places[0] - slack <= middle <= places[1] + slack
    # a day loaded again replaces its own summary only
    again = spark.read.parquet(f"{any_root}/loan_applications.parquet").dropDuplicates(["Application_Key"]).where(F.to_date("Submitted_At") == F.lit(last))
    reports.summarize_days(again, f"{tmp_path}/days")
    combined = reports.combine_days(spark.read.schema(reports.SUMMARY_SCHEMA).parquet(f"{tmp_path}/days"))
    assert {r.day: r.applications for r in combined.collect()} == {d: r.applications for d, r in found.items()}


def test_planted_themes_are_recovered(spark):
    """Invented feedback about three subjects in changing words."""
    subjects = {"branch": "queue counter parking building", "app": "login screen update password", "rate": "interest percent quote monthly"}
    texts = []
    for subject, words in subjects.items():
        words = words.split()
        texts += [(subject, f"The {subject} {words[i % 4]} {words[(i // 4) % 4]} was {i % 5}") for i in range(80)]
    df = spark.createDataFrame(texts, "subject string, said string").withColumn("wording", themes.wording(F.col("said")))
    wordings = df.select("wording").distinct()
    model = themes.fit_themes(wordings, themes=3)
    shares = df.join(themes.assign_themes(model, wordings), "wording").groupBy("subject", "theme").count().collect()
    best = {subject: max((r["count"], r.theme) for r in shares if r.subject == subject) for subject in subjects}
    assert len({theme for _, theme in best.values()}) == 3
    assert all(n >= 76 for n, _ in best.values())
    again = themes.assign_themes(themes.fit_themes(wordings.orderBy(F.desc("wording")), themes=3), wordings)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, themes.assign_themes(model, wordings).collect()))


def test_first_missed_payment_on_odd_rows(spark, odd_root):
    compare.assert_same(reports.time_to_first_missed_payment(spark, odd_root), compare.duckdb_for(odd_root), reports.TIME_TO_FIRST_MISSED_PAYMENT_SQL)

"""Borrower rings, channel fraud shares, intake scores and loan versions by brute force."""

import datetime
import json
import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lendcraft.functions import scoring, timeutil
from lendcraft.operators import fraud as fraud_rules
from lendcraft.operators import repayment
from lendcraft.plans import credit_risk, fraud, lake
from lendcraft.schemas import FEATURES, INTAKE_TEXT_COLUMNS
from lendcraft.sources import merge, tables
from lendcraft.streaming import fraud as fraud_streams
from lendcraft.streaming import servicing as servicing_streams


@pytest.fixture(params=["root", "odd_root"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rings(spark, folder):
    filed = defaultdict(set)
    for r in tables.read_table(spark, folder, "loan_applications").select("Loan_ID", "Borrower_ID").collect():
        if r.Loan_ID:
            filed[r.Loan_ID].add(r.Borrower_ID)
    ring = {b: {b} for members in filed.values() for b in members}
    for members in filed.values():
        whole = set().union(*(ring[b] for b in members))
        for b in whole:
            ring[b] = whole
    loans = defaultdict(set)
    for loan, members in filed.items():
        loans[min(ring[next(iter(members))])].add(loan)
    expected = {(b, min(m), len(m), len(loans[min(m)])) for b, m in ring.items() if len(m) > 1}
    assert expected and {tuple(r) for r in fraud.linked_borrower_rings(spark, folder).collect()} == expected


def test_channel_fraud(spark, folder):
    latest = {}
    for r in tables.read_table(spark, folder, "loan_applications").collect():
        if r.Loan_ID:
            latest[r.Loan_ID] = max(latest.get(r.Loan_ID, ()), ((r.Submitted_At, r.Application_Key), r.Channel))
    alerts = fraud_rules.alerts_from_messages(tables.read_table(spark, folder, "application_messages"), keep=["enqueued_at"])
    expected = defaultdict(lambda: [0, 0])
    for r in alerts.withColumn("day", timeutil.utc_date(F.col("enqueued_at"))).collect():
        key = latest.get(r.Loan_ID, (None, None))[1], r.day and r.day.toordinal() - r.day.weekday()
        expected[key][0] += 1
        expected[key][1] += r.Fraud_Flag == "Fraud"
    found = fraud.channel_fraud_velocity(spark, folder).collect()
    assert {(r.Channel, r.week and r.week.toordinal()): [r.alerts, r.fraud] for r in found} == expected
    assert all(r.fraud_share == r.fraud / r.alerts for r in found)


def test_intake_scores(spark, folder):
    model = {r.feature: r.coefficient for r in tables.read_table(spark, folder, "risk_coefficients").collect()}
    first = {}
    for r in tables.read_table(spark, folder, "loan_intake_raw").collect():
        line = tuple(r[c] for c in ["source_file", "line_no", *INTAKE_TEXT_COLUMNS])
        first[line] = min(first.get(line, r.intake_row_id), r.intake_row_id)
    rows = {r.intake_row_id: r for r in lake.raw_zone_ingest(spark, folder).collect() if all(r[f] is not None for f in FEATURES)}
    expected = {
        i: 1 / (1 + math.exp(-(model["intercept"] + sum(model[f] * rows[i][f] for f in FEATURES)))) for i in first.values() if i in rows}
    found = {r.intake_row_id: r.Default_Probability for r in credit_risk.branch_intake_scoring(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i] == pytest.approx(p, rel=1e-9) for i, p in expected.items())


def test_versions_do_not_depend_on_batches(spark, root, tmp_path):
    loans = tables.read_table(spark, root, "loan_applications")
    late, early = loans.where("Application_Key % 3 = 0"), loans.where("Application_Key % 3 != 0")
    for batch in (late, early, late):
        lake.merge_versions(spark, batch, str(tmp_path))
    found = lake.loan_versions(merge.read_current(spark, str(tmp_path), lake.LOAN_VERSION_SCHEMA)).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, lake.loan_version_history(spark, root).collect()))


def test_missed_payment_contacts(spark, folder, tmp_path):
    contacts, missed = defaultdict(list), {}
    for r in tables.read_table(spark, folder, "servicing_events").where("event_time is not null").collect():
        kind = (r.event_type or "").strip().lower()
        if kind == "customer_interaction":
            contacts[r.Borrower_ID].append(r.event_time)
        elif kind == "repayment_update":
            try:
                status = json.loads(r.payload or "").get("status")
            except (ValueError, AttributeError):
                continue
            if isinstance(status, str) and status.strip().lower() == "missed":
                missed[r.event_id] = (r.Borrower_ID, r.event_time)
    week = timedelta(days=7)
    expected = {
        (e, b, t, min((c for c in contacts[b] if t < c <= t + week), default=None)) for e, (b, t) in missed.items()}
    for _ in range(2):  # the second run resumes and adds nothing
        found = servicing_streams.missed_payment_contacts(spark, folder, out=str(tmp_path)).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_replayed_loan_book(spark, folder, tmp_path):
    columns = ["Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score", "Debt_to_Income_Ratio"]
    loans = tables.read_distinct(spark, folder, "loan_applications", columns).where("Loan_ID is not null").collect()
    expected = Counter(
        tuple(None if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in columns) for r in loans)
    for _ in range(2):
        found = fraud_streams.loan_book_replay_screening(spark, folder, out=str(tmp_path))
        assert Counter(tuple(r) for r in found.select(columns).collect()) == expected
    again = fraud_rules.fraud_verdict(fraud_rules.fraud_screen(found.select(columns)))
    assert again.select(found.columns).exceptAll(found).isEmpty()


def test_default_risk_is_the_likeliest_fit(spark, root, tmp_path):
    found = credit_risk.repayment_default_risk(spark, root, out=str(tmp_path)).collect()
    missed = {
        r.Application_Key for r in tables.read_table(spark, root, "repayments").collect() if (r.status or "").strip().lower() == "missed"}
    assert found and all(r.defaulted == (r.Application_Key in missed) for r in found)
    # with an intercept, the fitted probabilities of the training rows add up to their defaults
    model = PipelineModel.load(f"{tmp_path}/pipeline")
    known = credit_risk.application_credit_history(spark, root).drop("Borrower_ID")
    loans = credit_risk.loans(spark, root).where(scoring.all_features_present()).select("Application_Key", *FEATURES)
    paid = tables.read_table(spark, root, "repayments").select("Application_Key").distinct()
    rows = model.transform(loans.join(known, "Application_Key").join(paid, "Application_Key")).collect()
    scores = {r.Application_Key: r.prediction for r in rows}
    tested = {r.Application_Key: r.Default_Probability for r in found}
    assert all(scores[k] == pytest.approx(p) for k, p in tested.items())
    trained = scores.keys() - tested.keys()
    assert sum(scores[k] for k in trained) == pytest.approx(len(trained & missed), rel=1e-6)


def test_tuning_keeps_the_best_penalty(spark, root, tmp_path):
    found = credit_risk.risk_model_tuning(spark, root, out=str(tmp_path)).collect()
    assert [r.penalty for r in found] == credit_risk.PENALTIES
    best = max(found, key=lambda r: (r.mean_auc, -r.penalty))
    assert [r.penalty for r in found if r.selected] == [best.penalty] and 0.5 < best.mean_auc <= 1
    # the saved model is the optimum of the selected penalty over all training rows: the gradient vanishes
    saved = scoring.load_coefficients(spark.read.parquet(f"{tmp_path}/risk_coefficients"))
    rows = credit_risk.training_split(spark, root).where("split = 'train'").select(*FEATURES, "label").toPandas()
    x, y = rows[FEATURES].to_numpy(float), rows["label"].to_numpy(float)
    w = np.array([saved[f] for f in FEATURES])
    error = 1 / (1 + np.exp(-(saved["intercept"] + x @ w))) - y
    gradient = ((x - x.mean(0)) * error[:, None]).mean(0) / x.std(0) + best.penalty * w * x.std(0)
    assert abs(error.mean()) < 1e-6 and np.abs(gradient).max() < 1e-6


def test_known_history_with_missing_and_equal_times(spark):
    day = lambda d, hour=0: datetime.datetime(2024, 1, d, hour, tzinfo=datetime.UTC)
    applications = spark.createDataFrame(
        [(1, 7, day(1)), (2, 7, day(5)), (3, 7, day(9)), (4, 7, None), (5, 8, day(9)), (6, 9, day(9))],
        "Application_Key long, Borrower_ID long, Submitted_At timestamp")
    repayments = spark.createDataFrame(
        [(1, "paid", 10, day(2)), (1, " Missed", None, day(5)), (1, None, 5, day(9, 1)), (2, "paid", 100, day(1, 1)), (2, "missed", 1000, day(8)),
         (5, "paid", 7, None), (None, "paid", 1, day(1)), (99, "paid", 1, day(1))],
        "Application_Key long, status string, amount_paid int, posted_at timestamp")
    found = {r[0]: tuple(r)[1:] for r in repayment.known_history(applications, repayments).collect()}
    assert found == {
        1: (7, 0, 0, 0), 2: (7, 1, 0, 10), 3: (7, 4, 2, 1110), 4: (7, 0, 0, 0),
        # a repayment without a time comes before all others
        5: (8, 1, 0, 7), 6: (9, 0, 0, 0)}


def test_credit_history_reads_repayments_once(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = credit_risk.application_credit_history(spark, root)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet [payment_id") == 1

"""Jobs without a reference SQL statement, checked against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

from lendcraft.plans import credit_risk, fraud, reports, servicing
from lendcraft.sources import tables
from lendcraft.streaming import fraud as fraud_streams


def _utc(t):
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def test_heavy_hitters_error_bounds(spark, root):
    rows = [r[0] for r in tables.read_table(spark, root, "servicing_events").select("Borrower_ID").collect()]
    counts, total = Counter(rows), len(rows)
    got = {r[0]: r[1] for r in servicing.heavy_hitter_borrowers(spark, root).collect()}
    for b, n in counts.items():
        if n / total >= 0.01:
            assert b in got
        if n / total < 0.005:
            assert b not in got
    for b, est in got.items():
        assert counts[b] <= est <= counts[b] + 0.005 * total


def test_approx_distinct_daily_within_five_percent(spark, root):
    exact = defaultdict(set)
    for r in tables.read_table(spark, root, "servicing_events").select("received_at", "Borrower_ID").collect():
        exact[_utc(r[0]).date()].add(r[1])
    got = {r[0]: r[1] for r in servicing.approx_distinct_borrowers_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_quantile_ranks_within_one_percent(spark, root):
    groups = defaultdict(list)
    for r in tables.read_distinct(spark, root, "loan_applications").select("Purpose_of_Loan", "Loan_Amount").collect():
        if r[1] is not None:
            groups[r[0]].append(r[1])
    got = {r[0]: r for r in reports.approx_amount_quantiles_by_purpose(spark, root).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        assert got[g]["applications"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            v = got[g][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (g, name)


def test_stratified_sample_bounds_and_repeatability(spark, root):
    loans = {r[0]: r[1] for r in tables.read_distinct(spark, root, "loan_applications")
             .select("Application_Key", "Loan_Status").collect()}
    sample = reports.stratified_review_sample(spark, root).collect()
    keys = [r[0] for r in sample]
    assert len(keys) == len(set(keys)) and all(loans[k] == s for k, s in sample)
    strata = Counter(loans.values())
    picked = Counter(s for _, s in sample)
    for status, n in strata.items():
        assert abs(picked[status] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    again = sorted(r[0] for r in reports.stratified_review_sample(spark, root).collect())
    assert again == sorted(keys)


def test_population_stability_brute_force(spark, root):
    bands = [300, 550, 600, 650, 700, 750]
    counts = {2023: Counter(), 2024: Counter()}
    for r in tables.read_distinct(spark, root, "loan_applications").select("Submitted_At", "CIBIL_Score").collect():
        s, year = r[1], _utc(r[0]).year
        if s is None or not 300 <= s <= 900 or year not in counts:
            continue
        counts[year][max(b for b in bands if b <= s)] += 1
    got = {r[0]: r for r in reports.score_population_stability(spark, root).collect()}
    assert sorted(got) == bands
    for b in bands:
        e = counts[2023][b] / sum(counts[2023].values())
        a = counts[2024][b] / sum(counts[2024].values())
        psi = (a - e) * math.log(a / e) if a > 0 and e > 0 else 0.0
        assert abs(got[b]["expected_share"] - e) < 1e-12 and abs(got[b]["actual_share"] - a) < 1e-12
        assert abs(got[b]["psi_term"] - psi) < 1e-12


CONSUMER = ["Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score", "Debt_to_Income_Ratio",
            "Employment_Length_Years", "Number_of_Previous_Loans", "Default_History_Count", "Property_Area"]
PRODUCER = ["LoanID", "ApplicantIncome", "LoanAmount", "CIBILScore", "DebtToIncomeRatio", "EmploymentYears",
            "PreviousLoans", "DefaultHistory", "PropertyArea"]


def _parse_object(raw):
    try:
        obj = json.loads(raw)
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def test_message_parse_audit_brute_force(spark, root):
    expected = Counter()
    for (body,) in tables.read_table(spark, root, "application_messages").select("body").collect():
        obj = _parse_object(bytes(body).decode("utf-8", "replace"))
        if obj is None:
            expected["not_json"] += 1
        elif obj.get("Loan_ID") is None and obj.get("LoanID") is None:
            expected["no_loan_id"] += 1
        else:
            c, p = any(k in obj for k in CONSUMER), any(k in obj for k in PRODUCER)
            expected["mixed" if c and p else "consumer" if c else "producer"] += 1
    got = {r[0]: r[1] for r in fraud.message_parse_audit(spark, root).collect()}
    assert got == dict(expected)


def _kind(t):
    t = (t or "").strip().lower()
    return {"loan_application": "application", "repayment_update": "repayment",
            "customer_interaction": "interaction"}.get(t, "unknown")


def _distinct_events(spark, root):
    rows = {}
    for r in tables.read_table(spark, root, "servicing_events").collect():
        rows.setdefault(r["event_id"], r)
    return list(rows.values())


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def test_payload_validation_brute_force(spark, root):
    expected = Counter()
    for r in _distinct_events(spark, root):
        kind, payload = _kind(r["event_type"]), r["payload"]
        obj = _parse_object(payload) if payload is not None else None
        if payload is None:
            verdict = "missing"
        elif obj is None:
            verdict = "malformed"
        elif (kind == "application" and not isinstance(obj.get("Loan_ID"), str)) or (
            kind == "repayment" and not (_is_int(obj.get("Application_Key")) and _is_int(obj.get("installment_no")))
        ) or (kind == "interaction" and obj.get("channel") is None):
            verdict = "incomplete"
        else:
            verdict = "valid"
        expected[(kind, verdict)] += 1
    got = {(r[0], r[1]): r[2] for r in servicing.servicing_payload_validation(spark, root).collect()}
    assert got == dict(expected)


def test_reconciliation_brute_force(spark, root):
    ledger = defaultdict(set)
    for r in tables.read_distinct(spark, root, "repayments").collect():
        ledger[(r["Application_Key"], r["installment_no"])].add(r["amount_paid"])
    expected = Counter()
    for r in _distinct_events(spark, root):
        if _kind(r["event_type"]) != "repayment":
            continue
        obj = _parse_object(r["payload"]) if r["payload"] is not None else None
        if obj is None or not all(_is_int(obj.get(k)) for k in ("Application_Key", "installment_no", "amount")):
            expected["bad_payload"] += 1
        elif (obj["Application_Key"], obj["installment_no"]) not in ledger:
            expected["no_installment"] += 1
        elif obj["amount"] in ledger[(obj["Application_Key"], obj["installment_no"])]:
            expected["same_amount"] += 1
        else:
            expected["other_amount"] += 1
    got = {r[0]: r[1] for r in servicing.repayment_event_reconciliation(spark, root).collect()}
    assert got == dict(expected)


def _alerts(spark, root, keep=None):
    return fraud.message_alerts(spark, root, keep).collect()


def test_top_alerts_order(spark, root):
    rows = [r for r in _alerts(spark, root) if r["Fraud_Flag"] == "Fraud"]

    def key(r):
        def asc(v):
            return (v is None, "NaN" if isinstance(v, float) and math.isnan(v) else "", v if v is not None and not (isinstance(v, float) and math.isnan(v)) else 0)
        amount = r["Loan_Amount"]
        return ((amount is None, -(amount or 0)), asc(r["Loan_ID"]), asc(r["Applicant_Income"]),
                asc(r["CIBIL_Score"]), asc(r["Debt_to_Income_Ratio"]))

    expected = sorted(rows, key=key)[:100]
    got = fraud.top_fraud_alerts(spark, root).orderBy("alert_rank").collect()
    assert [r["alert_rank"] for r in got] == list(range(1, len(expected) + 1))
    assert [(r["Loan_Amount"], r["Loan_ID"]) for r in got] == [(r["Loan_Amount"], r["Loan_ID"]) for r in expected]


def test_alerts_per_window_brute_force(spark, root):
    expected = Counter()
    screened = Counter()
    for r in _alerts(spark, root, keep=["enqueued_at"]):
        t = _utc(r["enqueued_at"])
        start = t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
        expected[(start, r["Fraud_Flag"])] += 1
        screened[(start, r["Fraud_Flag"])] += r["FraudFlag"]
    got = {(_utc(r[0]), r[1]): (r[2], r[3]) for r in fraud_streams.fraud_alerts_per_window(spark, root).collect()}
    assert got == {k: (v, screened[k]) for k, v in expected.items()}


def test_anomaly_scores_brute_force(spark, root):
    fields = fraud_streams.ANOMALY_FIELDS
    hist = tables.read_distinct(spark, root, "loan_applications").select(*fields).collect()
    stats = {}
    for f in fields:
        vals = [float(r[f]) for r in hist if r[f] is not None and not (isinstance(r[f], float) and math.isnan(r[f]))]
        mean = sum(vals) / len(vals)
        stats[f] = (mean, math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)))
    got = fraud_streams.stream_anomaly_scores(spark, root).collect()
    assert len(got) == len(_alerts(spark, root))
    for r in got:
        zs = [abs(float(r[f]) - stats[f][0]) / stats[f][1] for f in fields
              if r[f] is not None and not (isinstance(r[f], float) and math.isnan(r[f])) and stats[f][1] > 0]
        want = max(zs) if zs else None
        if want is None:
            assert r["anomaly_score"] is None and r["is_anomaly"] is False
        else:
            assert abs(r["anomaly_score"] - want) <= 1e-6 * max(1.0, want)
            assert r["is_anomaly"] == (want > 3)


def test_manual_review_reasons(spark, root):
    coefs = credit_risk.stored_model(spark, root)
    got = {r["Application_Key"]: r for r in credit_risk.manual_review_queue(spark, root).collect()}
    for r in tables.read_distinct(spark, root, "loan_applications").collect():
        feats = [r[f] for f in coefs if f != "intercept"]
        complete = all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in feats)
        p = None
        if complete:
            lin = coefs["intercept"] + sum(coefs[f] * float(r[f]) for f in coefs if f != "intercept")
            p = 1 / (1 + math.exp(-lin))
        ratio = r["Debt_to_Income_Ratio"]
        is_fraud = r["Loan_ID"] is not None and (
            (r["CIBIL_Score"] is not None and r["CIBIL_Score"] < 550)
            or (ratio is not None and (math.isnan(ratio) or ratio > 2))
            or r["Applicant_Income"] == 0
        )
        is_risk = p is not None and p > 0.8
        if is_fraud or is_risk:
            assert got[r["Application_Key"]]["reason"] == ("both" if is_fraud and is_risk else "fraud" if is_fraud else "risk")
        else:
            assert r["Application_Key"] not in got


def _month_end(d):
    nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def _next_month_end(d):
    return _month_end(d + dt.timedelta(days=1))


def _dpd_bucket(dpd):
    if dpd == 0:
        return "current"
    for high, name in ((30, "1-30"), (60, "31-60"), (90, "61-90")):
        if dpd <= high:
            return name
    return "90+"


def brute_states(rows, horizon):
    """Each loan's bucket at consecutive month-ends, in plain Python.

    ``rows`` are distinct (payment_id, Application_Key, due_date, paid_day) with
    ``paid_day`` the UTC day of payment or None; ``horizon`` is the last month-end.
    A loan's list ends at its first ``closed`` month-end or at the horizon.
    """
    by_loan = defaultdict(list)
    for _, key, due, paid in rows:
        if _month_end(due) <= horizon:
            by_loan[key].append((due, paid))
    states = {}
    for key, inst in by_loan.items():
        last_due = _month_end(max(d for d, _ in inst))

        def state(day):
            unpaid = [d for d, p in inst if d <= day and (p is None or p > day)]
            if day > last_due and not unpaid:
                return "closed"
            return _dpd_bucket((day - min(unpaid)).days) if unpaid else "current"

        seq, day = [], _month_end(min(d for d, _ in inst))
        while day <= horizon:
            seq.append((day, state(day)))
            if seq[-1][1] == "closed":
                break
            day = _next_month_end(day)
        states[key] = seq
    return states


def brute_roll_rates(rows, horizon):
    moves = Counter()
    for seq in brute_states(rows, horizon).values():
        for (day, here), (_, nxt) in zip(seq, seq[1:]):
            moves[(day, here, nxt)] += 1
    return moves


def brute_cure_rates(rows, horizon, months=3):
    loans, cured = Counter(), Counter()
    for seq in brute_states(rows, horizon).values():
        for i, (day, here) in enumerate(seq):
            if here in ("current", "closed"):
                continue
            loans[(day, here)] += 1
            for k in range(1, months + 1):
                if any(s in ("current", "closed") for _, s in seq[i + 1:i + 1 + k]):
                    cured[(day, here, k)] += 1
    out = {}
    for (day, here), n in loans.items():
        ends, shares = day, []
        for k in range(1, months + 1):
            ends = _next_month_end(ends)
            shares.append(cured[(day, here, k)] / n if ends <= horizon else None)
        out[(day, here)] = (n, shares)
    return out


def _check_cure_rates(got, expected):
    got_map = {(r["month_end"], r["bucket"]): (r["loans"], [r[f"cured_within_{k}m"] for k in (1, 2, 3)])
               for r in got}
    assert set(got_map) == set(expected)
    for key, (n, shares) in expected.items():
        assert got_map[key][0] == n, key
        for a, b in zip(got_map[key][1], shares):
            assert (a is None and b is None) or abs(a - b) < 1e-12, (key, got_map[key], shares)


def _repayment_days(spark, root):
    from pyspark.sql import functions as F

    df = tables.read_distinct(spark, root, "repayments", ["Application_Key", "due_date", "paid_at"])
    rows = df.select("payment_id", "Application_Key", "due_date",
                     F.unix_micros("paid_at").alias("paid_us")).collect()
    epoch = dt.date(1970, 1, 1)
    return [(r[0], r[1], r[2], None if r[3] is None else epoch + dt.timedelta(days=r[3] // 86_400_000_000))
            for r in rows]


def _check_roll_rates(got, expected):
    got_moves = {(r["month_end"], r["from_bucket"], r["to_bucket"]): r["loans"] for r in got}
    assert got_moves == dict(expected)
    totals = Counter()
    for (day, frm, _), n in expected.items():
        totals[(day, frm)] += n
    for r in got:
        assert abs(r["share_of_from"] - r["loans"] / totals[(r["month_end"], r["from_bucket"])]) < 1e-12


def test_roll_rates_match_brute_force(spark, root):
    rows = _repayment_days(spark, root)
    latest = max(r[2] for r in rows)
    horizon = latest if _month_end(latest) == latest else _month_end(latest.replace(day=1) - dt.timedelta(days=1))
    got = reports.repayment_roll_rates(spark, root).collect()
    assert got
    _check_roll_rates(got, brute_roll_rates(rows, horizon))
    cures = reports.collections_cure_rates(spark, root).collect()
    assert cures
    _check_cure_rates(cures, brute_cure_rates(rows, horizon))


def test_roll_rates_on_odd_tables(spark, odd_root):
    rows = _repayment_days(spark, odd_root)
    got = reports.repayment_roll_rates(spark, odd_root, through="2024-06-30").collect()
    _check_roll_rates(got, brute_roll_rates(rows, dt.date(2024, 6, 30)))
    cures = reports.collections_cure_rates(spark, odd_root, through="2024-06-30").collect()
    _check_cure_rates(cures, brute_cure_rates(rows, dt.date(2024, 6, 30)))


def test_roll_rates_edge_days(spark, tmp_path):
    """Payment on a month-end, the day after, never, and a repeated row."""
    from lendcraft import schemas

    def ts(day):
        return dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)

    d = dt.date
    made_up = [  # invented installments, not real loans
        (1, 10, 1, d(2024, 1, 15), 100, 100, ts(d(2024, 1, 31)), "PAID"),
        (2, 10, 2, d(2024, 2, 15), 100, 100, ts(d(2024, 3, 1)), "LATE"),
        (3, 11, 1, d(2024, 1, 31), 50, None, None, "MISSED"),
        (3, 11, 1, d(2024, 1, 31), 50, None, None, "MISSED"),
        (4, 12, 1, d(2024, 4, 30), 70, 70, ts(d(2024, 4, 30)), "paid"),
    ]
    full = [r + (r[6] or ts(r[3]), "online") for r in made_up]
    spark.createDataFrame(full, schemas.TABLES["repayments"]).write.parquet(str(tmp_path / "repayments.parquet"))
    got = reports.repayment_roll_rates(spark, str(tmp_path), through="2024-06-30").collect()
    rows = [(r[0], r[1], r[3], None if r[6] is None else r[6].date()) for r in set(made_up)]
    expected = brute_roll_rates(rows, d(2024, 6, 30))
    _check_roll_rates(got, expected)
    # loan 10: paid on its month-end, then one installment paid a day after the month-end
    # loan 11: never paid, so it rolls through every bucket; loan 12: paid on its due month-end
    assert dict(expected) == {
        (d(2024, 1, 31), "current", "1-30"): 2,
        (d(2024, 2, 29), "1-30", "closed"): 1,
        (d(2024, 2, 29), "1-30", "31-60"): 1,
        (d(2024, 3, 31), "31-60", "61-90"): 1,
        (d(2024, 4, 30), "61-90", "90+"): 1,
        (d(2024, 4, 30), "current", "closed"): 1,
        (d(2024, 5, 31), "90+", "90+"): 1,
    }
    cures = reports.collections_cure_rates(spark, str(tmp_path), through="2024-06-30").collect()
    _check_cure_rates(cures, brute_cure_rates(rows, d(2024, 6, 30)))
    # loan 10 is late at the end of February and paid off by the end of March
    assert brute_cure_rates(rows, d(2024, 6, 30))[(d(2024, 2, 29), "1-30")] == (2, [0.5, 0.5, 0.5])

import math

from pyspark.sql import functions as F

from lendcraft.operators import fraud

RULE_CASES = [
    # income, amount, score, ratio, FraudFlag, Fraud_Flag
    (1000, 5000, 600, 0.7, 0, "Normal"),
    (1000, 5001, 700, 0.1, 1, "Normal"),
    (1000, 1000, 599, 0.1, 1, "Normal"),
    (1000, 1000, 700, 0.71, 1, "Normal"),
    (1000, 1000, 550, 2.0, 1, "Normal"),
    (1000, 1000, 549, 0.1, 1, "Fraud"),
    (1000, 1000, 700, 2.01, 1, "Fraud"),
    (0, 1000, 700, 0.1, 1, "Fraud"),
    (0, 0, 700, 0.1, 0, "Fraud"),
    (None, None, None, None, 0, "Normal"),
    (None, None, 500, None, 1, "Fraud"),
    (1000, 1000, 700, float("nan"), 1, "Fraud"),
    (500000000, 1000, 700, 0.1, 0, "Normal"),
]


def test_rule_cases(spark):
    rows = [(f"L{i}", c[0], c[1], c[2], c[3]) for i, c in enumerate(RULE_CASES)]
    df = spark.createDataFrame(
        rows, "Loan_ID string, Applicant_Income int, Loan_Amount int, CIBIL_Score int, Debt_to_Income_Ratio double"
    )
    got = {r["Loan_ID"]: (r["FraudFlag"], r["Fraud_Flag"]) for r in fraud.flag_applications(df).collect()}
    for i, case in enumerate(RULE_CASES):
        assert got[f"L{i}"] == (case[4], case[5]), case


def test_rule_counts_always_six_rows(spark):
    df = spark.createDataFrame(
        [("A", 0, 1, 500, float("nan"))],
        "Loan_ID string, Applicant_Income int, Loan_Amount int, CIBIL_Score int, Debt_to_Income_Ratio double",
    )
    got = {r["rule"]: r["triggered"] for r in fraud.rule_counts(df).collect()}
    assert got == {"amount_over_5x_income": 1, "score_below_600": 1, "ratio_over_0_7": 1,
                   "score_below_550": 1, "ratio_over_2": 1, "zero_income": 1}
    empty = fraud.rule_counts(df.where(F.lit(False))).collect()
    assert len(empty) == 6 and all(r["triggered"] == 0 for r in empty)


WIRE_CASES = [
    ('{"Loan_ID":"A","Applicant_Income":"5000"}', ("A", 5000, None, None, None)),
    ('{"LoanID":"B","ApplicantIncome":5000.9}', ("B", 5000, None, None, None)),
    ('{"LoanID":"C","LoanAmount":12000000.0}', ("C", None, 12000000, None, None)),
    ('{"Loan_ID":"D","LoanID":"X"}', ("D", None, None, None, None)),
    ('{"Loan_ID":"E","CIBIL_Score":"abc"}', ("E", None, None, None, None)),
    ('{"Loan_ID":""}', ("", None, None, None, None)),
    ('{"Loan_ID":"G","Applicant_Income":"-7.9","DebtToIncomeRatio":NaN}', ("G", -7, None, None, "NaN")),
    ('{"Loan_ID":null,"LoanID":"H","CIBILScore":1.2E3}', ("H", None, None, 1200, None)),
    ('{"Loan_ID":"I","Applicant_Income":"3000000000","Loan_Amount":"1.2E+04"}', ("I", None, 12000, None, None)),
    ('{"Loan_ID":"J","Applicant_Income":"１２"}', ("J", None, None, None, None)),
]
DROPPED = ['{"loan_id":"F"}', "oops", "[]", "null", "", '{"Loan_ID":"T","Applicant_Income":"5', '[{"Loan_ID":"Q"}]']


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_wire_cases(spark):
    bodies = [b for b, _ in WIRE_CASES] + DROPPED
    df = spark.createDataFrame([(i, bytearray(b.encode("utf-8"))) for i, b in enumerate(bodies)], "seq long, body binary")
    rows = {r["seq"]: r for r in fraud.alerts_from_messages(df, keep=["seq"]).collect()}
    assert set(rows) == set(range(len(WIRE_CASES)))
    for i, (_, expected) in enumerate(WIRE_CASES):
        r = rows[i]
        got = (r["Loan_ID"], r["Applicant_Income"], r["Loan_Amount"], r["CIBIL_Score"], _norm(r["Debt_to_Income_Ratio"]))
        assert got == expected, (WIRE_CASES[i][0], got)


def test_corrupt_bodies_are_marked(spark):
    df = spark.createDataFrame([(bytearray(b.encode()),) for b in DROPPED[1:]], "body binary")
    assert all(r["is_corrupt"] for r in fraud.parse_messages(df).collect())

"""What counts as numeric text, as an application message and as an event payload. All values are made up."""

import json

import pytest
from pyspark.sql import functions as F

from lendcraft.functions import numeric, payload, scoring
from lendcraft.operators import fraud
from lendcraft.plans import fraud as plans
from lendcraft.sources import csv

NUMBERS = {
    "5000": 5000, "5000.99999999999": 5000, "-0.9": 0, "+1.2E+04": 12000, ".5": 0, "2147483647.9": 2147483647,
    "2147483648": None, "5000\n": None, "\n5": None, "12,500": None, "abc": None, "": None, "NaN": None, "1e": None, None: None,
}


def test_integers_from_text(spark):
    df = spark.createDataFrame([(t,) for t in NUMBERS], "t string")
    assert {r.t: r.n for r in df.select("t", numeric.text_to_int(F.col("t")).alias("n")).collect()} == NUMBERS


BODIES = {
    b'{"Loan_ID":"A"}': "A", b' {"LoanID":"B"} ': "B", b'{"Loan_ID":"C","Debt_to_Income_Ratio":NaN}': "C",
    b'{"Loan_ID":"A"} trailing': None, b"{'Loan_ID':'B'}": None, b'{"Loan_ID":"A"}{"Loan_ID":"B"}': None,
    b'{"Loan_ID":"A"},{"Loan_ID":"B"}': None, b'{"Loan_ID":"\xff"}': None, b'[{"Loan_ID":"A"}]': None, b"null": None,
    b"[]": None, b"": None, b"oops": None, b'{"Loan_ID":"A"': None,
    b'{"Loan_ID":"A"}] junk': None, b'{"Loan_ID":"A"}],[{"x":1}': None, b'{"Loan_ID":"A"},null] junk': None, b'{"Loan_ID":"A"}]': None,
    b'{"Loan_ID":"D]"}': "D]", b'{"Loan_ID":"E","x":[1,{"y":[]}]}': "E",
}


def test_only_single_utf8_objects_are_messages(spark):
    df = spark.createDataFrame([(bytearray(b),) for b in BODIES], "body binary")
    found = {bytes(r.body): (r.Loan_ID, r.is_corrupt) for r in fraud.parse_messages(df, keep=["body"]).collect()}
    assert found == {b: (i, i is None) for b, i in BODIES.items()}


def test_bodies_are_parsed_once(spark, root):
    """A filter on parsed fields reads the parsed struct instead of parsing again."""
    plan = plans.top_fraud_alerts(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)


def test_payload_numbers_and_text_stay_apart(spark):
    texts = ['{"k":1}] x', '{"k":1}],[{"k":2}', '{"k":1},{}] x', '{"k":51}', '{"k":"51"}', '{"k":51.5}', '{"k":3000000000}', "{}", '{"k":1} x', "[]", "null", None, '{"k":1},{"k":2}']
    parsed = payload.parse(F.col("t"))
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        payload.is_object(parsed), payload.integer_field(parsed, "k"), payload.integer_field(parsed, "k", "int"),
        payload.has_text(parsed, "k"), payload.text_field(parsed, "k"))
    no = (False, None, None, False, None)
    assert [tuple(r) for r in df.collect()] == [
        no, no, no, (True, 51, 51, False, "51"), (True, None, None, True, "51"), (True, None, None, False, "51.5"),
        (True, 3000000000, None, False, "3000000000"), (True, None, None, False, None), no, no, no, no, no]


def test_csv_keeps_text_that_looks_like_the_null_marker(spark, tmp_path):
    rows = [("\\N",), ("\\\\N",), ("\\",), ("N",), ("",), (None,), (json.dumps("a\n,b"),)]
    csv.write_csv(spark.createDataFrame(rows, "s string"), str(tmp_path / "t"))
    back = csv.read_csv(spark, str(tmp_path / "t"), "s string").collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))


def test_stored_model_without_a_feature_is_refused():
    with pytest.raises(ValueError, match="Loan_Amount"):
        scoring.linear_score({"intercept": 0.0, "Applicant_Income": 1.0}, ["Applicant_Income", "Loan_Amount"])

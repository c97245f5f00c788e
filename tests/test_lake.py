import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.operators import ingest
from lendcraft.plans import fraud, lake, servicing
from lendcraft.sources import merge, tables
from lendcraft.operators import fraud as fraud_ops


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_is_exact(spark, root, odd_root):
    for r in (root, odd_root):
        src = tables.read_table(spark, r, "loan_applications")
        back = lake.loan_csv_scan(spark, r, out=_scratch())
        assert back.schema.simpleString() == src.schema.simpleString()
        assert back.count() == src.count()
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_keeps_awkward_text(spark):
    # Made-up rows with quotes, commas, tabs, newlines, padding and NULL against empty.
    from lendcraft.sources import csv

    rows = [(1, None), (2, ""), (3, '  a, "b"\tc  '), (4, "line1\nline2\\"), (5, "\\N?"), (6, "ü漢😀")]
    df = spark.createDataFrame(rows, "k bigint, s string")
    path = os.path.join(_scratch(), "csv")
    csv.write_csv(df, path)
    back = sorted(csv.read_csv(spark, path, "k BIGINT, s STRING").collect())
    assert [tuple(r) for r in back] == rows


def test_every_intake_row_lands_once(spark, root, odd_root):
    for r in (root, odd_root):
        processed, rejects = lake.ingest_intake(spark, r, _scratch())
        raw_ids = {x[0] for x in tables.read_table(spark, r, "loan_intake_raw").select("intake_row_id").collect()}
        p = [x[0] for x in processed.select("intake_row_id").collect()]
        q = [x[0] for x in rejects.select("intake_row_id").collect()]
        assert len(p) == len(set(p)) and len(q) == len(set(q))
        assert set(p) | set(q) == raw_ids and not set(p) & set(q)


def test_intake_cleaning_cases(spark):
    # Made-up intake lines covering the cast rules.
    values = {
        "ok": ["  5000.0 ", "0", "1.2E+04", "-12", "1", "600", " 0.45\t", "", "2", "0", "3"],
        "comma": ["12,500"] + ["1"] * 10,
        "fullwidth": ["1", "１２００"] + ["1"] * 9,
        "big": ["1", "1", "3000000000"] + ["1"] * 8,
        "word": ["1"] * 6 + ["NA"] + ["1"] * 4,
    }
    rows = []
    for i, (name, feats) in enumerate(values.items()):
        rows.append((i, name, i, f"L{i}", *feats, " Approved ", "Urban", "Home", "fine"))
    raw = spark.createDataFrame(rows, schemas.LOAN_INTAKE_RAW)
    v = ingest.with_validity(raw)
    acc = {r["source_file"]: r for r in ingest.accepted(v).collect()}
    rej = {r["source_file"]: (r["reject_column"], r["raw_value"]) for r in ingest.rejected(v).collect()}
    assert set(acc) == {"ok"}
    ok = acc["ok"]
    assert (ok["Applicant_Income"], ok["Loan_Amount"], ok["Loan_Term_Months"], ok["Existing_EMIs"]) == (5000, 12000, -12, None)
    assert ok["Debt_to_Income_Ratio"] == 0.45 and ok["Loan_Status"] == "Approved"
    assert rej == {"comma": ("Applicant_Income", "12,500"), "fullwidth": ("Coapplicant_Income", "１２００"),
                   "big": ("Loan_Amount", "3000000000"), "word": ("Debt_to_Income_Ratio", "NA")}


def test_upsert_is_order_and_batch_independent(spark, root):
    loans = tables.read_distinct(spark, root, "loan_applications").withColumn("_b", F.abs(F.xxhash64("Application_Key")) % 3)
    reference = None
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 1]):
        table = os.path.join(_scratch(), "current")
        for b in order:
            lake.upsert_processed_loans(spark, loans.where(F.col("_b") == b).drop("_b"), table)
        rows = sorted(tuple(r) for r in merge.read_current(spark, table).collect())
        if reference is None:
            reference = rows
        assert rows == reference
    whole = os.path.join(_scratch(), "current")
    lake.upsert_processed_loans(spark, loans.drop("_b"), whole)
    assert sorted(tuple(r) for r in merge.read_current(spark, whole).collect()) == reference


def test_ledger_reload_changes_nothing(spark, root):
    reps = tables.read_table(spark, root, "repayments")
    ledger = os.path.join(_scratch(), "ledger")
    lake.merge_into_ledger(spark, reps, ledger)
    first = sorted(tuple(r) for r in merge.read_current(spark, ledger).collect())
    lake.merge_into_ledger(spark, reps.where(F.col("payment_id") % 2 == 0), ledger)
    lake.merge_into_ledger(spark, reps, ledger)
    assert sorted(tuple(r) for r in merge.read_current(spark, ledger).collect()) == first
    assert len(first) == reps.select("payment_id").distinct().count()


def test_encoding_law(spark, root, odd_root):
    """Parsing each encoded body with the stream's rules returns the row's fields."""
    for r in (root, odd_root):
        loans = tables.read_distinct(spark, r, "loan_applications")
        events = fraud.encode_application_events(loans).withColumn("body", F.col("body").cast("binary"))
        parsed = fraud_ops.parse_messages(events, keep=["Application_Key"])
        cols = ["Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score", "Debt_to_Income_Ratio"]
        want = loans.select("Application_Key", *[
            F.when(~F.isnan(c), F.col(c)).alias(c) if c == "Debt_to_Income_Ratio" else F.col(c) for c in cols
        ])
        got = parsed.select("Application_Key", *cols)

        def bag(df):
            return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()),
                          key=repr)

        assert bag(got) == bag(want)
        assert parsed.where("is_corrupt").count() == 0


def test_duplicate_lines_brute_force(spark, root):
    raw = tables.read_table(spark, root, "loan_intake_raw").collect()
    groups = {}
    for r in raw:
        key = (r["source_file"], r["line_no"]) + tuple(r[c] for c in schemas.INTAKE_TEXT_COLUMNS)
        groups.setdefault(key, []).append(r["intake_row_id"])
    expected = sorted((k[0], k[1], len(v), min(v), sorted(v)[1:]) for k, v in groups.items() if len(v) >= 2)
    got = sorted((r[0], r[1], r[2], r[3], list(r[4])) for r in lake.intake_duplicate_lines(spark, root).collect())
    assert got == expected


def test_merge_log_compaction_and_retry(spark):
    """Folding change sets into snapshots, and rewriting a change set, give the same table."""
    # invented keyed rows: (key, order, value)
    batches = [
        [(1, 5, "a"), (2, 1, "b"), (None, 3, "n")],
        [(1, 4, "older"), (3, 2, "c")],
        [(2, 9, "b2"), (1, 5, "a"), (None, 7, "n2")],
        [(3, 1, "stale"), (4, 0, "d")],
        [(4, 8, "d2"), (2, 2, "late")],
    ]
    schema = "k int, o int, v string"
    frames = [spark.createDataFrame(b, schema) for b in batches]
    expected = {(r["k"], r["o"], r["v"]) for r in merge.reduce_latest(
        spark.createDataFrame([row for b in batches for row in b], schema), ["k"], ["o"]).collect()}
    for every in (None, 1, 2, 3):
        table = os.path.join(_scratch(), "t")
        for n, df in enumerate(frames):
            merge.merge_batch(spark, table, df, n, keys=["k"], order=["o"], compact_every=every)
            if n == 2:  # a retried batch rewrites the same change set
                merge.merge_batch(spark, table, df, n, keys=["k"], order=["o"], compact_every=every)
        got = {(r["k"], r["o"], r["v"]) for r in merge.read_current(spark, table).collect()}
        assert got == expected, every
    assert merge.next_version(spark, table) == len(frames)


def test_merge_replace_keeps_latest_batch(spark):
    table = os.path.join(_scratch(), "running")
    schema = "k string, total long"
    merge.merge_replace(spark, table, spark.createDataFrame([("a", 5), ("b", 1)], schema), 0, keys=["k"],
                        compact_every=2)
    merge.merge_replace(spark, table, spark.createDataFrame([("a", 3)], schema), 1, keys=["k"], compact_every=2)
    merge.merge_replace(spark, table, spark.createDataFrame([("b", 7)], schema), 2, keys=["k"], compact_every=2)
    got = {tuple(r) for r in merge.read_current(spark, table).collect()}
    assert got == {("a", 3), ("b", 7)}


def test_nightly_refresh_lists_every_output_with_its_rows(spark, odd_root):
    from lendcraft.plans import reports

    out = _scratch()
    summary = {r["table_name"]: (r["path"], r["rows"]) for r in lake.nightly_lake_refresh(spark, odd_root, out=out).collect()}
    expected = {"processed/loans", "quarantine/loan_rejects", "curated/loan_features", "curated/customer_sentiment",
                "curated/fraud_features", "curated/repayment_features"} | {f"reports/{n}" for n in lake.nightly_reports()}
    assert {"reports/manual_review_queue", "reports/expected_credit_loss", "reports/sentiment_trends"} < expected
    assert set(summary) == expected
    for name in ("reports/approval_rollup", "reports/repayment_roll_rates", "reports/borrower_segment_drift"):
        job = getattr(reports, name.split("/")[1])
        assert summary[name][1] == job(spark, odd_root).count(), name
    intake = tables.read_table(spark, odd_root, "loan_intake_raw").count()
    assert summary["processed/loans"][1] + summary["quarantine/loan_rejects"][1] == intake


def test_profile_joins_curated_tables_without_a_shuffle(spark, odd_root):
    profile = lake.application_profile(spark, odd_root)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Exchange" not in profile.select("*")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    rows = {r.Application_Key: r for r in profile.collect()}
    keys = tables.read_table(spark, odd_root, "loan_applications").select("Application_Key").distinct()
    assert len(rows) == profile.count() == keys.count()
    flags = fraud.curated_fraud_features(spark, odd_root).select("Application_Key", "FraudFlag", "Fraud_Flag")
    for part in (lake.curated_loan_features(spark, odd_root), lake.curated_repayment_features(spark, odd_root), flags):
        for row in part.collect():
            assert all(str(rows[row.Application_Key][c]) == str(row[c]) for c in part.columns)


def test_shared_source_holds_the_same_rows_and_leaves_no_trace(spark, odd_root):
    folder = _scratch()
    before = len(spark.catalog.listTables())
    with lake.shared_source(spark, odd_root, folder) as source:
        for name in schemas.TABLES:
            copy, table = tables.read_table(spark, source, name), tables.read_table(spark, odd_root, name)
            assert copy.schema == table.schema and copy.count() == table.count() > 0
            assert copy.exceptAll(table).count() == 0
        plan = tables.read_distinct(spark, source, "loan_applications", ["Loan_Amount"])._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
    assert len(spark.catalog.listTables()) == before


def test_shared_source_labels_interactions_once(spark):
    """The events and texts are made up for this test."""
    root, start = _scratch(), dt.datetime(2024, 1, 1)
    texts = ["awful branch", "awful app", "awful queue", "great app", None]
    events = [(i, start + dt.timedelta(days=i), start, 7, "customer_interaction", "app",
               json.dumps({"topic": "service", "channel": "chat", "text": text})) for i, text in enumerate(texts)]
    made = {"servicing_events": [*events, events[0]], "sentiment_lexicon": [("awful", -90, "polarity"), ("great", 80, "polarity")]}
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(made.get(name, []), schema).write.parquet(tables.table_path(root, name))
    with lake.shared_source(spark, root, _scratch()) as source:
        topics, complainers = servicing.interaction_topic_sentiment(spark, source), servicing.repeat_complainers(spark, source)
        assert [tuple(row) for row in topics.collect()] == [("service", "chat", 5, 1, 3, 1, 0.6)]
        assert [tuple(row)[:2] for row in complainers.collect()] == [(7, 3)]
        for report in (topics, complainers):
            assert "parseJson" not in report._jdf.queryExecution().toString()

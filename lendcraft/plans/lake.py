"""Lake zones: raw intake to processed, curated tables, merges and the nightly run.

- ``raw_zone_ingest`` / ``raw_zone_rejects``: the typed processed zone and the
  quarantine of lines that fail a numeric cast.
- ``curated_*``: the curated tables that the reports read.
- ``processed_zone_upsert`` and ``repayment_ledger_merge``: keyed tables kept
  current by merging loads (``sources.merge``); reloading changes nothing.
- ``loan_csv_scan``: the loan table written as headered CSV and read back with
  an explicit schema, as the jobs receive it.
- ``nightly_lake_refresh``: one scheduled run of all of the above and the
  reports, with one output folder per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.operators import ingest, people, repayment, risk
from lendcraft.sources import buckets, csv, merge, publish, tables

INTAKE_PROCESSED_SCHEMA = (
    "intake_row_id BIGINT, source_file STRING, line_no INT, Loan_ID STRING, "
    + ", ".join(f"{c} {'DOUBLE' if c in schemas.DOUBLE_FEATURES else 'INT'}" for c in schemas.FEATURES)
    + ", Loan_Status STRING, Property_Area STRING, Purpose_of_Loan STRING, Customer_Feedback STRING"
)


def ingest_intake(spark: SparkSession, root: str, zone: str) -> tuple[DataFrame, DataFrame]:
    """Write the processed zone and the rejects under ``zone``; return both tables.

    Both writes read the same validated plan; each is a map-only job over the
    raw lines, so no shuffle is involved.
    """
    validated = ingest.with_validity(tables.read_table(spark, root, "loan_intake_raw"))
    processed = publish.publish_parquet(ingest.accepted(validated), f"{zone}/processed/loans")
    rejects = publish.publish_parquet(ingest.rejected(validated), f"{zone}/quarantine/loan_rejects")
    return processed, rejects


def raw_zone_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    processed, _ = ingest_intake(spark, root, publish.output_folder(spark, "raw_zone_ingest", out))
    return processed


def raw_zone_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    _, rejects = ingest_intake(spark, root, publish.output_folder(spark, "raw_zone_rejects", out))
    return rejects


def intake_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.duplicate_lines(tables.read_table(spark, root, "loan_intake_raw"))


INTAKE_DUPLICATE_LINES_SQL = """
SELECT source_file, line_no, COUNT(*) AS copies, MIN(intake_row_id) AS first_row_id,
       list_sort(list(intake_row_id))[2:] AS dropped_row_ids
FROM loan_intake_raw
GROUP BY source_file, line_no, Loan_ID, Applicant_Income, Coapplicant_Income, Loan_Amount,
         Loan_Term_Months, Credit_History, CIBIL_Score, Debt_to_Income_Ratio, Existing_EMIs,
         Number_of_Previous_Loans, Default_History_Count, Employment_Length_Years, Loan_Status,
         Property_Area, Purpose_of_Loan, Customer_Feedback
HAVING COUNT(*) >= 2
"""


def loan_features(loans: DataFrame) -> DataFrame:
    complete = risk.drop_incomplete(loans.select("Application_Key", *schemas.FEATURES, "Loan_Status"))
    return risk.label_rejections(complete)


def curated_loan_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish ``loan_features``: complete applications, eleven features and the label."""
    rows = loan_features(tables.read_distinct(spark, root, "loan_applications", schemas.FEATURES + ["Loan_Status"]))
    folder = publish.output_folder(spark, "curated_loan_features", out)
    return buckets.publish_by_application(rows, f"{folder}/loan_features", root)


CURATED_LOAN_FEATURES_SQL = """
SELECT Application_Key, Applicant_Income, Coapplicant_Income, Loan_Amount, Loan_Term_Months,
       Credit_History, CIBIL_Score, Debt_to_Income_Ratio, Existing_EMIs, Number_of_Previous_Loans,
       Default_History_Count, Employment_Length_Years,
       CASE WHEN Loan_Status = 'Rejected' THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE Applicant_Income IS NOT NULL AND Coapplicant_Income IS NOT NULL AND Loan_Amount IS NOT NULL
  AND Loan_Term_Months IS NOT NULL AND Credit_History IS NOT NULL AND CIBIL_Score IS NOT NULL
  AND Debt_to_Income_Ratio IS NOT NULL AND NOT isnan(Debt_to_Income_Ratio)
  AND Existing_EMIs IS NOT NULL AND Number_of_Previous_Loans IS NOT NULL
  AND Default_History_Count IS NOT NULL AND Employment_Length_Years IS NOT NULL
  AND Loan_Status IS NOT NULL
"""


def curated_repayment_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish per-application repayment features next to ``loan_features``."""
    keys = tables.read_table(spark, root, "loan_applications").select("Application_Key")
    rows = repayment.repayment_features(keys, tables.read_distinct(spark, root, "repayments", repayment.HISTORY_COLUMNS))
    folder = publish.output_folder(spark, "repayment_features", out)
    return buckets.publish_by_application(rows, f"{folder}/repayment_features", root)


REPAYMENT_FEATURES_SQL = """
WITH k AS (SELECT DISTINCT Application_Key FROM loan_applications),
r AS (SELECT DISTINCT * FROM repayments),
h AS (
  SELECT Application_Key, COUNT(*) AS payments,
         COUNT(*) FILTER (WHERE lower(trim(status)) = 'missed') AS missed_payments,
         CAST(SUM(COALESCE(amount_paid, 0)) AS BIGINT) AS total_paid
  FROM r GROUP BY Application_Key
)
SELECT k.Application_Key, COALESCE(payments, 0) AS payments, COALESCE(missed_payments, 0) AS missed_payments,
       COALESCE(total_paid, 0) AS total_paid
FROM k LEFT JOIN h USING (Application_Key)
"""


def application_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the four curated tables and join them: all that is known of an application in one row.

    The tables are divided alike by application, so the joins need no shuffle. Model features and
    label are NULL for incomplete applications, fraud flags for those without a loan number.
    """
    from lendcraft.plans import fraud, sentiment

    folder = publish.output_folder(spark, "application_profile", out)
    repaid = curated_repayment_features(spark, root, folder)
    feedback = sentiment.curated_customer_sentiment(spark, root, folder).select("Application_Key", "polarity", "Predicted_Sentiment")
    flags = fraud.curated_fraud_features(spark, root, folder).select("Application_Key", "FraudFlag", "Fraud_Flag")
    features = curated_loan_features(spark, root, folder)
    profile = repaid.join(feedback, "Application_Key", "left").join(flags, "Application_Key", "left")
    return profile.join(features, "Application_Key", "left")


CURRENT_LOAN_COLUMNS = ["Loan_ID", "Application_Key", "Borrower_ID", "Submitted_At", "Loan_Amount", "Loan_Status"]


def upsert_processed_loans(spark: SparkSession, batch: DataFrame, table: str, version: int | None = None) -> None:
    """Merge a batch of submissions into the current-loan table by Loan_ID.

    The latest ``Submitted_At`` wins, ties to the greater key, so an older
    submission never replaces a newer one and re-merging a batch changes nothing.
    """
    rows = batch.where(F.col("Loan_ID").isNotNull() & (F.col("Loan_ID") != "")).select(*CURRENT_LOAN_COLUMNS)
    v = merge.next_version(spark, table) if version is None else version
    merge.merge_batch(spark, table, rows, v, keys=["Loan_ID"], order=["Submitted_At", "Application_Key"])


def processed_zone_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "processed_zone_upsert", out)
    table = f"{folder}/current_loans"
    upsert_processed_loans(spark, tables.read_distinct(spark, root, "loan_applications", CURRENT_LOAN_COLUMNS), table)
    return merge.read_current(spark, table).select(*CURRENT_LOAN_COLUMNS)


PROCESSED_ZONE_UPSERT_SQL = """
SELECT Loan_ID, Application_Key, Borrower_ID, Submitted_At, Loan_Amount, Loan_Status
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE Loan_ID IS NOT NULL AND Loan_ID <> ''
QUALIFY row_number() OVER (PARTITION BY Loan_ID ORDER BY Submitted_At DESC, Application_Key DESC) = 1
"""

def merge_versions(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Add a batch of submissions to the history; one already there changes nothing."""
    rows = batch.where(F.col("Loan_ID") != "").select(*VERSION_COLUMNS)
    merge.merge_batch(spark, table, rows, merge.next_version(spark, table), keys=["Application_Key"], order=["Submitted_At"])


def loan_versions(history: DataFrame) -> DataFrame:
    """Every submission with the period in which it was its loan's valid one."""
    order = Window.partitionBy("Loan_ID").orderBy("Submitted_At", "Application_Key")
    following = F.lead("Submitted_At").over(order)
    return history.select(
        "Loan_ID", F.row_number().over(order).alias("version"), "Application_Key", F.col("Submitted_At").alias("valid_from"),
        following.alias("valid_to"), following.isNull().alias("is_current"), "Loan_Amount", "Loan_Status")


VERSION_COLUMNS = ["Loan_ID", "Application_Key", "Submitted_At", "Loan_Amount", "Loan_Status"]


def loan_version_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The full history of every loan number, kept between runs and extended by each load.

    The table holds submissions; periods follow from their order, so one that
    arrives late splits the version it falls into.
    """
    table = f"{publish.output_folder(spark, 'loan_version_history', out)}/loan_versions"
    merge_versions(spark, tables.read_table(spark, root, "loan_applications"), table)
    return loan_versions(merge.read_current(spark, table, LOAN_VERSION_SCHEMA))


LOAN_VERSION_SCHEMA = "Loan_ID STRING, Application_Key BIGINT, Submitted_At TIMESTAMP, Loan_Amount INT, Loan_Status STRING"

LOAN_VERSION_HISTORY_SQL = """
SELECT Loan_ID, CAST(row_number() OVER w AS INT) AS version, Application_Key, Submitted_At AS valid_from,
       lead(Submitted_At) OVER w AS valid_to, lead(Submitted_At) OVER w IS NULL AS is_current, Loan_Amount, Loan_Status
FROM (SELECT DISTINCT Loan_ID, Application_Key, Submitted_At, Loan_Amount, Loan_Status FROM loan_applications)
WHERE Loan_ID <> ''
WINDOW w AS (PARTITION BY Loan_ID ORDER BY Submitted_At, Application_Key)
"""

LEDGER_COLUMNS = ["payment_id", "Application_Key", "installment_no", "due_date", "amount_due", "amount_paid",
                  "paid_at", "status", "posted_at", "pay_channel"]


def merge_into_ledger(spark: SparkSession, batch: DataFrame, ledger: str, version: int | None = None) -> None:
    """Merge a repayment load into the ledger: one row per payment_id.

    Rows with equal payment_id are copies of one payment, so whichever copy is
    kept, the ledger holds the same rows after any reload in any order.
    """
    v = merge.next_version(spark, ledger) if version is None else version
    merge.merge_batch(spark, ledger, batch.select(*LEDGER_COLUMNS), v, keys=["payment_id"],
                      order=["posted_at"])


def repayment_ledger_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "repayment_ledger_merge", out)
    ledger = f"{folder}/repayment_ledger"
    merge_into_ledger(spark, tables.read_table(spark, root, "repayments"), ledger)
    return merge.read_current(spark, ledger).select(*LEDGER_COLUMNS)


REPAYMENT_LEDGER_MERGE_SQL = "SELECT DISTINCT * FROM repayments"


def loan_csv_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the loan table as headered CSV and read it back with its explicit schema."""
    folder = publish.output_folder(spark, "loan_csv_scan", out)
    csv.write_csv(tables.read_table(spark, root, "loan_applications"), f"{folder}/loans_csv")
    return csv.read_csv(spark, f"{folder}/loans_csv", schemas.LOAN_APPLICATIONS)


LOAN_CSV_SCAN_SQL = "SELECT * FROM loan_applications"


def borrower_master_ids(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One master id for each person among the borrowers, who may be entered under slightly different names."""
    folder = publish.output_folder(spark, "borrower_master_ids", out)
    found = people.same_people(tables.read_table(spark, root, "borrowers"), "Borrower_ID", "Full_Name", "Date_Of_Birth", folder)
    return found.withColumnRenamed("id", "Borrower_ID")


# Independent outputs of the nightly run written at the same time.
PARALLEL_WRITES = 4


def nightly_reports() -> dict:
    """Every report that the nightly run refreshes, by name; models and streams have runs of their own."""
    from lendcraft.plans import credit_risk, fraud, reports, sentiment, servicing

    jobs = [
        sentiment.sentiment_trends, sentiment.sentiment_by_loan_status, sentiment.feedback_term_counts,
        fraud.fraud_rate_by_property_area, fraud.fraud_rule_counts, fraud.top_fraud_alerts, fraud.channel_fraud_velocity, fraud.fraud_patterns,
        credit_risk.risk_calibration_report, credit_risk.expected_credit_loss, credit_risk.risk_distribution_by_segment,
        credit_risk.score_drift_by_channel, credit_risk.manual_review_queue, credit_risk.rejection_reasons,
        servicing.late_event_report, servicing.interaction_topic_sentiment, servicing.repeat_complainers,
        servicing.repayment_event_reconciliation, servicing.approx_distinct_borrowers_daily,
    ]
    return reports.NIGHTLY_REPORTS | {job.__name__: job for job in jobs}


@contextmanager
def shared_source(spark: SparkSession, root: str, folder: str) -> Iterator[str]:
    """A tables folder for many jobs over the same tables, for use inside a ``with`` block.

    Loans and repayments are written to ``folder`` once, divided by application.
    Dropping repeated rows and joining the two then needs no further shuffle in any job, and all
    jobs see the same rows. The other tables are read where they are. Customer interactions are
    labelled once for all reports about them.
    """
    from lendcraft.plans import servicing

    paths = {name: tables.table_path(root, name) for name in schemas.TABLES}
    divided = ["loan_applications", "repayments"]
    count = buckets.bucket_count(spark, *(paths[name] for name in divided))
    for name, path in paths.items():
        source = tables.read_table(spark, root, name)
        if name in divided:
            buckets.publish_bucketed(source, tables.table_path(folder, name), "Application_Key", count)
        else:
            buckets.link_table(spark, tables.table_path(folder, name), source.schema, path)
    try:
        servicing.share_labelled_interactions(spark, folder)
        yield folder
    finally:
        buckets.forget_tables(spark, [tables.table_path(folder, name) for name in [*paths, servicing.LABELLED_INTERACTIONS]])


def nightly_lake_refresh(spark: SparkSession, root: str, out: str | None = None,
                         parallel_writes: int = PARALLEL_WRITES) -> DataFrame:
    """Ingest intake, publish the curated tables and refresh every batch report.

    Each output goes to its own folder under the run folder; the result lists
    every table written with its folder and row count, counted from the
    written files. The outputs do not depend on each other, so up to
    ``parallel_writes`` of them run as concurrent Spark jobs, which keeps the
    cluster busy while a small report finishes. All of them read one copy of the
    loan tables, kept in the run folder (``shared_source``).
    """
    folder = publish.output_folder(spark, "nightly_lake_refresh", out)
    with shared_source(spark, root, f"{folder}/source") as source:
        results = _refresh(spark, source, folder, parallel_writes)
    processed, rejects = results.pop("intake")
    written: dict[str, DataFrame] = {"processed/loans": processed, "quarantine/loan_rejects": rejects, **results}
    summary = None
    for name, df in written.items():
        part = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(f"{folder}/{name}").alias("path"), "rows"
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def _refresh(spark: SparkSession, root: str, folder: str, parallel_writes: int) -> dict:
    """Write every output of the nightly run under ``folder``; return them by name."""
    from lendcraft.plans import fraud, sentiment

    def report(job, name):
        return lambda: publish.publish_parquet(job(spark, root), f"{folder}/reports/{name}")

    steps = {
        "intake": lambda: ingest_intake(spark, root, folder),
        "curated/loan_features": lambda: curated_loan_features(spark, root, f"{folder}/curated"),
        "curated/customer_sentiment": lambda: sentiment.curated_customer_sentiment(spark, root, f"{folder}/curated"),
        "curated/fraud_features": lambda: fraud.curated_fraud_features(spark, root, f"{folder}/curated"),
        "curated/repayment_features": lambda: curated_repayment_features(spark, root, f"{folder}/curated"),
    }
    for name, job in nightly_reports().items():
        steps[f"reports/{name}"] = report(job, name)

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}

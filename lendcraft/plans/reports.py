"""Portfolio, credit-policy, repayment and data-quality reports over the loan tables.

Every report reads the distinct applications (exact repeats once) unless it
says otherwise, groups values as stored (case and padding variants are separate
groups, NULL is its own group) and aggregates with partial, map-side
combination. Shares of a total use either a window over the already-small
aggregated result or a single scalar total.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import numeric, timeutil
from lendcraft.functions.timeutil import MICROS_PER_DAY
from lendcraft.operators import forecast, normalize, quality, repayment, sketches, windows
from lendcraft.sources import publish, tables

APPROVED, REJECTED = "Approved", "Rejected"


def _loans(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct applications with the key and ``columns`` only."""
    return tables.read_distinct(spark, root, "loan_applications", list(columns))


def approval_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Applications, approval rate and mean amount by area and purpose, with
    per-area subtotals (level 1) and a grand total (level 3)."""
    agg = _loans(spark, root, "Property_Area", "Purpose_of_Loan", "Loan_Status", "Loan_Amount").rollup("Property_Area", "Purpose_of_Loan").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("Loan_Status") == APPROVED).alias("_approved"),
        F.count(F.col("Loan_Status")).alias("_decided"),
        F.avg("Loan_Amount").alias("mean_amount"),
    )
    return agg.select(
        "Property_Area", "Purpose_of_Loan", "level", "applications",
        F.when(F.col("_decided") > 0, F.col("_approved") / F.col("_decided")).alias("approval_rate"),
        "mean_amount",
    )


APPROVAL_ROLLUP_SQL = """
SELECT Property_Area, Purpose_of_Loan, CAST(GROUPING(Property_Area, Purpose_of_Loan) AS INTEGER) AS level,
       COUNT(*) AS applications,
       CASE WHEN COUNT(Loan_Status) > 0
            THEN COUNT(*) FILTER (WHERE Loan_Status = 'Approved') / COUNT(Loan_Status) END AS approval_rate,
       AVG(Loan_Amount) AS mean_amount
FROM (SELECT DISTINCT * FROM loan_applications)
GROUP BY ROLLUP (Property_Area, Purpose_of_Loan)
"""


def monthly_portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    approved = F.col("Loan_Status") == APPROVED
    return _loans(spark, root, "Submitted_At", "Loan_ID", "Loan_Status", "Loan_Amount").groupBy(timeutil.utc_month(F.col("Submitted_At")).alias("month")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_distinct(F.when(F.col("Loan_ID") != "", F.col("Loan_ID"))).alias("distinct_loans"),
        F.count_if(approved).alias("approved"),
        F.count_if(F.col("Loan_Status") == REJECTED).alias("rejected"),
        F.coalesce(F.sum(F.when(approved, F.coalesce(F.col("Loan_Amount").cast("long"), F.lit(0)))), F.lit(0))
        .cast("long").alias("approved_amount"),
        F.avg("Loan_Amount").alias("mean_amount"),
    )


MONTHLY_PORTFOLIO_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', Submitted_At AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS applications,
       COUNT(DISTINCT CASE WHEN Loan_ID <> '' THEN Loan_ID END) AS distinct_loans,
       COUNT(*) FILTER (WHERE Loan_Status = 'Approved') AS approved,
       COUNT(*) FILTER (WHERE Loan_Status = 'Rejected') AS rejected,
       CAST(COALESCE(SUM(CASE WHEN Loan_Status = 'Approved' THEN COALESCE(Loan_Amount, 0) END), 0) AS BIGINT)
         AS approved_amount,
       AVG(Loan_Amount) AS mean_amount
FROM (SELECT DISTINCT * FROM loan_applications)
GROUP BY 1
"""


def score_band(score):
    """50-point band of a credit score in 300..900; 900 joins the 850 band."""
    in_range = (score >= 300) & (score <= 899)
    return (
        F.when(in_range, F.lit(300) + F.lit(50) * F.floor((score - 300) / 50))
        .when(score == 900, F.lit(850))
        .cast("int")
    )


def approval_rate_by_score_band(spark: SparkSession, root: str) -> DataFrame:
    decided = F.col("Loan_Status").isin(APPROVED, REJECTED)
    agg = _loans(spark, root, "CIBIL_Score", "Loan_Status").groupBy(score_band(F.col("CIBIL_Score")).alias("band_low")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(decided).alias("decided"),
        F.count_if(F.col("Loan_Status") == REJECTED).alias("_rejected"),
    )
    return agg.select("band_low", "applications", "decided",
                      F.when(F.col("decided") > 0, F.col("_rejected") / F.col("decided")).alias("rejected_share"))


APPROVAL_RATE_BY_SCORE_BAND_SQL = """
SELECT CAST(CASE WHEN CIBIL_Score BETWEEN 300 AND 899 THEN 300 + 50 * FLOOR((CIBIL_Score - 300) / 50)
                 WHEN CIBIL_Score = 900 THEN 850 END AS INTEGER) AS band_low,
       COUNT(*) AS applications,
       COUNT(*) FILTER (WHERE Loan_Status IN ('Approved', 'Rejected')) AS decided,
       CASE WHEN COUNT(*) FILTER (WHERE Loan_Status IN ('Approved', 'Rejected')) > 0
            THEN COUNT(*) FILTER (WHERE Loan_Status = 'Rejected')
                 / COUNT(*) FILTER (WHERE Loan_Status IN ('Approved', 'Rejected')) END AS rejected_share
FROM (SELECT DISTINCT * FROM loan_applications)
GROUP BY 1
"""

PSI_BANDS = [300, 550, 600, 650, 700, 750]


def score_population_stability(spark: SparkSession, root: str, expected_year: int = 2023,
                               actual_year: int = 2024) -> DataFrame:
    """Population stability of credit scores between two application years.

    Every band appears, zero counts included: the band list is a fixed
    six-row dimension joined to the counts.
    """
    score = F.col("CIBIL_Score")
    band = None
    for low, high in zip(PSI_BANDS, PSI_BANDS[1:] + [None]):
        cond = score < high if high is not None else F.lit(True)
        band = F.when(cond, low) if band is None else band.when(cond, low)
    year = timeutil.utc_year(F.col("Submitted_At"))
    counts = (
        _loans(spark, root, "CIBIL_Score", "Submitted_At")
        .where((score >= 300) & (score <= 900) & year.isin(expected_year, actual_year))
        .groupBy(band.alias("band_low"))
        .agg(F.count_if(year == expected_year).alias("_e"), F.count_if(year == actual_year).alias("_a"))
    )
    bands = spark.createDataFrame([(b,) for b in PSI_BANDS], "band_low INT")
    joined = bands.join(counts, "band_low", "left").fillna(0, subset=["_e", "_a"])
    whole = Window.partitionBy()
    e_total, a_total = F.sum("_e").over(whole), F.sum("_a").over(whole)
    shares = joined.select(
        "band_low",
        F.when(e_total > 0, F.col("_e") / e_total).otherwise(F.lit(0.0)).alias("expected_share"),
        F.when(a_total > 0, F.col("_a") / a_total).otherwise(F.lit(0.0)).alias("actual_share"),
    )
    e, a = F.col("expected_share"), F.col("actual_share")
    return shares.withColumn(
        "psi_term", F.when((e > 0) & (a > 0), (a - e) * F.log(a / e)).otherwise(F.lit(0.0))
    )


def borrower_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Approved amount per borrower and its share of the whole approved book."""
    approved = _loans(spark, root, "Borrower_ID", "Loan_Status", "Loan_Amount").where((F.col("Loan_Status") == APPROVED) & F.col("Loan_Amount").isNotNull())
    per_borrower = approved.groupBy("Borrower_ID").agg(
        F.count(F.lit(1)).alias("approved_loans"),
        F.sum(F.col("Loan_Amount").cast("long")).alias("approved_amount"),
    )
    total = approved.agg(F.sum(F.col("Loan_Amount").cast("long"))).first()[0]
    share = F.col("approved_amount") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_borrower.withColumn("book_share", share)


BORROWER_EXPOSURE_SQL = """
WITH a AS (SELECT * FROM (SELECT DISTINCT * FROM loan_applications)
           WHERE Loan_Status = 'Approved' AND Loan_Amount IS NOT NULL),
b AS (SELECT Borrower_ID, COUNT(*) AS approved_loans, CAST(SUM(Loan_Amount) AS BIGINT) AS approved_amount
      FROM a GROUP BY Borrower_ID)
SELECT Borrower_ID, approved_loans, approved_amount,
       approved_amount / (SELECT SUM(CAST(Loan_Amount AS BIGINT)) FROM a) AS book_share
FROM b
"""


def borrower_profile_360(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per borrower: applications, repayments, interactions, feedback.

    Repayments are reduced per application before the join to applications;
    every side is reduced to one row per borrower before the final joins, so
    a busy shared account never fans out.
    """
    from lendcraft.functions import kinds
    from lendcraft.plans import sentiment as sentiment_jobs
    from lendcraft.functions import text

    apps = sentiment_jobs.labelled_applications(spark, root, ["Borrower_ID", "Loan_Status"]).select(
        "Application_Key", "Borrower_ID", "Loan_Status", "Predicted_Sentiment"
    )
    pay = repayment.history_per_loan(tables.read_distinct(spark, root, "repayments", repayment.HISTORY_COLUMNS))
    per_app = apps.join(pay, "Application_Key", "left")
    app_side = per_app.groupBy("Borrower_ID").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("Loan_Status") == APPROVED).alias("approved"),
        F.sum(F.coalesce(F.col("total_paid"), F.lit(0))).cast("long").alias("total_paid"),
        F.sum(F.coalesce(F.col("missed_payments"), F.lit(0))).cast("long").alias("missed"),
        F.count_if(F.col("Predicted_Sentiment") == text.NEGATIVE).alias("negative_feedback"),
    )
    events = tables.read_distinct(spark, root, "servicing_events", ["Borrower_ID", "event_type"])
    interactions = events.where(kinds.event_kind(F.col("event_type")) == "interaction").groupBy(
        "Borrower_ID"
    ).agg(F.count(F.lit(1)).alias("interactions"))
    borrowers = tables.read_table(spark, root, "borrowers").dropDuplicates(["Borrower_ID"]).select(
        "Borrower_ID", "Customer_Segment"
    )
    counts = ["applications", "approved", "total_paid", "missed", "interactions", "negative_feedback"]
    profile = borrowers.join(app_side, "Borrower_ID", "left").join(interactions, "Borrower_ID", "left")
    return profile.select(
        "Borrower_ID", "Customer_Segment", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def loan_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Loan numbers held by two or more distinct submissions."""
    return (
        _loans(spark, root, "Loan_ID", "Borrower_ID", "Submitted_At")
        .where(F.col("Loan_ID").isNotNull())
        .groupBy("Loan_ID")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_distinct("Borrower_ID").alias("borrowers"),
            F.min("Submitted_At").alias("first_submitted"),
            F.max("Submitted_At").alias("last_submitted"),
        )
        .where(F.col("submissions") >= 2)
    )


LOAN_ID_CONFLICTS_SQL = """
SELECT Loan_ID, COUNT(DISTINCT Application_Key) AS submissions, COUNT(DISTINCT Borrower_ID) AS borrowers,
       MIN(Submitted_At) AS first_submitted, MAX(Submitted_At) AS last_submitted
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE Loan_ID IS NOT NULL
GROUP BY Loan_ID HAVING COUNT(DISTINCT Application_Key) >= 2
"""


def loan_data_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, NaNs and distinct values of every loan-table column, repeats included."""
    return quality.profile(tables.read_table(spark, root, "loan_applications"))


def feature_zscore(spark: SparkSession, root: str) -> DataFrame:
    loans = _loans(spark, root, *schemas.FEATURES)
    return normalize.zscore(loans, schemas.FEATURES, keys=["Application_Key"])


def feature_minmax(spark: SparkSession, root: str) -> DataFrame:
    loans = _loans(spark, root, *schemas.FEATURES)
    return normalize.minmax(loans, schemas.FEATURES, keys=["Application_Key"])


def _scaled_sql(kind: str) -> str:
    cols = []
    for f in schemas.FEATURES:
        v = f"CASE WHEN isnan(CAST({f} AS DOUBLE)) THEN NULL ELSE CAST({f} AS DOUBLE) END"
        if kind == "z":
            cols.append(
                f"CASE WHEN {v} IS NULL THEN NULL WHEN (SELECT stddev_pop({v}) FROM d) = 0 THEN 0.0 "
                f"ELSE ({v} - (SELECT avg({v}) FROM d)) / (SELECT stddev_pop({v}) FROM d) END AS {f}"
            )
        else:
            cols.append(
                f"CASE WHEN {v} IS NULL THEN NULL WHEN (SELECT max({v}) - min({v}) FROM d) = 0 THEN 0.0 "
                f"ELSE ({v} - (SELECT min({v}) FROM d)) / (SELECT max({v}) - min({v}) FROM d) END AS {f}"
            )
    return ("WITH d AS (SELECT DISTINCT * FROM loan_applications) SELECT Application_Key, "
            + ", ".join(cols) + " FROM d")


FEATURE_ZSCORE_SQL = _scaled_sql("z")
FEATURE_MINMAX_SQL = _scaled_sql("minmax")


def approx_amount_quantiles_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    loans = _loans(spark, root, "Purpose_of_Loan", "Loan_Amount").where(F.col("Loan_Amount").isNotNull())
    return sketches.approx_quantiles(loans, ["Purpose_of_Loan"], "Loan_Amount",
                                     {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def stratified_review_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the applications of every status.

    Each application is kept independently with the same probability, so
    every stratum is sampled at that rate; the choice is a seeded hash of the
    key, so the same seed gives the same sample on any layout.
    """
    sample = sketches.bernoulli_sample(_loans(spark, root, "Loan_Status"), "Application_Key", fraction, seed)
    return sample.select("Application_Key", "Loan_Status")


PURPOSE_SALTS = 64


def income_outliers_by_purpose(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Applicants more than ``threshold`` population standard deviations from
    their purpose group's mean income.

    Group statistics are one small row per purpose, joined back null-safely.
    """
    loans = _loans(spark, root, "Purpose_of_Loan", "Applicant_Income").where(F.col("Applicant_Income").isNotNull()).select(
        "Application_Key", "Purpose_of_Loan", "Applicant_Income"
    )
    stats = loans.groupBy(F.col("Purpose_of_Loan").alias("_purpose")).agg(
        F.avg("Applicant_Income").alias("_mean"), F.stddev_pop("Applicant_Income").alias("_std")
    )
    # a handful of purposes would be as many tasks; salting spreads each over PURPOSE_SALTS
    stats = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(PURPOSE_SALTS - 1))))
    salt = F.pmod(F.xxhash64(loans["Application_Key"]), F.lit(PURPOSE_SALTS)) == stats["_salt"]
    joined = loans.join(stats, loans["Purpose_of_Loan"].eqNullSafe(stats["_purpose"]) & salt, "inner")
    z = (F.col("Applicant_Income") - F.col("_mean")) / F.col("_std")
    return joined.where((F.col("_std") > 0) & (F.abs(z) > threshold)).select(
        "Application_Key", "Purpose_of_Loan", "Applicant_Income", z.alias("z")
    )


INCOME_OUTLIERS_BY_PURPOSE_SQL = """
WITH a AS (SELECT * FROM (SELECT DISTINCT * FROM loan_applications) WHERE Applicant_Income IS NOT NULL),
s AS (SELECT Purpose_of_Loan AS p, AVG(Applicant_Income) AS m, STDDEV_POP(Applicant_Income) AS sd
      FROM a GROUP BY Purpose_of_Loan)
SELECT Application_Key, Purpose_of_Loan, Applicant_Income, (Applicant_Income - m) / sd AS z
FROM a JOIN s ON a.Purpose_of_Loan IS NOT DISTINCT FROM s.p
WHERE sd > 0 AND ABS((Applicant_Income - m) / sd) > 3
"""


def application_velocity(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Applications per borrower in the ``days`` up to each application, ``(t - days, t]``."""
    loans = _loans(spark, root, "Borrower_ID", "Submitted_At")
    counted = windows.rolling_count(loans, "Borrower_ID", "Submitted_At", days * MICROS_PER_DAY - 1,
                                    out="apps_30d")
    return counted.select("Application_Key", "Borrower_ID", "Submitted_At", "apps_30d")


APPLICATION_VELOCITY_SQL = """
WITH a AS (SELECT DISTINCT Application_Key, Borrower_ID, Submitted_At FROM loan_applications)
SELECT Application_Key, Borrower_ID, Submitted_At,
       COUNT(*) OVER (PARTITION BY Borrower_ID ORDER BY epoch_us(Submitted_At)
                      RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW) AS apps_30d
FROM a
"""


def delinquency_buckets(spark: SparkSession, root: str, as_of: str = "2024-06-30") -> DataFrame:
    return repayment.delinquency(
        tables.read_distinct(spark, root, "repayments", ["Application_Key", "due_date", "paid_at", "amount_due"]), as_of
    )


DELINQUENCY_BUCKETS_SQL = """
WITH r AS (SELECT DISTINCT * FROM repayments WHERE due_date <= DATE '2024-06-30'),
l AS (
  SELECT Application_Key,
         MIN(CASE WHEN paid_at IS NULL OR paid_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN due_date END) AS oldest,
         SUM(CASE WHEN paid_at IS NULL OR paid_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN amount_due ELSE 0 END) AS unpaid
  FROM r GROUP BY Application_Key
), d AS (SELECT COALESCE(DATE '2024-06-30' - oldest, 0) AS dpd, unpaid FROM l)
SELECT CASE WHEN dpd = 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
            WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       COUNT(*) AS loans, CAST(SUM(unpaid) AS BIGINT) AS unpaid_amount
FROM d GROUP BY 1
"""


def vintage_missed_curve(spark: SparkSession, root: str) -> DataFrame:
    return repayment.vintage_curve(
        tables.read_distinct(spark, root, "repayments", ["Application_Key", "installment_no", "status"]),
        _loans(spark, root, "Submitted_At"),
    )


VINTAGE_MISSED_CURVE_SQL = """
WITH r AS (SELECT DISTINCT * FROM repayments),
a AS (SELECT DISTINCT Application_Key, Submitted_At FROM loan_applications),
j AS (
  SELECT CAST(date_trunc('month', a.Submitted_At AT TIME ZONE 'UTC') AS DATE) AS vintage_month,
         r.installment_no, r.Application_Key,
         MAX(CASE WHEN lower(trim(r.status)) = 'missed' THEN 1 ELSE 0 END) AS missed
  FROM r JOIN a USING (Application_Key) GROUP BY ALL
)
SELECT vintage_month, installment_no, COUNT(*) AS loans, CAST(SUM(missed) AS BIGINT) AS missed,
       SUM(missed) / COUNT(*) AS missed_share
FROM j GROUP BY vintage_month, installment_no
"""


def _repayment_days(spark: SparkSession, root: str, through: str | None) -> tuple[DataFrame, int | None]:
    """Repayment rows for month-end snapshots, and the last snapshot month.

    Snapshots run through the month-end ``through`` (``YYYY-MM-DD``), by
    default the last month-end on or before the latest due date. Exact repeats
    are not removed: every step after this takes minima and maxima, which a
    repeated row cannot change, so no deduplication shuffle is needed.
    """
    rows = tables.read_table(spark, root, "repayments").select("Application_Key", "due_date", "paid_at")
    if through is None:
        return rows, repayment.horizon_month(rows)
    return rows, repayment.last_month_end_index(datetime.date.fromisoformat(through))


def repayment_roll_rates(spark: SparkSession, root: str, through: str | None = None) -> DataFrame:
    """Month-over-month moves of loans between delinquency buckets.

    One row per month-end, bucket at that month-end and bucket at the next:
    the loans that made the move and their share of the loans in the first
    bucket.
    """
    rows, horizon = _repayment_days(spark, root, through)
    if horizon is None:
        return spark.createDataFrame(
            [], "month_end DATE, from_bucket STRING, to_bucket STRING, loans BIGINT, share_of_from DOUBLE"
        )
    return repayment.roll_rates(rows, horizon)


def collections_cure_rates(spark: SparkSession, root: str, through: str | None = None) -> DataFrame:
    """Share of loans in each delinquent bucket that are current or paid off again
    within one, two and three month-ends."""
    rows, horizon = _repayment_days(spark, root, through)
    if horizon is None:
        return spark.createDataFrame(
            [], "month_end DATE, bucket STRING, loans BIGINT, cured_within_1m DOUBLE, cured_within_2m DOUBLE, "
                "cured_within_3m DOUBLE"
        )
    return repayment.cure_rates(rows, horizon)


def borrower_segment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Share of each customer segment among applications, per UTC submission month.

    Segments compare without case or surrounding white space (``SALARIED`` is
    ``salaried``); a NULL segment and a borrower missing from the borrower
    table both count under a NULL segment. Applications are counted per
    borrower and month before the join, so the busy shared kiosk account is a
    few rows by then, and the borrower side holds one row per borrower.
    """
    per_borrower = _loans(spark, root, "Borrower_ID", "Submitted_At").groupBy(
        "Borrower_ID", timeutil.utc_month(F.col("Submitted_At")).alias("month")
    ).agg(F.count(F.lit(1)).alias("_n"))
    segments = tables.read_table(spark, root, "borrowers").select(
        "Borrower_ID", F.lower(numeric.trim_whitespace(F.col("Customer_Segment"))).alias("segment")
    )
    counts = per_borrower.join(segments, "Borrower_ID", "left").groupBy("month", "segment").agg(
        F.sum("_n").alias("applications")
    )
    month_total = F.sum("applications").over(Window.partitionBy("month"))
    return counts.select("month", "segment", "applications", (F.col("applications") / month_total).alias("share"))


BORROWER_SEGMENT_DRIFT_SQL = r"""
WITH a AS (SELECT DISTINCT Application_Key, Borrower_ID, Submitted_At FROM loan_applications),
g AS (
  SELECT CAST(date_trunc('month', a.Submitted_At AT TIME ZONE 'UTC') AS DATE) AS month,
         lower(regexp_replace(b.Customer_Segment, '^\s+|\s+$', '', 'g')) AS segment, COUNT(*) AS applications
  FROM a LEFT JOIN borrowers b ON a.Borrower_ID = b.Borrower_ID
  GROUP BY ALL
)
SELECT month, segment, applications, applications / SUM(applications) OVER (PARTITION BY month) AS share FROM g
"""


def time_to_first_missed_payment(spark: SparkSession, root: str) -> DataFrame:
    """Share of loans per customer segment that get past each installment without a missed one.

    Kaplan-Meier estimate: loans still running leave the risk set after their latest
    installment instead of counting as never missed.
    """
    missed = F.lower(F.trim("status")) == "missed"
    payments = tables.read_table(spark, root, "repayments").select("Application_Key", "installment_no", missed.alias("missed"))
    # repeated rows change neither minimum nor maximum
    times = payments.groupBy("Application_Key").agg(
        F.min(F.when(F.col("missed"), F.col("installment_no"))).alias("first"), F.max("installment_no").alias("last"))
    applications = _loans(spark, root, "Borrower_ID").select("Application_Key", "Borrower_ID")
    segments = tables.read_distinct(spark, root, "borrowers", ["Borrower_ID", "Customer_Segment"]).select(
        "Borrower_ID", F.lower(F.trim("Customer_Segment")).alias("segment"))
    # loans of a busy borrower are counted before they meet the borrower's segment
    per_borrower = times.join(applications, "Application_Key").groupBy("Borrower_ID", F.coalesce("first", "last").alias("installment_no")).agg(
        F.count("*").alias("loans"), F.count("first").alias("first_missed"))
    ended = per_borrower.join(segments, "Borrower_ID", "left").groupBy("segment", "installment_no").agg(
        F.sum("loans").alias("loans"), F.sum("first_missed").cast("long").alias("first_missed"))
    return survival(ended.where("installment_no is not null"), "segment", "installment_no", "loans", "first_missed").select(
        "segment", "installment_no", "at_risk", "first_missed", "survival")


def survival(ended: DataFrame, group: str, time: str, subjects: str, events: str) -> DataFrame:
    """Kaplan-Meier curve of each group from how many subjects ended at each time, and how many of them by the event."""
    later = Window.partitionBy(group).orderBy(F.col(time).desc())
    at_risk = ended.withColumn("at_risk", F.sum(subjects).over(later).cast("long"))
    so_far = Window.partitionBy(group).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.withColumn("survival", F.product(1 - F.col(events) / F.col("at_risk")).over(so_far))


TIME_TO_FIRST_MISSED_PAYMENT_SQL = """
WITH t AS (
    SELECT r.Application_Key, MIN(installment_no) FILTER (WHERE lower(trim(status)) = 'missed') AS first_no, MAX(installment_no) AS last_no
    FROM repayments r GROUP BY r.Application_Key),
loans AS (
    SELECT lower(trim(b.Customer_Segment)) AS segment, COALESCE(first_no, last_no) AS installment_no, first_no IS NOT NULL AS missed
    FROM (SELECT DISTINCT Application_Key, Borrower_ID FROM loan_applications) a JOIN t USING (Application_Key)
    LEFT JOIN (SELECT DISTINCT Borrower_ID, Customer_Segment FROM borrowers) b ON b.Borrower_ID = a.Borrower_ID),
steps AS (SELECT DISTINCT segment, installment_no FROM loans),
counted AS (
    SELECT s.segment, s.installment_no, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE l.missed AND l.installment_no = s.installment_no) AS first_missed
    FROM steps s JOIN loans l ON l.segment IS NOT DISTINCT FROM s.segment AND l.installment_no >= s.installment_no GROUP BY ALL)
SELECT c.segment, c.installment_no, c.at_risk, c.first_missed, product(1 - p.first_missed / p.at_risk) AS survival
FROM counted c JOIN counted p ON p.segment IS NOT DISTINCT FROM c.segment AND p.installment_no <= c.installment_no GROUP BY ALL
"""


SUMMARY_SCHEMA = "day DATE, applications BIGINT, borrowers BINARY, amounts BINARY"


def summarize_days(applications: DataFrame, store: str) -> None:
    """Store one mergeable summary for each UTC day of ``applications``, which must hold these days in full.

    A day's folder is replaced as a whole, and other days are left untouched.
    """
    daily = applications.groupBy(F.to_date("Submitted_At").alias("day")).agg(
        F.count("*").alias("applications"), F.hll_sketch_agg("Borrower_ID", F.lit(14)).alias("borrowers"),
        F.kll_sketch_agg_bigint(F.col("Loan_Amount").cast("long"), F.lit(800)).alias("amounts"))
    daily.withColumn("stored_day", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stored_day").parquet(store)


def combine_days(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Activity of the ``days`` days up to each day between the first and the last one summarized."""
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"), "last")
    reach = F.sequence(F.col("day"), F.date_add("day", days - 1))
    merged = summaries.select("applications", "borrowers", "amounts", F.explode(reach).alias("day")).groupBy("day").agg(
        F.sum("applications").alias("applications"), F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("active_borrowers"),
        F.kll_merge_agg_bigint("amounts").alias("amounts"))
    median = F.when(F.kll_sketch_get_n_bigint("amounts") > 0, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5))).cast("int")
    return calendar.join(merged, "day", "left").select(
        "day", F.coalesce("applications", F.lit(0)).cast("long").alias("applications"),
        F.coalesce("active_borrowers", F.lit(0)).cast("long").alias("active_borrowers"), median.alias("median_amount"))


def rolling_activity_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applications, active borrowers and median amount of the 30 days up to each day, from stored daily summaries.

    Distinct borrowers come from HyperLogLog sketches and medians from KLL sketches; both
    merge without rereading applications, within about 2% of the exact distinct number and rank.
    """
    store = f"{publish.output_folder(spark, 'rolling_activity_summary', out)}/days"
    summarize_days(_loans(spark, root, "Borrower_ID", "Submitted_At", "Loan_Amount"), store)
    return combine_days(spark.read.schema(SUMMARY_SCHEMA).parquet(store))


# Reports refreshed by the nightly run, each a function (spark, root).
def collections_forecast(spark: SparkSession, root: str) -> DataFrame:
    """What has been collected on each month's installments and what will be in the end."""
    payments = tables.read_distinct(spark, root, "repayments", ["due_date", "posted_at", "amount_paid"])
    return forecast.collections(payments.select(
        F.col("due_date").alias("due"), timeutil.utc_date(F.col("posted_at")).alias("posted"), F.col("amount_paid").alias("amount")))


COLLECTIONS_FORECAST_SQL = """
WITH r AS (
  SELECT datediff('month', DATE '2000-01-01', due_date) AS due, COALESCE(amount_paid, 0) AS amount,
         datediff('month', DATE '2000-01-01', CAST(posted_at AT TIME ZONE 'UTC' AS DATE)) AS posted
  FROM (SELECT DISTINCT * FROM repayments)
), l AS (SELECT MAX(posted) AS latest FROM r),
m AS (SELECT DISTINCT due, latest - due AS k FROM r, l WHERE due <= latest),
c AS (
  SELECT due, k, a.age, (SELECT COALESCE(SUM(amount), 0) FROM r WHERE r.due = m.due AND GREATEST(r.posted - r.due, 0) <= a.age) AS total
  FROM m, LATERAL (SELECT unnest(range(k + 1)) AS age) a
), f AS (
  SELECT x.age, CASE WHEN SUM(x.total) = 0 THEN 1.0 ELSE SUM(y.total) / SUM(x.total) END AS factor
  FROM c x JOIN c y ON y.due = x.due AND y.age = x.age + 1 GROUP BY x.age
)
SELECT CAST(DATE '2000-01-01' + to_months(CAST(due AS INT)) AS DATE) AS due_month, CAST(total AS BIGINT) AS collected,
       total * COALESCE((SELECT product(factor) FROM f WHERE f.age >= c.k), 1.0) AS expected_total
FROM c WHERE age = k
"""


NIGHTLY_REPORTS = {
    "approval_rollup": approval_rollup,
    "monthly_portfolio_summary": monthly_portfolio_summary,
    "approval_rate_by_score_band": approval_rate_by_score_band,
    "score_population_stability": score_population_stability,
    "borrower_exposure": borrower_exposure,
    "loan_id_conflicts": loan_id_conflicts,
    "loan_data_quality_profile": loan_data_quality_profile,
    "delinquency_buckets": delinquency_buckets,
    "vintage_missed_curve": vintage_missed_curve,
    "borrower_profile_360": borrower_profile_360,
    "repayment_roll_rates": repayment_roll_rates,
    "collections_cure_rates": collections_cure_rates,
    "collections_forecast": collections_forecast,
    "borrower_segment_drift": borrower_segment_drift,
    "approx_amount_quantiles_by_purpose": approx_amount_quantiles_by_purpose,
    "income_outliers_by_purpose": income_outliers_by_purpose,
    "application_velocity": application_velocity,
    "time_to_first_missed_payment": time_to_first_missed_payment,
    "rolling_activity_summary": rolling_activity_summary,
}

"""Credit-risk jobs: fit, score, evaluate and publish the rejection model.

Rows are the complete distinct applications (no feature and no status NULL or
NaN); ``label`` is 1 for status exactly ``Rejected``; the train/test side comes
from the key hash in ``functions.split``. The fitted model is kept as a Spark ML
pipeline and as a coefficient table in the stored-model format, which the
scoring jobs apply as a closed-form expression.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import scoring, split, timeutil
from lendcraft.operators import logistic, portfolio, repayment, risk
from lendcraft.sources import jdbc, publish, tables

MODEL_ID = "risk_lr_refit"
# Loan columns the risk jobs read.
MODEL_COLUMNS = ["Application_Key", "Borrower_ID", "Loan_ID", *schemas.FEATURES, "Loan_Status"]


def loans(spark: SparkSession, root: str) -> DataFrame:
    """The processed loan table, read with its explicit schema, repeats dropped."""
    return tables.read_distinct(spark, root, "loan_applications", MODEL_COLUMNS)


def training_split(spark: SparkSession, root: str) -> DataFrame:
    return risk.model_rows(loans(spark, root))


def train_test_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The reproducible 80/20 side of every complete application."""
    return training_split(spark, root).select("Application_Key", "split")


TRAIN_TEST_ASSIGNMENT_SQL = """
SELECT Application_Key,
       CASE WHEN substr(md5('42:' || CAST(Application_Key AS VARCHAR)), 1, 4) < 'cccd'
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE Applicant_Income IS NOT NULL AND Coapplicant_Income IS NOT NULL AND Loan_Amount IS NOT NULL
  AND Loan_Term_Months IS NOT NULL AND Credit_History IS NOT NULL AND CIBIL_Score IS NOT NULL
  AND Debt_to_Income_Ratio IS NOT NULL AND NOT isnan(Debt_to_Income_Ratio)
  AND Existing_EMIs IS NOT NULL AND Number_of_Previous_Loans IS NOT NULL
  AND Default_History_Count IS NOT NULL AND Employment_Length_Years IS NOT NULL
  AND Loan_Status IS NOT NULL
"""


def fit(rows: DataFrame, features: list[str] | None = None):
    """Fit on the training side; the rows are cached around the iterative fit only."""
    train = rows.where(F.col("split") == "train").cache()
    try:
        return risk.fit_risk_model(train, features)
    finally:
        train.unpersist()


@contextmanager
def cached(df: DataFrame):
    """``df`` cached while a job that reads it more than once writes its output."""
    df = df.cache()
    try:
        yield df
    finally:
        df.unpersist()


def credit_risk_scoring(spark: SparkSession, root: str, jdbc_url: str | None = None,
                        out: str | None = None, properties: dict | None = None) -> DataFrame:
    """The whole risk job: fit on training rows, score the test rows and replace
    the ``LoanRiskScores`` reporting table with them.

    ``Default_Probability`` is the probability of rejection. Without a JDBC URL
    the table goes to an embedded Derby database in a fresh run folder.
    """
    url = jdbc_url or jdbc.embedded_derby_url(publish.output_folder(spark, "credit_risk_scoring", out) + "/db")
    # The model rows are read by the fit and again by the scoring: cached, the
    # loan table is scanned and deduplicated once.
    with cached(training_split(spark, root)) as rows:
        model = risk.fit_risk_model(rows.where(F.col("split") == "train"))
        scores = risk.score_risk(model, rows.where(F.col("split") == "test")).select(
            "Application_Key", "Applicant_Income", "Loan_Amount", "CIBIL_Score", "Risk_Flag", "Default_Probability"
        )
        jdbc.write_jdbc_overwrite(scores, url, "LoanRiskScores", properties)
    return jdbc.read_jdbc(spark, url, "LoanRiskScores", properties, partition_column="Application_Key")


def risk_model_fit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit the model, save it (pipeline and coefficient table) and return its coefficients."""
    model = fit(training_split(spark, root))
    folder = publish.output_folder(spark, "risk_model_fit", out)
    model.write().overwrite().save(f"{folder}/pipeline")
    stored = risk.coefficient_table(spark, model, MODEL_ID)
    publish.publish_parquet(stored, f"{folder}/risk_coefficients")
    return stored.select("feature", "coefficient")


def risk_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Training and test row counts and the test-side area under the ROC curve."""
    with cached(training_split(spark, root)) as rows:
        model = risk.fit_risk_model(rows.where(F.col("split") == "train"))
        auc = risk.test_auc(risk.score_risk(model, rows.where(F.col("split") == "test")))
        counts = rows.agg(
            F.count_if(F.col("split") == "train").alias("training_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        ).first()
    return spark.createDataFrame(
        [(counts["training_rows"], counts["test_rows"], auc)], "training_rows BIGINT, test_rows BIGINT, test_auc DOUBLE"
    )


def batch_risk_scoring_full_book(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit as the risk job does, then score every complete application with its key."""
    folder = publish.output_folder(spark, "batch_risk_scoring_full_book", out)
    with cached(training_split(spark, root)) as rows:
        model = risk.fit_risk_model(rows.where(F.col("split") == "train"))
        scores = risk.score_risk(model, rows).select("Application_Key", "split", "Default_Probability", "Risk_Flag")
        return publish.publish_parquet(scores, f"{folder}/risk_scores")


def risk_model_with_repayment_features(spark: SparkSession, root: str) -> DataFrame:
    """Refit with payments, missed payments and total paid added, and score the test rows."""
    history = repayment.history_per_loan(
        tables.read_distinct(spark, root, "repayments", repayment.HISTORY_COLUMNS)
    )
    rows = risk.model_rows(loans(spark, root)).join(history, "Application_Key", "left").fillna(
        0, subset=repayment.FEATURE_COLUMNS
    )
    features = schemas.FEATURES + repayment.FEATURE_COLUMNS
    model = fit(rows, features)
    return risk.score_risk(model, rows.where(F.col("split") == "test")).select(
        "Application_Key", "Default_Probability"
    )


def stored_model(spark: SparkSession, root: str, model_id: str | None = None) -> dict[str, float]:
    return scoring.load_coefficients(tables.read_table(spark, root, "risk_coefficients"), model_id)


def stored_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every complete distinct application scored with the stored model."""
    coefs = stored_model(spark, root)
    complete = loans(spark, root).where(scoring.all_features_present())
    return risk.score_with_stored_model(complete, coefs)


def risk_scoring_stored_model(spark: SparkSession, root: str) -> DataFrame:
    return stored_model_scores(spark, root).select("Application_Key", "Default_Probability", "Risk_Flag")


def _stored_probability_sql(alias: str = "p") -> str:
    terms = " + ".join(
        f"(SELECT coefficient FROM risk_coefficients WHERE feature = '{f}') * CAST({f} AS DOUBLE)"
        for f in schemas.FEATURES
    )
    return (f"1.0 / (1.0 + exp(-((SELECT coefficient FROM risk_coefficients WHERE feature = 'intercept') "
            f"+ {terms}))) AS {alias}")


_COMPLETE_SQL = """
Applicant_Income IS NOT NULL AND Coapplicant_Income IS NOT NULL AND Loan_Amount IS NOT NULL
  AND Loan_Term_Months IS NOT NULL AND Credit_History IS NOT NULL AND CIBIL_Score IS NOT NULL
  AND Debt_to_Income_Ratio IS NOT NULL AND NOT isnan(Debt_to_Income_Ratio)
  AND Existing_EMIs IS NOT NULL AND Number_of_Previous_Loans IS NOT NULL
  AND Default_History_Count IS NOT NULL AND Employment_Length_Years IS NOT NULL
"""

RISK_SCORING_STORED_MODEL_SQL = f"""
WITH s AS (
  SELECT Application_Key, {_stored_probability_sql("Default_Probability")}
  FROM (SELECT DISTINCT * FROM loan_applications) WHERE {_COMPLETE_SQL}
)
SELECT Application_Key, Default_Probability,
       CASE WHEN Default_Probability > 0.5 THEN 1.0 ELSE 0.0 END AS Risk_Flag
FROM s
"""


def model_scores_jdbc_publish(spark: SparkSession, root: str, jdbc_url: str | None = None,
                              out: str | None = None, properties: dict | None = None) -> DataFrame:
    """Replace the reporting table with the stored-model scores and read it back.

    The write is an overwrite, so running the job twice leaves one copy.
    """
    scores = risk_scoring_stored_model(spark, root)
    url = jdbc_url or jdbc.embedded_derby_url(publish.output_folder(spark, "model_scores_jdbc_publish", out) + "/db")
    jdbc.write_jdbc_overwrite(scores, url, "LoanRiskScores", properties)
    return jdbc.read_jdbc(spark, url, "LoanRiskScores", properties, partition_column="Application_Key").select(
        "Application_Key", "Default_Probability", "Risk_Flag"
    )


def risk_calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Observed rejection rate against the stored model's probability, per 0.1 band."""
    scored = stored_model_scores(spark, root).where(F.col("Loan_Status").isin("Approved", "Rejected"))
    return scored.groupBy(scoring.probability_band(F.col("Default_Probability")).alias("band")).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("Loan_Status") == "Rejected").alias("rejected"),
        F.avg("Default_Probability").alias("mean_probability"),
    ).select("band", "applications", "rejected",
             (F.col("rejected") / F.col("applications")).alias("observed_rate"), "mean_probability")


RISK_CALIBRATION_REPORT_SQL = f"""
WITH s AS (
  SELECT Loan_Status, {_stored_probability_sql()}
  FROM (SELECT DISTINCT * FROM loan_applications)
  WHERE {_COMPLETE_SQL} AND Loan_Status IN ('Approved', 'Rejected')
), b AS (SELECT LEAST(FLOOR(p * 10), 9) / 10.0 AS band, p, Loan_Status FROM s)
SELECT band, COUNT(*) AS applications, COUNT(*) FILTER (WHERE Loan_Status = 'Rejected') AS rejected,
       COUNT(*) FILTER (WHERE Loan_Status = 'Rejected') / COUNT(*) AS observed_rate,
       AVG(p) AS mean_probability
FROM b GROUP BY band
"""


def risk_distribution_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Applications per customer segment and 0.1 band of stored-model probability.

    The borrower side is one row per borrower, so the join is key-to-key; the
    per-segment share is a window over the small aggregated result.
    """
    from pyspark.sql import Window

    # per borrower and band first, so that a very busy borrower is a few rows in the join
    scored = stored_model_scores(spark, root).groupBy(
        "Borrower_ID", scoring.probability_band(F.col("Default_Probability")).alias("band")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("Default_Probability").alias("total"))
    borrowers = tables.read_table(spark, root, "borrowers").select("Borrower_ID", "Customer_Segment")
    joined = scored.join(borrowers, "Borrower_ID", "left")
    counts = joined.groupBy("Customer_Segment", "band").agg(
        F.sum("n").alias("applications"), (F.sum("total") / F.sum("n")).alias("mean_probability"))
    segment_total = F.sum("applications").over(Window.partitionBy("Customer_Segment"))
    return counts.select(
        "Customer_Segment", "band", "applications",
        (F.col("applications") / segment_total).alias("share_of_segment"), "mean_probability",
    )


RISK_DISTRIBUTION_BY_SEGMENT_SQL = f"""
WITH s AS (
  SELECT b.Customer_Segment, {_stored_probability_sql()}
  FROM (SELECT DISTINCT * FROM loan_applications) a
  LEFT JOIN borrowers b ON a.Borrower_ID = b.Borrower_ID
  WHERE {_COMPLETE_SQL}
), g AS (
  SELECT Customer_Segment, LEAST(FLOOR(p * 10), 9) / 10.0 AS band, COUNT(*) AS applications, AVG(p) AS mean_probability
  FROM s GROUP BY ALL
)
SELECT Customer_Segment, band, applications,
       applications / SUM(applications) OVER (PARTITION BY Customer_Segment) AS share_of_segment,
       mean_probability
FROM g
"""


def manual_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Applications with a Fraud verdict or a stored-model probability above 0.8."""
    from lendcraft.operators import fraud

    coefs = stored_model(spark, root)
    book = loans(spark, root)
    p = F.when(scoring.all_features_present(), scoring.probability(coefs))
    flagged = fraud.fraud_verdict(book).select(
        "Application_Key", "Loan_ID",
        F.when(F.col("Loan_ID").isNotNull(), F.col("Fraud_Flag")).alias("Fraud_Flag"),
        p.alias("Default_Probability"),
    )
    is_fraud = F.coalesce(F.col("Fraud_Flag") == fraud.FRAUD, F.lit(False))
    is_risk = F.coalesce(F.col("Default_Probability") > 0.8, F.lit(False))
    return flagged.where(is_fraud | is_risk).withColumn(
        "reason", F.when(is_fraud & is_risk, "both").when(is_fraud, "fraud").otherwise("risk")
    )


def score_drift_by_channel(spark: SparkSession, root: str, expected_year: int = 2023,
                           actual_year: int = 2024) -> DataFrame:
    """Population stability of stored-model default probabilities per application channel.

    Complete applications are scored with the stored model and counted per
    channel and 0.1-wide probability band in each of the two UTC submission
    years. Every band of every channel appears, empty ones included; ``psi``
    is the channel's sum of ``psi_term``.
    """
    coefs = stored_model(spark, root)
    year = timeutil.utc_year(F.col("Submitted_At"))
    complete = tables.read_distinct(
        spark, root, "loan_applications", ["Channel", "Submitted_At", *schemas.FEATURES]
    ).where(
        scoring.all_features_present() & year.isin(expected_year, actual_year)
    )
    counts = complete.groupBy(
        "Channel", scoring.probability_band(scoring.probability(coefs)).alias("band")
    ).agg(F.count_if(year == expected_year).alias("_e"), F.count_if(year == actual_year).alias("_a"))
    bands = counts.select("Channel").distinct().select(
        "Channel", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("_k")
    ).select("Channel", (F.col("_k").cast("double") / F.lit(10.0)).alias("band"))
    joined = bands.join(counts, ["Channel", "band"], "left").fillna(0, subset=["_e", "_a"])
    from pyspark.sql import Window

    channel = Window.partitionBy("Channel")
    e_total, a_total = F.sum("_e").over(channel), F.sum("_a").over(channel)
    shares = joined.select(
        "Channel", "band", F.col("_e").alias("expected_count"), F.col("_a").alias("actual_count"),
        F.when(e_total > 0, F.col("_e") / e_total).otherwise(F.lit(0.0)).alias("expected_share"),
        F.when(a_total > 0, F.col("_a") / a_total).otherwise(F.lit(0.0)).alias("actual_share"),
    )
    e, a = F.col("expected_share"), F.col("actual_share")
    term = F.when((e > 0) & (a > 0), (a - e) * F.log(a / e)).otherwise(F.lit(0.0))
    return shares.withColumn("psi_term", term).withColumn("psi", F.sum("psi_term").over(channel))


SCORE_DRIFT_BY_CHANNEL_SQL = f"""
WITH s AS (
  SELECT Channel, year(Submitted_At AT TIME ZONE 'UTC') AS y, {_stored_probability_sql()}
  FROM (SELECT DISTINCT * FROM loan_applications)
  WHERE {_COMPLETE_SQL} AND year(Submitted_At AT TIME ZONE 'UTC') IN (2023, 2024)
), c AS (
  SELECT Channel, LEAST(FLOOR(p * 10), 9) / 10.0 AS band,
         COUNT(*) FILTER (WHERE y = 2023) AS e, COUNT(*) FILTER (WHERE y = 2024) AS a
  FROM s GROUP BY ALL
), g AS (
  SELECT ch.Channel, k / 10.0 AS band, COALESCE(c.e, 0) AS e, COALESCE(c.a, 0) AS a
  FROM (SELECT DISTINCT Channel FROM c) ch, range(10) r(k)
  LEFT JOIN c ON c.Channel IS NOT DISTINCT FROM ch.Channel AND c.band = k / 10.0
), sh AS (
  SELECT Channel, band, e AS expected_count, a AS actual_count,
         CASE WHEN SUM(e) OVER w > 0 THEN e / SUM(e) OVER w ELSE 0.0 END AS expected_share,
         CASE WHEN SUM(a) OVER w > 0 THEN a / SUM(a) OVER w ELSE 0.0 END AS actual_share
  FROM g WINDOW w AS (PARTITION BY Channel)
), t AS (
  SELECT *, CASE WHEN expected_share > 0 AND actual_share > 0
                 THEN (actual_share - expected_share) * ln(actual_share / expected_share) ELSE 0.0 END AS psi_term
  FROM sh
)
SELECT *, SUM(psi_term) OVER (PARTITION BY Channel) AS psi FROM t
"""


def expected_credit_loss(spark: SparkSession, root: str) -> DataFrame:
    """Expected loss of every approved loan: default probability times the amount not yet repaid.

    Interest and recoveries are left out. Every submission is a loan of its own.
    """
    approved = stored_model_scores(spark, root).where(F.col("Loan_Status") == "Approved")
    repaid = repayment.history_per_loan(
        tables.read_distinct(spark, root, "repayments", repayment.HISTORY_COLUMNS)).select("Application_Key", "total_paid")
    exposure = F.greatest(F.lit(0), F.col("Loan_Amount").cast("long") - F.coalesce("total_paid", F.lit(0)))
    return approved.join(repaid, "Application_Key", "left").select(
        "Application_Key", exposure.alias("exposure"), "Default_Probability",
        (F.col("Default_Probability") * exposure).alias("expected_loss"))


EXPECTED_CREDIT_LOSS_SQL = f"""
WITH paid AS (SELECT Application_Key, SUM(COALESCE(amount_paid, 0)) AS paid
              FROM (SELECT DISTINCT * FROM repayments) GROUP BY Application_Key),
s AS (SELECT Application_Key, Loan_Amount, {_stored_probability_sql("Default_Probability")}
      FROM (SELECT DISTINCT * FROM loan_applications) WHERE Loan_Status = 'Approved' AND {_COMPLETE_SQL})
SELECT Application_Key, CAST(GREATEST(0, Loan_Amount - COALESCE(paid, 0)) AS BIGINT) AS exposure, Default_Probability,
       Default_Probability * GREATEST(0, Loan_Amount - COALESCE(paid, 0)) AS expected_loss
FROM s LEFT JOIN paid USING (Application_Key)
"""


LOSS_LEVELS = [0.5, 0.9, 0.99]


def portfolio_loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How much the approved book can lose at worst in 50%, 90% and 99% of simulated scenarios."""
    return portfolio.loss_quantiles(expected_credit_loss(spark, root), LOSS_LEVELS)


# Effects up to this do not count as a reason.
LEAST_EFFECT = 0.0001


def rejection_reasons(spark: SparkSession, root: str, most: int = 3) -> DataFrame:
    """The features that raised the risk of every flagged application most, against the mean of the book."""
    coefs = stored_model(spark, root)
    book = loans(spark, root).where(scoring.all_features_present())
    means = book.agg(*(F.avg(F.col(f).cast("double")).alias(f) for f in schemas.FEATURES)).first()
    effects = F.array(*(
        F.struct((F.lit(coefs[f]) * (F.col(f).cast("double") - F.lit(means[f]))).alias("effect"), F.lit(f).alias("feature"))
        for f in schemas.FEATURES))
    falling = F.transform(
        F.filter(effects, lambda e: e["effect"] > LEAST_EFFECT), lambda e: F.struct((-e["effect"]).alias("lowered"), e["feature"].alias("feature")))
    flagged = risk.score_with_stored_model(book, coefs).where("Risk_Flag = 1")
    return flagged.select("Application_Key", F.posexplode(F.slice(F.array_sort(falling), 1, most)).alias("at", "reason")).select(
        "Application_Key", (F.col("at") + 1).alias("rank"), "reason.feature", (-F.col("reason.lowered")).alias("effect"))


REJECTION_REASONS_SQL = f"""
WITH book AS (SELECT DISTINCT Application_Key, {", ".join(schemas.FEATURES)} FROM loan_applications WHERE {_COMPLETE_SQL}),
flagged AS (SELECT * FROM (SELECT *, {_stored_probability_sql("p")} FROM book) WHERE p > 0.5),
v AS (UNPIVOT (SELECT Application_Key, {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in schemas.FEATURES)} FROM flagged)
      ON COLUMNS(* EXCLUDE Application_Key) INTO NAME feature VALUE x),
m AS (UNPIVOT (SELECT {", ".join(f"AVG(CAST({f} AS DOUBLE)) AS {f}" for f in schemas.FEATURES)} FROM book)
      ON COLUMNS(*) INTO NAME feature VALUE mean),
e AS (SELECT Application_Key, feature, coefficient * (x - mean) AS effect
      FROM v JOIN m USING (feature) JOIN risk_coefficients USING (feature))
SELECT Application_Key, CAST(row_number() OVER w AS INT) AS rank, feature, effect
FROM e WHERE effect > {LEAST_EFFECT}
WINDOW w AS (PARTITION BY Application_Key ORDER BY effect DESC, feature)
QUALIFY row_number() OVER w <= 3
"""


def branch_intake_scoring(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the branches' raw intake lines with the stored model and publish the scores.

    Lines pass the same cleaning and quarantine as the processed zone. Of a line
    that was delivered several times, the one with the smallest row id is scored.
    """
    from lendcraft.plans import lake

    folder = publish.output_folder(spark, "branch_intake_scoring", out)
    processed, _ = lake.ingest_intake(spark, root, folder)
    line = ["source_file", "line_no", *schemas.INTAKE_TEXT_COLUMNS]
    first = tables.read_table(spark, root, "loan_intake_raw").groupBy(*line).agg(F.min("intake_row_id").alias("intake_row_id"))
    complete = processed.join(first.select("intake_row_id"), "intake_row_id", "left_semi").where(scoring.all_features_present())
    scores = risk.score_with_stored_model(complete, stored_model(spark, root)).select(
        "intake_row_id", "Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score", "Risk_Flag", "Default_Probability")
    return publish.publish_parquet(scores, f"{folder}/intake_scores")


PENALTIES = [0.0, 0.001, 0.01, 0.1, 1.0]


def risk_model_tuning(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare ridge penalties for the rejection model by five-fold cross-validation.

    The best one, the smallest on ties, is refitted on all training rows and saved as a
    coefficient table.
    """
    folder = publish.output_folder(spark, "risk_model_tuning", out)
    train = training_split(spark, root).where(F.col("split") == "train")
    with cached(train.withColumn("fold", split.fold(F.col("Application_Key"), 5))) as rows:
        areas = risk.cross_validate(rows, PENALTIES, 5)
        best = max(areas, key=lambda a: (a[1] if a[1] is not None else 0.0, -a[0]))[0]
        refitted = logistic.fit_many(rows, schemas.FEATURES, [logistic.Task(frozenset(range(5)), best)], group="fold")
        publish.publish_parquet(risk.stored_models(spark, {MODEL_ID: refitted[0]}), f"{folder}/risk_coefficients")
    return spark.createDataFrame(
        [(penalty, area, penalty == best) for penalty, area in areas], "penalty DOUBLE, mean_auc DOUBLE, selected BOOLEAN")


def application_credit_history(spark: SparkSession, root: str) -> DataFrame:
    """What the lender knew of each borrower's other loans when an application arrived."""
    applications = tables.read_distinct(spark, root, "loan_applications", ["Borrower_ID", "Submitted_At"])
    return repayment.known_history(
        applications, tables.read_distinct(spark, root, "repayments", [*repayment.HISTORY_COLUMNS, "posted_at"]))


APPLICATION_CREDIT_HISTORY_SQL = """
WITH a AS (SELECT DISTINCT Application_Key, Borrower_ID, Submitted_At FROM loan_applications),
r AS (SELECT a.Application_Key, Borrower_ID, posted_at, amount_paid, lower(trim(status)) = 'missed' AS missed
      FROM (SELECT DISTINCT * FROM repayments) p JOIN a ON a.Application_Key = p.Application_Key)
SELECT a.Application_Key, a.Borrower_ID, COUNT(r.posted_at) AS known_payments,
       COUNT(*) FILTER (WHERE r.missed) AS known_missed, CAST(COALESCE(SUM(r.amount_paid), 0) AS BIGINT) AS known_paid
FROM a LEFT JOIN r ON r.Borrower_ID = a.Borrower_ID AND r.Application_Key != a.Application_Key AND r.posted_at < a.Submitted_At
GROUP BY a.Application_Key, a.Borrower_ID
"""


def repayment_default_risk(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predict missed installments from application features and the borrower's earlier repayments.

    Applications with repayments are learnt from, whatever their status; the
    model is saved and the test rows are scored.
    """
    folder = publish.output_folder(spark, "repayment_default_risk", out)
    repaid = repayment.history_per_loan(tables.read_distinct(spark, root, "repayments", repayment.HISTORY_COLUMNS))
    outcome = repaid.select("Application_Key", (F.col("missed_payments") > 0).cast("int").alias("label"))
    known = application_credit_history(spark, root).drop("Borrower_ID")
    complete = loans(spark, root).select("Application_Key", *schemas.FEATURES).where(scoring.all_features_present())
    side = split.split_label(F.col("Application_Key"))
    features = schemas.FEATURES + repayment.KNOWN_COLUMNS
    with cached(complete.join(outcome, "Application_Key").join(known, "Application_Key").withColumn("split", side)) as rows:
        model = risk.fit_risk_model(rows.where(F.col("split") == "train"), features)
        model.write().overwrite().save(f"{folder}/pipeline")
        scores = risk.score_risk(model, rows.where(F.col("split") == "test")).select(
            "Application_Key", F.col("label").alias("defaulted"), "Default_Probability")
        return publish.publish_parquet(scores, f"{folder}/default_scores")


def calibrated_risk_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Correct the stored model's probabilities by the decisions on the training rows, and score the test rows.

    The calibration never lowers the probability of a higher score. It is saved, so
    scoring jobs can reload it.
    """
    folder = publish.output_folder(spark, "calibrated_risk_scores", out)
    score = F.round(scoring.linear_score(stored_model(spark, root)), 9)
    with cached(training_split(spark, root).select("Application_Key", "label", "split", score.alias("score"))) as rows:
        test = rows.where(F.col("split") == "test").select(
            "Application_Key", "score", (1 / (1 + F.exp(-F.col("score")))).alias("Default_Probability"))
        train = rows.where(F.col("split") == "train")
        if train.isEmpty():
            scored = test.withColumn("Calibrated_Probability", F.lit(None).cast("double"))
        else:
            calibration = risk.fit_calibration(train)
            calibration.write().overwrite().save(f"{folder}/calibration")
            scored = calibration.transform(test)
        return publish.publish_parquet(scored.select("Application_Key", "Default_Probability", "Calibrated_Probability"), f"{folder}/scores")


def risk_model_backtest(spark: SparkSession, root: str, out: str | None = None, penalty: float = 0.01) -> DataFrame:
    """Each quarter, compare a model refitted on all earlier applications with the stored one.

    All refits share their passes over the data and are saved under their quarter.
    ``promote`` tells whether the refitted model ranks the quarter's applications better.
    """
    folder = publish.output_folder(spark, "risk_model_backtest", out)
    dated = tables.read_distinct(spark, root, "loan_applications", [*schemas.FEATURES, "Loan_Status", "Submitted_At"])
    quarter = F.to_date(F.date_trunc("quarter", "Submitted_At"))
    number = F.year("quarter") * 4 + F.quarter("quarter")
    complete = risk.label_rejections(risk.drop_incomplete(dated)).select(*schemas.FEATURES, "label", quarter.alias("quarter"))
    first = complete.agg(F.min(number)).first()[0] or 0
    with cached(complete.withColumn("group", number - first)) as rows:
        quarters = rows.groupBy("group", "quarter").agg(F.count("*").alias("test_rows"), F.sum("label").alias("rejected")).orderBy("group").collect()
        tested = quarters[1:]
        earlier = [[q for q in quarters if q["group"] < t["group"]] for t in tested]
        tasks = [logistic.Task(frozenset(q["group"] for q in qs), penalty) for qs in earlier]
        models = dict(zip([t["group"] for t in tested], logistic.fit_many(rows, schemas.FEATURES, tasks), strict=True)) if tasks else {}
        publish.publish_parquet(
            risk.stored_models(spark, {f"{MODEL_ID}_{t['quarter']}": models[t["group"]] for t in tested}), f"{folder}/risk_coefficients")
        scores = F.array(logistic.score_by_group(models, schemas.FEATURES), scoring.linear_score(stored_model(spark, root)))
        scored = rows.where(F.col("group") > 0).select("group", "label", F.posexplode(scores).alias("model", "score"))
        found = {(r["group"], r["model"]): r["auc"] for r in logistic.areas(scored, ["group", "model"]).collect()}
    results = []
    for t, qs in zip(tested, earlier, strict=True):
        trained, rejected = sum(q["test_rows"] for q in qs), sum(q["rejected"] for q in qs)
        refit, stored = found[t["group"], 0], found[t["group"], 1]
        if refit is not None and rejected in (0, trained):
            refit = 0.5
        results.append((t["quarter"], trained, t["test_rows"], refit, stored, refit is not None and refit > stored))
    return spark.createDataFrame(
        results, "quarter DATE, training_rows BIGINT, test_rows BIGINT, refit_auc DOUBLE, stored_auc DOUBLE, promote BOOLEAN")

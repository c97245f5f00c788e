"""Scoring applications with the stored risk model as their messages arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import scoring
from lendcraft.operators import fraud
from lendcraft.plans.credit_risk import stored_model
from lendcraft.sources import publish, tables, workspace
from lendcraft.streaming import runner
from lendcraft.streaming.fraud import message_stream

# Model features that a message can hold besides those that the fraud rules read.
HISTORY_FIELDS = ["Employment_Length_Years", "Number_of_Previous_Loans", "Default_History_Count"]
MESSAGE_FEATURES = ["Applicant_Income", "Loan_Amount", "CIBIL_Score", "Debt_to_Income_Ratio", *HISTORY_FIELDS]


def latest_submissions(loans: DataFrame) -> DataFrame:
    """The model features of each loan number's latest submission; ties go to the greater key."""
    latest = F.max(F.struct("Submitted_At", "Application_Key", *schemas.FEATURES)).alias("loan")
    return loans.where("Loan_ID != ''").groupBy("Loan_ID").agg(latest).select("Loan_ID", *(f"loan.{c}" for c in schemas.FEATURES))


def score_applications(applications: DataFrame, loans: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Score applications by ``seq``; details that one lacks come from its loan in ``loans``.

    The score is NULL where a feature is in neither.
    """
    known = loans.select("Loan_ID", F.struct(*schemas.FEATURES).alias("loan"))
    features = [
        (F.coalesce(c, f"loan.{c}") if c in MESSAGE_FEATURES else F.col(f"loan.{c}")).alias(c) for c in schemas.FEATURES]
    complete = applications.join(known, "Loan_ID", "left").select("seq", "Loan_ID", *features)
    p = F.when(scoring.all_features_present(), scoring.probability(coefficients))
    return complete.select("seq", "Loan_ID", p.alias("Default_Probability")).withColumn(
        "Risk_Flag", F.when(F.col("Default_Probability") > 0.5, 1.0).when(F.col("Default_Probability").isNotNull(), 0.0))


def live_risk_scoring(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every identified application message and return all scores so far.

    The loan table is reduced to its latest submissions once per start. Each
    micro-batch overwrites its own folder, so a retried one is written once, and a
    call with the same ``out`` goes on where the last one stopped.
    """
    folder = publish.output_folder(spark, "live_risk_scoring", out)
    sink, checkpoint = f"{folder}/scores", f"{folder}/_checkpoint"
    coefficients = stored_model(spark, root)
    loans = publish.publish_parquet(
        latest_submissions(tables.read_table(spark, root, "loan_applications")), f"{folder}/loans/{uuid.uuid4().hex}")
    parsed = fraud.parse_messages(message_stream(spark, root, max_files_per_trigger), ["seq"], HISTORY_FIELDS)
    applications = fraud.drop_unidentified(parsed.where(~F.col("is_corrupt")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        source = runner.batch_source(batch.sparkSession, checkpoint, batch_id)
        score_applications(batch, loans, coefficients).write.mode("overwrite").parquet(f"{sink}/batch={source}")

    runner.finish(runner.for_each_batch(applications, write_batch, checkpoint))
    schema = "seq BIGINT, Loan_ID STRING, Default_Probability DOUBLE, Risk_Flag DOUBLE"
    if not workspace.path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select("seq", "Loan_ID", "Default_Probability", "Risk_Flag")

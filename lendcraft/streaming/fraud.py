"""Streaming jobs over the application message stream.

All jobs read the message log from its earliest offset with a fixed schema and
parse it with ``operators.fraud``; the row logic is the batch code. Each job
keeps a checkpoint, so a restart resumes where it stopped:

- ``fraud_alert_stream`` appends alert rows to a Parquet table (Spark's file
  sink is exactly-once) or, retry-safe, to a JDBC table.
- ``latest_fraud_verdict_upsert`` and ``application_stream_dedup`` merge each
  micro-batch into a keyed table (``sources.merge``), so their result does not
  depend on batch boundaries.
- ``fraud_alerts_per_window`` is a windowed streaming aggregation; it keeps no
  watermark because every alert counts in its window however late it arrives.
  Its state holds one entry per window and verdict, which grows with time, not
  with traffic.
- ``stream_anomaly_scores`` computes loan-book statistics once in batch and
  applies them to the stream as literals. ``unusual_application_combinations``
  learns a joint model of four fields in batch and scores each micro-batch with it.
- ``reapplications_after_fraud_verdict`` keeps identified messages in an append-only
  log and finds earlier verdicts there, so late messages count in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.operators import anomaly, fraud, windows
from lendcraft.plans.fraud import PRODUCER_FIELDS, encode_application_events
from lendcraft.sources import jdbc, merge, publish, tables, workspace
from lendcraft.streaming import runner

ALERT_SCHEMA = (
    "Loan_ID STRING, Applicant_Income INT, Loan_Amount INT, CIBIL_Score INT, "
    "Debt_to_Income_Ratio DOUBLE, FraudFlag INT, Fraud_Flag STRING"
)


def message_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source`` itself, if it is a stream with a binary ``body`` (a broker's, say), else the log in that folder."""
    if isinstance(source, DataFrame):
        return source
    return tables.read_stream(spark, source, "application_messages", max_files_per_trigger)


def alert_stream(spark: SparkSession, source: str | DataFrame, keep: list[str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return fraud.alerts_from_messages(message_stream(spark, source, max_files_per_trigger), keep)


def start_fraud_alerts(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True, jdbc_url: str | None = None,
                       jdbc_table: str = "FraudAlerts", jdbc_properties: dict | None = None):
    """Start the alert job; appends to Parquet at ``sink`` or to a JDBC table."""
    alerts = alert_stream(spark, source)
    if jdbc_url:
        return jdbc.stream_to_jdbc(alerts, jdbc_url, jdbc_table, checkpoint, jdbc_properties,
                                   available_now=available_now)
    return runner.append_parquet(alerts, sink, checkpoint, available_now=available_now)


def fraud_alert_stream(spark: SparkSession, root: str, out: str | None = None, jdbc_url: str | None = None) -> DataFrame:
    """Run the alert job over everything that has arrived; return the alert table."""
    folder = publish.output_folder(spark, "fraud_alert_stream", out)
    sink = f"{folder}/FraudAlerts"
    if jdbc_url:
        runner.finish(start_fraud_alerts(spark, root, sink, f"{folder}/_checkpoint_jdbc", jdbc_url=jdbc_url))
        return jdbc.read_jdbc(spark, jdbc_url, "FraudAlerts").drop("batch_id", "stream_id")
    runner.finish(start_fraud_alerts(spark, root, sink, f"{folder}/_checkpoint"))
    return spark.read.schema(ALERT_SCHEMA).parquet(sink)


def loan_book_replay_screening(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay the loan book as producer messages through the alert job.

    Messages are kept in a log by application. A later run appends only
    applications that the log lacks, so replaying the same book adds no alerts.
    """
    folder = publish.output_folder(spark, "loan_book_replay_screening", out)
    log, schema = f"{folder}/messages", "Application_Key BIGINT, body BINARY"
    loans = tables.read_distinct(spark, root, "loan_applications", [column for _, column in PRODUCER_FIELDS])
    messages = encode_application_events(loans).withColumn("body", F.col("body").cast("binary"))
    if workspace.path_exists(spark, log):
        messages = messages.join(spark.read.schema(schema).parquet(log), "Application_Key", "left_anti")
    messages.write.mode("append").parquet(log)
    sink = f"{folder}/FraudAlerts"
    runner.finish(start_fraud_alerts(spark, spark.readStream.schema(schema).parquet(log), sink, f"{folder}/_checkpoint"))
    return spark.read.schema(ALERT_SCHEMA).parquet(sink)


VERDICT_COLUMNS = ["Loan_ID", "seq", "Applicant_Income", "Loan_Amount", "CIBIL_Score",
                   "Debt_to_Income_Ratio", "FraudFlag", "Fraud_Flag"]


def start_latest_verdicts(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None):
    """Merge each micro-batch into the verdict table: per Loan_ID the greatest seq wins."""
    alerts = alert_stream(spark, source, keep=["seq"], max_files_per_trigger=max_files_per_trigger)

    def merge_verdicts(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(batch.sparkSession, table, batch.select(*VERDICT_COLUMNS), runner.batch_source(batch.sparkSession, checkpoint, batch_id),
                          keys=["Loan_ID"], order=["seq"])

    return runner.for_each_batch(alerts, merge_verdicts, checkpoint, available_now=available_now)


def latest_fraud_verdict_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "latest_fraud_verdict_upsert", out)
    table = f"{folder}/fraud_verdicts"
    runner.finish(start_latest_verdicts(spark, root, table, f"{folder}/_checkpoint"))
    return merge.read_current(spark, table, f"seq BIGINT, {ALERT_SCHEMA}").select(*VERDICT_COLUMNS)


def start_stream_dedup(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the lowest-seq message of each distinct body.

    Each micro-batch is merged into a table keyed by the body bytes with the
    lowest seq winning, so a retry resent in a later batch, or an original that
    arrives after its retry, still leaves only the first message.
    """
    messages = message_stream(spark, source, max_files_per_trigger)
    parsed = fraud.parse_messages(messages, keep=["seq", "enqueued_at", "body"])
    rows = parsed.select("body", "seq", "enqueued_at", "Loan_ID", (-F.col("seq")).alias("_rank"))

    def merge_bodies(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(batch.sparkSession, table, batch, runner.batch_source(batch.sparkSession, checkpoint, batch_id), keys=["body"], order=["_rank"])

    return runner.for_each_batch(rows, merge_bodies, checkpoint, available_now=available_now)


def application_stream_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "application_stream_dedup", out)
    table = f"{folder}/first_messages"
    runner.finish(start_stream_dedup(spark, root, table, f"{folder}/_checkpoint"))
    return merge.read_current(spark, table, "seq BIGINT, enqueued_at TIMESTAMP, Loan_ID STRING").select("seq", "enqueued_at", "Loan_ID")


def start_alerts_per_window(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                            minutes: int = 15, available_now: bool = True):
    alerts = alert_stream(spark, source, keep=["enqueued_at"])
    counts = alerts.groupBy(F.window("enqueued_at", f"{minutes} minutes").alias("w"), "Fraud_Flag").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("FraudFlag") == 1).alias("screened")
    ).select(F.col("w.start").alias("window_start"), "Fraud_Flag", "alerts", "screened")

    def merge_counts(batch: DataFrame, batch_id: int) -> None:
        merge.merge_replace(batch.sparkSession, table, batch, runner.batch_source(batch.sparkSession, checkpoint, batch_id), keys=["window_start", "Fraud_Flag"])

    return runner.for_each_batch(counts, merge_counts, checkpoint, output_mode="update",
                                 available_now=available_now)


def fraud_alerts_per_window(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "fraud_alerts_per_window", out)
    table = f"{folder}/alerts_per_window"
    runner.finish(start_alerts_per_window(spark, root, table, f"{folder}/_checkpoint"))
    schema = "window_start TIMESTAMP, Fraud_Flag STRING, alerts BIGINT, screened BIGINT"
    return merge.read_current(spark, table, schema).select("window_start", "Fraud_Flag", "alerts", "screened")


ANOMALY_FIELDS = ["Applicant_Income", "Loan_Amount", "CIBIL_Score", "Debt_to_Income_Ratio"]


def history_statistics(loans: DataFrame, fields: list[str] = ANOMALY_FIELDS) -> dict[str, tuple]:
    """Mean and population standard deviation of each field, one aggregation pass."""
    aggs = []
    for f in fields:
        v = F.col(f).cast("double")
        clean = F.when(~F.isnan(v), v)
        aggs += [F.avg(clean).alias(f"{f}_mean"), F.stddev_pop(clean).alias(f"{f}_std")]
    row = loans.agg(*aggs).first()
    return {f: (row[f"{f}_mean"], row[f"{f}_std"]) for f in fields}


def anomaly_columns(stats: dict[str, tuple], threshold: float = 3.0) -> list:
    zs = []
    for f, (mean, std) in stats.items():
        if mean is None or std is None or not std > 0:
            continue
        v = F.col(f).cast("double")
        zs.append(F.when(v.isNotNull() & ~F.isnan(v), F.abs(v - F.lit(mean)) / F.lit(std)))
    score = F.greatest(*zs) if len(zs) > 1 else (zs[0] if zs else F.lit(None).cast("double"))
    return [score.alias("anomaly_score"),
            F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_anomaly")]


def start_anomaly_scores(spark: SparkSession, root: str, sink: str, checkpoint: str,
                         threshold: float = 3.0, available_now: bool = True):
    stats = history_statistics(tables.read_distinct(spark, root, "loan_applications", ANOMALY_FIELDS))
    alerts = alert_stream(spark, root)
    scored = alerts.select("Loan_ID", *ANOMALY_FIELDS, *anomaly_columns(stats, threshold))
    return runner.append_parquet(scored, sink, checkpoint, available_now=available_now)


def stream_anomaly_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "stream_anomaly_scores", out)
    sink = f"{folder}/anomaly_scores"
    runner.finish(start_anomaly_scores(spark, root, sink, f"{folder}/_checkpoint"))
    return spark.read.schema(
        "Loan_ID STRING, Applicant_Income INT, Loan_Amount INT, CIBIL_Score INT, "
        "Debt_to_Income_Ratio DOUBLE, anomaly_score DOUBLE, is_anomaly BOOLEAN"
    ).parquet(sink)


def score_combinations(model: anomaly.JointModel, alerts: DataFrame, threshold: float) -> DataFrame:
    scored = model.joint_score(alerts.select("seq", "Loan_ID", *model.fields))
    return scored.select("seq", "Loan_ID", "joint_score", F.coalesce(F.col("joint_score") > threshold, F.lit(False)).alias("is_anomaly"))


def unusual_application_combinations(
    spark: SparkSession, root: str, out: str | None = None, threshold: float = 18.47, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flag streamed applications whose income, amount, score and debt ratio are unusual in combination.

    The default threshold is what one in a thousand ordinary applications exceeds: the
    99.9% point of a chi-squared variable with four degrees of freedom. Each micro-batch
    overwrites its own folder, so a retried one is written once.
    """
    folder = publish.output_folder(spark, "unusual_application_combinations", out)
    sink, checkpoint = f"{folder}/scores", f"{folder}/_checkpoint"
    history = tables.read_distinct(spark, root, "loan_applications", ANOMALY_FIELDS)
    # one folder per start: a restarted stream learns from the history of that day
    model = anomaly.fit_joint_model(history, ANOMALY_FIELDS, f"{folder}/models/{uuid.uuid4().hex}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        source = runner.batch_source(batch.sparkSession, checkpoint, batch_id)
        score_combinations(model, batch, threshold).write.mode("overwrite").parquet(f"{sink}/batch={source}")

    runner.finish(runner.for_each_batch(alert_stream(spark, root, ["seq"], max_files_per_trigger), write_batch, checkpoint))
    schema = "seq BIGINT, Loan_ID STRING, joint_score DOUBLE, is_anomaly BOOLEAN"
    if not workspace.path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select("seq", "Loan_ID", "joint_score", "is_anomaly")


VERDICT_LOG_SCHEMA = "body_digest STRING, seq BIGINT, Loan_ID STRING, enqueued_at TIMESTAMP, Fraud_Flag STRING"


def start_verdict_log(spark: SparkSession, source: str | DataFrame, log: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append the verdict of every message with a loan number to a log, exactly once."""
    kept = ["seq", "enqueued_at", "body"]
    verdicts = alert_stream(spark, source, kept, max_files_per_trigger).where("Loan_ID != ''")
    return runner.append_parquet(
        verdicts.select(F.sha2("body", 256).alias("body_digest"), "seq", "Loan_ID", "enqueued_at", "Fraud_Flag"), log, checkpoint,
        available_now=available_now)


def reapplications(verdicts: DataFrame, days: int = 30) -> DataFrame:
    """Messages under a loan number that had a Fraud verdict in the days before; of resent bodies the first counts."""
    first = F.min(F.struct("seq", "Loan_ID", "enqueued_at", "Fraud_Flag")).alias("first")
    messages = verdicts.groupBy("body_digest").agg(first).select("first.*")
    is_fraud = F.col("Fraud_Flag") == fraud.FRAUD
    found = windows.matches_before(messages, "Loan_ID", "enqueued_at", is_fraud, days, "earlier_frauds", "last_fraud_at")
    return found.where("earlier_frauds > 0")


def reapplications_after_fraud_verdict(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Report every application under a loan number which had a Fraud verdict in the 30 days before.

    Each call takes in what has arrived since the last one with the same ``out``.
    """
    folder = publish.output_folder(spark, "reapplications_after_fraud_verdict", out)
    log = f"{folder}/verdicts"
    runner.finish(start_verdict_log(spark, root, log, f"{folder}/_checkpoint", max_files_per_trigger=max_files_per_trigger))
    return reapplications(spark.read.schema(VERDICT_LOG_SCHEMA).parquet(log))

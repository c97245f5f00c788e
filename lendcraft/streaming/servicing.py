"""Streaming jobs over the servicing event stream.

The stream is read in arrival order from its earliest file with a fixed schema.
Every job keeps a checkpoint:

- ``servicing_event_routing`` tags each event with its kind and appends it under
  ``kind=<kind>`` with Spark's exactly-once file sink, so downstream jobs prune
  to the one kind they read.
- ``interaction_sentiment_stream`` labels interaction texts as they arrive. Each
  micro-batch overwrites its own folder, so a retried batch is written once; a
  lexicon of any size uses the same sink and checkpoint.
- ``orphan_application_events`` anti-joins application events with the loan
  table (a stream-static join, re-planned per micro-batch).
- ``servicing_events_hourly`` and ``borrower_activity_counts`` drop repeated
  event ids with streaming state and keep running aggregates, merged into a
  keyed table per batch. Hours are bucketed by event time, so a late event
  updates the hour in which it happened. Events may arrive in any order, years
  late too, so the ids seen are kept for good; long runs need the RocksDB state
  store, which holds them on disk.
- ``repayment_status_upsert`` merges each batch by installment; the latest
  event time wins, so arrival order and batch boundaries do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.functions import kinds, payload, text, timeutil
from lendcraft.operators import repayment, sentiment, windows
from lendcraft.sources import merge, publish, tables, workspace
from lendcraft.streaming import runner

EVENT_COLUMNS = ["event_id", "Borrower_ID", "event_time", "received_at", "kind", "payload"]


def event_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    events = tables.read_stream(spark, root, "servicing_events", max_files_per_trigger)
    return events.withColumn("kind", kinds.event_kind(F.col("event_type")))


def servicing_event_routing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append every event under its kind; a row delivered twice lands twice."""
    folder = publish.output_folder(spark, "servicing_event_routing", out)
    sink = f"{folder}/events_by_kind"
    routed = event_stream(spark, root).select(*EVENT_COLUMNS)
    runner.finish(runner.append_parquet(routed, sink, f"{folder}/_checkpoint", partition_by=["kind"]))
    return spark.read.parquet(sink).select(*EVENT_COLUMNS)


def interaction_texts(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Interaction events with topic, text and ``extra`` payload fields."""
    kept = ["event_id", "Borrower_ID", "event_time"]
    parsed = events.where(F.col("kind") == "interaction").select(*kept, payload.parse(F.col("payload")).alias("_parsed"))
    fields = ["topic", "text"] + list(extra or [])
    return parsed.select(*kept, *[payload.text_field(F.col("_parsed"), f).alias(f) for f in fields])


def interaction_rows(
    events: DataFrame, lexicon: "text.Lexicon | sentiment.LexiconTable", extra: list[str] | None = None
) -> DataFrame:
    """Interaction events with topic, text (and ``extra`` payload fields) and their label."""
    return sentiment.label_feedback(interaction_texts(events, extra), lexicon, text_col="text")


INTERACTION_SENTIMENT_COLUMNS = ["event_id", "Borrower_ID", "topic", "Predicted_Sentiment"]


def interaction_sentiment_stream(
    spark: SparkSession, root: str, out: str | None = None, max_inline_terms: int = text.MAX_LEXICON_TERMS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    folder = publish.output_folder(spark, "interaction_sentiment_stream", out)
    schema = "event_id BIGINT, Borrower_ID BIGINT, topic STRING, Predicted_Sentiment STRING"
    lexicon = sentiment.load_lexicon(tables.read_table(spark, root, "sentiment_lexicon"), max_inline_terms)
    sink, checkpoint = f"{folder}/interaction_sentiment", f"{folder}/_checkpoint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        labelled = sentiment.label_feedback(batch, lexicon, text_col="text").select(*INTERACTION_SENTIMENT_COLUMNS)
        source = runner.batch_source(batch.sparkSession, checkpoint, batch_id)
        labelled.write.mode("overwrite").parquet(f"{sink}/batch={source}")

    runner.finish(runner.for_each_batch(interaction_texts(event_stream(spark, root, max_files_per_trigger)), write_batch, checkpoint))
    if not workspace.path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink).select(*INTERACTION_SENTIMENT_COLUMNS)


def orphan_application_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Application events whose Loan_ID is missing or unknown to the loan table."""
    folder = publish.output_folder(spark, "orphan_application_events", out)
    sink = f"{folder}/orphan_events"
    known = tables.read_table(spark, root, "loan_applications").select("Loan_ID").where(
        F.col("Loan_ID").isNotNull()
    ).distinct()
    parsed = payload.parse(F.col("payload"))
    apps = event_stream(spark, root).where(F.col("kind") == "application").select(
        "event_id", "Borrower_ID", payload.text_field(parsed, "Loan_ID").alias("Loan_ID")
    )
    orphans = apps.join(known, on="Loan_ID", how="left_anti").select("event_id", "Borrower_ID", "Loan_ID")
    runner.finish(runner.append_parquet(orphans, sink, f"{folder}/_checkpoint"))
    return spark.read.schema("event_id BIGINT, Borrower_ID BIGINT, Loan_ID STRING").parquet(sink)


def distinct_events(events: DataFrame) -> DataFrame:
    """The stream with repeated event ids dropped, however far apart the copies arrive."""
    return events.dropDuplicates(["event_id"])


def servicing_events_hourly(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "servicing_events_hourly", out)
    checkpoint = f"{folder}/_checkpoint"
    table = f"{folder}/events_hourly"
    counts = (
        distinct_events(event_stream(spark, root, max_files_per_trigger))
        .where(F.col("event_time").isNotNull())
        .groupBy(timeutil.utc_hour(F.col("event_time")).alias("hour_start"), "kind")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def merge_counts(batch: DataFrame, batch_id: int) -> None:
        merge.merge_replace(batch.sparkSession, table, batch, runner.batch_source(batch.sparkSession, checkpoint, batch_id), keys=["hour_start", "kind"])

    runner.finish(runner.for_each_batch(counts, merge_counts, checkpoint, output_mode="update"))
    return merge.read_current(spark, table, counts.schema).select("hour_start", "kind", "events")


def borrower_activity_counts(spark: SparkSession, root: str, out: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "borrower_activity_counts", out)
    checkpoint = f"{folder}/_checkpoint"
    table = f"{folder}/borrower_activity"
    totals = (
        distinct_events(event_stream(spark, root, max_files_per_trigger))
        .groupBy("Borrower_ID")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("kind") == "application").alias("applications"),
            F.count_if(F.col("kind") == "repayment").alias("repayments"),
            F.count_if(F.col("kind") == "interaction").alias("interactions"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def merge_totals(batch: DataFrame, batch_id: int) -> None:
        merge.merge_replace(batch.sparkSession, table, batch, runner.batch_source(batch.sparkSession, checkpoint, batch_id), keys=["Borrower_ID"])

    runner.finish(runner.for_each_batch(totals, merge_totals, checkpoint, output_mode="update"))
    return merge.read_current(spark, table, totals.schema).select(
        "Borrower_ID", "events", "applications", "repayments", "interactions", "last_received_at"
    )


def repayment_updates(events: DataFrame) -> DataFrame:
    """Repayment updates whose payload names an installment by integer key and number."""
    parsed = F.col("_parsed")
    updates = events.where(F.col("kind") == "repayment").select(
        "event_id", "event_time", payload.parse(F.col("payload")).alias("_parsed"))
    return updates.select(
        "event_id",
        "event_time",
        payload.integer_field(parsed, "Application_Key").alias("Application_Key"),
        payload.integer_field(parsed, "installment_no", "int").alias("installment_no"),
        payload.text_field(parsed, "status").alias("status"),
        payload.integer_field(parsed, "amount").alias("amount"),
    ).where(F.col("Application_Key").isNotNull() & F.col("installment_no").isNotNull())


def repayment_status_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = publish.output_folder(spark, "repayment_status_upsert", out)
    checkpoint = f"{folder}/_checkpoint"
    table = f"{folder}/installment_status"
    updates = repayment_updates(event_stream(spark, root))

    def merge_updates(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(batch.sparkSession, table, batch, runner.batch_source(batch.sparkSession, checkpoint, batch_id),
                          keys=["Application_Key", "installment_no"], order=["event_time", "event_id"])

    runner.finish(runner.for_each_batch(updates, merge_updates, checkpoint))
    return merge.read_current(spark, table, updates.schema).select(
        "Application_Key", "installment_no", "status", "amount", F.col("event_time").alias("updated_at")
    )


CONTACT_SPAN_US = 7 * timeutil.MICROS_PER_DAY


def missed_payment_contacts(spark: SparkSession, root: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """For each missed payment, when the borrower first got in touch within a week.

    The stream appends missed payments and contacts to a narrow table; the view
    is computed from it, so an event counts in full however late it arrives.
    """
    folder = publish.output_folder(spark, "missed_payment_contacts", out)
    sink = f"{folder}/missed_and_contacts"
    parsed = payload.parse(F.col("payload"))
    missed = (F.col("kind") == "repayment") & payload.has_text(parsed, "status") & repayment.is_missed(
        payload.text_field(parsed, "status"))
    is_contact = F.col("kind") == "interaction"
    chosen = event_stream(spark, root, max_files_per_trigger).where(F.col("event_time").isNotNull() & (is_contact | missed)).select(
        "event_id", "Borrower_ID", "event_time", is_contact.alias("is_contact"))
    runner.finish(runner.append_parquet(chosen, sink, f"{folder}/_checkpoint"))
    events = spark.read.schema("event_id BIGINT, Borrower_ID BIGINT, event_time TIMESTAMP, is_contact BOOLEAN").parquet(sink).distinct()
    return windows.first_after(events, "Borrower_ID", "event_time", "is_contact", CONTACT_SPAN_US, "first_contact_at").withColumnRenamed(
        "event_time", "missed_at")

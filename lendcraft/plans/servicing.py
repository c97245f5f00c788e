"""Batch reports over the servicing events (repeated event ids count once).

Kinds come from ``functions.kinds``; interaction texts are labelled with the
same lexicon code as customer feedback. Per-borrower time windows use
``operators.windows``, which split a busy shared account across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcraft.functions import kinds, payload, text, timeutil
from lendcraft.functions.timeutil import MICROS_PER_SECOND
from lendcraft.operators import sentiment, sketches, windows
from lendcraft.sources import buckets, publish, tables
from lendcraft.streaming import servicing as streams


def events(spark: SparkSession, root: str, distinct: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Servicing events with their kind; ``columns`` limits what distinct events are read and compared by."""
    if distinct:
        rows = tables.read_distinct(spark, root, "servicing_events", columns and ["event_type", *columns])
    else:
        rows = tables.read_table(spark, root, "servicing_events")
    return rows.withColumn("kind", kinds.event_kind(F.col("event_type")))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day and kind: events, late (over an hour), future-dated and untimed."""
    late = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time")) > 3600 * MICROS_PER_SECOND
    return events(spark, root, columns=["event_time", "received_at"]).groupBy(timeutil.utc_date(F.col("received_at")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        F.count_if(F.coalesce(F.col("event_time") > F.col("received_at"), F.lit(False))).alias("future"),
        F.count_if(F.col("event_time").isNull()).alias("no_time"),
    )


_KIND_SQL = """CASE lower(trim(event_type, ' \t\n\r'))
  WHEN 'loan_application' THEN 'application' WHEN 'repayment_update' THEN 'repayment'
  WHEN 'customer_interaction' THEN 'interaction' ELSE 'unknown' END"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, {_KIND_SQL} AS kind,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late,
       COUNT(*) FILTER (WHERE event_time > received_at) AS future,
       COUNT(*) FILTER (WHERE event_time IS NULL) AS no_time
FROM (SELECT DISTINCT * FROM servicing_events)
GROUP BY 1, 2
"""


def interaction_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of interactions per borrower, split by gaps over ``gap_minutes``."""
    rows = events(spark, root).where((F.col("kind") == "interaction") & F.col("event_time").isNotNull())
    return windows.sessionize(rows, "Borrower_ID", "event_time", gap_minutes * 60 * MICROS_PER_SECOND).select(
        "Borrower_ID", "session_start", "session_end", "events"
    )


INTERACTION_SESSIONS_SQL = f"""
WITH e AS (
  SELECT Borrower_ID, event_time FROM (SELECT DISTINCT * FROM servicing_events)
  WHERE {_KIND_SQL} = 'interaction' AND event_time IS NOT NULL
), g AS (
  SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS s
  FROM e WINDOW w AS (PARTITION BY Borrower_ID ORDER BY event_time)
), n AS (
  SELECT *, SUM(s) OVER (PARTITION BY Borrower_ID ORDER BY event_time, s DESC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT Borrower_ID, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS events
FROM n GROUP BY Borrower_ID, sid
"""


def lexicon(spark: SparkSession, root: str) -> "text.Lexicon | sentiment.LexiconTable":
    return sentiment.load_lexicon(tables.read_table(spark, root, "sentiment_lexicon"))


LABELLED_INTERACTIONS = "labelled_interactions"


def labelled_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct interactions with topic, channel and label, as ``share_labelled_interactions`` stored them if it did."""
    shared = buckets.catalog_name(tables.table_path(root, LABELLED_INTERACTIONS))
    if spark.catalog.tableExists(shared):
        return spark.table(shared)
    interactions = events(spark, root, columns=["Borrower_ID", "event_time", "payload"])
    return streams.interaction_rows(interactions, lexicon(spark, root), extra=["channel"]).drop("text")


def share_labelled_interactions(spark: SparkSession, root: str) -> None:
    """Label the interactions once for all reports that read the tables folder ``root``, and store them in it."""
    path = tables.table_path(root, LABELLED_INTERACTIONS)
    labelled = publish.publish_parquet(labelled_interactions(spark, root), path)
    buckets.link_table(spark, path, labelled.schema, path)


def repeat_complainers(spark: SparkSession, root: str, days: int = 7, threshold: int = 3) -> DataFrame:
    """Borrowers with ``threshold`` negative interactions within ``days`` days."""
    negative = labelled_interactions(spark, root).where(
        (F.col("Predicted_Sentiment") == text.NEGATIVE) & F.col("event_time").isNotNull()
    ).select("Borrower_ID", "event_time")
    counted = windows.rolling_count(negative, "Borrower_ID", "event_time", days * 86400 * MICROS_PER_SECOND,
                                    out="_in_span")
    per_borrower = counted.groupBy("Borrower_ID").agg(
        F.count(F.lit(1)).alias("negative_events"),
        F.min(F.when(F.col("_in_span") >= threshold, F.col("event_time"))).alias("first_streak_end"),
    )
    return per_borrower.where(F.col("first_streak_end").isNotNull())


def servicing_payload_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count events by kind and payload verdict; quarantine those that are not valid."""
    parsed = F.col("_parsed")
    ev = events(spark, root).withColumn("_parsed", payload.parse(F.col("payload")))
    obj = payload.is_object(parsed)
    incomplete = (
        ((F.col("kind") == "application") & ~payload.has_text(parsed, "Loan_ID"))
        | ((F.col("kind") == "repayment") & (
            payload.integer_field(parsed, "Application_Key").isNull()
            | payload.integer_field(parsed, "installment_no").isNull()))
        | ((F.col("kind") == "interaction") & payload.text_field(parsed, "channel").isNull())
    )
    verdict = (
        F.when(F.col("payload").isNull(), "missing")
        .when(~obj, "malformed")
        .when(incomplete, "incomplete")
        .otherwise("valid")
    )
    judged = ev.withColumn("verdict", verdict).drop("_parsed")
    folder = publish.output_folder(spark, "servicing_payload_validation", out)
    judged.where(F.col("verdict") != "valid").drop("kind").write.mode("overwrite").parquet(
        f"{folder}/quarantine/servicing_events"
    )
    return judged.groupBy("kind", "verdict").agg(F.count(F.lit(1)).alias("events"))


def interaction_topic_sentiment(spark: SparkSession, root: str) -> DataFrame:
    rows = labelled_interactions(spark, root)
    return rows.groupBy("topic", "channel").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(F.col("Predicted_Sentiment") == text.POSITIVE).alias("positive"),
        F.count_if(F.col("Predicted_Sentiment") == text.NEGATIVE).alias("negative"),
        F.count_if(F.col("Predicted_Sentiment") == text.NEUTRAL).alias("neutral"),
    ).withColumn("negative_share", F.col("negative") / F.col("interactions"))


def heavy_hitter_borrowers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Borrowers holding at least ``min_share`` of all servicing events (every row counts)."""
    rows = tables.read_table(spark, root, "servicing_events").select("Borrower_ID")
    return sketches.heavy_hitters(rows, "Borrower_ID", min_share)


def approx_distinct_borrowers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct borrowers per UTC day of arrival.

    The count is exact: (day, borrower) pairs are deduplicated map-side and
    then counted per day, two shuffles of at most one row per pair. A
    HyperLogLog sketch (``sketches.approx_distinct``) needs no pair shuffle but
    can miss by one on a small day, which is more than 5% of a dozen.
    """
    rows = tables.read_table(spark, root, "servicing_events").select(
        timeutil.utc_date(F.col("received_at")).alias("day"), "Borrower_ID"
    )
    return sketches.distinct_per_group(rows, ["day"], "Borrower_ID", out="active_borrowers")


def repayment_event_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of matching streamed repayment updates against the ledger.

    The ledger is first reduced to one row per installment with the set of
    amounts paid, so each update matches at most one row.
    """
    parsed = F.col("_parsed")
    repayments = events(spark, root, columns=["payload"]).where(F.col("kind") == "repayment").select(payload.parse(F.col("payload")).alias("_parsed"))
    updates = repayments.select(
        payload.is_object(parsed).alias("_obj"),
        *[payload.integer_field(parsed, name).alias(name) for name in ("Application_Key", "installment_no", "amount")],
    )
    ledger = tables.read_distinct(spark, root, "repayments", ["Application_Key", "installment_no", "amount_paid"]).groupBy(
        "Application_Key", F.col("installment_no").cast("long").alias("installment_no")
    ).agg(F.collect_set(F.col("amount_paid").cast("long")).alias("_paid"), F.lit(True).alias("_known"))
    joined = updates.join(ledger, ["Application_Key", "installment_no"], "left")
    bad = (~F.col("_obj")) | F.col("Application_Key").isNull() | F.col("installment_no").isNull() | F.col("amount").isNull()
    outcome = (
        F.when(bad, "bad_payload")
        .when(F.col("_known").isNull(), "no_installment")
        .when(F.array_contains(F.col("_paid"), F.col("amount")), "same_amount")
        .otherwise("other_amount")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("updates"))

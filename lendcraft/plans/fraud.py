"""Batch fraud jobs: the stream's rules over the loan book and alert reports.

The alert reports read ``application_messages`` in batch through exactly the
code the streaming job runs (``operators.fraud.alerts_from_messages``), so a
report over the message log equals one over the published alert stream.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendcraft.functions import timeutil
from lendcraft.operators import components, fraud
from lendcraft.sources import buckets, publish, tables

FRAUD_COLUMNS = ["Application_Key", "Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score",
                 "Debt_to_Income_Ratio", "FraudFlag", "Fraud_Flag"]


def fraud_features(loans: DataFrame, rules: fraud.FraudRules = fraud.DEFAULT_RULES) -> DataFrame:
    """Screening and verdict flags of every identified, distinct application."""
    return fraud.flag_applications(loans, rules)


def curated_fraud_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the curated ``fraud_features`` table, replacing the previous version."""
    loans = tables.read_distinct(spark, root, "loan_applications", FRAUD_COLUMNS[:6])
    rows = fraud_features(loans).select(*FRAUD_COLUMNS)
    folder = publish.output_folder(spark, "curated_fraud_features", out)
    return buckets.publish_by_application(rows, f"{folder}/fraud_features", root)


CURATED_FRAUD_FEATURES_SQL = """
SELECT Application_Key, Loan_ID, Applicant_Income, Loan_Amount, CIBIL_Score, Debt_to_Income_Ratio,
       CASE WHEN CAST(Loan_Amount AS BIGINT) > CAST(Applicant_Income AS BIGINT) * 5
              OR CIBIL_Score < 600 OR Debt_to_Income_Ratio > 0.7 THEN 1 ELSE 0 END AS FraudFlag,
       CASE WHEN CIBIL_Score < 550 OR Debt_to_Income_Ratio > 2 OR Applicant_Income = 0
            THEN 'Fraud' ELSE 'Normal' END AS Fraud_Flag
FROM (SELECT DISTINCT * FROM loan_applications)
WHERE Loan_ID IS NOT NULL
"""


def message_alerts(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """The alert rows of the message log, read in batch."""
    return fraud.alerts_from_messages(tables.read_table(spark, root, "application_messages"), keep)


def fraud_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many alert rows trigger each of the six rules, and their share."""
    return fraud.rule_counts(message_alerts(spark, root))


def top_alerts(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest Fraud-verdict alerts by amount, ranked 1..k.

    A full tie-break makes the ranking deterministic. ``orderBy().limit()``
    plans as a per-partition top-k merged once, so only ``k`` rows per
    partition ever move.
    """
    order = [
        F.col("Loan_Amount").desc_nulls_last(),
        F.col("Loan_ID").asc_nulls_last(),
        F.col("Applicant_Income").asc_nulls_last(),
        F.col("CIBIL_Score").asc_nulls_last(),
        F.col("Debt_to_Income_Ratio").asc_nulls_last(),
    ]
    top = alerts.where(F.col("Fraud_Flag") == fraud.FRAUD).orderBy(*order).limit(k)
    ranked = top.withColumn("alert_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("alert_rank", "Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score",
                         "Debt_to_Income_Ratio", "FraudFlag")


def top_fraud_alerts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return top_alerts(message_alerts(spark, root), k)


def fraud_rate_by_property_area(spark: SparkSession, root: str) -> DataFrame:
    """Screened and fraud shares of the identified loan book per property area."""
    loans = tables.read_distinct(spark, root, "loan_applications", FRAUD_COLUMNS[:6] + ["Property_Area"])
    flagged = fraud_features(loans)
    return flagged.groupBy("Property_Area").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("FraudFlag") == 1).alias("screened"),
        F.count_if(F.col("Fraud_Flag") == fraud.FRAUD).alias("fraud"),
    ).withColumn("fraud_share", F.col("fraud") / F.col("applications"))


FRAUD_RATE_BY_PROPERTY_AREA_SQL = """
WITH f AS (
  SELECT Property_Area,
         CASE WHEN CAST(Loan_Amount AS BIGINT) > CAST(Applicant_Income AS BIGINT) * 5
                OR CIBIL_Score < 600 OR Debt_to_Income_Ratio > 0.7 THEN 1 ELSE 0 END AS FraudFlag,
         CASE WHEN CIBIL_Score < 550 OR Debt_to_Income_Ratio > 2 OR Applicant_Income = 0
              THEN 'Fraud' ELSE 'Normal' END AS Fraud_Flag
  FROM (SELECT DISTINCT * FROM loan_applications)
  WHERE Loan_ID IS NOT NULL
)
SELECT Property_Area, COUNT(*) AS applications,
       COUNT(*) FILTER (WHERE FraudFlag = 1) AS screened,
       COUNT(*) FILTER (WHERE Fraud_Flag = 'Fraud') AS fraud,
       COUNT(*) FILTER (WHERE Fraud_Flag = 'Fraud') / COUNT(*) AS fraud_share
FROM f GROUP BY Property_Area
"""


def message_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Messages counted by parse outcome: not JSON, no loan id, or key spelling.

    Key presence comes from a second parse of the body as a string map, which
    keeps keys whose value is null; the outcome itself needs no driver step.
    """
    from pyspark.sql import types as T

    from lendcraft import schemas
    from lendcraft.functions import wire

    body = wire.decode_body(F.col("body"))
    parsed = wire.parse_raw(body)
    keys = F.map_keys(F.from_json(body, T.MapType(T.StringType(), T.StringType())))
    consumer = F.arrays_overlap(keys, F.array(*[F.lit(k) for k in schemas.CONSUMER_KEYS]))
    producer = F.arrays_overlap(keys, F.array(*[F.lit(k) for k in schemas.PRODUCER_KEYS]))
    loan_id = F.coalesce(parsed["Loan_ID"], parsed["LoanID"])
    outcome = (
        F.when(~wire.is_json_object(parsed), "not_json")
        .when(loan_id.isNull(), "no_loan_id")
        .when(F.coalesce(consumer, F.lit(False)) & F.coalesce(producer, F.lit(False)), "mixed")
        .when(F.coalesce(consumer, F.lit(False)), "consumer")
        .otherwise("producer")
    )
    messages = tables.read_table(spark, root, "application_messages")
    return messages.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("messages"))


# Producer key of each loan column, in message order.
PRODUCER_FIELDS = [
    ("LoanID", "Loan_ID"),
    ("ApplicantIncome", "Applicant_Income"),
    ("LoanAmount", "Loan_Amount"),
    ("CIBILScore", "CIBIL_Score"),
    ("DebtToIncomeRatio", "Debt_to_Income_Ratio"),
    ("EmploymentYears", "Employment_Length_Years"),
    ("PreviousLoans", "Number_of_Previous_Loans"),
    ("DefaultHistory", "Default_History_Count"),
    ("PropertyArea", "Property_Area"),
]


def encode_application_events(loans: DataFrame) -> DataFrame:
    """One JSON message per loan row with the producer's keys.

    Numbers are JSON numbers; a NULL or NaN value leaves its key out, as
    ``to_json`` drops NULL fields. A distributed replacement for replaying a
    file row by row from one machine.
    """
    fields = []
    for key, column in PRODUCER_FIELDS:
        c = F.col(column)
        if column == "Debt_to_Income_Ratio":
            c = F.when(~F.isnan(c), c)
        fields.append(c.alias(key))
    return loans.select("Application_Key", F.to_json(F.struct(*fields)).alias("body"))


def application_event_encoding(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Encode every distinct application and write the bodies as replayable text files."""
    loans = tables.read_distinct(spark, root, "loan_applications", [column for _, column in PRODUCER_FIELDS])
    events = encode_application_events(loans)
    folder = publish.output_folder(spark, "application_event_encoding", out)
    events.select("body").write.mode("overwrite").text(f"{folder}/application_events")
    return events


def read_replayed_events(spark: SparkSession, path: str) -> DataFrame:
    """The replay files as a message stream with a binary ``body``."""
    return spark.readStream.text(path).select(F.col("value").cast("binary").alias("body"))


def channel_fraud_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Fraud verdicts per application channel and week of arrival in the message stream.

    Messages carry no channel, so an alert takes that of the latest submission
    under its loan number; unknown numbers form the NULL channel. Alerts are
    counted per number and week before the join.
    """
    alerts = fraud.alerts_from_messages(tables.read_table(spark, root, "application_messages"), keep=["enqueued_at"])
    weekly = alerts.groupBy("Loan_ID", F.trunc(timeutil.utc_date(F.col("enqueued_at")), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("Fraud_Flag") == "Fraud").alias("bad"))
    channels = tables.read_table(spark, root, "loan_applications").where("Loan_ID != ''").groupBy("Loan_ID").agg(
        F.max_by("Channel", F.struct("Submitted_At", "Application_Key")).alias("Channel"))
    return weekly.join(channels, "Loan_ID", "left").groupBy("Channel", "week").agg(
        F.sum("n").alias("alerts"), F.sum("bad").alias("fraud")
    ).withColumn("fraud_share", F.col("fraud") / F.col("alerts"))


def linked_borrower_rings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Groups of borrowers connected, directly or through others, by shared loan numbers."""
    folder = publish.output_folder(spark, "linked_borrower_rings", out)
    filed = tables.read_table(spark, root, "loan_applications").where("Loan_ID != ''").select("Loan_ID", "Borrower_ID").distinct()
    # every borrower of a loan number is linked with its smallest one
    first = filed.groupBy("Loan_ID").agg(F.min("Borrower_ID").alias("a"))
    links = filed.join(first, "Loan_ID").where("a != Borrower_ID").select("a", F.col("Borrower_ID").alias("b")).distinct()
    others = components.components(spark, links, f"{folder}/steps")
    members = others.union(others.select("component", "component")).distinct().toDF("Borrower_ID", "ring_id")
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("borrowers"))
    loans = filed.join(members, "Borrower_ID").select("ring_id", "Loan_ID").distinct().groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("loans"))
    return members.join(sizes, "ring_id").join(loans, "ring_id").select("Borrower_ID", "ring_id", "borrowers", "loans")


def _common_pairs(rows: DataFrame, traits: list[str], enough: Column) -> dict[tuple[str, str], list[Column]]:
    """For every two traits, the pairs of values that at least ``enough`` rows have."""
    pairs = {pair: [] for pair in combinations(traits, 2)}
    each = F.explode(F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs)))
    found = rows.select(each.alias("pair")).select("pair.*").where("x is not null and y is not null").groupBy("a", "b", "x", "y").agg(F.count("*").alias("n"))
    # as with single values, their number has a bound that does not depend on the rows
    for row in found.where(F.col("n") >= enough).collect():
        pairs[row["a"], row["b"]].append(F.struct(F.lit(row["x"]), F.lit(row["y"])))
    return pairs


def common_patterns(rows: DataFrame, traits: list[str], hit: str, min_share: float = 0.01) -> DataFrame:
    """Every combination of trait values that at least ``min_share`` of all rows have, with its rows and hits.

    A combination is never more common than each of its values or pairs of values. Rarer values are
    blanked before any are combined, and a value is blanked beside one that it is rarely seen with.
    Rows with equal traits left are then counted as one, and all subsets of their traits are summed
    from these counts. NULL values are no traits. ``rows`` is read several times.
    """
    total = rows.count()
    enough = F.lit(min_share) * total - 1e-9
    each = rows.select(F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in traits))).alias("x")).select("x.*")
    common = {t: [] for t in traits}
    # at most 1 / min_share values of each trait can be common
    for row in each.where("value is not null").groupBy("trait", "value").agg(F.count("*").alias("n")).where(F.col("n") >= enough).collect():
        common[row["trait"]].append(row["value"])
    kept = rows.select(hit, *(F.when(F.col(t).isin(common[t]), F.col(t)).alias(t) for t in traits))
    counted = kept.groupBy(*traits).agg(F.count("*").alias("rows"), F.count_if(hit).alias("hits"))
    # A trait with many values leaves fewest others beside each of them, so it is combined first.
    order = sorted(traits, key=lambda t: -len(common[t]))
    together = _common_pairs(kept, order, enough)
    for i, trait in enumerate(order):
        # with and without the trait; halves that coincide are added up before the next one
        both = counted.withColumn("with", F.explode(F.array(F.lit(True), F.lit(False)))).where(F.col(trait).isNotNull() | ~F.col("with"))
        fits = {t: F.struct(trait, t).isin(together[trait, t]) for t in order[i + 1 :]}
        counted = both.withColumns({trait: F.when(F.col("with"), F.col(trait))} | {
            t: F.when(~F.col("with") | fits[t], F.col(t)) for t in fits}).groupBy(*traits).agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))
    pattern = F.array_join(F.array(*(F.concat(F.lit(f"{t}="), F.col(t)) for t in traits)), ";")
    return counted.where(F.col("rows") >= enough).select(pattern.alias("pattern"), "rows", "hits").where("pattern != ''")


PATTERN_TRAITS = ["Channel", "Property_Area", "Purpose_of_Loan", "Customer_Segment", "City", "Credit_History", "Number_of_Previous_Loans", "Default_History_Count"]


def fraud_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Common combinations of applicant and application traits, and how much more often than usual they get a Fraud verdict."""
    own = [t for t in PATTERN_TRAITS if t not in ("Customer_Segment", "City")]
    needed = ["Borrower_ID", "Loan_ID", "Applicant_Income", "Loan_Amount", "CIBIL_Score", "Debt_to_Income_Ratio", *own]
    flagged = fraud.flag_applications(tables.read_distinct(spark, root, "loan_applications", needed))
    borrowers = tables.read_distinct(spark, root, "borrowers", ["Borrower_ID", "Customer_Segment", "City"])
    rows = flagged.join(borrowers, "Borrower_ID", "left").select(
        (F.col("Fraud_Flag") == fraud.FRAUD).alias("is_fraud"), *(F.lower(F.trim(F.col(t).cast("string"))).alias(t) for t in PATTERN_TRAITS))
    rows = publish.publish_parquet(rows, f"{publish.output_folder(spark, 'fraud_patterns', None)}/traits")
    overall = rows.agg(F.avg(F.col("is_fraud").cast("double")).alias("overall"))
    return common_patterns(rows, PATTERN_TRAITS, "is_fraud").crossJoin(F.broadcast(overall)).select(
        "pattern", F.col("rows").alias("applications"), F.col("hits").alias("frauds"),
        F.when(F.col("overall") > 0, F.col("hits") / F.col("rows") / F.col("overall")).alias("lift"))

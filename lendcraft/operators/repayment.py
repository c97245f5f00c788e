"""Repayment history: per-loan features, delinquency and vintage curves.

Repayment rows are aggregated per application before any join, so a join sees
at most one row per key on the repayment side and a loan with a long history
never fans out.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcraft.functions import numeric, timeutil
from lendcraft.operators import windows

FEATURE_COLUMNS = ["payments", "missed_payments", "total_paid"]
# Repayment columns the per-loan history reads.
HISTORY_COLUMNS = ["Application_Key", "status", "amount_paid"]


def is_missed(status: Column) -> Column:
    """Status ``missed`` in any case, surrounding white space ignored."""
    return F.coalesce(F.lower(numeric.trim_whitespace(status)) == "missed", F.lit(False))


def history_per_loan(repayments: DataFrame) -> DataFrame:
    return repayments.groupBy("Application_Key").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(is_missed(F.col("status"))).alias("missed_payments"),
        F.sum(F.coalesce(F.col("amount_paid").cast("long"), F.lit(0))).alias("total_paid"),
    )


def repayment_features(keys: DataFrame, repayments: DataFrame) -> DataFrame:
    """Payments, missed payments and total paid for every key in ``keys``; 0 without history."""
    history = history_per_loan(repayments)
    return (
        keys.select("Application_Key").distinct()
        .join(history, "Application_Key", "left")
        .select(
            "Application_Key",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in FEATURE_COLUMNS],
        )
    )


KNOWN_COLUMNS = ["known_payments", "known_missed", "known_paid"]


def known_history(applications: DataFrame, repayments: DataFrame) -> DataFrame:
    """What repayments had shown of each application's borrower when it was submitted.

    Counts repayments of the borrower's other applications posted before
    ``Submitted_At``: all, missed ones, and the amount paid. The borrower's
    totals up to that time are taken first and the application's own subtracted.
    """
    posted = repayments.select(
        "Application_Key", "posted_at", F.lit(1).cast("long").alias("known_payments"),
        is_missed(F.col("status")).cast("long").alias("known_missed"),
        F.coalesce(F.col("amount_paid").cast("long"), F.lit(0)).alias("known_paid"),
    ).join(applications.select("Application_Key", "Borrower_ID", "Submitted_At"), "Application_Key")
    # A filter on the time would reach the repayments, and they would be shuffled once more for these sums alone.
    own = posted.groupBy("Application_Key").agg(
        *[F.sum(F.when(F.col("posted_at") < F.col("Submitted_At"), F.col(c))).alias(f"own_{c}") for c in KNOWN_COLUMNS])
    nothing = [F.lit(0).cast("long").alias(c) for c in KNOWN_COLUMNS]
    moments = applications.select("Application_Key", "Borrower_ID", F.col("Submitted_At").alias("at"), *nothing).union(
        posted.select(F.lit(None).cast("long"), "Borrower_ID", "posted_at", *KNOWN_COLUMNS))
    totals = windows.totals_before(moments, "Borrower_ID", "at", KNOWN_COLUMNS, "Application_Key")
    return totals.join(own, "Application_Key", "left").select(
        "Application_Key", "Borrower_ID",
        *[(F.col(c) - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in KNOWN_COLUMNS])


DPD_BUCKETS = [(0, 0, "current"), (1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90")]


def dpd_bucket(dpd: Column) -> Column:
    expr = None
    for low, high, name in DPD_BUCKETS:
        cond = (dpd >= low) & (dpd <= high)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("90+")


def delinquency(repayments: DataFrame, as_of: str) -> DataFrame:
    """Loans and unpaid amounts by days past due as of UTC day ``as_of``.

    Only installments due on or before ``as_of`` count; one is unpaid when it
    was not paid by the end of that day.
    """
    cutoff = timeutil.utc_midnight_after(as_of)
    due = repayments.where(F.col("due_date") <= F.lit(as_of).cast("date"))
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") >= cutoff)
    per_loan = due.groupBy("Application_Key").agg(
        F.min(F.when(unpaid, F.col("due_date"))).alias("oldest_unpaid"),
        F.sum(F.when(unpaid, F.col("amount_due").cast("long")).otherwise(0)).alias("unpaid_amount"),
    )
    dpd = F.coalesce(F.datediff(F.lit(as_of).cast("date"), F.col("oldest_unpaid")), F.lit(0))
    return per_loan.groupBy(dpd_bucket(dpd).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.sum("unpaid_amount").cast("long").alias("unpaid_amount")
    )


def vintage_curve(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Share of loans missing each installment number, by month of application.

    Installments are first reduced to one row per (loan, number), then joined
    to the loan's vintage month, then counted; both aggregations combine
    map-side.
    """
    per_installment = repayments.groupBy("Application_Key", "installment_no").agg(
        F.max(is_missed(F.col("status")).cast("int")).alias("missed")
    )
    vintages = loans.select(
        "Application_Key", timeutil.utc_month(F.col("Submitted_At")).alias("vintage_month")
    )
    joined = per_installment.join(vintages, "Application_Key", "inner")
    return joined.groupBy("vintage_month", "installment_no").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("missed").cast("long").alias("missed")
    ).withColumn("missed_share", F.col("missed") / F.col("loans"))


CLOSED = "closed"


def month_index(d: Column) -> Column:
    """Months since year 0 of a date: consecutive months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def month_end(index: Column) -> Column:
    """Last day of the month numbered ``index`` by ``month_index``."""
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1)))


def last_month_end_index(day: datetime.date) -> int:
    """``month_index`` of the last month-end on or before ``day``."""
    index = day.year * 12 + day.month - 1
    is_month_end = (day + datetime.timedelta(days=1)).month != day.month
    return index if is_month_end else index - 1


def horizon_month(repayments: DataFrame) -> int | None:
    """``month_index`` of the last month-end on or before the latest due date."""
    latest = repayments.agg(F.max("due_date")).first()[0]
    return None if latest is None else last_month_end_index(latest)


def monthly_buckets(repayments: DataFrame, horizon: int) -> DataFrame:
    """``(Application_Key, month, bucket)`` at every month-end a loan is on the book.

    ``month`` is a ``month_index``. At each month-end ``D`` a loan is on the
    book from the month of its first due installment through the month of its
    last due installment, and for as long after that as an installment stays
    unpaid. Its bucket is that of ``delinquency`` as of ``D``: installments due
    on or before ``D`` that were not paid by the end of ``D`` are unpaid, and
    days past due count from the oldest of them. The month after a loan leaves
    the book, while still within ``horizon``, it is ``closed``.

    Each installment is expanded only over the month-ends at which it is
    unpaid, and each loan over the month-ends it is on the book, so the
    fan-out is bounded by the months in the data, not by any group's size.
    """
    due_month = month_index(F.col("due_date"))
    paid_day = timeutil.utc_date(F.col("paid_at"))
    last_unpaid = F.least(
        F.lit(horizon), F.when(F.col("paid_at").isNull(), F.lit(horizon)).otherwise(month_index(paid_day) - 1)
    )
    rows = repayments.where(due_month <= horizon).select(
        "Application_Key", "due_date", due_month.alias("_due_m"), last_unpaid.alias("_unpaid_to")
    )
    # No filter on ``rows`` here: both branches then read the same deduplicated
    # rows, so the scan and its shuffle run once and are reused.
    unpaid_months = F.when(F.col("_unpaid_to") >= F.col("_due_m"), F.sequence("_due_m", "_unpaid_to"))
    unpaid = (
        rows.select("Application_Key", "due_date", F.explode(unpaid_months).alias("month"))
        .groupBy("Application_Key", "month")
        .agg(F.min("due_date").alias("_oldest"))
    )
    book = rows.groupBy("Application_Key").agg(
        F.min("_due_m").alias("_first"),
        F.max(F.greatest(F.col("_due_m"), F.col("_unpaid_to"))).alias("_last"),
    )
    grid = book.select(
        "Application_Key", "_last",
        F.explode(F.sequence("_first", F.least(F.col("_last") + 1, F.lit(horizon)))).alias("month"),
    )
    dpd = F.datediff(month_end(F.col("month")), F.col("_oldest"))
    bucket = (
        F.when(F.col("month") > F.col("_last"), F.lit(CLOSED))
        .when(F.col("_oldest").isNull(), F.lit(DPD_BUCKETS[0][2]))
        .otherwise(dpd_bucket(dpd))
    )
    return grid.join(unpaid, ["Application_Key", "month"], "left").select(
        "Application_Key", "month", bucket.alias("bucket")
    )


def roll_rates(repayments: DataFrame, horizon: int) -> DataFrame:
    """Loans moving between delinquency buckets from one month-end to the next.

    Buckets are those of ``monthly_buckets``; a loan that leaves the book moves
    to ``closed``. The next bucket comes from ``lead`` over a loan's
    month-ends, at most one row per month.
    """
    by_loan = Window.partitionBy("Application_Key").orderBy("month")
    moves = monthly_buckets(repayments, horizon).select(
        "month", F.col("bucket").alias("from_bucket"), F.lead("bucket").over(by_loan).alias("to_bucket")
    )
    counts = (
        moves.where(F.col("to_bucket").isNotNull() & (F.col("from_bucket") != CLOSED))
        .groupBy("month", "from_bucket", "to_bucket")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    from_total = F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
    return counts.select(
        month_end(F.col("month")).alias("month_end"), "from_bucket", "to_bucket", "loans",
        (F.col("loans") / from_total).alias("share_of_from"),
    )


def cure_rates(repayments: DataFrame, horizon: int, months: int = 3) -> DataFrame:
    """Share of delinquent loans back to current (or paid off) within 1..``months`` month-ends.

    One row per month-end and delinquent bucket: the loans in it and, for each
    ``k``, the share that is ``current`` or ``closed`` at one of the next ``k``
    month-ends. A share is NULL when month-end ``D + k`` lies past ``horizon``.
    A loan that is closed has no later rows, so a cure is looked for in the
    next ``k`` rows of the loan with ``lead``.
    """
    by_loan = Window.partitionBy("Application_Key").orderBy("month")
    good = [DPD_BUCKETS[0][2], CLOSED]
    snap = monthly_buckets(repayments, horizon)
    cured = None
    cols = []
    for k in range(1, months + 1):
        hit = F.coalesce(F.lead("bucket", k).over(by_loan).isin(*good), F.lit(False))
        cured = hit if cured is None else (cured | hit)
        cols.append(cured.cast("int").alias(f"_c{k}"))
    delinquent = snap.select("month", "bucket", *cols).where(~F.col("bucket").isin(*good))
    counts = delinquent.groupBy("month", "bucket").agg(
        F.count(F.lit(1)).alias("loans"), *[F.sum(f"_c{k}").alias(f"_c{k}") for k in range(1, months + 1)]
    )
    shares = [
        F.when(F.col("month") + k <= horizon, F.col(f"_c{k}") / F.col("loans")).alias(f"cured_within_{k}m")
        for k in range(1, months + 1)
    ]
    return counts.select(month_end(F.col("month")).alias("month_end"), "bucket", "loans", *shares)

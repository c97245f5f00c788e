"""Forecasting how much of each month's installments will finally be collected.

The chain-ladder method: what earlier months still gained at a given age is
expected of later months once they reach that age.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_number(day: Column) -> Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day) - 1


def collections(payments: DataFrame) -> DataFrame:
    """``due_month``, ``collected`` so far and ``expected_total`` of every month with installments due.

    ``payments`` has the dates ``due`` and ``posted`` and ``amount``, where NULL counts as 0.
    Payments posted before their due month count in it. Months after the latest
    posting are left out.

    One aggregation reduces the payments to a row per due and posting month; all
    later steps work on that table, which grows with the calendar only.
    """
    due, posted = month_number(F.col("due")), month_number(F.col("posted"))
    sums = payments.groupBy(due.alias("due"), posted.alias("posted")).agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    latest = F.max("posted").over(Window.partitionBy())
    months = (
        sums.select("due", "posted", "amount", latest.alias("latest")).where(F.col("due") <= F.col("latest"))
        .groupBy("due", (F.col("latest") - F.col("due")).alias("age"))
        .agg(F.collect_list(F.struct((F.col("posted") - F.col("due")).alias("age"), "amount")).alias("paid"), F.sum("amount").alias("collected"))
    )
    by_age = months.select("due", "paid", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("age"))
    until = F.aggregate(
        F.filter("paid", lambda p: p["age"] <= F.col("age")), F.lit(0).cast("long"), lambda total, p: total + p["amount"])
    growth = by_age.select("due", "age", until.alias("before")).withColumn(
        "after", F.lead("before").over(Window.partitionBy("due").orderBy("age"))).where(F.col("after").isNotNull())
    before, after = F.sum("before"), F.sum("after")
    factors = growth.groupBy("age").agg(F.when(before == 0, 1.0).otherwise(after / before).alias("factor"))
    to_come = factors.select("age", F.product("factor").over(Window.orderBy(F.desc("age"))).alias("to_come"))
    first_day = F.make_date(F.floor(F.col("due") / 12).cast("int"), F.col("due") % 12 + 1, F.lit(1))
    return months.join(to_come, "age", "left").select(
        first_day.alias("due_month"), "collected", (F.col("collected") * F.coalesce("to_come", F.lit(1.0))).alias("expected_total"))

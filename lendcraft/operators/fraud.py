"""Rule-based fraud screening of loan applications.

Two independent flags, as the alert table holds them:

- ``FraudFlag`` (screening, 0/1): amount above 5 x income, score below 600, or
  debt ratio above 0.7.
- ``Fraud_Flag`` (verdict, ``Fraud``/``Normal``): score below 550, ratio above
  2, or zero income.

Comparisons are strict. A NULL operand never triggers a rule; a NaN ratio
triggers both ratio rules because NaN sorts above every number. The income
multiple is computed in 64 bits so large incomes cannot overflow. The rules are
stateless column expressions, so the same code runs in batch and in streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import wire

FRAUD, NORMAL = "Fraud", "Normal"


@dataclass(frozen=True)
class FraudRules:
    amount_multiple: int = 5
    screen_min_score: int = 600
    screen_max_ratio: float = 0.7
    verdict_min_score: int = 550
    verdict_max_ratio: float = 2.0
    verdict_income: int = 0

    def amount_over_income(self) -> Column:
        return F.col("Loan_Amount").cast("long") > (
            F.col("Applicant_Income").cast("long") * F.lit(self.amount_multiple)
        )

    def screen_score(self) -> Column:
        return F.col("CIBIL_Score") < self.screen_min_score

    def screen_ratio(self) -> Column:
        return F.col("Debt_to_Income_Ratio") > F.lit(self.screen_max_ratio)

    def verdict_score(self) -> Column:
        return F.col("CIBIL_Score") < self.verdict_min_score

    def verdict_ratio(self) -> Column:
        return F.col("Debt_to_Income_Ratio") > F.lit(self.verdict_max_ratio)

    def zero_income(self) -> Column:
        return F.col("Applicant_Income") == self.verdict_income

    def named_rules(self) -> list[tuple[str, Column]]:
        """Every rule under its report name, screening rules first."""
        return [
            ("amount_over_5x_income", self.amount_over_income()),
            ("score_below_600", self.screen_score()),
            ("ratio_over_0_7", self.screen_ratio()),
            ("score_below_550", self.verdict_score()),
            ("ratio_over_2", self.verdict_ratio()),
            ("zero_income", self.zero_income()),
        ]


DEFAULT_RULES = FraudRules()


def fraud_screen(df: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    cond = rules.amount_over_income() | rules.screen_score() | rules.screen_ratio()
    return df.withColumn("FraudFlag", F.when(cond, 1).otherwise(0))


def fraud_verdict(df: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    cond = rules.verdict_score() | rules.verdict_ratio() | rules.zero_income()
    return df.withColumn("Fraud_Flag", F.when(cond, FRAUD).otherwise(NORMAL))


def drop_unidentified(df: DataFrame) -> DataFrame:
    """Drop rows with no loan id; an empty id is still an id."""
    return df.where(F.col("Loan_ID").isNotNull())


def flag_applications(df: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Both flags, then unidentified rows dropped."""
    return drop_unidentified(fraud_verdict(fraud_screen(df, rules), rules))


def parse_messages(
    messages: DataFrame, keep: list[str] | None = None, more_ints: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Typed application fields from raw messages with a binary ``body``.

    Bodies that are not JSON objects are marked corrupt and give NULL fields.
    ``keep`` lists message columns (such as ``seq``) carried through, ``more_ints``
    further application fields to read as int.

    Each body is parsed once: filters on its fields cannot move below the
    explode, where they would repeat the parse for every field they read.
    """
    parsed = wire.parse_raw(wire.decode_body(F.col("body")))
    carried = [F.col(c) for c in (keep or [])]
    return messages.select(*carried, F.explode(F.array(parsed)).alias("_msg")).select(
        *[F.col(c) for c in (keep or [])],
        *wire.typed_fields(F.col("_msg"), more_ints),
        (~wire.is_json_object(F.col("_msg"))).alias("is_corrupt"),
    )


def alerts_from_messages(
    messages: DataFrame, keep: list[str] | None = None, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Alert rows from raw messages: parse, drop corrupt bodies, flag, drop no-id rows."""
    parsed = parse_messages(messages, keep).where(~F.col("is_corrupt"))
    flagged = flag_applications(parsed, rules)
    return flagged.select(*(keep or []), *schemas.ALERT_COLUMNS)


def rule_counts(alerts: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """One row per rule with how many alert rows trigger it and their share.

    One pass with partial aggregation; the single result row is unpivoted so
    every rule appears even when nothing triggers it.
    """
    named = rules.named_rules()
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in named
    ]
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in named)
    return alerts.agg(*aggs).select(
        F.col("_rows"), F.expr(f"stack({len(named)}, {stacked}) AS (rule, triggered)")
    ).select(
        "rule",
        F.col("triggered").cast("long").alias("triggered"),
        F.when(F.col("_rows") > 0, F.col("triggered") / F.col("_rows")).alias("share"),
    )

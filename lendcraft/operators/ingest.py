"""Cleaning raw intake lines into the typed processed zone.

Each field is trimmed of spaces and tabs and an empty result becomes NULL. A
numeric field is valid when NULL or numeric text (``functions.numeric``);
integer columns must also fit in 32 bits after truncation toward zero. A line
with any invalid numeric field is a reject; every other line is accepted. Both
sides come from the same validity columns, so every intake row lands on exactly
one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft import schemas
from lendcraft.functions import numeric

CARRIED = ["intake_row_id", "source_file", "line_no"]
TEXT_COLUMNS = ["Loan_ID", "Loan_Status", "Property_Area", "Purpose_of_Loan", "Customer_Feedback"]


def _typed(name: str, clean: Column) -> Column:
    if name in schemas.DOUBLE_FEATURES:
        return numeric.text_to_double(clean)
    return numeric.text_to_int(clean)


def _valid(name: str, clean: Column) -> Column:
    return clean.isNull() | _typed(name, clean).isNotNull()


def with_validity(raw: DataFrame) -> DataFrame:
    """Adds the cleaned, typed features and ``reject_column``, the first invalid one."""
    cleaned = raw.select(
        *CARRIED,
        *[numeric.blank_to_null(F.col(c)).alias(c) for c in TEXT_COLUMNS],
        *[numeric.blank_to_null(F.col(c)).alias(f"_clean_{c}") for c in schemas.FEATURES],
        *[F.col(c).alias(f"_raw_{c}") for c in schemas.FEATURES],
    )
    first_bad = None
    for c in schemas.FEATURES:
        bad = ~_valid(c, F.col(f"_clean_{c}"))
        first_bad = F.when(bad, F.lit(c)) if first_bad is None else first_bad.when(bad, F.lit(c))
    raw_value = None
    for c in schemas.FEATURES:
        hit = F.col("reject_column") == c
        raw_value = F.when(hit, F.col(f"_raw_{c}")) if raw_value is None else raw_value.when(hit, F.col(f"_raw_{c}"))
    return (
        cleaned.select(
            "*",
            *[_typed(c, F.col(f"_clean_{c}")).alias(c) for c in schemas.FEATURES],
            first_bad.alias("reject_column"),
        )
        .withColumn("raw_value", raw_value)
    )


PROCESSED_COLUMNS = CARRIED + ["Loan_ID"] + schemas.FEATURES + [
    "Loan_Status", "Property_Area", "Purpose_of_Loan", "Customer_Feedback",
]


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_column").isNull()).select(*PROCESSED_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_column").isNotNull()).select(
        *CARRIED, "reject_column", "raw_value"
    )


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of intake rows whose file, line number and sixteen text fields are equal.

    The list of dropped row ids holds the copies of one line, so its size is
    the number of times that file was delivered.
    """
    group = ["source_file", "line_no"] + schemas.INTAKE_TEXT_COLUMNS
    return (
        raw.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("intake_row_id").alias("first_row_id"),
            F.sort_array(F.collect_list("intake_row_id")).alias("_ids"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "source_file", "line_no", "copies", "first_row_id",
            F.slice(F.col("_ids"), 2, F.size(F.col("_ids"))).alias("dropped_row_ids"),
        )
    )

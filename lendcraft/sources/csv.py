"""Headered CSV files that read back exactly.

Writing and reading share one option set: RFC 4180 quoting (a quote inside a
value is doubled), no trimming of padded values, multi-line values allowed,
timestamps with microseconds and offset, and ``\\N`` for NULL so that NULL and
the empty string stay distinct. Reads always take an explicit schema; types are
never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def _escaped(field: StructField) -> Column:
    """Text that begins with a backslash gets another, so that it never reads as NULL."""
    c = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, StringType):
        return c
    return F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(c).alias(field.name)


def _unescaped(field: StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, StringType):
        return c
    return F.when(F.startswith(c, F.lit("\\")), F.substr(c, F.lit(2))).otherwise(c).alias(field.name)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.select(*[_escaped(f) for f in df.schema.fields]).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, mode: str = "FAILFAST") -> DataFrame:
    """Read CSV files with a header line and an explicit schema.

    ``FAILFAST`` turns a malformed line into an error instead of silent NULLs.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", mode).csv(path)
    return df.select(*[_unescaped(f) for f in df.schema.fields])

"""Parquet tables divided by a key, so that joins and groupings on it need no shuffle.

The files are ordinary Parquet files in the table's folder. How they are divided
is kept in the session's catalog, under a name that follows from the folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendcraft.sources import workspace

#: A bucket holds about this many bytes of Parquet files.
BUCKET_BYTES = 256 << 20


def bucket_count(spark: SparkSession, *paths: str) -> int:
    """Buckets for tables that are joined with each other: enough for the largest, and for every core."""
    largest = max(workspace.stored_bytes(spark, path) for path in paths)
    return max(spark.sparkContext.defaultParallelism, -(-largest // BUCKET_BYTES))


def catalog_name(path: str) -> str:
    return f"table_{hashlib.sha256(path.rstrip('/').encode()).hexdigest()[:24]}"


def _register(spark: SparkSession, path: str, schema: StructType, location: str, division: str = "") -> str:
    name = catalog_name(path)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # its files stay
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {division} LOCATION '{location}'")
    return name


def publish_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to ``path`` in ``buckets`` parts by ``key``, replacing the table there; return it as written.

    The key should have no value with a large share of the rows, because equal keys share a file.
    """
    spark = df.sparkSession
    name = _register(spark, path, df.schema, path, f"CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS")
    df.repartition(buckets, key).write.insertInto(name, overwrite=True)
    return spark.table(name)


def publish_by_application(df: DataFrame, path: str, root: str) -> DataFrame:
    """Write a curated table to ``path`` in buckets by application, as many as all other tables curated from ``root`` have."""
    spark = df.sparkSession
    return publish_bucketed(df, path, "Application_Key", bucket_count(spark, f"{root.rstrip('/')}/loan_applications.parquet"))


def link_table(spark: SparkSession, path: str, schema: StructType, location: str) -> None:
    """Let reads of ``path`` find the table that is stored at ``location``."""
    _register(spark, path, schema, location)


def forget_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables from the catalog; their files stay."""
    for path in paths:
        spark.sql(f"DROP TABLE IF EXISTS {catalog_name(path)}")

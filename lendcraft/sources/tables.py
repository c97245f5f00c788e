"""Readers for the loan tables and the streams that replay them.

A table lives at ``{root}/{name}.parquet``, either as one Parquet file or as a
folder of Parquet files. Every read passes the schema from ``schemas`` so the
scan never infers types, and Catalyst can still prune columns and push filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcraft import schemas
from lendcraft.sources import buckets, workspace


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root`` with its explicit schema.

    A table that the session's catalog knows by its path (``sources.buckets``) is read as described there.
    """
    known = buckets.catalog_name(table_path(root, name))
    if spark.catalog.tableExists(known):
        return spark.table(known)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def distinct_rows(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Drop exact repeats of a table's rows.

    Rows equal in a table's identifying columns are copies. With ``columns``,
    only the key and those columns are read and deduplicated with ``distinct``,
    which plans as a hash aggregation over just those columns; without them
    the repeat check keys on the identifying columns and keeps every column.
    """
    keys = schemas.ROW_KEYS.get(name)
    if columns is not None:
        wanted = list(dict.fromkeys((keys or []) + list(columns)))
        return df.select(*wanted).distinct()
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def read_distinct(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` with exact repeats dropped; ``columns`` limits what is read."""
    return distinct_rows(read_table(spark, root, name), name, columns)


def read_stream(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Structured Streaming read of table ``name`` from its earliest file.

    A folder is watched as a whole; a single Parquet file is picked out of its
    parent folder with a glob filter, because the file source only watches
    folders. New files that arrive later are processed by the next trigger.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if workspace.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))

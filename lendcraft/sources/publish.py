"""Publishing Parquet tables to a zone folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendcraft.sources import workspace


def output_folder(spark: SparkSession, job: str, out: str | None) -> str:
    """``out`` when given, else a fresh run folder under the shared checkpoint folder."""
    return out.rstrip("/") if out else workspace.run_folder(spark, job)


def publish_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it by default) and return the table as written."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

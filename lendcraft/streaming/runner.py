"""Starting and finishing streaming queries."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None = None) -> DataStreamWriter:
    """``availableNow`` drains what has arrived and stops; else a processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps for the life of its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def batch_source(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other stream or checkpoint gives."""
    return f"{stream_id(spark, checkpoint)}-{batch_id}"


def append_parquet(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with Spark's file sink.

    The sink records every committed batch in its own log next to the data, and
    readers of the folder only see committed files, so with a checkpoint a
    restart neither loses nor repeats rows.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now).start(sink)


def for_each_batch(
    stream: DataFrame,
    fn,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now).start()

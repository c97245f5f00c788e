"""Per-key time windows that stay parallel when one key is very hot.

A window partitioned by borrower sends every event of a borrower to one task;
a shared account holding a large share of all events would then run as a single
straggler. The helpers here split each key by time bucket as well:

- ``rolling_count`` counts, for every row, the rows of its key in the span
  ``[t - span, t]``. Rows are partitioned by (key, bucket); each row is also
  copied, as context only, into the next buckets that its span can reach, so
  every frame is complete inside one (key, bucket) partition.
- ``totals_before`` sums, for every row asked for, the earlier rows of its key: within
  the row's own day by a window, and over earlier days by their totals.
- ``first_after`` finds the first event of a key within a span after each row.
- ``sessionize`` splits each key's events into sessions separated by gaps
  longer than ``gap``. Sessions are first built inside (key, day) chunks and
  then chained across chunk edges over the far smaller set of chunk sessions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcraft.functions.timeutil import MICROS_PER_DAY


def _micros(ts: str) -> Column:
    return F.unix_micros(F.col(ts))


def rolling_count(
    df: DataFrame,
    key: str,
    ts: str,
    span_us: int,
    out: str = "rolling_count",
    bucket_us: int | None = None,
) -> DataFrame:
    """Adds ``out``: rows of the same ``key`` with time in ``[t - span_us, t]``.

    Rows at the same instant are all counted. ``bucket_us`` (default
    ``span_us``) sets the partition width; a smaller bucket spreads a hot key
    over more tasks at the cost of more context copies.
    """
    width = int(bucket_us or max(span_us, 1))
    copies = max(1, math.ceil(span_us / width))
    t, b, ahead = "_t", "_bucket", "_ahead"
    base = df.withColumn(t, _micros(ts)).withColumn(b, F.floor(F.col(t) / F.lit(width)))
    # One pass: copy 0 is the row itself, copies 1.. are context for the next
    # buckets whose frames reach back to it; context rows carry only key and time.
    own = F.col(ahead) == 0
    expanded = base.withColumn(ahead, F.explode(F.sequence(F.lit(0), F.lit(copies)))).where(
        own | (F.col(t) >= (F.col(b) + F.col(ahead)) * F.lit(width) - F.lit(span_us))
    )
    others = [c for c in df.columns if c != key]
    combined = expanded.select(
        key, t, (F.col(b) + F.col(ahead)).alias(b), own.alias("_own"),
        *[F.when(own, F.col(c)).alias(c) for c in others],
    )
    # The difference of two running counts: unlike a moving frame, it costs the same
    # for each row however many rows its span holds.
    rows = Window.partitionBy(key, b).orderBy(t)
    so_far = F.count(F.lit(1)).over(rows.rangeBetween(Window.unboundedPreceding, 0))
    before_span = F.count(t).over(rows.rangeBetween(Window.unboundedPreceding, -span_us - 1))
    counted = combined.withColumn(out, so_far - before_span)
    return counted.where(F.col("_own")).select(*df.columns, out)


def matches_before(df: DataFrame, key: str, ts: str, matches: Column, days: int, count: str, last: str) -> DataFrame:
    """Adds how many matching rows of the same ``key`` lie up to ``days`` x 24 hours before each row, and the latest time.

    Rows at the same instant don't count. Whole UTC days inside the span come from
    daily totals, and only the first and the current day are looked at row by row. A
    busy key is therefore spread over its days.
    """
    t, d = "_t", "_day"
    placed = df.withColumn(t, _micros(ts)).withColumn(d, F.floor(F.col(t) / F.lit(MICROS_PER_DAY))).withColumn("_hit", F.coalesce(matches, F.lit(False)))
    hits = placed.where("_hit").select(key, t, d)
    whole = hits.groupBy(key, d).agg(F.count("*").alias("_n"), F.max(t).alias("_last")).select(
        key, "_n", "_last", F.explode(F.sequence(F.col(d) + 1, F.col(d) + days - 1)).alias(d)
    ).groupBy(key, d).agg(F.sum("_n").alias("_whole"), F.max("_last").alias("_whole_last")) if days > 1 else None
    # hits of the first day come along as rows without columns of their own
    first_day = hits.select(key, t, (F.col(d) + days).alias(d), F.lit(True).alias("_hit"), F.lit(False).alias("_own"))
    rows = placed.withColumn("_own", F.lit(True)).unionByName(first_day, allowMissingColumns=True)
    frame = Window.partitionBy(key, d).orderBy(t).rangeBetween(-days * MICROS_PER_DAY, -1)
    near = rows.select("*", F.count_if("_hit").over(frame).alias("_near"), F.max(F.when(F.col("_hit"), F.col(t))).over(frame).alias("_near_last")).where("_own")
    if whole is None:
        found = near.withColumns({"_whole": F.lit(0), "_whole_last": F.lit(None).cast("long")})
    else:
        found = near.join(whole, [key, d], "left")
    return found.select(
        *df.columns, (F.col("_near") + F.coalesce("_whole", F.lit(0))).cast("long").alias(count),
        F.timestamp_micros(F.greatest("_near_last", "_whole_last")).alias(last))


def totals_before(df: DataFrame, key: str, ts: str, values: list[str], asked: str, chunk_us: int = MICROS_PER_DAY) -> DataFrame:
    """Rows with a value in ``asked``, each of ``values`` replaced by its sum over all earlier rows of the same ``key``.

    The sum is 0 without any. Totals of earlier days are passed on only to days with such a row.
    """
    t, chunk = "_t", "_chunk"
    others = [c for c in df.columns if c not in values]
    base = df.withColumn(t, _micros(ts)).withColumn(chunk, F.floor(F.col(t) / F.lit(chunk_us)))
    same_chunk = Window.partitionBy(key, chunk).orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    earlier_chunks = Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    chunks = base.groupBy(key, chunk).agg(F.max(F.col(asked).isNotNull()).alias("_asked"), *[F.sum(v).alias(v) for v in values]).select(
        key, chunk, "_asked", *[F.sum(v).over(earlier_chunks).alias(f"_before_{v}") for v in values]).where("_asked").drop("_asked")
    summed = base.select(*others, chunk, *[F.sum(v).over(same_chunk).alias(v) for v in values])
    zero = F.lit(0)
    return summed.where(F.col(asked).isNotNull()).join(chunks, [key, chunk], "left").select(
        *others, *[(F.coalesce(v, zero) + F.coalesce(f"_before_{v}", zero)).alias(v) for v in values])


def first_after(df: DataFrame, key: str, ts: str, is_answer: str, span_us: int, out: str) -> DataFrame:
    """Rows that are no answers, with the time ``out`` of the key's first answer in ``(t, t + span_us]``.

    ``is_answer`` names a boolean column. Keys are split into buckets of the
    span's length; an answer is copied into the bucket before its own as well.
    """
    t, bucket = "_t", "_bucket"
    base = df.withColumn(t, _micros(ts)).withColumn(bucket, F.floor(F.col(t) / F.lit(span_us)))
    copies = F.when(F.col(is_answer), F.array(F.col(bucket), F.col(bucket) - 1)).otherwise(F.array(bucket))
    placed = base.withColumn(bucket, F.explode(copies))
    # latest first, so that the frame only grows
    later = Window.partitionBy(key, bucket).orderBy(-F.col(t)).rangeBetween(Window.unboundedPreceding, -1)
    found = placed.withColumn("_first", F.min(F.when(F.col(is_answer), F.col(t))).over(later)).where(~F.col(is_answer))
    in_span = F.when(F.col("_first") - F.col(t) <= span_us, F.timestamp_micros("_first"))
    return found.select(*[c for c in df.columns if c != is_answer], in_span.alias(out))


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    gap_us: int,
    chunk_us: int = MICROS_PER_DAY,
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``events``.

    A new session starts at an event more than ``gap_us`` after the previous
    event of the same key; events at equal times share a session.
    """
    t, chunk = "_t", "_chunk"
    base = df.select(key, _micros(ts).alias(t)).withColumn(chunk, F.floor(F.col(t) / F.lit(chunk_us)))
    in_chunk = Window.partitionBy(key, chunk).orderBy(t)
    prev = F.lag(t).over(in_chunk)
    starts = base.withColumn("_new", F.when(prev.isNull() | (F.col(t) - prev > gap_us), 1).otherwise(0))
    running = Window.partitionBy(key, chunk).orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        starts.withColumn("_local", F.sum("_new").over(running))
        .groupBy(key, chunk, "_local")
        .agg(F.min(t).alias("_start"), F.max(t).alias("_end"), F.count(F.lit(1)).alias("_events"))
    )
    across = Window.partitionBy(key).orderBy("_start")
    prev_end = F.lag("_end").over(across)
    chained = local.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap_us), 1).otherwise(0)
    ).withColumn(
        "_session",
        F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return chained.groupBy(key, "_session").agg(
        F.timestamp_micros(F.min("_start")).alias("session_start"),
        F.timestamp_micros(F.max("_end")).alias("session_end"),
        F.sum("_events").cast("long").alias("events"),
    ).drop("_session")

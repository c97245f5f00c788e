import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendcraft.operators import fraud
from lendcraft.sources import merge, tables
from lendcraft.streaming import fraud as fraud_streams
from lendcraft.streaming import runner
from lendcraft.streaming import servicing as servicing_streams


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _split_messages(spark, root, parts=4):
    """A tables folder whose message log is a folder of several files."""
    folder = _scratch()
    msgs = tables.read_table(spark, root, "application_messages")
    msgs.repartitionByRange(parts, "seq").write.parquet(os.path.join(folder, "application_messages.parquet"))
    return folder, msgs


def _bag(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_alert_stream_equals_batch_and_restart_adds_nothing(spark, root):
    folder, msgs = _split_messages(spark, root)
    out = _scratch()
    sink, ck = os.path.join(out, "alerts"), os.path.join(out, "ck")
    stream = fraud.alerts_from_messages(tables.read_stream(spark, folder, "application_messages", 1))
    runner.finish(runner.append_parquet(stream, sink, ck))
    expected = _bag(fraud.alerts_from_messages(msgs))
    assert _bag(spark.read.parquet(sink)) == expected
    stream = fraud.alerts_from_messages(tables.read_stream(spark, folder, "application_messages", 1))
    runner.finish(runner.append_parquet(stream, sink, ck))
    assert _bag(spark.read.parquet(sink)) == expected
    extra = msgs.limit(5).withColumn("seq", F.col("seq") + 10**12)
    extra.write.mode("append").parquet(os.path.join(folder, "application_messages.parquet"))
    stream = fraud.alerts_from_messages(tables.read_stream(spark, folder, "application_messages", 1))
    runner.finish(runner.append_parquet(stream, sink, ck))
    assert spark.read.parquet(sink).count() == len(expected) + fraud.alerts_from_messages(extra).count()


def test_latest_verdicts_do_not_depend_on_batches(spark, root):
    folder, msgs = _split_messages(spark, root)
    out = _scratch()
    table = os.path.join(out, "verdicts")
    runner.finish(fraud_streams.start_latest_verdicts(spark, folder, table, os.path.join(out, "ck"),
                                                      max_files_per_trigger=1))
    got = merge.read_current(spark, table).select(*fraud_streams.VERDICT_COLUMNS)
    alerts = fraud.alerts_from_messages(msgs, keep=["seq"])
    expected = merge.reduce_latest(alerts.select(*fraud_streams.VERDICT_COLUMNS), ["Loan_ID"], ["seq"])
    assert _bag(got) == _bag(expected.select(*fraud_streams.VERDICT_COLUMNS))
    seqs = {r["Loan_ID"]: r["seq"] for r in alerts.groupBy("Loan_ID").agg(F.max("seq").alias("seq")).collect()}
    assert {r["Loan_ID"]: r["seq"] for r in got.collect()} == seqs


def test_stream_dedup_keeps_lowest_seq(spark, root):
    folder, msgs = _split_messages(spark, root)
    out = _scratch()
    table = os.path.join(out, "first")
    runner.finish(fraud_streams.start_stream_dedup(spark, folder, table, os.path.join(out, "ck"),
                                                   max_files_per_trigger=1))
    got = {r["seq"] for r in merge.read_current(spark, table).collect()}
    expected = {r[0] for r in msgs.groupBy("body").agg(F.min("seq")).select("min(seq)").collect()}
    assert got == expected


def test_servicing_routing_restart_adds_nothing(spark, root):
    out = _scratch()
    first = servicing_streams.servicing_event_routing(spark, root, out=out).count()
    again = servicing_streams.servicing_event_routing(spark, root, out=out).count()
    assert first == again == tables.read_table(spark, root, "servicing_events").count()


def test_hourly_counts_equal_batch(spark, root):
    from lendcraft.functions import kinds, timeutil

    got = servicing_streams.servicing_events_hourly(spark, root, out=_scratch())
    ev = tables.read_distinct(spark, root, "servicing_events").where(F.col("event_time").isNotNull())
    expected = ev.groupBy(timeutil.utc_hour(F.col("event_time")).alias("hour_start"),
                          kinds.event_kind(F.col("event_type")).alias("kind")).count()
    assert _bag(got) == _bag(expected)


def test_interaction_stream_with_joined_lexicon_equals_inline(spark, root):
    inline = servicing_streams.interaction_sentiment_stream(spark, root, out=_scratch())
    out = _scratch()
    joined = servicing_streams.interaction_sentiment_stream(spark, root, out=out, max_inline_terms=0)
    again = servicing_streams.interaction_sentiment_stream(spark, root, out=out, max_inline_terms=0)
    assert inline.count() > 0
    assert _bag(joined) == _bag(inline) == _bag(again)


def _split_events(spark, root, parts=4):
    """Folders with a part of the servicing events each, newest arrivals first, then copies of old events."""
    events = tables.read_table(spark, root, "servicing_events")
    ranked = events.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.desc("received_at"), "event_id")))
    pieces = [ranked.where(F.col("_part") == k).drop("_part") for k in range(1, parts + 1)]
    return [*pieces, events.orderBy("received_at", "event_id").limit(200)]


def test_events_that_arrive_in_any_order_and_after_restarts_count_once(spark, root):
    from lendcraft.functions import kinds, timeutil

    folder, hourly_out, activity_out = _scratch(), _scratch(), _scratch()
    for piece in _split_events(spark, root):
        piece.coalesce(1).write.mode("append").parquet(os.path.join(folder, "servicing_events.parquet"))
        hourly = servicing_streams.servicing_events_hourly(spark, folder, out=hourly_out)
        activity = servicing_streams.borrower_activity_counts(spark, folder, out=activity_out)
    ev = tables.read_distinct(spark, root, "servicing_events")
    kind = kinds.event_kind(F.col("event_type"))
    expected_hourly = ev.where(F.col("event_time").isNotNull()).groupBy(
        timeutil.utc_hour(F.col("event_time")).alias("hour_start"), kind.alias("kind")).count()
    expected_activity = ev.groupBy("Borrower_ID").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(kind == "application").alias("applications"),
        F.count_if(kind == "repayment").alias("repayments"), F.count_if(kind == "interaction").alias("interactions"),
        F.max("received_at").alias("last_received_at"))
    assert _bag(hourly) == _bag(expected_hourly)
    assert _bag(activity) == _bag(expected_activity)


def test_lexicon_growth_between_runs_keeps_every_event_once(spark, root):
    """The second run labels by a joined lexicon; it goes on where the first one stopped."""
    folder, out = _scratch(), _scratch()
    path = os.path.join(folder, "servicing_events.parquet")
    tables.read_table(spark, root, "sentiment_lexicon").write.parquet(os.path.join(folder, "sentiment_lexicon.parquet"))
    first, second, *_ = _split_events(spark, root, 2)
    first.coalesce(1).write.parquet(path)
    servicing_streams.interaction_sentiment_stream(spark, folder, out=out)
    second.coalesce(1).write.mode("append").parquet(path)
    grown = servicing_streams.interaction_sentiment_stream(spark, folder, out=out, max_inline_terms=0)
    assert _bag(grown) == _bag(servicing_streams.interaction_sentiment_stream(spark, root, out=_scratch()))


def test_new_checkpoint_on_an_existing_merge_table_loses_nothing(spark, root):
    folder, msgs = _split_messages(spark, root, parts=2)
    out = _scratch()
    table = os.path.join(out, "verdicts")
    runner.finish(fraud_streams.start_latest_verdicts(spark, folder, table, os.path.join(out, "ck1")))
    merge.compact(spark, table, merge.next_version(spark, table) - 1)
    # a made-up newer message for a loan that the table does not know
    extra = spark.createDataFrame(
        [(10**12, 0, None, bytearray(b'{"Loan_ID":"NEW"}'))], "seq long, partition_id int, enqueued_at timestamp, body binary")
    extra.write.parquet(os.path.join(out, "more", "application_messages.parquet"))
    for _ in range(2):
        runner.finish(fraud_streams.start_latest_verdicts(spark, os.path.join(out, "more"), table, os.path.join(out, "ck2")))
    ids = {r["Loan_ID"] for r in merge.read_current(spark, table).collect()}
    assert "NEW" in ids and len(ids) > 1
    assert merge.next_version(spark, table) == 2


def test_streams_without_messages_give_empty_tables(spark, root):
    folder = _scratch()
    for name in ("application_messages", "servicing_events"):
        os.makedirs(os.path.join(folder, f"{name}.parquet"))
    for job in (fraud_streams.latest_fraud_verdict_upsert, fraud_streams.application_stream_dedup,
                fraud_streams.fraud_alerts_per_window, servicing_streams.servicing_events_hourly,
                servicing_streams.borrower_activity_counts, servicing_streams.repayment_status_upsert):
        df = job(spark, folder)
        assert df.count() == 0 and df.columns


def test_command_line_resumes_a_stream(spark, root, monkeypatch):
    from lendcraft.__main__ import main

    out, result = _scratch(), os.path.join(_scratch(), "result")
    counts = []
    for _ in range(2):
        main(["fraud_alert_stream", root, result, "--out", out])
        counts.append(spark.read.parquet(result).count())
    assert counts[0] == counts[1] > 0

import datetime as dt
import random
import re

from lendcraft.operators import windows

DAY = 86_400_000_000
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _events(seed=3, n=400):
    """Made-up events: one hot borrower with most rows, equal timestamps included."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 9)
        offset_s = rng.randint(0, 90 * 86400) if rng.random() > 0.2 else rng.choice([0, 3600, 86400 * 7])
        rows.append((i, key, BASE + dt.timedelta(seconds=offset_s)))
    return rows


def _us(t):
    return int((t - BASE).total_seconds() * 1_000_000)


def test_rolling_count_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp")
    for span, bucket in [(30 * DAY - 1, None), (7 * DAY, None), (7 * DAY, DAY)]:
        got = {r["id"]: r["n"] for r in windows.rolling_count(df, "k", "ts", span, "n", bucket).collect()}
        for i, k, t in rows:
            expected = sum(1 for _, k2, t2 in rows if k2 == k and 0 <= _us(t) - _us(t2) <= span)
            assert got[i] == expected


def test_rolling_count_has_no_moving_frame(spark):
    """A moving frame is summed up anew for every row, which a busy key's long frames make slow."""
    rows = [(1, BASE), (1, BASE + dt.timedelta(days=1)), (1, None), (1, None)]
    counted = windows.rolling_count(spark.createDataFrame(rows, "k long, ts timestamp"), "k", "ts", 7 * DAY, "n")
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", counted._jdf.queryExecution().toString())
    assert frames and set(frames) == {"unboundedpreceding$()"}
    assert sorted(r["n"] for r in counted.collect()) == [1, 2, 2, 2]


def test_sessionize_matches_brute_force(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp")
    gap = 30 * 60 * 1_000_000
    got = sorted(
        (r["k"], r["session_start"].replace(tzinfo=None), r["session_end"].replace(tzinfo=None), r["events"])
        for r in windows.sessionize(df, "k", "ts", gap, chunk_us=DAY).collect()
    )
    expected = []
    for k in sorted({k for _, k, _ in rows}):
        times = sorted(t for _, k2, t in rows if k2 == k)
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if _us(t) - _us(prev) > gap:
                expected.append((k, start, prev, count))
                start, count = t, 0
            count += 1
            prev = t
        expected.append((k, start, prev, count))
    expected = sorted((k, s.astimezone(dt.timezone.utc).replace(tzinfo=None),
                       e.astimezone(dt.timezone.utc).replace(tzinfo=None), c) for k, s, e, c in expected)
    assert got == expected

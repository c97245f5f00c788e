"""Master ids equal those of a comparison of all pairs."""

import datetime as dt
import random

from lendcraft.operators.people import _matches, same_people
from lendcraft.plans import lake


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def masters(rows):
    """Entries (id, name, born) to (master id, entries), by following matches of all pairs."""
    group = {i: i for i, _, _ in rows}
    plain = [(i, " ".join((name or "").lower().split()), born) for i, name, born in rows]
    changed = True
    links = [(i, j) for i, a, x in plain for j, b, y in plain if i < j and x is not None and x == y and abs(len(a) - len(b)) < 3 and distance(a, b) <= 2]
    while changed:
        changed = False
        for i, j in links:
            least = min(group[i], group[j])
            changed |= group[i] != least or group[j] != least
            group[i] = group[j] = least
    sizes = list(group.values())
    return {i: (m, sizes.count(m)) for i, m in group.items()}


def test_invented_people(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        name = "".join(rng.choices("ab é", k=rng.randint(0, 9)))
        rows.append((i, name, None if i % 40 == 0 else dt.date(1980, 1, 1 + i % 12)))
    rows += [(1000, "  Ann\t LEE ", dt.date(1990, 5, 5)), (1001, "ann lee", dt.date(1990, 5, 5)), (1002, "Anna Leeh", dt.date(1990, 5, 5)), (1003, "ann lee", dt.date(1990, 5, 6))]
    df = spark.createDataFrame(rows, "key long, name string, born date")
    found = {r.id: (r.master_id, r.entries) for r in same_people(df, "key", "name", "born", str(tmp_path / "run")).collect()}
    assert found == masters(rows)


def test_borrowers(spark, odd_root):
    rows = [(r.Borrower_ID, r.Full_Name, r.Date_Of_Birth) for r in spark.read.parquet(f"{odd_root}/borrowers.parquet").collect()]
    found = {r.Borrower_ID: (r.master_id, r.entries) for r in lake.borrower_master_ids(spark, odd_root).collect()}
    assert found == masters(rows)


def test_probes_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame([(1, "ann lee", dt.date(1990, 5, 5)), (2, "anna lee", dt.date(1990, 5, 5))], "node long, name string, born date")
    pairs = _matches(df)
    assert {frozenset(r) for r in pairs.collect()} == {frozenset((1, 2))}
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out

"""Every job in the catalog runs over the small tables with NULLs, repeated rows and keys."""

import pytest

from lendcraft.jobs import JOBS

# the nightly run is checked on its own in test_lake
NAMES = sorted(n for n in JOBS if n != "nightly_lake_refresh")

#: In the small tables, no application follows a Fraud verdict under its own loan number.
NO_ROWS = {"reapplications_after_fraud_verdict"}


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_tables(spark, odd_root, name):
    df = JOBS[name](spark, odd_root)
    rows = df.collect()
    assert rows or name in NO_ROWS
    assert df.columns and len(set(df.columns)) == len(df.columns)
    assert all(len(r) == len(df.columns) for r in rows)

"""Every job with a SQL statement of its result agrees with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from orderlens.plans import jobs
from orderlens.plans.equivalent_sql import EQUIVALENT_SQL

from conftest import assert_same_rows, duck

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EQUIVALENT_SQL))
def test_job_matches_sql(spark, root, name, folder):
    path = f"{root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    con = duck(path)
    cur = con.execute(EQUIVALENT_SQL[name])
    cols = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert cols == df.columns
    assert_same_rows(got, want, cols)

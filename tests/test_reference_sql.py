"""Every job with reference SQL returns the same bag of rows as that SQL."""

from __future__ import annotations

import pytest

from shoplake import jobs
from shoplake.reference_sql import all_reference_sql
from tests.compare import assert_same, duck

SQL = all_reference_sql()
JOBS = sorted(name for name in SQL if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, root)
    con = duck(root)
    rel = con.execute(SQL[name])
    assert [d[0] for d in rel.description] == df.columns
    assert_same(df, rel.fetchall())

"""Every job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from candlewick.plans import jobs, oracle
from conftest import assert_same_rows, duck, table_dir

NAMES = oracle.available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    base = table_dir(folder)
    got = getattr(jobs, name)(spark, base).toPandas()
    want = duck(base).execute(oracle.reference_sql(name)).df()
    assert_same_rows(got, want)


def test_every_reference_sql_names_a_job():
    for name in NAMES:
        assert callable(getattr(jobs, name))

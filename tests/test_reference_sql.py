"""Every job with reference SQL returns what the SQL computes, on two data sets."""

import os

import pytest

from orderlens.plans import jobs
from orderlens.plans.reference_sql import available, reference_sql
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = jobs.job(name)(spark, data_dir)
    names, rows = duckdb_result(data_dir, reference_sql(name))
    assert_same(got, names, rows)

"""Each job that has a DuckDB reference statement returns the same rows as that statement."""

import pytest

from eavtide.plans.catalog import JOBS, REFERENCE_SQL
from tests.oracle import assert_same_rows

NAMES = sorted(REFERENCE_SQL)

@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, sf_small, name):
    assert_same_rows(JOBS[name](spark, sf_small), REFERENCE_SQL[name], sf_small)


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)

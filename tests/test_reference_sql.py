"""Every query that has reference SQL returns the same rows as that SQL."""

import pytest

from fieldrev.catalog import QUERIES
from fieldrev.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_frame

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    expected = duckdb_frame(sf001, reference_sql(name))
    assert_same_rows(QUERIES[name](spark, sf001), expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    expected = duckdb_frame(odd_dir, reference_sql(name))
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)

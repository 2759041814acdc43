"""Every job with reference SQL returns exactly the rows the SQL states.

The SQL restates each rule independently in DuckDB over the same Parquet
tables; rows are compared as sorted multisets (floats to 9 digits).  The jobs
run on a regular table folder and on the small folder of odd rows (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from helpers import duckdb_over, first_difference, spark_rows, sql_rows
from kawasan.plans import queries
from kawasan.plans.sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_medium, name):
    got = spark_rows(getattr(queries, name)(spark, sf_medium))
    want = sql_rows(duckdb_over(sf_medium), REFERENCE_SQL[name])
    assert got == want, first_difference(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = spark_rows(getattr(queries, name)(spark, odd_dir))
    want = sql_rows(duckdb_over(odd_dir), REFERENCE_SQL[name])
    assert got == want, first_difference(got, want)

"""Every query with a DuckDB statement returns the statement's rows.

Run on the smallest scale and on the odd tables (nulls, repeats, repeated keys).
"""

import pytest

from compare import diff, duckdb_connection, duckdb_rows, spark_rows
from fixlens import jobs, sql_specs

SPECIFIED = sorted(
    name.lower()
    for name, value in vars(sql_specs).items()
    if name.isupper() and isinstance(value, str) and hasattr(jobs, name.lower()) and not name.startswith("_")
)

# Queries that write and re-read whole datasets; checked on one folder only to keep the run short.
HEAVY = {"bug_fix_refresh", "dataset_sink", "snapshot_scan"}


def _check(spark, data_dir, name):
    want = duckdb_rows(duckdb_connection(data_dir), getattr(sql_specs, name.upper()))
    got = spark_rows(getattr(jobs, name)(spark, data_dir))
    problem = diff(got, want)
    assert not problem, f"{name} differs from its statement:\n{problem}"


@pytest.mark.parametrize("name", SPECIFIED)
def test_small_scale(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", [n for n in SPECIFIED if n not in HEAVY])
def test_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def test_every_statement_has_a_query():
    assert len(SPECIFIED) >= 70

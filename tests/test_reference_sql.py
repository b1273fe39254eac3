"""Each job agrees with its reference SQL, run by DuckDB over the same tables.

Jobs whose row order is part of the result are compared in order; all others
as multisets of rows.
"""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from storeledger.plans import jobs
from storeledger.plans.reference_sql import reference_queries, reference_sql
from storeledger.schema import SOURCE_SCHEMAS
from tests.conftest import normalize, rows_of

ORDERED = {"store_directory", "avg_age_by_store", "customer_count_by_store",
           "shopping_cart", "top_articles_by_units", "customer_directory"}
# Queries whose job lives outside the batch jobs module.
OTHER_JOBS = {"table_write_read"}


def duckdb_rows(source_dir: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    return [tuple(normalize(v) for v in row) for row in con.execute(reference_sql(name)).fetchall()]


def check(spark, source_dir, name):
    if name in OTHER_JOBS:
        from storeledger.plans import catalog
        job = getattr(catalog, name)
    else:
        job = getattr(jobs, name)
    got = rows_of(job(spark, source_dir))
    want = duckdb_rows(source_dir, name)
    if name in ORDERED:
        assert got == want
    else:
        assert Counter(got) == Counter(want)
    return got


@pytest.mark.parametrize("name", reference_queries())
def test_small(spark, small_dir, name):
    check(spark, small_dir, name)


@pytest.mark.parametrize("name", reference_queries())
def test_odd(spark, odd_dir, name):
    check(spark, odd_dir, name)

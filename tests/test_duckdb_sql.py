"""Every report with a DuckDB statement returns exactly that statement's rows.

The statements live in ``wayline/plans/duckdb``; each runs over the feed
tables registered as DuckDB views. Checked on the smallest scale and on the
odd copy (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import duckdb
import pytest

from tests.helpers import normalized
from wayline.plans import curation, etl, reports, saved_sql
from wayline.plans.duckdb_sql import duckdb_statements

SQL = duckdb_statements()
JOBS = {name: next((getattr(m, name) for m in (reports, etl, saved_sql, curation) if hasattr(m, name)), None)
        for name in SQL}


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in ("trip_lines", "landed_files", "region_areas", "file_arrivals", "arrival_lines", "handover_lines"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    result = con.sql(sql)
    return list(result.columns), result.fetchall()


def test_every_statement_has_a_job():
    assert all(JOBS.values()), [n for n, j in JOBS.items() if j is None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_duckdb_statement(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    df = JOBS[name](spark, data_dir)
    columns, expected = duck_rows(data_dir, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    digits = 6 if name == "monthly_provider_kilometres" else 9  # long sums differ in their last digits
    assert normalized(df.collect(), digits) == normalized(expected, digits)

"""Corpus jobs against their reference SQL, over whole tables."""

import os

import duckdb
import pytest

from detframe.llm import jobs, reference_sql

CASES = {
    jobs.exact_copies: reference_sql.EXACT_COPIES,
    jobs.shared_lines: reference_sql.SHARED_LINES,
    jobs.leaked_benchmark_items: reference_sql.LEAKED_BENCHMARK_ITEMS,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_equals_sql(spark, job, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    found = job(spark, root)
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    expected = con.execute(CASES[job]).fetchall()
    assert expected
    assert sorted(map(tuple, found.collect())) == sorted(expected)

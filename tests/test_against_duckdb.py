"""Every job that has a DuckDB twin returns exactly the twin's rows.

Run on the sf0.01 tables and on the odd tables, which carry NULLs, blanks,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from clicklens import jobs
from clicklens.oracles import oracle_queries
from tests.conftest import duckdb_rows, normalized_rows

ORACLES = oracle_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, tables_dir)
    got = df.collect()
    cols, expected = duckdb_rows(tables_dir, ORACLES[name])
    assert df.columns == cols
    assert normalized_rows(got) == normalized_rows(expected)

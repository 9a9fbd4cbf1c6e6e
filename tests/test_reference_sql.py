"""Each job with a reference statement returns the same rows as DuckDB, on real and odd tables."""

import os

import pytest

from support import assert_same_rows, data_dir, duckdb_rows
from tapelake.plans import reference_sql
from tapelake.plans.catalog import JOBS

NAMES = reference_sql.available()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, scale):
    root = data_dir(scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, root)
    rows = df.collect()
    ref_cols, ref_rows = duckdb_rows(root, reference_sql.load(name))
    assert_same_rows(df.columns, rows, ref_cols, ref_rows)

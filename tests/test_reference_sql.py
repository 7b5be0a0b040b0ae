"""Each job against its reference SQL (DuckDB) on the small and the odd session folders."""

import os

import pytest
from oracle import diff, duckdb_rows

from equirank.plans import jobs, reference_sql

NAMES = sorted(reference_sql.BY_JOB)


def folders(root):
    out = [f"{root}/sf0.001"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    for folder in folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        cols, expected = duckdb_rows(folder, reference_sql.BY_JOB[name])
        assert sorted(cols) == sorted(df.columns)
        got = [tuple(r) for r in df.select(*cols).collect()]
        problem = diff(got, expected)
        assert problem is None, f"{folder}: {problem}"

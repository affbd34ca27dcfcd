"""Every job that has reference SQL returns exactly the rows DuckDB computes
from the same raw tables, on the smallest extract and on the copy with odd
rows (nulls, repeated rows and repeated keys)."""

import os

import pytest

from martcube import jobs
from tests.helpers import duck_rows, reference_names, reference_sql, rows_of

NAMES = reference_names()


def _dirs(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for candidate in (os.path.join(root, "odd"), odd):
        if os.path.isdir(candidate):
            out.append(candidate)
            break
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    for source_dir in _dirs(data_root):
        df = getattr(jobs, name)(spark, source_dir)
        cols, expected = duck_rows(source_dir, reference_sql(name))
        assert df.columns == cols, name
        assert rows_of(df) == expected, f"{name} on {source_dir}"

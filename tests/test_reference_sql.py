"""Each job with a reference statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

import os

import pytest

from banqueteer.plans import reference_sql
from banqueteer.plans.registry import JOBS
from tests.conftest import duck_views
from tests.rows import assert_same_rows, duck_table

STATEMENTS = reference_sql.all_statements()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {dataset} tables")
    expected = duck_table(duck_views(data_dir), STATEMENTS[name])
    got = JOBS[name](spark, data_dir)
    assert_same_rows(got, expected, name)

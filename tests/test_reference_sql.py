"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tagflow import jobs
from tagflow.operators import sql as sql_pkg

from .conftest import data_dir
from .helpers import duck, spark_rows, sql_columns, sql_rows

SQL_DIR = Path(sql_pkg.__file__).parent
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, dataset, name):
    base, con = dataset
    text = (SQL_DIR / f"{name}.sql").read_text()
    df = getattr(jobs, name)(spark, base)
    assert df.columns == sql_columns(con, text)
    got, want = spark_rows(df), sql_rows(con, text)
    assert len(got) == len(want)
    assert got == want

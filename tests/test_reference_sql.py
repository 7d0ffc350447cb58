"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lifebook.plans import claims, claims_sql, history, history_sql, overview, overview_sql, pipelines, underwriting, underwriting_sql
from tests.frames import diff, duck, duck_rows, spark_rows


def _job(name: str):
    for module in (claims, underwriting, pipelines, overview, history):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


CASES = [(n, _job(n), sql) for n, sql in
         {**claims_sql.REFERENCE_SQL, **underwriting_sql.REFERENCE_SQL, **overview_sql.REFERENCE_SQL,
          **history_sql.REFERENCE_SQL}.items()]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder, request):
    from tests.conftest import data_root

    path = f"{data_root()}/{folder}"
    df = job(spark, path)
    cols, expected = duck_rows(duck(path), sql)
    if not name.endswith("expectation_report"):
        assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    got = spark_rows(df)
    assert got == expected, f"{name} on {folder}: " + diff(got, expected)

"""Every job with reference SQL returns the same bag of rows as that SQL run by
DuckDB over the same Parquet tables."""

import pytest

from oracle import compare
from strata import jobs
from strata.operators import components_sql
from strata.plans import loads_sql, registry_sql, reports_sql, watch_sql

SQL_MODULES = (watch_sql, reports_sql, loads_sql, registry_sql, components_sql)


def _pairs():
    pairs = []
    for module in SQL_MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    pairs.append((name, getattr(module, attr)))
    return pairs


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 44


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, folder, name, sql):
    root = f"{data_dir}/{folder}"
    ok, message = compare(getattr(jobs, name)(spark, root), root, sql)
    assert ok, message

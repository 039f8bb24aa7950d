"""Every job with a reference SQL constant matches DuckDB on the same folder."""

import pytest

from listwise.plans import competition, genres, history, seasonality
from tests.oracle import assert_same

MODULES = [history, seasonality, competition, genres]

CASES = []
for mod in MODULES:
    for attr in sorted(dir(mod)):
        if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(mod, attr[:-4].lower()):
            CASES.append((attr[:-4].lower(), getattr(mod, attr[:-4].lower()), getattr(mod, attr)))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    import os
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), sql, odd)

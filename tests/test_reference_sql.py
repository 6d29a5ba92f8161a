"""Every job with a stored DuckDB statement returns exactly the statement's rows."""

import pytest

from tests.oracle import assert_same, duck
from tracelake.plans import clicks, fines, reference_sql, reference_sql_names, scores, tasks

MODULES = [fines, clicks, scores, tasks]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    con = duck(data_dir)
    assert_same(job(name)(spark, data_dir), con, reference_sql(name))

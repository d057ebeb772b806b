"""Every query that has reference SQL returns the same rows as that SQL."""

import pytest

from lakeshore.plans import history, landing, raw, refresh, reports, steps, taxonomy
from tests.compare import SQL_DIR, assert_same_rows, reference_rows
from tests.conftest import data_dir

MODULES = (reports, raw, landing, refresh, history, taxonomy, steps)
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        f = getattr(m, name, None)
        if f is not None and getattr(f, "__module__", None) == m.__name__:
            return f
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    df = job(name)(spark, source)
    expected_cols, expected = reference_rows(name, source)
    assert_same_rows(df.columns, df.collect(), expected_cols, expected)

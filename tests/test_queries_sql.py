"""Every job with an SQL statement returns the same rows as that SQL run in DuckDB.

Runs on the smallest tables and on the copy with nulls, repeated rows and
repeated keys.
"""

import pytest

from courtline.plans import queries, queries_sql
from tests.conftest import assert_same_rows, duck_query, sf_dir

CASES = sorted(
    name.lower()
    for name in dir(queries_sql)
    if name.isupper() and not name.endswith("_CTE") and hasattr(queries, name.lower())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, name, folder):
    root = sf_dir(folder)
    df = getattr(queries, name)(spark, root)
    expected = duck_query(root, getattr(queries_sql, name.upper()))
    assert_same_rows(df, expected)

"""Every job that has reference SQL returns the same rows as DuckDB over the same tables.

Checked on a generated scale and on the small copy with nulls, repeated rows
and repeated keys.
"""

import pytest

from packetlake.jobs import extraction, oracles, report, reviews, store, streams
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root

SQL = oracles.oracle_queries()
MODULES = [report, reviews, store, extraction, streams]
FOLDERS = ["sf0.01", "odd"]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def cons():
    return {f: duck(str(data_root() / f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, cons, folder, name):
    path = str(data_root() / folder)
    con = cons[folder]
    df = job(name)(spark, path)
    sql_columns = con.sql(SQL[name]).columns
    assert list(df.columns) == list(sql_columns), (df.columns, sql_columns)
    got, want = spark_rows(df, df.columns), duck_rows(con, SQL[name], df.columns)
    assert got == want, diff(got, want)

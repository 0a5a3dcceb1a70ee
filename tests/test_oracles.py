"""Each query with reference SQL must return the same rows as DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from spendlens import queries
from spendlens.oracles import oracle_queries
from spendlens.sources.tables import TABLE_NAMES

ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "NaN" if v != v else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(sf001, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_every_oracle_names_a_query():
    assert ORACLES
    for name in ORACLES:
        assert hasattr(queries, name), name


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(queries, name)(spark, sf001)
    expected = duck.execute(ORACLES[name])
    assert [c[0] for c in expected.description] == df.columns
    got = _canon(df.collect())
    want = _canon(expected.fetchall())
    assert len(got) == len(want)
    assert got == want

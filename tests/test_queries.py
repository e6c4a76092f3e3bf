import os

import duckdb
import pytest

from tablescout.plans import jobs, statements


def _duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_segment_order_value_matches_sql(spark, data_dir, scale):
    d = os.path.join(data_dir, scale)
    got = sorted((r["segment"], r["orders"], round(r["mean_value"], 6), r["rank"],
                  round(r["gap_pct"], 6)) for r in jobs.segment_order_value(spark, d).collect())
    want = sorted((r[0], r[1], round(r[2], 6), r[3], round(r[4], 6)) for r in
                  _duck(d, statements.SEGMENT_ORDER_VALUE, ["shop_orders", "shop_customers"]))
    assert got == want


def test_drop_duplicates_counts_match_sql(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {r["table_name"]: r["duplicates"] for r in jobs.drop_duplicates(spark, d).collect()}
    for t in jobs.BUSINESS_TABLES:
        n, k = _duck(d, f"SELECT (SELECT count(*) FROM {t}), (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))", [t])[0]
        assert got[t] == n - k


def test_profile_counts_match_sql(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    got = {(r["table_name"], r["column_name"]): r for r in jobs.column_profile(spark, d).collect()}
    n, nn, dist = _duck(d, "SELECT count(*), count(revenue), count(DISTINCT revenue) FROM shop_orders",
                        ["shop_orders"])[0]
    r = got[("shop_orders", "revenue")]
    assert r["rows"] == n
    assert abs(r["missing_pct"] - 100.0 * (n - nn) / n) < 1e-9
    assert abs(r["unique_pct"] - 100.0 * dist / n) < 1e-9


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.mark.parametrize("name", sorted(statements.QUERIES))
def test_query_matches_sql_statement(spark, data_dir, name):
    d = os.path.join(data_dir, "sf0.01")
    tables = [t for t in jobs.BUSINESS_TABLES if t in statements.QUERIES[name]]
    want = [tuple(_norm(v) for v in r) for r in _duck(d, statements.QUERIES[name], tables)]
    got = [tuple(_norm(v) for v in r) for r in getattr(jobs, name)(spark, d).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)

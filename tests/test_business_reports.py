"""Jobs that compare sales, plans, months, tables and cleaning states."""

import os
from datetime import date, datetime

import duckdb
import pytest

from tablescout.operators import relate
from tablescout.operators.reporting import days_in_status, explained_gaps, report_gaps
from tablescout.operators.sales import change_sources, plan_attainment
from tablescout.plans import portfolio, statements
from tablescout.sources.exports import combine_exports


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: [(v is not None, str(v)) for v in r[:3]])


@pytest.mark.parametrize("job, sql, tables", [
    ("target_attainment", statements.TARGET_ATTAINMENT, ["shop_orders", "sales_targets"]),
    ("change_sources", statements.CHANGE_SOURCES, ["shop_orders", "shop_customers"]),
    ("reporting_gaps", statements.REPORTING_GAPS, ["ad_campaigns", "campaign_changes"])])
def test_job_matches_sql(spark, data_dir, job, sql, tables):
    d, con = os.path.join(data_dir, "sf0.01"), duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    got, want = _sorted(getattr(portfolio, job)(spark, d).collect()), _sorted(con.execute(sql).fetchall())
    assert len(got) == len(want) > 100
    for g, w in zip(got, want):
        assert list(g) == [pytest.approx(v, rel=1e-6, abs=1e-6) if isinstance(v, float) else v for v in w]


def test_attainment_keeps_groups_that_only_one_side_has(spark):
    schema = "month int, label string, revenue double, units long"
    sold = spark.createDataFrame([(1, "a", 3.0, 1), (1, "a", None, 2), (1, None, None, 5)], schema)
    plan = spark.createDataFrame([(1, "a", 6.0, 4), (1, "b", 0.0, None)], schema)
    got = {r[1]: tuple(r)[2:] for r in plan_attainment(sold, plan, ["month", "label"]).collect()}
    assert got == {"a": (6.0, 3.0, 4, 3, 0.5), "b": (0.0, None, None, None, None), None: (None, None, None, 5, None)}


def test_changes_cover_months_without_rows(spark):
    day = lambda m: datetime(2024, m, 9)
    rows = spark.createDataFrame([(day(1), 5.0, "a"), (day(1), 2.0, None), (day(4), 1.0, "b"), (day(5), None, "c")], "t timestamp_ntz, v double, d string")
    got = {(r["month"].month, r["label"]): (r["value"], r["previous"], r["rank"]) for r in change_sources(rows, "t", "v", ["d"]).collect()}
    assert got == {(2, "a"): (0, 5, 1), (2, None): (0, 2, 2), (4, "b"): (1, 0, 1)}


def test_paused_days_are_whole_days_of_pause(spark):
    at = lambda day, hour=0: datetime(2024, 3, day, hour)
    reports = spark.createDataFrame([(c, date(2024, 3, d)) for c in (1, 2) for d in (1, 1, 11, 12, 14)], "c long, day date")
    changes = spark.createDataFrame([
        (1, 1, at(3), "Paused"), (2, 1, at(4, 5), "paused"), (3, 1, at(6, 1), "running"), (4, 1, at(8), "running"), (5, 1, at(8), "paused"),
        (5, 1, at(8), "paused"), (6, 1, at(8, 9), "running"), (7, 1, at(12, 9), "paused")], "n long, c long, at timestamp_ntz, status string")
    spans = days_in_status(changes, "c", "at", "n", "status", "paused")
    got = {(r["c"], r["gap_start"].day): (r["gap_end"].day, r["days"], r["paused_days"], r["missing_days"])
           for r in explained_gaps(report_gaps(reports, "c", "day"), spans, "c").collect()}
    assert got == {(1, 2): (10, 9, 3, 6), (1, 13): (13, 1, 1, 0), (2, 2): (10, 9, 0, 9), (2, 13): (13, 1, 0, 1)}


def test_join_effects_count_lost_and_multiplied_rows(spark):
    left = spark.createDataFrame([(k,) for k in ("a", "a", "b", "b", "c", None)], "k string")
    right = spark.createDataFrame([(k,) for k in ("a", "b", "b", "a", "d", None, None)], "k string")
    link = lambda a, b: relate.Relationship(1, a, b, "k", 2, 1.0, "many_to_many")
    rows = {r["left_table"]: tuple(r)[3:] for r in relate.join_effects({"l": left, "r": right}, [link("l", "r"), link("r", "l")]).collect()}
    assert rows == {"l": (6, 1, 1, 7, 2, 1, 8, 10 / 6, "a", 4), "r": (7, 2, 1, 6, 1, 1, 8, 11 / 7, "a", 4)}


def test_files_with_the_same_columns_make_one_table(spark, tmp_path):
    files = {"b.csv": ["X,Y", "1,u", "2,"], "a 1.csv": ["y,x", "v,3", "", 'w,"4"'], "c.csv": ["x", "7"], "d.txt": ["x", "8"], "e.csv": ["Y,X", "z,n"]}
    lines = spark.createDataFrame([(f, i, t) for f, ts in files.items() for i, t in enumerate(ts, 1)], "file_name string, line_no long, line_text string")
    got = [tuple(r) for r in combine_exports(lines, str(tmp_path)).collect()]
    assert got == [("a 1.csv", "y", 1, 3, 5, 4, "string", 0), ("a 1.csv", "x", 2, 3, 5, 5, "string", 2), ("c.csv", "x", 1, 1, 1, 1, "long", 0)]
    table = spark.read.parquet(str(tmp_path / "a%201.csv"))
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, [
        ("b.csv", "u", "1"), ("b.csv", None, "2"), ("a 1.csv", "v", "3"), ("a 1.csv", "w", "4"), ("e.csv", "z", "n")]))


def test_cleaning_links_labels_and_keeps_untouched_measures(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    links = {(r["left_table"], r["column_name"]): r for r in portfolio.cleaned_relationships(spark, d).collect()}
    assert links["shop_customers", "region"]["change"] == "gained" and links["shop_orders", "customer_id"]["change"] == "kept"
    for r in portfolio.cleaning_effect(spark, d).collect():
        assert r["rows_after"] <= r["rows_before"]
        if r["rows_after"] == r["rows_before"] and r["nulls_before"] == r["nulls_after"] == 0 and r["mean_before"] == r["mean_after"]:
            assert r["std_before"] == pytest.approx(r["std_after"])


def test_segments_drift_apart_by_their_fitted_changes(spark, data_dir):
    rows = portfolio.segment_trend_gap(spark, os.path.join(data_dir, "sf0.001")).collect()
    changes = [r["change"] for r in rows]
    assert changes == sorted(changes, reverse=True) and {r["gap"] for r in rows} == {changes[0] - changes[-1]}

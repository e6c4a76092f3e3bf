"""Operators on small made-up tables whose results are worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablescout.functions.quantiles import column_modes, column_quantiles, grouped_quantiles
from tablescout.operators import profile as P
from tablescout.operators import relate as J
from tablescout.operators import series as W
from tablescout.operators import stats as A
from tablescout.plans import analysis
from tablescout.session import input_stamp
from tablescout.sources.tables import with_order
from tablescout.streaming import aggregates, common, incremental


def table(spark, rows, schema):
    return with_order(spark.createDataFrame(rows, schema).coalesce(1))


# Quantiles and modes

def test_quantiles_interpolate_and_survive_skew(spark):
    rows = spark.range(30_001).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, None).otherwise("b").alias("g"),
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(F.col("id").cast("double")).alias("x")).repartition(7)
    got = {r["g"]: (r["n"], r["q"]) for r in grouped_quantiles(rows, [0.0, 0.25, 0.5, 1.0]).collect()}
    assert got["hot"] == (10_001, [7.0] * 4)
    ids = [i for i in range(30_001) if i % 3 == 1]
    low = 0.25 * (len(ids) - 1)
    assert got[None] == (len(ids), [1.0, ids[0] + 3 * low, ids[0] + 1.5 * (len(ids) - 1), float(ids[-1])])


def test_column_quantiles_and_modes_of_small_columns(spark):
    df = spark.createDataFrame([(1, None, "b"), (2, None, "a"), (3, None, "a"), (10, None, "b")], "x int, y double, s string")
    assert column_quantiles(df, ["x", "y"], [0.25, 0.5]) == {"x": (1.75, 2.5), "y": (None, None)}
    assert column_modes(df, ["s", "y"]) == {"s": "a", "y": None}


# Cleaning


# Joins

def chain(spark):
    """Tables a - b - c, where both b and c hang on a column that a has under the same name."""
    a = table(spark, [(i, f"x{i}") for i in range(6)], "b_id long, c_id string")
    b = table(spark, [(i, f"k{i}") for i in range(6)], "b_id long, c_id string")
    c = table(spark, [(f"k{i}", i * 10) for i in range(6)], "c_id string, worth long")
    return {"a": a, "b": b, "c": c}


def test_join_chain_uses_the_key_of_the_right_table(spark):
    tables = chain(spark)
    infos = P.profile_columns(tables)
    found = J.infer_relationships(tables, infos)
    assert {(r.left_table, r.right_table, r.column_name) for r in found} == {("a", "b", "b_id"), ("b", "c", "c_id")}
    joined, log = J.integrate_tables(tables, infos, found, "a")
    assert [(s.action, s.rows_after) for s in log] == [("joined", 6), ("joined", 6)]
    assert {r["b_id"]: r["worth"] for r in joined.collect()} == {i: i * 10 for i in range(6)}


def test_small_overlap_with_a_large_table_is_exact(spark):
    small = table(spark, [(i,) for i in range(600)], "user_id long")
    large = with_order(spark.range(300, 200_300).select(F.col("id").alias("user_id")))
    found = J.overlaps({"s": small, "l": large}, {("s", "user_id"), ("l", "user_id")}, approx=True)
    assert found == {("s", "l", "user_id"): 300}


# Statistics, series and findings

def test_normality_scores():
    assert A.skewness_score(100.0, 0.0) == 0.0
    assert A.skewness_score(100.0, 0.5) == -A.skewness_score(100.0, -0.5) > 1.9
    statistic, p = A.omnibus_normality(1000.0, 0.0, 3 * 999 / 1001)
    assert statistic < 0.1 and math.isclose(p, math.exp(-statistic / 2))


def test_trend_does_not_depend_on_the_scale(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(50)]
    df = table(spark, [(d, i * 2e-9, 1e9 + i, 5.0) for i, d in enumerate(days)], "day date, tiny double, high double, flat double")
    for measure, slope in (("tiny", 2e-9), ("high", 1.0)):
        row = W.trend_rows(df, "day", measure)[None]
        assert row[5] == "growing" and math.isclose(row[1], slope, rel_tol=1e-6) and math.isclose(row[3], 1.0, rel_tol=1e-6)
    assert W.trend_rows(df, "day", "flat")[None][5] == "stable"


# Whole runs

def test_run_key_changes_with_the_data(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(5).write.parquet(path)
    before = analysis.run_key("job", input_stamp(spark, path))
    assert before == analysis.run_key("job", input_stamp(spark, path))
    spark.range(6).write.mode("append").parquet(path)
    assert before != analysis.run_key("job", input_stamp(spark, path))


# Streams over tables in several files

@pytest.fixture
def sessions(spark, tmp_path):
    """Made-up sessions in four files, the newest first, one of them weeks late."""
    start = dt.datetime(2024, 3, 1, 23, 30)
    rows = [(i, start + dt.timedelta(hours=i), start + dt.timedelta(hours=i, days=20 * (i == 5)), "ab"[i % 2], 10 + i % 7 + 900 * (i == 90)) for i in range(100)]
    schema = "session_id long, session_start timestamp_ntz, received_at timestamp_ntz, genre string, minutes_watched long"
    for part in (3, 2, 1, 0):
        spark.createDataFrame(rows[part * 25:part * 25 + 25], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "sessions.parquet"))
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_totals_count_every_row_of_every_file(spark, tmp_path, sessions, zone):
    own = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stream = common.table_stream(spark, str(tmp_path), "sessions")
        got = {tuple(r) for r in aggregates.daily_totals(spark, stream, str(tmp_path / "out")).collect()}
        want = sessions.groupBy(F.to_date("session_start"), "genre").agg(F.count("*"), F.sum("minutes_watched"))
        assert got == {tuple(r) for r in want.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", own)


def test_alerts_compare_with_all_sessions_received_before(spark, tmp_path, sessions):
    stream = common.table_stream(spark, str(tmp_path), "sessions", files_per_batch=None)
    own = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = incremental.anomaly_alerts(spark, stream, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", own)
    assert [(r["session_id"], r["seen"]) for r in got] == [(90, 90)]


def test_rows_a_microsecond_apart_are_distinct(spark):
    at = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    df = spark.createDataFrame([(1, at), (1, at.replace(microsecond=2)), (1, at), (1, None)], "i int, t timestamp_ntz")
    assert df.select(incremental.row_fingerprint(df.schema.fields)).distinct().count() == 3


def test_uploads_that_grow_are_parsed_again(spark, tmp_path):
    schema = "file_name string, line_no long, line_text string"
    early = [("a.csv", 1, "x,y"), ("a.csv", 2, "1,2")]
    late = [("a.csv", 3, "3,4"), ("b.csv", 2, "5"), ("b.csv", 1, "z")]
    path, out, columns = str(tmp_path / "lines.parquet"), str(tmp_path / "out"), ["table_name", "row_no", "column_no", "value"]
    for part, cells in ((early, 2), (late, 5)):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(path)
        got = incremental.upload_ingest(spark, common.table_stream(spark, str(tmp_path), "lines"), out).select(columns).collect()
        assert len(got) == len(set(got)) == cells

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tablescout.plans import jobs
from tablescout.streaming import aggregates, common, incremental


def _rows(df, cols):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                  for r in df.select(*cols).collect())


def _day_key(r):
    return (r[0], r[1] is None, r[1] or "")


def _null_key(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


def test_stream_contribution_equals_batch(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    cols = ["channel", "total", "share", "rank", "is_top", "is_bottom"]
    first = jobs.stream_category_contribution(spark, d)
    assert _rows(first, cols) == _rows(jobs.category_contribution(spark, d), cols)
    # A rerun resumes from the checkpoint and must not count anything twice.
    assert _rows(jobs.stream_category_contribution(spark, d), cols) == _rows(first, cols)


def test_stream_daily_totals_equal_batch_grouping(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    got = jobs.stream_daily_totals(spark, d)
    raw = jobs._tables(spark, d, ["viewing_sessions"])["viewing_sessions"]
    want = (raw.groupBy(F.to_date("session_start").alias("day"), "genre")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("minutes_watched").alias("minutes")))
    cols = ["day", "genre", "sessions", "minutes"]
    assert sorted(got.select(*cols).collect(), key=_day_key) == sorted(
        want.select(*cols).collect(), key=_day_key)


def test_stream_profile_equals_batch_profile(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    cols = ["column_name", "rows", "missing_pct", "unique_pct"]
    got = jobs.stream_column_profile(spark, d)
    want = jobs.column_profile(spark, d).where("table_name = 'shop_orders'")
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_clean_orders_keeps_one_row_per_distinct_raw_row(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    raw = jobs._tables(spark, d, ["shop_orders"])["shop_orders"].drop("__row_order")
    assert jobs.stream_clean_orders(spark, d).count() == raw.distinct().count()


def test_stream_upload_ingest_equals_batch_parse(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    cols = ["table_name", "row_no", "column_no", "column_name", "value"]
    got = sorted(jobs.stream_upload_ingest(spark, d).select(*cols).collect(), key=_null_key)
    want = sorted(jobs.scan_csv(spark, d).select(*cols).collect(), key=_null_key)
    assert got == want


@pytest.fixture
def orders(spark, tmp_path):
    """Made-up orders in four files; every file repeats rows of the one before."""
    at = dt.datetime(2024, 5, 1)
    row = lambda i: (i, "2024-05-01", i % 5, "toys", f"${i}.50", i, 20, 2.0, "open", at, at, at + dt.timedelta(hours=i))
    schema = ("order_id long, order_date string, customer_id long, product_category string, revenue string, units_sold long, "
              "stock_on_hand long, unit_price double, status string, created_at timestamp_ntz, closed_at timestamp_ntz, ingested_at timestamp_ntz")
    for k in range(4):
        rows = spark.createDataFrame([row(i) for i in range(10 * k, 10 * k + 15)], schema)
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "orders.parquet"))
    return lambda **how: common.table_stream(spark, str(tmp_path), "orders", **how)


@pytest.mark.parametrize("how, batches", [({}, 1), ({"files_per_batch": 1}, 4)])
def test_cleaned_orders_are_the_same_in_one_batch_or_many(spark, tmp_path, orders, how, batches):
    clean, repeats = incremental.clean_orders(spark, orders(**how), str(tmp_path / "out"))
    assert sorted(r["order_id"] for r in clean.collect()) == list(range(45))
    assert {r["order_id"]: r["copies"] for r in repeats.collect()} == {i: 1 for k in (10, 20, 30) for i in range(k, k + 5)}
    assert len(glob.glob(f"{tmp_path}/out/clean/batch_id=*")) == batches
    assert glob.glob(f"{tmp_path}/out/clean_checkpoint/state/0/*/*.zip")  # the state lies on disk


@pytest.mark.parametrize("how, batches", [({}, 1), ({"files_per_batch": 1}, 4)])
def test_order_profile_is_the_same_in_one_batch_or_many(spark, tmp_path, orders, how, batches):
    infos = incremental.column_profile(spark, orders(**how), "orders", str(tmp_path / "out"))
    assert {(i.rows, i.non_null) for i in infos} == {(60, 60)}
    assert [i.distinct for i in infos] == [45, 1, 5, 1, 45, 45, 1, 1, 1, 1, 1, 45]
    assert len(glob.glob(f"{tmp_path}/out/values/batch_id=*")) == batches


def test_order_profile_goes_on_after_a_stop_without_a_state_of_all_values(spark, tmp_path):
    schema, out = "id long, note string", str(tmp_path / "out")
    for part, want in (([(1, "x" * 500), (2, None)], [(2, 2, 2), (2, 1, 1)]), ([(2, "x" * 500), (3, "y" * 500)], [(4, 4, 3), (4, 3, 2)])):
        _table_in_parts(spark, tmp_path / "o.parquet", schema, [part])
        infos = incremental.column_profile(spark, common.table_stream(spark, str(tmp_path), "o"), "o", out)
        assert [(i.rows, i.non_null, i.distinct) for i in infos] == want
    assert not glob.glob(f"{out}/*checkpoint/state")


def _table_in_parts(spark, path, schema, parts):
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def test_small_files_of_sessions_make_one_batch(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    _table_in_parts(spark, tmp_path / "s.parquet", "session_start timestamp_ntz, genre string, minutes_watched long", [[(day, "a", k)] for k in range(5)])
    found = aggregates.daily_totals(spark, common.table_stream(spark, str(tmp_path), "s"), str(tmp_path / "out"))
    assert [tuple(r) for r in found.collect()] == [(day.date(), "a", 5, 10)]
    assert len(glob.glob(f"{tmp_path}/out/updates/batch_id=*")) == 1


def test_contributions_of_many_batches_keep_only_the_current_table(spark, tmp_path):
    _table_in_parts(spark, tmp_path / "c.parquet", "channel string, spend double", [[("mail", 1.0), ("web", 2.0 * k)] for k in range(4)])
    rows = common.table_stream(spark, str(tmp_path), "c", files_per_batch=1)
    found = aggregates.category_contribution(spark, rows, "spend", "channel", str(tmp_path / "out"))
    assert [tuple(r) for r in found.collect()] == [("web", 12.0, 0.75, 1, True, False), ("mail", 4.0, 0.25, 2, False, True)]
    assert sorted(os.listdir(tmp_path / "out")) == ["checkpoint", "current"]


def test_small_files_of_upload_lines_make_one_batch(spark, tmp_path):
    # Made-up upload whose lines arrive in four files.
    lines = ["a,b", "1,2", "3,4", "5,6"]
    _table_in_parts(spark, tmp_path / "l.parquet", "file_name string, line_no long, line_text string",
                    [[("x.csv", k, text)] for k, text in enumerate(lines, start=1)])
    cells = incremental.upload_ingest(spark, common.table_stream(spark, str(tmp_path), "l"), str(tmp_path / "out"))
    assert sorted(r["value"] for r in cells.collect()) == list("123456")
    assert len(glob.glob(f"{tmp_path}/out/staged/batch_id=*")) == 1

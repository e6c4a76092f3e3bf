import os
import random
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescout.operators import relate
from tablescout.operators.drift import monthly_drift
from tablescout.operators.drivers import explained_variation
from tablescout.operators.refresh import apply_deliveries
from tablescout.operators.relate import Relationship, linked_groups
from tablescout.plans import portfolio, statements
from tablescout.session import continued_run
from tablescout.sources.tables import with_order

ORDERS = "id long, seen timestamp_ntz, v double, note string"


def test_refreshed_orders_match_sql(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_orders AS SELECT * FROM read_parquet('{d}/shop_orders.parquet')")
    rounded = lambda rows: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    want = rounded(con.execute(statements.REFRESH_ORDERS).fetchall())
    assert rounded(portfolio.refresh_orders(spark, d).collect()) == want
    assert rounded(portfolio.refresh_orders(spark, d).collect()) == want


def test_deliveries_in_turn_equal_all_at_once_and_repeats_change_nothing(spark, tmp_path):
    draw, start = random.Random(4), datetime(2024, 1, 1)
    rows = [(draw.randrange(60), start + timedelta(days=draw.randrange(120)), draw.choice([None, 1.5, 2.0, 7.0]), draw.choice("ab")) for _ in range(400)]
    rows += rows[:50]
    table = with_order(spark.createDataFrame(rows, ORDERS).coalesce(1))
    run = lambda df, name: sorted(map(tuple, apply_deliveries(df, "id", "seen", F.col("v"), str(tmp_path / name)).collect()))
    once = run(table, "once")
    run(table.where("seen < '2024-03-01'"), "turns")
    assert run(table, "turns") == once == run(table, "turns")
    newest = {}
    for r in rows:
        if r[0] not in newest or r[1] >= newest[r[0]][1]:
            newest[r[0]] = r
    for path in ("once/1", "turns/2"):
        current = spark.read.parquet(str(tmp_path / path / "current")).drop("__row_order")
        assert sorted(map(str, map(tuple, current.collect()))) == sorted(map(str, newest.values()))
    replaced = {r[:4] for r in map(tuple, spark.read.parquet(str(tmp_path / "once/1/history")).collect())}
    assert replaced == {r for r in rows if r != newest[r[0]]}
    assert os.listdir(tmp_path / "turns") and not os.path.exists(tmp_path / "turns" / "3")


def test_drift_finds_new_labels_and_shifted_means(spark):
    day = lambda m: datetime(2024, m, 5)
    rows = [(day(1), 1.0, "a", 5.0), (day(1), 3.0, "A", 5.0), (day(2), None, "a", 5.0), (day(4), 6.0, "b" * 300, 5.0), (day(4), None, None, None), (None, 9.0, "z", 1.0)]
    df = spark.createDataFrame(rows, "day timestamp_ntz, x double, label string, same double")
    got = {(r["column_name"], r["month"].month): (r["missing_pct"], r["mean"], r["shift"], r["new_values"])
           for r in monthly_drift("t", df, "day", ["x", "same"], ["label"]).collect()}
    deviation = np.std([1, 3, 6], ddof=1)
    assert got["x", 1] == (0, 2, None, None) and got["x", 2] == (100, None, None, None)
    assert got["x", 4] == (50, 6, pytest.approx(4 / deviation), None)
    assert [got["label", m][3] for m in (1, 2, 4)] == [2, 0, 1]
    assert got["same", 4][2] == 0


def test_explained_variation_equals_a_direct_calculation(spark):
    draw = random.Random(8)
    rows = [(1e6 + draw.choice([0, 5, 9]) + draw.random() if draw.random() > 0.1 else None, 4.0,
             draw.choice([None, "Web", " web ", "w  eb", "w eb", "x"]), str(i), "one") for i in range(200)]
    df = spark.createDataFrame(rows, "x double, flat double, label string, every string, one string")
    got = {(r["measure"], r["dimension"]): (r["n"], r["groups"], r["explained"], r["rank"]) for r in explained_variation(df, ["x", "flat"], ["every", "label", "one"]).collect()}
    groups = {}
    for x, _, label, *_ in rows:
        if x is not None and label is not None:
            groups.setdefault(" ".join(label.split()).lower(), []).append(x)
    values = np.concatenate(list(groups.values()))
    within = sum(((np.array(g) - np.mean(g)) ** 2).sum() for g in groups.values()) / (len(values) - len(groups))
    n = sum(r[0] is not None for r in rows)
    assert got["x", "label"] == (len(values), 3, pytest.approx(1 - within / values.var(ddof=1), abs=1e-7), got["x", "label"][3])
    assert got["x", "every"] == (n, n, None, 3) and got["x", "one"][:3] == (n, 1, 0)
    assert [got["flat", d][2:] for d in ("every", "label", "one")] == [(None, 1), (None, 2), (None, 3)]


def test_chains_of_relationships_make_a_group():
    link = lambda a, b: Relationship(1, a, b, "k", 1, 1.0, "one_to_one")
    assert linked_groups(list("abcdef"), [link("e", "f"), link("b", "e"), link("c", "d")]) == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 2, "f": 2}
    assert linked_groups(["a"], []) == {"a": 1}


def test_datasets_and_roles_of_stored_tables(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    groups = {r["table_name"]: r for r in portfolio.dataset_groups(spark, d).collect()}
    assert groups["shop_orders"]["dataset_no"] == groups["shop_customers"]["dataset_no"] == 1
    assert groups["documents"]["dataset_no"] == groups["labels"]["dataset_no"] != 1
    roles = portfolio.analysis_roles(spark, d).collect()
    assert [(r["column_name"], r["is_fallback"]) for r in roles if r["dataset"] == "corpus" and r["role"] == "dimension"] == [
        ("text", True), ("lang", True), ("source", True)]


def test_a_run_goes_on_with_added_files_and_starts_anew_with_changed_ones(spark, tmp_path):
    table, base = tmp_path / "t.parquet", str(tmp_path / "runs")
    table.mkdir()
    (table / "1").write_text("a")
    first = continued_run(spark, base, str(table))
    (table / "2").write_text("b")
    assert continued_run(spark, base, str(table)) == first
    (table / "1").write_text("changed")
    assert continued_run(spark, base, str(table)) != first


def test_values_of_all_shared_columns_are_compared_in_one_read_of_each_table(spark, monkeypatch):
    tables = {n: spark.createDataFrame([(k, f"{k}", 1.0 * k) for k in range(size)], "a long, b string, c double")
              for n, size in (("x", 3), ("y", 4), ("z", 5))}
    unions, union = [], type(tables["x"]).unionByName
    monkeypatch.setattr(type(tables["x"]), "unionByName", lambda *parts: unions.append(1) or union(*parts))
    found = relate.overlaps(tables, {(t, c) for t in tables for c in "abc"})
    assert found == {(*pair, c): n for pair, n in ((("x", "y"), 3), (("x", "z"), 3), (("y", "z"), 4)) for c in "abc"}
    assert len(unions) == 2


def test_rows_of_a_frequent_key_are_joined_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(relate, "ROWS_TOGETHER", 50)
    orders = spark.range(1000).select(F.when(F.col("id") % 10 > 1, 7).when(F.col("id") % 10 == 1, F.col("id")).alias("customer"), "id")
    names = spark.createDataFrame([(7, "a"), (7, "b"), (11, "c"), (None, "d")], "customer int, name string")
    plain = ("spark.sql.autoBroadcastJoinThreshold", "-1"), ("spark.sql.adaptive.enabled", "false")
    before = {k: spark.conf.get(k) for k, _ in plain}
    try:
        for k, v in plain:
            spark.conf.set(k, v)
        rows = relate.lookup_join(orders, names, "customer", "names").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    found = sorted((r["id"], r["name"] or "") for r in rows)
    assert found == sorted((i, n) for i in range(1000) for n in ("ab" if i % 10 > 1 else "c" if i == 11 else [""]))
    assert len({r["task"] for r in rows if r["customer"] == 7}) > 3
    assert len({r["task"] for r in rows if r["customer"] is None}) > 1

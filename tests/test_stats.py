import math
import threading

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablescout.functions.quantiles import column_quantiles
from tablescout.operators import segment as M
from tablescout.operators import series as W
from tablescout.operators import stats as A
from tablescout.sources.tables import with_order


def test_zscore_uses_population_deviation(spark):
    df = with_order(spark.createDataFrame([(i, 0.0) for i in range(10)] + [(10, 1.0)], "id long, v double"))
    rows = A.zscore_anomalies(df, "v", ["id"]).collect()
    assert len(rows) == 1 and abs(rows[0]["z"] - math.sqrt(10)) < 1e-9


def test_constant_measure_has_no_correlation(spark):
    df = with_order(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double"))
    pairs = A.correlation_pairs(df, ["a", "b"])
    assert pairs[("a", "b")][1] is None and pairs[("b", "b")][1] == 1.0


def test_histogram_bins_cover_every_value(spark):
    df = with_order(spark.range(0, 1000).select((F.col("id") * 0.37).alias("v")))
    bins = A.histogram(spark, df, "v").collect()
    assert len(bins) == 30 and sum(b["count"] for b in bins) == 1000


def test_trend_p_value_closed_form():
    assert abs(W.p_value_two_sided(0.6, 4) - 0.4) < 1e-9


def test_trend_matches_brute_force_under_repartition(spark):
    rows = [(f"2024-01-{(i % 28) + 1:02d}", float((i * 7919) % 101)) for i in range(500)]
    df = with_order(spark.createDataFrame(rows, "d string, y double")
                    .select(F.to_date("d").alias("d"), "y").coalesce(1)).repartition(7)
    got = W.trend_rows(df, "d", "y")[None]
    pdf = pd.DataFrame([(r["d"], r["__row_order"]["row"], r["y"]) for r in df.collect()],
                       columns=["d", "o", "y"]).sort_values(["d", "o"]).reset_index(drop=True)
    x = pd.Series(range(len(pdf)), dtype=float)
    slope = ((x - x.mean()) * (pdf.y - pdf.y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    assert got[0] == 500 and abs(got[1] - slope) < 1e-9


def test_two_points_are_insufficient(spark):
    df = with_order(spark.createDataFrame([("2024-01-01", 1.0), ("2024-01-02", 2.0)], "d string, y double"))
    assert W.trend_rows(df, "d", "y")[None][5] == "insufficient"


def test_normality_rejects_skewed_sample():
    import random
    rnd = random.Random(7)
    sample = [rnd.expovariate(1.0) for _ in range(500)]
    n = float(len(sample))
    mu = sum(sample) / n
    m2 = sum((v - mu) ** 2 for v in sample) / n
    g = sum((v - mu) ** 3 for v in sample) / n / m2 ** 1.5
    b = sum((v - mu) ** 4 for v in sample) / n / m2 ** 2
    _, p = A.omnibus_normality(n, g, b)
    assert p < 0.05


def test_column_quantiles_gather_no_column(spark, monkeypatch):
    rows = spark.range(20_000).select((F.col("id") % 7).alias("tied"), (F.col("id") * 0.5).alias("x"), F.lit(None).cast("double").alias("none"))
    monkeypatch.setattr(type(rows), "join", None)
    found = column_quantiles(rows, ["tied", "x", "none"], [0.25, 0.5, 0.99])
    assert found["tied"] == (1.0, 3.0, 6.0) and found["none"] == (None, None, None)
    assert found["x"] == pytest.approx((19_999 * 0.125, 19_999 * 0.25, 19_999 * 0.495))


def test_runs_of_segmentation_go_side_by_side(spark, monkeypatch):
    together, fit = threading.Barrier(2, timeout=60), M.KMeans.fit
    monkeypatch.setattr(M.KMeans, "fit", lambda self, df: together.wait() >= 0 and fit(self, df))
    df = spark.range(100).select((F.col("id") % 2 * 10.0).alias("a"), (F.col("id") % 2 * 5.0).alias("b"))
    found = {(r["a"], r["segment_id"]) for r in M.assign_segments(df, ["a", "b"], starts=2).collect()}
    assert len(found) == 2

"""Time series over a measure: trends on row position, peaks, changes, running totals.

A trend regresses the measure on its *position* in date order (x = 0..n-1),
which needs each row's global rank.  A global window would pull every row
into one task, so the rank is never materialized: the rows are range-sorted
by (group, date, stored order) across all partitions, each partition reports
its per-group count, sum of y and sum of (local index * y), and the partition
offsets are prefix-summed over that tiny per-partition table.  That gives the
exact sums the least-squares formulas need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescout.functions import rules
from tablescout.functions.exprs import col

TREND_SCHEMA = ("n bigint, slope double, intercept double, r2 double, p_value double, "
                "label string, volatility double, volatility_label string, next_value double")


def _series(df: DataFrame, date: str, measure: str, group: str | None) -> DataFrame:
    keep = col(date).isNotNull() & col(measure).isNotNull()
    if group:
        keep = keep & col(group).isNotNull()
    g = col(group).alias("g") if group else F.lit(None).cast("string").alias("g")
    return df.where(keep).select(g, col(date).alias("d"), col(rules.ORDER_COL).alias("o"),
                                 col(measure).cast("double").alias("y"))


def _sorted_with_index(series: DataFrame) -> DataFrame:
    """Range-sort rows; tag each with its partition and index inside that partition."""
    s = series.orderBy("g", "d", "o")
    pid = F.spark_partition_id()
    return s.select("g", "d", "o", "y", pid.alias("pid"),
                    (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("li"))


def _offsets(indexed: DataFrame) -> DataFrame:
    """Per (group, partition): rows, y sums, and the rank of the group's first row there."""
    per = indexed.groupBy("g", "pid").agg(
        F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("li") * F.col("y")).alias("sly"), F.min("li").alias("base"))
    w = Window.partitionBy("g").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    return per.withColumn("off", F.coalesce(F.sum("c").over(w), F.lit(0)))


def ordinal_sums(df: DataFrame, date: str, measure: str, group: str | None = None) -> DataFrame:
    """Per group: n, mean, whether all y are equal, the last y, and sums for a regression.

    The sums are of y, y^2 and x*y with x the 0-based rank in (date, stored order) and y taken
    from its group's mean, so that they keep their precision whatever the measure's scale.
    """
    series = _series(df, date, measure, group)
    level = series.groupBy("g").agg(
        F.avg("y").alias("mean"), (F.min("y") == F.max("y")).alias("constant"),
        F.max_by("y", F.struct("d", "o")).alias("last")).withColumnRenamed("g", "lg")
    same = F.col("g").eqNullSafe(F.col("lg"))
    centred = series.join(level, same).select("g", "d", "o", (F.col("y") - F.col("mean")).alias("y"))
    per = _offsets(_sorted_with_index(centred))
    sxy = F.col("sly") - F.col("base") * F.col("sy") + F.col("off") * F.col("sy")
    sums = per.groupBy("g").agg(
        F.sum("c").alias("n"), F.sum("sy").alias("sy"), F.sum("syy").alias("syy"),
        F.sum(sxy).alias("sxy"))
    return sums.join(level, same).drop("lg")


def p_value_two_sided(r: float, n: int) -> float:
    """Two-sided t-test of Pearson r with n-2 degrees of freedom: I_{1-r^2}((n-2)/2, 1/2)."""
    df_ = n - 2
    if abs(r) >= 1.0:
        return 0.0
    x = 1.0 - r * r
    return _reg_inc_beta(df_ / 2.0, 0.5, x)


def _reg_inc_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(math.log(x) * a + math.log(1 - x) * b + lbeta)
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _reg_inc_beta(b, a, 1 - x)
    f, c, d = 1.0, 1.0, 0.0
    tiny = 1e-300
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0) / a


def trend_from_sums(n: int, mean: float | None, constant: bool, sy: float, syy: float, sxy: float,
                    last: float | None) -> tuple:
    """Least squares of y on x = 0..n-1, with labels (one trend row).

    The sums are of y less its ``mean``.  A constant series has slope 0 and is stable.
    """
    if n < 3:
        return (n, 0.0, mean, 0.0, 1.0, "insufficient", 0.0, "unknown",
                float(last) if last is not None else 0.0)
    middle = (n - 1) / 2
    cxx = n * (n * n - 1) / 12
    cxy = 0.0 if constant else sxy - middle * sy
    cyy = 0.0 if constant else max(syy - sy * sy / n, 0.0)
    slope = cxy / cxx
    intercept = mean - slope * middle
    r = max(-1.0, min(1.0, cxy / math.sqrt(cxx) / math.sqrt(cyy))) if cyy else 0.0
    p = p_value_two_sided(r, n)
    label = "stable" if abs(r) < 0.3 else ("growing" if slope > 0 else "declining")
    std_pop = math.sqrt(cyy / n)
    vol = 0.0 if mean == 0 else std_pop / mean
    vlabel = "high" if vol > 0.3 else ("moderate" if vol > 0.15 else "low")
    return (n, slope, intercept, r * r, p, label, vol, vlabel, intercept + slope * n)


def trend_rows(df: DataFrame, date: str, measure: str, group: str | None = None) -> dict:
    """Trend per group (key None when ungrouped)."""
    found = {r["g"]: trend_from_sums(r["n"], r["mean"], r["constant"], r["sy"], r["syy"], r["sxy"], r["last"])
             for r in ordinal_sums(df, date, measure, group).collect()}
    return found or ({} if group else {None: trend_from_sums(0, None, True, 0.0, 0.0, 0.0, None)})


def trend(spark: SparkSession, df: DataFrame, date: str, measure: str) -> DataFrame:
    return spark.createDataFrame([trend_rows(df, date, measure)[None]], TREND_SCHEMA)


def trend_by_category(spark: SparkSession, df: DataFrame, date: str, measure: str,
                      category: str) -> DataFrame:
    rows = trend_rows(df, date, measure, category)
    return spark.createDataFrame([(g, *v) for g, v in sorted(rows.items())],
                                 f"{category} string, " + TREND_SCHEMA)


def trend_line(df: DataFrame, date: str, measure: str) -> DataFrame:
    """Every kept row with its position and fitted value; empty under two rows.

    The sorted, indexed rows are checkpointed so that the offsets computed
    from them and the rows they are joined back to come from one sort.
    """
    indexed = _sorted_with_index(_series(df, date, measure, None)).checkpoint()
    per = _offsets(indexed)
    agg = per.agg(F.sum("c").alias("n"), F.sum("sy").alias("sy"), F.sum("syy").alias("syy"),
                  F.sum(F.col("sly") - F.col("base") * F.col("sy") + F.col("off") * F.col("sy"))
                  .alias("sxy")).collect()[0]
    n = int(agg["n"] or 0)
    spark = df.sparkSession
    dtype = df.schema[date].dataType.simpleString()
    if n < 2:
        return spark.createDataFrame([], f"position bigint, {date} {dtype}, {measure} double, "
                                         "fitted double")
    sx, sxx = n * (n - 1) / 2.0, (n - 1) * n * (2 * n - 1) / 6.0
    slope = (agg["sxy"] - sx * agg["sy"] / n) / (sxx - sx * sx / n)
    intercept = (agg["sy"] - slope * sx) / n
    pos = (F.col("off") + F.col("li") - F.col("base")).cast("long")
    offs = per.select(F.col("g").alias("pg"), F.col("pid").alias("ppid"), "off", "base")
    cond = F.col("g").eqNullSafe(F.col("pg")) & (F.col("pid") == F.col("ppid"))
    return (indexed.join(offs, cond)
            .select(pos.alias("position"), F.col("d").alias(date), F.col("y").alias(measure),
                    (F.lit(intercept) + F.lit(slope) * pos).alias("fitted")))


def peak_trough(df: DataFrame, date: str, measure: str) -> DataFrame:
    """Earliest dates of the maximum and the minimum."""
    y = col(measure).cast("double")
    d = col(date)
    s = df.where(d.isNotNull() & y.isNotNull())
    return s.agg(
        F.min_by(d, F.struct(-y, d)).alias("peak_date"), F.max(y).alias("peak_value"),
        F.min_by(d, F.struct(y, d)).alias("trough_date"), F.min(y).alias("trough_value"))


def period_change(df: DataFrame, date: str, measure: str) -> DataFrame:
    """First and last values in (date, stored order) and the percentage change."""
    y = col(measure).cast("double")
    d = col(date)
    key = F.struct(d, col(rules.ORDER_COL))
    s = df.where(d.isNotNull() & y.isNotNull())
    agg = s.agg(F.count(F.lit(1)).alias("n"), F.min_by(d, key).alias("first_date"),
                F.min_by(y, key).alias("first_value"), F.max_by(d, key).alias("last_date"),
                F.max_by(y, key).alias("last_value"))
    change = (F.when((F.col("n") <= 1) | (F.col("first_value") == 0) | F.col("first_value").isNull(),
                     F.lit(0.0))
              .otherwise(100.0 * (F.col("last_value") - F.col("first_value")) / F.col("first_value")))
    return agg.select("first_date", "first_value", "last_date", "last_value",
                      change.alias("change_pct"))


def waterfall(contribution: DataFrame, category: str) -> DataFrame:
    """Running total of ranked contributions as (start, end) steps.

    The window runs over the grouped result (one row per category), not over
    raw rows.
    """
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("total").over(w), F.lit(0.0))
    return contribution.select("rank", category, F.col("total").alias("amount"),
                               start.alias("start"), (start + F.col("total")).alias("end")
                               ).orderBy("rank")


def stored_positions(df: DataFrame, out: str = "__pos") -> DataFrame:
    """0-based position in stored order: per-file offsets plus the row index in the file."""
    o = col(rules.ORDER_COL)
    files = df.groupBy(o["file"].alias("__file")).agg(F.max(o["row"]).alias("__last"),
                                                      F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("__off", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return (df.join(files.select("__file", "__off"), o["file"] == F.col("__file"))
            .withColumn(out, (F.col("__off") + o["row"]).cast("long")).drop("__file", "__off"))

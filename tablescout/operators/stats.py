"""Descriptive statistics over measures.

Each operator is one or two aggregates: moments, quantiles and counts of many
measures are computed together, and per-row tests (z-scores, fences) use
scalars broadcast from those aggregates as literals.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.functions import rules
from tablescout.functions.exprs import adjusted_skew, col, safe_corr
from tablescout.functions.quantiles import column_quantiles, grouped_quantiles

DIST_SCHEMA = ("table_name string, measure string, count bigint, mean double, std double, "
               "min double, q1 double, median double, q3 double, max double, iqr double, "
               "skew double, anomalies bigint, shape string, spread string, centre string, "
               "anomaly_level string")


def _x(c: str):
    return col(c).cast("double")


def per_table(frames: dict, build, parallel: int = 4) -> list:
    """Run ``build(table, df, measures)`` for every table; the small jobs run concurrently."""
    items = list(frames.items())
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items) or 1))) as pool:
        parts = list(pool.map(lambda kv: build(kv[0], kv[1][0], kv[1][1]), items))
    return [r for part in parts for r in part]


def moments(df: DataFrame, measures: list[str]) -> dict[str, dict]:
    """count, mean, sample and population std, min, max, skewness, kurtosis per measure."""
    if not measures:
        return {}
    aggs = []
    for i, m in enumerate(measures):
        x = _x(m)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"),
                 F.stddev_samp(x).alias(f"s{i}"), F.stddev_pop(x).alias(f"p{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.skewness(x).alias(f"g{i}"), F.kurtosis(x).alias(f"k{i}"),
                 adjusted_skew(x).alias(f"G{i}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, m in enumerate(measures):
        out[m] = {"n": row[f"n{i}"], "mean": row[f"a{i}"], "std": row[f"s{i}"],
                  "std_pop": row[f"p{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"],
                  "g": row[f"g{i}"], "kurt": row[f"k{i}"], "skew": row[f"G{i}"]}
    return out


def anomaly_counts_for(df: DataFrame, mom: dict[str, dict],
                       threshold: float = rules.ZSCORE_THRESHOLD) -> dict[str, int]:
    """Values with |z| > threshold (population z) per measure, one aggregate."""
    tests = {}
    for m, s in mom.items():
        if s["n"] and s["std_pop"]:
            tests[m] = F.abs((_x(m) - F.lit(s["mean"])) / F.lit(s["std_pop"])) > threshold
    if not tests:
        return {m: 0 for m in mom}
    row = df.agg(*[F.count_if(t).alias(f"c{i}") for i, t in enumerate(tests.values())]).collect()[0]
    got = {m: int(row[f"c{i}"]) for i, m in enumerate(tests)}
    return {m: got.get(m, 0) for m in mom}


QUARTILES = (0.25, 0.5, 0.75)


def _labels(mean, median, skew, iqr, anomalies):
    shape = None if skew is None else (
        "balanced" if abs(skew) < 0.3 else ("right_skewed" if skew > 0 else "left_skewed"))
    spread = None if iqr is None else ("flat" if iqr == 0 else "spread")
    centre = None
    if mean is not None and median is not None:
        centre = ("consistent" if abs(mean - median) / max(abs(mean), 1) < 0.1
                  else ("pulled_up" if mean > median else "pulled_down"))
    level = "none" if anomalies == 0 else ("few" if anomalies <= 3 else "several")
    return shape, spread, centre, level


def distribution_rows(table: str, df: DataFrame, measures: list[str]) -> list[tuple]:
    """Moments, quartiles, anomaly count and labels of each measure of one table."""
    mom = moments(df, measures)
    qs = column_quantiles(df, measures, QUARTILES)
    anomalies = anomaly_counts_for(df, mom)
    rows = []
    for m in measures:
        s = mom[m]
        q1, med, q3 = qs[m]
        iqr = None if q1 is None else q3 - q1
        a = anomalies[m]
        rows.append((table, m, s["n"], s["mean"], s["std"], s["min"], q1, med, q3, s["max"], iqr,
                     s["skew"], a, *_labels(s["mean"], med, s["skew"], iqr, a)))
    return rows


def distribution_summary(spark: SparkSession, frames: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    return spark.createDataFrame(per_table(frames, distribution_rows), DIST_SCHEMA)


def skewness_score(n: float, skewness: float) -> float:
    """How far a sample's skewness lies from a normal one's, as a standard normal score.

    The skewness of normal samples follows Johnson's S_U curve, which an inverse hyperbolic
    sine turns into a normal one; its shape comes from the kurtosis of the skewness.
    """
    spread = math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
    tails = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    shape = math.sqrt(2 * tails - 2) - 1
    return math.asinh(skewness / spread * math.sqrt((shape - 1) / 2)) * math.sqrt(2 / math.log(shape))


def kurtosis_score(n: float, kurtosis: float) -> float:
    """How far a sample's kurtosis lies from a normal one's, as a standard normal score.

    The kurtosis of normal samples is close to a shifted inverse chi-squared variable, whose
    cube root is nearly normal; its degrees of freedom come from the skewness of the kurtosis.
    """
    expected = 3 * (n - 1) / (n + 1)
    spread = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    lean = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / lean * (2 / lean + math.hypot(1, 2 / lean))
    stretch = 1 + (kurtosis - expected) / spread * math.sqrt(2 / (freedom - 4))
    slack = 2 / (9 * freedom)
    return (1 - slack - math.cbrt((1 - 2 / freedom) / stretch)) / math.sqrt(slack)


def omnibus_normality(n: float, skewness: float, kurtosis: float) -> tuple[float, float]:
    """D'Agostino and Pearson's statistic and its p-value: both scores squared, two degrees of freedom."""
    statistic = skewness_score(n, skewness) ** 2 + kurtosis_score(n, kurtosis) ** 2
    return statistic, math.exp(-statistic / 2)


def normality_rows(table: str, df: DataFrame, measures: list[str]) -> list[tuple]:
    mom = moments(df, measures)
    rows = []
    for m in measures:
        s = mom[m]
        n = s["n"]
        if n < 8:
            continue
        if not s["std_pop"]:
            rows.append((table, m, n, None, None, None))
            continue
        k2, p = omnibus_normality(float(n), s["g"], s["kurt"] + 3.0)
        rows.append((table, m, n, k2, p, p < 0.05))
    return rows


def normality_test(spark: SparkSession, frames: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    rows = per_table(frames, normality_rows)
    return spark.createDataFrame(
        rows, "table_name string, measure string, n bigint, statistic double, p_value double, "
              "non_normal boolean")


def zscore_anomalies(df: DataFrame, measure: str, keep: list[str],
                     threshold: float = rules.ZSCORE_THRESHOLD) -> DataFrame:
    """Rows with |z| > threshold; mean and population std come from one aggregate."""
    x = _x(measure)
    s = df.agg(F.avg(x).alias("mu"), F.stddev_pop(x).alias("sd")).collect()[0]
    if not s["sd"]:
        return df.where(F.lit(False)).select(*[col(c) for c in keep], col(measure),
                                             F.lit(None).cast("double").alias("z"))
    z = (x - F.lit(s["mu"])) / F.lit(s["sd"])
    return df.where(x.isNotNull() & (F.abs(z) > threshold)).select(
        *[col(c) for c in keep], col(measure), z.alias("z"))


def histogram(spark: SparkSession, df: DataFrame, measure: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max], empty bins included, anomaly bins marked."""
    x = _x(measure)
    s = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi"), F.avg(x).alias("mu"),
               F.stddev_pop(x).alias("sd")).collect()[0]
    if s["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint, "
                                         "has_anomaly boolean")
    lo, hi, mu, sd = s["lo"], s["hi"], s["mu"], s["sd"]
    nbins = 1 if lo == hi else bins
    width = (hi - lo) / nbins if nbins > 1 else 0.0
    b = (F.lit(1) if nbins == 1 else
         F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(nbins)))
    anomalous = (F.abs((x - F.lit(mu)) / F.lit(sd)) > rules.ZSCORE_THRESHOLD) if sd else F.lit(False)
    counts = (df.where(x.isNotNull()).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count"), F.max(anomalous).alias("has_anomaly")))
    grid = spark.range(1, nbins + 1).select(F.col("id").cast("int").alias("bin"))
    upper = F.lit(lo) + F.col("bin") * F.lit(width) if nbins > 1 else F.lit(hi)
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    upper.alias("upper"), F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("has_anomaly", F.lit(False)).alias("has_anomaly"))
            .orderBy("bin"))


def box_stats(df: DataFrame, measure: str, category: str) -> DataFrame:
    """Quartiles, whiskers and outlier count per category, plus an overall row (category null).

    Each value counts once for its category and once for the whole; all groupings combine on
    the map side, so neither the whole nor a large category meets in one task.
    """
    x = _x(measure)
    groups = F.array_compact(F.array(col(category).cast("string"), F.lit(None).cast("string")))
    cells = (df.where(x.isNotNull())
             .select(x.alias("x"), F.explode(F.concat(groups, F.array(F.lit(None).cast("string")))).alias("g")))
    quart = grouped_quantiles(cells, QUARTILES).select(
        F.col("g").alias("of"), "n", *(F.col("q")[i].alias(q) for i, q in enumerate(("q1", "median", "q3"))))
    reach = rules.IQR_FENCE * (F.col("q3") - F.col("q1"))
    low, high = F.col("x") >= F.col("q1") - reach, F.col("x") <= F.col("q3") + reach
    return (cells.join(quart, F.col("g").eqNullSafe(F.col("of")))
            .groupBy(F.col("g").alias(category), "n", "q1", "median", "q3").agg(
                F.min(F.when(low, F.col("x"))).alias("lower_whisker"),
                F.max(F.when(high, F.col("x"))).alias("upper_whisker"),
                F.count_if(~(low & high)).alias("outliers")))


def correlation_pairs(df: DataFrame, measures: list[str]) -> dict[tuple[str, str], tuple]:
    """(n, r) for every unordered pair and the diagonal, in one aggregate."""
    aggs, keys = [], []
    for i, a in enumerate(measures):
        for j in range(i, len(measures)):
            b = measures[j]
            xa, xb = _x(a), _x(b)
            aggs += [F.count_if(xa.isNotNull() & xb.isNotNull()).alias(f"n{i}_{j}"),
                     safe_corr(xa, xb).alias(f"r{i}_{j}")]
            keys.append((i, j))
    if not aggs:
        return {}
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, j in keys:
        n, r = row[f"n{i}_{j}"], row[f"r{i}_{j}"]
        if r is not None and (math.isnan(r) or n < 2):
            r = None
        if r is not None and i == j:
            r = 1.0
        if r is not None:
            r = max(-1.0, min(1.0, r))
        out[(measures[i], measures[j])] = (n, r)
        out[(measures[j], measures[i])] = (n, r)
    return out


def correlation_matrix(spark: SparkSession, frames: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    def build(t, df, ms):
        pairs = correlation_pairs(df, ms)
        return [(t, a, b, *pairs[(a, b)]) for a in ms for b in ms]
    rows = per_table(frames, build)
    return spark.createDataFrame(rows, "table_name string, left string, right string, n bigint, "
                                       "r double")


def top_correlation_rows(pairs: dict, measures: list[str], top: int = 5,
                         min_abs: float = 0.5) -> list[tuple]:
    cand = []
    for i, a in enumerate(measures):
        for j in range(i + 1, len(measures)):
            b = measures[j]
            r = pairs[(a, b)][1]
            if r is not None and abs(r) >= min_abs:
                cand.append((abs(r), i, j, a, b, r))
    cand.sort(key=lambda c: (-c[0], c[1], c[2]))
    out = []
    for rank, (_, _, _, a, b, r) in enumerate(cand[:top], start=1):
        out.append((rank, a, b, r, "strong" if abs(r) >= 0.8 else "moderate",
                    "positive" if r > 0 else "negative"))
    return out


def top_correlations(spark: SparkSession, frames: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    def build(t, df, ms):
        return [(t, *r) for r in top_correlation_rows(correlation_pairs(df, ms), ms)]
    rows = per_table(frames, build)
    return spark.createDataFrame(rows, "table_name string, rank int, left string, right string, "
                                       "r double, strength string, direction string")


def pair_regression(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line y = intercept + slope x and Pearson r, labelled."""
    xs, ys = _x(x), _x(y)
    both = xs.isNotNull() & ys.isNotNull()
    agg = df.agg(F.count_if(both).alias("n"),
                 F.try_divide(F.regr_sxy(ys, xs), F.regr_sxx(ys, xs)).alias("slope"),
                 F.avg(F.when(both, xs)).alias("mx"), F.avg(F.when(both, ys)).alias("my"),
                 safe_corr(xs, ys).alias("r"))
    n2 = F.col("n") >= 2
    r = F.when(n2, F.col("r"))
    slope = F.when(n2, F.col("slope"))
    return agg.select(
        "n", slope.alias("slope"), F.when(n2, F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
        r.alias("r"),
        F.when(r.isNull(), None).when(F.abs(r) > 0.7, "strong").when(F.abs(r) > 0.4, "moderate")
        .otherwise("weak").alias("strength"),
        F.when(r.isNull(), None).when(r > 0, "positive").otherwise("negative").alias("direction"))


def segment_gap(df: DataFrame, measure: str, category: str, count_name: str = "n",
                mean_name: str = "mean") -> DataFrame:
    """Mean per category, best first, with the top-to-bottom gap on every row."""
    x = _x(measure)
    g = (df.where(col(category).isNotNull() & x.isNotNull())
         .groupBy(col(category).alias(category))
         .agg(F.count(F.lit(1)).alias(count_name), F.avg(x).alias(mean_name)))
    w = Window.orderBy(F.desc(mean_name), F.asc(category))
    whole = Window.partitionBy(F.lit(1))
    top, bottom, groups = (F.max(mean_name).over(whole), F.min(mean_name).over(whole),
                           F.count(F.lit(1)).over(whole))
    gap = F.when(groups >= 2, 100.0 * (top - bottom) / F.greatest(F.abs(bottom), F.lit(1.0)))
    return g.select(category, count_name, mean_name, F.row_number().over(w).alias("rank"),
                    gap.alias("gap_pct")).orderBy("rank")


def leading_groups(df: DataFrame, measure: str, category: str) -> tuple | None:
    """Best and worst group by mean, best group's mean, gap in percent; only they reach the driver.

    The gap is None for a single group; without any group there is no result.
    """
    x = _x(measure)
    means = (df.where(col(category).isNotNull() & x.isNotNull())
             .groupBy(col(category).cast("string").alias("g")).agg(F.avg(x).alias("m")))
    r = means.agg(F.count("*").alias("n"), F.min_by("g", F.struct(-F.col("m"), "g")).alias("top"),
                  F.max_by("g", F.struct(-F.col("m"), "g")).alias("bottom"), F.max("m").alias("high"), F.min("m").alias("low")).first()
    if not r["n"]:
        return None
    gap = 100.0 * (r["high"] - r["low"]) / max(abs(r["low"]), 1.0) if r["n"] > 1 else None
    return r["top"], r["bottom"], r["high"], gap


def category_contribution(df: DataFrame, measure: str, category: str) -> DataFrame:
    """Total per category with its share of the grand total; top and bottom marked."""
    x = _x(measure)
    g = (df.where(col(category).isNotNull() & x.isNotNull())
         .groupBy(col(category).alias(category)).agg(F.sum(x).alias("total")))
    w = Window.orderBy(F.desc("total"), F.asc(category))
    whole = Window.partitionBy(F.lit(1))
    grand = F.sum("total").over(whole)
    ranked = g.select(category, "total",
                      F.when(grand == 0, F.lit(0.0)).otherwise(F.col("total") / grand).alias("share"),
                      F.row_number().over(w).alias("rank"))
    last = F.max("rank").over(whole)
    return ranked.select(category, "total", "share", "rank", (F.col("rank") == 1).alias("is_top"),
                         (F.col("rank") == last).alias("is_bottom")).orderBy("rank")


def variability_rows(table: str, df: DataFrame, measures: list[str]) -> list[tuple]:
    mom = moments(df, measures)
    cand = []
    for i, m in enumerate(measures):
        s = mom[m]
        if s["mean"] is None or s["mean"] == 0 or s["std"] is None or (s["n"] or 0) < 2:
            continue
        cand.append((s["std"] / s["mean"], i, m, s["mean"], s["std"]))
    cand.sort(key=lambda c: (-c[0], c[1]))
    return [(table, m, mean, std, cv, rank)
            for rank, (cv, _, m, mean, std) in enumerate(cand, start=1)]


def variability_rank(spark: SparkSession, frames: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    rows = per_table(frames, variability_rows)
    return spark.createDataFrame(rows, "table_name string, measure string, mean double, std double, "
                                       "cv double, rank int")


def anomaly_count_rows(table: str, df: DataFrame, measures: list[str]) -> list[tuple]:
    mom = moments(df, measures)
    counts = anomaly_counts_for(df, mom)
    return [(table, m, mom[m]["n"], mom[m]["mean"], mom[m]["std_pop"], counts[m]) for m in measures]


def key_metric_rows(df: DataFrame, measures: list[str], top: int = 4) -> list[tuple]:
    """Mean and first-to-last change in stored row order for the first four measures."""
    if not measures:
        return []
    o = col(rules.ORDER_COL)
    aggs = []
    for i, m in enumerate(measures):
        x = _x(m)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"),
                 F.min_by(x, F.when(x.isNotNull(), o)).alias(f"f{i}"),
                 F.max_by(x, F.when(x.isNotNull(), o)).alias(f"l{i}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, m in enumerate(measures):
        n = row[f"n{i}"]
        if not n:
            continue
        first, last = row[f"f{i}"], row[f"l{i}"]
        change = 0.0 if (first == 0 or n == 1) else 100.0 * (last - first) / first
        out.append((len(out) + 1, m, row[f"a{i}"], first, last, change))
        if len(out) == top:
            break
    return out


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("T", "math")]

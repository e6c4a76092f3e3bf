"""Named analysis jobs over a folder of tables.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame.  They wire the
operators to the business tables an analyst uploads: an order extract,
a customer master, an HR extract, a campaign report, a property portfolio,
streaming sessions, raw text files and workbook cells, and a domain lexicon.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.functions import rules
from tablescout.functions.exprs import col, date_from_text, number_from_text
from tablescout.functions.quantiles import column_quantiles
from tablescout.operators import clean as C
from tablescout.operators import domain as D
from tablescout.operators import findings as N
from tablescout.operators import profile as P
from tablescout.operators import relate as J
from tablescout.operators import segment as M
from tablescout.operators import series as W
from tablescout.operators import stats as A
from tablescout.session import continued_run, input_stamp, output_path
from tablescout.sources import uploads as U
from tablescout.sources.tables import data_columns, read_dataset, read_table

BUSINESS_TABLES = ["shop_orders", "shop_customers", "staff_records", "ad_campaigns",
                   "property_units", "viewing_sessions"]


# ---------------------------------------------------------------- shared helpers

def _tables(spark, d, names, order=True):
    return read_dataset(spark, d, names, order)


def _profiled(spark, d, names, approx=False, order=True):
    ds = _tables(spark, d, names, order)
    return ds, P.profile_columns(ds, approx=approx)


def _roles(spark, d, name):
    ds, infos = _profiled(spark, d, [name])
    return ds[name], P.table_roles(infos)[name], infos


def _lexicon(spark, d):
    return D.load_lexicon(read_table(spark, os.path.join(d, "domain_lexicon.parquet")))


def _run_key(spark, job, d, names):
    """Names a run after its job and the state of its input files, so changed data start anew."""
    from tablescout.plans import analysis
    return analysis.run_key(job, input_stamp(spark, *(os.path.join(d, f"{n}.parquet") for n in names)))


def _uploads(spark, d):
    return (U.read_lines(spark, os.path.join(d, "upload_lines.parquet")),
            U.read_cells(spark, os.path.join(d, "sheet_cells.parquet")))


def _frame(name, df, infos):
    sem = {i.column_name: i.semantic_type for i in infos if i.table_name == name}
    return C.Frame(name, df, sem)


def _measure_frames(spark, d, names):
    ds, infos = _profiled(spark, d, names, order=False)
    roles = P.table_roles(infos)
    return {n: (ds[n], roles[n].measures) for n in names}


# ---------------------------------------------------------------- loading

def load_dataset(spark: SparkSession, d: str) -> DataFrame:
    """Load uploaded text files and workbooks; write each table and the manifest.

    The written manifest also names the ``folder`` that holds each loaded table.
    """
    lines, cells = _uploads(spark, d)
    out = output_path(spark, "load_dataset")
    written = U.write_tables(lines, cells, os.path.join(out, "tables"))
    folders = spark.createDataFrame(list(written.items()), "table_name string, folder string")
    listed = U.manifest(lines, cells)
    in_table = (F.col("status") == "loaded") & (listed["table_name"] == folders["table_name"])
    (listed.join(folders, in_table, "left").select(*(listed[c] for c in listed.columns), "folder")
     .write.mode("overwrite").parquet(os.path.join(out, "manifest")))
    return spark.read.parquet(os.path.join(out, "manifest")).drop("folder").orderBy(
        "source_name", F.col("sheet_name").asc_nulls_first())


def scan_csv(spark: SparkSession, d: str) -> DataFrame:
    lines, _ = _uploads(spark, d)
    return U.text_cells(lines)


def csv_column_types(spark: SparkSession, d: str) -> DataFrame:
    lines, _ = _uploads(spark, d)
    return U.column_types(U.text_cells(lines))


def scan_workbooks(spark: SparkSession, d: str) -> DataFrame:
    _, cells = _uploads(spark, d)
    return U.sheet_cells(cells)


def normalize_columns(spark: SparkSession, d: str) -> DataFrame:
    lines, cells = _uploads(spark, d)
    return U.header_names(lines, cells)


# ---------------------------------------------------------------- profiling

def column_profile(spark: SparkSession, d: str) -> DataFrame:
    _, infos = _profiled(spark, d, BUSINESS_TABLES, order=False)
    return P.column_profile_frame(spark, infos)


def approx_column_profile(spark: SparkSession, d: str) -> DataFrame:
    _, infos = _profiled(spark, d, BUSINESS_TABLES, approx=True, order=False)
    return P.column_profile_frame(spark, infos)


def column_samples(spark: SparkSession, d: str) -> DataFrame:
    return P.column_samples(_tables(spark, d, BUSINESS_TABLES))


def string_patterns(spark: SparkSession, d: str) -> DataFrame:
    _, infos = _profiled(spark, d, BUSINESS_TABLES, order=False)
    return P.string_patterns_frame(spark, infos)


def semantic_types(spark: SparkSession, d: str) -> DataFrame:
    _, infos = _profiled(spark, d, BUSINESS_TABLES, order=False)
    return P.semantic_types_frame(spark, infos)


def column_roles(spark: SparkSession, d: str) -> DataFrame:
    _, infos = _profiled(spark, d, BUSINESS_TABLES, order=False)
    return P.column_roles_frame(spark, infos)


def primary_category(spark: SparkSession, d: str) -> DataFrame:
    _, infos = _profiled(spark, d, BUSINESS_TABLES, order=False)
    return P.primary_category_frame(spark, infos)


def domain_scores(spark: SparkSession, d: str) -> DataFrame:
    ds = _tables(spark, d, ["shop_orders", "shop_customers"], order=False)
    return D.domain_scores(spark, ds, _lexicon(spark, d))


def domain_candidates(spark: SparkSession, d: str) -> DataFrame:
    return D.domain_candidates(spark, domain_scores(spark, d))


def dataset_profile(spark: SparkSession, d: str) -> DataFrame:
    ds, infos = _profiled(spark, d, BUSINESS_TABLES)
    rels = J.infer_relationships(ds, infos)
    return P.dataset_profile_frame(spark, infos, len(rels))


# ---------------------------------------------------------------- cleaning steps

def coerce_datetimes(spark: SparkSession, d: str) -> DataFrame:
    """order_date text to timestamps, with the raw text kept beside it."""
    df = _tables(spark, d, ["shop_orders"])["shop_orders"]
    parsed = date_from_text(col("order_date"))
    converted = df.agg(F.count(parsed).alias("n")).collect()[0]["n"] > 0
    return df.select("order_id", "ingested_at", F.col("order_date").alias("order_date_text"),
                     (parsed if converted else F.lit(None).cast("timestamp_ntz")).alias("order_date"),
                     F.lit(converted).alias("converted"))


def coerce_numbers(spark: SparkSession, d: str) -> DataFrame:
    """Money text to numbers, divided by 100 when most rows carry a percent sign."""
    df = _tables(spark, d, ["shop_orders"])["shop_orders"]
    value = number_from_text(col("revenue"))
    g = df.agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("ok"),
               F.count_if(F.instr(col("revenue"), "%") > 0).alias("pct")).collect()[0]
    if g["ok"] and g["n"] and g["pct"] / g["n"] > 0.5:
        value = value / 100.0
    return df.select("order_id", "ingested_at", F.col("revenue").alias("revenue_text"),
                     value.alias("revenue"))


def standardize_categories(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_orders", "shop_customers"]
    ds, infos = _profiled(spark, d, names)
    rows = []
    for n in names:
        fr = _frame(n, ds[n], infos)
        distinct = {i.column_name: i.distinct for i in infos if i.table_name == n}
        plans = C.standardize_categories(fr, distinct)
        for c, plan in plans.items():
            for raw, cnt, _, _ in plan["values"]:
                label, changed = plan["mapping"][raw]
                rows.append((n, c, raw, label, cnt, changed))
    return spark.createDataFrame(rows, "table_name string, column_name string, raw_value string, "
                                       "label string, rows bigint, changed boolean")


_RULE_SCHEMA = "table_name string, column_name string, affected bigint, protected boolean"
_RULE_TABLES = ["shop_orders", "ad_campaigns", "property_units", "staff_records"]


def null_negatives(spark: SparkSession, d: str) -> DataFrame:
    ds = _tables(spark, d, _RULE_TABLES)
    rows = []
    for n in _RULE_TABLES:
        for c, k in C.null_negatives(C.Frame(n, ds[n])).items():
            rows.append((n, c, k, k > 0))
    return spark.createDataFrame(rows, _RULE_SCHEMA)


def null_non_positives(spark: SparkSession, d: str) -> DataFrame:
    ds = _tables(spark, d, _RULE_TABLES)
    rows = []
    for n in _RULE_TABLES:
        fr = C.Frame(n, ds[n])
        C.null_negatives(fr)
        for c, k in C.null_non_positives(fr).items():
            rows.append((n, c, k, k > 0))
    return spark.createDataFrame(rows, _RULE_SCHEMA)


def rescale_percentages(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_orders", "property_units"]
    ds = _tables(spark, d, names)
    rows = []
    for n in names:
        for c, (share, fired, affected) in C.rescale_percentages(C.Frame(n, ds[n])).items():
            rows.append((n, c, share, fired, affected))
    return spark.createDataFrame(rows, "table_name string, column_name string, share double, "
                                       "fired boolean, affected bigint")


def cap_pairs(spark: SparkSession, d: str) -> DataFrame:
    names = ["ad_campaigns", "property_units", "shop_orders"]
    ds = _tables(spark, d, names)
    rows = []
    for n in names:
        fr = C.Frame(n, ds[n])
        C.null_negatives(fr)
        C.null_non_positives(fr)
        C.rescale_percentages(fr)
        for rule, s, b, k in C.cap_pairs(fr):
            rows.append((n, rule, s, b, k))
    return spark.createDataFrame(rows, "table_name string, rule string, smaller_column string, "
                                       "larger_column string, affected bigint")


def enforce_date_order(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_orders", "staff_records", "property_units", "viewing_sessions"]
    ds = _tables(spark, d, names)
    rows = []
    for n in names:
        for s, e, k in C.enforce_date_order(C.Frame(n, ds[n])):
            rows.append((n, s, e, k))
    return spark.createDataFrame(rows, "table_name string, start_column string, end_column string, "
                                       "affected bigint")


def drop_duplicates(spark: SparkSession, d: str) -> DataFrame:
    """Repeat counts for every table, in one job over all tables."""
    ds = _tables(spark, d, BUSINESS_TABLES, order=False)
    parts = []
    for n in BUSINESS_TABLES:
        cols = [col(c) for c in data_columns(ds[n])]
        counts = ds[n].groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
        parts.append(counts.agg(F.sum("k").alias("rows_before"), F.count(F.lit(1)).alias("rows_after"))
                     .select(F.lit(n).alias("table_name"), "rows_before", "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows_before").cast("long"),
                      (F.col("rows_before") - F.col("rows_after")).cast("long").alias("duplicates"),
                      F.col("rows_after").cast("long"))


def impute_numeric(spark: SparkSession, d: str) -> DataFrame:
    names = ["staff_records", "viewing_sessions", "ad_campaigns"]
    ds = _tables(spark, d, names)
    rows = []
    for n in names:
        fr = C.Frame(n, ds[n])
        C.drop_duplicates(fr)
        nulls = C.null_counts(fr.df, fr.numeric_columns())
        for p in C.impute_numeric(fr, nulls):
            rows.append((n, p.column, p.skew, p.method, p.fill, p.filled if p.fill is not None else 0))
    return spark.createDataFrame(rows, "table_name string, column_name string, skew double, "
                                       "method string, fill double, filled bigint")


def impute_mode(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_customers", "staff_records"]
    ds = _tables(spark, d, names)
    rows = []
    for n in names:
        fr = C.Frame(n, ds[n])
        C.drop_duplicates(fr)
        nulls = C.null_counts(fr.df, fr.columns)
        for c, (mode, filled) in C.impute_mode(fr, nulls).items():
            rows.append((n, c, mode, filled))
    return spark.createDataFrame(rows, "table_name string, column_name string, mode string, "
                                       "filled bigint")


def _cleaned(spark, d, names):
    ds, infos = _profiled(spark, d, names)
    return C.clean_tables(ds, infos)


def retained_nulls(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_orders", "staff_records", "property_units", "ad_campaigns"]
    rows = []
    for n, res in _cleaned(spark, d, names).items():
        rows += [(n, c, k, reason) for c, k, reason in res.retained]
        res.release()
    return spark.createDataFrame(rows, "table_name string, column_name string, nulls bigint, "
                                       "reason string")


def iqr_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Cells outside the interquartile fences per numeric column, and per table."""
    names = ["shop_orders", "ad_campaigns", "property_units", "viewing_sessions"]
    ds = _tables(spark, d, names)
    rows = []
    for n in names:
        fr = C.Frame(n, ds[n])
        found = C.iqr_outliers(fr.df, fr.numeric_columns())
        rows += [(n, c, q1, q3, k) for c, q1, q3, k in found]
        rows.append((n, None, None, None, sum(k for *_, k in found)))
    return spark.createDataFrame(rows, "table_name string, column_name string, q1 double, q3 double, "
                                       "outliers bigint")


def approx_iqr_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Outlier counts for large tables.  Its quartiles are exact: sketches only bracket them."""
    return iqr_outliers(spark, d)


def clean_table(spark: SparkSession, d: str) -> DataFrame:
    return _cleaned(spark, d, ["shop_orders"])["shop_orders"].df.drop(rules.ORDER_COL)


def cleaning_audit(spark: SparkSession, d: str) -> DataFrame:
    results = _cleaned(spark, d, BUSINESS_TABLES)
    for res in results.values():
        res.release()
    return C.audit_frame(spark, results)


def clean_dataset(spark: SparkSession, d: str) -> DataFrame:
    """Clean all six tables; write each cleaned table and the audit (overwrite on rerun)."""
    results = _cleaned(spark, d, BUSINESS_TABLES)
    out = output_path(spark, "clean_dataset")
    summary = []
    for n, res in results.items():
        res.df.drop(rules.ORDER_COL).write.mode("overwrite").parquet(os.path.join(out, "tables", n))
        res.release()
        kinds = [e.kind for e in res.events if e.affected]
        summary.append((n, res.shape_before[0], res.shape_before[1], res.shape_after[0],
                        res.shape_after[1], kinds.count("action"), kinds.count("rule"),
                        kinds.count("warning")))
    C.audit_frame(spark, results).write.mode("overwrite").parquet(os.path.join(out, "audit"))
    return spark.createDataFrame(summary, "table_name string, rows_before bigint, columns_before bigint, "
                                          "rows_after bigint, columns_after bigint, actions bigint, "
                                          "rules bigint, warnings bigint")


def rule_violation_rows(spark: SparkSession, d: str) -> DataFrame:
    """Every cell a consistency rule changed, with old and new value; written beside the table."""
    names = ["ad_campaigns", "property_units"]
    ds, infos = _profiled(spark, d, names)
    out_frames = []
    for n in names:
        fr = _frame(n, W.stored_positions(ds[n], "__row_no"), infos)
        C.coerce_datetimes(fr)
        C.coerce_numbers(fr)
        before_rules = fr.df
        fr.track_changes = True
        C.null_negatives(fr)
        C.null_non_positives(fr)
        C.rescale_percentages(fr)
        C.cap_pairs(fr)
        C.enforce_date_order(fr)
        first = data_columns(ds[n])[0]
        out_frames.append(violations(n, before_rules, fr.changes, first))
    result = out_frames[0]
    for f in out_frames[1:]:
        result = result.unionByName(f)
    path = output_path(spark, "rule_violation_rows")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def violations(name: str, df: DataFrame, changes: list, key: str) -> DataFrame:
    """Replay the rule changes in order on the pre-rule frame; one row per changed cell.

    Each change's condition refers to the columns as they were just before
    it, which the in-order replay reproduces; all changes of a table are
    then exploded in a single pass.
    """
    records = []
    for i, ch in enumerate(changes):
        flag = f"__v{i}"
        df = df.withColumn(flag, F.struct(ch.condition.alias("hit"),
                                          ch.old.cast("string").alias("old"),
                                          ch.new.cast("string").alias("new")))
        df = df.withColumn(ch.column, F.when(ch.condition, ch.new).otherwise(col(ch.column)))
        records.append(F.struct(F.lit(ch.rule).alias("rule"), F.lit(ch.column).alias("column_name"),
                                F.col(flag)["hit"].alias("hit"), F.col(flag)["old"].alias("old_value"),
                                F.col(flag)["new"].alias("new_value")))
    if not records:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_key bigint, row_no bigint, rule string, column_name string, "
                "old_value string, new_value string")
    exploded = df.select(col(key).cast("long").alias("row_key"),
                         (F.col("__row_no") + 1).alias("row_no"),
                         F.explode(F.array(*records)).alias("r"))
    return exploded.where(F.col("r.hit")).select(
        F.lit(name).alias("table_name"), "row_key", "row_no", "r.rule", "r.column_name",
        "r.old_value", "r.new_value")


# ---------------------------------------------------------------- joins

def infer_relationships(spark: SparkSession, d: str) -> DataFrame:
    ds, infos = _profiled(spark, d, BUSINESS_TABLES)
    return J.relationships_frame(spark, J.infer_relationships(ds, infos))


def approx_relationships(spark: SparkSession, d: str) -> DataFrame:
    ds, infos = _profiled(spark, d, BUSINESS_TABLES, approx=True)
    return J.relationships_frame(spark, J.infer_relationships(ds, infos, approx=True))


def lookup_join(spark: SparkSession, d: str) -> DataFrame:
    ds = _tables(spark, d, ["shop_orders", "shop_customers"], order=False)
    return J.lookup_join(ds["shop_orders"], ds["shop_customers"], "customer_id",
                         "shop_customers").drop(rules.ORDER_COL)


def integrate_tables(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_orders", "shop_customers"]
    ds, infos = _profiled(spark, d, names)
    rels = J.infer_relationships(ds, infos)
    primary = P.choose_primary(P.table_roles(infos))
    joined, log = J.integrate_tables(ds, infos, rels, primary)
    joined.drop(rules.ORDER_COL).write.mode("overwrite").parquet(
        output_path(spark, "integrate_tables", "analysis_table"))
    return J.join_log_frame(spark, log)


def segment_order_value(spark: SparkSession, d: str) -> DataFrame:
    """Average order value per customer segment and the lead of the best over the worst."""
    ds = _tables(spark, d, ["shop_orders", "shop_customers"], order=False)
    orders = ds["shop_orders"].select("customer_id", (col("unit_price") * col("units_sold")).alias("value"))
    joined = J.lookup_join(orders, ds["shop_customers"].select("customer_id", "segment"),
                           "customer_id", "shop_customers")
    return A.segment_gap(joined, "value", "segment", count_name="orders", mean_name="mean_value")


# ---------------------------------------------------------------- statistics

def key_metrics(spark: SparkSession, d: str) -> DataFrame:
    df, roles, _ = _roles(spark, d, "ad_campaigns")
    return spark.createDataFrame(A.key_metric_rows(df, roles.measures),
                                 "position int, measure string, mean double, first_value double, "
                                 "last_value double, change_pct double")


def variability_rank(spark: SparkSession, d: str) -> DataFrame:
    return A.variability_rank(spark, _measure_frames(spark, d, ["ad_campaigns", "property_units"]))


def kpi_rank(spark: SparkSession, d: str) -> DataFrame:
    """Trend strength on stored position plus relative spread, top four measures."""
    df, roles, _ = _roles(spark, d, "property_units")
    ms = roles.measures
    n = df.count()
    if n < 2 or not ms:
        return spark.createDataFrame([], "rank int, measure string, score double, mean double, "
                                         "change_pct double")
    med = column_quantiles(df, ms, [0.5])
    pos = W.stored_positions(df, "__x")
    filled = {m: F.coalesce(col(m).cast("double"), F.lit(med[m][0])) for m in ms}
    o = col(rules.ORDER_COL)
    aggs = []
    for i, m in enumerate(ms):
        f = filled[m]
        aggs += [A.safe_corr(F.col("__x").cast("double"), f).alias(f"r{i}"),
                 F.stddev_samp(f).alias(f"s{i}"), F.avg(f).alias(f"a{i}"),
                 F.avg(col(m).cast("double")).alias(f"u{i}"),
                 F.min_by(f, o).alias(f"first{i}"), F.max_by(f, o).alias(f"last{i}")]
    row = pos.agg(*aggs).collect()[0]
    scored = []
    for i, m in enumerate(ms):
        r = row[f"r{i}"] or 0.0
        mean = row[f"a{i}"]
        cv = 0.0 if not mean else (row[f"s{i}"] or 0.0) / mean
        first, last = row[f"first{i}"], row[f"last{i}"]
        change = 0.0 if not first else 100.0 * (last - first) / first
        scored.append((abs(r) + cv, i, m, row[f"u{i}"], change))
    scored.sort(key=lambda s: (-s[0], s[1]))
    return spark.createDataFrame([(k + 1, m, sc, mean, ch) for k, (sc, _, m, mean, ch)
                                  in enumerate(scored[:4])],
                                 "rank int, measure string, score double, mean double, change_pct double")


def distribution_summary(spark: SparkSession, d: str) -> DataFrame:
    return A.distribution_summary(spark, _measure_frames(spark, d, ["viewing_sessions", "ad_campaigns"]))


def approx_distribution_summary(spark: SparkSession, d: str) -> DataFrame:
    """Distributions for large tables.  Quartiles are exact: sketches only bracket them."""
    return distribution_summary(spark, d)


def normality_test(spark: SparkSession, d: str) -> DataFrame:
    return A.normality_test(spark, _measure_frames(
        spark, d, ["viewing_sessions", "ad_campaigns", "staff_records"]))


def zscore_anomalies(spark: SparkSession, d: str) -> DataFrame:
    df = _tables(spark, d, ["viewing_sessions"], order=False)["viewing_sessions"]
    return A.zscore_anomalies(df, "minutes_watched", ["session_id", "viewer_id"])


def histogram(spark: SparkSession, d: str) -> DataFrame:
    return A.histogram(spark, _tables(spark, d, ["ad_campaigns"], order=False)["ad_campaigns"], "spend")


def box_stats(spark: SparkSession, d: str) -> DataFrame:
    return A.box_stats(_tables(spark, d, ["viewing_sessions"], order=False)["viewing_sessions"],
                       "minutes_watched", "genre")


def correlation_matrix(spark: SparkSession, d: str) -> DataFrame:
    return A.correlation_matrix(spark, _measure_frames(spark, d, ["ad_campaigns", "property_units"]))


def top_correlations(spark: SparkSession, d: str) -> DataFrame:
    return A.top_correlations(spark, _measure_frames(spark, d, ["ad_campaigns", "property_units"]))


def pair_regression(spark: SparkSession, d: str) -> DataFrame:
    return A.pair_regression(_tables(spark, d, ["ad_campaigns"], order=False)["ad_campaigns"], "spend",
                             "conversions")


def segment_gap(spark: SparkSession, d: str) -> DataFrame:
    return A.segment_gap(_tables(spark, d, ["staff_records"], order=False)["staff_records"], "salary",
                         "department")


def category_contribution(spark: SparkSession, d: str) -> DataFrame:
    return A.category_contribution(_tables(spark, d, ["ad_campaigns"], order=False)["ad_campaigns"], "spend",
                                   "channel")


def anomaly_counts(spark: SparkSession, d: str) -> DataFrame:
    names = ["shop_orders", "ad_campaigns", "property_units", "viewing_sessions", "staff_records"]
    rows = A.per_table(_measure_frames(spark, d, names), A.anomaly_count_rows)
    return spark.createDataFrame(rows, "table_name string, measure string, n bigint, mean double, "
                                       "std_pop double, anomalies bigint")


def metric_analysis(spark: SparkSession, d: str) -> DataFrame:
    """Deep dive on minutes watched; histogram, boxes and anomaly rows are written beside it."""
    df = _tables(spark, d, ["viewing_sessions"])["viewing_sessions"]
    m, g = "minutes_watched", "genre"
    out = output_path(spark, "metric_analysis")
    hist = A.histogram(spark, df, m)
    hist.write.mode("overwrite").parquet(os.path.join(out, "histogram"))
    A.box_stats(df, m, g).write.mode("overwrite").parquet(os.path.join(out, "box_stats"))
    A.zscore_anomalies(df, m, ["session_id", "viewer_id"]).write.mode("overwrite").parquet(
        os.path.join(out, "anomalies"))
    dist = A.distribution_rows("viewing_sessions", df, [m])[0]
    norm = A.normality_rows("viewing_sessions", df, [m])
    stat, p, nn = (norm[0][3], norm[0][4], norm[0][5]) if norm else (None, None, None)
    bins = spark.read.parquet(os.path.join(out, "histogram")).where("has_anomaly").count()
    row = (m, dist[2], dist[3], dist[4], dist[7], dist[10], dist[11], dist[12], dist[13], dist[15],
           p, nn, bins)
    return spark.createDataFrame([row], "measure string, count bigint, mean double, std double, "
                                        "median double, iqr double, skew double, anomalies bigint, "
                                        "shape string, centre string, p_value double, "
                                        "non_normal boolean, anomaly_bins bigint")


# ---------------------------------------------------------------- series

def trend(spark: SparkSession, d: str) -> DataFrame:
    return W.trend(spark, _tables(spark, d, ["ad_campaigns"])["ad_campaigns"], "report_date", "spend")


def trend_line(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.session import shared_dir
    shared_dir(spark)
    return W.trend_line(_tables(spark, d, ["ad_campaigns"])["ad_campaigns"], "report_date", "spend")


def peak_trough(spark: SparkSession, d: str) -> DataFrame:
    return W.peak_trough(_tables(spark, d, ["ad_campaigns"])["ad_campaigns"], "report_date",
                         "conversions")


def period_change(spark: SparkSession, d: str) -> DataFrame:
    return W.period_change(_tables(spark, d, ["viewing_sessions"])["viewing_sessions"],
                           "session_start", "minutes_watched")


def waterfall(spark: SparkSession, d: str) -> DataFrame:
    return W.waterfall(category_contribution(spark, d), "channel")


def trend_by_category(spark: SparkSession, d: str) -> DataFrame:
    return W.trend_by_category(spark, _tables(spark, d, ["viewing_sessions"])["viewing_sessions"],
                               "session_start", "minutes_watched", "genre")


# ---------------------------------------------------------------- segments

def assign_segments(spark: SparkSession, d: str) -> DataFrame:
    df, roles, _ = _roles(spark, d, "ad_campaigns")
    pos = W.stored_positions(df, "__pos")
    seg = M.assign_segments(pos, roles.measures)
    return seg.select((F.col("__pos") + 1).alias("row_no"), "campaign_id", "segment_id")


def segment_profiles(spark: SparkSession, d: str) -> DataFrame:
    df, roles, _ = _roles(spark, d, "property_units")
    return M.segment_profiles(spark, df, "property_type", roles.measures)


# ---------------------------------------------------------------- findings

def _context(spark, d, name) -> N.Context:
    df, roles, _ = _roles(spark, d, name)
    return N.Context(df, roles.measures, roles.dimensions, roles.dates)


def quality_overview(spark: SparkSession, d: str) -> DataFrame:
    ds = _tables(spark, d, ["shop_orders", "shop_customers"], order=False)
    joined = J.lookup_join(ds["shop_orders"], ds["shop_customers"], "customer_id", "shop_customers")
    joined = joined.persist()  # joined once for all that reads it
    infos = P.profile_columns({"joined": joined})
    roles = P.table_roles(infos)["joined"]
    cands = D.domain_candidates(spark, D.domain_scores(spark, ds, _lexicon(spark, d))).collect()
    found = N.quality_overview(spark, joined, data_columns(joined), cands, 1,
                               len(roles.measures), len(roles.dimensions))
    joined.unpersist()
    return found


def data_stories(spark: SparkSession, d: str) -> DataFrame:
    return N.data_stories(spark, _context(spark, d, "ad_campaigns"))


def pattern_overview(spark: SparkSession, d: str) -> DataFrame:
    return N.pattern_overview(spark, _context(spark, d, "ad_campaigns"))


def root_cause_hints(spark: SparkSession, d: str) -> DataFrame:
    return N.root_cause_hints(spark, _context(spark, d, "ad_campaigns"))


def business_actions(spark: SparkSession, d: str) -> DataFrame:
    return N.business_actions(spark, _context(spark, d, "ad_campaigns"))


def recommendations(spark: SparkSession, d: str) -> DataFrame:
    ctx = _context(spark, d, "ad_campaigns")
    cands = D.domain_candidates(spark, D.domain_scores(spark, {"ad_campaigns": ctx.df},
                                                       _lexicon(spark, d)))
    return N.recommendations(spark, ctx, D.detected_domain(cands))


# ---------------------------------------------------------------- whole runs

def analyze_dataset(spark: SparkSession, d: str) -> DataFrame:
    """Raw tables to one analysis-ready table (written), returned with its rows."""
    from tablescout.plans import analysis
    a = analysis.analyze_tables(spark, _tables(spark, d, BUSINESS_TABLES),
                                _run_key(spark, "analyze_dataset", d, BUSINESS_TABLES))
    return a.joined.drop(rules.ORDER_COL)


def executive_summary(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.plans import analysis
    names = ["shop_orders", "shop_customers"]
    a = analysis.analyze_tables(spark, _tables(spark, d, names),
                                _run_key(spark, "executive_summary", d, names))
    return analysis.executive_summary(spark, a, _lexicon(spark, d))


def chart_tables(spark: SparkSession, d: str) -> DataFrame:
    """Numbers behind each chart of the visual page, as (chart, item, metric, value) rows."""
    df, roles, _ = _roles(spark, d, "ad_campaigns")
    rows = []
    tr = W.trend_rows(df, "report_date", "spend")[None]
    for k, v in zip(("n", "slope", "intercept", "r2", "p_value"), tr[:5]):
        rows.append(("trend", "spend", k, None if v is None else float(v)))
    pk = W.peak_trough(df, "report_date", "conversions").collect()[0]
    rows += [("peak_trough", str(pk["peak_date"]), "peak_value", pk["peak_value"]),
             ("peak_trough", str(pk["trough_date"]), "trough_value", pk["trough_value"])]
    pc = W.period_change(df, "report_date", "spend").collect()[0]
    rows += [("period_change", "spend", k, pc[k]) for k in ("first_value", "last_value", "change_pct")]
    contrib = A.category_contribution(df, "spend", "channel")
    for r in W.waterfall(contrib, "channel").collect():
        rows += [("waterfall", r["channel"], "start", r["start"]), ("waterfall", r["channel"], "end", r["end"])]
    for r in contrib.collect():
        rows += [("contribution", r["channel"], "total", r["total"]),
                 ("contribution", r["channel"], "share", r["share"])]
    for r in A.distribution_rows("ad_campaigns", df, roles.measures):
        for k, v in zip(("count", "mean", "std", "min", "q1", "median", "q3", "max"), r[2:10]):
            rows.append(("distribution", r[1], k, None if v is None else float(v)))
    for r in A.box_stats(df, "spend", "channel").collect():
        for k in ("q1", "median", "q3", "lower_whisker", "upper_whisker"):
            rows.append(("box", str(r["channel"]), k, r[k]))
    pairs = A.correlation_pairs(df, roles.measures)
    for (a_, b_), (n, r) in sorted(pairs.items()):
        rows.append(("correlation", f"{a_} ~ {b_}", "r", r))
    reg = A.pair_regression(df, "spend", "conversions").collect()[0]
    rows += [("regression", "spend -> conversions", k, reg[k]) for k in ("slope", "intercept", "r")]
    for r in A.histogram(spark, df, "spend").collect():
        rows.append(("histogram", str(r["bin"]), "count", float(r["count"])))
    return spark.createDataFrame(rows, "chart string, item string, metric string, value double")


def auto_eda_run(spark: SparkSession, d: str) -> DataFrame:
    """The whole run from uploaded files; every output written, resumable after a stop."""
    from tablescout.plans import analysis
    lines, cells = _uploads(spark, d)
    workdir = output_path(spark, "auto_eda_run", _run_key(spark, "auto_eda_run", d, ["upload_lines", "sheet_cells", "domain_lexicon"]))
    return analysis.auto_eda_run(spark, lines, cells, _lexicon(spark, d), workdir)


# ---------------------------------------------------------------- streams

def _stream_dir(spark, name, d, table):
    """Where a stream keeps its progress; a table that was replaced starts a new one."""
    from tablescout.plans.analysis import run_key
    return continued_run(spark, output_path(spark, "streams", name, run_key(name, d)), os.path.join(d, f"{table}.parquet"))


def stream_upload_ingest(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.streaming import common, incremental
    lines = common.table_stream(spark, d, "upload_lines")
    return incremental.upload_ingest(spark, lines, _stream_dir(spark, "stream_upload_ingest", d, "upload_lines"))


def stream_clean_orders(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.streaming import common, incremental
    rows = common.table_stream(spark, d, "shop_orders")
    clean, _ = incremental.clean_orders(spark, rows, _stream_dir(spark, "stream_clean_orders", d, "shop_orders"))
    return clean


def stream_column_profile(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.streaming import common, incremental
    rows = common.table_stream(spark, d, "shop_orders")
    # Not the job's own name: progress stored there by earlier versions has another layout.
    infos = incremental.column_profile(spark, rows, "shop_orders",
                                       _stream_dir(spark, "stream_column_values", d, "shop_orders"))
    return P.column_profile_frame(spark, infos)


def stream_anomaly_alerts(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.streaming import common, incremental
    rows = common.table_stream(spark, d, "viewing_sessions", batch_bytes=None)
    return incremental.anomaly_alerts(spark, rows, _stream_dir(spark, "stream_anomaly_alerts", d, "viewing_sessions"))


def stream_daily_totals(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.streaming import aggregates, common
    rows = common.table_stream(spark, d, "viewing_sessions")
    return aggregates.daily_totals(spark, rows, _stream_dir(spark, "stream_daily_totals", d, "viewing_sessions"))


def stream_category_contribution(spark: SparkSession, d: str) -> DataFrame:
    from tablescout.streaming import aggregates, common
    rows = common.table_stream(spark, d, "ad_campaigns")
    return aggregates.category_contribution(spark, rows, "spend", "channel",
                                            _stream_dir(spark, "stream_category_contribution", d, "ad_campaigns"))

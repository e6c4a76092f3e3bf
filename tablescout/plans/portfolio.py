"""Named jobs over several tables at once and over their development in time.

Like all jobs they take ``(spark, tables_dir)`` and return a DataFrame.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.functions.exprs import col, folded_label, is_datetime_type, is_numeric_type, number_from_text
from tablescout.functions.rules import ORDER_COL
from tablescout.operators import clean as C
from tablescout.operators import findings as N
from tablescout.operators import profile as P
from tablescout.operators import relate as J
from tablescout.operators import sales
from tablescout.operators.drift import monthly_drift as drift
from tablescout.operators.drivers import explained_variation
from tablescout.operators.refresh import apply_deliveries, latest_rows
from tablescout.operators.reporting import days_in_status, explained_gaps, report_gaps
from tablescout.operators.series import trend_rows
from tablescout.operators.stats import moments, per_table
from tablescout.plans.analysis import run_key
from tablescout.session import continued_run, output_path
from tablescout.sources import exports
from tablescout.sources.tables import data_columns, read_dataset
from tablescout.sources.uploads import read_lines

#: Tables of one folder whose connections nobody has written down.
UNDOCUMENTED = ["shop_orders", "shop_customers", "sales_targets", "staff_records", "ad_campaigns", "property_units",
                "viewing_sessions", "documents", "labels", "conversations", "benchmark", "pages", "events", "customer",
                "orders", "lineitem", "part", "supplier", "nation", "region"]
#: The column that dates each table's rows.
TIMES = {"shop_orders": "created_at", "ad_campaigns": "report_date", "viewing_sessions": "session_start"}


def refresh_orders(spark: SparkSession, d: str) -> DataFrame:
    """Merge the monthly order deliveries into the current order table, and tell what each changed.

    The current table and the history of replaced versions are kept in the shared folder.  A later
    run goes on from there if order files were only added.
    """
    rows = read_dataset(spark, d, ["shop_orders"])["shop_orders"]
    state = continued_run(spark, output_path(spark, "refresh_orders", run_key(d)), os.path.join(d, "shop_orders.parquet"))
    effects = apply_deliveries(rows, "order_id", "ingested_at", col("unit_price") * col("units_sold"), os.path.join(state, "orders"))
    return effects.select("month", "received", "added", "updated", "orders", F.try_divide("total", "valued").alias("mean_value"))


def monthly_drift(spark: SparkSession, d: str) -> DataFrame:
    """What changed from month to month in the measures and dimensions of three tables."""
    tables = read_dataset(spark, d, list(TIMES), order=False)
    roles = P.table_roles(P.profile_columns(tables))
    return reduce(DataFrame.unionByName, [
        drift(n, tables[n], time, roles[n].measures, roles[n].dimensions) for n, time in TIMES.items()])


def driver_rank(spark: SparkSession, d: str) -> DataFrame:
    """Order and customer dimensions by how much of each order measure's variation they explain."""
    tables = read_dataset(spark, d, ["shop_orders", "shop_customers"], order=False)
    orders, customers = tables.values()
    infos = P.profile_columns(tables)
    roles = P.table_roles(infos)
    numbers = {(i.table_name, i.column_name) for i in infos if i.semantic_type == "numeric_text"}
    own = [c for c in data_columns(orders) if c in roles["shop_orders"].dimensions and ("shop_orders", c) not in numbers]
    theirs = [c for c in data_columns(customers) if c in roles["shop_customers"].dimensions and ("shop_customers", c) not in numbers]
    joined = J.lookup_join(orders, customers.select("customer_id", *theirs), "customer_id", "shop_customers")
    renamed = [f"shop_customers_{c}" if c in orders.columns else c for c in theirs]
    return explained_variation(joined, roles["shop_orders"].measures, own + renamed)


def dataset_groups(spark: SparkSession, d: str) -> DataFrame:
    """Which tables of a folder belong together, and from which one to analyse each dataset."""
    tables = read_dataset(spark, d, UNDOCUMENTED, order=False)
    infos = P.profile_columns(tables)
    rels = J.infer_relationships(tables, infos)
    groups, roles = J.linked_groups(list(tables), rels), P.table_roles(infos)
    first = {g: P.choose_primary({n: roles[n] for n in tables if groups[n] == g}) for g in groups.values()}
    return spark.createDataFrame(
        [(n, groups[n], sum(n in (r.left_table, r.right_table) for r in rels), P.table_score(roles[n]), first[groups[n]] == n)
         for n in tables], "table_name string, dataset_no int, relationships long, score double, is_primary boolean")


#: What a role falls back to where the primary table has no column for it.
FALLBACKS = {
    "measure": is_numeric_type,
    "dimension": lambda t: isinstance(t, (T.StringType, T.BooleanType)),
    "date": is_datetime_type,
}


def roles_with_fallback(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, bool]]:
    """``(role, position, column, is_fallback)`` for the table that joining these gives.

    The primary table's measures, dimensions and dates count.  A role without any takes all
    columns of the joined table whose physical type fits.
    """
    infos = P.profile_columns(tables)
    roles = P.table_roles(infos)
    primary = P.choose_primary(roles)
    joined, _ = J.integrate_tables(tables, infos, J.infer_relationships(tables, infos), primary)
    own, rows = roles[primary], []
    for role, columns in (("measure", own.measures), ("dimension", own.dimensions), ("date", own.dates)):
        found = columns or [c for c in data_columns(joined) if FALLBACKS[role](joined.schema[c].dataType)]
        rows += [(role, i, c, not columns) for i, c in enumerate(found, 1)]
    return rows


def analysis_roles(spark: SparkSession, d: str) -> DataFrame:
    """The columns to analyse in the shop's and in the text collection's joined table."""
    datasets = {"shop": ["shop_orders", "shop_customers"], "corpus": ["documents", "labels"]}
    rows = [(name, *r) for name, tables in datasets.items() for r in roles_with_fallback(read_dataset(spark, d, tables))]
    return spark.createDataFrame(rows, "dataset string, role string, position int, column_name string, is_fallback boolean")


def combine_exports(spark: SparkSession, d: str) -> DataFrame:
    """Combine uploaded text files with the same columns into one written table each, and describe its columns."""
    lines = read_lines(spark, os.path.join(d, "upload_lines.parquet"))
    return exports.combine_exports(lines, output_path(spark, "combine_exports", run_key(d)))


def target_attainment(spark: SparkSession, d: str) -> DataFrame:
    """Revenue and units sold against the monthly plan of each category and channel."""
    orders, plan = read_dataset(spark, d, ["shop_orders", "sales_targets"]).values()
    revenue = number_from_text(col("revenue"))
    if C.percent_gate(orders, ["revenue"])["revenue"]:
        revenue = revenue / 100.0
    group = [folded_label(col("product_category")).alias("category"), folded_label(col("sales_channel")).alias("channel")]
    sold = latest_rows(orders, "order_id", "ingested_at").select(
        F.trunc(col("created_at"), "month").alias("month"), *group, revenue.alias("revenue"), col("units_sold").alias("units"))
    planned = plan.dropDuplicates(["target_id"]).select(
        F.trunc(col("target_month"), "month").alias("month"), *group, col("target_revenue").alias("revenue"), col("target_units").alias("units"))
    return sales.plan_attainment(sold, planned, ["month", "category", "channel"])


def change_sources(spark: SparkSession, d: str) -> DataFrame:
    """The categories, channels, regions and segments behind each month's change in order value."""
    orders, customers = read_dataset(spark, d, ["shop_orders", "shop_customers"]).values()
    place = col(ORDER_COL)
    known = customers.groupBy("customer_id").agg(*(F.max_by(folded_label(col(c)), place).alias(c) for c in ("region", "segment")))
    rows = latest_rows(orders, "order_id", "ingested_at").select(
        "customer_id", "created_at", (col("unit_price") * col("units_sold")).alias("value"),
        *(folded_label(col(c)).alias(c) for c in ("product_category", "sales_channel")))
    joined = J.lookup_join(rows, known, "customer_id", "shop_customers")
    return sales.change_sources(joined, "created_at", "value", ["product_category", "sales_channel", "region", "segment"])


def segment_trend_gap(spark: SparkSession, d: str) -> DataFrame:
    """How order value develops in each customer segment, and how far the segments drift apart."""
    orders, customers = read_dataset(spark, d, ["shop_orders", "shop_customers"]).values()
    infos = P.profile_columns({"shop_customers": customers.select("segment", ORDER_COL)})
    labelled = C.Frame("shop_customers", customers, {i.column_name: i.semantic_type for i in infos})
    C.standardize_categories(labelled, {i.column_name: i.distinct for i in infos})
    values = orders.select("customer_id", "created_at", (col("unit_price") * col("units_sold")).alias("value"), ORDER_COL)
    joined = J.lookup_join(values, labelled.df.select("customer_id", "segment"), "customer_id", "shop_customers")
    found = [(segment, t[0], t[1], t[3], t[4], t[5], t[1] * (t[0] - 1))
             for segment, t in trend_rows(joined, "created_at", "value", "segment").items()]
    found.sort(key=lambda r: (-r[-1], r[0]))
    gap = found[0][-1] - found[-1][-1] if len(found) > 1 else None
    return spark.createDataFrame([(*r, rank, gap) for rank, r in enumerate(found, 1)],
                                 "segment string, n long, slope double, r2 double, p_value double, label string, change double, "
                                 "rank int, gap double")


def action_causes(spark: SparkSession, d: str) -> DataFrame:
    """What needs action in each of five tables, with the likely causes."""
    tables = read_dataset(spark, d, ["ad_campaigns", "property_units", "viewing_sessions", "staff_records", "sales_targets"])
    roles = P.table_roles(P.profile_columns(tables))

    def causes(name: str, df: DataFrame, measures: list[str]) -> list[tuple]:
        return [(name, *r) for r in N.action_cause_rows(N.Context(df, measures, roles[name].dimensions, roles[name].dates))]

    rows = per_table({n: (df, roles[n].measures) for n, df in tables.items()}, causes)
    return spark.createDataFrame(rows, "table_name string, action string, direction string, measure string, cause_no int, "
                                       "cause string, subject string, value double")


def join_health(spark: SparkSession, d: str) -> DataFrame:
    """Rows that joins along the discovered relationships would lose or multiply."""
    tables = read_dataset(spark, d, ["shop_orders", "shop_customers", "sales_targets", "documents", "labels"], order=False)
    return J.join_effects(tables, J.infer_relationships(tables, P.profile_columns(tables)))


def cleaned_relationships(spark: SparkSession, d: str) -> DataFrame:
    """Relationships that cleaning the tables adds, keeps or loses."""
    tables = read_dataset(spark, d, ["shop_orders", "shop_customers", "sales_targets"])
    infos = P.profile_columns(tables)
    results = C.clean_tables(tables, infos)
    cleaned = {n: r.df for n, r in results.items()}
    raw, clean = ({(r.left_table, r.right_table, r.column_name): (r.strength, r.cardinality) for r in J.infer_relationships(ts, i)}
                  for ts, i in ((tables, infos), (cleaned, P.profile_columns(cleaned))))
    for r in results.values():
        r.release()
    none = (None, None)
    return spark.createDataFrame(
        [(*k, *raw.get(k, none), *clean.get(k, none), "kept" if k in raw and k in clean else "lost" if k in raw else "gained")
         for k in sorted(raw | clean)],
        "left_table string, right_table string, column_name string, raw_strength double, raw_cardinality string, "
        "clean_strength double, clean_cardinality string, change string")


def cleaning_effect(spark: SparkSession, d: str) -> DataFrame:
    """Rows, missing cells, mean and spread of each measure before and after the cleaning rules."""
    tables = read_dataset(spark, d, ["shop_orders", "shop_customers", "staff_records", "ad_campaigns", "property_units", "viewing_sessions"])
    results = C.clean_tables(tables, P.profile_columns(tables))
    roles = P.table_roles(P.profile_columns({n: r.df for n, r in results.items()}))

    def figures(name: str, result: C.CleanResult, measures: list[str]) -> list[tuple]:
        before, after = (moments(df, measures) for df in (result.recast, result.df))
        rows = result.shape_before[0], result.shape_after[0]
        return [(name, m, *rows, rows[0] - before[m]["n"], rows[1] - after[m]["n"], before[m]["mean"], after[m]["mean"],
                 before[m]["std"], after[m]["std"]) for m in measures]

    found = per_table({n: (r, roles[n].measures) for n, r in results.items()}, figures)
    for r in results.values():
        r.release()
    return spark.createDataFrame(found, "table_name string, column_name string, rows_before long, rows_after long, nulls_before long, "
                                        "nulls_after long, mean_before double, mean_after double, std_before double, std_after double")


def reporting_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Days without reports in each campaign, apart by whether it was paused or a report is missing."""
    reports, changes = read_dataset(spark, d, ["ad_campaigns", "campaign_changes"], order=False).values()
    paused = days_in_status(changes, "campaign_id", "changed_at", "change_id", "new_status", "paused")
    return explained_gaps(report_gaps(reports, "campaign_id", "report_date"), paused, "campaign_id")

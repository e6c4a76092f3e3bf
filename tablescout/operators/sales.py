"""Sales against their plan, and the groups behind their change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.exprs import col


def plan_attainment(sales: DataFrame, plan: DataFrame, by: list[str]) -> DataFrame:
    """Revenue and units of both sides for every group that occurs in either.

    Both frames hold the columns ``by``, ``revenue`` and ``units``.  Null is a group of its own.
    Sums skip nulls and are null without any value.  ``attainment`` is actual by planned revenue.
    Rows are summed up before they meet, so no join is needed and no group is too large.
    """
    def side(df, ours, theirs):
        return df.select(*map(col, by), *(col(m).alias(f"{ours}_{m}") for m in ("revenue", "units")),
                         *(F.lit(None).cast(df.schema[m].dataType).alias(f"{theirs}_{m}") for m in ("revenue", "units")))

    sums = ["target_revenue", "actual_revenue", "target_units", "actual_units"]
    both = side(plan, "target", "actual").unionByName(side(sales, "actual", "target"))
    return (both.groupBy(*map(col, by)).agg(*(F.sum(s).alias(s) for s in sums))
            .withColumn("attainment", F.try_divide("actual_revenue", "target_revenue")))


def change_sources(rows: DataFrame, time: str, value: str, dimensions: list[str]) -> DataFrame:
    """Each month's change of a total, broken down by the labels of every dimension.

    Every calendar month after the first is compared with the one before.  Labels with rows in
    either month get a row; null is a label of its own.  ``rank`` puts first what moved the total
    most in the direction it took.  Rows without a value or time are left out.
    """
    month = F.trunc(col(time), "month").alias("month")
    groups = (rows.where(col(value).isNotNull() & col(time).isNotNull())
              .groupBy(month, *map(col, dimensions)).agg(F.sum(col(value).cast("double")).alias("v")))
    labels = F.array(*(F.struct(F.lit(d).alias("dimension"), col(d).alias("label")) for d in dimensions))
    totals = groups.select("month", "v", F.inline(labels)).groupBy("month", "dimension", "label").agg(F.sum("v").alias("v"))
    none = F.lit(0.0)
    pairs = (totals.select("month", "dimension", "label", F.col("v").alias("value"), none.alias("previous"))
             .union(totals.select(F.add_months("month", 1), "dimension", "label", none, "v"))
             .groupBy("month", "dimension", "label").agg(F.sum("value").alias("value"), F.sum("previous").alias("previous"))
             .withColumn("change", F.col("value") - F.col("previous")))
    # The first month has no predecessor, and the one after the last has no rows of its own.
    whole, monthly = Window.partitionBy("dimension"), Window.partitionBy("month", "dimension")
    inner = (pairs.withColumns({"first": F.min("month").over(whole), "end": F.max("month").over(whole)})
             .where("month > first and month < end").withColumn("fell", F.sum("change").over(monthly) < 0))
    order = monthly.orderBy(F.when(F.col("fell"), F.col("change")).otherwise(-F.col("change")), F.col("label").asc_nulls_last())
    return inner.select("month", "dimension", "label", "value", "previous", "change", F.row_number().over(order).alias("rank"))

"""What changes in a table from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.exprs import col
from tablescout.operators.profile import LONG_TEXT

RESULT = ("table_name string, column_name string, month date, kind string, missing_pct double, mean double, shift double, "
          "new_values long")


def monthly_drift(name: str, df: DataFrame, time: str, measures: list[str], dimensions: list[str]) -> DataFrame:
    """Missing shares, shifted means and values never seen before, by column and month.

    Rows without a time are left out.  ``shift`` compares a measure's mean with that of the latest
    earlier month that has one, in standard deviations of the whole column.  ``new_values`` counts
    a dimension's values whose first month this is: one aggregation finds each value's first month.
    """
    rows = df.where(col(time).isNotNull()).withColumn("__month", F.trunc(col(time), "month"))
    columns = [(c, "measure") for c in measures] + [(c, "dimension") for c in dimensions]
    if not columns:
        return rows.sparkSession.createDataFrame([], RESULT)
    total = F.count(F.lit(1))

    def told(c: str, kind: str) -> Column:
        v = col(c).cast("double") if kind == "measure" else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                        (100.0 * (total - F.count(col(c))) / total).alias("missing_pct"), F.count(v).alias("n"), F.avg(v).alias("mean"),
                        F.var_pop(v).alias("spread"), F.min(v).alias("low"), F.max(v).alias("high"))

    months = rows.groupBy("__month").agg(F.array(*(told(*c) for c in columns)).alias("c")).select("__month", F.inline("c"))
    whole, earlier = Window.partitionBy("column_name"), Window.partitionBy("column_name").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumns({
        "all": F.sum("n").over(whole), "center": F.sum(F.col("n") * F.col("mean")).over(whole),
        "constant": F.min("low").over(whole) == F.max("high").over(whole),
        "previous": F.last("mean", ignorenulls=True).over(earlier)})
    away = F.col("mean") - F.try_divide("center", "all")
    months = months.withColumn("squares", F.sum(F.col("n") * (F.col("spread") + away * away)).over(whole))
    deviation = F.sqrt(F.try_divide(F.col("squares"), F.col("all") - 1))
    change = F.col("mean") - F.col("previous")
    shift = F.when(change.isNotNull(), F.when(F.col("constant"), 0.0).otherwise(F.try_divide(change, deviation)))
    result = months.withColumn("shift", shift)

    new = F.lit(None).cast("long")
    if dimensions:
        def cell(c: str) -> Column:
            text = col(c).cast("string")
            is_long = F.length(text) > LONG_TEXT
            return F.struct(F.lit(c).alias("of"), F.when(is_long, F.sha2(text, 256)).otherwise(text).alias("value"), is_long.alias("is_long"))

        first = (rows.select("__month", F.inline(F.array(*map(cell, dimensions)))).where("value is not null")
                 .groupBy("of", "value", "is_long").agg(F.min("__month").alias("first")).groupBy("of", "first").agg(F.count("*").alias("new")))
        result = result.join(first, (F.col("of") == F.col("column_name")) & (F.col("first") == F.col("__month")), "left")
        new = F.when(F.col("kind") == "dimension", F.coalesce("new", F.lit(0)))
    return result.select(F.lit(name).alias("table_name"), "column_name", F.col("__month").alias("month"), "kind", "missing_pct",
                         "mean", "shift", new.alias("new_values"))

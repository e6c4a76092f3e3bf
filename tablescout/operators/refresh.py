"""Keeping a table current over monthly deliveries in which rows come again with newer content."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.exprs import col
from tablescout.functions.rules import ORDER_COL
from tablescout.session import list_names, path_exists
from tablescout.sources.tables import data_columns

EFFECTS = "month date, received long, added long, updated long, orders long, valued long, total double"


def _versions(rows: DataFrame, key: str, arrived: str) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``__place`` in time and ``__print``, and each key's last of both."""
    content = F.xxhash64(*(col(c) for c in data_columns(rows)))
    placed = rows.withColumns({"__place": F.struct(col(arrived).alias("arrived"), col(ORDER_COL).alias("stored")), "__print": content})
    last = placed.groupBy(col(key).alias("__key")).agg(F.max(F.struct("__place", "__print")).alias("__last"))
    return placed, last


def latest_rows(rows: DataFrame, key: str, arrived: str) -> DataFrame:
    """One row for each key: the last to arrive, on ties the one stored last."""
    placed, last = _versions(rows, key, arrived)
    is_last = (col(key) == F.col("__key")) & (F.col("__place") == F.col("__last.__place"))
    return placed.join(last, is_last).select(*rows.columns)


def apply_deliveries(rows: DataFrame, key: str, arrived: str, value: Column, folder: str) -> DataFrame:
    """Merge the rows of all months that weren't delivered yet; returns what each month changed.

    A month's delivery is the rows whose ``arrived`` falls in it; keys and times aren't null.  In
    ``folder`` each run that finds new months writes a state of its own: ``current`` with one row
    for each key, ``history`` with the versions that were replaced in this run, and ``effects``.
    The latter is written last and makes the state count, so a run that was stopped is done again
    from the state before it.  Months that are in the effects already are skipped, so a repeated
    delivery changes nothing.  Earlier states stay until someone removes them.

    All new months are merged at once.  A key's rows are summed up by month before they meet, so
    no key brings more rows together than there are months.
    """
    spark = rows.sparkSession
    done = [n for n in list_names(spark, folder) if path_exists(spark, os.path.join(folder, n, "effects", "_SUCCESS"))]
    newest = max(map(int, done), default=0)
    state, after = (os.path.join(folder, str(n)) for n in (newest, newest + 1))
    month = F.trunc(col(arrived), "month")
    effects, current = None, None
    pending = rows
    if newest:
        effects, current = (spark.read.parquet(os.path.join(state, n)) for n in ("effects", "current"))
        pending = rows.join(F.broadcast(effects.select(F.col("month").alias("__done"))), month == F.col("__done"), "left_anti")
        if pending.isEmpty():
            return effects
    delivered = pending.select(*rows.columns, month.alias("__month"))
    every = delivered if current is None else delivered.union(current.select(*rows.columns, F.lit(None).cast("date")))

    placed, last = _versions(every.drop("__month"), key, arrived)
    joined = placed.join(last, col(key) == F.col("__key"))
    joined.where("__place = __last.__place").select(*rows.columns).write.mode("overwrite").parquet(os.path.join(after, "current"))
    (joined.where("__print != __last.__print").dropDuplicates(["__key", "__print"])
     .select(*data_columns(rows), F.col("__last.__place.arrived").alias("replaced_by")).write.mode("overwrite").parquet(os.path.join(after, "history")))

    # The value and place of a key's last row in each month; rows of the current table have no month.
    place = F.struct(col(arrived), col(ORDER_COL))
    monthly = every.groupBy(col(key).alias("key"), "__month").agg(F.count("*").alias("n"), F.max_by(value.cast("double"), place).alias("value"))
    before = Window.partitionBy("key").orderBy(F.col("__month").asc_nulls_first())
    known, old = F.lag(F.lit(True), 1, False).over(before), F.lag("value").over(before)
    changes = (monthly.withColumns({"known": known, "old": old}).where("__month is not null").groupBy(F.col("__month").alias("month"))
               .agg(F.sum("n").alias("received"), F.count_if(~F.col("known")).alias("added"), F.count_if("known").alias("updated"),
                    (F.count("value") - F.count("old")).alias("valued"),
                    F.sum(F.coalesce("value", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))).alias("total")))
    so_far = effects.orderBy(F.desc("month")).first() if newest else {"orders": 0, "valued": 0, "total": 0.0}
    upto = Window.orderBy("month")  # a row for each month
    sums = changes.select("month", "received", "added", "updated", *(
        (F.sum(c).over(upto) + F.lit(so_far[name])).alias(name) for c, name in (("added", "orders"), ("valued", "valued"), ("total", "total"))))
    (sums if effects is None else effects.union(sums)).coalesce(1).write.mode("overwrite").parquet(os.path.join(after, "effects"))
    return spark.read.parquet(os.path.join(after, "effects"))

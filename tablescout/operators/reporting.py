"""Days on which reports are missing, and whether they were due."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.exprs import col


def report_gaps(reports: DataFrame, key: str, day: str) -> DataFrame:
    """Unbroken runs of days without rows between each key's first and last day.

    Returns ``key``, ``gap_start``, ``gap_end`` and ``days``.  Rows collapse to one for each key
    and day before they are sorted, so a busy key costs no more than its days.
    """
    days = reports.where(col(day).isNotNull()).select(col(key), col(day).cast("date").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy(col(key)).orderBy("day"))
    return (days.withColumn("before", before).where(F.date_diff("day", "before") > 1)
            .select(col(key), F.date_add("before", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
                    (F.date_diff("day", "before") - 1).cast("long").alias("days")))


def days_in_status(changes: DataFrame, key: str, time: str, number: str, status: str, wanted: str) -> DataFrame:
    """Spans of whole days, midnight to midnight, that each key spent in the ``wanted`` status.

    Returns ``key``, ``first_day`` and ``next_day``, the first day after the span, null if it goes
    on.  A status holds until the key's next entry; of entries at the same time the one with the
    highest ``number`` counts, and entries that repeat the status change nothing.
    """
    entries = (changes.where(col(time).isNotNull()).groupBy(col(key), col(time).alias("at"))
               .agg(F.max_by(F.lower(col(status)) == wanted, col(number)).alias("on")))
    order = Window.partitionBy(col(key)).orderBy("at")
    turns = entries.withColumn("was_on", F.lag("on", 1, False).over(order)).where("on != was_on")
    midnight = F.col("at").cast("date")
    first_day = F.when(F.col("at") == midnight.cast(changes.schema[time].dataType), midnight).otherwise(F.date_add(midnight, 1))
    return (turns.select(col(key), "on", first_day.alias("first_day"), F.lead(midnight).over(order).alias("next_day"))
            .where("on and (next_day is null or first_day < next_day)").drop("on"))


def explained_gaps(gaps: DataFrame, pauses: DataFrame, key: str) -> DataFrame:
    """Gaps with their days within ``pauses`` (``paused_days``) and the others (``missing_days``)."""
    spans = pauses.select(col(key).alias("__key"), "first_day", "next_day")
    after = F.date_add("gap_end", 1)
    meets = (col(key) == F.col("__key")) & (F.col("first_day") <= F.col("gap_end")) & (
        F.col("next_day").isNull() | (F.col("next_day") > F.col("gap_start")))
    shared = F.when(F.col("__key").isNotNull(), F.date_diff(F.least("next_day", after), F.greatest("first_day", "gap_start")))
    return (gaps.join(spans, meets, "left").groupBy(col(key), "gap_start", "gap_end", "days")
            .agg(F.coalesce(F.sum(shared), F.lit(0)).cast("long").alias("paused_days"))
            .withColumn("missing_days", F.col("days") - F.col("paused_days")))

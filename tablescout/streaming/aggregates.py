"""Running aggregates over arriving rows: daily totals and category contributions.

Both use Spark's state store: the streaming aggregation keeps one running
row per key, emits the keys it updated in each micro-batch, and the sink
keeps the latest value per key.  State is bounded by the number of keys
(days x genres, channels), not by the number of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescout.streaming.common import latest_per_key, run_to_end, write_batch


def daily_totals(spark: SparkSession, sessions: DataFrame, out: str) -> DataFrame:
    """Sessions and minutes per (day, genre) as rows arrive; returns the final table.

    There is no watermark, so a row counts however late it comes; the state is one row per
    day and genre.
    """
    updates = (sessions.groupBy(F.to_date("session_start").alias("day"), "genre")
               .agg(F.count(F.lit(1)).alias("sessions"), F.sum("minutes_watched").alias("minutes")))
    root = os.path.join(out, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    run_to_end(spark, updates.writeStream.outputMode("update").foreachBatch(sink),
               os.path.join(out, "checkpoint"))
    final = latest_per_key(spark.read.option("basePath", root).parquet(root), ["day", "genre"])
    return final.select("day", "genre", F.col("sessions").cast("long"),
                        F.col("minutes").cast("long"))


def ranked_contribution(totals: DataFrame, category: str) -> DataFrame:
    """Shares and ranks over per-category totals (one row per category)."""
    w = Window.orderBy(F.desc("total"), F.asc(category))
    whole = Window.partitionBy(F.lit(1))
    grand = F.sum("total").over(whole)
    ranked = totals.select(category, "total",
                           F.when(grand == 0, F.lit(0.0)).otherwise(F.col("total") / grand).alias("share"),
                           F.row_number().over(w).alias("rank"))
    last = F.max("rank").over(whole)
    return ranked.select(category, "total", "share", "rank", (F.col("rank") == 1).alias("is_top"),
                         (F.col("rank") == last).alias("is_bottom"))


def category_contribution(spark: SparkSession, rows: DataFrame, measure: str, category: str,
                          out: str) -> DataFrame:
    """Running totals per category; the ranked table is rewritten after every batch."""
    grouped = (rows.where(F.col(category).isNotNull() & F.col(measure).isNotNull())
               .groupBy(category).agg(F.sum(F.col(measure).cast("double")).alias("total")))
    current = os.path.join(out, "current")

    def sink(totals: DataFrame, batch_id: int) -> None:
        ranked_contribution(totals, category).write.mode("overwrite").parquet(current)

    # Complete mode hands every batch all totals, so that no earlier batch is read again.
    run_to_end(spark, grouped.writeStream.outputMode("complete").foreachBatch(sink),
               os.path.join(out, "checkpoint"))
    return spark.read.parquet(current).orderBy("rank")

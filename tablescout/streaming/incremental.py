"""Streaming jobs over arriving rows: profile, anomaly alerts, order cleaning, upload ingest.

What has been seen before lives in Spark's state store.  Each micro-batch writes
its results under its own id, so a batch that is replayed after a stop replaces
what it wrote and nothing counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.functions.exprs import col, date_from_text, is_datetime_type, number_from_text
from tablescout.operators.profile import ColumnInfo, _short_key, _value_key
from tablescout.session import shared_dir
from tablescout.sources import uploads as U
from tablescout.streaming.common import BATCH_COL, latest_per_key, read_batches, run_to_end, write_batch


# ---------------------------------------------------------------- column profile

def column_profile(spark: SparkSession, rows: DataFrame, table: str, out: str) -> list[ColumnInfo]:
    """Row, null and exact distinct counts per column, maintained batch by batch.

    Each batch stores how often it holds each column value, and these counts are merged.  So
    earlier values are neither looked up row by row nor read again by later batches.
    """
    fields = rows.schema.fields
    root = os.path.join(out, "values")
    # Cell 0 counts the rows.
    cells = rows.select(F.explode(F.array(F.struct(F.lit(0).alias("i"), F.lit("").alias("v")), *(
        F.struct(F.lit(i).alias("i"), _short_key(_value_key(col(f.name), f.dataType)).alias("v"))
        for i, f in enumerate(fields, start=1)))).alias("c")).select("c.*").where("v is not null")
    run_to_end(spark, cells.writeStream.foreachBatch(
        lambda batch, k: write_batch(batch.groupBy("i", "v").agg(F.count("*").alias("n")), root, k)), os.path.join(out, "checkpoint"))

    values = read_batches(spark, root, "i int, v string, n long").groupBy("i", "v").agg(F.sum("n").alias("n"))
    found = {r["i"]: r for r in values.groupBy("i").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    n, distinct = ([found[i][c] if i in found else 0 for i in range(len(fields) + 1)] for c in ("n", "distinct"))
    return [ColumnInfo(table, f.name, i, f.dataType.simpleString(), f.dataType, n[0], n[i], distinct[i])
            for i, f in enumerate(fields, start=1)]


# ---------------------------------------------------------------- anomaly alerts

ALERT_MIN_SEEN = 30


def _prefix_sums(df: DataFrame, order: list[str], value: str) -> DataFrame:
    """Running count, sum and sum of squares in ``order`` without a single-partition window.

    The range-sorted rows are written once: the partition totals and the rows that they are
    joined back to must come from the same sort.
    """
    shared_dir(df.sparkSession)
    s = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    square = F.col(value) * F.col(value)
    per = s.groupBy("__pid").agg(F.count(F.lit(1)).alias("c"), F.sum(value).alias("s"), F.sum(square).alias("q"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("__pid", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"o{c}") for c in "csq"))
    w = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = s.select("*", F.count(F.lit(1)).over(w).alias("lc"), F.sum(value).over(w).alias("ls"), F.sum(square).over(w).alias("lq"))
    return (local.join(offsets, "__pid")
            .select(*df.columns, *((F.col(f"o{c}") + F.col(f"l{c}")).alias(f"run_{n}") for c, n in zip("csq", "nsq"))))


def anomaly_alerts(spark: SparkSession, rows: DataFrame, out: str, value: str = "minutes_watched",
                   order: tuple[str, ...] = ("received_at", "session_id"),
                   keep: tuple[str, ...] = ("session_id", "received_at")) -> DataFrame:
    """Alert rows whose value is beyond 3 sigma of everything received up to them."""
    state_root = os.path.join(out, "state")
    alerts_root = os.path.join(out, "alerts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        prev = read_batches(spark, state_root, "n bigint, s double, q double", before=batch_id)
        last = prev.orderBy(F.desc(BATCH_COL)).limit(1).collect()
        n0, s0, q0 = (last[0]["n"], last[0]["s"], last[0]["q"]) if last else (0, 0.0, 0.0)
        vals = batch.where(col(value).isNotNull()).select(
            *keep, col(value), col(value).cast("double").alias("__y"))
        run = _prefix_sums(vals, list(order), "__y")
        n = F.col("run_n") + F.lit(n0)
        s = F.col("run_s") + F.lit(s0)
        q = F.col("run_q") + F.lit(q0)
        mean = s / n
        var = F.greatest(q / n - mean * mean, F.lit(0.0))
        z = F.try_divide(F.col("__y") - mean, F.sqrt(var))
        alerts = run.where((n >= ALERT_MIN_SEEN) & (var > 0) & (F.abs(z) > 3)).select(
            *keep, col(value), n.cast("long").alias("seen"), z.alias("z"))
        write_batch(alerts, alerts_root, batch_id)
        tot = vals.agg(F.count(F.lit(1)).alias("c"), F.sum("__y").alias("s"),
                       F.sum(F.col("__y") * F.col("__y")).alias("q")).collect()[0]
        state = spark.createDataFrame(
            [(n0 + tot["c"], s0 + (tot["s"] or 0.0), q0 + (tot["q"] or 0.0))],
            "n bigint, s double, q double")
        write_batch(state, state_root, batch_id)

    run_to_end(spark, rows.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"))
    return read_batches(spark, alerts_root, "session_id bigint").drop(BATCH_COL)


# ---------------------------------------------------------------- clean orders

def clean_order_row(df: DataFrame) -> DataFrame:
    """Fixed row-local order rules: no gates, no fills."""
    units, stock, price = col("units_sold"), col("stock_on_hand"), col("unit_price")
    units = F.when(units >= 0, units)
    stock = F.when(stock >= 0, stock)
    price = F.when(price > 0, price)
    capped = F.when(units.isNotNull() & stock.isNotNull() & (units > stock), stock).otherwise(units)
    closed = F.when(~(col("created_at").isNotNull() & col("closed_at").isNotNull()
                      & (col("closed_at") < col("created_at"))), col("closed_at"))
    return df.select(
        "order_id", date_from_text(col("order_date")).alias("order_date"), "customer_id",
        "product_category", number_from_text(col("revenue")).alias("revenue"),
        capped.cast("long").alias("units_sold"), stock.cast("long").alias("stock_on_hand"),
        price.alias("unit_price"), "status", "created_at", closed.alias("closed_at"), "ingested_at")


def row_fingerprint(fields: list[T.StructField]) -> Column:
    """SHA-256 of a whole row; equal for equal rows, nulls included.

    Dates and times enter as text, since JSON would cut them to milliseconds.
    """
    return F.sha2(F.to_json(F.struct(*(
        (col(f.name).cast("string") if is_datetime_type(f.dataType) else col(f.name)).alias(f.name)
        for f in fields))), 256)


def clean_orders(spark: SparkSession, rows: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Clean arriving orders; exact repeats (nulls equal) go to quarantine with their copy count.

    One query lets each distinct row pass once and appends it cleaned.  The other counts the
    copies of each row and reports those that came again.
    """
    clean_root, repeats_root = os.path.join(out, "clean"), os.path.join(out, "repeats")
    marked = rows.withColumn("__print", row_fingerprint(rows.schema.fields))
    run_to_end(spark, marked.dropDuplicates(["__print"]).writeStream.foreachBatch(
        lambda batch, k: write_batch(clean_order_row(batch), clean_root, k)), os.path.join(out, "clean_checkpoint"))
    copies = marked.groupBy("__print").agg((F.count(F.lit(1)) - 1).alias("copies"), F.first(F.struct(*rows.columns)).alias("r"))
    run_to_end(spark, copies.where("copies > 0").writeStream.outputMode("update").foreachBatch(
        lambda batch, k: write_batch(batch, repeats_root, k)), os.path.join(out, "repeats_checkpoint"))
    clean = read_batches(spark, clean_root, "order_id bigint").drop(BATCH_COL)
    schema = f"__print string, copies long, r {rows.schema.simpleString()}"
    repeats = latest_per_key(read_batches(spark, repeats_root, schema), ["__print"])
    return clean, repeats.select("r.*", "copies")


# ---------------------------------------------------------------- upload ingest

def upload_ingest(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse each text file when its lines have arrived, and again if more of them follow.

    Lines are staged per batch.  A file counts as complete when its staged lines run without
    a gap from line 1 to the highest; it is then classified like the batch loader does.  That
    can hold too early, so a file that grows later is parsed anew, and only its newest version
    counts.  Files that are rejected or not tables are recorded with their reason.
    """
    staged_root = os.path.join(out, "staged")
    files_root = os.path.join(out, "files")
    cells_root = os.path.join(out, "cells")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("file_name", "line_no", "line_text"), staged_root, batch_id)
        staged = read_batches(spark, staged_root, "file_name string, line_no bigint, line_text string",
                              before=batch_id + 1)
        shape = staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.max("line_no").alias("m"),
                                                F.max(BATCH_COL).alias("newest"))
        complete = shape.where((F.col("n") == F.col("m")) & (F.col("newest") == batch_id)).select("file_name")
        ready = staged.drop(BATCH_COL).join(complete, "file_name", "left_semi")
        files = U.text_files(ready).cache()
        write_batch(files.select("source_name", "table_name", "status",
                                 F.when(F.col("status") == "rejected", "more fields than the header")
                                 .when(F.col("status") == "skipped", "not a text table")
                                 .when(F.col("status") == "empty", "no data rows")
                                 .alias("reason")), files_root, batch_id)
        write_batch(U.text_cells(ready, files), cells_root, batch_id)
        files.unpersist()

    run_to_end(spark, lines.writeStream.foreachBatch(sink), os.path.join(out, "checkpoint"))
    versions = read_batches(spark, files_root, "source_name string, table_name string, status string, reason string")
    newest = latest_per_key(versions.withColumn("version", F.col(BATCH_COL)), ["source_name"]).where("status = 'loaded'")
    cells = read_batches(spark, cells_root, "table_name string")
    current = newest.select("table_name", F.col("version").alias(BATCH_COL))
    return cells.join(current, ["table_name", BATCH_COL], "left_semi").drop(BATCH_COL)

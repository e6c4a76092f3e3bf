"""Reading typed tables into the engine's dataset model.

A dataset is an ordered mapping of table name to DataFrame.  Every table keeps
its stored row order in one struct column, ``(file, row)``, taken from the
Parquet scan's metadata; it orders samples, first/last values and tie-breaks
without forcing a global sort or a single partition.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.functions.exprs import col, null_nan
from tablescout.functions.rules import ORDER_COL

Dataset = dict  # ordered: table name -> DataFrame


def read_table(spark: SparkSession, path: str, order: bool = True) -> DataFrame:
    """Read one Parquet table, NaN as null, with its stored-order key attached.

    Jobs that never look at row order pass ``order=False`` so the scan does
    not generate row indexes at all.
    """
    raw = spark.read.parquet(path)
    cols = [null_nan(col(f.name), f.dataType).alias(f.name) for f in raw.schema.fields]
    if not order:
        return raw.select(*cols)
    key = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ).alias(ORDER_COL)
    return raw.select(*cols, key)


def read_dataset(spark: SparkSession, tables_dir: str, names: Sequence[str],
                 order: bool = True) -> Dataset:
    """Read the named tables from ``<tables_dir>/<name>.parquet``, in the given order."""
    return {n: read_table(spark, os.path.join(tables_dir, f"{n}.parquet"), order) for n in names}


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by column names, in pairs: each step checks its whole plan, so adding one part at a time is slow for many."""
    parts = list(parts)
    while len(parts) > 1:
        parts = [a.unionByName(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) // 2 * 2:]
    return parts[0]


def data_columns(df: DataFrame) -> list[str]:
    """The table's own columns, without the engine's order key."""
    return [c for c in df.columns if c != ORDER_COL]


def with_order(df: DataFrame) -> DataFrame:
    """Attach a stored-order key to a frame that has none (for frames built in memory)."""
    if ORDER_COL in df.columns:
        return df
    return df.withColumn(
        ORDER_COL,
        F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row")),
    )

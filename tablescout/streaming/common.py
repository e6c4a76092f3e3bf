"""Shared pieces of the streaming jobs: a table stream source and batch-keyed sinks.

Every streaming job writes through ``foreachBatch`` into folders keyed by the
micro-batch id.  A batch replayed after a stop overwrites its own folder, so
the sink never holds a batch twice, and the checkpoint location records the
source progress; together they make a restart lose nothing and repeat nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.session import is_folder, list_names

BATCH_COL = "batch_id"


#: Stored size of the files that one batch reads.  Each batch opens and saves the state of every
#: partition, so that a backlog of many small files is read in few batches.
BATCH_BYTES = 1 << 30

#: Keys seen before are kept on the executors' disks within a fixed share of memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int | None = None, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one table, stored as a single file or as a folder of them.

    A batch reads ``files_per_batch`` files if given, else files of ``batch_bytes`` together.
    Without either, all files that have arrived make one batch.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    source = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    elif batch_bytes:
        source = source.option("maxBytesPerTrigger", batch_bytes)
    if is_folder(spark, path):
        return source.parquet(path)
    return source.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace this batch's folder under ``root``."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH_COL}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches written under ``root`` (only those before ``before`` when given)."""
    if not any(p.startswith(BATCH_COL + "=") for p in list_names(spark, root)):
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} int")
    df = spark.read.option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def run_to_end(spark: SparkSession, query_builder, checkpoint: str):
    """Start a streaming query on everything available now and wait for it."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    try:
        for key, value in STATE_CONF.items():
            spark.conf.set(key, value)
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest batch for each key (each update row holds the running value)."""
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("v"))
    return agg.select(*keys, *[F.col("v")[c].alias(c) for c in values])

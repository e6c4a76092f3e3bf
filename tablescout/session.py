"""Session helpers: where durable outputs and checkpoints go."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a fresh private folder; a cluster session must name one.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        d = tempfile.mkdtemp(prefix="tablescout-")
        spark.conf.set(CHECKPOINT_CONF, d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a job's written outputs."""
    return os.path.join(shared_dir(spark), "tablescout", *parts)


def new_output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no other run uses."""
    return output_path(spark, *parts, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence test through the Hadoop file system, so shared object stores work too."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Child names of a folder (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table written in parts."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def input_files(spark: SparkSession, *paths: str) -> set[str]:
    """Names, sizes and times of all files of some tables."""
    seen = set()
    for path in paths:
        p, fs = _fs(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.add(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return seen


def input_stamp(spark: SparkSession, *paths: str) -> str:
    """The state of all files of some tables; it changes whenever their data does."""
    return "|".join(sorted(input_files(spark, *paths)))


def continued_run(spark: SparkSession, base: str, *paths: str) -> str:
    """The folder under ``base`` of the run that has read these tables so far.

    Files that were added since go on with the newest run that knows none but files that are still
    there.  If one was changed or removed, what was made of it is no longer right, and a new run
    begins.
    """
    files = input_files(spark, *paths)
    runs = sorted((int(n) for n in list_names(spark, base)), reverse=True)
    for run in runs:
        listing = os.path.join(base, str(run), "input_files")
        if path_exists(spark, os.path.join(listing, "_SUCCESS")):
            seen = {r[0] for r in spark.read.parquet(listing).collect()}
            if seen <= files:
                break
    else:
        run, seen = max(runs, default=0) + 1, set()
    if seen != files:
        listed = spark.createDataFrame([(f,) for f in sorted(files)], "file string").coalesce(1)
        listed.write.mode("overwrite").parquet(os.path.join(base, str(run), "input_files"))
    return os.path.join(base, str(run))

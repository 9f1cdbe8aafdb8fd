"""Spark session settings and the shared working folder.

Jobs that must cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, S3, ...) so a lost executor never loses a written table.
Only a local-mode session without that setting gets a private temporary
folder, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster: adaptive execution re-plans
# joins and coalesces shuffle partitions at run time and splits skewed join
# partitions (one crash can hold a large share of all rows); UTC keeps crash
# days and months independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Has Spark remove a query's shuffle files when the query ends, not when the driver next collects garbage.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "roadstats", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``conf`` entries override the defaults.  ``master`` is left to
    ``spark-submit`` when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a fresh folder
    under the system temp folder is created and registered as the checkpoint
    folder.  A cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        path = tempfile.mkdtemp(prefix="roadstats-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder for the output tables of a job over the export at ``source``.

    ``roadstats.output.dir`` names the root when set; otherwise tables go
    under the working folder.  The same job and export always map to the same
    folder, so a rerun replaces the earlier output; another export has its own.
    """
    root = spark.conf.get("roadstats.output.dir", None) or _join(
        work_dir(spark), "tables")
    source = source.rstrip("/")
    label = re.sub(r"\W+", "_", source.rsplit("/", 1)[-1])
    return _join(root, name, f"{label}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working folder for one run."""
    return _join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def run_dir(spark: SparkSession, name: str) -> str:
    """Folder for the state of a load or stream that can be resumed.

    ``roadstats.run.dir`` names the run: with the same value a later session
    finds what an earlier one has done and goes on from there, so use one value
    for one export.  When it is not set, every call starts afresh.
    """
    root = spark.conf.get("roadstats.run.dir", None)
    return _join(root, name) if root else scratch_dir(spark, name)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that `materialize` writes within this block when it ends.

    A job with many steps needs its early tables no longer than itself.  What it
    returns must not read them, only tables written with ``keep``.
    """
    written: list[str] = []
    before = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(before)
        sc = spark.sparkContext
        for path in written:
            place = sc._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(sc._jsc.hadoopConfiguration()).delete(place, True)


def materialize(df: DataFrame, name: str, keep: bool = False, **options: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the working
    folder and return the written table.

    Used where a plan reads an intermediate result more than once, or where
    lineage must be cut (iterations).  Unlike a cache, the copy survives the
    loss of an executor and is never matched to a later, different query;
    unlike an RDD checkpoint it is columnar and carries real file sizes, so
    adaptive execution can still choose broadcast joins from it.  Within
    `temporary_tables` it goes with the block unless ``keep`` is set.
    ``options`` go to the Parquet writer.  The shuffle files of the write go as
    soon as the table stands, so a job with many steps never holds those of all
    its steps at once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    written = _temporary.get()
    if written is not None and not keep:
        written.append(path)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.parquet(path)

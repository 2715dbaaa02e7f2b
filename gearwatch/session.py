"""Session helpers: a sensible builder and the shared work folder.

Jobs that write tables, models or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a cluster).  Each call takes a fresh sub-folder, so a job never has to
remove anything it did not create in the same run.
"""

from __future__ import annotations

import atexit
import hashlib
import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "gearwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with settings the jobs rely on.

    Timestamps are handled as UTC instants; adaptive execution re-plans
    joins and coalesces partitions at run time and splits skewed join
    partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Streaming state (one flag per reading ever seen) lives in RocksDB, off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A local session that names neither gets a folder under its SQL warehouse.
    On a cluster that folder could be a different disk on every machine, so
    there the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_gearwatch_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame once as Parquet under the shared checkpoint folder and read it back.

    Used where several passes (model fits, cut points, scoring) would
    otherwise each recompute the same shuffle.  The written copy cuts the
    lineage, so a lost executor never triggers that recomputation, and unlike
    an RDD checkpoint of an uncached plan it is computed only once.  The copy
    goes with ``discard`` or when the Python process ends.
    """
    spark = df.sparkSession
    folder = work_dir(spark, "materialized")
    _written.add(folder)
    df.write.parquet(folder)
    out = spark.read.schema(df.schema).parquet(folder)
    out._written_folder = folder
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the copies behind tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        folder = table._written_folder
        if folder in _written:
            path, fs = _fs_path(table.sparkSession, folder)
            fs.delete(path, True)
            _written.discard(folder)


_written: set[str] = set()


@atexit.register
def _discard_all() -> None:
    """Delete what this process materialized and did not discard, while its Spark context still lives."""
    spark = SparkSession.getActiveSession() if _written else None
    if spark is None or spark.sparkContext._jsc is None:
        return
    for folder in sorted(_written):
        path, fs = _fs_path(spark, folder)
        fs.delete(path, True)
    _written.clear()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one job run under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "gearwatch", purpose, uuid.uuid4().hex)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names (without ``prefix``) of sub-folders holding a ``_SUCCESS`` marker, in one listing."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{prefix}*", "_SUCCESS"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName()[len(prefix):] for st in found)


def table_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the tables' files, their sizes and times of change: another state, another digest."""
    seen = []
    for path in paths:
        p, fs = _fs_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:24]


def named_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The lasting folder for ``purpose`` of the data in ``data_dir``, the same in every session."""
    place = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark).rstrip("/"), "gearwatch", purpose, place)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by pandas-backed operators).

    The package is zipped once per application into a temporary folder of the
    driver, from which ``addPyFile`` serves it to every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="gearwatch-package-")  # executors fetch the file while the application runs
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    spark.sparkContext.addPyFile(
        shutil.make_archive(os.path.join(folder, "gearwatch"), "zip", os.path.dirname(package), "gearwatch")
    )
    _shipped.add(app)

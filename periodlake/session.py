"""Session settings and the shared work folder.

Jobs that write (builds, published months, manifest snapshots, quarantine
lists) take their roots as arguments.  Scratch output that only cuts lineage
goes under the checkpoint folder the cluster names in ``spark.checkpoint.dir``,
which is shared storage on a real cluster.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should run with.  AQE re-plans joins and partition
# counts from runtime sizes, including broadcasting a side only when its
# measured size is under the threshold and splitting skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Checkpoints of tables that are no longer used are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Plans over many files are deep; keep their printed form bounded.
    "spark.sql.maxPlanStringLength": "200000",
}


def build_session(master: str | None = None, app_name: str = "periodlake", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the checkpoint folder.

    Raises when the session names no checkpoint folder: a machine-local
    temporary folder is not visible to other executors.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (shared storage) before running jobs that write")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def settle(df: DataFrame) -> DataFrame:
    """Materialize a small derived table (about one row per file or month).

    Later plans then scan the result instead of re-deriving it in every
    branch, which keeps plans small and the derivation done once.  Uses a
    reliable checkpoint when the session has a checkpoint folder, else a
    cache, which Spark recomputes from lineage if an executor is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.cache()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a derived table as large as its input once, for several later readers.

    Unlike :func:`settle`, it is kept by column and compressed, so each reader
    takes only the columns it uses.  Without a checkpoint folder it is cached.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return df.cache()
    folder = work_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


_exact: dict[str, SparkSession] = {}


def exact_names(spark: SparkSession) -> SparkSession:
    """A session of the same application that tells column names apart by case.

    Some source files have columns such as ``CID`` and ``cid``.
    """
    app = spark.sparkContext.applicationId
    if app not in _exact:
        _exact[app] = spark.newSession()
    session = _exact[app]
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


_shipped: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per application).

    Operators that run Python on executors call it; the package is zipped on
    the driver and distributed with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="periodlake-pkg-"), "periodlake.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for base, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(base, name)
                        z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        spark.sparkContext.addPyFile(out)
        _shipped.add(app)

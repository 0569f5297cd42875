"""Session helpers: a tuned local session for tests and tools, and scratch paths.

Jobs that must write (sinks, the warehouse, streaming checkpoints) place their
files under the folder named by ``spark.checkpoint.dir``, which on a cluster is
shared storage. A session that lacks the setting gets one only through
:func:`ensure_checkpoint_dir`, which callers use in tests and local runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "revlens") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only if unset."""
    if not (spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()):
        # The setting itself can't change once a session runs.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-ckpt-"))
    return checkpoint_root(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set on this session")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/revlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df``, computed once and kept as Parquet in a fresh run folder, which takes less room than a checkpoint."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_by_value(module_name: str) -> None:
    """Pickle ``module_name``'s functions by value into Python workers.

    Code run inside pandas UDFs then needs no installed copy of this package on
    the executors (on a cluster one may still ship it with ``--py-files``).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python I/O."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)

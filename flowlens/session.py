"""Session helpers: a sensible local session and the shared working folder.

Jobs that save models, dictionaries or curated tables write below one working folder.
On a cluster that folder must be shared storage, so it is taken from the session's
``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint`` writes to), or from
``flowlens.work.dir`` when a caller wants artifacts somewhere else.  Only a local-mode
session with neither setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "flowlens.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "flowlens", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session configured the way the library expects."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name shared storage")
        configured = tempfile.mkdtemp(prefix="flowlens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder (URI or path) below the shared working folder for saved artifacts."""
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        base = checkpoint_dir(spark)
        root = base.rstrip("/") + "/flowlens-work"
        spark.conf.set(WORK_DIR_CONF, root)
    return "/".join([root.rstrip("/"), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system; without a scheme, on Spark's default one."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))

"""Session helpers: where jobs keep their tables, and recommended settings."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. The session owner applies them; the
# library never changes a running session's configuration on its own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Skips recording the Python call site of every DataFrame call, which
    # costs several driver-to-JVM round trips per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Local runs: one shuffle partition per core already, so coalescing only
# merges the few partitions there are into single-task stages.
LOCAL_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    Materialized tables and checkpoints go below it. When the setting is
    missing on a local master (tests, a laptop) a fresh temporary folder is
    used; on a cluster the setting is required, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="panelcraft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder for one job's outputs over the input folder ``root``.

    It is the same on every run, so a rerun replaces the outputs whole; other
    input folders get other output folders.
    """
    digest = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/panelcraft/{name}/{digest}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name below ``panelcraft/scratch`` in the shared folder, never given twice."""
    return f"{shared_dir(spark)}/panelcraft/scratch/{name}-{uuid.uuid4().hex}"


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Store an intermediate result in a folder of its own and read it back.

    Every call gets a new folder below ``panelcraft/scratch`` in the shared
    folder, so results that an earlier call returned stay readable. Reading
    back cuts the lineage: a lost executor repeats only the steps after it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for scripts and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("panelcraft")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **LOCAL_CONF}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

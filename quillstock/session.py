"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "quillstock",
    driver_memory: str = "8g",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE, no UI.

    ``checkpoint_dir`` names the shared folder for checkpoints and stored
    tables when the cluster does not already name one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="quillstock-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder, unique to this run of a job."""
    import uuid

    root = shared_dir(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to a new folder in the shared folder, then read back.

    Cuts lineage where a plan would otherwise recompute an expensive input for
    each of its readers. Unlike ``checkpoint()``, the rows are computed by one
    job, and the read-back carries file sizes that adaptive execution uses to
    choose join strategies.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.mode("errorifexists").parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows")

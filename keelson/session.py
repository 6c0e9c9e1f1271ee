"""Session helpers: where jobs keep their intermediate and output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only when neither is set on a local master, as in a test run, a fresh local folder
    is made and registered, so ``DataFrame.checkpoint()`` and the jobs' written tables work the
    same way. On a cluster a missing setting is an error: its machines share no local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="keelson-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run's outputs."""
    return f"{shared_dir(spark)}/keelson/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and return it as read from there.

    This cuts the lineage like ``checkpoint()``, but computes ``df`` once, keeps columns prunable
    and tells the planner the table's real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "keelson") -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )

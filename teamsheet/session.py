"""Session helpers: building a local session and finding shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_ROOT: str | None = None


def local_session(app_name: str = "teamsheet", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs (tests, laptops).

    On a cluster, build the session with the cluster's own settings instead;
    the library leaves the settings of a session it did not create alone.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When a local session names none, a private folder is created once per
    process and registered, so ``DataFrame.checkpoint`` and streaming
    checkpoints have somewhere to go. On a cluster the setting must point at
    shared storage and is used as given; without it an error is raised, as
    other machines can't see a local folder.
    """
    global _LOCAL_WORK_ROOT
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    if sc_dir:
        return sc_dir
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if _LOCAL_WORK_ROOT is None:
        _LOCAL_WORK_ROOT = tempfile.mkdtemp(prefix="teamsheet-")
    spark.conf.set("spark.checkpoint.dir", _LOCAL_WORK_ROOT)
    spark.sparkContext.setCheckpointDir(_LOCAL_WORK_ROOT)
    return _LOCAL_WORK_ROOT


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    return path

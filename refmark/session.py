"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Instants are rendered and local clocks derived under a UTC session zone, so
    results never depend on the machine that submits the job. Adaptive query
    execution stays on so joins can switch to broadcast and skewed partitions
    can be split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.conf.get("spark.master", "").startswith("local")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir``, which every executor
    must be able to reach. Only a local-mode session, whose one machine is the
    whole cluster, gets a scratch folder of its own when the setting is unset.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="refmark-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Remove an intermediate folder that the caller got from ``shared_dir`` in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

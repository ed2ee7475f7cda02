"""Session construction and the shared work folder.

Jobs that store tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read
from the session and only filled in with a local scratch folder when unset
(a laptop or a test run).  A cluster without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC calendar arithmetic, adaptive execution
#: (runtime coalescing, skew-join splitting, broadcast conversion).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(app_name: str = "tessera", master: str | None = None,
              shuffle_partitions: int | None = None,
              extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_work_root(spark)
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def ensure_work_root(spark: SparkSession) -> str:
    """Return the shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir``.  Only when it is unset (a laptop or a
    test run) a scratch folder is created for this application and
    registered as the checkpoint folder; the setting itself is left alone.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    if not root and not sc.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    if not root:
        app = sc.applicationId
        root = _LOCAL_ROOTS.get(app) or tempfile.mkdtemp(prefix="tessera-work-")
        _LOCAL_ROOTS[app] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the work root for one run of a job."""
    root = ensure_work_root(spark)
    return f"{root}/tessera-runs/{name}-{uuid.uuid4().hex[:12]}"

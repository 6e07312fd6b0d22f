"""Session helpers: building a session for command-line use and locating the work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "revlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs that write intermediate or final tables put them below this folder, which on a
    cluster must be shared storage visible to every executor.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"{WORK_DIR_CONF} is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the work root, e.g. ``work_path(spark, 'tables', 'raw_reviews')``."""
    return "/".join([work_root(spark), "revlens", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root that no earlier run used."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def python_workers_see_package(spark: SparkSession) -> None:
    """Let Spark's Python workers import this package from where the driver loads it.

    Arrow UDFs refer to functions of this package by module name. Where the package is
    installed on every executor this changes nothing; where it is only on the driver's
    path (a checkout run from another folder, local mode), the folder holding it is
    added to the Python path that Spark passes to its Python workers.
    """
    import os

    import revlens

    root = os.path.dirname(os.path.dirname(os.path.abspath(revlens.__file__)))
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in parts:
        env["PYTHONPATH"] = os.pathsep.join([*parts, root])

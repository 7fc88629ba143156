"""Session settings and shared storage locations for jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """All stored times are UTC instants; date functions must not depend on the host zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one uses a folder in its warehouse directory, which is registered as the checkpoint folder.
    On a cluster that could be a folder of one machine, so there the setting is needed.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` beneath the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketlake/{job}-{uuid.uuid4().hex[:12]}"


def ship_python_code() -> None:
    """Let Python workers run this package's functions without installing it on executors.

    Functions used in pandas UDFs are serialised with their code (by value) instead of by
    module reference.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["marketlake"])

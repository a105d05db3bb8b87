"""Session settings every envpulse job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that change results, not just speed: days are UTC days, and a JSON
# object with a repeated key keeps the last value, as Python's json module does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings envpulse needs to a (possibly shared) session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    Executors may be lost at any time, so intermediate tables and stores live
    in the checkpoint folder the cluster names.  Only a local-mode session
    without one (tests, a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; envpulse needs a shared folder "
                "on a cluster")
        root = tempfile.mkdtemp(prefix="envpulse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder below :func:`work_root`."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

"""Session helpers: the shared working folder and a default local session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's stored tables, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``). Jobs never fall back to a
    machine-local temporary folder; the setting must be present."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return f"{base.rstrip('/')}/snaptrail/{purpose}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "snaptrail", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )

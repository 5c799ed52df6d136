"""Spark session settings the jobs rely on, and the shared folder for materialized state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job assumes. Adaptive execution re-plans joins from measured sizes (so a
#: lookup side is broadcast only when it proves small at run time), splits skewed join
#: partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Materialized tables and checkpoints go there, never to a machine-local folder. The
    setting is read from the session. Only a local-mode session (one machine) without the
    setting gets a fresh folder of its own; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path and sc.master.startswith("local"):
        # Local mode runs on one machine, so a fresh folder there is the shared folder.
        path = tempfile.mkdtemp(prefix="encore-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")

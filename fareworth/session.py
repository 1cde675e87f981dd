"""Session settings, shared folders and the package on executors.

Jobs never pick a machine-local folder: anything that must outlive a task
(checkpoints, exports, saved models) goes under the shared folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# splits skewed partitions (one travel-agent account holds a tenth of all
# bookings); the session time zone only matters for time-zone-aware types.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the jobs expect on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None if none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    return None


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, for outputs of one run."""
    base = spark.conf.get("fareworth.output.dir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir or fareworth.output.dir"
        )
    return f"{base.rstrip('/')}/fareworth/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate result.

    With a shared checkpoint folder the rows are written there (a reliable
    checkpoint survives lost executors); otherwise they are persisted in
    memory and on disk, which Spark recomputes from lineage if a block is lost.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Steps that run Python on executors (Arrow batches, pandas UDFs) need the
    package there. It is zipped on the driver and handed to ``addPyFile``, the
    same mechanism as ``--py-files``: Spark copies the archive to every
    executor, which also covers clusters where the package is not installed.
    Only this archive is staged on the driver; no job data is written there.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="fareworth-pkg-")
    archive = os.path.join(folder, "fareworth.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

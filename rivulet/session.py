"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: UTC wall clock so that
# timestamps print as the instants they store, and adaptive execution so that
# shuffle partition counts, skewed joins and broadcast decisions are re-planned
# from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "rivulet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that land intermediate tables, streaming checkpoints or sink folders
    put them below this folder, so that every executor sees them and they
    survive the loss of any one machine. Only when the session names no such
    folder (a local test session) is a fresh local one created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    if not root:
        root = tempfile.mkdtemp(prefix="rivulet-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root, for one run of a job."""
    return f"{shared_root(spark)}/rivulet/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers.

    Python-backed operators (pandas UDFs, ``mapInPandas``, ``applyInPandas``,
    stateful stream functions) run library code on the workers. When the
    package was not installed there (``--py-files`` or an image), it is zipped
    once per application and added with ``addPyFile``, which distributes it
    through Spark's own file server.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rivulet-pyfiles-"), "rivulet.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))

"""Where jobs keep the tables they write.

Jobs write their outputs (panel, rejected keys, model state, loss history, ...)
under one storage root. On a cluster that root is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only a
local-mode session without that setting (a test or a laptop run) gets a fresh
private folder, registered as the session's checkpoint directory.

Spark gives every application a subfolder of its own there. Most tables stay in
it; what a later application continues from (models, training state, stream
checkpoints and their sinks) lies in the shared folder itself.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def storage_root(spark: SparkSession) -> str:
    """The shared folder all jobs of this session write under."""
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
            "for the tables the jobs write"
        )
    folder = tempfile.mkdtemp(prefix="panelwright-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The shared folder itself, which every application given it finds again."""
    own = storage_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or os.path.dirname(own)).rstrip("/")


def dataset_tag(source: str) -> str:
    """A short stable folder name for one source folder."""
    base = os.path.basename(os.path.normpath(source)) or "data"
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def source_version(spark: SparkSession, source: str, growing: bool = False) -> str:
    """A short name for the state of a source: it changes with any file's name,
    size or time. A ``growing`` source is known by its oldest file alone, so it
    keeps its name while files arrive and loses it when they are replaced. Only
    the file listing is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
             .select("modificationTime", F.xxhash64("path", "length", "modificationTime").alias("h")))
    if growing:
        total = files.agg(F.min(F.struct("modificationTime", "h"))["h"]).first()[0] or 0
    else:
        total = files.agg(F.sum(F.col("h").cast("decimal(38,0)"))).first()[0] or 0
    return f"{int(total) % 2**40:010x}"


def job_folder(spark: SparkSession, source: str, *parts: str, growing: bool = False,
               lasting: bool = False) -> str:
    """Folder for one job's output tables, keyed by the source it read and that
    source's present state, so a changed source never meets old results. A job
    that follows a ``growing`` source keeps its folder while files arrive. Other
    applications find a ``lasting`` folder again."""
    root = lasting_root(spark) if lasting else storage_root(spark)
    tag = f"{dataset_tag(source)}-{source_version(spark, source, growing)}"
    return "/".join([root, "panelwright", tag, *parts])


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs and grouped
    maps run library code there): zip it once per Spark application and add it
    with ``addPyFile``, which distributes it to every executor."""
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    out_dir = tempfile.mkdtemp(prefix="panelwright-pyfiles-")
    archive = os.path.join(out_dir, "panelwright.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _shipped.add(app)

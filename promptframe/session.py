"""Session helpers: a local session for tools and tests, and the shared work folder.

Jobs that cut lineage or keep stream state write under the folder named by the
session setting ``spark.checkpoint.dir`` (a shared file system on a cluster).
Without that setting a one-machine session gets a temporary folder, and a cluster
session gets an error.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Optional run label: jobs with a different label start from fresh state folders.
RUN_KEY = "promptframe.run"


def local_session(cores: int = 8, app: str = "promptframe") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    Where it is unset, a session on one machine gets a new temporary folder. On
    a cluster executors could not see such a folder, so there it is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a shared folder before running jobs "
                "that keep state or write tables"
            )
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="promptframe-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Raise this when saved tables or stream state change their form; older state is then left alone.
STATE_VERSION = 4


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the shared checkpoint folder.

    ``inputs`` are the job's table paths and whatever else decides its result, such
    as the model and its settings. The same job over the same inputs reuses its
    folder, so a rerun resumes from saved state instead of starting again.
    """
    run = spark.conf.get(RUN_KEY, None) or ""
    names = [f"v{STATE_VERSION}", run] + [os.path.abspath(p) if p.startswith((".", "/")) and "://" not in p else p for p in inputs]
    key = hashlib.sha1("\x00".join(names).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/promptframe/{job}/{key}"


def ship_package(spark: SparkSession | None = None) -> None:
    """Send this package to the executors' Python path once per context.

    Helpers that create Python UDFs call this, so executors can import the
    package even where it is not installed. With no session given, the active
    one is used; without an active session nothing is done.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None or getattr(spark.sparkContext, "_promptframe_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    fd, path = tempfile.mkstemp(prefix="promptframe-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(path)
    spark.sparkContext._promptframe_shipped = True


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used after model calls whose results are read more than once, so each call
    is made once per row instead of once per use.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)

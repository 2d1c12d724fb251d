"""Session settings and the shared work folder.

Jobs that write (stored tables, quarantine, checkpoints, exports) put each
run in a fresh folder under the cluster's shared ``spark.checkpoint.dir``.
The setting is read from the session; only a local-mode session that lacks
it gets a private temporary folder, so tests and laptops work while a
cluster never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The feed normalisers validate many fields in one generated stage, whose method
# exceeds the JVM's default size limit for JIT compilation; lifting that limit
# makes them about 2.4x faster (see the README).
JIT_HUGE_METHODS = "-XX:-DontCompileHugeMethods"

RECOMMENDED_CONF = {
    "spark.driver.extraJavaOptions": JIT_HUGE_METHODS,
    "spark.executor.extraJavaOptions": JIT_HUGE_METHODS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cityflow", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC session zone, AQE on, JIT for large generated code).

    ``conf`` entries override the recommended ones. JVM options take effect
    only when this call starts the JVM (or, for executors, on a cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A local-mode session without one gets a fresh private folder, registered as
    its checkpoint dir. On a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cityflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the work root."""
    return os.path.join(work_root(spark), "cityflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself, in whatever file system it lies."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

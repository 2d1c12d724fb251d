"""Shared fixtures: one local Spark session, and the test-data folders from ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers started by Spark import the package from the repository root too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, os.environ.get("PYTHONPATH", "")) if p)


def data_dir(name: str) -> str:
    """A scale folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="cityflow-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cityflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.extraJavaOptions", "-XX:-DontCompileHugeMethods")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new empty folder for one test's output."""
    return tempfile.mkdtemp(prefix="cityflow-run-")


def messages(spark, values, start="2026-03-01 10:00:00", step_seconds=10, seqs=None):
    """Message envelopes built from JSON texts: ``seq`` from 1 (or ``seqs``), ``ingest_ts`` every ``step_seconds``."""
    import datetime as dt

    t0 = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    rows = [
        (int(seqs[i]) if seqs else i + 1, t0 + dt.timedelta(seconds=step_seconds * i), v) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, "seq bigint, ingest_ts timestamp, value string")

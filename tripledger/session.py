"""Spark session helpers: building a session and locating the shared folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tripledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with adaptive execution and ANSI casts on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# The JVM never compiles longer methods, in bytes of bytecode, and interprets them instead.
COMPILED_METHOD_BYTES = 8000


@contextmanager
def compiled_conversions(spark: SparkSession) -> Iterator[None]:
    """Inside the block, a query that converts many columns runs as several short methods, not as one that is too long.

    Spark otherwise generates a single method for all columns, which the JVM interprets, several times slower.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), COMPILED_METHOD_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it.

    It need not be installed on machines that see the same folders; others get it with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, known]))


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder every executor can reach: below ``spark.checkpoint.dir``.

    The cluster names that folder; when it is unset and Spark runs in local
    mode, a fresh local folder is made and recorded as the checkpoint folder.
    On a cluster without it, this raises instead of guessing a local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="tripledger-")
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder below the shared folder for one job's outputs."""
    return shared_folder(spark, "tripledger", f"{purpose}-{uuid.uuid4().hex[:12]}")

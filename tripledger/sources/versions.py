"""Paths whose content can be replaced although nothing is ever deleted.

Each write of such a path adds a version below it. A small record beside the versions says which one is
current. Readers follow that record, so they see the earlier content until a new version is complete, and
a failed write changes nothing. One writer for each path is assumed; removing old versions is left to the operator.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.sources.warehouse import literal_rows, nothing_there, utc_now

_RECORD_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


def _record_path(path: str) -> str:
    return f"{path.rstrip('/')}/_current"


def _latest(spark: SparkSession, path: str) -> tuple[str | None, int]:
    try:
        record = spark.read.schema(_RECORD_SCHEMA).parquet(_record_path(path))
        latest = record.agg(F.max_by("version", F.struct("number", "recorded_at", "version")), F.max("number")).first()
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return None, 0
    return latest[0], latest[1] or 0


def new_version(path: str) -> str:
    """Where the next version of ``path`` is to be written; it keeps the path's extension."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    extension = name[name.rindex("."):] if "." in name else ""
    return f"{path.rstrip('/')}/{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}{extension}"


def make_current(spark: SparkSession, path: str, version: str) -> None:
    """Let readers of ``path`` see a version that is completely written, with a single-file append."""
    number = _latest(spark, path)[1] + 1
    literal_rows(spark, [(version.rsplit("/", 1)[-1], number, utc_now())], _RECORD_SCHEMA).write.mode(
        "append").parquet(_record_path(path))


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the path's current content; the path itself if no version was recorded."""
    version, _ = _latest(spark, path)
    return path if version is None else f"{path.rstrip('/')}/{version}"

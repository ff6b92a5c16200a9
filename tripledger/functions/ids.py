"""Identifiers: name-based run ids and unique row ids assigned at write time."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.session import scratch_folder

# Namespace of name-based run ids: the standard OID namespace of RFC 4122.
RUN_ID_NAMESPACE = uuid.NAMESPACE_OID


def run_uuid(name: Column, namespace: uuid.UUID = RUN_ID_NAMESPACE) -> Column:
    """Version-5 UUID of a name's UTF-8 bytes, as a lower-case canonical string.

    Equal to Python's ``uuid.uuid5(namespace, name)``; a NULL name gets a random
    version-4 UUID instead.  Computed on the JVM from SHA-1, so it can key any
    number of rows.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), name.cast("binary")))
    variant_nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.conv(((variant_nibble.bitwiseAND(3)).bitwiseOR(8)).cast("string"), 10, 16))
    canonical = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )
    return F.when(name.isNotNull(), canonical).otherwise(F.uuid())


def run_uuid_of(name: str | None, namespace: uuid.UUID = RUN_ID_NAMESPACE) -> str:
    """The same id for one run name on the Spark driver, for stamping audit events."""
    return str(uuid.uuid5(namespace, name)) if name else str(uuid.uuid4())


# Columns that carry a stored row's place until it has an id.
_FILE, _ROW, _OFFSET = "_rid_file", "_rid_row", "_rid_offset"
# One row per file is broadcast up to this many files; beyond it, rows and offsets meet in a shuffle join.
MAX_BROADCAST_FILES = 1_000_000


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` if every row comes from a known place in a Parquet file, else the rows written to such files.

    Filters and projections of a file scan keep the place. Rows of joins, unions, streams or memory
    have none and are written below the shared folder first.
    """
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
        return df
    except AnalysisException as error:
        if not str(error.getCondition()).startswith(("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND")):
            raise
    path = scratch_folder(df.sparkSession, "numbered-rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_offsets(stored: DataFrame, flags: dict[str, Column] | None = None) -> DataFrame:
    """Per file, the id offset of its rows and its count of each flagged subset; one row per file.

    The offset leaves room for every place up to the last row seen in each file before it by name.
    """
    flags = flags or {}
    places = stored.select(F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_ROW),
                           *[c.alias(n) for n, c in flags.items()])
    counts = places.groupBy(_FILE).agg((F.max(_ROW) + 1).alias(_ROW), *[F.count_if(F.col(n)).alias(n) for n in flags])
    earlier = Window.orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_FILE, F.coalesce(F.sum(_ROW).over(earlier), F.lit(0)).alias(_OFFSET), *flags)


def assign_ids(stored: DataFrame, offsets: DataFrame, name: str, dtype: str = "int") -> DataFrame:
    """Add ``name``: the offset of the row's file plus the row's place in it.

    ``stored`` may be a filter or projection of the rows that :func:`file_offsets` saw. An id depends only
    on where its row is stored, so it stays the same however the scan is split into tasks, also when executors
    come or go between the two passes. A file without an offset, or an id beyond ``dtype``, fails the job.
    """
    placed = stored.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_ROW))
    offsets = offsets.select(_FILE, _OFFSET)
    if len(stored.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    rid = F.when(F.col(_OFFSET).isNull(), F.raise_error(F.concat(F.lit(f"{name}: no rows were counted in "), _FILE))
                 .cast("long")).otherwise(F.col(_OFFSET) + F.col(_ROW))
    if dtype == "int":
        rid = F.when(rid <= 2**31 - 1, rid.cast("int")).otherwise(
            F.raise_error(F.lit(f"{name}: more rows than an int id can number")))
    return placed.join(offsets, _FILE, "left").withColumn(name, rid.cast(dtype)).drop(_FILE, _ROW, _OFFSET)


def with_row_ids(df: DataFrame, name: str, dtype: str = "int") -> DataFrame:
    """Append a column of distinct ids in no promised order.

    ``bigint`` ids number any count of rows in a single pass. For others, one pass finds the last row of each file
    and a second adds each row's place in its file, so no global sort or single-partition window touches the
    rows. Rows without a place in a file are written first (:func:`stored_rows`); their ids have no gaps.
    """
    if dtype == "bigint":
        return df.withColumn(name, F.monotonically_increasing_id())
    stored = stored_rows(df)
    return assign_ids(stored, file_offsets(stored), name, dtype)

"""Continuous silver split: arriving bronze trips go to clean trips, the quarantine, or neither.

Each micro-batch applies the same rule set as the batch silver build.  Ids
continue from the rows earlier batches committed, read from the batch ledger,
so they stay distinct across batches and are reproduced exactly when a batch
is replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger import schemas as S
from tripledger.functions.ids import with_row_ids
from tripledger.operators import silver as SV
from tripledger.sources.warehouse import utc_now
from tripledger.streaming.sinks import BatchTable


def _offset_ids(df: DataFrame, name: str, offset: int) -> DataFrame:
    return df.withColumn(name, (F.col(name).cast("long") + F.lit(offset)).cast("int"))


def start_silver_split(spark: SparkSession, bronze_source: str, clean_dir: str, issues_dir: str,
                       checkpoint_dir: str, period=None, files_per_batch: int = 64,
                       available_now: bool = True, updated_at: dt.datetime | None = None) -> StreamingQuery:
    """Start the split of a bronze trip stream (Parquet files in a folder)."""

    clean_out, issues_out = BatchTable(spark, clean_dir), BatchTable(spark, issues_dir)

    def split(batch: DataFrame, batch_id: int) -> None:
        stamp_at = updated_at or utc_now()
        # The batch is read twice (clean and quarantine); persisting it keeps both
        # reads on the same rows without a second scan of its files.
        batch = batch.persist()
        try:
            clean = SV.clean_trips(batch, period, stamp_at, with_ids=False)
            issues = SV.quarantine_trips(batch, period, stamp_at, with_ids=False)
            for df, out, id_col in ((clean, clean_out, "trip_id"), (issues, issues_out, "issue_id")):
                # A batch has no files of its own, so its rows are written before they are numbered from 0.
                rows = with_row_ids(df, id_col).select(id_col, *df.columns)
                out.write(_offset_ids(rows, id_col, out.rows_before(batch_id)), batch_id)
        finally:
            batch.unpersist()

    stream = (
        spark.readStream.schema(S.BRONZE_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(bronze_source)
    )
    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    return BatchTable(spark, clean_dir).read(S.CLEAN_TRIP_SCHEMA)


def read_issues(spark: SparkSession, issues_dir: str) -> DataFrame:
    return BatchTable(spark, issues_dir).read(S.ISSUE_SCHEMA)

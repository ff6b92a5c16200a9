"""Continuous bronze load: trip files arriving in a folder are converted and appended to bronze.

The stream's checkpoint records which files each micro-batch took, and each
batch's rows are committed once through the batch ledger, so a restart
neither skips nor repeats a file.  A file with the wrong column count stops the stream
before any of its rows are written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger import schemas as S
from tripledger.operators.silver import bronze_trips
from tripledger.streaming.sinks import BatchTable

DEFAULT_FILES_PER_BATCH = 64


def converted_files(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Bronze trips of a batch's files, each read with its own schema and bound by column position."""
    # One name per file of this batch, bounded by the files-per-batch limit.
    names = sorted(r[0] for r in batch.select(F.input_file_name()).distinct().collect())
    frames = [bronze_trips(spark.read.parquet(name)) for name in names]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], S.BRONZE_TRIP_SCHEMA)


def start_bronze_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str,
                        files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has arrived and stops."""
    out = BatchTable(spark, bronze_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        out.write(converted_files(spark, batch), batch_id)

    stream = (
        spark.readStream.schema(S.RAW_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bronze trips written by the stream."""
    return BatchTable(spark, bronze_dir).read(S.BRONZE_TRIP_SCHEMA)

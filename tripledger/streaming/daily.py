"""Continuous daily mart: per-date state updated by arriving clean trips, late rows included.

The streaming aggregation keeps, per pickup date, the trip count, exact sums
and non-NULL counts, and the sets of pickup and dropoff zones (bounded by the
zone dimension).  No watermark drops late rows; the state holds one row per
date.  After every micro-batch the whole mart is derived from the state,
means rounded once, and published as a new version of the gold table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripledger import schemas as S
from tripledger.functions.numeric import exact_mean
from tripledger.sources.warehouse import Warehouse, utc_now


def daily_state(clean: DataFrame) -> DataFrame:
    """Per-date running state of the daily mart."""
    return clean.groupBy(F.col("pickup_date").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fare_sum"), F.count("fare_amount").alias("fare_n"),
        F.sum("trip_distance").alias("dist_sum"), F.count("trip_distance").alias("dist_n"),
        F.sum("trip_duration_minutes").alias("dur_sum"), F.count("trip_duration_minutes").alias("dur_n"),
        F.collect_set("pulocation_id").alias("pickup_zones"),
        F.collect_set("dolocation_id").alias("dropoff_zones"),
    )


def mart_from_state(state: DataFrame, updated_at=None) -> DataFrame:
    """The daily mart rows from the state: exact means rounded once, distinct zone counts."""
    return state.select(
        "summary_date",
        F.col("total_trips").cast("long").alias("total_trips"),
        F.col("revenue").cast(S.REVENUE).alias("total_revenue"),
        exact_mean(F.col("fare_sum"), F.col("fare_n")).alias("avg_fare"),
        exact_mean(F.col("dist_sum"), F.col("dist_n")).alias("avg_trip_distance"),
        exact_mean(F.col("dur_sum"), F.col("dur_n")).alias("avg_duration_min"),
        F.size("pickup_zones").cast("long").alias("unique_pickup_zones"),
        F.size("dropoff_zones").cast("long").alias("unique_dropoff_zones"),
        F.lit(str(updated_at or utc_now())).cast("timestamp_ntz").alias("updated_at"),
    )


def start_daily_summary(spark: SparkSession, clean_source: str, warehouse: Warehouse, checkpoint_dir: str,
                        files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``gold.daily_trip_summary`` from a stream of clean trip files."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.publish({S.DAILY_MART.name: mart_from_state(batch)}, tag=f"stream-{batch_id}")

    stream = (
        spark.readStream.schema(S.CLEAN_TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(clean_source)
    )
    writer = (
        daily_state(stream).writeStream.outputMode("complete")
        .foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()

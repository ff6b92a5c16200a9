"""Streaming jobs on small files built here: replays, restarts and a malformed arrival."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tripledger import schemas as S
from tripledger.operators import marts as M
from tripledger.operators import silver as SV
from tripledger.session import scratch_folder
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import daily, ingest
from tripledger.streaming.sinks import BatchTable


def raw(spark, n, day=5, extra_column=False):
    # Made-up delivered trips for the test; the extra column makes a malformed file.
    rows = [(1, dt.datetime(2026, 1, day, 8, i % 60), dt.datetime(2026, 1, day, 9, i % 60), 1.0, 2.0, 1.0, b"N",
             1 + i % 3, 2, 1, 10.0, 0.0, 0.5, 1.0, 0.0, 1.0, 14.0, 2.5, None, 0.0) for i in range(n)]
    df = spark.createDataFrame(rows, S.RAW_TRIP_SCHEMA)
    return df.withColumn("surplus", F.lit(1)) if extra_column else df


def test_batch_table_replay_supersedes(spark):
    table = BatchTable(spark, scratch_folder(spark, "test-batches"))
    first = spark.createDataFrame([(1,), (2,)], "x int")
    table.write(first, 0)
    table.write(spark.createDataFrame([(3,)], "x int"), 1)
    assert table.rows_before(2) == 3
    # Batch 1 replayed after a restart: its new attempt replaces the old one.
    table.write(spark.createDataFrame([(3,), (4,)], "x int"), 1)
    assert sorted(r["x"] for r in table.read(first.schema).collect()) == [1, 2, 3, 4]
    assert table.rows_before(2) == 4


def test_ingest_restarts_without_repeats(spark):
    base = scratch_folder(spark, "test-ingest")
    landing, bronze, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/checkpoint"
    raw(spark, 5).coalesce(1).write.parquet(landing, mode="append")
    ingest.start_bronze_ingest(spark, landing, bronze, ckpt).awaitTermination()
    ingest.start_bronze_ingest(spark, landing, bronze, ckpt).awaitTermination()
    assert ingest.read_bronze(spark, bronze).count() == 5
    raw(spark, 3, day=6).coalesce(1).write.parquet(landing, mode="append")
    ingest.start_bronze_ingest(spark, landing, bronze, ckpt).awaitTermination()
    expected = SV.bronze_trips(raw(spark, 5).unionByName(raw(spark, 3, day=6)))
    assert as_multiset(ingest.read_bronze(spark, bronze).collect()) == as_multiset(expected.collect())


def test_ingest_binds_by_position(spark):
    base = scratch_folder(spark, "test-ingest-names")
    renamed = raw(spark, 6).toDF(*[f"c{i}" for i in range(len(S.RAW_TRIP_SCHEMA))]).withColumn("c7", F.col("c7").cast("long"))
    renamed.coalesce(1).write.parquet(f"{base}/landing")
    ingest.start_bronze_ingest(spark, f"{base}/landing", f"{base}/bronze", f"{base}/checkpoint").awaitTermination()
    got = ingest.read_bronze(spark, f"{base}/bronze")
    assert as_multiset(got.collect()) == as_multiset(SV.bronze_trips(raw(spark, 6)).collect())


def test_ingest_rejects_wrong_column_count(spark):
    base = scratch_folder(spark, "test-ingest-bad")
    landing, bronze, ckpt = f"{base}/landing", f"{base}/bronze", f"{base}/checkpoint"
    raw(spark, 2, extra_column=True).coalesce(1).write.parquet(landing)
    with pytest.raises(StreamingQueryException, match="expected 20 columns"):
        ingest.start_bronze_ingest(spark, landing, bronze, ckpt).awaitTermination()
    assert ingest.read_bronze(spark, bronze).count() == 0


def test_daily_stream_takes_late_rows(spark):
    base = scratch_folder(spark, "test-daily")
    landing, ckpt = f"{base}/landing", f"{base}/checkpoint"
    wh = Warehouse(spark, f"{base}/warehouse")
    pieces = [raw(spark, 4, day=7), raw(spark, 3, day=8), raw(spark, 2, day=7)]
    for piece in pieces:
        SV.clean_trips(SV.bronze_trips(piece)).coalesce(1).write.parquet(landing, mode="append")
        daily.start_daily_summary(spark, landing, wh, ckpt).awaitTermination()
    everything = SV.clean_trips(SV.bronze_trips(pieces[0].unionByName(pieces[1]).unionByName(pieces[2])))
    got = Warehouse(spark, wh.root).read(S.DAILY_MART.name).drop("updated_at")
    assert as_multiset(got.collect()) == as_multiset(M.daily_trip_summary(everything).drop("updated_at").collect())
    assert {r["summary_date"]: r["total_trips"] for r in got.collect()} == {
        dt.date(2026, 1, 7): 6, dt.date(2026, 1, 8): 3}

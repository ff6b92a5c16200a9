"""Row ids stay complete and distinct when the tasks of a scan change between counting and writing."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.functions import ids
from tripledger.operators import silver as SV
from tripledger.operators.staging import fill_unknown, snake_case_columns
from tripledger.plans import layers
from tripledger.sources.warehouse import Warehouse

SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture
def scan_tasks(spark):
    """Set how many tasks a scan gets, as a cluster does that gains or loses executors."""
    yield lambda n: spark.conf.set(SPLITS, n)
    spark.conf.unset(SPLITS)


@pytest.fixture(scope="module")
def stored_numbers(spark, tmp_path_factory):
    """Rows in three files with several row groups each."""
    path = str(tmp_path_factory.mktemp("numbers"))
    spark.range(0, 60_000, 1, 3).withColumn("pad", F.sha2(F.col("id").cast("string"), 256)).write.option(
        "parquet.block.size", 64 << 10).mode("append").parquet(path)
    return path


@pytest.mark.parametrize("counting,writing", [(1, 12), (12, 1), (4, 12), (12, 4)])
def test_ids_do_not_follow_the_split(spark, scan_tasks, stored_numbers, tmp_path, counting, writing):
    scan_tasks(counting)
    rows = spark.read.parquet(stored_numbers)
    offsets = ids.file_offsets(rows).cache()
    offsets.count()
    scan_tasks(writing)
    rows = spark.read.parquet(stored_numbers)
    ids.assign_ids(rows.where("id % 3 = 0"), offsets, "rid").write.parquet(str(tmp_path / "out"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == out.select("rid").distinct().count() == 20_000
    assert out.select("id").distinct().count() == 20_000
    offsets.unpersist()


@pytest.mark.parametrize("counting,writing", [(4, 12), (12, 4)])
def test_silver_keeps_every_trip(spark, scan_tasks, sf0001, monkeypatch, counting, writing):
    warehouse = Warehouse.scratch(spark, "test-ids")
    scan_tasks(counting)
    zones = fill_unknown(snake_case_columns(spark.read.parquet(f"{sf0001}/taxi_zones.parquet")))
    layers.load_bronze(warehouse, zones, spark.read.parquet(f"{sf0001}/taxi_trips.parquet").repartition(3))
    split = SV.split_silver

    def split_then_resize(*args):
        clean, issues, counts = split(*args)
        counts.cache().count()
        scan_tasks(writing)
        return clean, issues, counts

    monkeypatch.setattr(SV, "split_silver", split_then_resize)
    written = layers.build_silver(warehouse)
    bronze = warehouse.read(S.BRONZE_TRIPS.name)
    for table, key, rows in ((S.CLEAN_TRIPS.name, "trip_id", SV.valid_trips(bronze)),
                             (S.QUALITY_ISSUES.name, "issue_id", SV.rejected_trips(bronze))):
        assert written[table] == rows.count() == warehouse.read(table).select(key).distinct().count() > 0


def test_filtered_rows_and_rows_without_a_file_get_distinct_ids(spark, stored_numbers):
    stored = spark.read.parquet(stored_numbers)
    for rows in (stored.where("id % 20000 > 19000"), stored.unionByName(stored), spark.range(50),
                 stored.limit(0), stored.groupBy("id").count()):
        out = ids.with_row_ids(rows, "rid")
        assert out.count() == out.select("rid").distinct().count() == rows.count()
        assert dict(out.dtypes)["rid"] == "int"


def test_an_uncounted_file_fails_the_job(spark, stored_numbers):
    rows = spark.read.parquet(stored_numbers)
    missing = ids.file_offsets(rows).where("_rid_offset > 0")
    with pytest.raises(PySparkException, match="no rows were counted"):
        ids.assign_ids(rows, missing, "rid").collect()


def test_silver_fails_when_rows_are_missing(spark):
    with pytest.raises(layers.ConstraintViolation, match="4 rows written, but 5 expected"):
        layers.all_rows_written({"t": spark.range(4)}, {"t": 5})

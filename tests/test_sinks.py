"""Sinks replace what their path held, and only once the new content is complete."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import as_multiset
from tripledger.plans import layers
from tripledger.session import COMPILED_METHOD_BYTES, compiled_conversions
from tripledger.sources import files
from tripledger.sources.versions import current_version


@pytest.mark.parametrize("sink,name", [(files.parquet_sink, "rows.parquet"), (files.csv_sink, "rows.csv")])
def test_second_write_replaces_the_first(spark, tmp_path, sink, name):
    path = str(tmp_path / name)
    for rows in ([(1, "a, \"b\""), (1, "a, \"b\""), (2, " ü ")], [(3, "c")], [(3, "c")]):
        out = sink(spark.createDataFrame(rows, "id int, name string"), path)
        assert as_multiset(out.collect()) == as_multiset(rows)
    broken = spark.range(3).select(F.when(F.col("id") < 2, 1).otherwise(F.raise_error(F.lit("made up"))).alias("id"))
    with pytest.raises(PySparkException):
        sink(broken, path)
    reader = files.csv_scan if name.endswith("csv") else files.parquet_scan
    assert [r[1] for r in reader(spark, current_version(spark, path)).collect()] == ["c"]


def test_other_extensions_are_rejected(spark, tmp_path):
    with pytest.raises(files.UnsupportedFormat):
        files.replace_frame(spark.range(1), str(tmp_path / "rows.json"))


def test_staging_replaces_earlier_files(spark, sf0001, tmp_path):
    zones, trips, staging = f"{sf0001}/taxi_zones.parquet", str(tmp_path / "few.parquet"), str(tmp_path / "staging")
    delivered = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    delivered.limit(5).write.parquet(trips)
    layers.stage_sources(spark, zones, f"{sf0001}/taxi_trips.parquet", staging)
    staged, _ = layers.stage_sources(spark, zones, trips, staging)
    assert layers.StagedSources.current(spark, staging) == staged
    assert spark.read.parquet(staged.trips).count() == 5
    with pytest.raises(PySparkException):
        layers.stage_sources(spark, zones, str(tmp_path / "absent.parquet"), staging)
    assert layers.StagedSources.current(spark, staging) == staged


def test_delimited_text_with_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a\nb"), (2, None)], "id int, note string")
    with pytest.raises(PySparkException, match="line break"):
        files.delimited_export(rows, str(tmp_path / "plain"))
    files.delimited_export(rows, str(tmp_path / "broken"), line_breaks=True)
    back = files.delimited_read(spark, str(tmp_path / "broken"), rows.schema, line_breaks=True)
    assert as_multiset(back.collect()) == as_multiset(rows.collect())


def test_wide_conversions_run_as_short_methods_and_the_session_keeps_its_setting(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ZeroDivisionError), compiled_conversions(spark):
        assert int(spark.conf.get(name)) <= COMPILED_METHOD_BYTES
        1 / 0
    assert spark.conf.get(name) == before

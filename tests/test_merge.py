"""Merging revised zones, refilling a table, and text that is too wide for its column."""

from __future__ import annotations

import datetime as dt

import pytest

from tripledger import schemas as S
from tripledger.operators import quality as Q
from tripledger.operators.merge import RepeatedSourceKey, upsert
from tripledger.sources.warehouse import Warehouse

OLD, NEW = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
ZONES = "location_id int, borough string, zone string"


def test_upsert_takes_source_values_and_stamps_them(spark):
    target = spark.createDataFrame([(1, "A", "a", OLD), (2, "B", "b", OLD)], f"{ZONES}, updated_at timestamp_ntz")
    source = spark.createDataFrame([(2, None, "c"), (3, "C", "d")], ZONES)
    out = upsert(target, source, ["location_id"], ["borough", "zone"], NEW)
    assert sorted(map(tuple, out.collect())) == [(1, "A", "a", OLD), (2, None, "c", NEW), (3, "C", "d", NEW)]
    with pytest.raises(RepeatedSourceKey):
        upsert(target, source.union(source), ["location_id"], ["borough", "zone"], NEW)


def test_refilling_a_table_leaves_no_duplicates(spark):
    warehouse = Warehouse.scratch(spark, "test-refresh")
    for rows in (3, 3, 2):
        warehouse.publish({"gold.numbers": spark.range(rows)})
        assert warehouse.read("gold.numbers").count() == rows


def test_wide_text_is_counted(spark):
    width = S.SILVER_ZONES.widths["zone"]
    rows = [(i, "B", "é" * n, "S", OLD) for i, n in enumerate((width, width + 1, width + 9))]
    zones = spark.createDataFrame(rows, S.SILVER_ZONE_SCHEMA)
    found = {r["column_name"]: r["violations"] for r in Q.constraint_width({S.SILVER_ZONES.name: zones}).collect()}
    assert found["zone"] == 2 and sum(found.values()) == 2

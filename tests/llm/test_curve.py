"""The curve visits every cell in steps of one, and shards cut it into even, narrow runs."""

import numpy as np
import pytest

from tripledger.llm.curve import curve_shards, hilbert_index


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_gapless_and_narrow(spark):
    rows = [(i, None if i == 5 else "aab"[i % 3], (i * 37) % 101) for i in range(1003)] + [(7, "a", None)] * 3
    frame = spark.createDataFrame(rows, "id long, kind string, number int").selectExpr("*", "1 as shard", "2 as slot")
    placed = curve_shards(frame, "id", ["kind", "number"], 8).toPandas()
    counts = placed.groupby("shard").size()
    assert len(placed) == len(rows) and len(counts) == 8 and counts.max() - counts.min() <= 1
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    spread = placed.groupby("shard")["number"].agg(lambda s: s.max() - s.min())
    assert spread.mean() < 70


def test_few_rows_and_none(spark):
    empty = spark.createDataFrame([], "id long, kind string")
    assert curve_shards(empty, "id", ["kind"], 4).collect() == []
    one = spark.createDataFrame([(1, None)], "id long, kind string")
    assert [(r.shard, r.slot) for r in curve_shards(one, "id", ["kind"], 4).collect()] == [(0, 0)]


def test_texts_with_a_long_common_start_are_told_apart(spark):
    rows = [(i, f"https://example.org/part/{i % 8}") for i in range(800)]
    placed = curve_shards(spark.createDataFrame(rows, "id long, source string"), "id", ["source"], 8).toPandas()
    assert (placed.groupby("shard")["source"].nunique() == 1).all()

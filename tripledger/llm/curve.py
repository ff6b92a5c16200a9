"""Sharding along a Hilbert curve: documents with similar metadata meet in few files.

Several metadata columns are quantised to equal-frequency cells. The cells' order on a Hilbert curve keeps
neighbours in every dimension close, so runs cut from that order have narrow ranges in all columns and
a filter on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.tables import written

BITS = 6
ROW_BITS = 33  # of monotonically_increasing_id(): the row's place in its partition


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (one column per dimension, ``bits`` bits each).

    From the highest bit down, the curve's turn in the part just entered is undone on the lower bits;
    Gray decoding and interleaving the bits then give the index.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        lower = bit - 1
        for d in range(dims):
            inside = (x[d] & bit) != 0
            swap = np.where(inside, 0, (x[0] ^ x[d]) & lower)
            x[0] = np.where(inside, x[0] ^ lower, x[0] ^ swap)
            if d:
                x[d] ^= swap
        bit >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turn = np.zeros(x.shape[1], np.int64)
    bit = top
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    index = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> b) & 1)
    return index


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def as_ordered(df: DataFrame, column: str) -> Column:
    """A number, or a text of any length, in the column's own order. NULL comes first."""
    if _is_text(df, column):
        return F.coalesce(F.concat(F.lit("="), column), F.lit(""))
    return F.coalesce(F.col(column).cast("double"), F.lit(float("-inf")))


def _starts(run: DataFrame, rows: Column) -> DataFrame:
    """For each partition of a sorted table with _place: the rows in earlier ones (_start) and in all (_total)."""
    # One row per partition of the sort, whatever the number of documents.
    sizes = run.groupBy(F.shiftright("_place", ROW_BITS).alias("_partition")).agg(rows.alias("_rows"))
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_partition", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                        F.sum("_rows").over(Window.partitionBy()).alias("_total"))


def _text_cuts(df: DataFrame, value: Column) -> np.ndarray:
    """The texts at which each equal share of the rows ends; a text with several shares comes as often."""
    values = df.groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    values = values.repartitionByRange("value").sortWithinPartitions("value")
    values = written(values.withColumn("_place", F.monotonically_increasing_id()), "values")
    so_far = Window.partitionBy("_partition").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    reached = values.withColumn("_partition", F.shiftright("_place", ROW_BITS)).join(
        _starts(values, F.sum("n")), "_partition").withColumn("_end", F.col("_start") + F.sum("n").over(so_far))
    shares = F.expr(f"(_end * {1 << BITS}) div _total - ((_end - n) * {1 << BITS}) div _total")
    cuts = sorted((r["value"], r["shares"]) for r in reached.select("value", shares.alias("shares")).where("shares > 0").collect())
    return np.repeat(np.array([v for v, _ in cuts], object), [n for _, n in cuts])[:(1 << BITS) - 1]


def curve_shards(df: DataFrame, id_column: str, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Order rows along the curve over ``dimensions`` and cut the order into runs of equal row counts.

    Returns the columns of ``df`` with curve (the index), shard (from 0; row counts are at most one apart)
    and slot (place in the shard, gapless from 0); columns with these names are replaced. Rows in one cell are
    ordered by id, so a cell with any share of the rows is split over partitions and shards.
    """
    df = df.drop("curve", "shard", "slot", "_place")
    values = [as_ordered(df, c) for c in dimensions]
    marks = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    numbers = [F.percentile_approx(v, marks).alias(c) for c, v in zip(dimensions, values) if not _is_text(df, c)]
    limits = df.agg(*numbers).first() if numbers else {}
    cuts = [_text_cuts(df, v) if _is_text(df, c) else np.array(limits[c] or []) for c, v in zip(dimensions, values)]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(cut, c.to_numpy(cut.dtype)) for cut, c in zip(cuts, columns)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1)))

    run = df.withColumn("curve", place(*values))
    run = run.repartitionByRange("curve", id_column).sortWithinPartitions("curve", id_column)
    run = written(run.withColumn("_place", F.monotonically_increasing_id()), "curve")
    partition = F.shiftright("_place", ROW_BITS)
    at = F.col("_start") + F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    cut = run.withColumn("_partition", partition).join(_starts(run, F.count("*")), "_partition").withColumn("_at", at)
    cut = cut.withColumn("shard", F.expr(f"cast((_at * {shards}) div _total as int)"))
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return cut.withColumn("slot", F.col("_at") - first).select(*df.columns, "curve", "shard", "slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write placed rows with one folder per shard, in slot order, so that files have narrow column ranges."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)

"""Staging operators: delivered column names to snake case, zone gaps to ``Unknown``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.functions.text import MISSING_VALUE_TOKENS, snake_case, snake_case_names

UNKNOWN = "Unknown"
# Zone lookup columns whose gaps are filled, by their snake-case names.
FILLED_ZONE_COLUMNS = ("borough", "zone", "service_zone")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; fails when two names would collide."""
    return df.toDF(*snake_case_names(df.columns))


def column_name_map(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position from 1, delivered name, staged name) for every column."""
    targets = snake_case_names(df.columns)
    return [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(df.columns, targets))]


def fill_unknown(df: DataFrame, tokens: tuple[str, ...] = MISSING_VALUE_TOKENS) -> DataFrame:
    """NULL or a whole missing-value token becomes ``Unknown`` in borough, zone and service zone.

    Columns are matched by their snake-case name, so delivered and staged
    names both work; absent columns are skipped.  Other values, blank-padded or
    upper-case ones included, are kept as they are.
    """
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        if snake_case(name) in FILLED_ZONE_COLUMNS:
            c = F.when(c.isNull() | c.isin(list(tokens)), F.lit(UNKNOWN)).otherwise(c).alias(name)
        cols.append(c)
    return df.select(*cols)

"""Data-quality checks and declared-constraint checks, each a small result table.

A check is computed on the executors as one aggregation per table; only its
one-row-per-check result reaches the Spark driver.  ``violations`` counts
offending rows (or repeated keys) and ``passed`` is ``violations = 0``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger import schemas as S
from tripledger.operators.audit import STATUSES
from tripledger.operators.joins import bounded_broadcast
from tripledger.operators.marts import DEFAULT_MIN_ROUTE_TRIPS

CHECK_COLUMNS = ("check_name", "table_name", "violations", "passed")
# Largest absolute value a decimal(10,2) column holds is just below 10^8.
DECIMAL_10_2_LIMIT = 10**8


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _passed(violations: Column) -> Column:
    return (violations == 0).alias("passed")


def table_checks(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """Several checks of one table in a single aggregation, one output row per check."""
    names = list(checks)
    agg = df.agg(*[c.cast("long").alias(f"_c{i}") for i, c in enumerate(checks.values())])
    rows = F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").alias("violations"))
        for i, n in enumerate(names)
    ])
    return agg.select(F.inline(rows)).select(
        "check_name", F.lit(table_name).alias("table_name"), "violations", _passed(F.col("violations"))
    )


def empty_violation() -> Column:
    """1 when a table has no row, else 0."""
    return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values occurring more than once, with their occurrences; NULL keys are not listed."""
    key = list(key)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (
        df.filter(present).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def duplicate_key_check(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """``duplicate_keys`` check: the number of repeated key values, not the surplus rows."""
    n = repeated_keys(df, key).agg(F.count(F.lit(1)).cast("long").alias("violations"))
    return n.select(F.lit("duplicate_keys").alias("check_name"), F.lit(table_name).alias("table_name"),
                    "violations", _passed(F.col("violations")))


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: its row count and whether it has a row."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", (F.col("rows") > 0).alias("passed"))
        for name, df in tables.items()
    ])


def null_timestamp_violations() -> Column:
    return F.count_if(F.col("tpep_pickup_datetime").isNull() | F.col("tpep_dropoff_datetime").isNull())


def check_null_timestamps(bronze: DataFrame, table_name: str = S.BRONZE_TRIPS.name) -> DataFrame:
    """Rows lacking a pickup or dropoff time (a row lacking both counts once)."""
    return bronze.agg(null_timestamp_violations().cast("long").alias("violations")).select(
        F.lit(table_name).alias("table_name"), "violations", _passed(F.col("violations")))


def check_non_negative(trips: DataFrame, table_name: str = S.BRONZE_TRIPS.name) -> DataFrame:
    """Negative totals, negative distances, and rows with either; NULL passes."""
    neg_total = F.col("total_amount") < 0
    neg_dist = F.col("trip_distance") < 0
    out = trips.agg(
        F.count_if(neg_total).cast("long").alias("negative_total"),
        F.count_if(neg_dist).cast("long").alias("negative_distance"),
        F.count_if(neg_total | neg_dist).cast("long").alias("either_negative"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"), "negative_total", "negative_distance", "either_negative",
        ((F.col("negative_total") == 0) & (F.col("negative_distance") == 0)
         & (F.col("either_negative") == 0)).alias("passed"),
    )


def percentage_violations() -> Column:
    return F.count_if((F.col("percentage_of_total") < 0) | (F.col("percentage_of_total") > 100))


def check_percentage_range(payment: DataFrame, table_name: str = S.PAYMENT_MART.name) -> DataFrame:
    """Payment rows whose share lies outside 0 to 100; NULL passes."""
    return payment.agg(percentage_violations().cast("long").alias("violations")).select(
        F.lit(table_name).alias("table_name"), "violations", _passed(F.col("violations")))


def check_route_support(routes: DataFrame, min_trips: int = DEFAULT_MIN_ROUTE_TRIPS,
                        table_name: str = S.ROUTE_MART.name) -> DataFrame:
    """Routes with fewer than ``min_trips`` trips; NULL counts pass."""
    return routes.agg(F.count_if(F.col("trip_count") < min_trips).cast("long").alias("violations")).select(
        F.lit(table_name).alias("table_name"), F.lit(min_trips).cast("int").alias("min_trips"),
        "violations", _passed(F.col("violations")))


def constraint_primary_key(tables: Mapping[str, DataFrame],
                           keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per keyed table, read once: repeated key values and rows with a NULL key."""
    frames = []
    for name, df in tables.items():
        key = list((keys or {}).get(name) or S.TABLES[name].key)
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        values = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        frames.append(values.agg(
            F.count_if(~any_null & (F.col("_rows") > 1)).cast("long").alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(any_null, F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                 "duplicate_keys", "null_keys"))
    return _union(frames)


def _column_rows(df: DataFrame, table_name: str, counts: Mapping[str, Column]) -> DataFrame:
    names = list(counts)
    agg = df.agg(*[c.cast("long").alias(f"_c{i}") for i, c in enumerate(counts.values())])
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_c{i}").alias("violations"))
        for i, n in enumerate(names)
    ])
    return agg.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", "violations", _passed(F.col("violations")))


def constraint_not_null(tables: Mapping[str, DataFrame],
                        required: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per required column: rows where it is NULL."""
    return _union([
        _column_rows(df, name, {c: F.count_if(F.col(c).isNull())
                                for c in ((required or {}).get(name) or S.TABLES[name].required)})
        for name, df in tables.items()
    ])


def constraint_foreign_key(dimension: DataFrame, references: Sequence[tuple[str, DataFrame, Sequence[str]]],
                           key: str = "location_id") -> DataFrame:
    """Per referencing column: non-NULL values missing from the dimension's key.

    Each table is scanned once: its referencing columns are unpivoted and
    anti-joined with the broadcast dimension keys, so the fact is never shuffled.
    """
    keys = bounded_broadcast(dimension.select(F.col(key).alias("_ref")).distinct())
    frames = []
    for table_name, df, columns in references:
        values = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("_ref")) for c in columns
        ]))).filter(F.col("_ref").isNotNull())
        orphans = values.join(keys, "_ref", "left_anti").groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"))
        names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
        frames.append(names.join(orphans, "column_name", "left").select(
            F.lit(table_name).alias("table_name"), "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations"),
        ).withColumn("passed", F.col("violations") == 0))
    return _union(frames)


def trip_value_rules(pickup_col: str = "tpep_pickup_datetime") -> list[tuple[str, Column]]:
    """Declared value rules of trips as (rule text, predicate); FALSE breaks the rule."""
    return [
        ("passenger_count > 0", F.col("passenger_count") > 0),
        ("trip_distance >= 0", F.col("trip_distance") >= 0),
        ("fare_amount >= 0", F.col("fare_amount") >= 0),
        ("total_amount >= 0", F.col("total_amount") >= 0),
        ("pickup_hour 0-23", F.hour(F.col(pickup_col)).between(0, 23)),
    ]


def audit_value_rules() -> list[tuple[str, Column]]:
    """Declared value rules of the audit table."""
    return [
        ("rows_affected >= 0", F.col("rows_affected") >= 0),
        ("status in STARTED, SUCCESS, FAILED", F.col("status").isin(list(STATUSES))),
    ]


def constraint_check(trips: DataFrame, audit: DataFrame, trips_name: str = S.CLEAN_TRIPS.name,
                     pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Per declared value rule: rows where it is FALSE (NULL passes)."""
    return _union([
        table_checks(trips, trips_name, {n: F.count_if(~r) for n, r in trip_value_rules(pickup_col)}),
        table_checks(audit, S.AUDIT_TABLE.name, {n: F.count_if(~r) for n, r in audit_value_rules()}),
    ])


def constraint_width(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked column: text longer than its declared width (characters, trailing blanks
    count) or numbers beyond decimal(10,2)."""
    frames = []
    for name, df in tables.items():
        spec = S.TABLES[name]
        counts = {c: F.count_if(F.length(F.col(c)) > n) for c, n in spec.widths.items()}
        for field in spec.schema.fields:
            if field.dataType == S.MONEY and field.name in df.columns:
                counts[field.name] = F.count_if(F.abs(F.round(F.col(field.name), 2)) >= DECIMAL_10_2_LIMIT)
        frames.append(_column_rows(df, name, counts))
    return _union(frames)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("total_rows")).select(
            F.lit(name).alias("table_name"), "total_rows")
        for name, df in tables.items()
    ])


def layer_row_total(bronze: DataFrame, clean: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per layer as audited: bronze trips, clean trips, and the sum over the marts."""
    gold = _union([m.agg(F.count(F.lit(1)).alias("n")) for m in marts.values()]).agg(
        F.sum("n").cast("long").alias("rows"))
    return _union([
        bronze.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("bronze").alias("layer"), "rows"),
        clean.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit("silver").alias("layer"), "rows"),
        gold.select(F.lit("gold").alias("layer"), "rows"),
    ])

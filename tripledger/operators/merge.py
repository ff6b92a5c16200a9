"""Keyed merge (upsert) of a source into a target table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.operators.quality import repeated_keys
from tripledger.operators.silver import stamp


class RepeatedSourceKey(ValueError):
    """The merge source holds a key more than once."""


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str], columns: Sequence[str],
           updated_at: dt.datetime | None = None, stamp_column: str = "updated_at") -> DataFrame:
    """Insert new keys and overwrite ``columns`` of matched keys, stamping what the source touched.

    A matched key takes the source values even when they are NULL or equal
    to the old ones; keys only in the target keep their values and stamp.
    A key repeated in the source raises before anything is produced.  Both
    sides are shuffled once by key (a full outer join).
    """
    key = list(key)
    if repeated_keys(source, key).limit(1).count() > 0:
        raise RepeatedSourceKey(f"merge source repeats a value of key {key}")
    src = source.select(*key, *columns).withColumn("_from_source", F.lit(True))
    tgt = target.select(*key, *columns, stamp_column)
    joined = tgt.alias("t").join(src.alias("s"), key, "full")
    hit = F.col("s._from_source").isNotNull()
    return joined.select(
        *key,
        *[F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns],
        F.when(hit, stamp(updated_at)).otherwise(F.col(f"t.{stamp_column}")).alias(stamp_column),
    )

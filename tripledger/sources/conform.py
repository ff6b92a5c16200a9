"""Bind delivered frames to declared schemas: positional names, exact casts, byte decoding."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.numeric import (
    decimal_exact,
    decimal_from_float,
    integer_exact,
    integer_from_float,
)
from tripledger.functions.text import decode_utf8


class SchemaMismatch(ValueError):
    """A frame does not have the column count of the schema it is bound to."""


_FLOATS = (T.FloatType, T.DoubleType)


def convert(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Convert one column to a declared type, failing on values the type cannot hold."""
    if isinstance(target, T.IntegerType):
        if isinstance(source, _FLOATS):
            return integer_from_float(c, name)
        return integer_exact(c, name)
    if isinstance(target, T.DecimalType):
        if isinstance(source, _FLOATS):
            return decimal_from_float(c, target, name)
        return decimal_exact(c, target, name)
    if isinstance(target, T.StringType) and isinstance(source, T.BinaryType):
        return decode_utf8(c)
    if source == target:
        return c
    return c.cast(target)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a frame to a schema by column position and cast every value.

    Input names are ignored; a different column count raises
    :class:`SchemaMismatch` before any data is read.  Integer-valued floats
    become int (NaN to NULL, fractions and infinities fail); floats become
    decimals from their shortest decimal form, rounded half away from zero;
    bytes decode as UTF-8 with replacement.  One output row per input row.
    """
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    cols = []
    for src, field in zip(df.schema.fields, schema.fields):
        c = F.col(f"`{src.name}`")
        cols.append(convert(c, src.dataType, field.dataType, field.name).alias(field.name))
    return df.select(*cols)


def nullable_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn the listed float or integral columns into nullable ints; absent names are skipped."""
    wanted = set(columns)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in wanted:
            cols.append(convert(c, f.dataType, T.IntegerType(), f.name).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def decode_binary(df: DataFrame) -> DataFrame:
    """Decode every binary column as UTF-8 text, chosen by type, not by sampled values."""
    cols = [
        decode_utf8(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.BinaryType)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)

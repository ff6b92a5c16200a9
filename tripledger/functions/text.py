"""Text handling: column-name rewriting, missing-value tokens, UTF-8 repair, row JSON."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole field values read as missing in delivered CSV files (the usual defaults of
# CSV readers for "not available"); matching is exact, with no trimming or case folding.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TRAILING_ID = re.compile(r"(?<=[A-Za-z0-9])ID$")
_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
_UNDERSCORE_RUN = re.compile(r"_+")


def snake_case(name: str) -> str:
    """Snake-case one delivered column name.

    In order: a trailing ``ID`` after an ASCII letter or digit becomes ``_id``;
    ``_`` goes before an ASCII capital that follows a lowercase letter or digit;
    the name is lowercased; runs of ``_`` collapse.  Spaces and other
    characters stay, so ``PULocationID`` gives ``pulocation_id``.
    """
    name = _TRAILING_ID.sub("_id", name)
    name = _CAMEL_BOUNDARY.sub("_", name)
    return _UNDERSCORE_RUN.sub("_", name.lower())


class NameCollision(ValueError):
    """Two delivered column names rewrite to the same name."""


def snake_case_names(names: Iterable[str]) -> list[str]:
    """Snake-case a list of names, refusing two that give the same result."""
    out: list[str] = []
    seen: dict[str, str] = {}
    for name in names:
        target = snake_case(name)
        if target in seen:
            raise NameCollision(f"columns {seen[target]!r} and {name!r} both become {target!r}")
        seen[target] = name
        out.append(target)
    return out


def null_if_token(c: Column, tokens: Iterable[str] = MISSING_VALUE_TOKENS) -> Column:
    """NULL where the whole value equals a missing-value token, else the value."""
    return F.when(~c.isin(list(tokens)) | c.isNull(), c)


def decode_utf8(c: Column) -> Column:
    """Bytes to text as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(c.cast("string"))


def _json_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        # ISO-8601 without zone; the cast prints a fraction only when there is one.
        return F.regexp_replace(c.cast("string"), " ", "T").alias(name)
    return c.alias(name)


def row_to_json(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """One JSON object per row holding every listed column, NULLs written as null."""
    names = list(columns) if columns is not None else df.columns
    return F.to_json(F.struct(*[_json_value(df, n) for n in names]), {"ignoreNullFields": "false"})

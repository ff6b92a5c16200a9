"""File sources and sinks: Parquet, headed CSV and headerless delimited text.

Every reader takes a path that may be one file or a folder of part files, so
the same code reads a laptop sample and a partitioned cluster dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.functions.text import MISSING_VALUE_TOKENS, null_if_token
from tripledger.sources.versions import current_version, make_current, new_version


class UnsupportedFormat(ValueError):
    """A sink path whose extension is neither .csv nor .parquet."""


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet with its own schema (or a given one); a missing path is an error."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Deal the rows of a file that Spark can't split out over ``partitions`` tasks.

    A file written as one Parquet row group is read by one task whatever its size. This shuffles
    every row, so use it once, when such a file is staged; other inputs are split by the scan itself.
    """
    return df.repartition(partitions)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    tokens: tuple[str, ...] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Read a headed, double-quoted CSV; whole fields equal to a missing-value token become NULL.

    Fields are read as text, never trimmed, so ``" N/A"`` stays text while
    ``N/A`` is NULL.  With a schema, columns are then cast to its types by
    position (a value that does not convert fails the read).
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Empty fields reach the token rule as "" instead of being read as NULL.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = [null_if_token(F.col(f"`{c}`"), tokens).alias(c) for c in raw.columns]
    out = raw.select(*cols)
    if schema is not None:
        from tripledger.sources.conform import conform_schema

        out = conform_schema(out, schema)
    return out


def source_row_count(spark: SparkSession, path: str) -> int:
    """Rows a Parquet source holds; Spark answers from the file footers."""
    return spark.read.parquet(path).count()


def _check_extension(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv"):
        return "csv"
    if lowered.endswith(".parquet"):
        return "parquet"
    raise UnsupportedFormat(f"{path}: only .csv and .parquet outputs are supported")


def save_frame(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a frame to a new ``.parquet`` or ``.csv`` path; an existing path is an error.

    Nothing already at the path is deleted: a newer output goes to a new
    path (the staging job names one per run).  CSV gets a header,
    double-quote quoting with doubled inner quotes, and no trimming.
    ``single_file`` writes one part file, for small lookups only.
    """
    fmt = _check_extension(path)
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    else:
        (
            writer.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("quoteAll", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .csv(path)
        )
    return fmt


def replace_frame(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Make a frame the whole content of a ``.parquet`` or ``.csv`` path, whatever was written there before.

    Read the path back through :func:`current_version`. Earlier versions stay on disk, and a failed write
    leaves the earlier content current. Returns the folder written.
    """
    _check_extension(path)
    version = new_version(path)
    save_frame(df, version, single_file)
    make_current(df.sparkSession, path, version)
    return version


def parquet_sink(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet content of a path and return the rows read back."""
    replace_frame(df, path)
    return df.sparkSession.read.parquet(current_version(df.sparkSession, path))


def csv_sink(df: DataFrame, path: str) -> DataFrame:
    """Replace a path's content by one headed CSV file and return the rows read back typed as the input."""
    replace_frame(df, path, single_file=True)
    return csv_scan(df.sparkSession, current_version(df.sparkSession, path), schema=df.schema)


def delimited_export(df: DataFrame, path: str, delimiter: str = "\t", null_marker: str = "\\N",
                     line_breaks: bool = False) -> None:
    """Write headerless delimited text: NULL as the marker, decimals plain, times to the microsecond.

    A line break inside a text fails the export, so that readers can split the files anywhere. With
    ``line_breaks`` it is allowed, and each file is then read by one task.
    """
    if not line_breaks:
        broken = {f.name: F.when(F.col(f.name).rlike("[\r\n]"), F.raise_error(F.lit(f"{f.name} holds a line break")))
                  .otherwise(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        df = df.withColumns(broken)
    (
        df.write.mode("errorifexists")
        .option("header", False)
        .option("sep", delimiter)
        .option("nullValue", null_marker)
        .option("emptyValue", '""')
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def delimited_read(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    delimiter: str = "\t",
    null_marker: str = "\\N",
    line_breaks: bool = False,
) -> DataFrame:
    """Read text written by :func:`delimited_export`, with the same ``line_breaks``, back into typed rows."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", delimiter)
        .option("nullValue", null_marker)
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("mode", "FAILFAST")
        .csv(path)
    )

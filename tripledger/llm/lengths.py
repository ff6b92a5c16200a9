"""Exact token-length histogram of a corpus, and what it says about every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.blocks import text_blocks
from tripledger.llm.tokens import block_encoder

LENGTHS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Documents by encoded length: length, documents. A NULL or empty text has length 0."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = block_encoder(vocabulary)
        for batch in batches:
            for _, block in text_blocks(batch):
                length, documents = np.unique(np.diff(encoder.encode(block)[1]), return_counts=True)
                yield pa.record_batch({"length": pa.array(length, pa.int64()), "documents": pa.array(documents, pa.int64())})

    counted = docs.select("text").mapInArrow(measure, "length long, documents long")
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length in the histogram, taken as a context limit, what the limit keeps and cuts.

    Suffix sums over the lengths give documents_over and tokens_over (documents longer than the limit
    and all their tokens). From them follow share_within (the limit is this quantile of the lengths),
    total_tokens, and truncated_tokens (tokens left when each document is cut at the limit). Between two
    neighbouring lengths truncated_tokens is linear, so the rows answer every limit.

    Lengths are summed in blocks first, so that only one row per block is ordered in one place. The histogram is
    read twice, so write it first if it is costly to compute.
    """
    block = F.floor(F.col("length") / LENGTHS_PER_BLOCK)
    rows = histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
                            block.alias("block"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "dt"],
        *[F.sum(c).over(everything).alias(f"{c}_all") for c in "dt"])
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = rows.join(blocks, "block").select(
        "length", "documents", "d_all", "t_all",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("d_later")).alias("documents_over"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("t_later")).alias("tokens_over"))
    return over.select(
        F.col("length").alias("context_limit"), "documents", "documents_over", "tokens_over",
        (1 - F.col("documents_over") / F.col("d_all")).alias("share_within"),
        F.col("t_all").alias("total_tokens"),
        (F.col("t_all") - F.col("tokens_over") + F.col("context_limit") * F.col("documents_over")).alias("truncated_tokens"))


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """The least length that at least the given share of documents does not exceed, for each share."""
    asked = limits.sparkSession.createDataFrame([(float(s),) for s in shares], "share double")
    return limits.join(F.broadcast(asked), F.col("share_within") >= F.col("share")).groupBy("share").agg(
        F.min("context_limit").alias("length"))

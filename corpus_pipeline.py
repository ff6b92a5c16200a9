"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the folder of tables. All but
the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.cleaning import clean_documents
from tripledger.llm.contamination import contaminated
from tripledger.llm.duplicates import near_duplicates
from tripledger.llm.packing import pack_documents
from tripledger.llm.personal import mask_personal_data
from tripledger.llm.queries import table, vocabulary
from tripledger.llm.tables import written


def _measured(docs: DataFrame) -> DataFrame:
    """n_chars follows the text, where documents have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that are too short, too repetitive or lose too much."""
    return _measured(clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, also if several rows have the same doc_id."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id"))
    else:
        # Rows are told apart by their place in the order of doc_id, so that the smallest still stays.
        order = ["doc_id", F.xxhash64("text")]
        rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
        rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "rows")
    copies = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("not kept")
    return rows.join(copies.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold most of a benchmark item."""
    leaks = contaminated(docs, table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in every text."""
    return _measured(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: each token piece with its ids and its place."""
    return pack_documents(docs, vocabulary(spark))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

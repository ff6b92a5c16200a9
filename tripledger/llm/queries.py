"""Reports of the text operators over a folder of tables (``documents``, ``pages``, ``benchmark`` as Parquet).

Each function takes a session and the folder and runs its operator over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm import archives
from tripledger.llm.cleaning import clean_lines
from tripledger.llm.clustering import cluster_vectors
from tripledger.llm.contamination import contaminated
from tripledger.llm.curve import curve_shards
from tripledger.llm.duplicates import near_duplicates
from tripledger.llm.entropy import through_token_files
from tripledger.llm.lengths import context_limits, length_histogram
from tripledger.llm.licences import licence_notices
from tripledger.llm.markov import score_documents
from tripledger.llm.packing import pack, token_pieces
from tripledger.llm.personal import personal_data, spans_as_text
from tripledger.llm.tables import written
from tripledger.llm.tokens import read_vocabulary
from tripledger.llm.whitening import whiten
from tripledger.session import share_package

BASE_KINDS = ("email", "ip", "card", "phone")


def vocabulary(spark: SparkSession) -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables, in a session whose workers can import the operators."""
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens: one row per piece with its place."""
    return pack(piece_digests(table(spark, folder, "documents"), vocabulary(spark)))


def piece_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token pieces with a checksum in place of their ids."""
    return token_pieces(docs, definition).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a licence notice, with the licence and the text found."""
    return licence_notices(table(spark, folder, "documents"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and a similarity of 0.8."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=4, percent=80)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of every document and whether line-first cleaning keeps it."""
    return clean_lines(table(spark, folder, "documents")).drop("clean_text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share found."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(table(spark, folder, "documents").withColumn("held_out", held_out))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, rewritten with one member per record, and read back by offset."""
    pages = table(spark, folder, "pages")
    made = archives.write_archives(archives.page_records(pages), archives.archive_folder(pages, "archives"))
    index = archives.normalise_archives(
        written(made, "archives-made").repartition(spark.sparkContext.defaultParallelism),
        archives.archive_folder(pages, "members"))
    records = archives.read_records(written(index, "archive-index"))
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as long)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards with equal row counts, cut from a Hilbert curve over language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = curve_shards(docs, "doc_id", ["lang", "source", "size"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What each context limit keeps and cuts of all documents."""
    return context_limits(written(length_histogram(table(spark, folder, "documents"), vocabulary(spark)), "lengths"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the four common kinds, and all spans."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(table(spark, folder, "documents")).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(spans_as_text("spans", BASE_KINDS), 256).alias("base_sha256"), spans_as_text("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, scaled to unit variance: a row for each component."""
    rows, model = whiten(table(spark, folder, "embeddings"), components=16)
    shares = F.array(*[F.lit(float(x)) for x in model.explained]) if model else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among 16, with its squared distance and the inertia of cluster and whole."""
    centroid = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    return cluster_vectors(table(spark, folder, "embeddings"), clusters=16, rounds=3).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents, written to compact files and read back: place, number and checksum."""
    return through_token_files(table(spark, folder, "documents"), vocabulary(spark)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

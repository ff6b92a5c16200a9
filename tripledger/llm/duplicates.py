"""Near-duplicate documents by HyperMinHash sketches, banding, and a check on full shingle sets.

A sketch splits the range of shingle hashes into buckets and keeps the smallest hash of each as a short
floating-point register: the count of leading zeros and a few mantissa bits. Bands of registers propose
pairs. The share of equal registers, less the equal ones expected by chance, estimates their Jaccard
similarity, and pairs that could reach the threshold are decided on their full sets. Pairs whose sets fill too many different
bins are ruled out before, without any chance of error.

Texts with equal shingle sets form one class and only one of them is compared. Within a band's bucket no
list of all pairs is made: one document is compared with the others, documents that are already connected
need no further comparison, and a bucket is done when its documents are all connected or all compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.blocks import mix, text_blocks, windows
from tripledger.llm.components import connected_components
from tripledger.llm.tables import written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BUCKETS = 256
MANTISSA_BITS = 10
BAND_REGISTERS = 6
EMPTY = 0xFFFF
BIN_BITS = 10
_VALUE_BITS = 64 - 8
# For each bucket, the order in which it looks at the others when it is empty.
_LENDERS = np.argsort(np.argsort(mix(np.arange(1, BUCKETS ** 2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1), axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a sorted array of distinct 64-bit hashes: the top bits name the bucket.

    Of each bucket's smallest value, the exponent (leading zeros) and the first mantissa bits are kept.
    """
    out = np.full(BUCKETS, EMPTY, np.uint16)
    bucket = (shingles >> np.uint64(_VALUE_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    mantissa, exponent = np.frexp((shingles[first] & np.uint64((1 << _VALUE_BITS) - 1)).astype(np.float64))
    zeros = np.where(mantissa > 0, _VALUE_BITS + 1 - exponent, _VALUE_BITS + 2)
    bits = ((2 * mantissa - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.int64)
    out[bucket[first]] = (zeros << MANTISSA_BITS) | bits
    return out


def lent(sketch: np.ndarray) -> np.ndarray:
    """The sketch with each empty register lent from a filled one, so that bands of short texts are full too.

    Two texts look in the same order, so lent registers are equal as often as others. Without this, one line
    that many short texts share would put them all in one bucket.
    """
    filled, empty = np.flatnonzero(sketch != EMPTY), np.flatnonzero(sketch == EMPTY)
    if not len(filled) or not len(empty):
        return sketch
    out = sketch.copy()
    out[empty] = sketch[filled[_LENDERS[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def filled_bins(shingles: np.ndarray) -> np.ndarray:
    """A bitmap, in 64-bit words, of the bins that hold a shingle; the top bits of a hash name its bin.

    A bin that one set fills and another leaves empty holds a shingle that the two don't share.
    """
    filled = np.zeros(1 << BIN_BITS, bool)
    filled[(shingles >> np.uint64(64 - BIN_BITS)).astype(np.int64)] = True
    return np.packbits(filled).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates of pairs of sketches (one per row) and the registers each rests on.

    Two different minima share a register with a probability that depends on the mantissa bits and on how
    alike the set sizes are; the expected number of such collisions is taken off the equal registers.
    """
    filled = (a != EMPTY) | (b != EMPTY)
    equal = ((a == b) & filled).sum(axis=1)
    used = filled.sum(axis=1)
    ratio = np.minimum(n_a, n_b) / np.maximum(np.maximum(n_a, n_b), 1)
    both = ((a != EMPTY) & (b != EMPTY)).sum(axis=1)
    chance = 0.1699 * 4 * ratio / (1 + ratio) ** 2 * both / (1 << MANTISSA_BITS)
    return np.clip((equal - chance) / np.maximum(used, 1), 0, 1), used


def _shingled(docs: DataFrame, words: int, full: bool) -> DataFrame:
    """n_shingles of each document with a digest of its set and its sketch, or with the full set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch):
                found = block.lower_ascii().runs()
                grams, bounds = windows(found.hashes(), found.bounds, words)
                sets = [np.unique(grams[bounds[i]:bounds[i + 1]]) for i in range(len(block))]
                columns = {"doc_id": rows.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64())}
                if full:
                    columns["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
                else:
                    for name, key in (("digest_a", 1), ("digest_b", 2)):
                        sums = [mix(s ^ np.uint64(key)).sum(dtype=np.uint64) for s in sets]
                        columns[name] = pa.array(np.array(sums, np.uint64).view(np.int64))
                    sketches = [registers(s) for s in sets]
                    columns["filled"] = pa.array([np.packbits(r != EMPTY).tobytes() for r in sketches], pa.binary())
                    columns["sketch"] = pa.array([lent(r).tobytes() for r in sketches], pa.binary())
                    columns["bins"] = pa.array([filled_bins(s) for s in sets], pa.list_(pa.int64()))
                yield pa.record_batch(columns)

    own = [("shingles", T.BinaryType())] if full else [
        ("digest_a", T.LongType()), ("digest_b", T.LongType()), ("filled", T.BinaryType()),
        ("sketch", T.BinaryType()), ("bins", T.ArrayType(T.LongType()))]
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
                           *[T.StructField(*c) for c in own]])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _close_sketches(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, with both sketches and set sizes) whose similarity could reach the threshold.

    The margin is six standard deviations of the estimate, so that chance drops no pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = lambda c, kind: np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(batch.num_rows, -1)
            a, b = (np.where(np.unpackbits(whole(f"filled_{end}", np.uint8), axis=1), whole(f"sketch_{end}", np.uint16), EMPTY)
                    for end in "ab")
            estimate, used = estimated_similarity(a, b, *(batch.column(c).to_numpy() for c in ("n_a", "n_b")))
            limit = percent / 100
            close = estimate >= limit - 6 * np.sqrt(limit * (1 - limit) / np.maximum(used, 1))
            yield batch.select(["a", "b"]).filter(pa.array(close))

    return pairs.select("a", "b", "sketch_a", "sketch_b", "filled_a", "filled_b", "n_a", "n_b").mapInArrow(run, pairs.select("a", "b").schema)


def _equal_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, with both full sets) that reach the threshold exactly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                close.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(run, pairs.select("a", "b").schema)


def _with_both(pairs: DataFrame, table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pairs with columns of ``table`` for both ends, named by ``columns`` and the end."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("doc_id").alias(end), *[
            F.col(c).alias(f"{name}_{end}") for c, name in columns.items()]), end)
    return pairs


def _shared_shingles(sets: DataFrame, among: DataFrame) -> DataFrame:
    """doc_id and common: how many of its shingles also stand in another of the documents in ``among``.

    Two sets share no more than the smaller of these numbers, which rules out most pairs that are merely close.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, value in enumerate(batch.column("shingles")):
                shingles = np.frombuffer(value.as_buffer(), np.int64)
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(np.full(len(shingles), i))),
                                       "shingle": pa.array(shingles)})

    own = sets.join(among.select("doc_id").distinct(), "doc_id", "left_semi")
    single = own.select("doc_id", "shingles").mapInArrow(run, T.StructType([
        sets.schema["doc_id"], T.StructField("shingle", T.LongType())])).groupBy("shingle").agg(
        F.count("*").alias("documents"), F.min("doc_id").alias("doc_id")).where("documents = 1")
    alone = single.groupBy("doc_id").agg(F.count("*").alias("alone"))
    return own.join(alone, "doc_id", "left").select(
        "doc_id", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("common"))


def _unshared(own: str, other: str) -> Column:
    """At least how many shingles of one set the other lacks, by their bins."""
    only = F.zip_with(own, other, lambda a, b: F.bit_count(a.bitwiseAND(F.bitwise_not(b))))
    return F.aggregate(only, F.lit(0), lambda total, n: total + n)


def _links(docs: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Node and component of classes that are linked with another class; None if there are no links."""
    width = 2 * BAND_REGISTERS
    bands = -(-BUCKETS // BAND_REGISTERS)
    band = lambda i: F.substring("sketch", i * width + 1, width)
    keys = F.array(*[F.xxhash64(F.lit(i), band(i)) for i in range(bands)])
    rows = sketches.select("doc_id", "n_shingles", F.explode(keys).alias("key"))
    # Sides of joins that come from an aggregation are written first, so that Spark can split the rows of a hot key.
    shared = written(rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "shared")
    buckets = written(rows.join(shared, "key"), "buckets")
    # The document with the most company stands nearest to the middle of its group.
    company = buckets.groupBy("doc_id").agg(F.sum("size").alias("company"))
    buckets = written(buckets.join(company, "doc_id"), "buckets")
    sets = written(_shingled(docs.join(company, "doc_id", "left_semi"), words, True).dropDuplicates(["doc_id"]), "sets")

    buckets = buckets.withColumn("common", F.col("n_shingles"))
    links, components, step = None, None, 0
    while True:
        if components is None:
            state = buckets.withColumn("component", F.col("doc_id"))
        else:
            state = buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            state = state.withColumn("component", F.coalesce("component", "doc_id"))
        mixed = state.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.max(F.struct("company", "doc_id")).alias("middle")).where("low != high")
        state = state.join(written(mixed.select("key", F.col("middle.doc_id").alias("middle")), "mixed"), "key")
        if step == 0:
            leads = F.col("doc_id") == F.col("middle")
        else:
            # Several documents at a time, 64 times as many in each step, so that few steps are needed.
            leads = F.pmod(F.xxhash64(F.lit(step), "key", "doc_id"), F.col("size")) < 64 ** step
        if step == 1:
            state = written(state.drop("common"), "state")
            state = state.join(_shared_shingles(sets, state), "doc_id").join(sketches.select("doc_id", "bins", keys.alias("keys")), "doc_id")
        state = written(state.withColumn("leads", leads), "state")
        if state.isEmpty():
            return components
        buckets = state.where("not leads").drop("component", "middle", "leads")
        facts = ["doc_id", "component", "n_shingles", "common", *(["keys", "bins"] if step else [])]
        pairs = state.select("key", "leads", *facts).join(
            state.where("leads").select("key", *[F.col(c).alias(f"lead_{c}") for c in facts]), "key")
        both = F.col("n_shingles") + F.col("lead_n_shingles")
        able = lambda shared: 100 * shared >= percent * (both - shared)
        wanted = (F.col("component") != F.col("lead_component")) & able(F.least("common", "lead_common"))
        if step:
            # Two documents meet in many buckets; the first one they share is enough. Dearer tests come last.
            first = F.element_at(F.array_intersect("keys", "lead_keys"), 1) == F.col("key")
            most = F.least(F.col("n_shingles") - _unshared("bins", "lead_bins"),
                           F.col("lead_n_shingles") - _unshared("lead_bins", "bins"))
            wanted = F.when(wanted, F.when(first, able(most)))
        pairs = pairs.where(wanted)
        pairs = pairs.select(
            F.least("doc_id", "lead_doc_id").alias("a"), F.greatest("doc_id", "lead_doc_id").alias("b")).distinct()
        close = written(_close_sketches(_with_both(pairs, sketches, {"sketch": "sketch", "filled": "filled", "n_shingles": "n"}), percent), "close")
        found = written(_equal_enough(_with_both(close, sets, {"shingles": "set"}), percent), "found")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            components = written(connected_components(links), "components")
        step += 1


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``percent`` between word shingles.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words than a shingle is one
    shingle; one without words (or NULL) has none and is linked with nothing. Returns doc_id, n_shingles,
    component_id (the smallest doc_id of the group) and kept (true for that document). Equal rows share a
    group and are all kept if their doc_id is the smallest. Other columns are not read.
    """
    sketches = written(_shingled(docs, shingle_words, False), "sketches")
    same = ["digest_a", "digest_b", "n_shingles"]
    classes = written(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id")), "classes")
    first = sketches.where("n_shingles > 0").join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    components = _links(docs, first.dropDuplicates(["doc_id"]), shingle_words, percent)
    grouped = sketches.select("doc_id", *same).join(classes, same, "left")
    if components is not None:
        grouped = grouped.join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        group = F.coalesce("component", "class_id", "doc_id")
    else:
        group = F.coalesce("class_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))

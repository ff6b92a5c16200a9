"""Best-fit packing of token pieces into fixed-length training sequences, with certified bin counts.

Each partition packs its own pieces by best-fit decreasing. Dual-feasible functions give a lower bound
on the sequences that any packing of those pieces needs. Where the count meets the bound, the
partition is certified optimal and stays. The others have a gap: the pieces in their unfilled
sequences are exchanged, dealt anew over fewer partitions, and packed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.blocks import text_blocks
from tripledger.llm.tables import written
from tripledger.llm.tokens import block_encoder

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
PIECES_PER_PARTITION = 250_000
EXCHANGES = 3
UPPER_HALVES = T.StructField("upper", T.BinaryType())
# Ids are copied several times when they are halved or joined, so few pieces are taken at once.
PIECES_AT_ONCE = 500


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = SEQUENCE_TOKENS, halved: bool = False) -> DataFrame:
    """Token ids of every document, in pieces of at most ``max_tokens``.

    A document is its ids and one end id; a NULL or empty text is the end id alone. Only longer
    documents are cut, so that every piece but the first is full. Returns doc_id, piece (from 0),
    start (the document's ids before the piece), length, and ids (little-endian unsigned 32-bit).
    With ``halved`` they are stored as by :func:`halved_ids`, in the same pass and the same Python worker.
    Other columns of ``docs`` are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = block_encoder(vocabulary)
        for batch in batches:
            for rows, block in text_blocks(batch):
                ids, bounds = encoder.encode(block)
                ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                totals = np.diff(bounds)
                pieces = -(-totals // max_tokens)
                doc = np.repeat(np.arange(len(block)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = totals[doc] - (pieces[doc] - 1 - piece) * max_tokens
                start = np.maximum(end - max_tokens, 0)
                places = np.append(bounds[:-1][doc] + start, bounds[-1]) * 4
                made = pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(end - start, pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc), [
                        None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(ids)]),
                })
                yield _halved(made) if halved else made

    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType()), *[UPPER_HALVES] * halved])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that pieces of these lengths need, however they are packed.

    A dual-feasible function never turns a set that fits into one that doesn't, so the sum of the
    changed lengths over the capacity is a bound. Two families are tried for every threshold: one
    rounds long pieces up to a whole sequence and drops the short ones, the other counts how many
    pieces over a threshold can share a sequence.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    total = np.cumsum(counts * size)
    number = np.cumsum(counts)
    best = -(-int(total[-1]) // capacity)
    for low in range(1, capacity // 2 + 1):
        large = int(number[-1] - number[capacity - low])
        between = int(total[capacity - low] - total[low - 1])
        best = max(best, large + -(-between // capacity))
    for parts in range(1, 33):
        scaled = size * (parts + 1)
        value = np.where(scaled % capacity == 0, size * parts, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * parts)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece: longest first, each where it leaves the least room."""
    bins = np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity).sum())
    bins[order[:full]] = np.arange(full)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, used = 0, full
    for i, size in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, chosen = capacity, used
            used += 1
        bins[i] = chosen
        left -= size
        if left:
            if not room[left]:
                open_rooms |= 1 << left
            room[left].append(chosen)
    return bins


def _pack_partition(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
    lengths = pieces["length"].to_numpy(np.int64)
    bins = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.searchsorted(bins[order], np.arange(len(filled)))
    offsets = np.empty(len(bins), np.int64)
    offsets[order] = before - before[first][bins[order]]
    return pieces.assign(bin=bins, offset=offsets, room=capacity - filled[bins],
                         gap=len(filled) - sequences_needed(lengths, capacity))


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pieces_per_partition: int = PIECES_PER_PARTITION,
         exchanges: int = EXCHANGES) -> DataFrame:
    """Pack pieces (doc_id, piece, length and any more columns) into as few sequences as it can.

    Adds sequence_id and offset (the piece's place in its sequence, gapless from 0). Repeated rows are
    packed as pieces of their own. Columns that already have the added names are replaced. An empty
    table gives an empty result. A length outside 1 to ``max_tokens`` raises.
    """
    added = ["part", "bin", "offset", "room", "gap", "sequence_id"]
    pieces = pieces.drop(*added)
    names = pieces.columns
    schema = T.StructType([*pieces.schema, *[T.StructField(c, T.LongType()) for c in added[:5]]])

    def packed(frame: DataFrame, rows: int, step: int) -> DataFrame:
        partitions = max(1, -(-rows // pieces_per_partition))
        dealt = frame.select(*names, F.pmod(F.xxhash64(F.lit(step), "doc_id", "piece"), F.lit(partitions)).alias("part"))
        run = dealt.groupBy("part").applyInPandas(lambda part: _pack_partition(part, max_tokens), schema)
        return written(run.withColumn("sequence_id", F.lit(step << 56) + F.col("part") * F.lit(1 << 28) + F.col("bin")),
                       "packing")

    def facts(frame: DataFrame) -> tuple[int, int]:
        row = frame.agg(F.count("*"), F.count(F.when(F.col("offset") == 0, 1))).first()
        return row[0], row[1]

    pieces = written(pieces, "pieces")
    rows, least, most = pieces.agg(F.count("*"), F.min("length"), F.max("length")).first()
    if rows and not 1 <= least <= most <= max_tokens:
        raise ValueError(f"piece lengths must lie in 1 to {max_tokens}, not {least} to {most}")
    current = packed(pieces, rows, 0)
    settled = []
    for step in range(1, exchanges + 1):
        open_pieces = (F.col("gap") > 0) & (F.col("room") > 0)
        pool = current.where(open_pieces)
        rows, sequences = facts(pool)
        if not rows:
            break
        again = packed(pool, rows, step)
        if facts(again)[1] >= sequences:
            break
        settled.append(current.where(~open_pieces))
        current = again
    for frame in settled:
        current = current.unionByName(frame)
    return current.select(*names, "sequence_id", "offset")


def _halved(batch: pa.RecordBatch) -> pa.RecordBatch:
    column = batch.column("ids").to_pylist()
    halves = np.frombuffer(b"".join(column), "<u2").reshape(-1, 2)
    places = pa.py_buffer((np.cumsum([0, *map(len, column)]) // 2).astype(np.int32))
    half = lambda values: pa.Array.from_buffers(
        pa.binary(), len(column), [None, places, pa.py_buffer(np.ascontiguousarray(values))])
    upper = half(halves[:, 1]) if halves[:, 1].any() else pa.nulls(len(column), pa.binary())
    at = batch.schema.get_field_index("ids")
    return batch.set_column(at, "ids", half(halves[:, 0])).append_column("upper", upper)


def _whole(batch: pa.RecordBatch) -> pa.RecordBatch:
    column, upper = batch.column("ids").to_pylist(), batch.column("upper")
    ends = np.cumsum([0, *map(len, column)])
    halves = np.zeros((ends[-1] // 2, 2), "<u2")
    halves[:, 0] = np.frombuffer(b"".join(column), "<u2")
    if upper.null_count < len(upper):
        filled = (u if u is not None else bytes(len(c)) for u, c in zip(upper.to_pylist(), column))
        halves[:, 1] = np.frombuffer(b"".join(filled), "<u2")
    ids = pa.Array.from_buffers(pa.binary(), len(column), [
        None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(halves)])
    batch = batch.set_column(batch.schema.get_field_index("ids"), "ids", ids)
    return batch.select([c for c in batch.schema.names if c != "upper"])


def _few_at_once(change: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PIECES_AT_ONCE):
                yield change(batch.slice(at, PIECES_AT_ONCE))

    return run


def halved_ids(pieces: DataFrame) -> DataFrame:
    """Pieces whose ``ids`` hold the lower 16 bits of each id, and ``upper`` the others, or NULL if all of them are 0.

    Most vocabularies fit into 16 bits, which halves what is stored and shuffled.
    """
    return pieces.mapInArrow(_few_at_once(_halved), T.StructType([*pieces.schema, UPPER_HALVES]))


def whole_ids(pieces: DataFrame) -> DataFrame:
    """Undo :func:`halved_ids`. Rows keep their order and partition."""
    return pieces.mapInArrow(_few_at_once(_whole), T.StructType([f for f in pieces.schema if f.name != "upper"]))


def pack_documents(docs: DataFrame, vocabulary: str, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences: every token piece of the documents with its ids and its place in a sequence.

    Columns are those of :func:`token_pieces` with sequence_id and offset. A sequence's pieces lie in a row, in
    one partition, so that a reader gets its tokens by joining their ids. Only lengths go through the packing.
    """
    pieces = token_pieces(docs, vocabulary, max_tokens, halved=True)
    pieces = written(pieces.withColumn("_piece", F.monotonically_increasing_id()), "token-pieces")
    places = pack(pieces.select("doc_id", "piece", "length", "_piece"), max_tokens).select("_piece", "sequence_id", "offset")
    placed = pieces.join(places, "_piece").drop("_piece")
    return whole_ids(placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset"))

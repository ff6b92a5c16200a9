"""Token ids in compact files: range asymmetric numeral systems with one frequency table for all blocks.

Token ids of a corpus are counted once. The counts, scaled to a power of two, are written to a table file that
every block shares. Blocks of whole documents are coded independently. Within a block the tokens are dealt over
interleaved coder states, which advance together as arrays. A sidecar of checkpoints says where each block lies,
how many tokens of its file come before it and which checksum its ids have, so any block can be decoded alone.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.blocks import text_blocks
from tripledger.llm.tables import written
from tripledger.llm.tokens import block_encoder
from tripledger.session import scratch_folder

BLOCK_TOKENS = 1 << 18
LANES = 512
FILE_BYTES = 256 << 20
BLOCKS_PER_TASK = 64
# States stay between these powers of two; words of 32 bits move in and out at the lower one.
_LOW, _HIGH = 31, 63
_LEAST = np.uint64(1 << _LOW)
_WORD = np.uint64(32)
_HEADER = struct.Struct("<4sIIQQI")  # mark, documents, lanes, tokens, words, checksum of the ids
_MARK = b"TOK1"
CHECKPOINTS = "file string, table string, offset long, length long, before long, tokens long, first long, last long"


class FrequencyTable:
    """Shares of the token ids in 2^bits slots. Every id that was counted has at least one."""

    def __init__(self, ids: np.ndarray, slots: np.ndarray):
        self.ids, self.slots = ids.astype("<u4"), slots.astype("<u4")
        self.bits = int(slots.sum(dtype=np.int64)).bit_length() - 1
        size = int(ids.max(initial=0)) + 1
        self.share, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.share[ids] = slots
        self.start[ids] = np.cumsum(slots, dtype=np.uint64) - slots.astype(np.uint64)

    @classmethod
    def of_counts(cls, ids: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Scale counts so that they fill all slots: one for each id, the others in proportion."""
        if not len(ids):
            return cls(np.zeros(1, np.uint32), np.ones(1, np.uint32))
        bits = max(20, len(ids).bit_length() + 2)
        free = (1 << bits) - len(ids)
        reached = np.floor(np.cumsum(counts, dtype=np.float64) / counts.sum(dtype=np.float64) * free).astype(np.int64)
        reached[-1] = free
        return cls(ids, 1 + np.diff(reached, prepend=0))

    def to_bytes(self) -> bytes:
        return struct.pack("<I", len(self.ids)) + self.ids.tobytes() + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> FrequencyTable:
        count = struct.unpack_from("<I", raw)[0]
        values = np.frombuffer(raw, "<u4", 2 * count, 4)
        return cls(values[:count], values[count:])

    def encode(self, ids: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Final states of the lanes and the words they gave off, in the order in which a decoder takes them."""
        states = np.full(lanes, _LEAST)
        share, start, bits = self.share[ids], self.start[ids], np.uint64(self.bits)
        ceiling = share << np.uint64(_HIGH - self.bits)
        words = []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            now = slice(at, at + lanes)
            x = states[:len(share[now])]
            full = x >= ceiling[now]
            words.append(x[full].astype("<u4"))
            x[full] >>= _WORD
            times, rest = np.divmod(x, share[now])
            x[:] = (times << bits) + rest + start[now]
        return states, np.concatenate([np.zeros(0, "<u4"), *words[::-1]])

    def decode(self, states: np.ndarray, words: np.ndarray, tokens: int) -> np.ndarray:
        """The ids that were encoded; fails if states and words don't end as they began."""
        states, words = states.astype(np.uint64), words.astype(np.uint64)
        out, lanes, taken = np.zeros(tokens, "<u4"), len(states), 0
        bits, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        of_slot = np.repeat(self.ids, self.slots)
        for at in range(0, tokens, lanes):
            x = states[:min(lanes, tokens - at)]
            slot = x & mask
            ids = of_slot[slot]
            out[at:at + lanes] = ids
            x[:] = self.share[ids] * (x >> bits) + slot - self.start[ids]
            low = np.flatnonzero(x < _LEAST)
            x[low] = (x[low] << _WORD) | words[taken:taken + len(low)]
            taken += len(low)
        if taken != len(words) or (states != _LEAST).any():
            raise ValueError("a block of token ids is damaged")
        return out


def encode_block(table: FrequencyTable, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One independent block: header, ids and lengths of its documents, coder states, words."""
    lanes = int(min(LANES, max(1, len(ids) // 64)))
    states, words = table.encode(ids, lanes)
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    numbers = doc_ids.cast(pa.int64()).fill_null(0).to_numpy().astype("<i8")
    head = _HEADER.pack(_MARK, len(lengths), lanes, len(ids), len(words), zlib.crc32(ids.astype("<u4").tobytes()))
    return b"".join([head, known.tobytes(), numbers.tobytes(), lengths.astype("<i8").tobytes(),
                     states.astype("<u8").tobytes(), words.tobytes()])


def decode_block(table: FrequencyTable, raw: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids of a block's documents, their lengths and their token ids; a damaged block raises."""
    mark, documents, lanes, tokens, count, checksum = _HEADER.unpack_from(raw)
    if mark != _MARK:
        raise ValueError("not a block of token ids")
    at = _HEADER.size

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(raw, kind, n, at)
        at += found.nbytes
        return found

    known, numbers, lengths = take("?", documents), take("<i8", documents), take("<i8", documents)
    ids = table.decode(take("<u8", lanes), take("<u4", count), tokens)
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("the token ids of a block differ from their checksum")
    return pa.array(numbers, pa.int64(), mask=~known), lengths, ids


def document_tokens(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Each document's doc_id and its token ids with one ``end_id`` after them.

    ``ids`` holds the lower 16 bits of each id, and ``upper`` the others, or NULL if all of them are 0: most
    vocabularies fit into 16 bits, which halves what is stored and shuffled.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = block_encoder(vocabulary)
        for batch in batches:
            for rows, block in text_blocks(batch):
                ids, bounds = encoder.encode(block)
                ids = np.insert(ids, bounds[1:], end_id)
                places = pa.py_buffer(((bounds + np.arange(len(bounds))) * 2).astype(np.int32))
                half = lambda values: pa.Array.from_buffers(
                    pa.binary(), len(block), [None, places, pa.py_buffer(values.astype("<u2"))])
                upper = half(ids >> 16) if ids.max(initial=0) >> 16 else pa.nulls(len(block), pa.binary())
                yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "ids": half(ids & 0xFFFF),
                                       "upper": upper})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, upper binary")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of :func:`document_tokens` in a row, and how many each document has."""
    lengths = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // 2
    ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u2").astype(np.uint32)
    if batch.column("upper").null_count < batch.num_rows:
        zeros = bytes(2 * int(lengths.max(initial=0)))
        upper = [u if u is not None else zeros[:2 * n] for u, n in zip(batch.column("upper").to_pylist(), lengths.tolist())]
        ids |= np.frombuffer(b"".join(upper), "<u2").astype(np.uint32) << 16
    return ids, lengths


def _blocks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Whole documents in a row with at least ``tokens`` ids together (fewer at the end): doc_ids, lengths, ids."""
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    size = 0

    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return (pa.concat_arrays([d for d, _, _ in held]), np.concatenate([n for _, n, _ in held]),
                np.concatenate([i for _, _, i in held]))

    for batch in batches:
        ids, lengths = _ids(batch)
        ends = np.append(0, np.cumsum(lengths))
        at = 0
        while at < len(lengths):
            to = min(int(np.searchsorted(ends, ends[at] + tokens - size)), len(lengths))
            to = max(to, at + 1)
            held.append((batch.column("doc_id").slice(at, to - at), lengths[at:to], ids[ends[at]:ends[to]]))
            size, at = size + int(ends[to] - ends[at]), to
            if size >= tokens:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def count_tokens(tokens: DataFrame) -> FrequencyTable:
    """The table for all ids of a corpus; the driver gets one row for each id of the vocabulary at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(_ids(batch)[0])
            if len(more) > len(counts):
                counts, more = more, counts
            counts[:len(more)] += more
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(seen, pa.int64()), "count": pa.array(counts[seen], pa.int64())})

    rows = tokens.select("ids", "upper").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))
    found = rows.orderBy("id").toPandas()
    return FrequencyTable.of_counts(found["id"].to_numpy(np.int64), found["count"].to_numpy(np.int64))


def write_token_files(tokens: DataFrame, folder: str, block_tokens: int = BLOCK_TOKENS,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write documents (:func:`document_tokens`) in ascending doc_id order to token files, and return their checkpoints.

    ``tokens`` is read three times, so pass a written table. NULL ids of documents come first. Beside each
    ``.tok`` file lies ``.checkpoints.jsonl`` with the rows returned for it. A repeated task writes files of
    other names, and only listed files are read. Evaluate the result once, by writing it.
    """
    table = count_tokens(tokens)
    table_path = f"{folder}/{uuid.uuid4().hex}.frequencies"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{table_path.rpartition('/')[2]}", compression=None) as out:
        out.write(table.to_bytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = fs.FileSystem.from_uri(folder)
        blocks = _blocks(batches, block_tokens)
        block = next(blocks, None)
        while block is not None:
            name, rows, offset, before = uuid.uuid4().hex, [], 0, 0
            with target.open_output_stream(f"{base}/{name}.tok", compression=None) as out, \
                    target.open_output_stream(f"{base}/{name}.checkpoints.jsonl", compression=None) as index:
                while block is not None and offset < file_bytes:
                    doc_ids, lengths, ids = block
                    raw = encode_block(table, doc_ids, lengths, ids)
                    out.write(raw)
                    rows.append({"file": f"{folder}/{name}.tok", "table": table_path, "offset": offset, "length": len(raw),
                                 "before": before, "tokens": len(ids), "first": doc_ids[0].as_py(),
                                 "last": doc_ids[-1].as_py()})
                    index.write(json.dumps(rows[-1]).encode() + b"\n")
                    offset, before = offset + len(raw), before + len(ids)
                    block = next(blocks, None)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_checkpoints)

    arrow_checkpoints = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string())
                                   for c in CHECKPOINTS.split(", ")])
    # Equal ids of documents are told apart by their content, so that no key has to stay in one range.
    order = ["doc_id", F.xxhash64("ids")]
    ordered = tokens.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.select("doc_id", "ids", "upper").mapInArrow(write, CHECKPOINTS)


def read_token_files(checkpoints: DataFrame) -> DataFrame:
    """Every document of the files that written ``checkpoints`` list: doc_id, start (ids before it), and all its ids.

    Ids are little-endian 32-bit numbers. Blocks are decoded apart from one another, in any task. A damaged block
    raises.
    """
    files = checkpoints.groupBy("file").agg(
        F.sum("tokens").alias("tokens"), F.min_by("first", "offset").alias("first"), F.max_by("last", "offset").alias("last"))
    # One row for each file, not for each block.
    order = Window.orderBy(F.asc_nulls_first("first"), F.asc_nulls_first("last"), "file")
    files = files.select("file", F.coalesce(
        F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("file_start"))
    blocks = checkpoints.join(files, "file").withColumn("start", F.col("file_start") + F.col("before"))
    tasks = max(checkpoints.sparkSession.sparkContext.defaultParallelism, checkpoints.count() // BLOCKS_PER_TASK)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, FrequencyTable] = {}
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                if row["table"] not in tables:
                    with store.open_input_file(fs.FileSystem.from_uri(row["table"])[1]) as source:
                        tables[row["table"]] = FrequencyTable.from_bytes(source.read())
                with store.open_input_file(path) as source:
                    source.seek(row["offset"])
                    doc_ids, lengths, ids = decode_block(tables[row["table"]], source.read(row["length"]))
                ends = np.append(0, np.cumsum(lengths))
                raw = ids.tobytes()
                yield pa.record_batch({
                    "doc_id": doc_ids, "start": pa.array(row["start"] + ends[:-1], pa.int64()),
                    "ids": pa.array([raw[a * 4:b * 4] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())})

    return blocks.select("file", "table", "offset", "length", "start").repartition(tasks).mapInArrow(
        read, "doc_id long, start long, ids binary")


def through_token_files(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write all documents to token files below the shared folder and read them back.

    Texts may be NULL or empty: such a document is its end id alone.
    """
    folder = scratch_folder(docs.sparkSession, "token-files")
    tokens = written(document_tokens(docs, vocabulary, end_id), "document-tokens")
    return read_token_files(written(write_token_files(tokens, folder), "checkpoints"))

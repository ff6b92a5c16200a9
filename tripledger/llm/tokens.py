"""Token ids of a published byte-level BPE vocabulary, computed once per distinct word of a block.

The vocabulary is a ``tokenizers`` JSON file with a ByteLevel pre-tokenizer. Its merges never cross
the start of a space that follows a visible character, so a text is cut there and each distinct
piece is encoded once; running text repeats most of its words. Ids equal those of
``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from tripledger.llm.blocks import TextBlock, Words

# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHE_SLOTS, CACHED_IDS = 1 << 19, 8
# Next-to-last UTF-8 bytes of the white space beyond ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[0xC2, 0x9A, 0x80, 0x81]] = True


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _copy_runs(out: np.ndarray, to: np.ndarray, source: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> None:
    """Copy runs of different lengths from ``source`` to places in ``out``."""
    for k in range(int(lengths.max(initial=0)) if len(lengths) else 0):
        if k == CACHED_IDS:
            rest = np.flatnonzero(lengths > k)
            for i in rest.tolist():
                out[to[i] + k:to[i] + lengths[i]] = source[begins[i] + k:begins[i] + lengths[i]]
            return
        alive = lengths > k
        if not alive.all():
            to, begins, lengths = to[alive], begins[alive], lengths[alive]
        out[to + k] = source[begins + k]


class BlockEncoder:
    """Encodes text blocks with the vocabulary held in ``definition`` (the JSON file's content)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("the vocabulary must be byte-level BPE")
        if spec.get("normalizer"):
            raise ValueError("a vocabulary with a normalizer is not supported")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.special = set(special)
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.width = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        # A fixed-size cache of short pieces; a slot holds the piece last seen with its hash bits.
        self.cached_hash = np.zeros(CACHE_SLOTS, np.uint64)
        self.cached_count = np.zeros(CACHE_SLOTS, np.int64)
        self.cached_ids = np.zeros((CACHE_SLOTS, CACHED_IDS), np.uint32)
        for table in (ranks, {k.encode(): i for k, i in special.items()}):
            for token, i in table.items():
                self.width[i] = len(token)

    def _pieces(self, block: TextBlock) -> Words:
        """Pieces that start at a space after a visible character, or at a text's start."""
        data, bounds = block.data, block.bounds
        start = np.zeros(len(data), bool)
        before = data[:-1]
        start[1:] = (data[1:] == 0x20) & (before > 0x20) & (before != 0x7F)
        start[2:] &= (before[1:] < 0x80) | ~_WIDE_SPACE[before[:-1]]
        start[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(start)
        return Words(block, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, bounds))

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and the bounds of each text's ids."""
        pieces = self._pieces(block)
        if not len(pieces.starts):
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        hashes = pieces.hashes()
        slots = (hashes & np.uint64(CACHE_SLOTS - 1)).astype(np.int64)
        known = self.cached_hash[slots] == hashes
        counts = np.where(known, self.cached_count[slots], 0)
        new = np.flatnonzero(~known)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, begins, lengths = self._encode_distinct(block, pieces, new[first])
            counts[new] = lengths[which]
        bounds = np.append(0, np.cumsum(counts))
        out = np.zeros(bounds[-1], np.uint32)
        old = np.flatnonzero(known)
        _copy_runs(out, bounds[old], self.cached_ids.reshape(-1), slots[old] * CACHED_IDS, counts[old])
        if len(new):
            _copy_runs(out, bounds[new], ids, begins[which], lengths[which])
            self._remember(hashes[new[first]], ids, begins, lengths)
        return out, bounds[pieces.bounds]

    def _encode_distinct(self, block: TextBlock, pieces: Words,
                         which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of some pieces in a row, and where each piece's ids begin and how many they are."""
        raw = block.data.tobytes()
        joined = b"".join([raw[s:e] for s, e in zip(pieces.starts[which].tolist(), pieces.ends[which].tolist())])
        byte_ends = np.cumsum(pieces.ends[which] - pieces.starts[which])
        ids = self._ids_of_pieces(joined, byte_ends)
        ends = np.searchsorted(np.cumsum(self.width[ids]), byte_ends) + 1
        begins = np.append(0, ends[:-1])
        return ids, begins, ends - begins

    def _remember(self, hashes: np.ndarray, ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> None:
        short = np.flatnonzero(lengths <= CACHED_IDS)
        slots, pick = np.unique((hashes[short] & np.uint64(CACHE_SLOTS - 1)).astype(np.int64), return_index=True)
        pick = short[pick]
        self.cached_hash[slots], self.cached_count[slots] = hashes[pick], lengths[pick]
        _copy_runs(self.cached_ids.reshape(-1), slots * CACHED_IDS, ids, begins[pick], lengths[pick])

    def _ids_of_pieces(self, joined: bytes, ends: np.ndarray) -> np.ndarray:
        """Ids of the distinct pieces in a row.

        Pieces that begin with a space after a visible character can be encoded as one text. Others
        (a text's first piece) may join with what stands before them and are encoded apart.
        """
        opens = np.frombuffer(joined, np.uint8)
        heads = np.append(0, ends[:-1])
        before = opens[np.maximum(heads - 1, 0)]
        wide = (before >= 0x80) & _WIDE_SPACE[opens[np.maximum(heads - 2, 0)]]
        free = (opens[heads] == 0x20) & (before > 0x20) & (before != 0x7F) & ~wide
        free[0] = True
        cuts = [*np.flatnonzero(~free | (heads == 0)).tolist(), len(heads)]
        parts = [joined[heads[a]:ends[b - 1]].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        encode = self.encoding.encode_ordinary
        if any(token.encode() in joined for token in self.special):
            encode = lambda text: self.encoding.encode(text, allowed_special="all", disallowed_special=())
        return np.concatenate([np.array(encode(p), np.uint32) for p in parts])


@lru_cache(maxsize=2)
def block_encoder(definition: str) -> BlockEncoder:
    """The encoder of a vocabulary, built once in each Python worker."""
    return BlockEncoder(definition)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Content of a vocabulary file, read by the driver; a few megabytes whatever the corpus."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]

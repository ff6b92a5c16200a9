"""Benchmark contamination by greedy string tiling: how much of a test item stands in a document, in any order.

Runs of words shared by a document and an item are found through hashed windows (seeds). The longest
match that overlaps no earlier one is marked as a tile, again and again, until none of the seed length is
left. The share of the item's words under tiles catches passages that were reordered or cut up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripledger.llm.blocks import TextBlock, text_blocks, windows
from tripledger.llm.tables import written

SEED_WORDS = 5
LEAST_COVERAGE = 0.6
BENCHMARK_BLOCK_BYTES = 8 << 20
_FILTER_BITS = 1 << 20
# Shared windows held at once. A document and an item that share more are tiled word by word.
SHARED_WINDOWS = 1 << 20

# ASCII bytes that are no letters or digits part words, so that punctuation and quotes don't matter.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Scripts that put no spaces between words (each character is a word), and other marks that part words.
_APART = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
          r"|[^\x00-\x7F\pL\pM\pN\pC]")


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Blocks of text in which ASCII bytes alone part the words of every script."""
    at = batch.schema.get_field_index("text")
    for rows, _ in text_blocks(batch):
        apart = pc.replace_substring_regex(rows.column(at).cast(pa.large_string()), _APART, r" \1 ")
        yield from text_blocks(rows.set_column(at, "text", apart))


def tiles(text_at: np.ndarray, item_at: np.ndarray, seed: int, item_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of one document and one item from their shared seeds (places in text and in item).

    Returns (place in text, place in item, words) with the longest tiles first. No word of either side is in
    two tiles, and every tile has at least ``seed`` words or the whole item.
    """
    seed = min(seed, item_words)
    order = np.lexsort((item_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(text_at - item_at) != 0) | (np.diff(item_at) != 1)) + 1
    heads, ends = np.append(0, breaks), np.append(breaks, len(order))
    queue = [(-int(e - h + seed - 1), int(item_at[h]), int(text_at[h])) for h, e in zip(heads, ends)]
    heapq.heapify(queue)
    text_used: set[int] = set()
    item_used: set[int] = set()
    found = []
    while queue:
        size, item, text = heapq.heappop(queue)
        size = -size
        free = [item + k not in item_used and text + k not in text_used for k in range(size)]
        if all(free):
            found.append((text, item, size))
            item_used.update(range(item, item + size))
            text_used.update(range(text, text + size))
            continue
        run = 0
        for k, ok in enumerate([*free, False]):
            if ok:
                run += 1
            else:
                if run >= seed:
                    heapq.heappush(queue, (-run, item + k - run, text + k - run))
                run = 0
    return found


def repetitive_tiles(text: list[int], item: list[int], seed: int) -> list[tuple[int, int, int]]:
    """The greedy tiling of :func:`tiles` from the words themselves, for texts that repeat themselves a lot.

    Their shared seeds can be as many as the product of both lengths. Here each pass reads the text once
    through a suffix automaton of the item, finds the longest matches and marks those that don't overlap, so
    memory grows with the sum of the lengths.
    """
    text, item, found = list(text), list(item), []
    while True:
        # States of the automaton: length, link, next states by word, and where the state's words first end.
        states: list[list] = [[0, -1, {}, -1]]
        last = 0
        for at, word in enumerate(item):
            if word is None:
                last = 0
                continue
            if word in states[last][2] and states[states[last][2][word]][0] == states[last][0] + 1:
                last = states[last][2][word]
                continue
            new, p = len(states), last
            states.append([states[last][0] + 1, 0, {}, at])
            while p >= 0 and word not in states[p][2]:
                states[p][2][word] = new
                p = states[p][1]
            if p >= 0:
                q = states[p][2][word]
                if states[q][0] != states[p][0] + 1:
                    states.append([states[p][0] + 1, states[q][1], dict(states[q][2]), states[q][3]])
                    copy = len(states) - 1
                    while p >= 0 and states[p][2].get(word) == q:
                        states[p][2][word] = copy
                        p = states[p][1]
                    states[q][1] = copy
                    q = copy
                if states[new][0] == states[q][0]:
                    last = q
                    continue
                states[new][1] = q
            last = new
        best, ends, state, size = seed, [], 0, 0
        for at, word in enumerate(text):
            while state and word not in states[state][2]:
                state = states[state][1]
                size = states[state][0]
            if word is not None and word in states[state][2]:
                state, size = states[state][2][word], size + 1
                if size >= best:
                    if size > best:
                        best, ends = size, []
                    ends.append((at, states[state][3]))
        if not ends:
            return found
        for text_end, item_end in ends:
            t, i = text_end - best + 1, item_end - best + 1
            # A tile of the same length that overlaps covers one of the ends.
            if None in (text[t], text[text_end], item[i], item[item_end]):
                continue
            found.append((t, i, best))
            text[t:text_end + 1] = item[i:item_end + 1] = [None] * best


class _Windows:
    """Hashed windows of one size from some items, with the item and place of each."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, places: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.items, self.places = hashes[order], items[order], places[order]
        self.filter = np.zeros(_FILTER_BITS, bool)
        self.filter[(self.hashes & np.uint64(_FILTER_BITS - 1)).astype(np.int64)] = True

    def hits(self, grams: np.ndarray, bounds: np.ndarray) -> Iterator[_Hits]:
        """Documents and items that share windows, a bounded number of shared windows at a time.

        Equal windows of a document count once here, so a text that says the same again and again costs no more
        than one that says it once.
        """
        at = np.flatnonzero(self.filter[(grams & np.uint64(_FILTER_BITS - 1)).astype(np.int64)])
        doc = np.searchsorted(bounds, at, "right") - 1
        order = np.lexsort((at, grams[at], doc))
        at, doc = at[order], doc[order]
        first = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(grams[at]) != 0))[:len(at)])
        times = np.diff(np.append(first, len(at)))
        low, high = (np.searchsorted(self.hashes, grams[at[first]], side) for side in ("left", "right"))
        count = high - low
        # Cut between documents, where the shared windows so far pass another multiple of the limit.
        ends = np.append(np.flatnonzero(np.diff(doc[first])) + 1, len(first))
        ends = ends[np.append(np.diff(np.append(0, np.cumsum(count))[ends] // SHARED_WINDOWS) != 0, True)[:len(ends)]]
        begin = 0
        for end in ends.tolist():
            part = slice(begin, end)
            which = np.repeat(np.arange(begin, end), count[part])
            known = np.arange(len(which)) + np.repeat(low[part] - np.cumsum(count[part]) + count[part], count[part])
            item, place = self.items[known], self.places[known]
            by_pair = np.lexsort((item, doc[first[which]]))
            yield _Hits(at, first, times, doc[first[which]][by_pair], item[by_pair], place[by_pair], which[by_pair])
            begin = end


class _Hits(NamedTuple):
    """Shared windows by document and item: the place in the item, and the window, whose places in the block are
    ``at[first[window]:first[window] + times[window]]``."""

    at: np.ndarray
    first: np.ndarray
    times: np.ndarray
    doc: np.ndarray
    item: np.ndarray
    place: np.ndarray
    window: np.ndarray

    def pairs(self) -> Iterator[tuple[int, int]]:
        heads = np.flatnonzero(np.append(True, (np.diff(self.doc) != 0) | (np.diff(self.item) != 0))[:len(self.doc)])
        return zip(heads.tolist(), np.append(heads[1:], len(self.doc)).tolist())

    def seeds(self, head: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All places in the block and in the item that share a window."""
        times, first = self.times[self.window[head:end]], self.first[self.window[head:end]]
        each = np.arange(int(times.sum())) + np.repeat(first - np.cumsum(times) + times, times)
        return self.at[each], np.repeat(self.place[head:end], times)


class _Seeds:
    """Windows of the seed length from all items that have one, and each shorter item as a window of its own length."""

    def __init__(self, texts: list[str | None], seed: int):
        batch = pa.record_batch({"text": pa.array([(t or "").lower() for t in texts], pa.string())})
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        self.words: list[int] = []
        self.hashes: list[np.ndarray] = []
        for _, block in _word_blocks(batch):
            words = block.runs(NOT_ALNUM)
            hashes, sizes = words.hashes(), np.diff(words.bounds)
            for size in np.unique(np.minimum(sizes[sizes > 0], seed)).tolist():
                grams, bounds = windows(hashes, words.bounds, size)
                item = np.repeat(np.arange(len(sizes)), np.diff(bounds))
                own = np.minimum(sizes[item], seed) == size
                places = np.arange(len(grams)) - bounds[:-1][item]
                found.setdefault(size, []).append((grams[own], item[own] + len(self.words), places[own]))
            self.words += sizes.tolist()
            self.hashes += np.split(hashes, words.bounds[1:-1])
        self.by_size = {size: _Windows(*map(np.concatenate, zip(*parts))) for size, parts in found.items()}


COUNTS = ("item_words", "covered_words", "longest_tile", "tiles")


def _against_block(docs: DataFrame, items: list, item_type: T.StructField, seed: int, least: float) -> DataFrame:
    """Matches of all documents with the benchmark items of one block."""
    table = docs.sparkSession.sparkContext.broadcast((_Seeds([r["text"] for r in items], seed), [r["item_id"] for r in items]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, names = table.value
        for batch in batches:
            for rows, block in _word_blocks(batch):
                words = block.runs(NOT_ALNUM)
                hashes, out = words.hashes(), []
                for size, known in seeds.by_size.items():
                    grams, bounds = windows(hashes, words.bounds, size)
                    for hits in known.hits(grams, bounds):
                        for head, end in hits.pairs():
                            doc, item = int(hits.doc[head]), int(hits.item[head])
                            if size < seed:  # one window is the whole item
                                out.append((doc, names[item], size, size, size, 1))
                                continue
                            total = seeds.words[item]
                            if (end - head) * seed < least * total:
                                continue  # even tiles that never touch could not cover enough
                            if int(hits.times[hits.window[head:end]].sum()) <= SHARED_WINDOWS:
                                at, place = hits.seeds(head, end)
                                found = tiles(at - bounds[doc], place, seed, total)
                            else:
                                text = hashes[words.bounds[doc]:words.bounds[doc + 1]]
                                found = repetitive_tiles(text.tolist(), seeds.hashes[item].tolist(), seed)
                            covered = sum(t[2] for t in found)
                            if covered >= least * total:
                                out.append((doc, names[item], total, covered, found[0][2], len(found)))
                columns = list(zip(*out)) or [()] * 6
                yield pa.record_batch([
                    rows.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_kind),
                    *[pa.array(c, pa.int64()) for c in columns[2:]]], ["doc_id", "item_id", *COUNTS])

    item_kind = pa.string() if isinstance(item_type.dataType, T.StringType) else pa.int64()
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", item_type.dataType),
                           *[T.StructField(c, T.LongType()) for c in COUNTS]])
    return docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(match, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame, seed: int = SEED_WORDS, least_coverage: float = LEAST_COVERAGE,
                 block_bytes: int = BENCHMARK_BLOCK_BYTES) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) of which it holds a large enough share.

    Returns doc_id, item_id, item_words, covered_words, longest_tile, tiles and coverage, one row per pair; repeated
    rows of either table give repeated pairs. Case and punctuation don't count; in scripts without spaces each
    character is a word. NULL and empty texts match nothing. An item shorter than a seed matches every document that
    holds all its words in a row.

    The benchmark is held against all documents in blocks of about ``block_bytes``, so what each task holds is
    bounded however large the benchmark is; one pass over the documents is made for each block.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for k in range(blocks):
        items = benchmark.where(part == k).select("item_id", "text").collect()
        frame = _against_block(docs, items, benchmark.schema["item_id"], seed, least_coverage)
        found.append(frame if blocks == 1 else written(frame, "contamination"))
    return reduce(DataFrame.unionByName, found).withColumn("coverage", F.col("covered_words") / F.col("item_words"))

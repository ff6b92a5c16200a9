"""Packing keeps every token once, fills sequences, and its bounds hold."""

import itertools
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripledger.llm.packing import best_fit_decreasing, halved_ids, pack, sequences_needed, token_pieces, whole_ids


def fewest_sequences(lengths, capacity):
    """Brute force: the least number of sequences for a few pieces."""
    for used in range(1, len(lengths) + 1):
        for places in itertools.product(range(used), repeat=len(lengths)):
            if max(np.bincount(places, lengths)) <= capacity:
                return used
    return 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=6))
def test_bound_holds_and_packing_fits(lengths):
    lengths = np.array(lengths, np.int64)
    bins = best_fit_decreasing(lengths, 12)
    used = len(set(bins.tolist()))
    assert not len(lengths) or np.bincount(bins, lengths).max() <= 12
    assert sequences_needed(lengths, 12) <= fewest_sequences(lengths.tolist(), 12) <= used


def test_pieces_hold_every_token_and_sequences_are_gapless(documents, vocabulary):
    texts = [None, "", " ", "a b c"] + [f"word{i} " * (i * 7 % 90) for i in range(60)] + ["same text"] * 5 + ["very long " * 3000]
    pieces = token_pieces(documents(texts), vocabulary, 64)
    packed = pack(pieces, 64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for row in packed:
        by_doc.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        rows = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.piece for r in rows] == list(range(len(rows)))
        assert all(r.length == 64 for r in rows[1:])
        assert [r.start for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
    for rows in by_sequence.values():
        end = 0
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 64
    needed = sequences_needed(np.array([r.length for r in packed]), 64)
    assert needed <= len(by_sequence) <= needed + 1


def test_exchange_lowers_the_count(spark):
    rows = [(i, 0, 5 if i % 2 else 6) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    alone = pack(frame, 16, pieces_per_partition=7, exchanges=0).select("sequence_id").distinct().count()
    exchanged = pack(frame, 16, pieces_per_partition=7).select("sequence_id").distinct().count()
    assert exchanged < alone


def test_no_documents(documents, vocabulary):
    assert pack(token_pieces(documents([]), vocabulary)).collect() == []


def test_ids_of_any_size_survive_being_halved(spark):
    """Ids of more than 16 bits in some pieces, in none, and pieces without ids."""
    for numbers in ([[1, 65535], [65536, 7, 2**32 - 1], [], [0]], [[5], [65535, 0]], [[]]):
        rows = [(i, bytearray(np.array(ids, "<u4").tobytes()), "x") for i, ids in enumerate(numbers)]
        pieces = spark.createDataFrame(rows, "doc_id long, ids binary, source string").coalesce(1)
        half = halved_ids(pieces)
        assert [len(r.ids) for r in half.collect()] == [2 * len(ids) for ids in numbers]
        assert whole_ids(half).columns == pieces.columns
        assert [tuple(r) for r in whole_ids(half).collect()] == rows
    assert whole_ids(halved_ids(pieces.limit(0))).collect() == []


def test_ids_are_halved_by_the_worker_that_makes_them(documents, vocabulary, capfd):
    """A second Python worker for each task would hold the same ids once more."""
    docs = documents([None, "a b c", "some words " * 900, *["x y"] * 600])
    halved = token_pieces(docs, vocabulary, 64, halved=True)
    halved.explain()
    assert capfd.readouterr().out.count("MapInArrow") == 1
    assert sorted(map(tuple, halved.collect())) == sorted(map(tuple, halved_ids(token_pieces(docs, vocabulary, 64)).collect()))
    assert sorted(map(tuple, whole_ids(halved).collect())) == sorted(map(tuple, token_pieces(docs, vocabulary, 64).collect()))

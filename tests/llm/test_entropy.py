"""Token files give back every id, place and document, and damage shows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripledger.llm import entropy
from tripledger.llm import queries as Q
from tripledger.llm.tables import written


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000), max_size=300), st.integers(1, 40))
def test_ids_survive_coding(ids, lanes):
    ids = np.array(ids, np.uint32)
    table = entropy.FrequencyTable.of_counts(*np.unique(ids, return_counts=True))
    again = entropy.FrequencyTable.from_bytes(table.to_bytes())
    assert int(table.slots.sum()) == 1 << table.bits and table.slots.min() > 0
    states, words = table.encode(ids, lanes)
    assert (again.decode(states, words, len(ids)) == ids).all()


def test_size_is_close_to_the_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    table = entropy.FrequencyTable.of_counts(*np.unique(ids, return_counts=True))
    counts = np.bincount(ids)
    share = counts[counts > 0] / len(ids)
    words = table.encode(ids.astype(np.uint32), entropy.LANES)[1]
    assert len(words) * 32 < 1.01 * len(ids) * -(share * np.log2(share)).sum()


def test_a_damaged_block_raises():
    ids = np.arange(5000, dtype=np.uint32) % 97
    table = entropy.FrequencyTable.of_counts(*np.unique(ids, return_counts=True))
    raw = entropy.encode_block(table, pa.array([4, None]), np.array([1000, 4000]), ids)
    doc_ids, lengths, back = entropy.decode_block(table, raw)
    assert doc_ids.to_pylist() == [4, None] and lengths.tolist() == [1000, 4000] and (back == ids).all()
    for at in (len(raw) - 9, len(raw) // 2):
        with pytest.raises((ValueError, IndexError)):
            entropy.decode_block(table, raw[:at] + bytes([raw[at] ^ 1]) + raw[at + 1:])


def test_documents_read_back_equal_their_tokens(spark, tmp_path):
    texts = ["A word!", None, "", "!" * 50, "long text " * 30_000, "same", "same", "Grüße 東京", "<|endoftext|>"] * 3
    docs = spark.createDataFrame([(7 * i % 27, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    docs.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = [], 0
    for doc_id, text in sorted((7 * i % 27, t) for i, t in enumerate(texts)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    out = Q.stored_tokens(spark, str(tmp_path))
    assert dict(out.dtypes) == {"doc_id": "bigint", "start": "bigint", "n_tokens": "bigint", "ids_crc32": "bigint"}
    assert sorted(map(tuple, out.collect())) == expected


def test_many_small_files_and_repeated_or_missing_ids(spark, tmp_path):
    rows = [(i % 5 or None, np.full(i, i + (i % 3 << 16), "<u4").tobytes()) for i in range(40)]
    halves = [(d, *[np.frombuffer(ids, "<u2")[k::2].tobytes() for k in (0, 1)]) for d, ids in rows]
    halves = [(d, low, high if any(high) else None) for d, low, high in halves]
    tokens = spark.createDataFrame(halves, "doc_id long, ids binary, upper binary").repartition(5)
    points = written(entropy.write_token_files(tokens, str(tmp_path / "files"), block_tokens=30, file_bytes=100), "points")
    assert points.count() > 10 and points.select("file").distinct().count() > 5
    out = sorted(entropy.read_token_files(points).collect(), key=lambda r: (r["start"], len(r["ids"])))
    assert sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in out) == sorted((d or 0, i) for d, i in rows)
    assert [r["start"] for r in out] == np.cumsum([0, *[len(r["ids"]) // 4 for r in out]])[:-1].tolist()
    assert [r["doc_id"] or 0 for r in out] == sorted(d or 0 for d, _ in rows)


def test_no_documents(spark, tmp_path):
    tokens = spark.createDataFrame([], "doc_id long, ids binary, upper binary")
    points = written(entropy.write_token_files(tokens, str(tmp_path / "none")), "points")
    assert entropy.read_token_files(points).count() == 0

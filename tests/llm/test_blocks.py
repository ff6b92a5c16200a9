"""Block-wise word splitting and hashing agree with plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripledger.llm.blocks import text_blocks, windows

WORD = re.compile("[^\x20\x09-\x0d]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbé \n\t. 😀", max_size=30)), max_size=12)


def read(texts, block_bytes, size=3):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    words, grams = [], []
    for part, block in text_blocks(batch, block_bytes=block_bytes):
        assert part.num_rows == len(block)
        found = block.runs()
        hashes = found.hashes()
        shingles, bounds = windows(hashes, found.bounds, size)
        for i in range(len(block)):
            own = slice(found.bounds[i], found.bounds[i + 1])
            words.append([(block.data[s:e].tobytes().decode(), int(h)) for s, e, h in
                          zip(found.starts[own], found.ends[own], hashes[own])])
            grams.append([int(x) for x in shingles[bounds[i]:bounds[i + 1]]])
    return words, grams


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from([1, 7, 1 << 20]))
def test_words_and_windows_match_plain_python(texts, block_bytes):
    words, grams = read(texts, block_bytes)
    expected = [WORD.findall(t or "") for t in texts]
    assert [[w for w, _ in doc] for doc in words] == expected
    by_word, by_gram = {}, {}
    for doc, hashes, shingles in zip(expected, words, grams):
        for word, (_, h) in zip(doc, hashes):
            assert by_word.setdefault(word, h) == h
        plain = [tuple(doc[i:i + 3]) for i in range(max(len(doc) - 2, min(len(doc), 1)))]
        assert len(plain) == len(shingles)
        for gram, h in zip(plain, shingles):
            assert by_gram.setdefault(gram, h) == h
    assert len(set(by_word.values())) == len(by_word)
    assert len(set(by_gram.values())) == len(by_gram)


def test_sliced_batches_and_empty_batches():
    batch = pa.record_batch({"text": pa.array(["zero", "one two", None, "three"])}).slice(1, 3)
    assert [block.text(i) for _, block in text_blocks(batch) for i in range(len(block))] == ["one two", "", "three"]
    assert list(text_blocks(batch.slice(0, 0))) == []
    assert np.array_equal(windows(np.zeros(0, np.uint64), np.array([0, 0]), 4)[1], [0, 0])

"""Block-wise token ids equal those of the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripledger.llm.blocks import text_blocks
from tripledger.llm.tokens import BlockEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pair():
    with open(PATH, encoding="utf-8") as file:
        return BlockEncoder(file.read()), Tokenizer.from_file(PATH)


def check(pair, texts):
    ours, theirs = pair
    got = []
    for _, block in text_blocks(pa.record_batch({"text": pa.array(texts, pa.string())})):
        ids, bounds = ours.encode(block)
        got += [ids[bounds[i]:bounds[i + 1]].tolist() for i in range(len(block))]
    assert got == [theirs.encode(t or "", add_special_tokens=False).ids for t in texts]


ODD = st.text(alphabet="ab A1é'sst.,!\n\t\r\x00\x1c\x7f\x85\xa0 　 日😀-", max_size=25)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(ODD, max_size=8))
def test_ids_match_on_odd_texts(pair, texts):
    check(pair, texts)


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(st.text(max_size=25), max_size=6))
def test_ids_match_on_any_text(pair, texts):
    check(pair, texts)


def test_ids_match_on_special_strings_and_empty_texts(pair):
    check(pair, [None, "", " ", "a <|endoftext|> b", "<|endoftext|>", "x" * 5000, "to be  or\n not to be" * 300])

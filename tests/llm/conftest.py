"""Fixtures for documents built by the tests."""

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Documents from texts, numbered from 0, with extra columns named like operators' own results."""
    def build(texts, partitions=3):
        rows = [(i, t, "en", "made", None if t is None else len(t)) for i, t in enumerate(texts)]
        frame = spark.createDataFrame(rows, DOCUMENT).repartition(partitions)
        return frame.selectExpr("*", "'x' as length", "1.5D as kept", "null as offset", "array(1) as hash")
    return build


@pytest.fixture(scope="session")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()

"""The whole preparation on a few documents: what each stage removes, hides and keeps."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripledger.llm import queries

ITEM = " ".join(f"question{i}" for i in range(30))


def story(name, n=70):
    return "\n".join(" ".join(f"{name}{i}x{j}" for j in range(10)) + "." for i in range(n // 10))


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up documents, one for each case."""
    texts = [story("a"), story("a"), story("b") + "\nWrite to jo@ex.org now.", "too short", story("c") + "\n" + ITEM + ".", None,
             "HOME | NEWS | MAIL | SHOP |\n" * 40, story("d", 2000)]
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages(spark, folder):
    docs = queries.table(spark, folder, "documents")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert kept == [[0, 1, 2, 4, 7], [0, 2, 4, 7], [0, 2, 7], [0, 2, 7]]
    text = {r.doc_id: r for r in docs.collect()}[2]
    assert text.text.endswith("Write to <EMAIL> now.") and text.n_chars == len(text.text)
    expected = {r.doc_id: r.text for r in docs.collect()}
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {0, 2, 7}
    # The sequences hold their pieces' tokens without gaps, and the tokens give back the prepared texts.
    sequences, pieces = {}, {}
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, ids))
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
    for parts in sequences.values():
        ends = np.cumsum([0, *[len(ids) for _, ids in sorted(parts)]]).tolist()
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in pieces.items()}
    assert all(ids[-1] == 2 for ids in texts.values())
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in texts.items()} == expected


def test_rows_with_the_same_id(spark):
    """Copies go whatever their ids; other texts stay even if they share an id with a copy."""
    texts = [(5, story("a")), (5, story("a")), (5, story("b")), (7, story("a")), (7, story("c")), (8, None), (3, story("d"))]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {texts[i] for i in (0, 2, 4, 5, 6)} and left.count() == 5

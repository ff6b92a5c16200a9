"""The registered reports against plain computations on a few documents: rows, columns and types."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripledger.llm import queries as Q
from tripledger.llm.personal import find_spans

WORD = re.compile("[^\x20\x09-\x0d]+")
STORY = " ".join(f"word{i} of the Story" for i in range(40))
TEXTS = [None, "", "One two", STORY, STORY, STORY + " and", STORY.upper(), "mail jo@ex.org or 10.0.0.1, +1 202 555 0143", "É " * 60,
         "\n".join(f"This is line number {i} of a plain text." for i in range(900)), "a b c d e f g h", "Licensed under the MIT License."]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents and pages with extra columns."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(3 * i, t, ["en", "de", None][i % 3], f"src{i % 4}", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(i, f"http://a/{i}", t) for i, t in enumerate(TEXTS)], "page_id long, url string, html string").write.parquet(
        f"{path}/pages.parquet")
    return path


DOCS = {3 * i: t or "" for i, t in enumerate(TEXTS)}


def by_id(df, key="doc_id"):
    rows = {r[key]: r for r in df.collect()}
    assert df.count() == len(rows)
    return rows


def test_packed_sequences(spark, folder):
    out = Q.packed_sequences(spark, folder)
    rows = out.collect()
    assert out.columns[:5] == ["doc_id", "piece", "start", "length", "ids_crc32"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, text in DOCS.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        first = (len(ids) - 1) % 1024 + 1
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        assert sorted(pieces[doc_id]) == [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        assert [a for a, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()


def test_document_groups(spark, folder):
    sets = {}
    for doc_id, text in DOCS.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    rows = by_id(Q.document_groups(spark, folder))
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in rows.items()} == {
        d: (len(sets[d]), group[d], group[d] == d) for d in sets}
    assert len(set(group.values())) == len(sets) - 3


def test_document_likelihoods(spark, folder):
    rows = by_id(Q.document_likelihoods(spark, folder))
    words = {d: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t)] + [None] for d, t in DOCS.items()}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in DOCS}
    counts = collections.Counter(w for d, ws in words.items() if not held[d] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for d, r in rows.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words[d])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[d], len(words[d]), sum(w in counts for w in words[d]), total)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert math.isfinite(r.score) and r.score < 0


def test_archived_pages(spark, folder):
    rows = by_id(Q.archived_pages(spark, folder), "page_id")
    payloads = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    for i, raw in payloads.items():
        holder = max(k for k, other in payloads.items() if other == raw)
        assert tuple(rows[i]) == (i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                                  *(("response", None) if holder == i else ("revisit", holder)))


def test_document_shards(spark, folder):
    rows = by_id(Q.document_shards(spark, folder))
    slots = collections.defaultdict(list)
    for d, r in rows.items():
        raw = DOCS[d].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 16, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    assert max(map(len, slots.values())) == 1


def test_document_quality_and_lengths(spark, folder):
    rows = by_id(Q.document_quality(spark, folder))
    assert {d: r.n_words for d, r in rows.items()} == {d: len(WORD.findall(t)) for d, t in DOCS.items()}
    assert "clean_text" not in rows[0] and not rows[0].kept
    limits = Q.token_lengths(spark, folder).collect()
    assert sum(r.documents for r in limits) == len(DOCS)


def test_personal_spans_and_licences(spark, folder):
    rows = by_id(Q.personal_spans(spark, folder))
    for d, text in DOCS.items():
        spans = find_spans(text)
        written = lambda kinds: ",".join(f"{k}:{a}:{b}" for k, a, b in spans if kinds is None or k in kinds)
        base = hashlib.sha256(written(Q.BASE_KINDS).encode()).hexdigest()
        counts = [sum(k == kind for k, _, _ in spans) for kind in Q.BASE_KINDS]
        assert tuple(rows[d]) == (d, *counts, base, written(None))
    assert [(r.doc_id, r.licence) for r in Q.licensed_documents(spark, folder).collect()] == [(33, "MIT")]

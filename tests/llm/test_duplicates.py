"""Groups equal those of a comparison of all pairs; sketches estimate similarity."""

import random
import re

import numpy as np

from tripledger.llm.blocks import mix
from tripledger.llm.components import connected_components
from tripledger.llm.duplicates import estimated_similarity, filled_bins, near_duplicates, registers

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_groups(texts, k, percent):
    """Smallest connected index of each text, by comparing every pair of shingle sets."""
    sets = []
    for text in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + k]) for i in range(max(len(w) - k + 1, min(len(w), 1)))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


def test_groups_match_all_pairs(documents):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    prose = lambda n: [word() for _ in range(n)]
    shared = prose(60)
    texts = [None, "", " \n", "one", "One", "a b c", "a b c d", "a b c d e", "a b c d e f g h i", "a b c d e f g h", "go " * 20000]
    for _ in range(12):
        base = prose(rng.choice([12, 40, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(9)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(base) // 30])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    drift = prose(80)  # each copy is close to the next, but not to the first
    for i in range(15):
        drift = drift[2:] + prose(2)
        texts.append(" ".join(drift))
    texts += [" ".join(shared + prose(rng.choice([5, 10, 30, 200]))) for _ in range(30)]
    expected, sizes = plain_groups(texts, 4, 80)
    rows = {r.doc_id: r for r in near_duplicates(documents(texts), 4).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == sizes
    assert [rows[i].component_id for i in range(len(texts))] == expected
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows.values())


def test_no_documents_and_repeated_rows(documents):
    assert near_duplicates(documents([])).collect() == []
    twice = documents(["a b c", "x"]).unionAll(documents(["a b c", "x"]))
    assert sorted((r.doc_id, r.component_id, r.kept) for r in near_duplicates(twice).collect()) == [(0, 0, True)] * 2 + [(1, 1, True)] * 2


def test_estimates_are_close():
    for n, share in ((4000, 0.9), (4000, 0.5), (300, 0.8), (4000, 0.0)):
        values = mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
        common = int(n * share)
        a, b = np.sort(values[:n]), np.sort(np.concatenate([values[:common], values[n:2 * n - common]]))
        estimate, _ = estimated_similarity(registers(a)[None], registers(b)[None], np.array([n]), np.array([n]))
        assert abs(estimate[0] - common / (2 * n - common)) < 0.1


def test_components_of_a_long_chain(spark):
    rows = [(i, i + 1) for i in range(200)] + [(500, 400), (300, 400), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {300: 300, 400: 300, 500: 300}


def test_bins_never_count_a_shared_shingle():
    rng = np.random.default_rng(7)
    for size, changed in ((1, 0), (1, 1), (150, 20), (5000, 400)):
        pool = np.unique(mix(rng.integers(0, 1 << 62, size + changed).astype(np.uint64)))
        a, b = pool[:size], pool[changed:]
        only = int(np.bitwise_count(filled_bins(a) & ~filled_bins(b)).sum())
        assert only <= len(np.setdiff1d(a, b))
        assert not (filled_bins(a) & ~filled_bins(a)).any()
    assert not filled_bins(np.array([], np.uint64)).any()


def test_many_copies_just_under_the_threshold(documents):
    # Most of these copies are close to all others, but only some reach the threshold.
    rng = random.Random(11)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.choice([2, 3, 4, 5])):
            copy[rng.randrange(120)] = f"x{rng.randrange(9)}"
        texts.append(" ".join(copy))
    expected, _ = plain_groups(texts, 4, 80)
    rows = {r.doc_id: r.component_id for r in near_duplicates(documents(texts), 4).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_few_links_are_joined_up_without_a_shuffle(spark, monkeypatch):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (60, 50), (70, 70)], "a long, b long")
    expected = sorted([(i, 0) for i in range(31)] + [(i, 40) for i in (40, 50, 60)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = connected_components(links)
        assert "hashpartitioning" not in found._jdf.queryExecution().toString()
        assert sorted(map(tuple, found.collect())) == expected
        monkeypatch.setattr("tripledger.llm.components.ONE_TASK_ROWS", 0)
        assert sorted(map(tuple, connected_components(links).collect())) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""The forward recursion and the counts against sums over all state paths; scores on held-out text."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripledger.llm.markov import Model, expected_counts, log_likelihoods, reestimated, score_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def small_model(rng, states=3, classes=4):
    part = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape) + 0.1)
    return Model(part(states), part(states), part(states, states), part(states, classes).T)


def path_weights(model, sequence):
    for path in itertools.product(range(len(model.start)), repeat=len(sequence)):
        p = model.start[path[0]] * model.emit[sequence[0], path[0]]
        for t in range(1, len(path)):
            p *= model.move[path[t - 1], path[t]] * model.emit[sequence[t], path[t]]
        yield path, p


def test_likelihood_and_counts_equal_sums_over_paths():
    rng = np.random.default_rng(1)
    model = small_model(rng)
    sequences = [rng.integers(0, 4, n) for n in (1, 5, 3, 5)]
    bounds = np.append(0, np.cumsum([len(s) for s in sequences]))
    got = log_likelihoods(model, np.concatenate(sequences), bounds)
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))
    for s, log in zip(sequences, got):
        total = sum(p for _, p in path_weights(model, s))
        assert math.isclose(log, math.log10(total), rel_tol=1e-9)
        for path, p in path_weights(model, s):
            start[path[0]] += p / total
            for t, state in enumerate(path):
                emit[s[t], state] += p / total
                if t:
                    move[path[t - 1], state] += p / total
    counts = expected_counts(model, sequences)
    for a, b in ((counts.start, start), (counts.move, move), (counts.emit, emit)):
        assert np.allclose(a, b)


def test_training_raises_the_likelihood():
    rng = np.random.default_rng(2)
    sequences = [np.repeat(rng.integers(0, 2), 50) * 2 + rng.integers(0, 2, 50) for _ in range(60)]
    bounds = np.arange(0, 61) * 50
    model, last = small_model(rng, 2), -np.inf
    for _ in range(6):
        now = log_likelihoods(model, np.concatenate(sequences), bounds).sum()
        assert now > last - 0.5
        last = now
        model = reestimated(expected_counts(model, sequences), np.full(4, 0.25))
    assert last > 60 * 50 * math.log10(0.25) * 0.6


def test_scores(documents):
    rng = random.Random(4)
    topics = [[f"{k}{i}" for i in range(40)] for k in ("sea", "law", "art")]
    texts = [" ".join(rng.choices(rng.choice(topics), k=60)) for _ in range(150)] + [None, "", "Sea1 NEW\tlaw2", "sea1 " * 30000]
    docs = documents(texts).drop("kept").withColumn("held_out", F.col("doc_id") % 5 == 2)
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    train = Counter(w for i, t in enumerate(tokens) if i % 5 != 2 for w in t)
    n, v = sum(train.values()), len(train)
    for carried in (1 << 19, 30):
        rows = {r.doc_id: r for r in score_documents(docs, 3, 6, carried).collect()}
        assert len(rows) == len(texts)
        for i, own in enumerate(tokens):
            r = rows[i]
            assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 2, len(own), n)
            assert r.n_known == sum(train[w] > 0 for w in own)
            assert math.isclose(r.base_score, sum(math.log10((train[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        held = [r for i, r in rows.items() if r.held_out and i < 150]
        assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_no_documents_and_no_training(documents):
    held = lambda texts, value: documents(texts).withColumn("held_out", F.lit(value))
    assert score_documents(held([], False)).collect() == []
    row = score_documents(held(["a b"], True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert math.isfinite(row.score)

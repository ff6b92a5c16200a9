"""Hidden Markov language model: trained by Baum-Welch over all documents, scored by the exact likelihood.

A state emits a word class, and the class emits the word. Frequent words are classes of their own; all
others share a class by their ending, so the model's tables have a fixed size while word counts grow with the
corpus. Expected counts are summed in each task and then across tasks; only these sums, one number for each
model parameter, reach the driver.

Counts of the most frequent words travel with the tasks, up to a fixed number of words. Rarer words are
joined with the table of all counts, where no key can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.blocks import TextBlock, text_blocks
from tripledger.llm.tables import written

OWN_CLASSES = 2048
ENDINGS = 1024
END_CLASS = OWN_CLASSES + ENDINGS
CLASSES = END_CLASS + 1
END_WORD = -1
CARRIED_WORDS = 1 << 19
SEGMENT_TOKENS = 128
SEGMENTS_AT_ONCE = 4096


@dataclass(frozen=True)
class Model:
    """start: by state, at a text's start; inner: at the start of later segments; move: from, to; emit: class, state."""

    start: np.ndarray
    inner: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and ending classes of all texts, and the bounds of each text."""
    found = block.lower_ascii().runs()
    data = found.block.data
    last = data[found.ends - 1].astype(np.int64)
    before = np.where(found.ends - found.starts > 1, data[np.maximum(found.ends - 2, 0)], 0).astype(np.int64)
    return found.hashes().view(np.int64), (last * 31 + before * 5 + (before >> 5)) % ENDINGS, found.bounds


def word_counts(docs: DataFrame) -> DataFrame:
    """word (hash), ending (class) and n over all texts; each text's end counts as a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch):
                words, endings, _ = _words(block)
                word, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.record_batch({"word": pa.array(np.append(word, END_WORD)),
                                       "ending": pa.array(np.append(endings[first], ENDINGS).astype(np.int32)),
                                       "n": pa.array(np.append(n, len(block)))})

    return docs.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("n").alias("n"))


def _least_carried(counts: DataFrame, most: int) -> int:
    """The least count such that at most ``most`` words reach it, from a histogram of fixed size."""
    step = F.floor(16 * F.log2("n"))
    total = 0
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect(), reverse=True):
        total += row.words
        if total > most:
            return int(np.floor(2 ** ((row.step + 1) / 16))) + 1
    return 1


class Vocabulary:
    """The most frequent words with their counts, and the class of every word."""

    def __init__(self, table: pa.Table):
        order = np.argsort(table["word"].to_numpy())
        self.words, self.n, self.endings = (table[c].to_numpy()[order] for c in ("word", "n", "ending"))
        self.classes = np.full(len(order), -1, np.int64)
        top = np.lexsort((self.words, -self.n))
        top = top[self.words[top] != END_WORD][:OWN_CLASSES]
        self.classes[top] = np.arange(len(top))

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each word, and its count or 0 where the word isn't carried."""
        if not len(self.words):
            return OWN_CLASSES + endings, np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        carried = self.words[at] == words
        own = np.where(carried, self.classes[at], -1)
        return np.where(own >= 0, own, OWN_CLASSES + endings), np.where(carried, self.n[at], 0)


def _encode(docs: DataFrame, vocabulary) -> DataFrame:
    """Each text as word classes, with the sums over carried words and a list of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        end_n = known.n[known.words == END_WORD].sum()
        for batch in batches:
            for rows, block in text_blocks(batch):
                words, endings, bounds = _words(block)
                classes, n = known.look_up(words, endings)
                logs, seen = (np.append(0, np.cumsum(x)) for x in (np.log10(n + 1.0), n > 0))
                rare = np.append(0, np.cumsum(n == 0))[bounds]
                symbols = np.insert(classes, bounds[1:], END_CLASS).astype("<u2")
                places = (bounds + np.arange(len(bounds))) * 2
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"),
                    "n_tokens": pa.array(np.diff(bounds) + 1),
                    "carried_known": pa.array(np.diff(seen[bounds]) + int(end_n > 0)),
                    "carried_log": pa.array(np.diff(logs[bounds]) + np.log10(end_n + 1.0)),
                    "classes": pa.Array.from_buffers(pa.binary(), len(block), [
                        None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(symbols)]),
                    "rare": pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words[n == 0]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "held_out").mapInArrow(run, (
        f"doc_id {kind}, held_out boolean, n_tokens long, carried_known long, carried_log double, classes binary, "
        "rare array<long>"))


def first_model(class_counts: np.ndarray, states: int, seed: int = 7) -> Model:
    """A start for training: states that last, each with a random tilt of the overall class shares."""
    tilt = np.random.default_rng(seed).gamma(1.0, size=(len(class_counts), states)) + 0.05
    emit = (class_counts[:, None] + 1.0) * tilt
    even = np.full(states, 1 / states)
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
    return Model(even, even, move, emit / emit.sum(axis=0))


def expected_counts(model: Model, sequences: list[np.ndarray]) -> Model:
    """Expected uses of each parameter in some class sequences (the forward-backward step).

    Long sequences are read in segments; a later segment starts from the states usual at such starts.
    """
    states = len(model.start)
    total = Model(*[np.zeros_like(x) for x in (model.start, model.inner, model.move, model.emit)])
    parts = [(s[a:a + SEGMENT_TOKENS], a > 0) for s in sequences for a in range(0, len(s), SEGMENT_TOKENS)]
    parts.sort(key=lambda part: -len(part[0]))
    for at in range(0, len(parts), SEGMENTS_AT_ONCE):
        group = parts[at:at + SEGMENTS_AT_ONCE]
        later = np.array([is_later for _, is_later in group])
        sizes = np.array([len(s) for s, _ in group])
        # alive[t] segments, the longest ones, have a token t.
        alive = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        tokens = np.zeros((len(group), sizes[0]), np.int64)
        for i, (segment, _) in enumerate(group):
            tokens[i, :len(segment)] = segment
        seen = [tokens[:n, t] for t, n in enumerate(alive)]

        forward, scale = [], []
        state = np.where(later[:, None], model.inner, model.start)
        for t, n in enumerate(alive):
            state = (state[:n] @ model.move if t else state) * model.emit[seen[t]]
            scale.append(state.sum(axis=1, keepdims=True))
            state = state / scale[t]
            forward.append(state)

        moves = np.zeros_like(model.move)
        shares = [np.zeros(0)] * len(alive)
        backward = np.ones((alive[-1], states))
        for t in range(len(alive) - 1, -1, -1):
            shares[t] = forward[t] * backward
            if t:
                ahead = backward * model.emit[seen[t]] / scale[t]
                moves += forward[t - 1][:alive[t]].T @ ahead
                backward = np.ones((alive[t - 1], states))
                backward[:alive[t]] = ahead @ model.move.T

        total.move[:] += moves * model.move
        total.start[:] += shares[0][~later].sum(axis=0)
        total.inner[:] += shares[0][later].sum(axis=0)
        symbols, weights = np.concatenate(seen), np.concatenate(shares)
        for k in range(states):
            total.emit[:, k] += np.bincount(symbols, weights[:, k], len(total.emit))
    return total


def reestimated(counts: Model, class_shares: np.ndarray) -> Model:
    """The model that expected counts give, with a little of the overall class shares mixed in."""
    part = lambda x, axis: (x + 0.1) / (x + 0.1).sum(axis=axis, keepdims=True)
    emit = counts.emit + 5.0 * class_shares[:, None]
    return Model(part(counts.start, 0), part(counts.inner, 0), part(counts.move, 1), emit / emit.sum(axis=0))


def log_likelihoods(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each whole sequence, by the forward recursion with a scale at every token."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    heads, out = bounds[:-1][order], np.zeros(len(sizes))
    alive = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    state = np.broadcast_to(model.start, (len(sizes), len(model.start)))
    for t, n in enumerate(alive):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[symbols[heads[:n] + t]]
        scale = state.sum(axis=1)
        out[:n] += np.log10(scale)
        state = state / scale[:, None]
    result = np.empty_like(out)
    result[order] = out
    return result


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), "<u2") for value in column]


def _sum_counts(encoded: DataFrame, model: Model) -> Model:
    """Expected counts over all texts: summed in each task, then by parameter across tasks."""
    shapes = [x.shape for x in (model.start, model.inner, model.move, model.emit)]
    sizes = np.cumsum([0, *[int(np.prod(s)) for s in shapes]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(sizes[-1])
        for batch in batches:
            counts = expected_counts(model, _sequences(batch.column("classes")))
            sums += np.concatenate([x.ravel() for x in (counts.start, counts.inner, counts.move, counts.emit)])
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": pa.array(cells), "value": pa.array(sums[cells])})

    table = encoded.select("classes").mapInArrow(run, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).toArrow()
    flat = np.zeros(sizes[-1])
    flat[table["cell"].to_numpy()] = table["value"].to_numpy()
    return Model(*[flat[a:b].reshape(s) for a, b, s in zip(sizes, sizes[1:], shapes)])


def score_documents(docs: DataFrame, states: int = 8, steps: int = 4, carried_words: int = CARRIED_WORDS) -> DataFrame:
    """log10 probability of every text under a model learned from the rows where ``held_out`` is false.

    ``docs`` has doc_id, text and held_out (NULL counts as false); other columns are not read. Tokens are words
    without ASCII white space, A-Z in lower case, and one end per text; a NULL or empty text is its end alone.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (word
    counts with one added, without the hidden states) and score. Repeated rows are scored one by one. Without
    training texts every word is unknown and only the number of tokens tells.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = written(word_counts(docs.where("not held_out")), "word_counts")
    least = _least_carried(counts, carried_words)
    vocabulary = Vocabulary(counts.where((F.col("n") >= least) | (F.col("word") == END_WORD)).toArrow())
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pydict()

    # Tokens and distinct words of each class; frequent words leave the class of their ending.
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for ending, n, words in zip(*by_ending.values()):
        tokens[OWN_CLASSES + ending], distinct[OWN_CLASSES + ending] = n, words
    train_tokens, train_words = int(tokens.sum()), int(distinct.sum())
    own = np.flatnonzero(vocabulary.classes >= 0)
    np.subtract.at(tokens, OWN_CLASSES + vocabulary.endings[own], vocabulary.n[own])
    np.subtract.at(distinct, OWN_CLASSES + vocabulary.endings[own], 1)
    tokens[vocabulary.classes[own]], distinct[vocabulary.classes[own]] = vocabulary.n[own], 1

    spark = docs.sparkSession
    encoded = written(_encode(docs, spark.sparkContext.broadcast(vocabulary)).withColumn(
        "row", F.monotonically_increasing_id()), "encoded")
    model = first_model(tokens, states)
    for _ in range(steps if train_tokens else 0):
        model = reestimated(_sum_counts(encoded.where("not held_out"), model), (tokens + 1) / (train_tokens + CLASSES))
    word_model = Model(model.start, model.inner, model.move, model.emit / (tokens + distinct + 1)[:, None])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _sequences(batch.column("classes"))
            bounds = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)
            scores = log_likelihoods(word_model, np.concatenate([*parts, np.zeros(0, "<u2")]), bounds)
            yield batch.drop_columns(["classes"]).append_column("classes_log", pa.array(scores))

    columns = ["row", "doc_id", "held_out", "n_tokens", "carried_known", "carried_log"]
    kinds = [f"{c} {encoded.schema[c].dataType.simpleString()}" for c in columns]
    scored = encoded.select(*columns, "classes").mapInArrow(run, ", ".join([*kinds, "classes_log double"]))
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    word_log = F.col("carried_log") + F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("carried_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (word_log - F.col("n_tokens") * float(np.log10(train_tokens + train_words + 1))).alias("base_score"),
        (word_log + F.col("classes_log")).alias("score"))

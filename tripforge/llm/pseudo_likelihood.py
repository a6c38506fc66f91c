"""Scores documents by masked pseudo-likelihood under a small bidirectional network.

Every word is predicted from the two words before it and the two after it, and
the log probabilities add up to the document's score. The vocabulary and all
word frequencies are counted over the whole corpus. The network predicts the
frequency class of a word, then the word among those of its class. Words beyond
the bounded vocabulary share ids, and each has its corpus share of its id's
probability. The network is trained where the documents are: each task trains a
copy on a part of the places of its words, the copies are averaged, and the next
round starts from the average with another part, until every place had its turn.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.storage import written
from tripforge.llm.text import as_bytes, documents
from tripforge.session import ship_package

#: Most frequent words with an id of their own; the others share ids by their hash.
VOCABULARY, SHARED_IDS = 8192, 1024
CLASSES, EMBEDDING, HIDDEN = 64, 16, 32
#: Places of the context, relative to the predicted word.
WINDOW = (-2, -1, 1, 2)
#: Rounds, each with its own part of all places, examples of a step and its size; embeddings and
#: words take longer steps, as each is part of few examples.
ROUNDS, STEP, RATE, EMBEDDING_RATE, WORD_RATE = 2, 4096, 1.0, 64, 128
#: Factor by which the steps shrink from round to round.
SHRINK = 0.25
#: Words that are handled together, at least.
GROUP = 1 << 16
#: Words that are scored together, at most; their hidden layer fits a core's cache.
SCORED = 1 << 14
#: Up to this size, exponentials and sums of them are safe as 32-bit floats.
LARGEST_EXPONENT = 60
#: Occurrences assumed of a word that the corpus does not have.
UNSEEN = 0.5
#: Models that one task adds up.
FAN_IN = 32


class WordIds:
    """Word ids by falling frequency, so that each frequency class is a run of ids."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        """counts: of `words`, then of the shared ids."""
        smoothed = counts + UNSEEN
        order = np.argsort(-smoothed, kind="stable")
        ids = np.argsort(order, kind="stable").tolist()
        self._own, self._shared = dict(zip(words, ids)), ids[len(words):]
        self.size = len(ids)
        # Classes with equal sums of the roots of counts: frequent words, which are met most often,
        # stand in small classes, so that a softmax covers the fewest words on average.
        roots = np.sqrt(smoothed[order])
        below = np.cumsum(roots) - roots
        self.classes = np.minimum(below / roots.sum() * CLASSES, CLASSES - 1).astype(np.int64)
        self.starts = np.searchsorted(self.classes, np.arange(CLASSES + 1))
        self.log_shares = np.log(smoothed[order] / np.bincount(self.classes, smoothed[order], CLASSES)[self.classes])
        #: Log of the occurrences that share an id; 0 where a word has its own.
        self.log_shared = np.where(order < len(words), 0.0, np.log(smoothed[order]))

    def encode(self, words: list[bytes]) -> list[int]:
        own, shared = self._own, self._shared
        return [own[w] if w in own else shared[zlib.crc32(w) % SHARED_IDS] for w in words]

    def rare(self, words: list[bytes]) -> list[bytes]:
        """Those of `words` that share their id with others."""
        own = self._own
        return [w for w in words if w not in own]


@dataclass
class Vocabulary:
    """The bounded ids, which every task gets, and the table (word, n) of all words."""

    ids: WordIds
    counts: DataFrame


def _groups(texts: Iterable[list[bytes]], words: WordIds) -> Iterator[tuple[np.ndarray, ...]]:
    """For every word of the texts, a group at a time: number of its text, place there, id, and ids around it."""
    reach = max(WINDOW)
    padding = [words.size] * reach

    def arrays() -> tuple[np.ndarray, ...]:
        ids, n = np.array(line, np.int32), np.array(lengths)
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(np.cumsum(n + reach) - n, n) + places
        return np.repeat(np.arange(first, first + len(n)), n), places, ids[at], ids[at[:, None] + np.array(WINDOW)]

    first, line, lengths = 0, [*padding], []
    for text in texts:
        line += words.encode(text) + padding
        lengths.append(len(text))
        if len(line) >= GROUP:
            yield arrays()
            first, line, lengths = first + len(lengths), [*padding], []
    if lengths:
        yield arrays()


class WindowNetwork:
    """Embeddings of the context words, one hidden layer, a softmax over the frequency classes and one over each class's words."""

    def __init__(self, words: WordIds):
        random = np.random.default_rng(11)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self._classes, self._starts = words.classes, words.starts
        # Short integers are sorted by their digits, which is several times faster.
        self._sortable = np.min_scalar_type(words.size)
        self.parts = [
            draw(words.size + 1, EMBEDDING) * 8, draw(len(WINDOW) * EMBEDDING, HIDDEN), np.zeros(HIDDEN, np.float32),
            # Weights of classes and of words; the last one of each is for a hidden value that is always 1.
            np.vstack([draw(HIDDEN, CLASSES), np.zeros((1, CLASSES), np.float32)]),
            np.column_stack([np.zeros((words.size, HIDDEN), np.float32), words.log_shares.astype(np.float32)])]

    def to_array(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts])

    def load(self, values: np.ndarray) -> None:
        ends = np.cumsum([part.size for part in self.parts])
        self.parts = [part.reshape(old.shape).astype(np.float32) for part, old in zip(np.split(values, ends[:-1]), self.parts)]

    def _runs(self, targets: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Places in the sorted `targets` and ids of each class that occurs there and has several words."""
        ends = np.searchsorted(targets, self._starts)
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self._starts) > 1)):
            yield slice(ends[c], ends[c + 1]), slice(self._starts[c], self._starts[c + 1])

    def step(self, contexts: np.ndarray, targets: np.ndarray, rate: float = RATE) -> None:
        """One gradient step on the words `targets` in their `contexts`."""
        order = np.argsort(targets.astype(self._sortable), kind="stable")
        contexts, targets = contexts[order], targets[order]
        embeddings, first, first_bias, second, words = self.parts
        inputs = embeddings.take(contexts, 0).reshape(len(contexts), -1)
        hidden = _with_one(inputs @ first + first_bias)
        rate /= len(targets)
        error = _softmax(hidden @ second, _small(second.T))
        error[np.arange(len(targets)), self._classes[targets]] -= 1
        back = error @ second[:-1].T
        second -= rate * (hidden.T @ error)
        small = _small(words)
        for run, ids in self._runs(targets):
            error = _softmax(hidden[run] @ words[ids].T, small)
            error[np.arange(len(error)), targets[run] - ids.start] -= 1
            back[run] += error @ words[ids, :-1]
            words[ids] -= WORD_RATE * rate * (error.T @ hidden[run])
        back *= rate * (1 - hidden[:, :-1]**2)
        to_inputs = (first @ back.T).reshape(len(WINDOW), EMBEDDING, -1) * EMBEDDING_RATE
        first -= inputs.T @ back
        first_bias -= back.sum(0)
        used = contexts.T.ravel()
        for i in range(EMBEDDING):
            embeddings[:, i] -= np.bincount(used, to_inputs[:, i].ravel(), len(embeddings))

    def scorer(self):
        """A function from contexts and the ids in them to the log probability of each id."""
        embeddings, first, first_bias, second, words = self.parts
        small = _small(second.T), _small(words)
        # What each word adds to the hidden layer at each place, so that scoring only sums rows.
        added = [embeddings @ first[i * EMBEDDING:(i + 1) * EMBEDDING] for i in range(len(WINDOW))]
        added[0] += first_bias

        def score(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
            order = np.argsort(targets.astype(self._sortable), kind="stable")
            contexts, targets = contexts[order], targets[order]
            hidden = added[0].take(contexts[:, 0], 0)
            for i, rows in enumerate(added[1:], 1):
                hidden += rows.take(contexts[:, i], 0)
            hidden = _with_one(hidden)
            found = _log_probability(hidden @ second, self._classes[targets], small[0]).astype(float)
            for run, ids in self._runs(targets):
                found[run] += _log_probability(hidden[run] @ words[ids].T, targets[run] - ids.start, small[1])
            out = np.empty(len(found))
            out[order] = found
            return out

        return score


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones(values.shape[1], values.dtype)


def _with_one(sums: np.ndarray) -> np.ndarray:
    """The hidden layer from its weighted sums, and a last value that is always 1."""
    hidden = np.ones((len(sums), sums.shape[1] + 1), np.float32)
    np.tanh(sums, out=hidden[:, :-1])
    return hidden


def _small(weights: np.ndarray) -> bool:
    """Whether exponentials stay in the range of floats, as no hidden value is beyond 1."""
    return np.abs(weights).sum(1).max() <= LARGEST_EXPONENT


def _bounded(values: np.ndarray, small: bool) -> np.ndarray:
    """`values`, lowered in place by the largest of each row unless they are small."""
    if not small:
        values -= values.max(1, keepdims=True)
    return values


def _softmax(values: np.ndarray, small: bool) -> np.ndarray:
    """Probabilities from each row of `values`, in its place."""
    np.exp(_bounded(values, small), out=values)
    values /= _row_sums(values)[:, None]
    return values


def _log_probability(values: np.ndarray, chosen: np.ndarray, small: bool) -> np.ndarray:
    """Log of the softmax of each row at its `chosen` column; `values` are overwritten."""
    found = _bounded(values, small)[np.arange(len(chosen)), chosen]
    return found - np.log(_row_sums(np.exp(values, out=values)))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over the whole texts of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in as_bytes(batch, "text"):
                counts.update(text.lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(docs: DataFrame) -> Vocabulary:
    """Ids and frequencies from counts over the whole corpus; only the bounded ids reach the driver."""
    counts = written(count_words(docs))
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY)
    frequent = top.collect()
    shared = counts.groupBy((F.crc32("word") % SHARED_IDS).alias("id")).agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(SHARED_IDS)
    for row in shared:
        totals[row["id"]] = row["n"]
    for row in frequent:
        totals[zlib.crc32(row["word"]) % SHARED_IDS] -= row["n"]
    return Vocabulary(WordIds([bytes(row["word"]) for row in frequent], np.concatenate([[row["n"] for row in frequent], totals])), counts)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, weight = None, 0.0
    for batch in batches:
        for values, n in zip(batch.column("model").to_pylist(), batch.column("n").to_pylist()):
            part = np.frombuffer(values, np.float32).astype(float)
            total, weight = part if total is None else total + part, weight + n
    if total is not None:
        yield pa.RecordBatch.from_pydict({"model": pa.array([total.astype(np.float32).tobytes()], pa.binary()), "n": [weight]})


def examples(texts: Iterable[list[bytes]], words: WordIds, turn: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contexts and ids of the places that have their turn, mixed within each group; the rounds together take every place once."""
    for _, places, ids, contexts in _groups(texts, words):
        chosen = np.random.default_rng(turn).permutation(np.flatnonzero(places % ROUNDS == turn))
        yield contexts[chosen], ids[chosen]


def train_network(docs: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
    """Rounds of training in all tasks, each followed by averaging with the examples as weights."""
    context = docs.sparkSession.sparkContext
    network = WindowNetwork(vocabulary.ids)
    words = context.broadcast(vocabulary.ids)
    tasks = docs.select("text").rdd.getNumPartitions()
    for turn in range(ROUNDS):
        start = context.broadcast(network.to_array())

        def train(batches: Iterator[pa.RecordBatch], start=start, turn=turn) -> Iterator[pa.RecordBatch]:
            own, n = WindowNetwork(words.value), 0
            own.load(start.value)
            texts = (text.lower().split() for batch in batches for text in as_bytes(batch, "text"))
            for contexts, ids in examples(texts, words.value, turn):
                for part in np.array_split(np.arange(len(ids)), -(-len(ids) // STEP)) if len(ids) else []:
                    own.step(contexts[part], ids[part], RATE * SHRINK**turn)
                n += len(ids)
            if n:
                yield pa.RecordBatch.from_pydict({"model": pa.array([(own.to_array() * np.float32(n)).tobytes()], pa.binary()), "n": [float(n)]})

        trained = docs.select("text").mapInArrow(train, "model binary, n double")
        sums = trained.repartition(tasks // FAN_IN + 1).mapInArrow(_add_up, "model binary, n double")
        total, weight = 0.0, 0.0
        for row in sums.toLocalIterator():
            total, weight = total + np.frombuffer(row["model"], np.float32).astype(float), weight + row["n"]
        if weight:
            network.load(total / weight)
    return network


def score_documents(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork) -> DataFrame:
    """doc_id, n_tokens, log_probability and its mean over the words of every row.

    Null texts and texts without words have no tokens, a sum of 0 and no mean.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.ids, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        log_probabilities = model.scorer()
        for batch in batches:
            counts, rare = [], []

            def split() -> Iterator[list[bytes]]:
                for text in as_bytes(batch, "text"):
                    found = text.lower().split()
                    counts.append(len(found))
                    rare.append(pa.array(words.rare(found), pa.binary()))
                    yield found

            sums = np.zeros(batch.num_rows)
            for numbers, _, ids, contexts in _groups(split(), words):
                for at in range(0, len(ids), SCORED):
                    part = slice(at, at + SCORED)
                    found = log_probabilities(contexts[part], ids[part]) - words.log_shared[ids[part]]
                    sums += np.bincount(numbers[part], found, batch.num_rows)
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sums), pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays(rare or [pa.array([], pa.binary())])),
            ], names=["doc_id", "n_tokens", "known", "rare"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_tokens long, known double, rare array<binary>")
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()))
    # A word's share of its id is its count over that of the id, which `known` already contains.
    rare = scored.select("row", F.explode("rare").alias("word")).join(vocabulary.counts, "word", "left")
    logs = rare.groupBy("row").agg(F.sum(F.log(F.coalesce(F.col("n").cast("double"), F.lit(UNSEEN)))).alias("rare_words"))
    total = F.col("known") + F.coalesce("rare_words", F.lit(0.0))
    return scored.drop("rare").join(logs, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_probability"), F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("mean_log_probability"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on the corpus."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    ship_package(spark)
    vocabulary = build_vocabulary(docs)
    return score_documents(docs, vocabulary, train_network(docs, vocabulary))

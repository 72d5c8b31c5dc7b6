"""Log-likelihood of documents under a gated recurrent language model.

Word counts come from all training documents. Words that are frequent enough to learn are cut into
classes, both more and larger ones the more words there are; every rarer word belongs to one more
class. The network predicts the class of the next word and the word within its class, so no output
layer spans the vocabulary; within the last class, words have their smoothed corpus frequency. The
model starts from the corpus frequencies and learns by truncated backpropagation over all training
documents: every task trains on its documents, and the weights are averaged.

Documents are scored as a whole: windows bound the memory, and the state is carried across them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiuslens.llm.language import held_out
from radiuslens.llm.ragged import gather_runs, run_sums, starts_of, text_chunks
from radiuslens.llm.tables import corpus_table, shards_for
from radiuslens.llm.words import word_hashes
from radiuslens.session import materialize

# A word is learned if it occurs this often, and at least sqrt(tokens) / LIST_GROWTH times. So the list
# grows with the square root of the corpus, as do the weights that tasks hold and exchange.
LEAST_COUNT = 5
LIST_GROWTH = 50
STATE = 16
WINDOW = 32
LANES = 2048
TRAINING_LANES = 512
# Words whose counts every task holds; those of rarer words are joined.
HEAD_WORDS = 1 << 17
# Documents per training task, and how many more for each learned word: a task's weights stay small
# beside its texts.
SHARD_ROWS = 2000
WORD_ROWS = 0.1
ROUNDS = 2
RATE = 0.2
# Weights that tasks send in one row.
BLOCK_ROWS = 4096
# The end of a document is a token of its own.
END = 0
STEP_CHARS = 1_000_000


def tokens_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each closed by the end token, and how many each text has."""
    words, bounds = word_hashes(texts)
    return np.insert(words.view(np.int64), bounds[1:], END), np.diff(bounds) + 1


def class_edges(words: int) -> np.ndarray:
    """Where the classes of a list of words start, and its end; classes of rarer words are larger."""
    classes = math.ceil(math.sqrt(words / 2))
    return np.unique(np.round(words * np.linspace(0, 1, classes + 1) ** 2).astype(np.int64))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Log probabilities by rows, in place."""
    x -= x.max(axis=1, keepdims=True)
    x -= np.log(np.exp(x).sum(axis=1, keepdims=True))
    return x


def _with_one(states: np.ndarray) -> np.ndarray:
    """States with a column of ones, which the last column of an output layer weighs."""
    return np.hstack([states, np.ones((len(states), 1), np.float32)])


@dataclass
class Network:
    """Weights by name, each a matrix. Ids below ``words`` are learned words by falling count; ``words``
    stands for any other."""

    weights: dict[str, np.ndarray]

    @property
    def words(self) -> int:
        return len(self.weights["word"])

    @classmethod
    def from_counts(cls, counts: np.ndarray, other: float) -> "Network":
        """Predicts the corpus frequencies whatever came before, until it is trained."""
        random = np.random.default_rng(7)
        edges = class_edges(len(counts))
        total = np.concatenate([[0], np.cumsum(counts)])
        biased = lambda n: np.hstack([np.zeros((len(n), STATE)), np.log(np.reshape(n, (-1, 1)))])
        weights = {
            "embedding": random.normal(0, 0.3, (len(counts) + 1, STATE)),
            "input": random.normal(0, 0.3, (STATE, 3 * STATE)),
            "state": random.normal(0, 0.1, (STATE, 3 * STATE)),
            "class": biased(np.append(np.diff(total[edges]), other + 1)),
            "word": biased(counts),
        }
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def run(self, previous: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each step of (steps, lanes) token ids; ``trace`` keeps what learning needs."""
        states = np.empty((*previous.shape, STATE), np.float32)
        inputs = self.weights["embedding"][previous] @ self.weights["input"]
        for t, x in enumerate(inputs):
            s = state @ self.weights["state"]
            gates = 1 / (1 + np.exp(-(x[:, : 2 * STATE] + s[:, : 2 * STATE])))
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + reset * s[:, 2 * STATE :])
            if trace is not None:
                trace.append((state, keep, reset, new, s[:, 2 * STATE :]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def log_likelihood(self, states: np.ndarray, target: np.ndarray, learner: "Learner | None" = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target (of its class only, for words that are not learned).

        With a ``learner``, trains the output layers and returns the gradients of the states.
        """
        w, rows, edges = self.weights, np.arange(len(target)), class_edges(self.words)
        # Targets in order, so that each class is a slice.
        order = np.argsort(target, kind="stable")
        states, target = _with_one(states)[order], target[order]
        bounds = np.searchsorted(target, edges)
        of = np.repeat(np.arange(len(edges)), np.diff(np.append(bounds, len(target))))
        logs = _log_softmax(states @ w["class"].T)
        out, back = logs[rows, of], None
        if learner:
            p = np.exp(logs)
            p[rows, of] -= 1
            back = p @ w["class"]
            learner.step("class", slice(None), p.T @ states)
        for c in np.flatnonzero(np.diff(bounds)):
            at, words = slice(bounds[c], bounds[c + 1]), slice(edges[c], edges[c + 1])
            mine, word = states[at], target[at] - edges[c]
            logs = _log_softmax(mine @ w["word"][words].T)
            out[at] += logs[rows[: len(mine)], word]
            if learner:
                p = np.exp(logs)
                p[rows[: len(mine)], word] -= 1
                back[at] += p @ w["word"][words]
                learner.step("word", words, p.T @ mine)
        place = np.argsort(order)
        return out[place], None if back is None else back[place, :STATE]


class Learner:
    """A network in training. Each row of weights has a rate that falls with the gradients it has seen."""

    def __init__(self, net: Network):
        self.net = Network({k: v.copy() for k, v in net.weights.items()})
        self.seen = {k: np.zeros(len(v), np.float32) for k, v in net.weights.items()}

    def step(self, name: str, rows: slice | np.ndarray, gradient: np.ndarray) -> None:
        self.seen[name][rows] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        self.net.weights[name][rows] -= RATE * gradient / np.sqrt(1 + self.seen[name][rows])[:, None]

    def train(self, ids: np.ndarray, lengths: np.ndarray, first: int) -> None:
        """One pass of truncated backpropagation over whole documents, with a step per window."""
        w = self.net.weights
        order, starts = np.argsort(-lengths, kind="stable"), starts_of(lengths)
        # Documents of like length run together; long and short ones take turns.
        groups = np.random.default_rng(7).permutation(np.arange(0, len(order), TRAINING_LANES))
        for a in groups:
            docs = order[a : a + TRAINING_LANES]
            state = np.zeros((len(docs), STATE), np.float32)
            for lanes, previous, target, real in _windows(gather_runs(ids, starts[docs], lengths[docs]), lengths[docs], first):
                trace = []
                states = self.net.run(previous, state[lanes], trace)
                state[lanes] = states[-1]
                back = np.zeros_like(states)
                back[real] = self.net.log_likelihood(states[real], target[real], self)[1]
                carry = np.zeros_like(states[0])
                d_input = np.empty((*previous.shape, 3 * STATE), np.float32)
                d_state = np.zeros_like(w["state"])
                for t in reversed(range(len(trace))):
                    before, keep, reset, new, memory = trace[t]
                    d = back[t] + carry
                    d_new = d * (1 - keep) * (1 - new**2)
                    d_keep = d * (before - new) * keep * (1 - keep)
                    d_reset = d_new * memory * reset * (1 - reset)
                    d_input[t] = np.hstack([d_keep, d_reset, d_new])
                    through = np.hstack([d_keep, d_reset, d_new * reset])
                    d_state += before.T @ through
                    carry = d * keep + through @ w["state"].T
                flat, d_input = previous.ravel(), d_input.reshape(-1, 3 * STATE)
                by_word = np.argsort(flat, kind="stable")
                words, at = np.unique(flat[by_word], return_index=True)
                d_words = np.add.reduceat((d_input @ w["input"].T)[by_word], at, axis=0)
                self.step("input", slice(None), w["embedding"][flat].T @ d_input)
                self.step("state", slice(None), d_state)
                self.step("embedding", words, d_words)


def _windows(ids: np.ndarray, lengths: np.ndarray, first: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(lanes, previous ids, ids, which of them are tokens) of each window; lanes by falling length."""
    starts = starts_of(lengths)
    for at in range(0, int(lengths.max(initial=0)), WINDOW):
        lanes = np.flatnonzero(lengths > at)
        steps = at + np.arange(min(WINDOW, int(lengths.max()) - at))[:, None]
        real = steps < lengths[lanes]
        place = starts[lanes] + np.minimum(steps, lengths[lanes] - 1)
        yield lanes, np.where(steps > 0, ids[np.maximum(place - 1, 0)], first), ids[place], real


def network_scores(net: Network, ids: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The network's part of each document's natural log-likelihood."""
    out = np.zeros(len(lengths))
    order, starts = np.argsort(-lengths, kind="stable"), starts_of(lengths)
    for a in range(0, len(order), LANES):
        docs = order[a : a + LANES]
        state = np.zeros((len(docs), STATE), np.float32)
        for lanes, previous, target, real in _windows(gather_runs(ids, starts[docs], lengths[docs]), lengths[docs], first):
            states = net.run(previous, state[lanes])
            state[lanes] = states[-1]
            value = np.zeros(real.shape)
            value[real] = net.log_likelihood(states[real], target[real])[0]
            out[docs[lanes]] += value.sum(axis=0)
    return out


@dataclass
class Vocabulary:
    """Counts of the head words, sorted by hash; their network ids, ``learned`` for words that are not
    learned; corpus totals."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    tokens: int
    words: int
    learned_tokens: int
    learned: int

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, or 0 outside the head; network id) of each token."""
        if not len(self.hashes):
            return np.zeros(len(tokens), np.int64), np.full(len(tokens), self.learned)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        known = self.hashes[at] == tokens
        return np.where(known, self.counts[at], 0), np.where(known, self.ids[at], self.learned)

    @property
    def end_id(self) -> int:
        return int(self.look_up(np.array([END]))[1][0])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of a text column; the end of each row counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [t or "" for t in batch.column(0).to_pylist()]
            for a, b in text_chunks(rows, STEP_CHARS):
                words, n = np.unique(tokens_of(rows[a:b])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    # The head is cut between two counts, so that no task or driver sorts the whole vocabulary.
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    inside = levels["n"][levels["words"].cumsum() <= HEAD_WORDS]
    least = int(inside.min()) if len(inside) else int(levels["n"].max() if len(levels) else 0) + 1
    enough = max(LEAST_COUNT, math.ceil(math.sqrt(totals[0] or 0) / LIST_GROWTH))
    head = counts.where(F.col("n") >= min(least, enough)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    learned = head["n"][head["n"] >= enough]
    ids = np.minimum(np.arange(len(head)), len(learned))
    order = np.argsort(head["word"].to_numpy(np.int64))
    return Vocabulary(
        head["word"].to_numpy(np.int64)[order], head["n"].to_numpy(np.int64)[order], ids[order],
        int(totals[0] or 0), totals[1], int(learned.sum()), len(learned),
    )


def training_rounds(training: DataFrame, key: str, learned: int = 0) -> list[DataFrame]:
    """The texts of each round, dealt to tasks by key and text, so copies under other keys spread out."""
    chosen = training.select("text", F.xxhash64(key, "text").alias("h"))
    shards = shards_for(training.count(), (SHARD_ROWS + WORD_ROWS * learned) * ROUNDS)
    rounds = [chosen.where(F.pmod("h", F.lit(ROUNDS)) == r) for r in range(ROUNDS)]
    return [part.repartition(shards, "h").sortWithinPartitions("h", "text").select("text") for part in rounds]


def _blocks(learner: Learner) -> Iterator[pa.RecordBatch]:
    """The trained weights and what each row has seen, without blocks that no gradient reached."""
    for name, values in learner.net.weights.items():
        for at in range(0, len(values), BLOCK_ROWS):
            seen = learner.seen[name][at : at + BLOCK_ROWS]
            if seen.any():
                columns = [[name], [at], [values[at : at + BLOCK_ROWS].tobytes()], [seen.tobytes()]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["name", "at", "value", "seen"])


def _mean_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of one block over tasks; each row counts by the gradients that it has seen."""
    total = weight = 0
    for batch in batches:
        for row in batch.to_pylist():
            seen = np.frombuffer(row["seen"], np.float32).astype(float)[:, None] + 1e-12
            total = total + seen * np.frombuffer(row["value"], np.float32).reshape(len(seen), -1)
            weight = weight + seen
    yield pa.RecordBatch.from_arrays([pa.array([row["name"]]), pa.array([row["at"]]), pa.array([(total / weight).astype(np.float32).tobytes()])], names=["name", "at", "value"])


def train_network(training: DataFrame, key: str, vocabulary: Vocabulary) -> Network:
    """Average, per round, of the networks that the tasks trained on their documents."""
    counts = np.zeros(vocabulary.learned)
    inside = vocabulary.ids < vocabulary.learned
    counts[vocabulary.ids[inside]] = vocabulary.counts[inside]
    net = Network.from_counts(counts, vocabulary.tokens - vocabulary.learned_tokens)
    for part in training_rounds(training, key, vocabulary.learned):
        shared = training.sparkSession.sparkContext.broadcast((net, vocabulary))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            net, vocabulary = shared.value
            learner = Learner(net)
            for batch in batches:
                bodies = batch.column(0).to_pylist()
                for a, b in text_chunks(bodies, 8 * STEP_CHARS):
                    tokens, lengths = tokens_of(bodies[a:b])
                    learner.train(vocabulary.look_up(tokens)[1], lengths, vocabulary.end_id)
            yield from _blocks(learner)

        blocks = part.mapInArrow(run, "name string, at long, value binary, seen binary")
        for row in blocks.groupBy("name", "at").applyInArrow(_mean_block, "name string, at long, value binary").collect():
            weights = net.weights[row["name"]]
            mean = np.frombuffer(row["value"], np.float32).reshape(-1, weights.shape[1])
            weights[row["at"] : row["at"] + len(mean)] = mean
    return net


def score_texts(texts: DataFrame, key: str, text: str, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under smoothed word counts and under the recurrent model.

    ``training`` has the columns ``key`` and ``text`` too. Returns ``key``, n_tokens, n_known (tokens that occur in
    training), train_tokens, base_score and score. A NULL text is an empty one: its end alone.
    Without training texts every token is unknown. Repeated rows all get their scores.
    """
    spark = texts.sparkSession
    training = training.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    counts = materialize(count_words(training.select("text")))
    vocabulary = read_vocabulary(counts)
    net = train_network(training, "key", vocabulary)
    shared = spark.sparkContext.broadcast((net, vocabulary))
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, vocabulary = shared.value
        for batch in batches:
            bodies = batch.column(1).to_pylist()
            for a, b in text_chunks(bodies, 8 * STEP_CHARS):
                tokens, lengths = tokens_of(bodies[a:b])
                count, ids = vocabulary.look_up(tokens)
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                log = np.log10(count + 1.0)
                columns = [lengths, run_sums((count > 0).astype(np.int64), bounds), run_sums((ids == vocabulary.learned).astype(np.int64), bounds), run_sums(log, bounds), run_sums(log * (ids == vocabulary.learned), bounds), network_scores(net, ids, lengths, vocabulary.end_id) / np.log(10)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(2).slice(a, b - a), *map(pa.array, columns)], names=["key", "content", "n_tokens", "known", "other", "log", "other_log", "network"])

    def tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value[1]
        for batch in batches:
            bodies = batch.column(1).to_pylist()
            for a, b in text_chunks(bodies, STEP_CHARS):
                tokens, lengths = tokens_of(bodies[a:b])
                row = np.repeat(np.arange(a, b), lengths)
                rare = vocabulary.look_up(tokens)[0] == 0
                take = pa.array(np.concatenate([row[rare], np.arange(a, b)]))
                # A row without a word stands for each text, to tell how often it is repeated.
                word = pa.array(np.concatenate([tokens[rare], np.zeros(b - a, np.int64)]), mask=np.arange(len(take)) >= rare.sum())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(2).take(take), word], names=["key", "content", "word"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(head, f"key {kind}, content long, n_tokens long, known long, other long, log double, other_log double, network double")
    if vocabulary.words > len(vocabulary.hashes):
        rare = rows.mapInArrow(tail, f"key {kind}, content long, word long").join(counts, "word", "left")
        rare = rare.groupBy("key", "content").agg(
            F.count_if(F.col("word").isNull()).alias("copies"), F.count("n").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("found_log")
        ).select(F.col("key").alias("k"), F.col("content").alias("c"), (F.col("found") / F.col("copies")).cast("long").alias("found"), (F.col("found_log") / F.col("copies")).alias("found_log"))
        scored = scored.join(rare, F.col("key").eqNullSafe(F.col("k")) & (F.col("content") == F.col("c")), "left")
    else:
        scored = scored.withColumns({"found": F.lit(0).cast("long"), "found_log": F.lit(0.0)})
    found_log = F.coalesce("found_log", F.lit(0.0))
    all_log = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    other_log = float(np.log10(vocabulary.tokens - vocabulary.learned_tokens + vocabulary.words - vocabulary.learned + 1))
    return scored.select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0))).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log") + found_log - F.col("n_tokens") * F.lit(all_log)).alias("base_score"),
        (F.col("network") + F.col("other_log") + found_log - F.col("other") * F.lit(other_log)).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    documents = corpus_table(spark, tables_dir, "documents")
    outside = held_out("doc_id", 7, 2)
    scores = score_texts(documents, "doc_id", "text", documents.where(~outside))
    return scores.select("doc_id", outside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Masked pseudo-likelihood of documents under a small bidirectional window network.

The network sees the two words on either side of a hidden word and predicts the
hidden word itself.  Each of the commonest words of the corpus has vectors of its
own.  Any other word is predicted by its last letter and then spelled letter by
letter, so every word has a probability, also one that the corpus does not hold.
The sum over all words, which a probability is a share of, is estimated from a
sample of them.

Every task trains a copy in numpy on its own part of the corpus, and the copies
are averaged after each round.  The summed log-probabilities of all its words
score a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.words import SPACED, Words, pieces, text_buffer, words_of
from roadstats.session import materialize

#: Places of the context words, seen from the hidden one.
CONTEXT = (-2, -1, 1, 2)
REACH = max(CONTEXT)
#: Stands in the place of an ending where counts are of pairs of letters.
_LETTERS = -1


@dataclass(frozen=True)
class Shape:
    """``common`` words have vectors of ``hidden`` numbers, the others share those of ``endings`` endings.

    ``sample`` words stand for all others in a prediction.  These numbers, and not
    the corpus, set the size of a model.
    """

    common: int = 32768
    endings: int = 24
    sample: int = 64
    hidden: int = 16
    batch: int = 2048
    rate: float = 0.1


@dataclass
class Vocabulary:
    """The entries that the network predicts: common words by their sorted hashes, then endings.

    ``share`` is the part of the corpus that each entry makes up, and ``letters``
    the log-probability of each of `_letter_pairs`.
    """

    hashes: np.ndarray
    share: np.ndarray
    letters: np.ndarray
    endings: int

    def __post_init__(self) -> None:
        # The first hashes of each value of the top bits, where a search begins.
        self._first = np.searchsorted(self.hashes >> np.uint64(48), np.arange((1 << 16) + 1)).astype(np.int32)
        self._most = int(np.diff(self._first).max())

    def entries(self, words: Words, data: np.ndarray) -> np.ndarray:
        """The entry of each word."""
        out = len(self.hashes) + SPACED.fold[data[words.end - 1]].astype(np.int64) % self.endings
        if len(self.hashes):
            at = self._first[words.hashes >> np.uint64(48)]
            for step in range(self._most):
                near = np.minimum(at + step, len(self.hashes) - 1)
                out = np.where(self.hashes[near] == words.hashes, near, out)
        return out

    def spelling(self, words: Words, data: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The log-probability of each word given its entry: 0 for a common word."""
        follow, begin = _letter_pairs(words, data, self.endings)
        total = np.concatenate([[0], np.cumsum(self.letters[follow], dtype=np.float64)])
        return np.where(entries < len(self.hashes), 0, total[words.end] - total[words.start] + self.letters[begin])


def _letter_pairs(words: Words, data: np.ndarray, endings: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for each letter with what follows it, and for the beginning of each word with its first letter.

    A word is spelled from its end: the last letter follows from the ending.
    """
    letter = SPACED.fold[data].astype(np.int32)
    after = np.append(letter[1:], 0)
    after[words.end - 1] = 256 + letter[words.end - 1] % endings
    return after * 256 + letter, letter[words.start] * 256 + ord(" ")


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``rows``, which are below ``n``, and the sum of the values of each."""
    place, width = np.zeros(n, np.int64), values.shape[1]
    place[rows] = 1
    found = np.flatnonzero(place)
    place[found] = np.arange(0, len(found) * width, width)
    at = place[rows][:, None] + np.arange(width)
    return found, np.bincount(at.ravel(), values.ravel()).astype(np.float32).reshape(-1, width)


class WindowNetwork:
    """Joins the vectors of the entries around a word and predicts the entry of the word.

    It reads rows of entries, see `_in_a_row`.  All weights are rows of one table:
    for each entry its vector within a context, then that as a prediction; and the
    hidden layer.
    """

    def __init__(self, shape: Shape, share: np.ndarray, weights: np.ndarray | None = None):
        share = np.append(share, np.float32(0))  # the edge of a text is never predicted
        n, h = len(share), shape.hidden
        if weights is None:
            weights = np.zeros((n + len(CONTEXT) * h // 2, 2 * h), np.float32)
            start = np.random.default_rng(5)
            weights[:n, :h] = start.normal(0, 0.3, (n, h))
            weights[n:] = start.normal(0, h ** -0.5, (len(CONTEXT) * h // 2, 2 * h))
        self.weights, self.seen = weights, np.zeros(len(weights), np.int64)
        self.entries, self.layer = weights[:n], weights[n:].reshape(-1, h)
        self._squares = np.full(weights.shape, 1e-2, np.float32)
        self._shape, self._share, self._upto = shape, share, np.cumsum(share, dtype=np.float64)

    def predict(self, row: np.ndarray, turn: float = 0.5) -> tuple[np.ndarray, ...]:
        """The log-probability of each entry of a row but the outer ones, and what `learn` needs of the way there.

        Entries are sampled evenly by their share; ``turn``, from 0 to 1, moves the sample.
        """
        size, entries, h = self._shape.sample, row[REACH:-REACH], self._shape.hidden
        sample = np.searchsorted(self._upto, (np.arange(size) + turn) * (self._upto[-1] / size))
        vectors, joined = self.entries.take(row, 0), np.empty((len(entries), len(CONTEXT) * h), np.float32)
        for p, step in enumerate(CONTEXT):
            joined[:, p * h:(p + 1) * h] = vectors[REACH + step:REACH + step + len(entries), :h]
        hidden = np.tanh(joined @ self.layer)
        hidden[:, -1] = 1  # for a bias
        target, against = vectors[REACH:-REACH, h:], self.entries[sample, h:]
        own = np.einsum("ij,ij->i", hidden, target)
        others = against @ hidden.T
        top = np.maximum(own, others.max(0))
        others -= top
        np.exp(others, out=others)
        own = np.exp(own - top)
        # The sample stands for all entries but the own one, so that one is taken out of it.
        twice = np.bincount(sample, minlength=len(self._share)).astype(np.float32).take(entries)
        share = self._share.take(entries)
        scale = (1 - share) / np.maximum(size - twice, 1)
        rest = np.maximum(others.sum(0) - twice * own, 0) * scale
        total = share * own + rest + np.float32(1e-30)
        return np.log(share * own / total + np.float32(1e-30)), joined, hidden, target, sample, against, others, (
            (share > 0) * scale / total), (share > 0) * (rest + twice * own * scale) / total

    def learn(self, row: np.ndarray, turn: float) -> None:
        """One AdaGrad step on the summed cross-entropy of the entries of a row but the outer ones."""
        _, joined, hidden, target, sample, against, others, scale, missed = self.predict(row, turn)
        others *= scale
        missed = missed[:, None]
        inner = others.T @ against
        inner -= missed * target
        inner *= 1 - hidden ** 2
        around, n, h = inner @ self.layer.T, len(row), self._shape.hidden
        change = np.zeros((n + len(sample), 2 * h), np.float32)
        for p, step in enumerate(CONTEXT):
            change[REACH + step:REACH + step + len(inner), :h] += around[:, p * h:(p + 1) * h]
        np.multiply(hidden, -missed, out=change[REACH:n - REACH, h:])
        change[n:, h:] = others @ hidden
        rows, change = _sums(np.concatenate([row, sample]), change, len(self._share))
        rows = np.concatenate([rows, np.arange(len(self._share), len(self.weights))])
        change = np.concatenate([change, (joined.T @ inner).reshape(-1, 2 * h)])
        squares = self._squares.take(rows, 0)
        squares += change * change
        self._squares[rows] = squares
        change *= self._shape.rate
        change /= np.sqrt(squares, out=squares)
        self.weights[rows] = self.weights.take(rows, 0) - change
        self.seen[rows] += 1


def _in_a_row(entries: np.ndarray, words: Words, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all texts with edges before, between and after them, and where each word stands."""
    at = np.arange(len(entries)) + REACH * (words.owner() + 1)
    row = np.full(len(entries) + REACH * len(words.first), edge, np.int64)
    row[at] = entries
    return row, at


def _parts(row: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """``size`` entries at a time, with those around them."""
    for at in range(REACH, len(row) - REACH, size):
        yield row[at - REACH:min(at + size, len(row) - REACH) + REACH]


@dataclass
class MaskedModel:
    """What scoring needs; its size depends on ``shape`` alone."""

    shape: Shape
    vocabulary: Vocabulary
    weights: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The summed log-probability of the words of each text, and how many there are."""
        words, (data, _) = words_of(texts, SPACED), text_buffer(texts)
        total = np.zeros(len(words.hashes) + 1)
        if len(words.hashes):
            network = WindowNetwork(self.shape, self.vocabulary.share, self.weights)
            entries = self.vocabulary.entries(words, data)
            row, at = _in_a_row(entries, words, len(self.vocabulary.share))
            found = np.concatenate([network.predict(part)[0] for part in _parts(row, self.shape.batch)])
            each = self.vocabulary.spelling(words, data, entries) + found[at - REACH]
            np.cumsum(each, out=total[1:])
        return total[words.first[1:]] - total[words.first[:-1]], words.counts()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from pieces(batch["text"])


def _vocabulary(texts: DataFrame, shape: Shape) -> Vocabulary:
    """The commonest words, the shares of all entries, and how the words of ``texts`` are spelled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            words, (data, _) = words_of(part, SPACED), text_buffer(part)
            if not len(words.hashes):
                continue
            found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            ending = SPACED.fold[data[words.end[first] - 1]].astype(np.int32) % shape.endings
            # Each word counts once for its letters, as it is the rare ones that get spelled.
            follow, begin = _letter_pairs(words, data, shape.endings)
            within = np.zeros(len(data) + 1, np.int8)
            within[words.start[first]] += 1
            within[words.end[first]] -= 1
            pairs = np.bincount(np.concatenate([follow[np.cumsum(within[:-1]) > 0], begin[first]]))
            held = np.flatnonzero(pairs)
            yield pa.RecordBatch.from_pydict({
                "ending": np.concatenate([ending, np.full(len(held), _LETTERS, np.int32)]),
                "word": np.concatenate([found.view(np.int64), held]), "n": np.concatenate([n, pairs[held]])})

    counted = texts.mapInArrow(count, "ending int, word long, n long").groupBy("ending", "word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "word_counts")
    whole = counted.where(F.col("ending") != _LETTERS)
    top = whole.orderBy(F.desc("n"), "word").limit(shape.common).toPandas()
    hashes, times = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(float)
    order = np.argsort(hashes)
    by_ending = whole.groupBy("ending").agg(F.sum("n").alias("n")).toPandas()
    others = np.bincount(by_ending["ending"], by_ending["n"], shape.endings) - np.bincount(top["ending"], times, shape.endings)
    share = np.concatenate([times[order], others + 0.5])
    spelled = counted.where(F.col("ending") == _LETTERS).toPandas()
    letters = np.full((256 + shape.endings) * 256, 0.1)
    letters[spelled["word"].to_numpy(int)] += spelled["n"].to_numpy(float)
    letters = letters.reshape(-1, 256)
    letters = np.log(letters / letters.sum(1, keepdims=True)).astype(np.float32).ravel()
    return Vocabulary(hashes[order], (share / share.sum()).astype(np.float32), letters, shape.endings)


def train(docs: DataFrame, text: str = "text", shape: Shape = Shape(), rounds: int = 2) -> MaskedModel:
    """Learn from every word of ``docs``; each round goes through the whole corpus once."""
    texts = docs.select(F.col(text).alias("text"))
    vocabulary = _vocabulary(texts, shape)
    weights, columns = WindowNetwork(shape, vocabulary.share).weights, [f"v{i}" for i in range(2 * shape.hidden)]
    for _ in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            network, turns = WindowNetwork(shape, vocabulary.share, start.copy()), np.random.default_rng(5)
            for part in _pieces(batches):
                words, (data, _) = words_of(part, SPACED), text_buffer(part)
                if not len(words.hashes):
                    continue
                row, _ = _in_a_row(vocabulary.entries(words, data), words, len(vocabulary.share))
                for some in _parts(row, shape.batch):
                    network.learn(some, turns.random())
            rows = np.flatnonzero(network.seen)
            yield pa.RecordBatch.from_pydict({"place": rows, "seen": network.seen[rows]}
                                             | dict(zip(columns, network.weights[rows].T.copy(), strict=True)))

        # A row counts for as many steps as changed it.
        mean = (texts.mapInArrow(learn, "place long, seen long, " + ", ".join(f"{c} float" for c in columns)).groupBy("place")
                .agg(*((F.sum(F.col(c) * F.col("seen")) / F.sum("seen")).cast("float").alias(c) for c in columns)).toPandas())
        weights = weights.copy()
        weights[mean["place"].to_numpy(int)] = mean[columns].to_numpy(np.float32)
    return MaskedModel(shape, vocabulary, weights)


def score_documents(docs: DataFrame, model: MaskedModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, ``log_likelihood`` and ``mean_log_likelihood``.

    New columns replace columns of the same name, all others stay.  A NULL or
    blank text has no tokens, a likelihood of 0 and no mean.  Long texts are
    scored whole.
    """
    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(part) for part in pieces(texts)] or [(np.zeros(0), np.zeros(0, int))]
        total, n = (np.concatenate(column) for column in zip(*found, strict=True))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(total, pa.float64())], ["n", "total"])

    found = docs.withColumn("_score", F.arrow_udf(score, "n long, total double")(F.col(text)))
    return found.withColumns({
        "n_tokens": F.col("_score.n"), "log_likelihood": F.col("_score.total"),
        "mean_log_likelihood": F.when(F.col("_score.n") > 0, F.col("_score.total") / F.col("_score.n"))}).drop("_score")

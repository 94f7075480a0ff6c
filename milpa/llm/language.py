"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word (or 32-byte piece of a longer one) from both sides and
gives every byte position a probability for each language; a document's
probabilities are the mean over all its positions. As a word always gets the same
labels, each distinct word is read once and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from milpa.llm.text import Words, word_chunks
from milpa.llm.training import Adam, label_sample
from milpa.session import ship_to_workers

#: Labelled documents to learn from, about, and how many of each language at least, if there are.
TRAINING_TEXTS, LANGUAGE_TEXTS = 2000, 100
STATES, STEPS, BATCH = 12, 900, 512
PIECE_BYTES = 32
#: Distinct words whose labels a task remembers.
KNOWN_WORDS = 1_000_000
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Direction:
    """A gated recurrent layer that reads byte codes (texts x positions) from left to right."""

    def __init__(self, random: np.random.Generator) -> None:
        self.inputs = random.normal(0, 0.3, (256, 3 * STATES)).astype(np.float32)
        self.inner = random.normal(0, STATES ** -0.5, (STATES, 3 * STATES)).astype(np.float32)

    def read(self, codes: np.ndarray, trace: list | None = None) -> list[np.ndarray]:
        """The state after every position; ``trace`` gets what ``learn`` needs."""
        n, state, states = STATES, np.zeros((len(codes), STATES), np.float32), []
        for column in codes.T:
            given, own = self.inputs[column], state @ self.inner
            gates = _sigmoid(given[:, :2 * n] + own[:, :2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n:] + reset * own[:, 2 * n:])
            if trace is not None:
                trace.append((column, state, keep, reset, new, own[:, 2 * n:]))
            state = new + keep * (state - new)
            states.append(state)
        return states

    def learn(self, trace: list, errors: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``inner``, by backpropagation through time."""
        inner, error, columns, given = np.zeros_like(self.inner), 0, [], []
        for (column, before, keep, reset, new, own), direct in zip(reversed(trace), reversed(errors)):
            error = error + direct
            d_keep = error * (before - new) * keep * (1 - keep)
            d_new = error * (1 - keep) * (1 - new * new)
            d_reset = d_new * own * reset * (1 - reset)
            d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            inner += before.T @ d_own
            columns.append(column)
            given.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
            error = error * keep + d_own @ self.inner.T
        codes, given = np.concatenate(columns), np.concatenate(given)
        order = np.argsort(codes, kind="stable")
        seen, first = np.unique(codes[order], return_index=True)
        inputs = np.zeros_like(self.inputs)
        inputs[seen] = np.add.reduceat(given[order], first, axis=0)
        return [inputs, inner]


class Network(NamedTuple):
    """Both directions, the output layer, and the languages it tells apart."""

    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray
    languages: list[str]

    def _logits(self, ahead: list[np.ndarray], back: list[np.ndarray]) -> np.ndarray:
        states = np.concatenate([np.stack(ahead), np.stack(back[::-1])], axis=2)
        return states @ self.output + self.bias

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each language at every position (positions x texts x languages)."""
        logits = self._logits(self.forward.read(codes), self.backward.read(codes[:, ::-1]))
        raised = np.exp(logits - logits.max(axis=2, keepdims=True))
        return raised / raised.sum(axis=2, keepdims=True)


def pieces(words: Words) -> tuple[Words, np.ndarray]:
    """Words cut into pieces of at most PIECE_BYTES, and the number of the text each belongs to."""
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    parts = -(-(words.stops - words.starts) // PIECE_BYTES)
    word = np.repeat(np.arange(len(parts)), parts)
    place = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = words.starts[word] + place * PIECE_BYTES
    return Words(words.data, starts, np.minimum(starts + PIECE_BYTES, words.stops[word]), words.first), texts[word]


def _by_length(words: Words, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``chosen`` words in blocks of equal length: their places in ``chosen`` and their bytes."""
    lengths = (words.stops - words.starts)[chosen]
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for at in range(0, len(own), 8192):
            block = own[at:at + 8192]
            yield block, words.data[words.starts[chosen[block]][:, None] + np.arange(length)]


def train_network(texts: list[str], languages: list[str], seed: int = 5) -> Network:
    """Learn to label the bytes of words with their document's language."""
    names, targets = np.unique(np.array(languages, dtype=str), return_inverse=True)
    random = np.random.default_rng(seed)
    network = Network(Direction(random), Direction(random), np.zeros((2 * STATES, len(names)), np.float32),
                      np.zeros(len(names), np.float32), [str(name) for name in names])
    lots: dict[int, list] = {}
    for row, end, words in word_chunks(pa.array(texts, pa.string())):
        words, text = pieces(words)
        for block, codes in _by_length(words, np.arange(len(words.starts))):
            lots.setdefault(codes.shape[1], []).append((codes, targets[row:end][text[block]]))
    if not lots or len(names) < 2:
        return network
    stock = [[np.concatenate(part) for part in zip(*lot)] for lot in lots.values()]
    weight = np.array([codes.size for codes, _ in stock], dtype=float)
    both = [network.forward, network.backward]
    adam = Adam([*(w for d in both for w in (d.inputs, d.inner)), network.output, network.bias], 0.01)
    for step in range(STEPS):
        adam.rate = 0.01 * (1 - step / STEPS) + 0.0005
        codes, target = stock[random.choice(len(stock), p=weight / weight.sum())]
        rows = random.integers(0, len(codes), BATCH)
        codes, target = codes[rows], target[rows]
        traces = [[], []]
        ahead, back = (d.read(c, t) for d, c, t in zip(both, (codes, codes[:, ::-1]), traces))
        states = np.concatenate([np.stack(ahead), np.stack(back[::-1])], axis=2)
        logits = states @ network.output + network.bias
        error = np.exp(logits - logits.max(axis=2, keepdims=True))
        error /= error.sum(axis=2, keepdims=True)
        error[:, np.arange(BATCH), target] -= 1
        error /= error.shape[0] * BATCH
        flat = error.reshape(-1, len(names))
        inward = error @ network.output.T
        adam.update([*both[0].learn(traces[0], list(inward[:, :, :STATES])),
                     *both[1].learn(traces[1], list(inward[::-1, :, STATES:])),
                     states.reshape(-1, 2 * STATES).T @ flat, flat.sum(axis=0)])
    return network


class WordLabels:
    """Summed position probabilities of distinct words, computed once and remembered up to a bound."""

    def __init__(self, network: Network) -> None:
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.sums = np.zeros((0, len(self.network.languages)), np.float32)

    def look_up(self, words: Words) -> np.ndarray:
        keys, first, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        sums = np.empty((len(keys), self.sums.shape[1]), np.float32)
        sums[known] = self.sums[at[known]]
        new = np.flatnonzero(~known)
        for block, codes in _by_length(words, first[new]):
            sums[new[block]] = self.network.label(codes).sum(axis=0)
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.sums = np.insert(self.sums, at[new], sums[new], axis=0)
        return sums[back]


def lettered(text: Column) -> Column:
    """Whether a text has a letter; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, learn_from: Column | None = None, carry: Sequence[str] = ("doc_id",),
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of every document.

    Learns from about TRAINING_TEXTS of the documents that have an id and a
    language (and meet ``learn_from``), by text alone; of a rare language, from
    about LANGUAGE_TEXTS or all there are. Returns, per input row:
    ``document`` (a struct of the columns ``carry``), ``lang_pred`` and ``score``,
    the language's mean probability over the whole text. Null texts, texts without
    a letter, and all texts where nothing can be learnt get ``und`` with score 0.
    Ties go to the first language by name; repeated rows get equal results; an
    empty table gives an empty result.
    """
    ship_to_workers(docs.sparkSession)
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    known = known if learn_from is None else known.filter(learn_from)
    sample = label_sample(known.select(id_col, text_col, lang_col), TRAINING_TEXTS, LANGUAGE_TEXTS, id_col, lang_col)
    sample = sorted(sample.collect(), key=lambda row: (row[id_col], row[text_col] or ""))
    network = train_network([row[text_col] or "" for row in sample], [row[lang_col] for row in sample])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, names = WordLabels(network), np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for row, end, words in word_chunks(batch["text"]):
                words, text = pieces(words)
                sums = labels.look_up(words) if network.languages else np.zeros((len(text), 0))
                total = np.stack([np.bincount(text, column, end - row) for column in sums.T] or
                                 [np.zeros(end - row)], axis=1)
                size = np.bincount(text, words.stops - words.starts, end - row)
                best, found = total.argmax(axis=1), batch["lettered"].slice(row, end - row).to_numpy(False).astype(bool)
                found &= bool(network.languages)
                score = np.where(found, total.max(axis=1) / np.maximum(size, 1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    batch["document"].slice(row, end - row), pa.array(names[np.where(found, best, -1)], pa.string()),
                    pa.array(np.clip(score, 0, 1))], ["document", "lang_pred", "score"])

    chosen = docs.select(F.struct(*carry).alias("document"), F.col(text_col).alias("text"),
                         lettered(F.col(text_col)).alias("lettered"))
    return chosen.mapInArrow(predict, StructType([
        chosen.schema["document"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))

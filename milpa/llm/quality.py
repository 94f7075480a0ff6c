"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own shape and that of its neighbours,
and the chain ties the labels of adjacent lines together. A document's quality is
the mean probability of "good" over its lines, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milpa.llm.text import binary_parts, chunks, split_words
from milpa.llm.training import Adam, bounded_sample
from milpa.session import ship_to_workers

#: Labelled documents to learn from, about.
TRAINING_TEXTS = 3000
STEPS, RATE, SHRINK = 250, 0.05, 1e-3

_ASCII = np.arange(256)
_LETTER = ((_ASCII | 32) >= 97) & ((_ASCII | 32) <= 122) | (_ASCII >= 128)
_UPPER = (_ASCII >= 65) & (_ASCII <= 90)
_DIGIT = (_ASCII >= 48) & (_ASCII <= 57)
_MARK = (_ASCII > 32) & ~_LETTER & ~_DIGIT & (_ASCII < 127)
_STOP = np.isin(_ASCII, [ord(c) for c in ".!?"])


class Lines(NamedTuple):
    """Features of all lines of some texts, their weights, and each text's first line."""

    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Split texts at line feeds and describe every line; each text has at least one line."""
    breaks = np.flatnonzero(data == 10) + 1
    # A text's start begins a line; so does each place after a line feed inside a text.
    inner = breaks[~np.isin(breaks, offsets)]
    starts = np.sort(np.concatenate([offsets[:-1], inner]), kind="stable")
    bounds = np.append(starts, offsets[-1])
    first = np.searchsorted(inner, offsets) + np.arange(len(offsets))
    sizes = np.diff(bounds)
    words = split_words(data, bounds)
    counts, hashes = np.diff(words.first), words.hashes()
    line = np.repeat(np.arange(len(sizes)), counts)
    order = np.lexsort((hashes, line))
    again = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (line[order][1:] == line[order][:-1])])
    kinds = [_sums(table[data], bounds) for table in (_LETTER, _UPPER, _DIGIT, _MARK, _STOP)]
    tails = _MARK[data[words.stops - 1]] if len(words.stops) else np.zeros(0, bool)
    alone = _MARK[data[words.starts]] & (words.stops - words.starts == 1) if len(words.stops) else tails
    each, size = np.maximum(counts, 1), np.maximum(sizes, 1)
    repeated = _sums(again, words.first)
    own = np.stack([
        np.log1p(sizes), np.log1p(counts), kinds[0] / each / 10, *(k / size * 4 for k in kinds),
        kinds[3] / each, _sums(tails, words.first) / each, _sums(alone, words.first) / each,
        repeated / each, np.sqrt(repeated / each), (counts == 0).astype(float), kinds[4] / each * 4], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    edge = np.zeros((len(own), 3))
    edge[:, 0] = 1
    edge[first[:-1], 1], edge[first[1:] - 1, 2] = 1, 1
    return Lines(np.concatenate([own, before, after, edge], axis=1), sizes + 1.0, first)


def _products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Product of each text's 2 x 2 matrices up to every line, up to a factor.

    ``steps`` is 2 x 2 x lines; ``place`` counts the lines before each in its text.
    Every pass doubles the stretch that a product covers, so a text of a million
    lines takes twenty passes.
    """
    reach, at = 1, np.flatnonzero(place >= 1)
    while len(at):
        left, right = steps.take(at - reach, axis=2), steps.take(at, axis=2)
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        steps[:, :, at] = product / product.max(axis=(0, 1))
        reach *= 2
        at = at[place[at] >= reach]
    return steps


def marginals(pull: np.ndarray, first: np.ndarray, chain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    ``pull`` is each line's log odds of good, ``chain[i, j]`` the score of label i
    before label j. Returns each line's probability of good, and the expected number
    of transitions.
    """
    counts = np.diff(first)
    before = np.arange(len(pull)) - np.repeat(first[:-1], counts)
    after = np.repeat(counts, counts) - 1 - before
    pull = np.clip(pull, -50, 50)
    local = np.exp(np.stack([-np.maximum(pull, 0), np.minimum(pull, 0)]))
    moves = np.exp(chain - chain.max())[:, :, None]
    onward = np.where(before > 0, moves, 1) * local
    ahead = _products(onward, before)[0]
    at = np.flatnonzero(before > 0)
    inward = np.ones_like(onward)
    inward[:, :, at - 1] = local[:, None, at] * moves.transpose(1, 0, 2)
    back = _products(inward[:, :, ::-1].copy(), after[::-1])[0, :, ::-1]
    both = ahead * back
    pairs = ahead[:, None, at - 1] * moves * (local * back)[:, at]
    return both[1] / both.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


class LineModel(NamedTuple):
    """Feature scaling, line weights and transition scores; ``slope`` and ``shift`` calibrate documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    calibration: np.ndarray

    def raw(self, lines: Lines) -> np.ndarray:
        pull = (lines.features - self.centre) / self.spread @ self.weights
        good, _ = marginals(pull, lines.first, self.chain)
        return np.add.reduceat(good * lines.sizes, lines.first[:-1]) / np.add.reduceat(lines.sizes, lines.first[:-1])

    def score(self, lines: Lines) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        return 1 / (1 + np.exp(-(_odds(self.raw(lines)) * self.calibration[0] + self.calibration[1])))


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def train_lines(texts: list[str], labels: list[int]) -> LineModel:
    """Fit the field by maximum likelihood; the lines of a text take its label."""
    lines = line_features(*binary_parts(pa.array(texts, pa.string())))
    label = np.array(labels, dtype=float)
    target = np.repeat(label, np.diff(lines.first))
    centre, spread = lines.features.mean(axis=0), lines.features.std(axis=0)
    centre[spread < 1e-9], spread[spread < 1e-9] = 0, 1
    scaled = (lines.features - centre) / spread
    weights, chain = np.zeros(scaled.shape[1]), np.zeros((2, 2))
    moves = np.diff(lines.first) - 1
    seen = np.diag([moves[label == 0].sum(), moves[label == 1].sum()]).astype(float)
    adam = Adam([weights, chain], RATE)
    for _ in range(STEPS):
        good, pairs = marginals(scaled @ weights, lines.first, chain)
        adam.update([scaled.T @ (good - target) / len(texts) + SHRINK * weights,
                     (pairs - seen) / len(texts) + SHRINK * 10 * chain])
    calibration = np.array([1.0, 0.0])
    model = LineModel(centre, spread, weights, chain, calibration)
    odds = _odds(model.raw(lines))
    adam = Adam([calibration], RATE)
    for _ in range(STEPS * 2):
        gap = 1 / (1 + np.exp(-(odds * calibration[0] + calibration[1]))) - label
        adam.update([np.array([(gap * odds).mean(), gap.mean()])])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Quality of every document: ``id_col`` and ``score``, from 0 to 1.

    Learns from about TRAINING_TEXTS of the documents that ``labels`` (``id_col``,
    ``label_col`` 1 for good, 0 for bad) marks, by text alone. Null texts are scored
    as empty ones, which are a single empty line; repeated rows get equal scores.
    Without labelled documents every score is 0.5.
    """
    ship_to_workers(docs.sparkSession)
    marked = labels.filter(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("_label"))
    # The sample is bounded by a parameter, so it can be sent to every task.
    chosen = F.broadcast(bounded_sample(marked, TRAINING_TEXTS, id_col))
    sample = sorted(docs.select(id_col, text_col).join(chosen, id_col).collect(),
                    key=lambda row: (row[id_col], row[text_col] or ""))
    model = train_lines([row[text_col] or "" for row in sample], [row["_label"] for row in sample]) if sample else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = binary_parts(batch["text"])
            for row, end in chunks(offsets):
                own = offsets[row:end + 1]
                score = np.full(end - row, 0.5) if model is None else \
                    model.score(line_features(data[own[0]:own[-1]], own - own[0]))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(row, end - row), pa.array(score)], ["id", "score"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(predict, f"id {id_type}, score double").withColumnRenamed("id", id_col)

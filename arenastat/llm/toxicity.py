"""Toxicity: sparse logistic regression fitted by FTRL-proximal.

Features are hashed words, the stems of longer ones, word pairs and pairs with
one word between them, each counted once a text.  Every coordinate has its own learning rate, and the
L1 term leaves only the telling ones, so the weights are a short list that is
cheap to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField

from arenastat.llm.samples import labelled_sample
from arenastat.llm.texts import Block, compute, mix

BITS = 20
#: Bytes of a word that make its stem, so that inflected forms share a weight.
STEM = 5


@dataclass(frozen=True)
class Model:
    """The ids of the features with a weight, in order, their weights, and
    the margin of a text without any of them."""

    ids: np.ndarray
    weights: np.ndarray
    bias: float


def _features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature ids and the row of each; repeats within a row stay."""
    words = block.plain_words()
    rows = words.rows()
    pairs, at = words.windows(2)
    apart = np.flatnonzero(rows[2:] == rows[:-2])
    skips = mix(words.hashes[apart] * np.uint64(3) + words.hashes[apart + 2] * np.uint64(5))
    long = np.flatnonzero(words.ends - words.starts > STEM)
    stems = block.hashes(words.starts[long], words.starts[long] + STEM, folded=True)
    ids = np.concatenate((words.hashes, pairs, skips, stems)) >> np.uint64(64 - BITS)
    return ids.astype(np.int64), np.concatenate((rows, rows[at], rows[apart], rows[long]))


def _example_columns(block: Block) -> list:
    ids, rows = _features(block)
    keys = np.unique(rows << BITS | ids)
    cuts = np.searchsorted(keys >> BITS, np.arange(1, len(block)))
    return [[x.tobytes() for x in np.split((keys & ((1 << BITS) - 1)).astype(np.int32), cuts)]]


def fit(documents: DataFrame, labels: DataFrame, where: Column | None = None, rows: int = 12000, passes: int = 3,
        alpha: float = 2.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0) -> Model:
    """Fit to at most ``rows`` documents whose labels meet ``where``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Without both kinds
    among them, every text scores near 0 (or near 1 if all are toxic).
    """
    sample = labelled_sample(documents, labels, "toxic", rows, where)
    examples = compute(sample, ["label"], [StructField("ids", BinaryType())], _example_columns).collect()
    examples.sort(key=lambda r: (r.ids, r.label))
    kinds = {r.label for r in examples}
    if len(kinds) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), 20.0 if kinds == {1} else -20.0)
    sums, squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    limit = np.full(len(sums), l1)
    limit[-1] = 0  # the bias, held by every example

    def weights(at) -> np.ndarray:
        z = sums[at]
        over = np.abs(z) > limit[at]
        return over * (np.sign(z) * limit[at] - z) / ((beta + np.sqrt(squares[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at = np.append(np.frombuffer(examples[k].ids, np.int32), 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - examples[k].label
            rate = (np.sqrt(squares[at] + slope * slope) - np.sqrt(squares[at])) / alpha
            sums[at] += slope - rate * w
            squares[at] += slope * slope
    every = weights(slice(None))
    ids = np.flatnonzero(every[:-1])
    return Model(ids, every[ids], float(every[-1]))


def score(documents: DataFrame, model: Model, keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` with the probability that a text is toxic.

    A null text is an empty one; it gets the score of a text of which nothing
    is known.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def columns(block: Block) -> list:
        model = shared.value
        table = np.zeros(1 << BITS)
        table[model.ids] = model.weights
        ids, rows = _features(block)
        told = table[ids] != 0
        keys = np.unique(rows[told] << BITS | ids[told])
        margins = np.bincount(keys >> BITS, table[keys & ((1 << BITS) - 1)], len(block)) + model.bias
        return [1 / (1 + np.exp(-np.clip(margins, -30, 30)))]

    return compute(documents, keep, [StructField(name, DoubleType())], columns)

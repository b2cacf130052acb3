"""Quality rules: counts with fixed limits, then a calibrated classifier.

A document is rejected when it has too few words or repeats itself too much.
What passes is judged by a logistic regression over hashed word and character
n-grams.  It is fitted to a bounded sample of labelled documents, calibrated
on a part of the sample that the fit doesn't see, and scored in Arrow batches
against a fixed threshold, without a shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StructField

from arenastat.llm.samples import labelled_sample
from arenastat.llm.texts import Block, compute, free_name, mix

BITS = 18
#: Examples that a step of the fit takes at a time.
PART = 100
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class Model:
    """Weights by hashed feature (2^18 of them), bias, and the slope and
    offset that turn a margin into a calibrated probability."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 20.0

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (margins + self.bias) + self.offset, -30, 30)))


def _features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features with the rows that hold them: single words and word
    pairs, then runs of four UTF-8 bytes."""
    words = block.words()
    pairs, at = words.windows(2)
    rows = words.rows()
    grams = np.concatenate((words.hashes, pairs)) >> np.uint64(64 - BITS)
    found = [(grams.astype(np.int32), np.concatenate((rows, rows[at])))]
    data = block.data.astype(np.uint32)
    n = max(0, len(data) - 3)
    runs = data[:n] | data[1:n + 1] << 8 | data[2:n + 2] << 16 | data[3:n + 3] << 24
    row = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    inside = row[:n] == row[3:]
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    return [*found, (runs[inside].astype(np.int32), row[:n][inside])]


def _margins(block: Block, weights: np.ndarray) -> np.ndarray:
    """For each row the mean weight of its word features plus that of its
    character features; 0 for a text without any."""
    total = np.zeros(len(block))
    for ids, rows in _features(block):
        counts = np.bincount(rows, minlength=len(block))
        total += np.bincount(rows, weights[ids], len(block)) / np.maximum(counts, 1)
    return total


def _example_columns(block: Block) -> list:
    """Feature ids and values of each row, as the bytes of two arrays."""
    ids, rows, values = [], [], []
    for found, at in _features(block):
        keys, counts = np.unique(at.astype(np.int64) << BITS | found, return_counts=True)
        row = keys >> BITS
        ids.append((keys & ((1 << BITS) - 1)).astype(np.int32))
        rows.append(row)
        values.append((counts / np.bincount(at, minlength=len(block))[row]).astype(np.float32))
    ids, rows, values = map(np.concatenate, (ids, rows, values))
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(1, len(block)))
    return [[x.tobytes() for x in np.split(y[order], cuts)] for y in (ids, values)]


def fit(documents: DataFrame, labels: DataFrame, rows: int = 3000, steps: int = 60) -> Model:
    """Fit the classifier to at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Without both
    kinds among the labels, the model keeps every document.
    """
    sample = labelled_sample(documents, labels, "quality", rows)
    examples = compute(sample, ["label"], [StructField("ids", BinaryType()), StructField("values", BinaryType())],
                       _example_columns)

    def solved(batches):
        found = [r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))]
        model = _solved(sorted(found, key=lambda r: (len(r[1]), r[1], r[0])), steps)
        yield pa.RecordBatch.from_pylist([asdict(model) | {"weights": model.weights.tobytes()}])

    # The bound on the sample is one on this task, and only the weights leave it.
    made = examples.repartition(1).mapInArrow(solved, "weights binary, bias double, slope double, offset double").first()
    return Model(np.frombuffer(made.weights, np.float32), made.bias, made.slope, made.offset) if made else _solved([], steps)


def _solved(examples: list[tuple[int, bytes, bytes]], steps: int) -> Model:
    """The model for examples given as label, feature ids and values."""
    if len({r[0] for r in examples}) < 2:
        return Model(np.zeros(1 << BITS, np.float32))
    target = np.array([r[0] for r in examples], np.float64)
    # Parts of a few examples keep the arrays of each step small.
    split = [(slice(at, at + PART), examples[at:at + PART]) for at in range(0, len(target), PART)]
    split = [(at, np.array([len(r[1]) // 4 for r in rows]), np.frombuffer(b"".join(r[1] for r in rows), np.int32),
              np.frombuffer(b"".join(r[2] for r in rows), np.float32)) for at, rows in split]

    def margins(weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.concatenate([np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[ids] * values, len(sizes))
                                      for _, sizes, ids, values in split])

    held = np.arange(len(target)) % 4 == 3
    share = np.where(target == 1, 1 / max(1, (target[~held] == 1).sum()), 1 / max(1, (target[~held] == 0).sum())) * ~held
    weights, bias = np.zeros(1 << BITS), 0.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(margins(weights, bias), -30, 30))) - target) * share
        slope = np.append(1e-7 * weights, error.sum())
        for at, sizes, ids, values in split:
            slope[:-1] += np.bincount(ids, np.repeat(error[at], sizes) * values, len(weights))
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        change = 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)
        weights -= change[:-1]
        bias -= change[-1]
    margin = margins(weights, bias)
    use = held if len(set(target[held])) == 2 else np.ones(len(held), bool)
    slope, offset = _calibrate(margin[use], target[use])
    return Model(weights.astype(np.float32), float(bias), slope, offset)


def _calibrate(margins: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Platt scaling: a logistic curve through the margins by Newton steps,
    with smoothed targets so that separable margins give finite values."""
    good, bad = (target == 1).sum(), (target == 0).sum()
    wanted = np.where(target == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = max(1e-9, float(np.abs(margins).mean()))
    x = np.stack((margins / scale, np.ones(len(margins))), 1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at -= np.clip(np.linalg.solve(hessian, x.T @ (p - wanted) + 1e-3 * at), -2, 2)
    return float(at[0] / scale), float(at[1])


def _same(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an earlier one equals it, and whether any does."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    earlier, some = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = equal
    some[order[1:]] = equal
    some[order[:-1]] |= equal
    return earlier, some


def _counts(block: Block) -> list[np.ndarray]:
    """Words, their code points, symbols, repeated lines and repeated words."""
    words, lines, n = block.words(), block.lines(), len(block)
    points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    chars = np.bincount(words.rows(), points[words.ends] - points[words.starts], n)
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows()[with_word]
    of_row = lambda rows: mix(rows.astype(np.uint64) + np.uint64(1))
    repeated_lines = _same(lines.hashes[with_word] ^ of_row(line_rows))[0]
    windows, at = words.windows(5)
    rows = words.rows()
    begin = at[_same(windows ^ of_row(rows[at]))[1]]
    edges = np.bincount(begin, minlength=len(words) + 5) - np.bincount(begin + 5, minlength=len(words) + 5)
    covered = np.cumsum(edges)[:len(words)] > 0
    return [np.diff(words.first), chars.astype(np.int64), block.per_row(_SYMBOLS[block.data]),
            np.bincount(line_rows[repeated_lines], minlength=n), np.bincount(rows[covered], minlength=n)]


def judge(documents: DataFrame, model: Model, keep: list[str] | None = None, min_words: int = 10,
          max_repeated: int = 20, threshold: float = 0.5, names: dict[str, str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``documents`` with the counts and the verdict.

    ``n_words`` and ``word_chars`` (code points in words); ``n_symbols``
    (``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    one); ``n_repeat_words`` (words within runs of five that occur again);
    ``base_failed`` (under ``min_words`` words, or over ``max_repeated`` % of
    them repeated); ``quality`` (the calibrated probability of a good text);
    ``kept``.  A null text is an empty one and fails.  ``names`` renames new
    columns.
    """
    fields = [StructField((names or {}).get(n, n), LongType())
              for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    fields += [StructField((names or {}).get(n, n), t)
               for n, t in (("base_failed", BooleanType()), ("quality", DoubleType()), ("kept", BooleanType()))]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def columns(block: Block) -> list:
        counts = _counts(block)
        failed = (counts[0] < min_words) | (100 * counts[4] > max_repeated * counts[0])
        quality = shared.value.probability(_margins(block, shared.value.weights))
        return [*counts, failed, quality, ~failed & (quality >= threshold)]

    return compute(documents, documents.columns if keep is None else keep, fields, columns)


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns only."""
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "quality", "kept")
    names = {n: free_name(documents, f"rule_{n}") for n in new}
    judged = judge(documents, fit(documents, labels), names=names)
    return judged.where(judged[names["kept"]]).select(*documents.columns)

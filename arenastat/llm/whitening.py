"""Whitening of embeddings: principal components to full double precision.

Entries are taken on a grid of 1/256, so sums over all vectors are exact and do
not depend on how rows are spread.  Tasks add up their part of the covariance;
only matrices of the embedding's width reach the driver.  Its eigenvectors are
found in single precision and then corrected with matrix products in extended
precision (the refinement of Ogita and Aishima).  Where eigenvalues lie too close
for that, the matrix is projected on their common subspace and solved there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.llm.storage import stored

GRID = 256
#: Vectors that a task turns into one array at a time.
PART = 4096
_WIDE = np.longdouble


@dataclass(frozen=True)
class Model:
    """How to whiten: the number of fitted vectors, their sums, and the
    components (columns) with their eigenvalues, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        # Whole part of the mean first: it is exact, however far vectors lie from 0.
        whole = np.rint(self.sums / self.n)
        rest = (self.sums - self.n * whole) / self.n
        return ((x - whole) - rest) @ self.components / np.sqrt(self.values)


def _refined(matrix: np.ndarray, x: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Correct the approximate eigenvectors ``x`` (columns) of a symmetric matrix."""
    size = np.abs(matrix).sum(axis=1).max() or _WIDE(1)
    for _ in range(steps):
        lack = np.eye(len(x), dtype=_WIDE) - x.T @ x
        product = x.T @ (matrix @ x)
        # Rounding must not differ across the diagonal, or small gaps blow it up.
        lack, product = (lack + lack.T) / 2, (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(lack))
        off = product - np.diag(np.diag(product))
        close = 2 * (np.sqrt((off**2).sum()) + size * np.sqrt((lack**2).sum())) + 4 * np.finfo(_WIDE).eps * size
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= close
        change = np.where(near, lack / 2, (product + values[None, :] * lack) / np.where(near, 1, gap))
        x = x + x @ change
        order = np.argsort(values)
        bounds = np.flatnonzero(np.diff(values[order]) > close) + 1
        for group in np.split(order, bounds):
            if len(group) > 1:
                x[:, group] = _solved_within(matrix, x[:, group])
        if np.abs(change).max() < 8 * np.finfo(_WIDE).eps * len(x):
            break
    values = np.einsum("ij,ij->j", x, matrix @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _solved_within(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turn the basis ``x`` of a subspace so that it holds eigenvectors.  Without
    the part that all its eigenvalues share, their differences have full precision."""
    inner = x.T @ (matrix @ x)
    shared = np.trace(inner) / len(inner)
    inner = inner - shared * (x.T @ x)
    scale = np.abs(inner).max()
    if not scale:
        return x
    return x @ np.linalg.eigh((inner / scale).astype(np.float64))[1].astype(_WIDE)


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a
    symmetric matrix, both to double precision.  The largest entry of each
    vector is positive."""
    matrix = np.asarray(matrix, _WIDE)
    scale = np.abs(matrix).max() or _WIDE(1)
    first = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    values, x = _refined(matrix / scale, first.astype(_WIDE))
    x = x / np.sqrt((x**2).sum(axis=0))
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(x))] < 0, -1, 1)
    return (values * scale).astype(np.float64), x.astype(np.float64)


def _arrays(batches):
    """The vectors of Arrow batches as arrays of whole numbers with the batch."""
    for batch in batches:
        for at in range(0, len(batch), PART):
            part = batch.slice(at, PART)
            flat = part.column(part.schema.get_field_index("x")).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(len(part), -1)


def _summed(rows: DataFrame, width: int, height: int, part) -> np.ndarray:
    """The sum over all vectors of the ``height`` by ``width`` matrices that
    ``part`` makes of some.  Tasks add up their own, then each line apart."""
    def own(batches):
        total = sum((part(x) for _, x in _arrays(batches)), np.zeros((height, width)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(height)), pa.array(list(total))], names=["line", "v"])

    def lines(batches):
        found = {}
        for batch in batches:
            for line, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[line] = found.get(line, 0) + v.values.to_numpy()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), pa.array(list(found.values()))], names=["line", "v"])

    made = rows.mapInArrow(own, "line long, v array<double>").repartition("line").mapInArrow(lines, "line long, v array<double>")
    total = np.zeros((height, width))
    for line, v in made.collect():
        total[line] = v
    return total


def on_grid(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in steps of 1/256, of all rows that can
    be used: no null among the entries, all finite, and at least one of them."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = F.when(F.size(column) > 0, F.forall(column, lambda c: F.coalesce(entry(c), F.lit(False))))
    x = F.transform(column, lambda c: F.floor(c.cast("double") * GRID))
    return embeddings.where(usable).select("vec_id", x.alias("x"))


def fit(vectors: DataFrame, components: int = 4) -> Model | None:
    """Fit to the distinct vectors ``x``; None if there are none.

    All vectors need one length.  Components without variance are left out.
    """
    fitted = stored(vectors.select("x").distinct(), "distinct-vectors")
    n, width, longest = fitted.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return None
    if width != longest:
        raise ValueError(f"vectors have {width} to {longest} entries")
    sums = _summed(fitted, width, 1, lambda x: x.sum(axis=0, keepdims=True, dtype=np.float64))[0]
    whole = np.rint(sums / n)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - whole
        return centred.T @ centred

    # Products of whole numbers are exact; what the mean has beyond its whole part is taken off after.
    rest = (sums - n * whole).astype(_WIDE) / n
    covariance = _summed(fitted, width, width, products).astype(_WIDE) / n - np.outer(rest, rest)
    values, vectors_ = eigen(covariance)
    trace = float(np.trace(covariance))
    used = np.flatnonzero(values[:components] > 1e-12 * trace) if trace > 0 else np.zeros(0, int)
    model = Model(n, sums, vectors_[:, used], values[used], trace)

    k = len(used)
    if not k:
        return model

    def whitened(x: np.ndarray) -> np.ndarray:
        y = model.whiten(x)
        return np.vstack((y.T @ y, y.sum(axis=0)))

    total = _summed(fitted, k, k + 1, whitened) / n
    error = np.abs(total[:k] - np.outer(total[k], total[k]) - np.eye(k)).max()
    return Model(n, sums, model.components, model.values, trace, float(error))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of squares of ``n * x - sums`` for each row, exact; None beyond 64 bits."""
    sums = [int(s) for s in sums]
    largest = n * max(int(np.abs(x).max(initial=0)), 1) + max(map(abs, sums))
    if len(sums) * largest**2 < 2**63:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    found = [sum((n * int(a) - s) ** 2 for a, s in zip(row, sums)) for row in x]
    return [d if d < 2**63 else None for d in found]


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Each usable vector's place along the strongest components, scaled to
    variance 1.

    One row per row of ``embeddings`` and component (from 1 on): ``vec_id``,
    ``component``, ``n`` (distinct vectors in the fit), ``deviation`` (squared
    distance from the mean, in grid steps times ``n``; null beyond 64 bits),
    ``whitened``, ``explained`` (share of all variance) and ``identity_error``
    (how far the whitened vectors' covariance is from the identity at most).

    Null and empty vectors and those with null or non-finite entries are left
    out.  Repeated vectors count once in the fit, and each of their rows is
    returned.  Vectors that are all equal have no components and give no rows,
    as an empty table does.  Vectors of different lengths are an error.
    """
    vectors = on_grid(embeddings)
    model = fit(vectors, components)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.values):
        return embeddings.sparkSession.createDataFrame([], schema)

    def rows(batches):
        k = len(model.values)
        for part, x in _arrays(batches):
            each = np.repeat(np.arange(len(part)), k)
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                pa.array(np.full(len(each), model.n)), pa.array(_deviations(x, model.n, model.sums), pa.int64()).take(pa.array(each)),
                pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.values / model.trace, len(part))),
                pa.array(np.full(len(each), model.identity_error))], names=[f.split()[0] for f in schema.split(", ")])

    return vectors.mapInArrow(rows, schema)

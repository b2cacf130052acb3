"""Texts as byte arrays: words, lines and hashes of whole Arrow batches.

The operators of this package that run in Python tasks work on a block of
texts at a time: the UTF-8 bytes of all its rows in one array.  Words are
runs without ASCII white space; their hashes come from one running sum over
the block, so no Python code runs per word or per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

#: Rows are handled together up to this many bytes; a longer text is alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse mod 2^64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Spans:
    """Byte spans of a block, in order: starts, ends, hashes and, for each
    row, the index of its first span (``first`` has one entry more than rows)."""

    def __init__(self, starts, ends, hashes, offsets):
        self.starts, self.ends, self.hashes = starts, ends, hashes
        self.first = np.searchsorted(starts, offsets)

    def __len__(self):
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """The row of each span."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` spans within a row, and the index
        of the first span of each."""
        n = len(self)
        if n < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n - width + 1, np.uint64)
        for k in range(width):
            total = total * np.uint64(_BASE) + self.hashes[k:n - width + 1 + k]
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(width, n + width)[:n - width + 1] <= last[:n - width + 1])
        return mix(total[at]), at


class Block:
    """The texts of some rows: ``data`` has their bytes, row ``i`` those from
    ``offsets[i]`` to ``offsets[i + 1]``.  A null text is an empty one."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self._sums: dict[bool, np.ndarray] = {}

    def __len__(self):
        return len(self.offsets) - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the block's bytes are flagged in each row."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.offsets])

    def hashes(self, starts: np.ndarray, ends: np.ndarray, folded: bool = False) -> np.ndarray:
        """Hashes of byte spans; ``folded`` takes ASCII letters as lower case."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if folded not in self._sums:
            codes = _CODES[_FOLDED] if folded else _CODES
            sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(codes[self.data] * powers[:len(self.data)], out=sums[1:])
            self._sums[folded] = sums
        sums = self._sums[folded]
        return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of flagged bytes within rows."""
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.offsets] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        return np.flatnonzero(after & (~before | cut)), np.flatnonzero(before & (~after | cut))

    def words(self) -> Spans:
        """Runs without ASCII white space, hashed as they are written."""
        starts, ends = self._runs(~_SPACE[self.data])
        return Spans(starts, ends, self.hashes(starts, ends), self.offsets)

    def plain_words(self) -> Spans:
        """Runs of letters and digits, hashed without regard to ASCII case."""
        starts, ends = self._runs(_LETTERS[self.data])
        return Spans(starts, ends, self.hashes(starts, ends, folded=True), self.offsets)

    def lines(self) -> Spans:
        """Lines between line feeds that have at least one byte."""
        starts, ends = self._runs(self.data != 0x0A)
        return Spans(starts, ends, self.hashes(starts, ends), self.offsets)


def parts(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BLOCK_BYTES`` of text."""
    at = batch.schema.get_field_index(text)
    column = batch.column(at).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + BLOCK_BYTES, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def compute(df: DataFrame, keep: list[str], fields: list[StructField],
            columns: Callable[[Block], list], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``df`` with new ones that ``columns`` works out
    from the texts, block by block, in Arrow batches and without a shuffle."""
    names = [*keep, *(f.name for f in fields)]
    schema = StructType([*(df.schema[c] for c in keep), *fields])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            for part in parts(batch, text):
                made = columns(Block(part.column(part.schema.get_field_index(text))))
                arrays = [part.column(part.schema.get_field_index(c)) for c in keep] + [
                    x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays(
                    [a.cast(f.type) for a, f in zip(arrays, target, strict=True)], names=names)

    return df.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)

"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at places where white space begins, which no token
crosses.  A segment tree over the leaves holds their lengths and token counts.
An edit finds its leaves by the lengths, encodes these anew together with a
neighbour where the edit touches the border, and corrects the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from arenastat.llm.encoding import Encoder, encoder
from arenastat.llm.texts import parts

LEAF = 512
_CUT = re.compile(r"(?<=\S)[ \t-\r]")
EDITS = "array<struct<start:int,end:int,text:string>>"
#: Personal data that is masked: e-mail addresses, international phone numbers and network addresses.
PERSONAL = {
    "[email]": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "[phone]": r"\+\d{1,3}[ (.-]*\d{2,4}[ ).-]+\d{3}[ .-]?\d{4}",
    "[address]": r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
}

_PERSONAL = re.compile("|".join(f"({p})" for p in PERSONAL.values()))
_NAME, _HOST = re.compile(r"[\w.+-]*"), re.compile(r"@[\w-]+(?:\.[\w-]+)+")


def _masks(text: str) -> Iterator[dict]:
    """The edits that mask personal data, from left to right.

    An e-mail address is tried once per run of the characters that its name may
    have, and where another match ends inside the run, so long texts without
    spaces take no longer than others.
    """
    masks, place, run, host = tuple(PERSONAL), 0, 0, None
    while True:
        if place >= run:
            run = _NAME.match(text, place).end()
            host = _HOST.match(text, run)
        if host and run > place:
            start, end, mask = place, host.end(), "[email]"
        elif found := _PERSONAL.search(text, place):
            start, end, mask = found.start(), found.end(), masks[found.lastindex - 1]
        else:
            return
        yield {"start": start, "end": end, "text": mask}
        place = end


class CountedText:
    """A text with the segment tree of its token counts.

    Node ``k`` has the children ``2k`` and ``2k + 1``; leaf ``i`` is node
    ``width + i``.  ``encoded`` adds up the characters that were encoded.
    """

    def __init__(self, text: str, coder: Encoder):
        self.coder, self.encoded, self.leaves = coder, 0, []
        begin = 0
        while begin < len(text):
            cut = _CUT.search(text, begin + LEAF)
            end = cut.start() if cut else len(text)
            self.leaves.append(text[begin:end])
            begin = end
        self.width = 1 << max(0, len(self.leaves) - 1).bit_length()
        self.lengths, self.counts = [0] * (2 * self.width), [0] * (2 * self.width)
        for i, leaf in enumerate(self.leaves):
            self.lengths[self.width + i], self.counts[self.width + i] = len(leaf), self._count(leaf)
        for k in range(self.width - 1, 0, -1):
            self._sum(k)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.coder.encode(text)) // self.coder.kind.itemsize

    def _sum(self, k: int) -> None:
        self.lengths[k] = self.lengths[2 * k] + self.lengths[2 * k + 1]
        self.counts[k] = self.counts[2 * k] + self.counts[2 * k + 1]

    @property
    def n_tokens(self) -> int:
        return self.counts[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place`` and where it begins."""
        k, begin = 1, 0
        while k < self.width:
            k *= 2
            if place >= begin + self.lengths[k]:
                begin += self.lengths[k]
                k += 1
        return k - self.width, begin

    def _next(self, i: int, step: int) -> int | None:
        """The nearest leaf beside ``i`` that has text."""
        i += step
        while 0 <= i < len(self.leaves):
            if self.leaves[i]:
                return i
            i += step
        return None

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        if not self.lengths[1]:
            self.__init__(new, self.coder)
            return
        total = self.lengths[1]
        start, end = min(max(start, 0), total), min(max(end, start, 0), total)
        first, begin = self._leaf_at(min(start, total - 1))
        last = self._leaf_at(min(max(start, end - 1), total - 1))[0]
        if start == begin and (before := self._next(first, -1)) is not None:
            first, begin = before, begin - len(self.leaves[before])
        region = "".join(self.leaves[first:last + 1])
        region = region[:start - begin] + new + region[end - begin:]
        # The leaf behind must still begin where white space does.
        while (not region or region[-1].isspace()) and (after := self._next(last, 1)) is not None:
            region, last = region + self.leaves[after], after
        for i in range(first, last + 1):
            self.leaves[i] = region if i == first else ""
            k = self.width + i
            self.lengths[k] = len(self.leaves[i])
            self.counts[k] = self._count(region) if i == first else 0
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for k in range(low, high + 1):
                self._sum(k)
            low, high = low // 2, high // 2


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``edits`` that mask personal data in it."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))

    def run(batches):
        for batch in batches:
            edits = [list(_masks(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(edits, kind)], names=["doc_id", "text", "edits"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, text string, edits {EDITS}")


def recount(edited: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts before and after the ``edits`` of each text.

    ``edits`` are places in the text as it was, in code points, that don't
    overlap; null means none.  ``n_chars`` is the length of the text and
    ``n_encoded`` the number of characters that the edits had encoded anew.  A
    null text is an empty one.
    """

    def run(batches):
        coder = encoder(tokenizer)
        for batch in batches:
            for part in parts(batch):
                out = []
                for doc_id, text, edits in zip(*(c.to_pylist() for c in part.columns)):
                    counted = CountedText(text or "", coder)
                    before, chars = counted.n_tokens, counted.encoded
                    for e in sorted(edits or [], key=lambda e: (e["start"], e["end"]), reverse=True):
                        counted.replace(e["start"], e["end"], e["text"] or "")
                    out.append((doc_id, len(text or ""), len(edits or []), before, counted.n_tokens, counted.encoded - chars))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)

    names = ["doc_id", "n_chars", "n_edits", "n_tokens_before", "n_tokens", "n_encoded"]
    return edited.select("doc_id", "text", "edits").mapInArrow(run, ", ".join(f"{n} long" for n in names))

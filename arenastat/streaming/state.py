"""The current document of a match while its candidates still arrive.

A candidate wins when it was seen last (unknown times lose), then by higher
priority (API payload over keyed row), then by higher payload id.  A payload
that no observation has named yet goes by the time of its response, which its
first observation may put back.  Such candidates are therefore kept one by one;
of all others, whose times only grow, the best is enough.  These helpers run
inside ``applyInPandasWithState`` on the candidates of one key.
"""

from __future__ import annotations

import json
from typing import Any, NamedTuple


class Candidate(NamedTuple):
    observed_us: int | None
    priority: int
    payload_id: int
    input_id: str
    #: What the stream needs to know of the document.
    content: Any


def rank(candidate: Candidate) -> tuple:
    return candidate.observed_us is not None, candidate.observed_us or 0, candidate.priority, candidate.payload_id


class Candidates:
    """The candidates that can still win, kept in the state as JSON text, with
    the ids of the payloads that have been observed."""

    def __init__(self, text: str | None = None):
        best, waiting, observed = json.loads(text) if text else (None, [], [])
        self.best = best and Candidate(*best)
        self.waiting = {c[2]: Candidate(*c) for c in waiting}
        self.observed = set(observed)

    def add(self, candidate: Candidate, settled: bool) -> None:
        if not settled:
            if candidate.payload_id not in self.observed:
                self.waiting[candidate.payload_id] = candidate
            return
        if candidate.priority:
            self.observed.add(candidate.payload_id)
            self.waiting.pop(candidate.payload_id, None)
        if self.best is None or rank(candidate) > rank(self.best):
            self.best = candidate

    @property
    def winner(self) -> Candidate | None:
        return max((c for c in (self.best, *self.waiting.values()) if c), key=rank, default=None)

    @property
    def text(self) -> str:
        return json.dumps([self.best, list(self.waiting.values()), sorted(self.observed)])


def whole(value) -> int | None:
    """An integer that pandas may have turned into a float beside missing
    ones; the state column takes only integers."""
    return None if value is None or value != value else int(value)

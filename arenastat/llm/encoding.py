"""Token ids of whole texts, with a cache of the words met so far."""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import regex

#: ``str.split`` also cuts at these, which tokenizers don't take for space.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: The steps of tokenizers whose words are cached: lower-case composed text, cut
#: by a pattern that drops white space, then taken as bytes.
_WORD_STEPS = (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"])


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable characters for themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class _Cache(dict):
    """A dictionary that makes missing values.  When full it begins anew, but
    takes what is asked for again from the values that it had before."""

    def __init__(self, make, entries: int):
        super().__init__()
        self.make, self.entries, self.earlier = make, entries, {}

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.earlier = dict(self)
            self.clear()
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class Encoder:
    """Encodes texts with one file of the tokenizers library.

    Where the tokenizer drops white space, words don't touch each other, so
    each distinct word is encoded once and its ids are kept; other tokenizers
    encode text by text.  Either way the ids equal those of the library's own
    ``encode`` without added special tokens.
    """

    def __init__(self, path: str, entries: int = 125_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        steps = [(rules.get(k) or {}).get(n, []) for k, n in
                 (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.by_word = tuple([s["type"] for s in x] for x in steps) == _WORD_STEPS and steps[1][0].get("invert", False)
        if self.by_word:
            self.pattern = regex.compile(steps[1][0]["pattern"]["Regex"])
            self.letters = _byte_letters()
        self.marks = (*(t["content"] for t in rules.get("added_tokens", [])), *_NOT_SPACE)
        self.pieces = _Cache(self._piece, entries)
        self.words = _Cache(self._word, entries)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.kind.itemsize == 2 else 'I'}", *ids)

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return self._pack([t.id for t in self.tokenizer.model.tokenize(piece)])

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            if max(word) >= "\u0250":  # beyond Latin, leave the rules to the library
                return self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids)
            word = unicodedata.normalize("NFC", word)
        word = word.lower()
        if word.isalpha():
            return self.pieces[word]
        return b"".join([self.pieces[p] for p in self.pattern.findall(word)])

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (none for null) as the bytes of an array."""
        if not text:
            return b""
        if self.by_word and not any(m in text for m in self.marks):
            return b"".join(map(self.words.__getitem__, text.split()))
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder a file and process, so that tasks share its cache."""
    return Encoder(path)

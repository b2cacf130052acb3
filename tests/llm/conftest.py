"""Small corpora made up for the tests, with the rows that jobs trip over."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, print long, Kept boolean, size string, node int"
SYLLABLES = "ra no ti el shu man dor wei pla ik est om".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)).capitalize() + "."


def corpus_rows() -> list[tuple]:
    """Texts made up from syllables: plain ones, copies, near copies, nulls, a long one, white space only."""
    texts = [prose(k, 60 + 5 * k) for k in range(24)]
    texts += [texts[0], texts[0], texts[1].replace(".", " end of it."), prose(99, 40_000), "", None, " \n\t ", "one", "one",
              "née Ärger ☃ 12 km", prose(50, 80) + "\n" + texts[2] + "\n" + prose(51, 80), "aaaa " * 300]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None, 1, True, "x", k)
            for k, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[4], None, None, None, None, None, None, None), (None, None, *[None] * 7)]


@pytest.fixture(scope="session")
def corpus(spark):
    return spark.createDataFrame(corpus_rows(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizer():
    from arenastat.llm.encoding import tokenizer_path
    return tokenizer_path("word_bpe_49k.json")

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arenastat.llm.encoding import encoder, tokenizer_path
from arenastat.llm.offsets import Offsets, encode
from arenastat.llm.texts import Block
from arenastat.llm.token_counts import CountedText

TEXTS = st.lists(st.sampled_from([*"ab Z.\n\t'é☃1", "\x1c", "Σ", "<|endoftext|>", "e\u0301", " it's"]), max_size=60).map("".join)


@given(st.lists(TEXTS | st.none(), max_size=8))
@settings(max_examples=60, deadline=None)
def test_words_of_a_block_equal_those_of_each_text(texts):
    import re

    block = Block(pa.array(texts, pa.string()))
    words = block.words()
    found = [bytes(block.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    wanted = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert found == [w for t in wanted for w in t]
    assert np.diff(words.first).tolist() == [len(w) for w in wanted]
    assert len(set(words.hashes.tolist())) == len(set(found))


@given(st.lists(st.integers(0, 10**12), max_size=300))
@settings(max_examples=60, deadline=None)
def test_offsets_come_back(positions):
    positions.sort()
    read = Offsets(encode(np.array(positions, np.uint64)))
    assert read.all().tolist() == positions
    assert [read[i] for i in range(len(read))] == positions


def test_offsets_are_small():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert len(encode(ends)) < 2 * len(ends)
    with pytest.raises(IndexError):
        Offsets(encode(ends))[len(ends)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(text=TEXTS)
@settings(max_examples=80, deadline=None)
def test_cached_ids_equal_the_librarys(name, text):
    coder = encoder(tokenizer_path(name))
    assert np.frombuffer(coder.encode(text), coder.kind).tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_after_edits_equal_a_full_encoding(name):
    coder, r = encoder(tokenizer_path(name)), random.Random(2)
    bits = ["a", " ", "\n", "  ", " it's", "Été", "!!", " x1", "\t"]
    for _ in range(60):
        text = "".join(r.choices(bits, k=r.randrange(3000)))
        counted = CountedText(text, coder)
        for _ in range(6):
            start = r.randrange(len(text) + 1)
            end = min(len(text), start + r.choice([0, 1, 3, 700]))
            new = "".join(r.choices(bits, k=r.randrange(5)))
            counted.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert counted.text == text
            assert counted.n_tokens == len(coder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_an_edit_encodes_little_of_a_long_text(tokenizer):
    counted = CountedText("word and more " * 20_000, encoder(tokenizer))
    counted.encoded = 0
    counted.replace(100_000, 100_004, "other")
    assert counted.encoded < 2000

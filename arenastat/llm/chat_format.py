"""Chat texts for training: conversations rendered by a template, with the
places of the text that a model should learn to generate.

A conversation's turns arrive sorted and are rendered as they are read, so no
task holds a long conversation whole.  Its text is written in parts of whole
turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from arenastat.llm.templates import Mark, compile_template

CHAT = """\
{% for turn in turns %}<|im_start|>{{ turn.role | label }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | guard }}{% endgeneration %}\
{% else %}{{ turn.text | guard }}{% endif %}<|im_end|>
{% endfor %}"""
#: A text is cut after the turn that takes it over so many characters.
PART = 1 << 20
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def guard(text: str | None) -> str:
    """``text`` without anything that reads as a control string: one more
    backslash follows each ``<`` that has a bar behind it, or backslashes and a bar."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unguard(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def label(role: str | None) -> str:
    """``role`` on one line, without control strings."""
    return guard((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unlabel(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unguard(text))


FILTERS = {"guard": guard, "label": label}


def _parts(pieces: Iterator[str | Mark]) -> Iterator[tuple[str, list[dict]]]:
    """Texts with the spans that lie between marks of generated text."""
    texts, spans, size, begin = [], [], 0, None
    for piece in pieces:
        if piece is Mark.BEGIN:
            begin = size
        elif piece is Mark.END:
            spans.append({"begin": begin, "end": size})
            begin = None
        elif piece is not Mark.PASS:
            texts.append(piece)
            size += len(piece)
        elif size >= PART and begin is None:
            yield "".join(texts), spans
            texts, spans, size = [], [], 0
    if texts:
        yield "".join(texts), spans


def _rows(batches, names: tuple[str, ...]) -> Iterator[dict]:
    for batch in batches:
        columns = [batch.column(batch.schema.get_field_index(n)) for n in names]
        for k in range(len(batch)):
            yield {n: c[k].as_py() for n, c in zip(names, columns)}


def render(conversations: DataFrame, template: str = CHAT) -> DataFrame:
    """The text of every conversation.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    The template sees ``turns``, to be looped over once, each with these columns.
    Returned are ``conv_id``, ``part`` (from 0 on), ``text``, and ``generated``, the
    spans of ``text`` to learn from, in code points.

    Turns go by number, null first, and those with one number by role and text;
    repeated rows stay.  A null role or text is empty.  Rows without ``conv_id``
    are one conversation.  Other columns are ignored; no rows give no rows.
    """
    names = ("conv_id", "turn", "role", "text")
    rows = conversations.select(*names).repartition("conv_id").sortWithinPartitions(*names)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                        ("generated", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])

    def run(batches):
        made, held, size = compile_template(template, FILTERS), [], 0
        for conv_id, turns in groupby(_rows(batches, names), lambda r: r["conv_id"]):
            for part, (text, spans) in enumerate(_parts(made({"turns": turns}))):
                held.append({"conv_id": conv_id, "part": part, "text": text, "generated": spans})
                size += len(text)
                if size >= PART:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return rows.mapInArrow(run, "conv_id long, part long, text string, generated array<struct<begin: long, end: long>>")


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a text that ``CHAT`` rendered."""
    return [(unlabel(role), unguard(inner)) for role, inner in _TURN.findall(text)]


def digests(rendered: DataFrame) -> DataFrame:
    """What each conversation's text holds when it is read back.

    One row per conversation: ``n_turns``; ``turns_sha256`` over role, line feed,
    text, line feed of each turn; ``loss_chars`` and ``loss_sha256`` of the generated
    texts, one after another; ``formatted_chars``.  All but the last are of texts as
    they were before rendering.
    """
    names = ("conv_id", "part", "text", "generated")
    rows = rendered.select(*names).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def run(batches):
        found = []
        for conv_id, parts in groupby(_rows(batches, names), lambda r: r["conv_id"]):
            whole, learnt, n, chars, size = sha256(), sha256(), 0, 0, 0
            for part in parts:
                size += len(part["text"])
                for role, text in turns_of(part["text"]):
                    whole.update(f"{role}\n{text}\n".encode())
                    n += 1
                for span in part["generated"]:
                    text = unguard(part["text"][span["begin"]:span["end"]])
                    learnt.update(text.encode())
                    chars += len(text)
            found.append((conv_id, n, whole.hexdigest(), chars, learnt.hexdigest(), size))
            if len(found) == 4096:
                yield _batch(found)
                found = []
        if found:
            yield _batch(found)

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                          names=[f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(run, schema)

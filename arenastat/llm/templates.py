"""Templates for chat texts, compiled to Python closures.

A template is text with ``{{ value }}`` and blocks: ``{% for x in values %}``,
``{% if test %}`` with ``{% elif test %}`` and ``{% else %}``, and
``{% generation %}``, each closed by ``{% endfor %}`` and so on.  Values are
written as in Python, but only with literals, names, keys of mappings
(``turn.text``), ``==``, ``!=``, ``and``, ``or``, ``not``, ``+``, ``a if b else c``
and filters (``turn.text | name``).  There are no calls and no attributes of Python
objects, so a template sees nothing but what it is given.

``compile_template`` parses a template to a syntax tree, works out what doesn't
depend on its input, and returns a function from the input to an iterator of
texts and marks.  A loop reads its values one at a time, so a template can
render a conversation of any length.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any


class Mark(Enum):
    """What happens between two texts."""

    BEGIN = "generated text begins"
    END = "generated text ends"
    PASS = "a pass of a loop is over"


class TemplateError(ValueError):
    """The template does not follow the rules above."""


@dataclass(frozen=True)
class Text:
    text: str


@dataclass(frozen=True)
class Show:
    value: ast.expr


@dataclass(frozen=True)
class For:
    name: str
    values: ast.expr
    body: list


@dataclass(frozen=True)
class If:
    """Tests with their bodies; the last test may be None, for else."""

    branches: list[tuple[ast.expr | None, list]]


@dataclass(frozen=True)
class Generation:
    body: list


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except (SyntaxError, ValueError) as error:
        raise TemplateError(f"cannot read {source!r}") from error


def parse(source: str) -> list:
    """The syntax tree of a template."""
    parts = enumerate(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.DOTALL))

    def body(*ends: str) -> tuple[list, str, str]:
        """The nodes up to one of the blocks ``ends``, its name and the rest of it."""
        nodes = []
        for k, part in parts:
            if k % 2 == 0:
                nodes += [Text(part)] if part else []
                continue
            if part.startswith("{{"):
                nodes.append(Show(_expression(part[2:-2])))
                continue
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return nodes, word, rest
            if word == "for" and (loop := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                nodes.append(For(loop[1], _expression(loop[2]), body("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            elif word == "if":
                branches, test = [], _expression(rest)
                while word != "endif":
                    inner, word, rest = body(*(("elif", "else", "endif") if test else ("endif",)))
                    branches.append((test, inner))
                    test = _expression(rest) if word == "elif" else None
                nodes.append(If(branches))
            else:
                raise TemplateError(f"unexpected block {part}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, "", ""

    return body()[0]


@dataclass(frozen=True)
class Constant:
    """A value that is known before the template has its input."""

    value: Any

    def __call__(self, scope: Mapping) -> Any:
        return self.value


Value = Callable[[Mapping], Any]
_TWO = {ast.Add: operator.add, ast.Eq: operator.eq, ast.NotEq: operator.ne}


def _applied(function: Callable, *values: Value) -> Value:
    """``function`` of values, worked out now if all of them are known."""
    if all(isinstance(v, Constant) for v in values):
        return Constant(function(*(v.value for v in values)))
    if len(values) == 1:
        only, = values
        return lambda scope: function(only(scope))
    left, right = values
    return lambda scope: function(left(scope), right(scope))


def _key(name: str) -> Callable:
    def get(value: Any) -> Any:
        if not isinstance(value, Mapping):
            raise TemplateError(f"only mappings have keys, such as {name}")
        return value.get(name)
    return get


def _chosen(test: Value, yes: Value, no: Value) -> Value:
    if isinstance(test, Constant):
        return yes if test.value else no
    return lambda scope: yes(scope) if test(scope) else no(scope)


def _value(node: ast.expr, filters: Mapping[str, Callable]) -> Value:
    """The closure of an expression."""
    make = lambda inner: _value(inner, filters)
    match node:
        case ast.Constant(value=str() | int() | float() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            def named(scope: Mapping) -> Any:
                if name not in scope:
                    raise TemplateError(f"unknown name {name}")
                return scope[name]
            return named
        case ast.Attribute(value=inner, attr=name):
            return _applied(_key(name), make(inner))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
            return _applied(filters[name], make(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _applied(operator.add, make(left), make(right))
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
            return _applied(_TWO[type(op)], make(left), make(right))
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return _applied(operator.not_, make(inner))
        case ast.IfExp(test=test, body=yes, orelse=no):
            return _chosen(make(test), make(yes), make(no))
        case ast.BoolOp(op=op, values=[*parts, last]):
            made = make(last)
            for part in map(make, reversed(parts)):
                made = _chosen(part, made, part) if isinstance(op, ast.And) else _chosen(part, part, made)
            return made
    raise TemplateError(f"not allowed here: {ast.unparse(node)}")


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


Render = Callable[[Mapping], Iterator[str | Mark]]


def _body(nodes: list, filters: Mapping[str, Callable]) -> Render:
    """The closure of some nodes.  Texts that are known are joined here."""
    steps: list[Constant | Render] = []

    def add(step: Value | Render) -> None:
        if isinstance(step, Constant) and steps and isinstance(steps[-1], Constant):
            steps[-1] = Constant(steps[-1].value + step.value)
        else:
            steps.append(step)

    for node in nodes:
        match node:
            case Text(text):
                add(Constant(text))
            case Show(value):
                shown = _applied(_shown, _value(value, filters))
                add(shown if isinstance(shown, Constant) else _once(shown))
            case Generation(inner):
                add(_generation(_body(inner, filters)))
            case For(name, values, inner):
                add(_loop(name, _value(values, filters), _body(inner, filters)))
            case If(branches):
                add(_branches([(Constant(True) if test is None else _value(test, filters), _body(inner, filters))
                               for test, inner in branches]))

    def render(scope: Mapping) -> Iterator[str | Mark]:
        for step in steps:
            if isinstance(step, Constant):
                yield step.value
            else:
                yield from step(scope)
    return render


def _once(value: Value) -> Render:
    return lambda scope: iter((value(scope),))


def _generation(inner: Render) -> Render:
    def render(scope: Mapping) -> Iterator[str | Mark]:
        yield Mark.BEGIN
        yield from inner(scope)
        yield Mark.END
    return render


def _loop(name: str, values: Value, inner: Render) -> Render:
    def render(scope: Mapping) -> Iterator[str | Mark]:
        for value in values(scope) or ():
            yield from inner({**scope, name: value})
            yield Mark.PASS
    return render


def _branches(branches: list[tuple[Value, Render]]) -> Render:
    # A test that is known to fail goes, and so does all that follows one known to hold.
    branches = [b for b in branches if not isinstance(b[0], Constant) or b[0].value]
    known = next((k for k, b in enumerate(branches) if isinstance(b[0], Constant)), len(branches))
    branches = branches[:known + 1]
    if len(branches) == 1 and isinstance(branches[0][0], Constant):
        return branches[0][1]

    def render(scope: Mapping) -> Iterator[str | Mark]:
        for test, inner in branches:
            if test(scope):
                yield from inner(scope)
                return
    return render


def compile_template(source: str, filters: Mapping[str, Callable[[Any], str]] | None = None) -> Render:
    """A function that renders a mapping of names to values, piece by piece."""
    return _body(parse(source), filters or {})

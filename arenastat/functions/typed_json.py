"""Strict, schema-driven JSON typing with Column expressions only.

``strict_parse(raw, shape)`` returns ``struct<doc, valid>``: ``doc`` is the
body typed by ``shape`` (NULL when invalid) and ``valid`` says whether the
body is exactly one JSON object whose provided values all fit the shape.

How: the body is put into a frame, an object with one more field behind the
body, and read with ``from_json`` plus a corrupt-record column.  A syntax
error anywhere, trailing text, a second value, single quotes, NaN, or a wrong
container at any depth sets the corrupt column or breaks the frame.

* Fast path: the wrapped body is read with the typed shape.  Spark's
  compiled JSON reader converts every leaf directly and marks the record
  corrupt on any mismatch, so a clean document is typed in one step.
* Slow path, only for bodies that the fast path rejects and those with a text
  that may be an object or list: the body is read again
  with a copy of the shape whose leaves are all strings; leaves are cast by
  kind with ``try_cast``-style expressions walked through arrays and maps
  with higher-order functions, and a non-null leaf whose cast is NULL marks
  the document invalid.

Everything is row-local: no UDF and no shuffle.

Leaf rules.  Integers take JSON integers, numbers (rounded half to even),
``true``/``false`` (1/0) and text holding an integer; values beyond signed
64 bits fail.  Booleans take ``true``/``false``, numbers (0 is false) and the
texts ``true`` and ``false`` in any case.  Doubles take numbers.
Strings take any scalar but no object or list.  Text leaves cannot tell a
quoted value from a bare one, so documents on this path are also read as
VARIANT, which keeps the JSON kind of every value.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
}


#: Name of the field behind the body in its frame; no body can hold it.
_END = f"end-{uuid4().hex}"


@cache
def spark_type(shape: str) -> T.DataType:
    """The type that a name from ``shapes`` stands for."""
    return T.DataType.fromDDL(shape)


def text_schema(kind: T.DataType) -> T.DataType:
    """``kind`` with every leaf read as text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, text_schema(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(text_schema(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(T.StringType(), text_schema(kind.valueType))
    return T.StringType()


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body
    names it."""
    return F.transform(F.array(value), body)[0]


def framed(raw: Column, kind: T.DataType) -> Column:
    """The body read as ``kind``; NULL unless it is exactly one such value.

    A body that closes the frame early loses the end field or adds a field of
    its own, and either shows in the frame's keys."""
    frame = T.StructType([T.StructField("d", T.ArrayType(kind)), T.StructField(_END, T.LongType()),
                          T.StructField("_corrupt", T.StringType())])
    text = F.concat(F.lit('{"d":['), raw, F.lit(f'],"{_END}":0}}'))
    keys = F.array(F.lit("d"), F.lit(_END))
    return _bound(F.from_json(text, frame, JSON_OPTIONS), lambda read: F.when(
        read["_corrupt"].isNull() & (read[_END] == 0) & (F.size(read["d"]) == 1) & (F.json_object_keys(text) == keys),
        F.try_element_at(read["d"], F.lit(1))))


def to_long(s: Column) -> Column:
    """Text of a JSON integer leaf -> BIGINT, NULL when it does not fit.

    Integer text casts exactly (overflow gives NULL); ``true``/``false`` give
    1/0; other numbers round half to even."""
    return F.coalesce(
        s.try_cast("bigint"),
        F.when(s == "true", F.lit(1).cast("bigint")).when(s == "false", F.lit(0).cast("bigint")),
        F.when(s.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"),
               F.bround(s.try_cast("decimal(38,18)"), 0).try_cast("bigint")),
    )


def to_bool(s: Column) -> Column:
    """``true`` and ``false`` in any case; of numbers, 0 is false."""
    word = F.lower(s)
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False)).otherwise(to_double(s) != 0)


def to_double(s: Column) -> Column:
    return F.when(s.rlike(r"^\s*-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"), s.try_cast("double"))


def _only_text(shape) -> bool:
    if isinstance(shape, T.StructType):
        return all(_only_text(f.dataType) for f in shape)
    if isinstance(shape, T.ArrayType):
        return _only_text(shape.elementType)
    if isinstance(shape, T.MapType):
        return _only_text(shape.valueType)
    return isinstance(shape, T.StringType)


def _holds_text(shape) -> bool:
    if isinstance(shape, T.StructType):
        return any(_holds_text(f.dataType) for f in shape)
    if isinstance(shape, T.ArrayType):
        return _holds_text(shape.elementType)
    if isinstance(shape, T.MapType):
        return _holds_text(shape.valueType)
    return isinstance(shape, T.StringType)


def typed(c: Column, shape) -> Column:
    """Cast a text-leaf value to the typed shape (NULL stays NULL)."""
    if isinstance(shape, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[typed(c[f.name], f.dataType).alias(f.name) for f in shape]))
    if isinstance(shape, T.ArrayType):
        if _only_text(shape.elementType):
            return c
        return F.transform(c, lambda x: typed(x, shape.elementType))
    if isinstance(shape, T.MapType):
        if _only_text(shape.valueType):
            return c
        return F.transform_values(c, lambda _k, v: typed(v, shape.valueType))
    if isinstance(shape, T.LongType):
        return to_long(c)
    if isinstance(shape, T.BooleanType):
        return to_bool(c)
    if isinstance(shape, T.DoubleType):
        return to_double(c)
    return c


def misfit(c: Column, shape) -> Column:
    """TRUE when some provided leaf under ``c`` does not fit its kind."""
    if _only_text(shape):
        return F.lit(False)
    if isinstance(shape, T.StructType):
        parts = [misfit(c[f.name], f.dataType) for f in shape if not _only_text(f.dataType)]
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out
    if isinstance(shape, T.ArrayType):
        return F.coalesce(F.exists(c, lambda x: misfit(x, shape.elementType)), F.lit(False))
    if isinstance(shape, T.MapType):
        return F.coalesce(F.exists(F.map_values(c), lambda x: misfit(x, shape.valueType)), F.lit(False))
    return c.isNotNull() & typed(c, shape).isNull()


def may_nest(c: Column, shape) -> Column:
    """TRUE when some text under ``c`` starts like an object or a list.

    It only gathers fields and joins texts.  ``flatten`` gives NULL for lists
    of which one is NULL; these count as well."""
    if isinstance(shape, T.StringType):
        return F.coalesce(c.rlike(r"^[\[{]"), F.lit(False))
    if isinstance(shape, T.MapType):
        return may_nest(F.map_values(c), T.ArrayType(shape.valueType))
    kind = shape.elementType if isinstance(shape, T.ArrayType) else shape
    if isinstance(kind, T.StructType):
        many = isinstance(shape, T.ArrayType)
        parts = [may_nest(c[f.name], T.ArrayType(f.dataType) if many else f.dataType)
                 for f in kind if _holds_text(f.dataType)]
        return reduce(or_, parts, F.lit(False))
    if isinstance(kind, T.ArrayType):
        return (c.isNotNull() & F.flatten(c).isNull()) | may_nest(F.flatten(c), kind)
    if isinstance(kind, T.StringType):
        return F.coalesce(F.array_join(c, "\n").rlike(r"(?m)^[\[{]"), F.lit(False))
    return F.lit(_holds_text(kind))


_TEXTS = {T.LongType: r"^\s*[+-]?[0-9]+\s*$", T.BooleanType: "(?i)^(true|false)$"}


def kind_misfit(v: Column, shape) -> Column:
    """TRUE when a leaf has a JSON kind that its type does not accept:
    integer fields take only integer text, boolean fields only ``true`` and
    ``false``, double fields no text at all, and text fields no object or list.  ``v`` is the body as
    VARIANT, which keeps the JSON kind of every value (text-leaf parsing
    cannot tell ``"7"`` from ``7``)."""
    if isinstance(shape, T.StructType):
        parts = [kind_misfit(F.try_variant_get(v, f"$.{f.name}", "variant"), f.dataType) for f in shape]
        out = parts[0]
        for p in parts[1:]:
            out = out | p
        return out
    if isinstance(shape, T.ArrayType):
        return F.coalesce(F.exists(F.try_variant_get(v, "$", "array<variant>"),
                                   lambda x: kind_misfit(x, shape.elementType)), F.lit(False))
    if isinstance(shape, T.MapType):
        return F.coalesce(F.exists(F.map_values(F.try_variant_get(v, "$", "map<string,variant>")),
                                   lambda x: kind_misfit(x, shape.valueType)), F.lit(False))
    kind = F.schema_of_variant(v)
    if isinstance(shape, T.StringType):
        return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))
    is_text = kind == "STRING"
    if type(shape) in _TEXTS:
        return F.coalesce(is_text & ~F.try_variant_get(v, "$", "string").rlike(_TEXTS[type(shape)]), F.lit(False))
    return F.coalesce(is_text, F.lit(False))


def strict_parse(raw: Column, shape: str) -> Column:
    """``struct<doc: typed shape, valid: boolean>`` for one JSON body.

    Bodies whose values already have their kind take the typed reader.  Only
    a body that it rejects is read again with text leaves and checked leaf by
    leaf, which accepts integers written as text, rounds other numbers and
    maps true/false to 1/0 while still rejecting everything else.

    Use it in a projection whose result is materialised: later stages read
    the typed ``doc`` instead of parsing again.
    """
    kind = spark_type(shape)
    clean = _bound(framed(raw, kind), lambda doc: F.when(~may_nest(doc, kind), doc))
    fits = ~_bound(F.try_parse_json(raw), lambda v: kind_misfit(v, kind))
    mended = _bound(framed(raw, text_schema(kind)), lambda doc: F.when(~misfit(doc, kind) & fits, typed(doc, kind)))
    return _bound(F.coalesce(clean, mended), lambda doc: F.struct(doc.alias("doc"), doc.isNotNull().alias("valid")))


def elements(raw: Column) -> Column:
    """Elements of a root JSON array as VARIANT, which keeps quoted text apart
    from the object or number it may hold; NULL when the body is not exactly
    one array."""
    return framed(raw, T.ArrayType(T.VariantType()))


def members(raw: Column) -> Column:
    """Members of a root JSON object as ``map<name, VARIANT>``; NULL when the
    body is not exactly one object."""
    return framed(raw, T.MapType(T.StringType(), T.VariantType()))

"""Strict typing of JSON bodies against a fixed shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenastat.functions.typed_json import elements, members, strict_parse

SHAPE = """struct<id: bigint, name: string, ok: boolean, x: double, items: array<struct<id: bigint>>,
m: map<string, struct<k: bigint>>>"""

# (body, valid, typed id) — bodies are made up for the test.
CASES = [
    ('{"id":1}', True, 1),
    ('  {"id":1}\n', True, 1),
    ('{"id":"12"}', True, 12),
    ('{"id":" 7 "}', True, 7),
    ('{"id":1.7}', True, 2),
    ('{"id":2.5}', True, 2),
    ('{"id":3.5}', True, 4),
    ('{"id":-1.5}', True, -2),
    ('{"id":true}', True, 1),
    ('{"id":false}', True, 0),
    ('{"id":1e3}', True, 1000),
    ('{"id":null}', True, None),
    ('{"unknown":[1,2]}', True, None),
    ('{"id":"wrong"}', False, None),
    ('{"id":"n/a"}', False, None),
    ('{"id":[1]}', False, None),
    ('{"id":{"a":1}}', False, None),
    ('{"id":99999999999999999999}', False, None),
    ('{"id":9223372036854775807}', True, 9223372036854775807),
    ('{"id":9223372036854775808}', False, None),
    ('{"id":"9223372036854775808"}', False, None),
    ('{"id":-9223372036854775808}', True, -9223372036854775808),
    ('{"id":"1.7"}', False, None),
    ('{"id":"true"}', False, None),
    ('{"id":"+7"}', True, 7),
    ('{"ok":"true"}', True, None),
    ('{"x":"1.5"}', False, None),
    ('{"items":[{"id":"2"},{"id":"2.5"}]}', False, None),
    ('{"m":{"a":{"k":"5"}}}', True, None),
    ('{"m":{"a":{"k":"5.5"}}}', False, None),
    ('{"items":"wrong"}', False, None),
    ('{"items":{"id":1}}', False, None),
    ('{"items":[{"id":"wrong"}]}', False, None),
    ('{"items":[{"id":1}]}', True, None),
    ('{"m":{"a":{"k":1}}}', True, None),
    ('{"m":{"a":{"k":"x"}}}', False, None),
    ('{"m":[1]}', False, None),
    ('{"ok":1}', True, None),
    ('{"ok":true}', True, None),
    ('{"x":NaN}', False, None),
    ('{"x":1}', True, None),
    ('{"name":5}', True, None),
    ('{"id":1} trailing', False, None),
    ('{"id":1}]}', False, None),
    ('{"id":1}{"id":2}', False, None),
    ('{"id":1}],"q":[1', False, None),
    ('{"id":1}],"d":[{"id":2}', False, None),
    ('{"id":1}],"z":0} trailing', False, None),
    ('{"id":9.21e18}', True, 9210000000000000000),
    ('{"id":9.3e18}', False, None),
    ('{"id":1},{"id":2}', False, None),
    ('', False, None),
    ('   ', False, None),
    ('null', False, None),
    ('[1]', False, None),
    ('1', False, None),
    ("{'id':1}", False, None),
    ('{"id":007}', False, None),
    ('{"id":1', False, None),
    (None, False, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, body string")
    rows = df.select("i", strict_parse(F.col("body"), SHAPE).alias("p")).collect()
    return {r.i: r.p for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0])[:30] for c in CASES])
def test_case(parsed, i):
    body, valid, typed_id = CASES[i]
    p = parsed[i]
    assert p.valid is valid
    if valid:
        assert p.doc.id == typed_id
    else:
        assert p.doc is None


def test_nested_values_typed(spark):
    df = spark.createDataFrame([('{"items":[{"id":"3"},{"id":4.0}],"m":{"z":{"k":true}},"x":2}',)], "body string")
    p = df.select(strict_parse(F.col("body"), SHAPE).alias("p")).first().p
    assert p.valid
    assert [it.id for it in p.doc["items"]] == [3, 4]
    assert p.doc.m["z"].k == 1
    assert p.doc.x == 2.0


def test_root_containers(spark):
    df = spark.createDataFrame([('[1,"a",{"b":1}]',), ('{"a":[1]}',), ('[1',), ('{}',), ('[1]],"q":[[1]',)], "body string")
    rows = df.select(F.to_json(elements(F.col("body"))).alias("e"), F.to_json(members(F.col("body"))).alias("m")).collect()
    assert rows[0].e == '[1,"a",{"b":1}]' and rows[0].m is None
    assert rows[1].e is None and rows[1].m == '{"a":[1]}'
    assert rows[2].e is None and rows[2].m is None
    assert rows[3].e is None and rows[3].m == '{}'
    assert rows[4].e is None and rows[4].m is None


def test_text_takes_no_object_or_list(spark):
    shape = "struct<name: string, tags: array<string>, rows: array<struct<kind: string, more: array<struct<t: string>>>>>"
    cases = [
        ('{"name":"[plain]","tags":["{a}"],"rows":[{"kind":"x","more":[{"t":"{b}"}]}]}', True),
        ('{"name":7,"tags":[true],"rows":[{"kind":"x"},{"kind":"y","more":[null]}]}', True),
        ('{"name":{"a":1}}', False),
        ('{"name":[1]}', False),
        ('{"tags":["a",["b"]]}', False),
        ('{"rows":[{"kind":"x"},{"kind":{}}]}', False),
        ('{"rows":[{"more":[{"t":"a"},{"t":[]}]}]}', False),
        ('{"rows":[{},{"more":[{"t":"a"},{"t":[]}]}]}', False),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, body string")
    got = {r.i: r.valid for r in df.select("i", strict_parse(F.col("body"), shape)["valid"].alias("valid")).collect()}
    assert got == {i: c[1] for i, c in enumerate(cases)}


def test_boolean_fields_take_numbers_and_words(spark):
    cases = {"true": True, "false": False, "1": True, "0": False, "0.0": False, "-2.5": True, '"TRUE"': True, '"False"': False,
             '"yes"': "no", "[true]": "no", '""': "no", "null": None}
    df = spark.createDataFrame([(v, f'{{"rows":[{{"won":{v}}}]}}') for v in cases], "v string, body string")
    parsed = df.select("v", strict_parse(F.col("body"), "struct<rows: array<struct<won: boolean>>>").alias("p")).collect()
    assert {r.v: r.p.doc.rows[0].won if r.p.valid else "no" for r in parsed} == cases

"""The corpus manifest against a plain recursive tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from arenastat.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, copy string, Leaf string, size int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The root of a list of digests, and the siblings of each on the way there."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            begin = place - place % 8
            siblings[k].append((nodes[begin:place], nodes[place + 1:begin + 8]))
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], siblings


def plain(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0], leaf(row[:5]), leaf((*row[:4], row[5]))))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    for members in trees.values():
        members.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
    tops = {lang: climb([m[1] for m in trees[lang]]) for lang in langs}
    root, last = climb([tops[lang][0] for lang in langs])
    for lang, above in zip(langs, last):
        subroot, paths = tops[lang]
        for (doc_id, own, copy), path in zip(trees[lang], paths):
            folded = copy
            for left, right in path + above:
                folded = digest(*left, folded, *right)
            proof = digest(*(x for left, right in path + above for x in left + right))
            yield doc_id, own, subroot, root, proof, folded, folded == root


def rows_of(counts):
    """Documents made up for the test: counts by language, some copies altered."""
    rows = [(k * 7 % 5000, None if k % 5 == 0 else "web", lang, k, f"Text {k} é", f"Text {k} é" if k % 3 else f"text {k} é", "x", 1)
            for lang, n in counts.items() for k in range(n)]
    odd = [(None, None, None, None, None, None, None, None), (None, None, None, None, "", None, None, None)]
    return [*rows, *odd, odd[0], rows[0], rows[0]]


@pytest.mark.parametrize("height", [1, 4])
def test_digests_equal_those_of_a_plain_tree(spark, height):
    rows = rows_of({"en": 1200, "de": 65, "": 8, None: 9, "Z": 1, "é": 17, "☃": 2, "a": 1, "b": 64, "c": 3})
    made = manifest.manifest(spark.createDataFrame(rows, COLUMNS).repartition(5), "copy", height)
    assert sorted(map(tuple, made.collect()), key=repr) == sorted(plain(rows), key=repr)


def test_one_row_and_no_row(spark):
    row = (5, "s", "en", 3, "One", "One", None, None)
    one = manifest.manifest(spark.createDataFrame([row], COLUMNS)).first()
    assert one.root == one.subroot == one.leaf == leaf(row[:5]) and one.verified
    assert one.proof_sha256 == digest("")
    assert manifest.manifest(spark.createDataFrame([], COLUMNS)).count() == 0


def test_altered_text_is_told(spark):
    rows = spark.createDataFrame(rows_of({"en": 100}), COLUMNS)
    made = manifest.manifest(rows.withColumn("copy", F.concat("text", F.lit("!"))), "copy")
    assert made.where("verified").count() == 2  # null texts have no copy that differs

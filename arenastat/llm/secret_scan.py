"""Secret scans: fixed patterns, then strings that look random.

Two character Markov models, one of secrets and one of ordinary long words,
are compared on every long run of key-like characters.  Both are counted over
the corpus: what the patterns find is labelled secret, other long runs are
labelled ordinary.  Everything is built from SQL functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in the order that breaks ties.  The lengths are part of the
#: last three patterns, whose matches can't begin anew inside a shorter run.
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}", "random": "[A-Za-z0-9+/_=-]{20,}"}
KINDS = tuple(PATTERNS)
_SPAN = "array<struct<start:int,kind:int,end:int,string:string>>"
BLOCK = 256
#: How many pairs a character's own frequency weighs as much as.
BACK_OFF = 10
_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _blocks(values: Column) -> Column:
    """An array in blocks, so that thousands of matches aren't copied for each one."""
    def cut(array: Column) -> Column:
        last = F.greatest(F.floor((F.size(array) - 1) / BLOCK), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(array, k * BLOCK + 1, BLOCK))

    # As a lambda's argument the array is worked out once, not once a block.
    return F.transform(F.array(values), cut)[0]


def _spans(text: Column, kind: str) -> Column:
    """The matches of one kind with their places in code points.

    The pieces between the matches give the places: match ``k`` begins where
    ``k + 1`` pieces and ``k`` matches end.  They are added up within blocks
    of matches, then over the blocks.
    """
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def step(state, match):
        begin = state["at"] + F.length(match["between"])
        end = begin + F.length(match["found"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), match["found"].alias("string"))
        long = F.length(F.regexp_extract(match["found"], pattern, 2)) >= 8 if kind == "assign" else F.lit(True)
        return F.struct(end.alias("at"), F.when(long, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).cast(_SPAN).alias("spans"))

    def place(state, block):
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end"),
            s["string"].alias("string")))
        return F.struct((state["at"] + block["at"]).alias("at"),
                        F.array_append(state["spans"], moved).cast(f"array<{_SPAN}>").alias("spans"))

    def start(kind: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
    blocks = F.transform(_blocks(pairs), lambda block: F.aggregate(block, start(_SPAN), step))
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(blocks, start(f"array<{_SPAN}>"), place)["spans"])).otherwise(
        F.array().cast(_SPAN))


def _with_spans(documents: DataFrame) -> DataFrame:
    base = F.array_sort(F.concat(*(_spans(F.col("text"), k) for k in KINDS[:3])))
    # Runs look for a span that they touch only in blocks whose reach they touch.
    reach = F.transform(_blocks(F.col("base")), lambda block: F.struct(
        F.array_min(F.transform(block, lambda b: b["start"])).alias("start"),
        F.array_max(F.transform(block, lambda b: b["end"])).alias("end"), block.alias("spans")))

    def touches(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def apart(blocks: Column) -> Column:
        return F.filter("long", lambda s: ~F.exists(blocks, lambda block: F.when(
            touches(block, s), F.exists(block["spans"], lambda b: touches(b, s))).otherwise(False)))

    return (documents.select("doc_id", "text").withColumn("base", base).withColumn("long", _spans(F.col("text"), "random"))
            .withColumn("long", F.when((F.size("long") > 0) & (F.size("base") > 0), F.transform(F.array(reach), apart)[0])
                        .otherwise(F.col("long"))))


def train(documents: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, secret against ordinary.

    Entry ``n * i + k`` is for character ``k`` after character ``i`` of the
    ``n - 1`` key-like ones, 0 standing for any other.  The table has the same
    size for any corpus; only its counts come to the driver.
    """
    found = _with_spans(documents)
    strings = found.select(F.explode(F.concat(
        F.transform("base", lambda s: F.struct(
            F.coalesce(F.nullif(F.regexp_extract(s["string"], ASSIGNED, 2), F.lit("")), s["string"]).alias("string"), F.lit(1).alias("secret"))),
        F.transform("long", lambda s: F.struct(s["string"].alias("string"), F.lit(0).alias("secret")))))
        .alias("s")).select("s.*").distinct()
    pairs = strings.where(F.length("string") > 1).select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring(F.col("string"), i, F.lit(2)))).alias("pair"))
    counts = {(r.secret, r.pair): r.n for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    n, odds = len(_CHARACTERS) + 1, []
    for secret in (0, 1):
        total = sum(k for (s, _), k in counts.items() if s == secret)
        alone = {d: (sum(counts.get((secret, c + d), 0) for c in _CHARACTERS) + 0.5) / (total + 0.5 * (n - 1)) for d in _CHARACTERS}
        # A pair counts from its second occurrence on, so that a string that is found once doesn't vouch for itself.
        more = {(c, d): max(0, counts.get((secret, c + d), 0) - 1) for c in _CHARACTERS for d in _CHARACTERS}
        after = {c: sum(more[c, d] for d in _CHARACTERS) for c in _CHARACTERS}
        odds.append({(c, d): (k + BACK_OFF * alone[d]) / (after[c] + BACK_OFF) for (c, d), k in more.items()} if total else None)
    table = [0.0] * (n * n)
    if all(odds):
        for i, c in enumerate(_CHARACTERS, 1):
            for k, d in enumerate(_CHARACTERS, 1):
                table[n * i + k] = math.log(odds[1][c, d] / odds[0][c, d])
    return table


def scan(documents: DataFrame, ratios: list[float], least: float = 12.0) -> DataFrame:
    """One row a document: ``doc_id``; ``base``, the spans of the patterns;
    and ``spans``, these with the random-looking ones.

    A span has ``start``, ``kind`` (an index of ``KINDS``) and ``end``, in code
    points.  A run is taken for random when its log-likelihood ratio is
    ``least`` or more and it doesn't touch a pattern's span.  A null text is
    an empty one.
    """
    table, n = F.from_json(F.lit(json.dumps(ratios)), "array<double>"), len(_CHARACTERS) + 1

    def place(string: Column, i: Column) -> Column:
        return F.position(F.substring(string, i, F.lit(1)), F.lit(_CHARACTERS))

    def ratio(string: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0), lambda total, i: total + F.get(
            table, n * place(string, i) + place(string, i + 1)))

    random = F.filter("long", lambda s: ratio(s["string"]) >= least)

    def places(spans: str | Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))

    return _with_spans(documents).select("doc_id", places("base").alias("base"),
                                         F.array_sort(places(F.concat("base", random))).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

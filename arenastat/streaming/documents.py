"""Streams of candidate documents, typed as they arrive.

Keyed match (or timeline) rows, API payloads and observations are all read as
file streams.  Each arriving body is strictly typed once, inside the
micro-batch, and reduced to what the later operators need.  A join of the
streams brings payloads and their observations together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.functions.times import parse_utc
from arenastat.plans import gold, staging
from arenastat.streaming.sources import table_stream

DATASETS = {"match": ("match_docs", "match-v5.match"), "timeline": ("timeline_docs", "match-v5.timeline")}

CONTRIBUTION = ("array<struct<patch:string,champion_id:bigint,role:string,won:boolean,kills:bigint,"
                "deaths:bigint,assists:bigint,gold:bigint,damage:bigint,cs:bigint>>")
_DOCUMENT = ["kind", "source", "match_id", "input_id", "priority", "payload_id", "content"]


def _newest_of_part(frames):
    """One row per payload and Arrow batch: repeated sightings of a popular
    payload needn't all be shuffled."""
    for pdf in frames:
        yield pdf.groupby("payload_id", as_index=False)["observed_us"].max()


def candidate_stream(spark: SparkSession, folder: str, contents: dict[str, Callable[[DataFrame], DataFrame]],
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Candidates of the kinds in ``contents``, which maps a kind to the function
    that adds ``content`` to its documents, from their ``body``.

    A payload comes once with the time of its response, not yet ``settled``, and
    once for each observation, in any order.  The join keeps typed payloads
    and slim observations in its state, since either may come first.
    """
    def stream(name: str) -> DataFrame:
        return table_stream(spark, folder, name, max_files_per_trigger)

    payloads = stream("payloads").where("source = 'riot-api'").select(
        "*", F.concat(F.lit("payload:"), F.col("payload_id").cast("string")).alias("input_id"),
        parse_utc("fetched_at").alias("observed_at"))
    keyed, landed = [], []
    for kind, with_content in contents.items():
        table, dataset = DATASETS[kind]
        landed.append(with_content(staging.payload_candidates(payloads, kind, dataset)).select(*_DOCUMENT))
        keyed.append(with_content(staging.keyed_candidates(stream(table), kind)).select(
            *_DOCUMENT, F.unix_micros("observed_at").alias("observed_us"), F.lit(True).alias("settled")))
    observed = stream("payload_observations").select(
        "payload_id", F.unix_micros(parse_utc("observed_at")).alias("observed_us")).dropna()
    moments = observed.mapInPandas(_newest_of_part, "payload_id long, observed_us long").withColumn("settled", F.lit(True))
    datasets = [DATASETS[kind][1] for kind in contents]
    responses = payloads.where(F.col("dataset").isin(datasets)).select(
        "payload_id", F.unix_micros("observed_at").alias("observed_us"), F.lit(False).alias("settled"))
    seen = reduce(DataFrame.unionByName, landed).join(moments.unionByName(responses), "payload_id")
    return reduce(DataFrame.unionByName, [seen, *keyed])


def _contribution(q, patch):
    """One eligible participant's additive cohort counters."""
    player = q["player"]

    def measure(field):
        return F.coalesce(player[field], F.lit(0)).cast("bigint")

    return F.struct(
        patch.alias("patch"), q["champion_id"].alias("champion_id"), q["role"].alias("role"), q["won"].alias("won"),
        measure("kills").alias("kills"), measure("deaths").alias("deaths"), measure("assists").alias("assists"),
        measure("goldEarned").alias("gold"), measure("totalDamageDealtToChampions").alias("damage"),
        F.try_add(measure("totalMinionsKilled"), measure("neutralMinionsKilled")).alias("cs"))


def _parsed(cands: DataFrame) -> tuple[DataFrame, Column]:
    return staging.parse_matches(cands), ~F.col("doc_issue") & ~F.col("match_issue")


def with_validity(cands: DataFrame) -> DataFrame:
    """Match candidates; ``content`` is ``valid`` or null."""
    parsed, ok = _parsed(cands)
    return parsed.withColumn("content", F.when(ok, F.lit("valid")))


def with_contributions(cands: DataFrame) -> DataFrame:
    """Match candidates; ``content`` has their cohort contributions as JSON
    text, an empty list if the document is invalid or its match doesn't count."""
    parsed, ok = _parsed(cands)
    info = F.col("doc.info")
    eligible = ok & (info["queueId"] == gold.RANKED_SOLO_QUEUE) \
        & (gold.duration_seconds(info) >= gold.MIN_DURATION_SECONDS)
    players = F.filter(
        F.transform(info["participants"], lambda q: F.struct(
            q["championId"].alias("champion_id"),
            F.when(q["teamPosition"].isin(*gold.CANONICAL_ROLES), q["teamPosition"]).alias("role"),
            F.coalesce(q["win"], F.lit(False)).alias("won"), q.alias("player"))),
        lambda q: q["role"].isNotNull() & (q["champion_id"] > 0))
    patch = F.regexp_extract(info["gameVersion"], r"^(\d+\.\d+)", 1)
    return parsed.withColumn("content", F.when(eligible, F.to_json(F.transform(players, lambda q: _contribution(q, patch))))
                             .otherwise(F.lit("[]")))


def without_content(cands: DataFrame) -> DataFrame:
    return cands.withColumn("content", F.lit(None).cast("string"))

"""Player records and their per-observation snapshots.

Player payloads carry one record (accounts, summoners), an array of records
(masteries, league entries), or an array inside an object (challenges, apex
league entries).  All records are typed once into one materialised table;
snapshots join valid records to every observation of their payload (a
shuffle join on payload_id, both sides growing with the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.functions import shapes
from arenastat.functions.text import blank_to_null, part
from arenastat.functions.times import parse_utc
from arenastat.functions.typed_json import elements, framed
from arenastat.plans.catalog import typed_by_kind

ACCOUNT = "account-v1.account"
SUMMONER = "summoner-v4.summoner"
MASTERIES = "champion-mastery-v4.masteries"
CHALLENGES = "lol-challenges-v1.player-data"
ENTRY_PAGES = ("league-v4.entries", "league-exp-v4.entries")
APEX = "league-v4.apex-league"

RECORD_SHAPES = {"account": shapes.ACCOUNT, "summoner": shapes.SUMMONER, "mastery": shapes.MASTERY,
                 "challenge": shapes.CHALLENGE, "rank": shapes.RANK}


def _object_field_texts(body: Column, fields: dict[str, T.DataType]) -> Column:
    return framed(body, T.StructType([T.StructField(k, v) for k, v in fields.items()]))


PAYLOAD_COLS = ["payload_id", "input_id", "dataset", "natural_key", "routing_value"]


def player_records(payloads: DataFrame) -> DataFrame:
    """All player records, typed: (kind, payload columns, position, valid,
    one typed column per kind, page queue/tier for league entries)."""
    base = payloads.select(*PAYLOAD_COLS, "response_json")
    body = F.col("response_json")
    null_text = F.lit(None).cast("string")
    whole = base.filter(F.col("dataset").isin(ACCOUNT, SUMMONER)).select(
        *PAYLOAD_COLS, F.when(F.col("dataset") == ACCOUNT, "account").otherwise("summoner").alias("kind"),
        F.lit(0).alias("position"), body.alias("record"), null_text.alias("page_queue"), null_text.alias("page_tier"))
    masteries = base.filter(F.col("dataset") == MASTERIES).select(
        *PAYLOAD_COLS, F.lit("mastery").alias("kind"), F.posexplode(elements(body)).alias("position", "record"),
        null_text.alias("page_queue"), null_text.alias("page_tier"))
    challenges = base.filter(F.col("dataset") == CHALLENGES).select(
        *PAYLOAD_COLS, F.lit("challenge").alias("kind"),
        F.posexplode(_object_field_texts(body, {"challenges": T.ArrayType(T.VariantType())})["challenges"])
        .alias("position", "record"), null_text.alias("page_queue"), null_text.alias("page_tier"))
    pages = base.filter(F.col("dataset").isin(*ENTRY_PAGES)).select(
        *PAYLOAD_COLS, F.lit("rank").alias("kind"), F.posexplode(elements(body)).alias("position", "record"),
        null_text.alias("page_queue"), null_text.alias("page_tier"))
    apex_body = _object_field_texts(body, {"tier": T.StringType(), "queue": T.StringType(),
                                           "entries": T.ArrayType(T.VariantType())})
    apex = base.filter(F.col("dataset") == APEX).select(*PAYLOAD_COLS, apex_body.alias("b")).select(
        *PAYLOAD_COLS, F.lit("rank").alias("kind"), F.posexplode("b.entries").alias("position", "record"),
        F.col("b.queue").alias("page_queue"), F.col("b.tier").alias("page_tier"))
    listed = masteries.unionByName(challenges).unionByName(pages).unionByName(apex)
    records = whole.unionByName(listed.withColumn("record", F.to_json("record")))
    return typed_by_kind(records, "kind", RECORD_SHAPES,
                         PAYLOAD_COLS + [F.col("position").cast("int").alias("position"), "page_queue", "page_tier"])


def _observed(records: DataFrame, observations: DataFrame) -> DataFrame:
    obs = observations.select("payload_id", "observation_id", parse_utc("observed_at").alias("observed_at"))
    return records.join(obs, "payload_id", "inner")


def _puuid_or_key(c: Column) -> Column:
    return F.coalesce(blank_to_null(c), F.col("natural_key"))


def account_snapshots(records: DataFrame, observations: DataFrame) -> DataFrame:
    r = records.filter((F.col("kind") == "account") & F.col("valid"))
    return _observed(r, observations).select(
        F.lit("riot").alias("source"), _puuid_or_key(F.col("account.puuid")).alias("puuid"),
        "observation_id", "observed_at", F.col("account.gameName").alias("game_name"),
        F.col("account.tagLine").alias("tag_line"))


def summoner_snapshots(records: DataFrame, observations: DataFrame) -> DataFrame:
    r = records.filter((F.col("kind") == "summoner") & F.col("valid"))
    s = F.col("summoner")
    return _observed(r, observations).select(
        F.lit("riot").alias("source"), _puuid_or_key(s["puuid"]).alias("puuid"), "observation_id", "observed_at",
        F.col("routing_value").alias("platform"), s["id"].alias("summoner_id"), s["accountId"].alias("account_id"),
        s["summonerLevel"].alias("level"), s["profileIconId"].alias("profile_icon_id"))


def rank_records(records: DataFrame) -> DataFrame:
    """League entries with queue and tier filled from the page or key."""
    r = F.col("rank")
    return records.filter(F.col("kind") == "rank").select(
        "*",
        F.coalesce(r["queueType"], F.col("page_queue"), part(F.col("natural_key"), 1)).alias("queue_type"),
        F.coalesce(r["tier"], F.col("page_tier"), part(F.col("natural_key"), 2)).alias("tier"),
        (F.col("valid") & blank_to_null(r["puuid"]).isNotNull()).alias("attributable"),
    )


def rank_snapshots(records: DataFrame, observations: DataFrame) -> DataFrame:
    r = rank_records(records).filter("attributable")
    return _observed(r, observations).select(
        F.lit("riot").alias("source"), F.col("rank.puuid").alias("puuid"), "observation_id", "queue_type",
        "observed_at", F.col("routing_value").alias("platform"), "tier", F.col("rank.rank").alias("division"),
        F.col("rank.leaguePoints").alias("league_points"), F.col("rank.wins").alias("wins"),
        F.col("rank.losses").alias("losses"))


def mastery_snapshots(records: DataFrame, observations: DataFrame) -> DataFrame:
    r = records.filter((F.col("kind") == "mastery") & F.col("valid"))
    m = F.col("mastery")
    return _observed(r, observations).select(
        F.lit("riot").alias("source"), _puuid_or_key(m["puuid"]).alias("puuid"), "observation_id",
        m["championId"].alias("champion_id"), "observed_at", F.col("routing_value").alias("platform"),
        m["championLevel"].alias("champion_level"), m["championPoints"].alias("champion_points"),
        m["lastPlayTime"].alias("last_played_ms"))


def challenge_snapshots(records: DataFrame, observations: DataFrame) -> DataFrame:
    r = records.filter((F.col("kind") == "challenge") & F.col("valid"))
    c = F.col("challenge")
    return _observed(r, observations).select(
        F.lit("riot").alias("source"), F.col("natural_key").alias("puuid"), "observation_id",
        c["challengeId"].alias("challenge_id"), "observed_at", F.col("routing_value").alias("platform"),
        c["value"].alias("value"), c["level"].alias("level"), c["percentile"].alias("percentile"),
        c["achievedTime"].alias("achieved_at_ms"))


def quarantine_records(static: DataFrame, players: DataFrame) -> DataFrame:
    """Failing static records, failing player records, unattributable ranks."""
    def rows(df, path, rule, detail):
        return df.select(F.lit("error").alias("severity"), "input_id", F.lit(path).alias("source_path"),
                         F.lit(rule).alias("rule"), F.lit(detail).alias("detail"))
    bad_static = rows(static.filter(~F.col("valid")), "$.data.*", "invalid_static_record",
                      "A catalog record holds a value of the wrong kind")
    bad_player = rows(players.filter(F.col("kind").isin("account", "summoner", "mastery", "challenge") & ~F.col("valid")),
                      "$", "invalid_record", "A player record holds a value of the wrong kind")
    no_identity = rows(rank_records(players).filter(~F.col("attributable")), "$[*].puuid", "missing_player_identity",
                       "A ladder entry names no player")
    return bad_static.unionByName(bad_player).unionByName(no_identity)


def players_union(records: DataFrame, observations: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct (source, puuid) over match participants and every player
    snapshot, without building the snapshots: a record counts when its
    payload has at least one observation (a semi join on payload ids, so
    rows are never multiplied by observations)."""
    puuid = (F.when(F.col("kind") == "account", _puuid_or_key(F.col("account.puuid")))
             .when(F.col("kind") == "summoner", _puuid_or_key(F.col("summoner.puuid")))
             .when(F.col("kind") == "mastery", _puuid_or_key(F.col("mastery.puuid")))
             .when(F.col("kind") == "challenge", F.col("natural_key"))
             .when(F.col("kind") == "rank", F.col("rank.puuid")))
    usable = records.filter(F.col("valid") & (F.col("kind") != "rank")).select(
        "kind", "payload_id", "natural_key", "account", "summoner", "mastery") \
        .unionByName(rank_records(records).filter("attributable").select("kind", "payload_id", "natural_key", "rank"),
                     allowMissingColumns=True)
    seen = usable.join(observations.select("payload_id"), "payload_id", "left_semi") \
        .select(F.lit("riot").alias("source"), puuid.alias("puuid"))
    from_matches = matches.select("source", F.explode(F.transform("doc.info.participants", lambda p: p["puuid"]))
                                  .alias("puuid"))
    both = seen.unionByName(from_matches)
    return both.filter(F.col("puuid").isNotNull() & (F.col("puuid") != "")).distinct()

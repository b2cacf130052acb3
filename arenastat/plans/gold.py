"""Gold: additive cohort counters over eligible participants.

Eligible matches are ranked solo matches (queue 420) of at least 300 s.
Because a participant and its match live in the same document, eligibility,
the lane-opponent choice, the core item set, the spell pair and the rune
combination are all computed row-locally from the match's own participant
array (higher-order functions), so the only shuffles are the final
``groupBy`` aggregations, which combine partially on the map side.
``source`` is part of every key: cohorts never mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.plans.silver import CANONICAL_ROLES

RANKED_SOLO_QUEUE = 420
MIN_DURATION_SECONDS = 300
# Item ids never counted in a core build (consumables, trinkets and similar).
EXCLUDED_BUILD_ITEMS = (3340, 3363, 3364, 2003, 2031, 2033, 2055, 2138, 2139, 2140, 3400)

GROUP = ["source", "patch", "champion_id", "role"]


def duration_seconds(info: Column) -> Column:
    d = info["gameDuration"].cast("double")
    return F.when(info["gameEndTimestamp"].isNotNull(), d).otherwise(d / F.lit(1000.0))


def eligible_matches(valid: DataFrame) -> DataFrame:
    """Valid matches that count: queue 420 and at least five minutes.

    Keeps the typed document and adds ``patch`` and ``players``: the
    eligible participants of the match (canonical role, real champion) as an
    array of slim structs.
    """
    info = F.col("doc.info")
    players = F.filter(
        F.transform(info["participants"], lambda p: F.struct(
            p["participantId"].alias("participant_id"),
            p["teamId"].alias("team_id"),
            p["championId"].alias("champion_id"),
            F.when(p["teamPosition"].isin(*CANONICAL_ROLES), p["teamPosition"]).alias("role"),
            F.coalesce(p["win"], F.lit(False)).alias("won"),
            p["win"].alias("win"),
            p.alias("player"),
        )),
        lambda q: q["role"].isNotNull() & (q["champion_id"] > 0),
    )
    return valid.filter(
        (info["queueId"] == RANKED_SOLO_QUEUE) & (duration_seconds(info) >= MIN_DURATION_SECONDS)
    ).select(
        "source", "match_id", "doc",
        F.regexp_extract(info["gameVersion"], r"^(\d+\.\d+)", 1).alias("patch"),
        players.alias("players"),
    )


def eligible_players(em: DataFrame, **more: Column) -> DataFrame:
    """One row per eligible participant with its typed player struct, and
    ``more`` columns worked out from the match."""
    more = {name: value.alias(name) for name, value in more.items()}
    return em.select("source", "match_id", "patch", *more.values(), F.explode("players").alias("p")).select(
        "source", "match_id", "patch", *more,
        F.col("p.participant_id").alias("participant_id"),
        F.col("p.team_id").alias("team_id"),
        F.col("p.champion_id").alias("champion_id"),
        F.col("p.role").alias("role"),
        F.col("p.win").alias("win"),
        F.col("p.won").alias("won"),
        F.col("p.player").alias("player"),
    )


def eligible_participants(em: DataFrame) -> DataFrame:
    return eligible_players(em).select(
        "source", "match_id", "participant_id", "patch", "team_id", "champion_id", "role", "win")


def _counts(df: DataFrame, extra: list[str]) -> DataFrame:
    return df.groupBy(*GROUP, *extra).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
    )


def gold_patch_totals(em: DataFrame) -> DataFrame:
    return em.groupBy("source", "patch").agg(F.count(F.lit(1)).alias("matches"))


def gold_champion_stats(em: DataFrame) -> DataFrame:
    p = F.col("player")

    def total(c: Column) -> Column:
        # try_sum: a counter overflowing 64 bits reads NULL instead of failing the job.
        return F.try_sum(F.coalesce(c, F.lit(0)).cast("bigint"))

    return eligible_players(em).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.col("won").cast("bigint")).alias("wins"),
        total(p["kills"]).alias("kills"),
        total(p["deaths"]).alias("deaths"),
        total(p["assists"]).alias("assists"),
        total(p["goldEarned"]).alias("gold"),
        total(p["totalDamageDealtToChampions"]).alias("damage"),
        total(F.try_add(F.coalesce(p["totalMinionsKilled"], F.lit(0)), F.coalesce(p["neutralMinionsKilled"], F.lit(0))))
        .alias("cs"),
    )


def gold_champion_bans(em: DataFrame) -> DataFrame:
    bans = em.select("source", "patch", F.explode("doc.info.teams").alias("t")) \
        .select("source", "patch", F.explode("t.bans").alias("b")) \
        .filter(F.col("b.championId") > 0)
    return bans.groupBy("source", "patch", F.col("b.championId").alias("champion_id")) \
        .agg(F.count(F.lit(1)).alias("bans"))


def lane_opponent(players: Column, p: Column) -> Column:
    """``participant_id`` and ``champion_id`` of p's lane opponent: same role,
    opposite team (200 for team 100, else 100), highest participant id."""
    opp_team = F.when(p["team_id"] == 100, F.lit(200)).otherwise(F.lit(100))
    rivals = F.filter(players, lambda q: (q["role"] == p["role"]) & (q["team_id"] == opp_team))
    return F.array_max(F.transform(rivals, lambda q: F.struct(q["participant_id"].alias("participant_id"),
                                                              q["champion_id"].alias("champion_id"))))


def gold_matchups(em: DataFrame) -> DataFrame:
    rows = em.select(
        "source", "patch",
        F.explode(F.transform("players", lambda p: F.struct(
            p["champion_id"].alias("champion_id"), p["role"].alias("role"), p["won"].alias("won"),
            lane_opponent(F.col("players"), p)["champion_id"].alias("opponent_id"),
        ))).alias("m"),
    ).select("source", "patch", "m.*")
    rows = rows.filter(F.col("opponent_id").isNotNull() & (F.col("opponent_id") != F.col("champion_id")))
    return _counts(rows, ["opponent_id"])


def core_items(player: Column) -> Column:
    """First three counted items of slots 0-5 (by slot), sorted, as JSON
    text; NULL when the participant has none."""
    slots = F.array(*[player[f"item{i}"] for i in range(6)])
    kept = F.filter(slots, lambda x: x.isNotNull() & (x != 0) & ~x.isin(*EXCLUDED_BUILD_ITEMS))
    first3 = F.array_sort(F.slice(kept, 1, 3))
    return F.when(F.size(kept) > 0, F.to_json(first3))


def gold_builds(em: DataFrame) -> DataFrame:
    rows = eligible_players(em).withColumn("items", core_items(F.col("player"))) \
        .filter(F.col("items").isNotNull())
    return _counts(rows, ["items"])


def spell_pair(player: Column) -> Column:
    """Both summoner spells, NULL or 0 as 0, sorted, as JSON text."""
    def spell(c):
        return F.coalesce(F.when(c != 0, c), F.lit(0).cast("bigint"))
    return F.to_json(F.array_sort(F.array(spell(player["summoner1Id"]), spell(player["summoner2Id"]))))


def gold_spell_sets(em: DataFrame) -> DataFrame:
    rows = eligible_players(em).withColumn("spells", spell_pair(F.col("player")))
    return _counts(rows, ["spells"])


def gold_rune_sets(em: DataFrame) -> DataFrame:
    styles = F.col("player.perks.styles")
    keystones = F.filter(
        F.transform(F.filter(styles, lambda s: s["description"] == "primaryStyle"),
                    lambda s: F.try_element_at(s["selections"], F.lit(1))["perk"]),
        lambda k: k > 0)
    subs = F.transform(F.filter(styles, lambda s: s["description"] == "subStyle"), lambda s: s["style"])
    rows = eligible_players(em) \
        .select(*GROUP, "won", F.explode(keystones).alias("keystone"), subs.alias("_subs")) \
        .select(*GROUP, "won", "keystone", F.explode("_subs").alias("sub_style"))
    return _counts(rows, ["keystone", "sub_style"])


def approx_players_per_patch(em: DataFrame) -> DataFrame:
    """Estimated distinct players per cohort and patch, within 5 %.

    Every cohort gets one HyperLogLog sketch with 2^14 registers (a standard
    error of 0.8 %), merged map-side, so no set of players is collected.
    Blank and missing player ids don't count, but their cohort keeps its row.
    """
    puuid = F.col("player.puuid")
    return eligible_players(em).groupBy("source", "patch").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(puuid != "", puuid), 14)).cast("double").alias("players"))


def gold_source_counts(match_docs: DataFrame) -> DataFrame:
    """Raw keyed match counts per allowed source, valid or not."""
    docs = match_docs.filter(F.col("source").isin("riot", "demo"))
    return docs.groupBy("source").agg(F.count(F.lit(1)).alias("raw_matches"))


def gold_meta(meta_entries: DataFrame) -> DataFrame:
    """The static catalog version setting, carried to the serving snapshot."""
    return meta_entries.filter(F.col("key") == "ddragon_version").select("key", "value")


# Expected results in DuckDB SQL over the landing tables (used by the tests).
GOLD_SOURCE_COUNTS_SQL = """
SELECT source, count(*)::BIGINT AS raw_matches FROM match_docs
WHERE source IN ('riot', 'demo') GROUP BY source
"""

GOLD_META_SQL = """
SELECT key, value FROM meta_entries WHERE key = 'ddragon_version'
"""

"""Silver: normalised, typed tables exploded from valid current documents.

Every function takes the valid match (or timeline) documents — a
materialised table with a typed ``doc`` struct — and returns one keyed
table.  Explodes are row-local (``explode``/``posexplode`` on the typed
arrays and maps), so none of these tables needs a shuffle; array positions,
not times, address frames, events, styles and selections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

M_KEY = ["source", "match_id"]
P_KEY = ["source", "match_id", "participant_id"]

CANONICAL_ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")


def epoch_ms(col: Column) -> Column:
    """The instant of a number of milliseconds, NULL if it can't be stored."""
    return F.timestamp_micros(F.try_multiply(col, F.lit(1000)))


def silver_matches(valid: DataFrame) -> DataFrame:
    info = F.col("doc.info")
    duration = info["gameDuration"]
    return valid.select(
        "source", "match_id", "input_id",
        info["queueId"].alias("queue_id"),
        info["mapId"].alias("map_id"),
        info["platformId"].alias("platform"),
        info["gameVersion"].alias("game_version"),
        info["gameMode"].alias("game_mode"),
        info["gameType"].alias("game_type"),
        duration.alias("duration_source"),
        info["endOfGameResult"].alias("end_of_game_result"),
        F.regexp_extract(info["gameVersion"], r"^(\d+\.\d+)", 1).alias("patch"),
        epoch_ms(info["gameStartTimestamp"]).alias("started_at"),
        epoch_ms(info["gameEndTimestamp"]).alias("ended_at"),
        F.when(info["gameEndTimestamp"].isNotNull(), duration.cast("double"))
        .otherwise(duration.cast("double") / F.lit(1000.0)).alias("duration_seconds"),
    )


def teams_exploded(valid: DataFrame) -> DataFrame:
    return valid.select("source", "match_id", "input_id", F.explode("doc.info.teams").alias("team"))


def silver_teams(valid: DataFrame) -> DataFrame:
    return teams_exploded(valid).select(
        "source", "match_id", F.col("team.teamId").alias("team_id"), F.col("team.win").alias("win"))


def participants_exploded(valid: DataFrame) -> DataFrame:
    """(source, match_id, input_id, player struct, participant_id)."""
    return valid.select("source", "match_id", "input_id", F.explode("doc.info.participants").alias("player")) \
        .withColumn("participant_id", F.col("player.participantId"))


def silver_participants(valid: DataFrame) -> DataFrame:
    p = F.col("player")
    return participants_exploded(valid).select(
        "source", "match_id", "participant_id",
        p["teamId"].alias("team_id"),
        p["puuid"].alias("puuid"),
        p["championId"].alias("champion_id"),
        p["championName"].alias("champion_name"),
        p["teamPosition"].alias("source_position"),
        p["win"].alias("win"),
        p["champLevel"].alias("champion_level"),
        p["kills"].alias("kills"),
        p["deaths"].alias("deaths"),
        p["assists"].alias("assists"),
        p["goldEarned"].alias("gold_earned"),
        p["goldSpent"].alias("gold_spent"),
        p["totalMinionsKilled"].alias("lane_cs"),
        p["neutralMinionsKilled"].alias("neutral_cs"),
        p["totalDamageDealtToChampions"].alias("champion_damage"),
        p["visionScore"].alias("vision_score"),
        p["gameEndedInEarlySurrender"].alias("early_surrender"),
        p["gameEndedInSurrender"].alias("surrender"),
        F.when(p["teamPosition"].isin(*CANONICAL_ROLES), p["teamPosition"]).alias("normalized_role"),
    )


def silver_items_unpivot(valid: DataFrame) -> DataFrame:
    """Seven inventory slots; 0 = explicit empty slot (NULL item), an absent
    or null field gives no row."""
    slots = F.array(*[F.col("player")[f"item{i}"] for i in range(7)])
    return participants_exploded(valid).select(*P_KEY, F.posexplode(slots).alias("slot", "raw")) \
        .filter(F.col("raw").isNotNull()) \
        .select(*P_KEY, F.col("slot").cast("int").alias("slot"),
                F.when(F.col("raw") != 0, F.col("raw")).alias("item_id"))


def silver_spells_unpivot(valid: DataFrame) -> DataFrame:
    """Always two rows per participant; 0, missing or null -> NULL spell."""
    spells = F.array(F.col("player.summoner1Id"), F.col("player.summoner2Id"))
    return participants_exploded(valid).select(*P_KEY, F.posexplode(spells).alias("pos", "raw")) \
        .select(*P_KEY, (F.col("pos") + 1).cast("int").alias("slot"),
                F.when(F.col("raw") != 0, F.col("raw")).alias("spell_id"))


def styles_exploded(valid: DataFrame) -> DataFrame:
    return participants_exploded(valid).select(
        *P_KEY, F.posexplode("player.perks.styles").alias("style_slot", "style"))


def silver_rune_styles(valid: DataFrame) -> DataFrame:
    return styles_exploded(valid).select(
        *P_KEY, F.col("style_slot").cast("int").alias("style_slot"),
        F.col("style.style").alias("style_id"), F.col("style.description").alias("designation"))


def silver_runes(valid: DataFrame) -> DataFrame:
    return styles_exploded(valid).select(
        *P_KEY, "style_slot", F.posexplode("style.selections").alias("selection_slot", "sel")
    ).select(
        *P_KEY, F.col("style_slot").cast("int").alias("style_slot"),
        F.col("selection_slot").cast("int").alias("selection_slot"),
        F.col("sel.perk").alias("rune_id"), F.col("sel.var1").alias("var1"),
        F.col("sel.var2").alias("var2"), F.col("sel.var3").alias("var3"),
    )


def silver_shards(valid: DataFrame) -> DataFrame:
    stat = F.col("player.perks.statPerks")
    entries = F.array(*[F.struct(F.lit(n).alias("shard_slot"), stat[n].alias("shard_id"))
                        for n in ("offense", "flex", "defense")])
    return participants_exploded(valid).select(*P_KEY, F.explode(entries).alias("e")) \
        .filter(F.col("e.shard_id").isNotNull()) \
        .select(*P_KEY, "e.shard_slot", "e.shard_id")


def silver_bans(valid: DataFrame) -> DataFrame:
    return teams_exploded(valid).select(
        "source", "match_id", F.col("team.teamId").alias("team_id"), F.explode("team.bans").alias("ban")
    ).select(
        "source", "match_id", "team_id",
        F.col("ban.pickTurn").alias("pick_turn"),
        F.col("ban.championId").alias("source_champion_id"),
        F.when(F.col("ban.championId") > 0, F.col("ban.championId")).alias("champion_id"),
    )


def silver_objectives(valid: DataFrame) -> DataFrame:
    return teams_exploded(valid).select(
        "source", "match_id", F.col("team.teamId").alias("team_id"),
        F.explode("team.objectives").alias("objective_type", "obj"),
    ).select("source", "match_id", "team_id", "objective_type",
             F.col("obj.kills").alias("kills"), F.col("obj.first").alias("first"))


# --- timelines -----------------------------------------------------------

def frames_exploded(timelines: DataFrame) -> DataFrame:
    return timelines.select("source", "match_id", "input_id",
                            F.posexplode("doc.info.frames").alias("frame_index", "frame"))


def timeline_frames(timelines: DataFrame) -> DataFrame:
    return frames_exploded(timelines).select(
        "source", "match_id", F.col("frame_index").cast("int").alias("frame_index"),
        F.col("frame.timestamp").alias("timestamp_ms"))


def participant_frames(timelines: DataFrame) -> DataFrame:
    pf = F.col("pf")
    return frames_exploded(timelines).select(
        "source", "match_id", "frame_index", F.explode("frame.participantFrames").alias("_k", "pf")
    ).select(
        "source", "match_id", F.col("frame_index").cast("int").alias("frame_index"),
        pf["participantId"].alias("participant_id"),
        pf["totalGold"].alias("total_gold"),
        pf["currentGold"].alias("current_gold"),
        pf["xp"].alias("xp"),
        pf["level"].alias("level"),
        pf["minionsKilled"].alias("minions_killed"),
        pf["jungleMinionsKilled"].alias("jungle_minions_killed"),
        pf["position"]["x"].alias("position_x"),
        pf["position"]["y"].alias("position_y"),
        pf["damageStats"]["totalDamageDoneToChampions"].alias("damage_done_to_champions"),
        pf["damageStats"]["totalDamageTaken"].alias("damage_taken"),
        pf["championStats"]["health"].alias("health"),
        pf["championStats"]["healthMax"].alias("health_max"),
        pf["championStats"]["armor"].alias("armor"),
        pf["championStats"]["attackDamage"].alias("attack_damage"),
        pf["championStats"]["abilityPower"].alias("ability_power"),
    )


def events_exploded(timelines: DataFrame) -> DataFrame:
    return frames_exploded(timelines).select(
        "source", "match_id", F.col("frame_index").cast("int").alias("frame_index"),
        F.posexplode("frame.events").alias("event_index", "event"),
    ).withColumn("event_index", F.col("event_index").cast("int"))


E_KEY = ["source", "match_id", "frame_index", "event_index"]


def timeline_events(timelines: DataFrame) -> DataFrame:
    e = F.col("event")
    return events_exploded(timelines).select(
        *E_KEY,
        e["type"].alias("event_type"),
        e["timestamp"].alias("timestamp_ms"),
        e["position"]["x"].alias("position_x"),
        e["position"]["y"].alias("position_y"),
        e["participantId"].alias("participant_id"),
        e["killerId"].alias("killer_id"),
        e["victimId"].alias("victim_id"),
        e["itemId"].alias("item_id"),
        e["beforeId"].alias("before_id"),
        e["afterId"].alias("after_id"),
        e["skillSlot"].alias("skill_slot"),
        e["teamId"].alias("team_id"),
        e["killerTeamId"].alias("killer_team_id"),
        e["monsterType"].alias("monster_type"),
        e["buildingType"].alias("building_type"),
    )


ITEM_EVENTS = ("ITEM_PURCHASED", "ITEM_SOLD", "ITEM_UNDO", "ITEM_DESTROYED")
SKILL_EVENTS = ("SKILL_LEVEL_UP",)
OBJECTIVE_EVENTS = ("ELITE_MONSTER_KILL", "BUILDING_KILL", "DRAGON_SOUL_GIVEN", "HORDE_KILL")


def typed_events(timelines: DataFrame) -> DataFrame:
    """Item, skill and objective events in one table with a ``family``
    column; fields of other families are NULL."""
    e = F.col("event")
    t = e["type"]
    family = (F.when(t.isin(*ITEM_EVENTS), "item").when(t.isin(*SKILL_EVENTS), "skill")
              .when(t.isin(*OBJECTIVE_EVENTS), "objective"))

    def only(fam, col):
        return F.when(F.col("family") == fam, col)

    return events_exploded(timelines).withColumn("family", family).filter(F.col("family").isNotNull()).select(
        *E_KEY, "family", t.alias("event_type"),
        only("item", e["itemId"]).alias("item_id"),
        only("item", e["beforeId"]).alias("before_id"),
        only("item", e["afterId"]).alias("after_id"),
        only("skill", e["skillSlot"]).alias("skill_slot"),
        only("skill", e["levelUpType"]).alias("level_up_type"),
        only("objective", e["teamId"]).alias("team_id"),
        only("objective", e["killerTeamId"]).alias("killer_team_id"),
        only("objective", e["monsterType"]).alias("monster_type"),
        only("objective", e["monsterSubType"]).alias("monster_subtype"),
        only("objective", e["buildingType"]).alias("building_type"),
        only("objective", e["towerType"]).alias("tower_type"),
        only("objective", e["laneType"]).alias("lane_type"),
    )


LINK_TYPE = "array<struct<participant_id:bigint,relationship:string>>"


def _links(e: Column) -> Column:
    """Actor, killer, victim and each assistant of an event, as an array."""
    def link(col, rel):
        return F.struct(col.alias("participant_id"), F.lit(rel).alias("relationship"))

    return F.concat(
        F.array(link(e["participantId"], "actor"), link(e["killerId"], "killer"), link(e["victimId"], "victim")),
        F.coalesce(F.transform(e["assistingParticipantIds"], lambda a: link(a, "assistant")),
                   F.array().cast(LINK_TYPE)),
    )


def event_links(timelines: DataFrame) -> DataFrame:
    """Actor, killer, victim and each assistant of every event, in one pass
    over the events (one explode instead of four scans)."""
    return events_exploded(timelines).select(*E_KEY, F.explode(_links(F.col("event"))).alias("l")) \
        .select(*E_KEY, "l.participant_id", "l.relationship")


def event_participants(timelines: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct links between events and real participants of the match.

    Each valid timeline is joined to its valid match's participant ids on
    the match key (both tables are bucketed by it, so no shuffle); links are
    then filtered and de-duplicated within their own event, row-locally."""
    ids = matches.select("source", "match_id",
                         F.transform("doc.info.participants", lambda p: p["participantId"]).alias("_pids"))
    docs = timelines.join(ids, ["source", "match_id"], "inner")
    events = docs.select("source", "match_id", "_pids", F.posexplode("doc.info.frames").alias("frame_index", "frame")) \
        .select("source", "match_id", "_pids", F.col("frame_index").cast("int").alias("frame_index"),
                F.posexplode("frame.events").alias("event_index", "event"))
    real = F.array_distinct(F.filter(_links(F.col("event")),
                                     lambda l: F.coalesce(F.array_contains(F.col("_pids"), l["participant_id"]),
                                                          F.lit(False))))
    return events.select("source", "match_id", "frame_index", F.col("event_index").cast("int").alias("event_index"),
                         F.explode(real).alias("l")) \
        .select(*E_KEY, "l.participant_id", "l.relationship")

"""How matches were played: purchases, skill orders and lane leads.

All of it is worked out inside a timeline's own document, joined to its match
by key.  Both tables are bucketed by match, so only counters are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.plans.gold import GROUP, lane_opponent

_PLAYERS = "participant_id", "team_id", "champion_id", "role", "win", "won"


def played(eligible: DataFrame, timelines: DataFrame, frames: Column) -> DataFrame:
    """Eligible matches that have a valid timeline, with ``players`` without
    their details, and ``frames`` of the timeline's document as ``timeline``."""
    players = F.transform("players", lambda p: F.struct(*(p[c].alias(c) for c in _PLAYERS)))
    return eligible.select("source", "match_id", "patch", players.alias("players")).join(
        timelines.select("source", "match_id", frames.alias("timeline")), ["source", "match_id"])


def _events(types: Sequence[str]) -> Column:
    """A timeline's events of some types, in order, with their ``place``."""
    lists = F.filter(F.transform("doc.info.frames", lambda f: f["events"]), lambda e: e.isNotNull())
    placed = F.transform(F.flatten(lists), lambda e, place: F.struct(
        place.alias("place"), e["type"].alias("type"), e["participantId"].alias("participant_id"), e["itemId"].alias("item_id"),
        e["beforeId"].alias("before_id"), e["skillSlot"].alias("slot"), e["levelUpType"].alias("level_up")))
    return F.filter(placed, lambda e: e["type"].isin(*types))


def _per_player(matches: DataFrame) -> DataFrame:
    """One row per eligible participant, with the timeline's part about them."""
    return matches.select("source", "match_id", "patch", "timeline", F.explode("players").alias("p")).select(
        "source", "match_id", "patch", "p.*",
        F.filter("timeline", lambda e: e["participant_id"] == F.col("p.participant_id")).alias("own"))


def _bought(items: Column, event: Column) -> Column:
    """The items that stand after one more purchase or undo."""
    behind = F.array_position(F.reverse(items), event["before_id"]).cast("int")
    return (F.when((event["type"] == "ITEM_PURCHASED") & (event["item_id"] > 0), F.array_append(items, event["item_id"]))
            .when((event["type"] == "ITEM_UNDO") & (event["before_id"] > 0) & (behind > 0),
                  F.concat(F.slice(items, F.lit(1), F.size(items) - behind),
                           F.slice(items, F.size(items) - behind + 2, F.greatest(behind - 1, F.lit(0)))))
            .otherwise(items))


def purchase_paths(eligible: DataFrame, timelines: DataFrame) -> DataFrame:
    """What each participant bought, in order, without purchases taken back.

    An undo takes back the latest purchase of its item that still stands.
    Sold items stay.  Matches without a valid timeline are left out, while a
    participant who bought nothing has an empty list.
    """
    own = _per_player(played(eligible, timelines, _events(["ITEM_PURCHASED", "ITEM_UNDO"])))
    return own.select("source", "match_id", "participant_id", "patch", "champion_id", "role", "win",
                      F.aggregate("own", F.array().cast("array<bigint>"), _bought).alias("items"))


def skill_orders(eligible: DataFrame, timelines: DataFrame) -> DataFrame:
    """Games and wins per order in which players raised their three basic
    abilities: the one with most levels first, at a tie the one that got there
    earlier.  Players without any such level are left out."""
    own = _per_player(played(eligible, timelines, _events(["SKILL_LEVEL_UP"])))

    def raised(slot: int) -> Column:
        levels = F.filter("own", lambda e: (e["slot"] == slot) & (e["level_up"] == "NORMAL"))
        return F.struct((-F.size(levels)).alias("levels"), F.array_max(F.transform(levels, lambda e: e["place"])).alias("last"),
                        F.lit(str(slot)).alias("slot"))

    ranked = F.array_sort(F.filter(F.array(*map(raised, (1, 2, 3))), lambda s: s["levels"] < 0))
    orders = own.select(*GROUP, "won", F.array_join(F.transform(ranked, lambda s: s["slot"]), ">").alias("skill_order"))
    return orders.where("skill_order <> ''").groupBy(*GROUP, "skill_order").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"))


def _figures(frame: Column, participant_id: Column) -> Column:
    """Gold, experience and creep score of a participant in a frame."""
    found = F.filter(F.map_values(frame["participantFrames"]), lambda p: p["participantId"] == participant_id)
    own = F.try_element_at(found, F.lit(1))
    return F.struct(own["totalGold"].alias("gold"), own["xp"].alias("xp"),
                    (own["minionsKilled"] + own["jungleMinionsKilled"]).alias("cs"))


def lane_leads(eligible: DataFrame, timelines: DataFrame, minutes: Sequence[int] = (10, 15)) -> DataFrame:
    """Mean lead over the lane opponent in gold, experience and creep score.

    For each of ``minutes``, the first frame at or after it counts; matches that
    ended before give nothing.  Pairs without all figures are left out.
    """
    frames = F.transform("doc.info.frames", lambda f, place: F.struct(
        f["timestamp"].alias("at"), place.alias("place"), f["participantFrames"].alias("participantFrames")))
    late = F.array(*(F.struct(F.lit(m).cast("int").alias("minute"), _first_from(frames, m).alias("frame")) for m in minutes))
    found = played(eligible, timelines, late).select("source", "patch", "players", F.explode("timeline").alias("t")).where(
        "t.frame IS NOT NULL")
    pairs = found.select("source", "patch", "t", F.explode(F.transform("players", lambda p: F.struct(
        p["champion_id"].alias("champion_id"), p["role"].alias("role"), p["participant_id"].alias("participant_id"),
        lane_opponent(F.col("players"), p).alias("opponent")))).alias("p")).where("p.opponent.champion_id <> p.champion_id")
    sides = pairs.select("source", "patch", "p.champion_id", "p.role", "t.minute",
                         _figures(F.col("t.frame"), F.col("p.participant_id")).alias("own"),
                         _figures(F.col("t.frame"), F.col("p.opponent.participant_id")).alias("other"))
    leads = sides.select(*GROUP, "minute", *((F.col(f"own.{c}") - F.col(f"other.{c}")).alias(c) for c in ("gold", "xp", "cs")))
    return leads.dropna(subset=["gold", "xp", "cs"]).groupBy(*GROUP, "minute").agg(
        F.count("*").alias("games"), F.count_if(F.col("gold") > 0).alias("ahead"),
        *(F.avg(c).alias(f"{c}_lead") for c in ("gold", "xp", "cs")))


def _first_from(frames: Column, minute: int) -> Column:
    """The earliest frame at or after ``minute``; of equal ones the first."""
    late = F.filter(frames, lambda f: f["at"] >= minute * 60_000)
    first = F.array_min(F.transform(late, lambda f: F.struct(f["at"], f["place"].alias("place"))))["place"]
    return F.try_element_at(frames, first + 1)

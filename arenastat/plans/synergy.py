"""What wins together: pairs of teammates, and items compared among like games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.plans.form import tiers_at_start
from arenastat.plans.gold import EXCLUDED_BUILD_ITEMS, GROUP, duration_seconds

#: Games within the same five minutes of length are alike.
LENGTH_STEP_SECONDS = 300


def champion_duos(eligible: DataFrame, stats: DataFrame) -> DataFrame:
    """Results of every pair of teammates, from each partner's side, beside the
    win rates that both have on their own in ``stats``.

    Pairs are formed inside the match, so only counters are shuffled.
    """
    def partners(own: Column, place: Column) -> Column:
        mates = F.filter("players", lambda q, k: (k != place) & (q["team_id"] == own["team_id"]))
        return F.transform(mates, lambda q: F.struct(
            own["champion_id"].alias("champion_id"), own["role"].alias("role"), q["champion_id"].alias("partner_id"),
            q["role"].alias("partner_role"), (own["won"] & q["won"]).alias("won")))

    pairs = eligible.select("source", "patch", F.inline(F.flatten(F.transform("players", partners))))
    counts = pairs.groupBy(*GROUP, "partner_id", "partner_role").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"))
    rates = stats.select(*GROUP, (F.col("wins") / F.col("games")).alias("champion_win_rate"))
    partner_rates = rates.withColumnsRenamed(
        {"champion_id": "partner_id", "role": "partner_role", "champion_win_rate": "partner_win_rate"})
    return counts.join(rates, GROUP).join(partner_rates, ["source", "patch", "partner_id", "partner_role"]).select(
        *GROUP, "partner_id", "partner_role", "games", "wins", (F.col("wins") / F.col("games")).alias("win_rate"),
        "champion_win_rate", "partner_win_rate")


def item_win_rates(eligible: DataFrame, ranks: DataFrame) -> DataFrame:
    """How often champions win with an item, and how often alike players win
    without it: same cohort, tier and length of game.

    Those without an item are all alike players less those with it, so counters
    are enough and no two players are compared.  Players count in the two rates
    only where someone alike lacks the item.
    """
    length = F.floor(duration_seconds(F.col("doc.info")) / LENGTH_STEP_SECONDS)
    slots = F.array(*(F.col(f"player.item{i}") for i in range(6)))
    items = F.array_distinct(F.filter(slots, lambda i: i.isNotNull() & (i != 0) & ~i.isin(*EXCLUDED_BUILD_ITEMS)))
    alike = [*GROUP, "tier", "length"]
    players = tiers_at_start(eligible, ranks, length=length).select(*alike, "won", items.alias("items"))
    # Item 0 stands for the player, so that one pass counts players and items.
    counts = players.select(*alike, "won", F.explode(F.array_append("items", F.lit(0))).alias("item_id")).groupBy(
        *alike, "item_id").agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    everyone = counts.where("item_id = 0").select(
        *alike, F.col("games").alias("all_games"), F.col("wins").alias("all_wins"))
    same = F.lit(True)
    for column in alike:
        same = same & F.col(f"own.{column}").eqNullSafe(F.col(f"everyone.{column}"))
    cells = counts.where("item_id <> 0").alias("own").join(everyone.alias("everyone"), same).select(
        *(f"own.{c}" for c in (*alike, "item_id", "games", "wins")), "all_games", "all_wins")
    others = F.col("all_games") - F.col("games")
    compared = F.when(others > 0, F.col("games"))
    n = F.coalesce(F.sum(compared), F.lit(0))
    return cells.groupBy(*GROUP, "item_id").agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins"), n.alias("compared_games"),
        (F.sum(F.when(others > 0, F.col("wins"))) / F.nullif(n, F.lit(0))).alias("win_rate_with"),
        (F.sum(F.when(others > 0, compared * (F.col("all_wins") - F.col("wins")) / others)) / F.nullif(n, F.lit(0)))
        .alias("win_rate_without"))

"""How players do: champion results by player rank, and progress by patch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.text import version_key
from arenastat.plans.gold import GROUP, duration_seconds, eligible_players
from arenastat.plans.silver import epoch_ms

SOLO_QUEUE = "RANKED_SOLO_5x5"


def tiers_at_start(eligible: DataFrame, ranks: DataFrame, max_age_days: int = 30, **more: Column) -> DataFrame:
    """Eligible participants with the ``tier`` that each held when the match began,
    and ``more`` columns worked out from the match.

    Standings and matches of a player are put in one order of time, so each match
    finds the last standing before it without a join over time ranges.  A player's
    own history bounds the work of a task; participants without a player id have
    no standing and stay out of it.  ``tier`` is ``STALE`` if the standing is older
    than ``max_age_days``, and ``UNKNOWN`` without any.
    """
    started = epoch_ms(F.col("doc.info.gameStartTimestamp"))
    players = eligible_players(eligible, started_at=started, **more).select(
        "source", "match_id", "participant_id", "patch", "champion_id", "role", "won", "player", "started_at", *more).withColumn(
        "puuid", F.col("player.puuid"))
    known = (F.col("puuid") != "") & F.col("started_at").isNotNull()
    standings = ranks.where((F.col("queue_type") == SOLO_QUEUE) & (F.col("tier") != "") & F.col("observed_at").isNotNull())
    moments = players.where(known).select("*", F.col("started_at").alias("at")).unionByName(standings.select(
        "source", "puuid", F.col("observed_at").alias("at"),
        F.struct("observed_at", "observation_id", "tier").alias("standing")), allowMissingColumns=True)
    # Of equal times, standings come first: those without a match, lowest observation first.
    past = Window.partitionBy("source", "puuid").orderBy(
        "at", F.col("match_id").isNotNull(), "standing").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last("standing", ignorenulls=True).over(past)
    found = moments.select("*", last.alias("last")).where("match_id IS NOT NULL")
    age = F.unix_micros("started_at") - F.unix_micros("last.observed_at")
    tier = F.when(F.col("last").isNull(), "UNKNOWN").when(age > max_age_days * 86_400_000_000, "STALE").otherwise(F.col("last.tier"))
    kept = ["source", "match_id", "participant_id", "patch", "champion_id", "role", "won", "player", *more]
    rest = players.where(~F.coalesce(known, F.lit(False)))
    return found.select(*kept, tier.alias("tier")).unionByName(rest.select(*kept, F.lit("UNKNOWN").alias("tier")))


def champion_rank_stats(eligible: DataFrame, ranks: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Games and wins per champion, role and the players' tier at the time."""
    return tiers_at_start(eligible, ranks, max_age_days).groupBy(*GROUP, "tier").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"))


FIGURES = ("kda", "cs_per_minute", "gold_per_minute")


def _figures() -> list[Column]:
    """Figures per player and patch from sums over matches."""
    return [((F.col("kills") + F.col("assists")) / F.greatest(F.lit(1), F.col("deaths"))).alias("kda"),
            (F.col("cs") / F.col("minutes")).alias("cs_per_minute"), (F.col("gold") / F.col("minutes")).alias("gold_per_minute")]


def player_progress(eligible: DataFrame) -> DataFrame:
    """Each player's figures per role and patch, beside those of all players
    there and the player's own on the patch played before.

    The benchmarks add up the players' sums, so matches are read and shuffled once.
    """
    p = F.col("player")
    count = lambda name: F.coalesce(p[name], F.lit(0))
    rows = eligible_players(eligible, minutes=duration_seconds(F.col("doc.info")) / 60)
    sums = {"kills": count("kills"), "deaths": count("deaths"), "assists": count("assists"), "gold": count("goldEarned"),
            "cs": count("totalMinionsKilled") + count("neutralMinionsKilled"), "minutes": F.col("minutes")}
    own = rows.groupBy("source", F.nullif(p["puuid"], F.lit("")).alias("puuid"), "role", "patch").agg(
        F.count("*").alias("games"), F.count_if("won").alias("wins"), *(F.sum(c).alias(n) for n, c in sums.items()))
    cohort = ["source", "role", "patch"]
    benchmark = own.groupBy(*cohort).agg(*(F.sum(n).alias(n) for n in sums)).select(*cohort, *_figures())
    benchmark = benchmark.withColumnsRenamed({f: f"{f}_benchmark" for f in FIGURES})
    figures = own.where("puuid IS NOT NULL").select("puuid", *cohort, "games", "wins", *_figures())
    patches = Window.partitionBy("source", "puuid", "role").orderBy(*version_key(F.col("patch"), 2), "patch")
    before = [F.lag(c).over(patches).alias(n) for c, n in
              (("patch", "previous_patch"), *((f, f"{f}_previous") for f in FIGURES))]
    return figures.select("*", *before).join(benchmark, cohort).select(
        "source", "puuid", "role", "patch", "games", "wins", *FIGURES, *(f"{f}_benchmark" for f in FIGURES),
        "previous_patch", *(f"{f}_previous" for f in FIGURES))

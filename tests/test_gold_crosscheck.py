"""Gold aggregates against independent join-based formulations over the
silver tables (the way a reader would write them in SQL)."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from arenastat import jobs
from arenastat.plans import gold
from arenastat.plans.lake import open_lake
from tests.helpers import rows_of_spark

EXCLUDED = list(gold.EXCLUDED_BUILD_ITEMS)


@pytest.fixture(scope="module")
def folder(medium):
    return medium


@pytest.fixture(scope="module")
def eligible(spark, folder):
    m = jobs.silver_matches(spark, folder).filter("queue_id = 420 AND duration_seconds >= 300")
    p = jobs.silver_participants(spark, folder).filter("normalized_role IS NOT NULL AND champion_id > 0")
    return p.join(m.select("source", "match_id", "patch"), ["source", "match_id"]) \
        .withColumnRenamed("normalized_role", "role")


def _won(df):
    return F.sum(F.coalesce(F.col("win"), F.lit(False)).cast("long"))


def test_eligible_participants(spark, folder, eligible):
    want = eligible.select("source", "match_id", "participant_id", "patch", "team_id", "champion_id", "role", "win")
    assert rows_of_spark(jobs.eligible_participants(spark, folder)) == rows_of_spark(want)


def test_champion_stats(spark, folder, eligible):
    def s(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long")
    want = eligible.groupBy("source", "patch", "champion_id", "role").agg(
        F.count(F.lit(1)).alias("games"), _won(eligible).alias("wins"), s("kills").alias("kills"),
        s("deaths").alias("deaths"), s("assists").alias("assists"), s("gold_earned").alias("gold"),
        s("champion_damage").alias("damage"),
        F.sum(F.coalesce("lane_cs", F.lit(0)) + F.coalesce("neutral_cs", F.lit(0))).cast("long").alias("cs"))
    got = jobs.gold_champion_stats(spark, folder)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_matchups(spark, folder, eligible):
    w = Window.partitionBy("source", "match_id", "team_id", "role").orderBy(F.col("participant_id").desc())
    opp = eligible.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select(
        "source", "match_id", "role", F.col("team_id").alias("o_team"), F.col("champion_id").alias("opponent_id"))
    p = eligible.withColumn("o_team", F.when(F.col("team_id") == 100, 200).otherwise(100))
    want = p.join(opp, ["source", "match_id", "role", "o_team"]).filter("champion_id <> opponent_id") \
        .groupBy("source", "patch", "champion_id", "role", "opponent_id").agg(
            F.count(F.lit(1)).alias("games"), _won(p).alias("wins"))
    got = jobs.gold_matchups(spark, folder)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_builds(spark, folder, eligible):
    items = jobs.silver_items_unpivot(spark, folder).filter(
        (F.col("slot") < 6) & F.col("item_id").isNotNull() & ~F.col("item_id").isin(*EXCLUDED))
    w = Window.partitionBy("source", "match_id", "participant_id").orderBy("slot")
    first3 = items.withColumn("rn", F.row_number().over(w)).filter("rn <= 3")
    sets = first3.groupBy("source", "match_id", "participant_id").agg(
        F.to_json(F.sort_array(F.collect_list("item_id"))).alias("items"))
    want = eligible.join(sets, ["source", "match_id", "participant_id"]).groupBy(
        "source", "patch", "champion_id", "role", "items").agg(F.count(F.lit(1)).alias("games"),
                                                             _won(eligible).alias("wins"))
    got = jobs.gold_builds(spark, folder)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_spell_sets(spark, folder, eligible):
    sp = jobs.silver_spells_unpivot(spark, folder).groupBy("source", "match_id", "participant_id").agg(
        F.to_json(F.sort_array(F.collect_list(F.coalesce("spell_id", F.lit(0).cast("long"))))).alias("spells"))
    want = eligible.join(sp, ["source", "match_id", "participant_id"]).groupBy(
        "source", "patch", "champion_id", "role", "spells").agg(F.count(F.lit(1)).alias("games"),
                                                              _won(eligible).alias("wins"))
    got = jobs.gold_spell_sets(spark, folder)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_rune_sets(spark, folder, eligible):
    styles = jobs.silver_rune_styles(spark, folder)
    runes = jobs.silver_runes(spark, folder).filter("selection_slot = 0 AND rune_id > 0")
    main = styles.filter("designation = 'primaryStyle'").join(
        runes, ["source", "match_id", "participant_id", "style_slot"]).select(
        "source", "match_id", "participant_id", F.col("rune_id").alias("keystone"))
    sub = styles.filter("designation = 'subStyle'").select(
        "source", "match_id", "participant_id", F.col("style_id").alias("sub_style"))
    key = ["source", "match_id", "participant_id"]
    want = eligible.join(main, key).join(sub, key).groupBy(
        "source", "patch", "champion_id", "role", "keystone", "sub_style").agg(
        F.count(F.lit(1)).alias("games"), _won(eligible).alias("wins"))
    got = jobs.gold_rune_sets(spark, folder)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


def test_bans_and_totals(spark, folder):
    m = jobs.silver_matches(spark, folder).filter("queue_id = 420 AND duration_seconds >= 300")
    bans = jobs.silver_bans(spark, folder).filter("champion_id IS NOT NULL").join(
        m.select("source", "match_id", "patch"), ["source", "match_id"])
    want = bans.groupBy("source", "patch", "champion_id").agg(F.count(F.lit(1)).alias("bans"))
    assert rows_of_spark(jobs.gold_champion_bans(spark, folder)) == rows_of_spark(want)
    totals = m.groupBy("source", "patch").agg(F.count(F.lit(1)).alias("matches"))
    assert rows_of_spark(jobs.gold_patch_totals(spark, folder)) == rows_of_spark(totals)


def test_approx_players_within_tolerance(spark, folder, eligible):
    exact = {(r.source, r.patch): r.n for r in eligible.groupBy("source", "patch").agg(
        F.countDistinct(F.expr("nullif(puuid, '')")).alias("n")).collect()}
    got = {(r.source, r.patch): r.players for r in jobs.approx_players_per_patch(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.05 * exact[k]


def test_event_participants_match_join_formulation(spark, folder):
    links = jobs.event_links(spark, folder)
    known = jobs.silver_participants(spark, folder).select("source", "match_id", "participant_id")
    want = links.join(known, ["source", "match_id", "participant_id"], "left_semi").distinct()
    got = jobs.event_participants(spark, folder)
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))


@pytest.mark.parametrize("which", ["medium", "large"])
def test_identity_union_matches_per_table_union(spark, request, which):
    """Single-pass ids against the union of the id columns of each table."""
    folder = request.getfixturevalue(which)

    def s(name):
        return getattr(jobs, name)(spark, folder)

    items = s("typed_events").filter("family = 'item'")
    rv = s("rune_versions")
    parts = {
        "champion": [s("champion_versions").select("champion_id"), s("silver_participants").select("champion_id"),
                     s("silver_bans").select("champion_id")],
        "item": [s("item_versions").select("item_id"), s("silver_items_unpivot").select("item_id"),
                 s("recipe_components").select("component_id"), items.select("item_id"), items.select("before_id"),
                 items.select("after_id")],
        "summoner_spell": [s("spell_versions").select("spell_id"), s("silver_spells_unpivot").select("spell_id")],
        "rune": [rv.filter("entity = 'rune'").select("id"), s("silver_runes").select("rune_id")],
        "rune_style": [rv.filter("entity = 'rune_style'").select("id"), s("silver_rune_styles").select("style_id")],
        "stat_shard": [s("silver_shards").select("shard_id")],
    }
    want = None
    for entity, frames in parts.items():
        for df in frames:
            piece = df.select(F.lit(entity).alias("entity"), F.col(df.columns[0]).cast("bigint").alias("id"))
            want = piece if want is None else want.union(piece)
    want = want.filter("id > 0").distinct()
    assert rows_of_spark(jobs.identity_union(spark, folder)) == rows_of_spark(want)


@pytest.mark.parametrize("which", ["medium", "large"])
def test_players_union_matches_snapshot_union(spark, request, which):
    folder = request.getfixturevalue(which)
    parts = [jobs.silver_participants(spark, folder).select("source", "puuid")]
    parts += [getattr(jobs, n)(spark, folder).select("source", "puuid") for n in (
        "account_snapshots", "summoner_snapshots", "rank_snapshots", "mastery_snapshots", "challenge_snapshots")]
    want = parts[0]
    for p in parts[1:]:
        want = want.union(p)
    want = want.filter("puuid IS NOT NULL AND puuid <> ''").distinct()
    assert rows_of_spark(jobs.players_union(spark, folder)) == rows_of_spark(want)

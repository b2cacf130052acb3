"""Serving formulas on small hand-built gold tables."""

from __future__ import annotations

import pytest

from arenastat.plans import serve

STATS = "source string, patch string, champion_id bigint, role string, games bigint, wins bigint, kills bigint, " \
        "deaths bigint, assists bigint, gold bigint, damage bigint, cs bigint"


@pytest.fixture()
def gold(spark):
    totals = spark.createDataFrame([("riot", "16.9", 2000), ("riot", "16.10", 100), ("demo", "16.10", 100)],
                                   "source string, patch string, matches bigint")
    stats = spark.createDataFrame([
        ("riot", "16.9", 103, "MIDDLE", 100, 60, 1000, 200, 800, 1234500, 2345700, 22050),
        ("riot", "16.9", 1, "TOP", 16, 8, 16, 16, 16, 16000, 16000, 1600),
        ("riot", "16.9", 2, "TOP", 15, 8, 15, 15, 15, 15000, 15000, 1500),
        ("riot", "16.10", 3, "JUNGLE", 10, 5, 10, 0, 10, 100, 100, 100),
        ("riot", "16.10", 4, "JUNGLE", 9, 5, 9, 9, 9, 9, 9, 9),
        ("demo", "16.10", 3, "JUNGLE", 50, 20, 50, 50, 50, 50, 50, 50),
    ], STATS)
    bans = spark.createDataFrame([("riot", "16.9", 103, 200)], "source string, patch string, champion_id bigint, bans bigint")
    display = spark.createDataFrame([(103, "Ahri", "Ahri", "", "[]"), (1, "One", "One", "", "[]"),
                                     (2, "Two", "Two", "", "[]"), (3, "Three", "Three", "", "[]"),
                                     (4, "Four", "Four", "", "[]")],
                                    "champion_id bigint, key string, name string, title string, tags string")
    return totals, stats, bans, display


def test_champion_table_rates_and_threshold(gold):
    totals, stats, bans, display = gold
    rows = {(r.source, r.patch, r.champion_id): r for r in serve.champion_table(stats, totals, bans, display).collect()}
    ahri = rows[("riot", "16.9", 103)]
    assert (ahri.win_rate, ahri.pick_rate, ahri.ban_rate) == (60.0, 5.0, 10.0)
    assert (ahri.kills, ahri.deaths, ahri.assists) == (10.0, 2.0, 8.0)
    assert (ahri.avg_gold, ahri.avg_damage, ahri.avg_cs) == (12345, 23457, 220.5)
    # 2000 matches -> threshold 16 games: 16 kept, 15 dropped.
    assert ("riot", "16.9", 1) in rows and ("riot", "16.9", 2) not in rows
    # 100 matches -> threshold 10 games: 10 kept, 9 dropped.
    assert ("riot", "16.10", 3) in rows and ("riot", "16.10", 4) not in rows


def test_champion_detail_keeps_all_and_kda(gold):
    totals, stats, bans, _ = gold
    rows = {(r.source, r.patch, r.champion_id): r for r in serve.champion_detail(stats, totals, bans).collect()}
    assert len(rows) == 6
    assert rows[("riot", "16.10", 3)].kda_ratio == 20.0  # sums, deaths floored at 1
    assert rows[("riot", "16.9", 103)].kda_ratio == 9.0


def test_meta_and_resolve(spark, gold):
    totals = gold[0]
    assert [(r.source, r.rank, r.is_default) for r in serve.meta_sources(totals).orderBy("rank").collect()] == \
        [("riot", 1, True), ("demo", 2, False)]
    patches = {(r.source, r.patch): r.rank for r in serve.meta_patches(totals).collect()}
    assert patches[("riot", "16.10")] == 1 and patches[("riot", "16.9")] == 2
    r = serve.resolve_cohort(totals).first()
    assert (r.source, r.patch, r.status) == ("riot", "16.10", "ok")
    r = serve.resolve_cohort(totals, "demo", "16.9").first()
    assert (r.source, r.patch, r.status) == ("demo", "16.9", "empty")
    r = serve.resolve_cohort(totals, "other").first()
    assert (r.source, r.patch, r.status) == (None, None, "invalid")


def test_switch_cohort_keeps_patch_when_present(gold):
    totals = gold[0]
    kept = serve.switch_cohort(totals, "riot", "16.9").first()
    assert (kept.source, kept.patch, kept.status) == ("riot", "16.9", "ok")
    moved = serve.switch_cohort(totals, "demo", "16.9").first()
    assert (moved.source, moved.patch, moved.status) == ("demo", "16.10", "ok")


def test_top_builds_pool_and_winrate(spark):
    rows = [("riot", "16.9", 1, "TOP", f"[{1000 + i}]", 100 - i, (100 - i) // 2) for i in range(40)]
    rows.append(("riot", "16.9", 1, "TOP", "[9999]", 50, 50))  # 41st most popular, 100% wins
    rows.append(("riot", "16.9", 1, "TOP", "[8888]", 2, 2))  # below 3 games
    builds = spark.createDataFrame(rows, "source string, patch string, champion_id bigint, role string, "
                                         "items string, games bigint, wins bigint")
    best = serve.top_builds_winrate(builds).collect()
    assert len(best) == 5 and all(r["items"] not in ("[9999]", "[8888]") for r in best)
    popular = [r["items"] for r in serve.top_builds_popular(builds).orderBy("rank").collect()]
    assert popular == ["[1000]", "[1001]", "[1002]", "[1003]", "[1004]"]


def test_search_and_find(spark):
    names = [(i, f"K{i}", f"Name{i:02d}", "", "[]") for i in range(12)]
    display = spark.createDataFrame(names, "champion_id bigint, key string, name string, title string, tags string")
    hits = serve.search_entities(display, "  name ").collect()
    assert len(hits) == 10 and [h["rank"] for h in hits] == list(range(1, 11))
    assert serve.search_entities(display, "   ").count() == 0
    assert serve.search_entities(display, "NAME0_").count() == 10
    assert serve.find_entity(display, "nAmE03").first().champion_id == 3
    assert serve.find_entity(display, "k11").first().champion_id == 11
    assert serve.find_entity(display).first().champion_id == 0  # default: "K0" looked up as typed


def test_tier_badges(spark):
    rows = [("riot", "16.9", i, "TOP", f"N{i}", 10, w) for i, w in enumerate([54.0, 52.5, 51.0, 49.5, 48.0, 47.9])]
    table = spark.createDataFrame(rows, "source string, patch string, champion_id bigint, role string, name string, "
                                        "games bigint, win_rate double")
    got = [(r.tier, r.band, r["rank"]) for r in serve.tier_list(table).orderBy("rank").collect()]
    assert [g[0] for g in got] == ["S+", "S", "A", "B", "C", "D"]
    assert [g[1] for g in got] == ["high", "high", "mid", "mid", "low", "low"]


def test_cohort_patch_trend(gold):
    totals, stats, _, _ = gold
    rows = {(r.source, r.champion_id, r.role): r for r in serve.cohort_patch_trend(stats, totals).collect()}
    # riot: latest 16.10, previous 16.9 (numeric order); champion 3 only on the latest patch.
    r = rows[("riot", 3, "JUNGLE")]
    assert (r.latest_patch, r.previous_patch, r.games, r.win_rate) == ("16.10", "16.9", 10, 50.0)
    assert r.previous_games is None and r.win_rate_change is None
    assert ("riot", 103, "MIDDLE") not in rows  # only on the previous patch
    d = rows[("demo", 3, "JUNGLE")]
    assert (d.latest_patch, d.previous_patch, d.win_rate) == ("16.10", None, 40.0)


def test_matchups_hide_low_samples_and_best_worst_overlap(spark):
    rows = [("riot", "16.9", 1, "TOP", 2, 5, 3), ("riot", "16.9", 1, "TOP", 3, 2, 1),
            ("riot", "16.9", 1, "TOP", 4, 4, 1)]
    matchups = spark.createDataFrame(rows, "source string, patch string, champion_id bigint, role string, "
                                           "opponent_id bigint, games bigint, wins bigint")
    display = spark.createDataFrame([(i, f"K{i}", f"N{i}", "", "[]") for i in (1, 2, 3, 4)],
                                    "champion_id bigint, key string, name string, title string, tags string")
    detail = serve.detail_matchups(matchups, display)
    assert {r.opponent_id for r in detail.collect()} == {2, 4}  # 2 games: hidden
    sides = {(r.side, r.position): r.opponent_id for r in serve.best_worst_matchups(detail).collect()}
    assert sides == {("best", 1): 2, ("best", 2): 4, ("worst", 1): 4, ("worst", 2): 2}


def test_decorate_names_fall_back_to_ids(spark):
    group = ("riot", "16.9", 1, "TOP")
    spells = spark.createDataFrame([(*group, 1, "[4,12]", 10, 50.0)],
                                   "source string, patch string, champion_id bigint, role string, rank int, "
                                   "spells string, games bigint, win_rate double")
    runes = spark.createDataFrame([(*group, 1, 8005, 8100, 10, 50.0)],
                                  "source string, patch string, champion_id bigint, role string, rank int, "
                                  "keystone bigint, sub_style bigint, games bigint, win_rate double")
    loc = spark.createDataFrame([("spell", "16.9.1", 4, "en_US", "Flash"), ("spell", "16.8.1", 12, "en_US", "Old"),
                                 ("spell", "16.9.1", 12, "fr_FR", "Téléport")],
                                "entity string, static_version string, id bigint, locale string, name string")
    meta = spark.createDataFrame([("ddragon_version", "16.9.1")], "key string, value string")
    flat = spark.createDataFrame([("rune", 8005, "Conqueror", "i")], "kind string, id bigint, name string, icon string")
    rows = {r.kind: r for r in serve.decorate_names(spells, runes, loc, meta, flat).collect()}
    assert (rows["spells"].name_1, rows["spells"].name_2, rows["spells"].label) == ("Flash", "12", "Flash + 12")
    assert (rows["runes"].name_1, rows["runes"].name_2, rows["runes"].label) == ("Conqueror", "8100", None)


def test_tier_ties_keep_server_order(spark):
    rows = [("riot", "16.9", 1, "TOP", "Beta", 20, 50.0), ("riot", "16.9", 2, "TOP", "Alpha", 10, 50.0),
            ("riot", "16.9", 3, "MIDDLE", "Alpha", 30, 50.0)]
    table = spark.createDataFrame(rows, "source string, patch string, champion_id bigint, role string, name string, "
                                        "games bigint, win_rate double")
    order = [r.champion_id for r in serve.tier_list(table).orderBy("rank").collect()]
    assert order == [3, 2, 1]  # equal rates: name, then games descending


def test_role_share(spark):
    stats = spark.createDataFrame([("riot", "16.1", 1, "TOP", 6), ("riot", "16.1", 1, "MIDDLE", 2), ("riot", "16.1", 2, "TOP", 3),
                                   ("riot", "16.1", 2, "JUNGLE", 3)], "source string, patch string, champion_id long, role string, games long")
    rows = {(r.champion_id, r.role): (r.champion_games, r.role_share, r.off_role) for r in serve.champion_role_share(stats).collect()}
    assert rows == {(1, "TOP"): (8, 0.75, False), (1, "MIDDLE"): (8, 0.25, True), (2, "TOP"): (6, 0.5, False), (2, "JUNGLE"): (6, 0.5, False)}

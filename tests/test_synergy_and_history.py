"""Teammates, items, draft advice, catalog changes, retries and rebuild history
on small tables.  All players, requests and reports are made up for the tests."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import permutations

import pytest

from arenastat import jobs
from arenastat.plans import catalog, ingest

from .landing_builder import ROLES, match, player, write_folder

GROUP = ("source", "patch", "champion_id", "role")


def has_item(n, participant_id):
    return (n // 10 + participant_id) % 2 == 1


def seconds(n):
    return 1000 + n // 30 * 600 + n % 7


@pytest.fixture(scope="module")
def games(small, tmp_path_factory):
    """Forty matches, the last four on a newer patch.  The champions of each role take
    turns, 1 to 10 in one team and 11 to 20 in the other; some players have item 77."""
    docs = []
    for n in range(40):
        people = [player(i + 1, 100 if i < 5 else 200, 1 + (n + 2 * i) % 10 + (i > 4) * 10, ROLES[i % 5], (i < 5) == (n % 3 > 0),
                         item1=77 if has_item(n, i + 1) else 0, item5=77 if has_item(n, i + 1) else 3340) for i in range(10)]
        docs.append({"match_id": f"M_{n}", "source": "riot", "fetched_at": "2026-03-01T10:00:00Z",
                     "json": match(f"M_{n}", [], players=people, duration=seconds(n), version="16.10.1" if n > 35 else "16.9.1")})
    return write_folder(str(tmp_path_factory.mktemp("synergy")), small, {"match_docs": docs})


@pytest.fixture(scope="module")
def players(spark, games):
    rows = jobs.eligible_participants(spark, games).collect()
    assert len(rows) == 400
    return rows


def test_duos_equal_all_pairs_of_teammates(spark, games, players):
    want, own = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for p in players:
        own[tuple(p[c] for c in GROUP)][0] += 1
        own[tuple(p[c] for c in GROUP)][1] += p.win
    for a, b in permutations(players, 2):
        if (a.match_id, a.team_id) == (b.match_id, b.team_id):
            pair = want[(*(a[c] for c in GROUP), b.champion_id, b.role)]
            pair[0] += 1
            pair[1] += a.win and b.win
    got = jobs.champion_duos(spark, games).collect()
    assert {tuple(r)[:6]: [r.games, r.wins] for r in got} == want
    for r in got:
        games_, wins = own[r.source, r.patch, r.partner_id, r.partner_role]
        assert r.win_rate == r.wins / r.games and r.partner_win_rate == wins / games_


def test_items_equal_a_comparison_of_alike_players(spark, games, players):
    length = {f"M_{n}": seconds(n) // 300 for n in range(40)}
    held = {(p.match_id, p.participant_id): {1001, 1002, 1003} | (
        {77} if has_item(int(p.match_id[2:]), p.participant_id) else set()) for p in players}
    alike = defaultdict(list)
    for p in players:
        alike[(*(p[c] for c in GROUP), length[p.match_id])].append((held[p.match_id, p.participant_id], p.win))
    want = defaultdict(lambda: [0, 0, 0, 0, 0.0])
    for cell, people in alike.items():
        for items, win in people:
            for item in items:
                without = [w for i, w in people if item not in i]
                row = want[(*cell[:4], item)]
                row[0] += 1
                row[1] += win
                if without:
                    row[2] += 1
                    row[3] += win
                    row[4] += sum(without) / len(without)
    got = {tuple(r)[:5]: r for r in jobs.item_win_rates(spark, games).collect()}
    assert got.keys() == want.keys() and any(w[2] for w in want.values())
    for key, (n, wins, compared, ahead, others) in want.items():
        r = got[key]
        assert (r.games, r.wins, r.compared_games) == (n, wins, compared)
        assert (r.win_rate_with, r.win_rate_without) == ((pytest.approx(ahead / compared), pytest.approx(others / compared))
                                                         if compared else (None, None))


def test_advice_leaves_out_taken_champions_and_agrees_with_the_model(spark, games, players, tmp_path):
    got = jobs.pick_advice(spark, games, str(tmp_path / "advice")).collect()
    chances = {r.match_id: r.win_chance for r in jobs.draft_win_chance(spark, games, str(tmp_path / "chances")).collect()}
    others = defaultdict(dict)
    for p in players:
        others[p.match_id][p.participant_id] = p
    assert {r.match_id for r in got} == {"M_36", "M_37", "M_38", "M_39"}
    slots, named = defaultdict(list), 0
    for r in sorted(got, key=lambda r: r["rank"]):
        own = others[r.match_id][r.participant_id]
        taken = {p.champion_id for k, p in others[r.match_id].items() if k != r.participant_id} | {7}
        assert r.champion_id not in taken and r.role == own.role and r.training_games >= 3
        slots[r.match_id, r.participant_id].append((-r.win_chance, r.champion_id))
        if r.champion_id == own.champion_id:
            named += 1
            chance = chances[r.match_id]
            assert r.win_chance == pytest.approx(chance if own.team_id == 100 else 1 - chance)
    assert all(s == sorted(s) and len(s) <= 5 for s in slots.values())
    followed = spark.read.parquet(str(tmp_path / "advice" / "followed")).collect()
    assert sum(r.games for r in followed) == len(slots) and sum(r.games for r in followed if r.followed) == named


def test_catalog_changes_follow_version_numbers(spark):
    stats = ", ".join(f"{s} double" for s in catalog.shapes.CHAMPION_STATS)
    blank = [None] * (len(catalog.shapes.CHAMPION_STATS) - 1)
    champions = spark.createDataFrame([("16.9.1", 1, 5.0, *blank), ("16.10.1", 1, 6.0, *blank), ("16.10.1", 2, 1.0, *blank),
                                       ("16.11.1", 2, 1.0, *blank), ("16.11.1", None, 1.0, *blank)],
                                      f"static_version string, champion_id bigint, {stats}")
    items = spark.createDataFrame([], "static_version string, item_id bigint, gold_total bigint, gold_base bigint, gold_sell bigint, "
                                      "purchasable boolean")
    spells = spark.createDataFrame([("16.9.1", 4, 1, None), ("16.11.1", 4, 1, 3)],
                                   "static_version string, spell_id bigint, summoner_level bigint, max_rank bigint")
    runes = spark.createDataFrame([("rune_style", "16.9.1", 8, None, None), ("rune", "16.9.1", 9, 8, 0)],
                                  "entity string, static_version string, id bigint, style_id bigint, tree_slot int")
    records = spark.createDataFrame([], "entity string, valid boolean, static_version string, input_id string, payload_id bigint, "
                                        "dataset string, locale string, observed_at timestamp, record_key string, "
                                        "item struct<id:string,stats:map<string,double>>")
    first = catalog.shapes.CHAMPION_STATS[0]
    got = {tuple(r) for r in catalog.catalog_changes(champions, items, spells, runes, records).collect()}
    assert got == {("champion", "16.10.1", 1, first, "16.9.1", "changed", 5.0, 6.0),
                   ("champion", "16.10.1", 2, "", "16.9.1", "added", None, None),
                   ("champion", "16.11.1", 1, "", "16.10.1", "removed", None, None),
                   ("spell", "16.11.1", 4, "max_rank", "16.9.1", "changed", None, 3.0)}


def test_retries_end_with_an_answer(spark):
    failure = "fetch_run_id bigint, dataset string, natural_key string, error string, {} string"
    errors = [(1, "a", "late", "x", "2026-01-02T00:00:00Z"), (1, "a", "early", "x", "2026-01-02T00:00:00Z"),
              (1, "a", "early", "y", "2026-01-02T00:00:00Z"), (1, "a", "", "x", "2026-01-02T00:00:00Z"),
              (1, "a", None, "x", "2026-01-02T00:00:00Z"), (1, "a", "undated", "x", "soon"), (1, "a", "never", "z", "soon"),
              (1, "match-v5.match", "M", "x", "2026-01-02T00:00:00Z"), (1, "match-v5.timeline", "M", "x", "2026-01-02T00:00:00Z"),
              (1, "a", "seen", "x", "2026-01-02T00:00:00Z")]
    requests = [(1, "a", "early", "y", "2026-01-02T00:00:00Z"), (2, "a", "never", "a", "2026-01-01T00:00:00Z")]
    responses = [("a", "late", "2026-01-03T00:00:00Z"), ("a", "undated", "2025-01-01T00:00:00Z"), ("a", "never", "later")]
    payloads = [(1, "a", "early", "2026-01-02T00:00:00Z"), (2, "a", "seen", "2026-01-01T00:00:00Z")]
    got = ingest.retry_worklist(
        spark.createDataFrame(errors, failure.format("occurred_at")), spark.createDataFrame(requests, failure.format("failed_at")),
        spark.createDataFrame(responses, "dataset string, natural_key string, fetched_at string"),
        spark.createDataFrame(payloads, "payload_id bigint, dataset string, natural_key string, fetched_at string"),
        spark.createDataFrame([(2, "2026-01-04T00:00:00Z")], "payload_id bigint, observed_at string"),
        spark.createDataFrame([("M",)], "match_id string"), spark.createDataFrame([], "match_id string")).collect()
    assert {(r.dataset, r.natural_key, r.failures, r.last_error) for r in got} == {
        ("a", "early", 2, "y"), ("a", "never", 2, "a"), ("match-v5.timeline", "M", 1, "x")}

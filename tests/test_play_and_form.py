"""Player and timeline analyses on hand-written matches.  All players and events are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from arenastat import jobs

from .landing_builder import ROLES, match, player, write_folder

START = 1_772_000_000_000  # 2026-02-25 06:13:20 UTC, when every match begins


def event(kind, pid, **more):
    return {"type": kind, "timestamp": 1, "participantId": pid, **more}


def level(pid, slot, kind="NORMAL"):
    return event("SKILL_LEVEL_UP", pid, skillSlot=slot, levelUpType=kind)


def figures(pid, gold, xp=100, cs=10):
    return {"participantId": pid, "totalGold": gold, "xp": xp, "minionsKilled": cs, "jungleMinionsKilled": 1}


def frame(at, events=(), people=()):
    return {"timestamp": at, "participantFrames": {str(p["participantId"]): p for p in people}, "events": list(events)}


FRAMES = [
    frame(0, [event("ITEM_PURCHASED", 1, itemId=11), event("ITEM_PURCHASED", 2, itemId=11), event("ITEM_PURCHASED", 1, itemId=12),
              event("ITEM_PURCHASED", 1, itemId=11), event("ITEM_UNDO", 2, beforeId=11, afterId=0)]),
    {"timestamp": 60_000},
    frame(599_999, [event("ITEM_UNDO", 1, beforeId=11, afterId=0), event("ITEM_UNDO", 1, beforeId=99, afterId=0),
                    event("ITEM_UNDO", 1, beforeId=0, afterId=12), event("ITEM_SOLD", 1, itemId=12), event("ITEM_PURCHASED", 1, itemId=0),
                    event("ITEM_PURCHASED", 1), event("ITEM_PURCHASED", 1, itemId=13), event("ITEM_UNDO", 2, beforeId=11, afterId=0)],
          [figures(1, 9000), figures(6, 1)]),
    frame(700_000, people=[figures(1, 5000), figures(6, 1)]),
    frame(600_000, [level(1, 1), level(1, 2), level(1, 2), level(1, 1), level(1, 4), level(1, 4), level(1, 4), level(2, 3, "EVOLVE"),
                    level(3, 3)],
          [figures(1, 1500, cs=30), figures(6, 1000, xp=250), figures(2, 800), {"participantId": 7, "totalGold": 900}]),
    frame(600_000, people=[figures(1, 1), figures(6, 2)]),
]


def payload(k, body, dataset="league-v4.entries", key="RANKED_SOLO_5x5:GOLD:I:1"):
    return {"payload_id": k, "fetch_run_id": None, "source": "riot-api", "dataset": dataset, "routing_value": "euw1", "natural_key": key,
            "request_url": "", "request_params": "{}", "response_json": json.dumps(body), "content_sha256": str(k),
            "fetched_at": "2026-01-01T00:00:00Z"}


def seen(k, payload_id, at):
    return {"observation_id": k, "payload_id": payload_id, "fetch_run_id": None, "observed_at": at, "origin": "fetch"}


def standing(pid, tier, queue="RANKED_SOLO_5x5"):
    return {"puuid": f"player-{pid}", "queueType": queue, "tier": tier, "rank": "I", "leaguePoints": 1, "wins": 1, "losses": 1}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small):
    champs = list(range(21, 31))
    docs = {"A": match("A", champs), "B": match("B", champs, version="16.10.1.1"), "C": match("C", champs, version="16.10.1.1")}
    odd = [player(k + 1, 100 if k < 5 else 200, champs[k], ROLES[k % 5], k < 5) for k in range(10)]
    odd[0]["puuid"], odd[1]["puuid"], odd[2]["kills"] = "", None, None
    docs["D"] = match("D", champs, players=odd)
    rows = {
        "match_docs": [{"match_id": k, "json": v, "source": "riot", "fetched_at": "2026-03-01T00:00:00Z"} for k, v in docs.items()],
        "timeline_docs": [{"match_id": "A", "source": "riot", "fetched_at": "2026-03-01T00:00:00Z", "json": json.dumps(
            {"metadata": {"matchId": "A"}, "info": {"frameInterval": 60000, "frames": FRAMES}})}],
        "payloads": [payload(1, [standing(1, "GOLD"), standing(2, "GOLD"), standing(3, "IRON", "RANKED_FLEX_SR"), standing(4, "GOLD")]),
                     payload(2, [standing(1, "SILVER"), standing(5, "GOLD")]), payload(3, [standing(2, "BRONZE")]),
                     payload(4, [standing(4, "DIAMOND")])],
        "payload_observations": [
            seen(1, 1, "2026-02-20T00:00:00Z"), seen(2, 2, "2026-02-25T06:13:20Z"), seen(3, 3, "2026-02-25T06:13:21Z"),
            seen(4, 2, "2026-01-01T00:00:00Z"), seen(5, 4, "2026-02-20T00:00:00Z"), seen(6, 4, "not a time")],
    }
    return write_folder(str(tmp_path_factory.mktemp("play")), small, rows)


def test_purchases_taken_back(spark, folder):
    found = {r.participant_id: r["items"] for r in jobs.purchase_paths(spark, folder).collect()}
    assert found == {1: [11, 12, 13], 2: []} | {k: [] for k in range(3, 11)}


def test_skill_orders_break_ties_by_time(spark, folder):
    found = {(r.champion_id, r.skill_order): (r.games, r.wins) for r in jobs.skill_orders(spark, folder).collect()}
    assert found == {(21, "2>1"): (1, 1), (23, "3"): (1, 1)}


def test_lane_leads_at_the_first_late_frame(spark, folder):
    found = {(r.champion_id, r.minute): tuple(r)[5:] for r in jobs.lane_leads(spark, folder, (10, 11, 12)).collect()}
    assert found == {(21, 10): (1, 1, 500.0, -150.0, 20.0), (26, 10): (1, 0, -500.0, 150.0, -20.0),
                     (21, 11): (1, 1, 4999.0, 0.0, 0.0), (26, 11): (1, 0, -4999.0, 0.0, 0.0)}


def test_tier_at_the_start_of_the_match(spark, folder):
    rows = [r for r in jobs.champion_rank_stats(spark, folder).collect() if r.patch == "16.10"]
    # The standing of the very moment counts, one a second later doesn't; of one time, the later observation counts.
    assert {r.champion_id: r.tier for r in rows} == \
        {21: "SILVER", 22: "GOLD", 23: "UNKNOWN", 24: "DIAMOND", 25: "GOLD"} | {c: "UNKNOWN" for c in range(26, 31)}
    assert {r.games for r in rows} == {2} and {r.champion_id: r.wins for r in rows}[21] == 2
    aged = {(r.patch, r.champion_id): r.tier for r in jobs.champion_rank_stats(spark, folder, 1).collect()}
    assert aged["16.10", 22] == "STALE" and aged["16.10", 21] == "SILVER"
    stats = {(r.patch, r.champion_id): (r.games, r.wins) for r in jobs.gold_champion_stats(spark, folder).collect()}
    total = {}
    for r in jobs.champion_rank_stats(spark, folder).collect():
        games, wins = total.get((r.patch, r.champion_id), (0, 0))
        total[r.patch, r.champion_id] = games + r.games, wins + r.wins
    assert total == stats


def test_progress_from_patch_to_patch(spark, folder):
    rows = {(r.puuid, r.patch): r for r in jobs.player_progress(spark, folder).collect()}
    assert len(rows) == 20
    later, first = rows["player-3", "16.10"], rows["player-3", "16.9"]
    assert (later.games, later.previous_patch, first.previous_patch) == (2, "16.9", None)
    assert first.kda == (1 + 6) / 4 and later.kda == 2.0 and later.kda_previous == first.kda
    assert later.cs_per_minute == 0.5 and first.gold_per_minute == pytest.approx(1000 / 30)
    assert rows["player-1", "16.9"].games == 1  # a row without player id counts for the benchmark only
    assert rows["player-3", "16.9"].kda_benchmark == (1 + 2 + 12) / 8


@pytest.fixture(scope="module")
def matches():
    r = random.Random(2)
    rows = []
    for k in range(500):
        champs = r.sample(range(1, 31), 10)
        picks = [(100 if i < 5 else 200, c, ROLES[i % 5]) for i, c in enumerate(champs)]
        strong = next((team for team, c, _ in picks if c == 7), None)
        won = r.random() < 0.5 if strong is None else strong == 100
        rows.append(("riot", f"M{k}", "16.9" if k < 400 else "16.10", k >= 400, picks, float(won)))
    return [*rows, ("demo", "X", "1.1", True, rows[0][4], 1.0), ("riot", "Y", "16.9", False, rows[0][4], None)]


SCHEMA = ("source string, match_id string, patch string, held_out boolean, "
          "picks array<struct<team_id: bigint, champion_id: bigint, role: string>>, outcome double")

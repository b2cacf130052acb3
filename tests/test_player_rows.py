"""Player snapshots on hand-built payloads (players and ids are made up for
the test)."""

from __future__ import annotations

import json
import tempfile

import pytest

from arenastat import jobs
from tests.landing_builder import write_folder


def payload(pid, dataset, key, body, routing="euw1"):
    text = body if isinstance(body, str) else json.dumps(body)
    return {"payload_id": pid, "fetch_run_id": None, "source": "riot-api", "dataset": dataset,
            "routing_value": routing, "natural_key": key, "request_url": "u", "request_params": "{}",
            "response_json": text, "content_sha256": "x", "fetched_at": "2026-02-01T00:00:00Z"}


def obs(oid, pid, at):
    return {"observation_id": oid, "payload_id": pid, "fetch_run_id": None, "observed_at": at, "origin": "fetch"}


@pytest.fixture(scope="module")
def folder(small):
    rows = {
        "payloads": [
            payload(1, "account-v1.account", "key-puuid-1", {"puuid": "", "gameName": "Näme 名", "tagLine": "EUW"}),
            payload(2, "league-v4.apex-league", "RANKED_SOLO_5x5:CHALLENGER",
                    {"tier": "CHALLENGER", "queue": "RANKED_SOLO_5x5",
                     "entries": [{"puuid": "p-1", "rank": "I", "leaguePoints": 900, "wins": 10, "losses": 5},
                                 {"puuid": "", "rank": "I", "leaguePoints": 1}]}),
            payload(3, "league-v4.entries", "RANKED_FLEX_SR:GOLD:II:1",
                    [{"puuid": "p-2", "rank": "II", "leaguePoints": 50, "wins": 3, "losses": 4},
                     {"puuid": "p-3", "queueType": "RANKED_SOLO_5x5", "tier": "SILVER", "rank": "I",
                      "leaguePoints": "n/a"}]),
            payload(4, "champion-mastery-v4.masteries", "p-4",
                    [{"puuid": "p-4", "championId": 1, "championLevel": 7, "championPoints": 100},
                     {"puuid": "p-4", "championId": "wrong"}]),
            payload(5, "summoner-v4.summoner", "p-5", "{not json"),
        ],
        "payload_observations": [obs(1, 1, "2026-02-01T00:00:00Z"), obs(2, 1, "not-a-time"),
                                 obs(3, 2, "2026-02-02T00:00:00Z"), obs(4, 3, "2026-02-02T00:00:00Z"),
                                 obs(5, 4, "2026-02-02T00:00:00Z")],
    }
    return write_folder(tempfile.mkdtemp(prefix="arenastat-players-"), small, rows)


def test_account_puuid_falls_back_to_key(spark, folder):
    rows = jobs.account_snapshots(spark, folder).collect()
    assert len(rows) == 2  # one per observation
    assert {r.puuid for r in rows} == {"key-puuid-1"}
    assert {r.game_name for r in rows} == {"Näme 名"}
    assert sum(r.observed_at is None for r in rows) == 1


def test_rank_fallbacks_and_identity(spark, folder):
    ranks = {r.puuid: r for r in jobs.rank_snapshots(spark, folder).collect()}
    assert set(ranks) == {"p-1", "p-2"}  # p-3 fails its shape, the empty puuid is unattributable
    assert (ranks["p-1"].queue_type, ranks["p-1"].tier) == ("RANKED_SOLO_5x5", "CHALLENGER")
    assert (ranks["p-2"].queue_type, ranks["p-2"].tier) == ("RANKED_FLEX_SR", "GOLD")
    issues = [(r.input_id, r.rule) for r in jobs.quarantine_records(spark, folder).collect()]
    assert issues.count(("payload:2", "missing_player_identity")) == 1
    assert issues.count(("payload:3", "missing_player_identity")) == 1
    assert ("payload:4", "invalid_record") in issues
    assert ("payload:5", "invalid_record") in issues


def test_mastery_and_players(spark, folder):
    m = jobs.mastery_snapshots(spark, folder).collect()
    assert [(r.puuid, r.champion_id, r.champion_level) for r in m] == [("p-4", 1, 7)]
    players = {r.puuid for r in jobs.players_union(spark, folder).collect()}
    assert players == {"key-puuid-1", "p-1", "p-2", "p-4"}

"""End-to-end outcomes on a tiny landing folder with odd rows.

The documents are made up for the test: one match re-fetched with a changed
body, a demo match too short to count, a match whose duration is text, a
match with a repeated participant id, a timeline without any match, and an
observation whose time does not parse.
"""

from __future__ import annotations

import tempfile

import pytest

from arenastat import jobs
from tests.landing_builder import match, player, timeline, write_folder

CHAMPS_OLD = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
CHAMPS_NEW = [11, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def payload(pid, key, body, fetched, dataset="match-v5.match"):
    return {"payload_id": pid, "fetch_run_id": None, "source": "riot-api", "dataset": dataset,
            "routing_value": "europe", "natural_key": key, "request_url": "u", "request_params": "{}",
            "response_json": body, "content_sha256": "x", "fetched_at": fetched}


@pytest.fixture(scope="module")
def folder(small):
    dup = [player(1, 100, 1, "TOP", True)] + [player(1, 200, 2, "TOP", False)]
    rows = {
        "match_docs": [
            {"match_id": "EUW1_1", "json": match("EUW1_1", CHAMPS_OLD), "source": "riot",
             "fetched_at": "2026-03-01T10:00:00+00:00"},
            {"match_id": "EUW1_2", "json": match("EUW1_2", CHAMPS_OLD, duration=200), "source": "demo",
             "fetched_at": "2026-03-01 10:00:00"},
            {"match_id": "EUW1_3", "json": match("EUW1_3", CHAMPS_OLD, duration="wrong"), "source": "riot",
             "fetched_at": "2026-03-01T10:00:00Z"},
            {"match_id": "EUW1_4", "json": match("EUW1_4", CHAMPS_OLD, players=dup), "source": "riot",
             "fetched_at": "2026-03-01T10:00:00Z"},
        ],
        "timeline_docs": [
            {"match_id": "EUW1_1", "json": timeline("EUW1_1"), "source": "riot", "fetched_at": "2026-03-02T00:00:00Z"},
            {"match_id": "EUW1_9", "json": timeline("EUW1_9"), "source": "riot", "fetched_at": "2026-03-02T00:00:00Z"},
        ],
        "payloads": [payload(10, "EUW1_1", match("EUW1_1", CHAMPS_NEW), "2026-03-01T09:00:00Z")],
        "payload_observations": [
            {"observation_id": 1, "payload_id": 10, "fetch_run_id": None, "observed_at": "2026-03-05T00:00:00Z",
             "origin": "fetch"},
            {"observation_id": 2, "payload_id": 10, "fetch_run_id": None, "observed_at": "not-a-time",
             "origin": "fetch"},
        ],
    }
    return write_folder(tempfile.mkdtemp(prefix="arenastat-odd-"), small, rows)


def test_re_observed_payload_wins(spark, folder):
    winners = {(r.kind, r.match_id): r for r in jobs.canonical_candidates(spark, folder).collect()}
    assert winners[("match", "EUW1_1")].input_id == "payload:10"
    latest = jobs.payload_latest_observation(spark, folder).first()
    assert latest.observations == 2 and str(latest.observed_at).startswith("2026-03-05")


def test_quarantine_rules(spark, folder):
    issues = {(r.input_id, r.rule) for r in jobs.quality_issues(spark, folder).collect()}
    assert ("match:riot:EUW1_3", "invalid_document") in issues
    assert ("match:riot:EUW1_4", "invalid_match") in issues
    assert ("timeline:riot:EUW1_9", "missing_match") in issues
    # the keyed EUW1_1 lost to the payload, so its timeline waits for a riot match that exists
    assert not any(i[0] == "timeline:riot:EUW1_1" for i in issues)


def test_counts_use_only_the_winning_version(spark, folder):
    stats = {(r.source, r.champion_id, r.role): r for r in jobs.gold_champion_stats(spark, folder).collect()}
    assert ("riot", 11, "TOP") in stats and ("riot", 1, "TOP") not in stats
    assert all(k[0] == "riot" for k in stats)  # the demo match is too short to count
    assert sum(r.games for r in stats.values()) == 10
    top = stats[("riot", 11, "TOP")]
    assert (top.wins, top.kills, top.cs) == (1, 1, 15)
    bans = {(r.source, r.champion_id): r.bans for r in jobs.gold_champion_bans(spark, folder).collect()}
    assert bans == {("riot", 7): 1}
    builds = {r["items"] for r in jobs.gold_builds(spark, folder).collect()}
    assert builds == {"[1001,1002,1003]"}
    spells = {r.spells for r in jobs.gold_spell_sets(spark, folder).collect()}
    assert spells == {"[4,12]"}
    runes = {(r.keystone, r.sub_style) for r in jobs.gold_rune_sets(spark, folder).collect()}
    assert runes == {(8005, 8100)}
    matchups = {(r.champion_id, r.opponent_id) for r in jobs.gold_matchups(spark, folder).collect()}
    assert (11, 6) in matchups and (6, 11) in matchups


def test_timeline_links(spark, folder):
    links = jobs.event_links(spark, folder).collect()
    assert sum(1 for r in links if r.relationship == "assistant") == 6  # repeats kept, 2 frames
    real = jobs.event_participants(spark, folder).collect()
    assert {r.participant_id for r in real} == {1, 2, 6}
    assert len({(r.frame_index, r.event_index, r.participant_id, r.relationship) for r in real}) == len(real)

"""Version resolution and reference lists on hand-built rows (made up for
the test)."""

from __future__ import annotations

import json
import tempfile

import pytest

from arenastat import jobs
from tests.landing_builder import match, write_folder


def static(pid, dataset, version, body, key=None):
    return {"payload_id": pid, "fetch_run_id": None, "source": "ddragon" if dataset.startswith("ddragon") else "riot-static",
            "dataset": dataset, "routing_value": version, "natural_key": key or f"{version}:en_US",
            "request_url": "u", "request_params": "{}", "response_json": json.dumps(body), "content_sha256": "x",
            "fetched_at": "2026-01-10T00:00:00Z"}


def spell(key, sid):
    return {"id": key, "key": str(sid), "name": key, "description": "d", "summonerLevel": 1, "maxrank": 1}


@pytest.fixture(scope="module")
def folder(small):
    rows = {
        "payloads": [
            static(1, "ddragon.summoner-spells", "16.9.2", {"data": {"Flash": spell("Flash", 4)}}),
            static(2, "ddragon.summoner-spells", "16.9.10", {"data": {"Flash": spell("Flash", 4)}}),
            static(3, "ddragon.summoner-spells", "16.10.1", {"data": {"Flash": spell("Flash", 4)}}),
            static(4, "riot-static.queues", "", [{"queueId": 420, "description": "Solo"}, 7, {"queueId": None}], "all"),
            static(5, "riot-static.maps", "", {"not": "an array"}, "all"),
        ],
        "match_docs": [
            {"match_id": "EUW1_1", "json": match("EUW1_1", list(range(1, 11)), version="16.9.77.1"), "source": "riot",
             "fetched_at": "2026-03-01T10:00:00Z"},
            {"match_id": "EUW1_2", "json": match("EUW1_2", list(range(1, 11)), version="16.11.3.1", queue=450),
             "source": "riot", "fetched_at": "2026-03-01T10:00:00Z"},
        ],
    }
    return write_folder(tempfile.mkdtemp(prefix="arenastat-ref-"), small, rows)


def test_version_resolution_numeric_build_order(spark, folder):
    got = {r.game_version: (r.static_version, r.resolution_method) for r in jobs.version_resolution(spark, folder).collect()}
    assert got == {"16.9.77.1": ("16.9.10", "approximate_same_patch"), "16.11.3.1": (None, "unavailable")}
    assert {r.static_version for r in jobs.static_versions(spark, folder).collect()} == {"16.9.2", "16.9.10", "16.10.1"}


def test_reference_lists_with_placeholders(spark, folder):
    got = {(r.entity, r.id): r.name for r in jobs.reference_with_placeholders(spark, folder).collect()}
    assert got == {("queue", 420): "Solo", ("queue", 450): None, ("map", 11): None}

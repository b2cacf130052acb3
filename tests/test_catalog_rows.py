"""Versioned catalogs on hand-built static payloads (names and texts are
made up for the test)."""

from __future__ import annotations

import json
import tempfile

import pytest

from arenastat import jobs
from arenastat.plans import serve
from tests.landing_builder import write_folder


def champ(key: str, cid: int, name: str, tags: list[str]) -> dict:
    return {"id": key, "key": str(cid), "name": name, "title": f"the {name}", "blurb": "b", "partype": "Mana",
            "tags": tags, "stats": {"hp": 500.5}}


def style(sid: int, runes: list[int]) -> dict:
    return {"id": sid, "key": f"S{sid}", "name": f"Style {sid}", "icon": "i.png",
            "slots": [{"runes": [{"id": r, "key": f"R{r}", "name": f"Rune {r}", "icon": "r.png",
                                  "longDesc": "long", "shortDesc": "short"} for r in runes]}]}


def static(pid, dataset, version, locale, body, fetched="2026-01-10T00:00:00Z"):
    return {"payload_id": pid, "fetch_run_id": None, "source": "ddragon", "dataset": dataset,
            "routing_value": version, "natural_key": f"{version}:{locale}", "request_url": "u",
            "request_params": "{}", "response_json": body if isinstance(body, str) else json.dumps(body),
            "content_sha256": "x", "fetched_at": fetched}


def obs(oid, pid, at):
    return {"observation_id": oid, "payload_id": pid, "fetch_run_id": None, "observed_at": at, "origin": "fetch"}


@pytest.fixture(scope="module")
def folder(small):
    summary = "ddragon.champion-summary"
    rows = {
        "payloads": [
            static(1, summary, "16.9.1", "en_US", {"data": {"Ahri": champ("Ahri", 103, "Ahri", ["Mage", "Assassin"])}}),
            static(2, summary, "16.9.1", "fr_FR", {"data": {"Ahri": champ("Ahri", 103, "Ahri FR", ["Mage"])}}),
            static(3, summary, "16.10.1", "fr_FR", {"data": {"Ahri": champ("Ahri", 103, "Ahri neuf", ["Mage"])}}),
            static(4, summary, "16.9.1", "en_US", {"data": {"Bad": {"key": "7", "stats": {"hp": "lots"}}}}),
            static(10, "ddragon.runes", "16.9.1", "en_US", [style(8000, [8005]), style(8100, [8126])]),
            static(11, "ddragon.runes", "16.9.1", "en_US", [style(8000, [8005])]),
        ],
        "payload_observations": [
            obs(1, 1, "2026-01-10T00:00:00Z"), obs(2, 2, "2026-02-10T00:00:00Z"), obs(3, 3, "2026-03-10T00:00:00Z"),
            obs(4, 10, "2026-01-10T00:00:00Z"), obs(5, 11, "2026-02-10T00:00:00Z"),
            obs(6, 10, "2026-03-10T00:00:00Z"),  # the older full catalog is seen again, later
        ],
        "champion_cache": [{"champion_id": 7, "key": "Cached", "name": "Cached", "title": "", "tags": "[\"Tank\"]"}],
        "meta_entries": [{"key": "ddragon_version", "value": "16.9.1"}],
        "match_docs": [],
    }
    return write_folder(tempfile.mkdtemp(prefix="arenastat-catalog-"), small, rows)


def test_english_record_preferred(spark, folder):
    rows = {(r.static_version, r.champion_id): r for r in jobs.champion_versions(spark, folder).collect()}
    assert rows[("16.9.1", 103)].input_id == "payload:1"  # en_US beats a newer fr_FR record
    assert rows[("16.10.1", 103)].input_id == "payload:3"
    assert rows[("16.9.1", 103)].hp == 500.5
    assert ("16.9.1", 7) not in rows  # the record with text stats fails its shape


def test_identity_union_from_records_alone(spark, folder):
    ids = {(r.entity, r.id) for r in jobs.identity_union(spark, folder).collect()}
    assert ids == {("champion", 103), ("rune_style", 8000), ("rune_style", 8100), ("rune", 8005), ("rune", 8126)}


def test_invalid_record_quarantined(spark, folder):
    issues = {(r.input_id, r.rule) for r in jobs.quarantine_records(spark, folder).collect()}
    assert ("payload:4", "invalid_static_record") in issues


def test_display_catalog_preference_and_fallback(spark, folder):
    shown = {r.champion_id: r for r in jobs.gold_display_catalog(spark, folder).collect()}
    ahri = shown[103]
    # English localisation first, even though 16.10.1 is the newer version.
    assert (ahri.key, ahri.name, ahri.title) == ("Ahri", "Ahri", "the Ahri")
    assert json.loads(ahri.tags) == ["Assassin", "Mage"]
    assert set(shown) == {103}


def test_latest_rune_catalog_follows_latest_observation(spark, folder):
    rows = {(r.version, r.locale): r.styles for r in jobs.gold_latest_catalog(spark, folder).collect()}
    styles = json.loads(rows[("16.9.1", "en_US")])
    assert [s["id"] for s in styles] == [8000, 8100]  # payload 10 re-observed last
    assert styles[0]["slots"][0]["runes"][0]["shortDesc"] == "short"
    lookup = jobs.catalog_lookup(spark, folder).first()
    assert lookup.version == "16.9.1" and json.loads(lookup.styles) == styles
    flat = {(r.kind, r.id): r.name for r in jobs.catalog_flatten(spark, folder).collect()}
    assert flat[("style", 8100)] == "Style 8100" and flat[("rune", 8126)] == "Rune 8126"


def test_search_escapes_backslash(spark, folder):
    display = jobs.gold_display_catalog(spark, folder)
    assert serve.search_entities(display, "a\\").count() == 0
    assert serve.search_entities(display, "H_I").count() == 1


def _cache_folder(small, newest_body):
    summary = "ddragon.champion-summary"
    rows = {
        "payloads": [
            static(1, summary, "16.9.1", "en_US", {"data": {"Old": champ("Old", 1, "Old", ["Tank"])}}),
            static(2, summary, "16.10.1", "en_US", newest_body),
            static(3, summary, "16.10.1", "fr_FR", {"data": {"Fr": champ("Fr", 9, "Fr", [])}}),
        ],
        "champion_cache": [
            {"champion_id": 1, "key": "Cached1", "name": "C1", "title": "", "tags": "[]"},
            {"champion_id": 2, "key": "Cached2", "name": "C2", "title": "t", "tags": "[\"Mage\"]"},
        ],
    }
    return write_folder(tempfile.mkdtemp(prefix="arenastat-cache-"), small, rows)


def test_cache_upsert_from_newest_english_summary(spark, small):
    body = {"data": {"Two": {"id": "Two", "key": "2", "name": "Two", "tags": ["Fighter", "Mage"]},
                     "Odd": {"id": "Odd", "key": "3", "name": "Odd", "tags": "Mage"},
                     "NoKey": {"id": "NoKey", "key": "x", "name": "NoKey"}}}
    folder = _cache_folder(small, body)
    cache = {r.champion_id: r for r in jobs.upsert_champion_cache(spark, folder).collect()}
    assert set(cache) == {1, 2, 3}  # 16.10.1 beats 16.9.1 numerically; "x" is not an id
    assert (cache[2].key, cache[2].title, json.loads(cache[2].tags)) == ("Two", "", ["Fighter", "Mage"])
    assert cache[1].key == "Cached1"  # not in the chosen summary: unchanged
    assert json.loads(cache[3].tags) == []  # not a list


def test_cache_unchanged_when_newest_does_not_parse(spark, small):
    folder = _cache_folder(small, "not json")
    cache = {r.champion_id: r.key for r in jobs.upsert_champion_cache(spark, folder).collect()}
    assert cache == {1: "Cached1", 2: "Cached2"}

"""An incremental rebuild leaves the tables that a full one would.  All matches are made up for the test."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from arenastat import jobs
from arenastat.plans.lake import open_lake
from arenastat.plans.refresh import COUNTERS, MATCH_TABLES, TIMELINE_TABLES, WHOLE, Tables
from arenastat.plans.lake import Lake
from arenastat.sources.tables import LANDING_TABLES

from .helpers import rows_of_spark
from .landing_builder import match, timeline, write_folder

CHAMPS = list(range(21, 31))


def response(key, body, at, dataset="match-v5.match"):
    return {"fetch_run_id": 1, "source": "riot-api", "dataset": dataset, "routing_value": "europe", "natural_key": key,
            "request_url": "u", "request_params": "{}", "response_json": body, "fetched_at": at}


def payload(k, *args, **more):
    row = response(*args, **more)
    return {"payload_id": k, **row, "content_sha256": hashlib.sha256(row["response_json"].encode()).hexdigest()}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, small):
    early, late = "2026-03-01T00:00:00Z", "2026-06-01T00:00:00Z"
    other, broken = match("B", CHAMPS[::-1]), match("C", CHAMPS, version="none")
    times = "match-v5.timeline"
    ranks = '[{"puuid":"player-1","queueType":"RANKED_SOLO_5x5","tier":"GOLD"}]'
    rows = {
        "payloads": [payload(1, "A", match("A", CHAMPS), early), payload(2, "B", match("B", CHAMPS), early),
                     payload(3, "B", other, "2026-02-01T00:00:00Z"), payload(4, "C", match("C", CHAMPS), early),
                     payload(5, "A", timeline("A"), early, dataset=times), payload(6, "C", timeline("C"), early, dataset=times),
                     payload(7, "D", timeline("D"), early, dataset=times), payload(8, "x", ranks, early, dataset="league-v4.entries")],
        "payload_observations": [{"observation_id": 9, "payload_id": 8, "fetch_run_id": None, "observed_at": early, "origin": "fetch"}],
        "match_docs": [{"match_id": "E", "json": match("E", CHAMPS), "source": "riot", "fetched_at": early},
                       {"match_id": "F", "json": match("F", CHAMPS), "source": "demo", "fetched_at": early}],
        "fetched_responses": [
            response("A", match("A", CHAMPS), late), response("A", match("A", CHAMPS), late),  # seen again, unchanged
            response("B", other, late),  # an older body is current again
            response("C", broken, late),  # no longer valid, and so is its timeline
            response("D", match("D", CHAMPS), late),  # a timeline waited for this match
            response("E", match("E", CHAMPS, duration=1900), late), response("G", match("G", CHAMPS), late),
            response("A", timeline("A", 4), late, dataset=times), response("x", ranks, late, dataset="league-v4.entries"),
            response("y", ranks.replace("1", "2"), late, dataset="league-v4.entries")],
    }
    return write_folder(str(tmp_path_factory.mktemp("refresh")), small, rows)


CHANGES = {("match", "B", "replaced"), ("match", "C", "removed"), ("timeline", "C", "removed"), ("match", "D", "added"),
           ("timeline", "D", "added"), ("match", "E", "replaced"), ("match", "G", "added"), ("timeline", "A", "replaced")}


def test_tables_equal_those_of_a_full_rebuild(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    changes = jobs.incremental_rebuild(spark, folder, out)
    assert {(r.kind, r.match_id, r.change) for r in changes.collect()} == CHANGES and changes.count() == len(CHANGES)

    full = tmp_path / "landed"  # the same folder with the batch landed
    full.mkdir()
    for name in LANDING_TABLES:
        landed = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        if name in ("payloads", "payload_observations"):
            landed = landed.unionByName(spark.read.parquet(f"{out}/{name}").select(*landed.columns))
        landed.write.parquet(str(full / f"{name}.parquet"))
    lake, tables = open_lake(spark, str(full)), Tables(spark, out)
    for name in (*MATCH_TABLES, *TIMELINE_TABLES, *COUNTERS, *WHOLE, *Lake.SNAPSHOTS):
        assert rows_of_spark(tables.read(name)) == rows_of_spark(lake.model(name)), name
    assert tables.read("silver_matches").count() == 6

    # Only documents with another body were written again.
    last = pq.read_table(f"{out}/tables/match_documents/update={tables.updates[-1]['name']}", columns=["match_id"])
    assert sorted(last["match_id"].to_pylist()) == ["B", "C", "D", "E", "G"]
    assert jobs.incremental_rebuild(spark, folder, out).count() == 0

"""Closing ingest runs, refused run ids and damaged snapshots.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from arenastat import jobs
from arenastat.plans import publish, rebuild

from .landing_builder import write_folder
from .test_refresh import payload, response

AT = "2026-06-01T00:00:00Z"


def failure(k, run, key="a", error="gone", at=AT):
    return {"request_id": k, "fetch_run_id": run, "source": "riot-api", "dataset": "d", "routing_value": "", "natural_key": key,
            "request_url": "u", "request_params": "{}", "status_code": None, "error": error, "failed_at": at}


def test_runs_close_once(spark, small, tmp_path):
    run = lambda k, status: {"run_id": k, "pipeline": "p", "parameters": "{}", "started_at": AT, "completed_at": None, "status": status,
                             "error": None}
    folder = write_folder(str(tmp_path / "in"), small, {
        "payloads": [payload(1, "x", "[1]", AT)],
        "fetched_responses": [response("x", "[1]", AT), response("x", "[2]", AT), response("x", "[2]", AT),
                              response("x", "[2]", AT) | {"fetch_run_id": 2}, response("y", "[3]", AT) | {"fetch_run_id": None}],
        "failed_requests": [failure(1, 2), failure(2, 2), failure(3, 2, at="later"), failure(4, 3), failure(5, 4)],
        "fetch_runs": [run(1, "running"), run(2, "complete"), run(3, "failed")],
        "fetch_errors": [{"error_id": 7, "fetch_run_id": r, "dataset": "d", "natural_key": "a", "error": "gone", "occurred_at": AT}
                         for r in (4, 9)],
    })
    found = lambda: {tuple(r) for r in jobs.close_ingest_runs(spark, folder, str(tmp_path / "out")).collect()}
    assert found() == {(1, 3, 1, 0, "complete"), (2, 1, 1, 2, "partial"), (3, 0, 0, 1, "failed"), (4, 0, 0, 1, "partial")}
    assert found() == {(1, 3, 0, 0, "complete"), (2, 1, 0, 2, "partial"), (3, 0, 0, 1, "failed"), (4, 0, 0, 1, "partial")}


def test_used_run_ids_are_refused(spark, small, tmp_path):
    out = tmp_path / "out"
    used = spark.read.parquet(f"{small}/rebuild_runs.parquet").first().run_id
    for run_id in (used, "a/b", ""):
        with pytest.raises(ValueError):
            jobs.rebuild_ledger(spark, small, str(out), run_id)
    assert not out.exists() and rebuild.recorded_runs(spark, small, str(out)).where("run_id = 'a/b'").isEmpty()


def tables(spark, wins):
    rows = {"gold_patch_totals": [("riot", "16.9", 4)], "gold_champion_bans": [("riot", "16.9", 1, 2)],
            "gold_champion_stats": [("riot", "16.9", 1, "TOP", 4, wins, *[8] * 6)], "gold_meta": [("ddragon_version", "1")]}
    made = {}
    for gold, columns, _ in publish.SERVING_TABLES.values():
        text = {"source", "patch", "role", "key", "value", "name", "title", "tags", "items", "spells", "version", "locale", "styles"}
        made[gold] = spark.createDataFrame(rows.get(gold, []), ", ".join(f"{c} {'string' if c in text else 'long'}" for c in columns))
    return made


def test_a_damaged_snapshot_is_passed_over(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(publish.PublicationError):
        jobs.served_champion_detail(spark, root)
    for run_id, wins in (("one", 1), ("two", 2), ("three", 3), ("four", 4)):
        publish.publish_snapshot(tables(spark, wins), run_id, root)
    row, = jobs.served_champion_detail(spark, root).collect()
    assert (row.run_id, row.win_rate, row.ban_rate) == ("four", 100.0, 50.0)
    stats = tables(spark, 3)["gold_champion_stats"]
    stats.drop("wins").write.mode("overwrite").parquet(f"{root}/snapshots/four/champion_stats")
    stats.union(stats).write.mode("overwrite").parquet(f"{root}/snapshots/three/champion_stats")
    found = publish.last_good_snapshot(spark, root)
    assert found.run_id == "two" and set(found.refused) == {"four", "three"} and "columns" in found.refused["four"]
    assert jobs.served_champion_detail(spark, root).first().win_rate == 50.0

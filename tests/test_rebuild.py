"""The full rebuild publishes a snapshot only when nothing blocks it.

Documents are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from arenastat import jobs
from arenastat.plans import rebuild
from arenastat.plans.publish import PublicationError, last_good_snapshot
from tests.landing_builder import match, timeline, write_folder


def _rows(extra_docs=()):
    docs = [{"match_id": "EUW1_1", "json": match("EUW1_1", list(range(1, 11))), "source": "riot",
             "fetched_at": "2026-03-01T10:00:00Z"}]
    docs += list(extra_docs)
    return {
        "match_docs": docs,
        "timeline_docs": [{"match_id": "EUW1_1", "json": timeline("EUW1_1"), "source": "riot",
                           "fetched_at": "2026-03-01T11:00:00Z"}],
        "meta_entries": [{"key": "ddragon_version", "value": "16.9.1"}],
        "rebuild_runs": [{"run_id": "old", "started_at": "2026-01-01T00:00:00Z", "completed_at": None,
                          "status": "running", "snapshot_path": None, "report_json": None, "error": None}],
    }


def _report(df):
    return {(r.section, r.name): r.value for r in df.collect()}


def test_bad_input_is_partial_and_publishes_nothing(spark, small):
    bad = {"match_id": "EUW1_2", "json": "{}", "source": "riot", "fetched_at": "2026-03-01T10:00:00Z"}
    folder = write_folder(tempfile.mkdtemp(prefix="arenastat-bad-"), small, _rows([bad]))
    out = tempfile.mkdtemp(prefix="arenastat-rebuild-")
    report = _report(jobs.full_rebuild(spark, folder, out))
    assert report[("run", "status")] == "partial"
    assert int(report[("issues", "error")]) >= 1
    with pytest.raises(PublicationError):
        last_good_snapshot(spark, os.path.join(out, "published"))

"""The command-line entry writes a job's result."""

from __future__ import annotations

import os
import tempfile

from arenastat.__main__ import job_names, main


def test_cli_writes_result(spark, small):
    assert "gold_champion_stats" in job_names() and "stream_landing" in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="arenastat-cli-"), "meta")
    assert main(["gold_meta", small, "--out", out]) == 0
    assert spark.read.parquet(out).collect()[0]["key"] == "ddragon_version"

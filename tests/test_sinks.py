"""Micro-batch output is committed once; replays and stray attempts never
show twice."""

from __future__ import annotations

import tempfile

from arenastat.streaming import sinks


def test_commit_once_and_ignore_uncommitted(spark):
    out = tempfile.mkdtemp(prefix="arenastat-sinks-")
    rows = spark.createDataFrame([(1,), (2,)], "x bigint")
    first = sinks.new_attempt()
    sinks.write(rows, out, "t", 0, first)
    sinks.commit(spark, out, 0, first)
    assert sinks.is_committed(spark, out, 0)
    # a second attempt of the same batch (a replay that did not check) loses the commit race
    second = sinks.new_attempt()
    sinks.write(rows, out, "t", 0, second)
    sinks.commit(spark, out, 0, second)
    # an attempt of batch 1 that crashed before committing
    sinks.write(rows, out, "t", 1, sinks.new_attempt())
    got = sinks.read_committed(spark, out, "t", "x bigint")
    assert sorted((r.x, r.batch_id) for r in got.collect()) == [(1, 0), (2, 0)]
    assert sinks.read_committed(spark, out, "t", "x bigint", before=0).count() == 0

"""Streams consumed in several micro-batches, with a stop and restart in
between, end with the same rows as the batch jobs over the whole input."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from arenastat import jobs
from arenastat.streaming import cohort, landing, pending
from tests.helpers import rows_of_spark

STREAMED = ("match_docs", "timeline_docs", "payloads", "fetched_responses", "payload_observations")
STATIC = ("champion_cache", "meta_entries", "fetch_runs", "fetch_errors", "rebuild_runs")
PARTS = 3


def _split(src: str, dst: str, name: str, upto: int) -> None:
    """Write parts 0..upto-1 of table ``name`` as files of a folder table."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    out = os.path.join(dst, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    n = table.num_rows
    for i in range(upto):
        target = os.path.join(out, f"part-{i}.parquet")
        if not os.path.exists(target):
            lo, hi = i * n // PARTS, (i + 1) * n // PARTS
            pq.write_table(table.slice(lo, hi - lo), target)


@pytest.fixture(scope="module")
def staged(medium):
    """A landing folder whose streamed tables arrive in two steps."""
    root = tempfile.mkdtemp(prefix="arenastat-stream-")
    for name in STATIC:
        shutil.copy(os.path.join(medium, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    for name in STREAMED:
        _split(medium, root, name, 1)
    return root


def _run_in_two_steps(start, spark, medium, staged, tag, streamed=STREAMED):
    out = os.path.join(staged, f"_{tag}_out")
    ckpt = os.path.join(staged, f"_{tag}_ckpt")
    start(spark, staged, out, ckpt, max_files_per_trigger=1).awaitTermination()
    for name in streamed:
        _split(medium, staged, name, PARTS)
    start(spark, staged, out, ckpt, max_files_per_trigger=1).awaitTermination()
    return out


def test_stream_cohort_counts_match_batch(spark, medium, staged):
    out = _run_in_two_steps(cohort.start_cohort_stream, spark, medium, staged, "cohort")
    got = cohort.cohort_counts(spark, out)
    want = jobs.gold_champion_stats(spark, medium)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_stream_pending_join_matches_batch(spark, medium, staged):
    out = _run_in_two_steps(pending.start_pending_stream, spark, medium, staged, "pending")
    got = pending.released_timelines(spark, out)
    cands = jobs.canonical_candidates(spark, medium)
    timelines = cands.filter("kind = 'timeline'")
    waiting = jobs.pending_timelines(spark, medium).select("input_id")
    matches = jobs.silver_matches(spark, medium).select("source", "match_id",
                                                        jobs.silver_matches(spark, medium)["input_id"]
                                                        .alias("match_input_id"))
    want = timelines.join(waiting, "input_id", "left_anti").join(matches, ["source", "match_id"]) \
        .select("source", "match_id", timelines["input_id"].alias("timeline_input_id"), "match_input_id")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_landing_matches_batch(spark, medium):
    """Responses arrive in parts; the landed payload table is complete."""
    staged = tempfile.mkdtemp(prefix="arenastat-stream-land-")
    for name in STATIC + ("payloads", "match_docs", "timeline_docs", "payload_observations"):
        shutil.copy(os.path.join(medium, f"{name}.parquet"), os.path.join(staged, f"{name}.parquet"))
    _split(medium, staged, "fetched_responses", 1)
    out = _run_in_two_steps(landing.start_landing_stream, spark, medium, staged, "landing",
                            streamed=("fetched_responses",))
    got = landing.landing_result(spark, staged, out)
    assert rows_of_spark(got) == rows_of_spark(jobs.land_responses(spark, medium))
    versions = spark.read.parquet(os.path.join(out, "versions"))
    new = jobs.land_responses(spark, medium).filter("is_new")
    assert versions.count() == new.count()
    assert versions.select("payload_id").distinct().count() == versions.count()
    obs = spark.read.parquet(os.path.join(out, "observations"))
    assert obs.count() == spark.read.parquet(os.path.join(medium, "fetched_responses.parquet")).count()
    ledger = spark.read.parquet(os.path.join(medium, "payload_observations.parquet"))
    assert obs.select("observation_id").distinct().count() == obs.count()
    assert obs.join(ledger, "observation_id").count() == 0


def test_stream_retracts_superseded_match_version(spark, small):
    """A match first landed as a keyed row, then re-fetched with a changed
    body that is observed later: the counters keep only the new version.
    Documents are made up for the test."""
    import pyarrow as pa

    from tests.landing_builder import match, write_folder

    schema_of = {n: pq.read_schema(os.path.join(small, f"{n}.parquet")) for n in ("match_docs", "payloads")}
    old = {"match_id": "EUW1_1", "json": match("EUW1_1", list(range(1, 11))), "source": "riot",
           "fetched_at": "2026-03-01T10:00:00Z"}
    root = write_folder(tempfile.mkdtemp(prefix="arenastat-retract-"), small, {"match_docs": [old]},
                        as_folders=("match_docs", "payloads", "timeline_docs"))
    out, ckpt = os.path.join(root, "_out"), os.path.join(root, "_ckpt")
    cohort.start_cohort_stream(spark, root, out, ckpt, max_files_per_trigger=1).awaitTermination()
    first = {r.champion_id for r in cohort.cohort_counts(spark, out).collect()}
    assert first == set(range(1, 11))
    new = pa.Table.from_pylist([{
        "payload_id": 7, "fetch_run_id": None, "source": "riot-api", "dataset": "match-v5.match",
        "routing_value": "europe", "natural_key": "EUW1_1", "request_url": "u", "request_params": "{}",
        "response_json": match("EUW1_1", [11] + list(range(2, 11))), "content_sha256": "x",
        "fetched_at": "2026-03-02T10:00:00Z"}], schema=schema_of["payloads"])
    pq.write_table(new, os.path.join(root, "payloads.parquet", "part-1.parquet"))
    cohort.start_cohort_stream(spark, root, out, ckpt, max_files_per_trigger=1).awaitTermination()
    after = {r.champion_id: r.games for r in cohort.cohort_counts(spark, out).collect()}
    assert set(after) == {11} | set(range(2, 11)) and sum(after.values()) == 10


def test_late_observations_change_the_winner(spark, small):
    """Two payloads hold versions of one match.  Until it is observed, a payload
    counts from its response; observations then put it back or forward.
    Documents are made up for the test."""
    import pyarrow as pa

    from tests.landing_builder import match, write_folder

    def body(champion):
        return match("EUW1_1", [champion] + list(range(2, 11)))

    def payload(payload_id, champion, fetched_at):
        return {"payload_id": payload_id, "fetch_run_id": None, "source": "riot-api", "dataset": "match-v5.match",
                "routing_value": "europe", "natural_key": "EUW1_1", "request_url": "u", "request_params": "{}",
                "response_json": body(champion), "content_sha256": str(payload_id), "fetched_at": fetched_at}

    def observe(root, part, payload_id, observed_at):
        schema = pq.read_schema(os.path.join(small, "payload_observations.parquet"))
        row = {"observation_id": part, "payload_id": payload_id, "fetch_run_id": None, "observed_at": observed_at,
               "origin": "fetch"}
        pq.write_table(pa.Table.from_pylist([row], schema=schema),
                       os.path.join(root, "payload_observations.parquet", f"late-{part}.parquet"))

    root = write_folder(tempfile.mkdtemp(prefix="arenastat-late-"), small, {
        "payloads": [payload(1, 21, "2026-03-09T00:00:00Z"), payload(2, 22, "2026-03-05T00:00:00Z")]},
        as_folders=("match_docs", "payloads", "timeline_docs", "payload_observations"))
    out, ckpt = os.path.join(root, "_out"), os.path.join(root, "_ckpt")

    def first_champion():
        cohort.start_cohort_stream(spark, root, out, ckpt).awaitTermination()
        champions = {r.champion_id for r in cohort.cohort_counts(spark, out).collect()}
        assert champions == {r.champion_id for r in jobs.gold_champion_stats(spark, root).collect()}
        return champions - set(range(2, 11))

    assert first_champion() == {21}
    observe(root, 1, 1, "2026-03-01T00:00:00Z")
    assert first_champion() == {22}
    observe(root, 2, 1, "2026-03-07T00:00:00Z")
    assert first_champion() == {21}

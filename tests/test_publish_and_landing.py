"""Publication commits by manifest and refuses bad input; landing is
idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest

from arenastat.plans import publish
from arenastat.plans.lake import open_lake
from arenastat.sources import landing


@pytest.fixture(scope="module")
def gold_tables(spark, small):
    lake = open_lake(spark, small)
    return {n: lake.served(n) for n in lake.GOLD_TABLES}


def test_publish_and_read_back(spark, gold_tables):
    root = tempfile.mkdtemp(prefix="arenastat-pub-")
    counts = {r.table_name: r.row_count for r in publish.publish_snapshot(gold_tables, "run_1", root).collect()}
    assert set(counts) == set(publish.SERVING_TABLES)
    assert counts["meta"] == gold_tables["gold_meta"].count() + 3
    snap = publish.last_good_snapshot(spark, root).tables
    assert list(snap["champions"].columns) == ["champion_id", "key", "name", "title", "tags"]
    manifest = publish.current_manifest(spark, root)
    assert manifest["run_id"] == "run_1"
    with pytest.raises(publish.PublicationError):
        publish.publish_snapshot(gold_tables, "run_1", root)
    with pytest.raises(publish.PublicationError):
        publish.publish_snapshot(gold_tables, "bad id!", root)
    publish.publish_snapshot(gold_tables, "run_2", root)
    assert publish.current_manifest(spark, root)["previous"] == "run_1"


def test_publish_refuses_duplicate_keys_and_keeps_current(spark, gold_tables):
    root = tempfile.mkdtemp(prefix="arenastat-pub-")
    publish.publish_snapshot(gold_tables, "good", root)
    broken = dict(gold_tables)
    broken["gold_meta"] = gold_tables["gold_meta"].unionByName(gold_tables["gold_meta"])
    with pytest.raises(publish.PublicationError):
        publish.publish_snapshot(broken, "broken", root)
    assert publish.current_manifest(spark, root)["run_id"] == "good"


def test_landing_twice_adds_nothing(spark, small):
    lake = open_lake(spark, small)
    responses, payloads, obs = lake.table("fetched_responses"), lake.table("payloads"), lake.table("payload_observations")
    out = tempfile.mkdtemp(prefix="arenastat-land-")
    first = landing.write_landing(responses, payloads, obs, out)
    assert first["observations"] == responses.count()
    landed = spark.read.parquet(os.path.join(out, "payloads"))
    all_payloads = payloads.unionByName(landed.select(*payloads.columns))
    assert landing.new_payload_versions(responses, all_payloads).count() == 0
    assert landed.select("payload_id").distinct().count() == landed.count()
    assert landed.join(payloads, "payload_id").count() == 0


def test_backfill_is_idempotent(spark, small):
    lake = open_lake(spark, small)
    payloads, obs = lake.table("payloads"), lake.table("payload_observations")
    added = landing.backfill_with_ids(payloads, obs)
    after = obs.unionByName(added.select(*obs.columns))
    assert landing.backfill_observations(payloads, after).count() == 0
    assert after.select("observation_id").distinct().count() == after.count()


def test_landing_batches_commit_together(spark, small):
    lake = open_lake(spark, small)
    responses, payloads, obs = lake.table("fetched_responses"), lake.table("payloads"), lake.table("payload_observations")
    out = tempfile.mkdtemp(prefix="arenastat-land-")
    landing.write_landing(responses, payloads, obs, out)
    again = landing.write_landing(responses, payloads, obs, out)
    assert again["new_versions"] == 0
    assert landing.committed(spark, out, "payload_observations").count() == 2 * responses.count()


def test_backfill_writer_is_idempotent(spark, small):
    lake = open_lake(spark, small)
    out = tempfile.mkdtemp(prefix="arenastat-backfill-")
    first = landing.write_backfill(lake.table("payloads"), lake.table("payload_observations"), out)
    assert first == landing.backfill_observations(lake.table("payloads"), lake.table("payload_observations")).count()
    assert landing.write_backfill(lake.table("payloads"), lake.table("payload_observations"), out) == 0


def test_cache_writer_sets_version(spark, small):
    lake = open_lake(spark, small)
    out = tempfile.mkdtemp(prefix="arenastat-cache-")
    version = landing.write_champion_cache(lake.table("champion_cache"), lake.table("payloads"),
                                           lake.table("meta_entries"), out)
    meta = {r.key: r.value for r in spark.read.parquet(os.path.join(out, "meta_entries.parquet")).collect()}
    assert version is not None and meta["ddragon_version"] == version
    cache = spark.read.parquet(os.path.join(out, "champion_cache.parquet"))
    assert cache.select("champion_id").distinct().count() == cache.count()


def test_purge_and_migration_writers(spark, small):
    lake = open_lake(spark, small)
    docs = lake.table("match_docs")
    out = tempfile.mkdtemp(prefix="arenastat-purge-")
    removed = landing.write_purge(docs, out)
    kept = spark.read.parquet(os.path.join(out, "match_docs.parquet"))
    assert removed + kept.count() == docs.count() and kept.filter("source = 'demo'").count() == 0
    out2 = tempfile.mkdtemp(prefix="arenastat-migrate-")
    added = landing.write_migration(docs, lake.table("payloads"), out2)
    merged = spark.read.parquet(os.path.join(out2, "match_docs.parquet"))
    assert merged.count() == docs.count() + added
    assert merged.join(docs, ["match_id", "json", "source", "fetched_at"], "left_semi").count() == docs.count()


def test_release_removes_only_own_tables(spark, small):
    from arenastat.plans.lake import close_lakes
    from arenastat.session import materialize

    keep = tempfile.mkdtemp(prefix="arenastat-keep-")
    df = materialize(spark.range(3), "probe")
    path = df.inputFiles()[0].split("/part-")[0].replace("file:", "")
    assert os.path.isdir(path)
    close_lakes(spark)
    assert not os.path.exists(path) and os.path.isdir(keep)
    assert open_lake(spark, small).gold_meta.count() == 1  # lakes reopen on demand


def test_landing_jobs_commit_once(spark, small):
    from arenastat import jobs

    out = tempfile.mkdtemp(prefix="arenastat-jobs-")
    first = jobs.land_responses(spark, small, out_dir=out)
    assert first.filter("is_new").count() == landing.committed(spark, out, "payloads").count() > 0
    assert jobs.land_responses(spark, small, out_dir=out).filter("is_new").count() == 0
    assert jobs.backfill_observations(spark, small, out_dir=out).count() > 0
    assert jobs.backfill_observations(spark, small, out_dir=out).count() == 0
    for job in (jobs.migrate_insert_ignore, jobs.upsert_champion_cache, jobs.purge_cohort):
        kept = job(spark, small, out_dir=tempfile.mkdtemp(prefix="arenastat-jobs-"))
        assert kept.count() == job(spark, small).count()

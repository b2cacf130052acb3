"""Incremental rebuild: land a batch and rework only what it changes.

The typed documents and all silver and gold tables are kept in one folder as a
base and the updates made to it since.  An update holds the new rows of the
matches and timelines that it reworked and the keys of their earlier rows, which
no longer count.  Nothing is overwritten: an update's tables appear together when
its commit file is written, and a run that stops before that leaves no trace.

Gold counters are sums over matches, so an update takes off what the earlier
versions of its matches added and adds what the new ones do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans import gold, silver, staging, validate
from arenastat.plans.lake import ChangedLake, Lake, open_lake
from arenastat.session import materialize
from arenastat.sources import landing
from arenastat.sources.files import create_text_atomic, list_names, read_text

KEY = ["source", "match_id"]
DOCUMENTS = {"match": "match_documents", "timeline": "timeline_documents"}
TIMELINE_TABLES = ("timeline_frames", "participant_frames", "timeline_events", "typed_events", "event_links",
                   "event_participants")
MATCH_TABLES = tuple(n for n in Lake.SILVER_MODELS if n not in TIMELINE_TABLES)
#: Tables that only ever gain rows.
GROWING = ("player_records", *Lake.SNAPSHOTS)
#: Gold tables whose columns besides the key are sums over matches.
COUNTERS = tuple(n for n in Lake.GOLD_TABLES if hasattr(gold, n) and n not in ("gold_source_counts", "gold_meta"))
#: Small tables that are written whole: catalogs, references, distinct players.
WHOLE = tuple(n for n in validate.MODEL_KEYS if n not in (*MATCH_TABLES, *TIMELINE_TABLES, *GROWING, *COUNTERS))


class Tables:
    """The tables of all committed updates under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        names = [n for n in list_names(spark, f"{self.root}/updates") if n.endswith(".json")]
        self.updates = [json.loads(read_text(spark, f"{self.root}/updates/{n}")) for n in names]

    def _read(self, name: str, updates: list[dict]) -> DataFrame:
        paths = [f"{self.root}/tables/{name}/update={u['name']}" for u in updates if name in u["tables"]]
        return self.spark.read.option("basePath", f"{self.root}/tables/{name}").parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """A table as of the last update."""
        if name in (*WHOLE, *COUNTERS):
            return self._read(name, [u for u in self.updates if name in u["tables"]][-1:]).drop("update")
        rows = self._read(name, self.updates)
        if name in GROWING or len(self.updates) == 1:
            return rows.drop("update")
        kinds = ["match"] if name in (*MATCH_TABLES, "match_documents") else ["timeline"]
        kinds += ["match"] if name in TIMELINE_TABLES else []
        last = self._read("reworked", self.updates).where(F.col("kind").isin(kinds)).groupBy(*KEY).agg(
            F.max(F.col("update").cast("string")).alias("last"))
        return rows.join(last, KEY, "left").where("last IS NULL OR update >= last").select(
            *(c for c in rows.columns if c != "update"))

    def commit(self, tables: dict[str, DataFrame], landed: list[str]) -> None:
        """Write ``tables`` as the next update, which covers the batches ``landed``."""
        name = f"{len(self.updates) + 1:06d}-{uuid.uuid4().hex}"

        def write(table: str) -> None:
            tables[table].write.parquet(f"{self.root}/tables/{table}/update={name}")

        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(write, tables))
        update = {"name": name, "tables": sorted(tables), "landed": landed}
        create_text_atomic(self.spark, f"{self.root}/updates/{len(self.updates) + 1:06d}.json", json.dumps(update))
        self.updates.append(update)


def _candidates(lake: Lake, kind: str, ids: DataFrame) -> DataFrame:
    """The current documents of some matches, with bodies."""
    keyed, dataset = Lake.KINDS[kind]
    payloads = lake.table("payloads").where((F.col("dataset") == dataset) & (F.col("source") == "riot-api")).join(
        ids.select(F.col("match_id").alias("natural_key")), "natural_key", "left_semi")
    observations = lake.table("payload_observations").join(payloads.select("payload_id"), "payload_id", "left_semi")
    return staging.current_documents(lake.table(keyed).join(ids, KEY, "left_semi"), staging.payload_view(payloads, observations),
                                     kind, dataset)


def _valid(matches: DataFrame, timelines: DataFrame) -> DataFrame:
    """The documents that feed the silver tables: kind, key and body hash."""
    good = staging.valid_matches(matches)
    columns = ["kind", *KEY, "content_sha256"]
    return good.select(*columns).unionByName(staging.valid_timelines(timelines, good).select(*columns))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    both = before.withColumnRenamed("content_sha256", "old").join(
        after.withColumnRenamed("content_sha256", "new"), ["kind", *KEY], "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("replaced")
    return both.where("NOT old <=> new").select("kind", *KEY, change.alias("change"))


def _counted(name: str, stored: DataFrame, gone: DataFrame, new: DataFrame) -> DataFrame:
    """A gold table without what ``gone`` matches added and with what ``new`` ones add."""
    key = validate.MODEL_KEYS[name]
    sums = [c for c in stored.columns if c not in key]
    less = getattr(gold, name)(gone).select(*key, *((-F.col(c)).alias(c) for c in sums))
    total = stored.unionByName(less).unionByName(getattr(gold, name)(new)).groupBy(*key).agg(*(F.sum(c).alias(c) for c in sums))
    return total.where(F.col(sums[0]) > 0).select(*stored.columns)


def _base(lake: Lake, tables: Tables) -> None:
    """Write all tables once from the landed folder."""
    lake.stage()
    names = [*DOCUMENTS.values(), *GROWING, *MATCH_TABLES, *TIMELINE_TABLES, *WHOLE, *COUNTERS]
    model: Callable = lambda n: getattr(lake, n) if n in (*DOCUMENTS.values(), "player_records") else lake.model(n)
    nothing = lake.spark.createDataFrame([], "kind string, source string, match_id string")
    tables.commit({n: model(n) for n in names} | {"reworked": nothing}, [])


def refresh(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Land the responses of ``folder`` and bring the tables in ``out_dir`` up to date.

    Where ``out_dir`` has no tables yet, they are first built from the landed ones
    in ``folder``.  Returns the matches and timelines that changed: ``kind``,
    ``source``, ``match_id`` and ``change`` (added, removed or replaced).  Batches that
    an earlier run landed without getting to its end are covered as well.
    """
    lake, tables = open_lake(spark, folder), Tables(spark, out_dir)
    if not tables.updates:
        _base(lake, tables)
    landing.write_landing(lake.table("fetched_responses"), lake.table("payloads"), lake.table("payload_observations"), out_dir)
    covered = {b for u in tables.updates for b in u["landed"]}
    batches = [n[:-5] for n in list_names(spark, f"{out_dir}/_commits") if n.endswith(".json") and n[:-5] not in covered]
    landed = {n: landing.with_committed(lake.table(n), n, out_dir) for n in ("payloads", "payload_observations")}
    fresh = {n: spark.read.parquet(*(f"{out_dir}/{n}/batch={b}" for b in batches)) for n in landed}

    after = ChangedLake(spark, folder, landed, {})
    seen = landed["payloads"].join(fresh["payload_observations"].select("payload_id").distinct(), "payload_id", "left_semi")
    ids = materialize(seen.where(F.col("dataset").isin(*(d for _, d in Lake.KINDS.values())) & (F.col("source") == "riot-api"))
                      .select(F.lit("riot").alias("source"), F.col("natural_key").alias("match_id")).distinct(), "seen-ids")

    # A body never changes under its input id, so only winners with another input are parsed.
    old, new, now = {}, {}, {}
    for kind, name in DOCUMENTS.items():
        old[kind] = materialize(tables.read(name).join(ids, KEY, "left_semi"), f"old-{kind}")
        current = _candidates(after, kind, ids).join(old[kind].select(*KEY, "input_id"), [*KEY, "input_id"], "left_anti")
        parse = staging.parse_matches if kind == "match" else staging.parse_timelines
        new[kind] = materialize(parse(current), f"new-{kind}")
        now[kind] = new[kind].unionByName(old[kind].join(new[kind].select(*KEY), KEY, "left_anti"))
    changes = materialize(_changes(_valid(old["match"], old["timeline"]), _valid(now["match"], now["timeline"])), "changes")

    reworked = new["match"].select("kind", *KEY).unionByName(new["timeline"].select("kind", *KEY))
    matches = staging.valid_matches(new["match"])
    good = staging.valid_matches(now["match"])
    timelines = staging.valid_timelines(now["timeline"].join(reworked.select(*KEY), KEY, "left_semi"), good)
    update = {"reworked": reworked, **{DOCUMENTS[k]: new[k] for k in DOCUMENTS}}
    update |= {n: getattr(silver, n)(matches) for n in MATCH_TABLES}
    update |= {n: getattr(silver, n)(timelines) for n in TIMELINE_TABLES if n != "event_participants"}
    update["event_participants"] = silver.event_participants(timelines, good)

    gone = gold.eligible_matches(staging.valid_matches(old["match"].join(new["match"].select(*KEY), KEY, "left_semi")))
    added = gold.eligible_matches(matches)
    update |= {n: _counted(n, tables.read(n), gone, added) for n in COUNTERS}

    # Payloads that are new bring records; every new observation brings a snapshot of its payload's records.
    records = materialize(ChangedLake(spark, folder, {"payloads": fresh["payloads"].select(*lake.table("payloads").columns)}, {})
                          .player_records, "new-player-records")
    staged = {name: _with_update(tables.read(name), new[kind]) for kind, name in DOCUMENTS.items()}
    staged["player_records"] = tables.read("player_records").unionByName(records)
    late = ChangedLake(spark, folder, {**landed, "payload_observations": fresh["payload_observations"]}, staged)
    update |= {"player_records": records, **{n: late.snapshots(n) for n in Lake.SNAPSHOTS}}
    whole = ChangedLake(spark, folder, landed, staged)
    update |= {n: whole.model(n) for n in WHOLE}
    tables.commit(update, batches)
    return changes


def _with_update(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.join(new.select(*KEY), KEY, "left_anti").unionByName(new)

"""Publication: the serving tables as one immutable, versioned snapshot.

A snapshot is a folder of Parquet tables under ``<root>/snapshots/<run_id>``.
It becomes current when its manifest is committed as the next numbered file
of ``<root>/manifests/`` (written aside, then renamed onto a new name; no
file is ever overwritten or deleted).  Readers take the highest committed
manifest, so they see either the old or the new snapshot, never a mix, and
any failure before the commit leaves the previous snapshot current.  Files go through the Hadoop FileSystem of the
path, so the same code commits to local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.sources.files import create_text_atomic, exists, list_names, read_text

SCHEMA_VERSION = 1
RUN_ID = re.compile(r"[A-Za-z0-9_-]+")

#: Published table -> (gold table, ordered columns, key columns).
SERVING_TABLES: dict[str, tuple[str, tuple[str, ...], tuple[str, ...]]] = {
    "patch_totals": ("gold_patch_totals", ("source", "patch", "matches"), ("source", "patch")),
    "champion_stats": ("gold_champion_stats", ("source", "patch", "champion_id", "role", "games", "wins", "kills",
                                               "deaths", "assists", "gold", "damage", "cs"),
                       ("source", "patch", "champion_id", "role")),
    "champion_bans": ("gold_champion_bans", ("source", "patch", "champion_id", "bans"),
                      ("source", "patch", "champion_id")),
    "matchups": ("gold_matchups", ("source", "patch", "champion_id", "role", "opponent_id", "games", "wins"),
                 ("source", "patch", "champion_id", "role", "opponent_id")),
    "builds": ("gold_builds", ("source", "patch", "champion_id", "role", "items", "games", "wins"),
               ("source", "patch", "champion_id", "role", "items")),
    "spell_sets": ("gold_spell_sets", ("source", "patch", "champion_id", "role", "spells", "games", "wins"),
                   ("source", "patch", "champion_id", "role", "spells")),
    "rune_sets": ("gold_rune_sets", ("source", "patch", "champion_id", "role", "keystone", "sub_style", "games",
                                     "wins"), ("source", "patch", "champion_id", "role", "keystone", "sub_style")),
    "champions": ("gold_display_catalog", ("champion_id", "key", "name", "title", "tags"), ("champion_id",)),
    "source_counts": ("gold_source_counts", ("source", "raw_matches"), ("source",)),
    "rune_catalog": ("gold_latest_catalog", ("version", "locale", "styles"), ("version", "locale")),
    "meta": ("gold_meta", ("key", "value"), ("key",)),
}


class PublicationError(RuntimeError):
    """The snapshot was refused; the previous one stays current."""


def _key_violations(df: DataFrame, key: tuple[str, ...]) -> tuple[int, int]:
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    nulls = df.agg(F.count_if(any_null)).first()[0]
    dups = df.groupBy(*key).count().filter(F.col("count") > 1).count()
    return int(nulls), int(dups)


def publish_snapshot(tables: dict[str, DataFrame], run_id: str, root: str,
                     aggregated_at: str | None = None) -> DataFrame:
    """Write the eleven serving tables and switch the manifest to them.

    ``tables`` maps gold table names to DataFrames.  Refuses an invalid or
    already used run id and any null or duplicate serving key.  Returns one
    row per published table with its row count.
    """
    spark = next(iter(tables.values())).sparkSession
    if not run_id or not RUN_ID.fullmatch(run_id):
        raise PublicationError(f"invalid run id: {run_id!r}")
    snapshot = f"{root.rstrip('/')}/snapshots/{run_id}"
    if exists(spark, snapshot):
        raise PublicationError(f"snapshot already exists: {run_id}")
    aggregated_at = aggregated_at or datetime.now(timezone.utc).isoformat()
    prepared = {}
    for name, (gold_name, columns, key) in SERVING_TABLES.items():
        df = tables[gold_name].select(*columns)
        if name == "meta":
            extra = spark.createDataFrame([("schema_version", str(SCHEMA_VERSION)), ("run_id", run_id),
                                           ("aggregated_at", aggregated_at)], "key string, value string")
            df = df.unionByName(extra)
        nulls, dups = _key_violations(df, key)
        if nulls or dups:
            raise PublicationError(f"{name}: {nulls} null keys, {dups} duplicate keys")
        prepared[name] = df
    counts = {}
    for name, df in prepared.items():
        df.write.mode("errorifexists").parquet(f"{snapshot}/{name}")
        counts[name] = spark.read.parquet(f"{snapshot}/{name}").count()
    previous_name = latest_manifest_name(spark, root)
    previous = read_text(spark, f"{root.rstrip('/')}/manifests/{previous_name}") if previous_name else None
    sequence = int(previous_name.split(".")[0]) + 1 if previous_name else 1
    manifest_path = f"{root.rstrip('/')}/manifests/{sequence:012d}.json"
    manifest = {
        "schema_version": SCHEMA_VERSION, "run_id": run_id, "path": snapshot, "aggregated_at": aggregated_at,
        "tables": {name: {"columns": list(SERVING_TABLES[name][1]), "rows": counts[name]} for name in SERVING_TABLES},
        "previous": json.loads(previous)["run_id"] if previous else None,
    }
    try:
        create_text_atomic(spark, manifest_path, json.dumps(manifest, indent=1))
    except OSError as exc:
        raise PublicationError(str(exc)) from exc
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def latest_manifest_name(spark: SparkSession, root: str) -> str | None:
    """File name of the highest committed manifest under ``root``."""
    names = [n for n in list_names(spark, f"{root.rstrip('/')}/manifests") if n.endswith(".json") and n[:-5].isdigit()]
    return max(names) if names else None


def current_manifest(spark: SparkSession, root: str) -> dict | None:
    name = latest_manifest_name(spark, root)
    return json.loads(read_text(spark, f"{root.rstrip('/')}/manifests/{name}")) if name else None


@dataclass(frozen=True)
class Snapshot:
    """A published snapshot that passed all checks, and why newer ones did not."""

    run_id: str
    tables: dict[str, DataFrame]
    refused: dict[str, str]


def _checked_tables(spark: SparkSession, manifest: dict) -> dict[str, DataFrame]:
    """The tables of a manifest; a ``PublicationError`` says what is wrong with them."""
    def need(holds: bool, problem: str) -> None:
        if not holds:
            raise PublicationError(problem)

    run_id = manifest.get("run_id", "")
    need(manifest.get("schema_version") == SCHEMA_VERSION, f"schema version is {manifest.get('schema_version')}")
    need(set(manifest.get("tables", {})) == set(SERVING_TABLES), "another set of tables")
    need(bool(RUN_ID.fullmatch(run_id)) and manifest.get("path", "").endswith(f"/snapshots/{run_id}"), f"run id is {run_id!r}")
    tables = {name: spark.read.parquet(f"{manifest['path']}/{name}") for name in SERVING_TABLES}
    for name, (_, columns, _) in SERVING_TABLES.items():
        need(tuple(tables[name].columns) == columns == tuple(manifest["tables"][name]["columns"]),
             f"{name} has the columns {', '.join(tables[name].columns)}")
    counts = reduce(DataFrame.union, [t.groupBy().agg(F.lit(n).alias("name"), F.count("*").alias("n")) for n, t in tables.items()])
    for name, n in counts.collect():
        need(n == manifest["tables"][name]["rows"], f"{name} has {n} rows")
    meta = dict(tables["meta"].where(F.col("key").isin("run_id", "schema_version")).collect())
    need(meta == {"run_id": run_id, "schema_version": str(SCHEMA_VERSION)}, "its settings name another run or schema")
    return tables


def last_good_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The newest published snapshot that can be read and is as it was published.

    Damaged ones are passed over.  Without any good one this is a
    ``PublicationError``, never an empty result.
    """
    refused = {}
    names = [n for n in list_names(spark, f"{root.rstrip('/')}/manifests") if n.endswith(".json") and n[:-5].isdigit()]
    for name in sorted(names, reverse=True):
        run_id = name
        try:
            manifest = json.loads(read_text(spark, f"{root.rstrip('/')}/manifests/{name}"))
            run_id = str(manifest.get("run_id", name))
            return Snapshot(run_id, _checked_tables(spark, manifest), refused)
        except (PublicationError, PySparkException, Py4JJavaError, ValueError, KeyError, AttributeError) as error:
            refused[run_id] = str(error).partition("\n")[0]
    raise PublicationError(f"no good snapshot under {root}: {refused or 'none was published'}")

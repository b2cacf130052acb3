"""Landing: content-hash versioning, the observation ledger and keyed-table
maintenance (insert-or-ignore, insert-or-replace, cohort purge).

The query functions return the result of a landing step as a DataFrame;
the ``write_*`` functions commit it to an output folder (never to the input
folder).  New ids are drawn above the current maximum with
``monotonically_increasing_id`` (unique, not dense) and the new rows are
written once before anything refers to them, so a retried task cannot hand
out two different ids for the same version.
"""

from __future__ import annotations

import json
import os
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.functions.times import parse_utc
from arenastat.operators.ranking import latest_per_key
from arenastat.session import materialize
from arenastat.sources.files import create_text_atomic, exists, list_names

VERSION_KEY = ["source", "dataset", "routing_value", "natural_key", "content_sha256"]


def with_content_hash(responses: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of the UTF-8 bytes of each body."""
    return responses.withColumn("content_sha256", F.sha2(F.col("response_json"), 256))


def landed_matches(payloads: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Landed version keys that occur in ``batch_keys``, each with its lowest
    payload id.

    A semi join with the (small) batch on the right: the landed table is
    scanned with its key columns only and probed against the batch keys,
    which adaptive execution broadcasts when they are small, so the landed
    table is never shuffled to version a batch."""
    found = payloads.select(*VERSION_KEY, "payload_id").join(batch_keys.select(*VERSION_KEY), VERSION_KEY, "left_semi")
    return found.groupBy(*VERSION_KEY).agg(F.min("payload_id").alias("payload_id"))


def land_responses(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per distinct version key of the batch: whether it is new,
    how many batch rows carry it, and the landed payload id if not new."""
    batch = with_content_hash(responses).groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("responses"))
    landed = landed_matches(payloads, batch).withColumnRenamed("payload_id", "existing_payload_id")
    return batch.join(landed, VERSION_KEY, "left").select(
        *VERSION_KEY, F.col("existing_payload_id").isNull().alias("is_new"), "responses", "existing_payload_id")


def _next_ids(df: DataFrame, existing_max: DataFrame, id_col: str) -> DataFrame:
    """Attach fresh ids above the current maximum (no global sort).  Only
    the maximum, one scalar, reaches the driver."""
    base = existing_max.agg(F.max("m")).first()[0] or 0
    return df.withColumn(id_col, F.lit(int(base) + 1) + F.monotonically_increasing_id())


def new_payload_versions(responses: DataFrame, payloads: DataFrame) -> DataFrame:
    """New versions of the batch, each once, with the first batch row's
    request fields, ready to append to the payload table."""
    hashed = with_content_hash(responses)
    keys = hashed.select(*VERSION_KEY).distinct()
    fresh = hashed.join(landed_matches(payloads, keys).select(*VERSION_KEY), VERSION_KEY, "left_anti")
    first = latest_per_key(fresh, VERSION_KEY, [parse_utc("fetched_at").asc_nulls_last(), F.col("request_url").asc(),
                                                F.col("request_params").asc(), F.col("fetch_run_id").asc_nulls_last()])
    rows = first.select("fetch_run_id", *VERSION_KEY[:4], "request_url", "request_params", "response_json",
                        "content_sha256", "fetched_at")
    return _next_ids(rows, payloads.select(F.col("payload_id").alias("m")), "payload_id")


def batch_observations(responses: DataFrame, all_payloads: DataFrame, observations: DataFrame) -> DataFrame:
    """One fetch observation per batch row (repeats included)."""
    hashed = with_content_hash(responses).select(*VERSION_KEY, "fetch_run_id", "fetched_at")
    ids = landed_matches(all_payloads, hashed.select(*VERSION_KEY).distinct())
    obs = hashed.join(ids, VERSION_KEY, "inner").select(
        "payload_id", "fetch_run_id", F.col("fetched_at").alias("observed_at"), F.lit("fetch").alias("origin"))
    return _next_ids(obs, observations.select(F.col("observation_id").alias("m")), "observation_id") \
        .select("observation_id", "payload_id", "fetch_run_id", "observed_at", "origin")


def _commit(spark, out_dir: str, batch: str, summary: dict) -> None:
    """Write the commit marker of a batch last: readers only see batches
    whose marker exists, so the tables of one batch appear together."""
    create_text_atomic(spark, os.path.join(out_dir, "_commits", f"{batch}.json"), json.dumps(summary))


def committed(spark, out_dir: str, table: str):
    """The committed batches of ``table`` under ``out_dir`` (or None)."""
    batches = [f[:-5] for f in list_names(spark, os.path.join(out_dir, "_commits")) if f.endswith(".json")]
    paths = [os.path.join(out_dir, table, f"batch={b}") for b in batches]
    paths = [p for p in paths if exists(spark, p)]
    return spark.read.parquet(*paths) if paths else None


def with_committed(table: DataFrame, name: str, out_dir: str) -> DataFrame:
    """``table`` and the rows that earlier batches committed to ``out_dir``."""
    earlier = committed(table.sparkSession, out_dir, name)
    return table if earlier is None else table.unionByName(earlier.select(*table.columns))


def write_landing(responses: DataFrame, payloads: DataFrame, observations: DataFrame, out_dir: str) -> dict:
    """Land a batch into ``out_dir``: its new payload versions and its
    observations are written as one batch of both tables, made visible
    together by the batch's commit marker (see ``committed``).  Versions that
    earlier batches committed there count as landed, so the same batch landed
    again adds observations but no payload."""
    import uuid

    spark = responses.sparkSession
    payloads = with_committed(payloads, "payloads", out_dir)
    observations = with_committed(observations, "payload_observations", out_dir)
    batch = uuid.uuid4().hex
    versions = materialize(new_payload_versions(responses, payloads), "landed-versions")
    all_payloads = payloads.select(*VERSION_KEY, "payload_id").unionByName(versions.select(*VERSION_KEY, "payload_id"))
    obs = batch_observations(responses, all_payloads, observations)
    versions.write.mode("errorifexists").parquet(os.path.join(out_dir, "payloads", f"batch={batch}"))
    obs.write.mode("errorifexists").parquet(os.path.join(out_dir, "payload_observations", f"batch={batch}"))
    summary = {"batch": batch, "new_versions": versions.count(),
               "observations": spark.read.parquet(os.path.join(out_dir, "payload_observations", f"batch={batch}")).count()}
    _commit(spark, out_dir, batch, summary)
    return summary


ERROR_KEY = ["fetch_run_id", "dataset", "natural_key", "error", "occurred_at"]


def unlogged_errors(failed: DataFrame, errors: DataFrame) -> DataFrame:
    """Failed requests that the error log lacks, each once, with fresh ids."""
    rows = failed.withColumnRenamed("failed_at", "occurred_at").select(*ERROR_KEY).distinct()
    same = reduce(and_, (rows[c].eqNullSafe(errors[c]) for c in ERROR_KEY))
    new = rows.join(errors, same, "left_anti")
    return _next_ids(new, errors.select(F.col("error_id").alias("m")), "error_id").select("error_id", *ERROR_KEY)


def close_runs(responses: DataFrame, failed: DataFrame, payloads: DataFrame, observations: DataFrame, runs: DataFrame,
               errors: DataFrame, out_dir: str) -> DataFrame:
    """Land a batch with its failed requests into ``out_dir`` and close its runs.

    Returns per run of the batch: ``run_id``, its ``responses``, the
    ``new_versions`` among them, its ``errors`` in the log, and its ``status``.
    Landed again, the batch adds no version and no error.
    """
    spark = responses.sparkSession
    versions = land_responses(responses, with_committed(payloads, "payloads", out_dir)).where("is_new").select(*VERSION_KEY)
    own = with_content_hash(responses).select("fetch_run_id", *VERSION_KEY).groupBy("fetch_run_id", *VERSION_KEY).agg(
        F.count("*").alias("n"))
    brought = own.join(versions.withColumn("new", F.lit(1)), VERSION_KEY, "left").groupBy("fetch_run_id").agg(
        F.sum("n").alias("responses"), F.count("new").alias("new_versions"))
    brought = materialize(brought, "brought")  # before landing makes them known

    write_landing(responses, payloads, observations, out_dir)
    log = with_committed(errors, "fetch_errors", out_dir)
    batch = uuid4().hex
    unlogged_errors(failed, log).write.parquet(os.path.join(out_dir, "fetch_errors", f"batch={batch}"))
    _commit(spark, out_dir, batch, {"batch": batch})

    logged = with_committed(errors, "fetch_errors", out_dir).groupBy("fetch_run_id").agg(F.count("*").alias("errors"))
    ids = responses.select("fetch_run_id").union(failed.select("fetch_run_id")).where("fetch_run_id IS NOT NULL").distinct()
    known = runs.select(F.col("run_id").alias("fetch_run_id"), F.col("status").alias("known"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    closed = ids.join(brought, "fetch_run_id", "left").join(logged, "fetch_run_id", "left").join(known, "fetch_run_id", "left").select(
        F.col("fetch_run_id").alias("run_id"), count("responses"), count("new_versions"), count("errors"),
        F.when(F.col("known") == "failed", "failed").when(F.coalesce("errors", F.lit(0)) == 0, "complete")
        .otherwise("partial").alias("status"))
    path = os.path.join(out_dir, "closed_runs", f"batch={batch}")
    closed.write.parquet(path)
    return spark.read.parquet(path)


def backfill_observations(payloads: DataFrame, observations: DataFrame) -> DataFrame:
    """A legacy observation for every payload that has none."""
    missing = payloads.join(observations.select("payload_id"), "payload_id", "left_anti")
    return missing.select("payload_id", "fetch_run_id", F.col("fetched_at").alias("observed_at"),
                          F.lit("legacy").alias("origin"))


def backfill_with_ids(payloads: DataFrame, observations: DataFrame) -> DataFrame:
    """The backfill rows with fresh observation ids, ready to append."""
    rows = backfill_observations(payloads, observations)
    return _next_ids(rows, observations.select(F.col("observation_id").alias("m")), "observation_id") \
        .select("observation_id", "payload_id", "fetch_run_id", "observed_at", "origin")


def migrate_insert_ignore(match_docs: DataFrame, payloads: DataFrame) -> DataFrame:
    """The keyed match table after merging API match payloads by match id;
    existing rows win, one payload per new id (the highest payload id)."""
    api = payloads.filter((F.col("dataset") == "match-v5.match") & (F.col("source") == "riot-api"))
    new = api.join(match_docs.select(F.col("match_id").alias("natural_key")), "natural_key", "left_anti")
    one = latest_per_key(new, ["natural_key"], [F.col("payload_id").desc()])
    added = one.select(F.col("natural_key").alias("match_id"), F.col("response_json").alias("json"),
                       F.lit("riot").alias("source"), "fetched_at")
    return match_docs.select("match_id", "json", "source", "fetched_at").unionByName(added)


def _version_parts(v):
    return F.transform(F.split(v, r"\."), lambda x: x.try_cast("bigint"))


def champion_summary_choice(payloads: DataFrame) -> DataFrame:
    """The newest English champion summary payload (at most one row)."""
    cands = payloads.filter((F.col("dataset") == "ddragon.champion-summary") & (F.col("source") == "ddragon")
                            & F.col("natural_key").endswith(":en_US"))
    return cands.orderBy(_version_parts(F.col("routing_value")).desc(), parse_utc("fetched_at").desc_nulls_last(),
                         F.col("payload_id").desc()).limit(1)


def upsert_champion_cache(cache: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replace cache rows by champion id from the newest English summary.

    Only the chosen payload is read.  Its ``$.data`` must be an object (else
    the cache is returned unchanged); each record whose ``key`` field is
    integer text gives a row, with ``tags`` kept as the record's own JSON
    list text (source order; ``[]`` when it is not a list)."""
    from arenastat.plans.catalog import data_members

    chosen = champion_summary_choice(payloads)
    records = chosen.select(F.explode(data_members(F.col("response_json"))).alias("data_key", "record")) \
        .withColumn("record", F.to_json("record"))

    def field(name: str):
        return F.get_json_object(F.col("record"), f"$.{name}")

    fresh = records.select(field("key").alias("_key"), "data_key", field("name").alias("name"),
                           field("title").alias("title"), field("tags").alias("tags")) \
        .filter(F.col("_key").rlike(r"^-?[0-9]+$")) \
        .select(F.col("_key").try_cast("bigint").alias("champion_id"), F.col("data_key").alias("key"), "name",
                F.coalesce(F.col("title"), F.lit("")).alias("title"),
                F.when(F.from_json(F.col("tags"), "array<string>").isNotNull(), F.col("tags"))
                .otherwise(F.lit("[]")).alias("tags")) \
        .filter(F.col("champion_id").isNotNull())
    fresh = latest_per_key(fresh, ["champion_id"], [F.col("key").asc()])
    kept = cache.join(fresh.select("champion_id"), "champion_id", "left_anti")
    return kept.select("champion_id", "key", "name", "title", "tags").unionByName(fresh)


def purge_cohort(match_docs: DataFrame, cohort: str = "demo") -> DataFrame:
    """The keyed match table without the rows of ``cohort`` (exact text)."""
    return match_docs.filter(~F.col("source").eqNullSafe(F.lit(cohort)))


def write_purge(match_docs: DataFrame, out_dir: str, cohort: str = "demo") -> int:
    """Rewrite the keyed match table without ``cohort`` into ``out_dir``;
    return the number of rows removed."""
    kept = purge_cohort(match_docs, cohort)
    kept.write.mode("errorifexists").parquet(os.path.join(out_dir, "match_docs.parquet"))
    return match_docs.filter(F.col("source").eqNullSafe(F.lit(cohort))).count()


def write_migration(match_docs: DataFrame, payloads: DataFrame, out_dir: str) -> int:
    """Write the merged keyed match table; return the number of rows added.
    Existing rows are copied unchanged."""
    merged = migrate_insert_ignore(match_docs, payloads)
    merged.write.mode("errorifexists").parquet(os.path.join(out_dir, "match_docs.parquet"))
    return merged.count() - match_docs.count()


def write_backfill(payloads: DataFrame, observations: DataFrame, out_dir: str) -> int:
    """Append legacy observations (fresh ids) for payloads without any, as a
    committed batch of the observation ledger; return the rows added.  A
    rerun over the ledger including earlier batches adds nothing."""
    import uuid

    spark = payloads.sparkSession
    ledger = with_committed(observations, "payload_observations", out_dir)
    batch = uuid.uuid4().hex
    rows = backfill_with_ids(payloads, ledger)
    path = os.path.join(out_dir, "payload_observations", f"batch={batch}")
    rows.write.mode("errorifexists").parquet(path)
    added = spark.read.parquet(path).count()
    _commit(spark, out_dir, batch, {"batch": batch, "legacy_observations": added})
    return added


def write_champion_cache(cache: DataFrame, payloads: DataFrame, meta: DataFrame, out_dir: str) -> str | None:
    """Write the refreshed champion cache and the settings with
    ``ddragon_version`` set to the chosen summary's version; return it."""
    chosen = champion_summary_choice(payloads).select("routing_value").first()
    version = chosen["routing_value"] if chosen else None
    upsert_champion_cache(cache, payloads).write.mode("errorifexists") \
        .parquet(os.path.join(out_dir, "champion_cache.parquet"))
    settings = meta
    if version is not None:
        setting = meta.sparkSession.createDataFrame([("ddragon_version", version)], "key string, value string")
        settings = meta.filter(F.col("key") != "ddragon_version").unionByName(setting)
    settings.write.mode("errorifexists").parquet(os.path.join(out_dir, "meta_entries.parquet"))
    return version


# Expected results in DuckDB SQL over the landing tables (used by the tests).
LAND_RESPONSES_SQL = """
SELECT b.source, b.dataset, b.routing_value, b.natural_key, b.content_sha256,
       p.payload_id IS NULL AS is_new, b.responses, p.payload_id AS existing_payload_id
FROM (SELECT source, dataset, routing_value, natural_key, sha256(response_json) AS content_sha256,
             count(*)::BIGINT AS responses
      FROM fetched_responses GROUP BY ALL) b
LEFT JOIN payloads p
       ON p.source = b.source AND p.dataset = b.dataset AND p.routing_value = b.routing_value
      AND p.natural_key = b.natural_key AND p.content_sha256 = b.content_sha256
"""

BACKFILL_OBSERVATIONS_SQL = """
SELECT p.payload_id, p.fetch_run_id, p.fetched_at AS observed_at, 'legacy' AS origin
FROM payloads p
WHERE NOT EXISTS (SELECT 1 FROM payload_observations o WHERE o.payload_id = p.payload_id)
"""

MIGRATE_INSERT_IGNORE_SQL = """
SELECT match_id, json, source, fetched_at FROM match_docs
UNION ALL
SELECT natural_key, response_json, 'riot', fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY natural_key ORDER BY payload_id DESC) AS rn
    FROM payloads
    WHERE dataset = 'match-v5.match' AND source = 'riot-api'
      AND natural_key NOT IN (SELECT match_id FROM match_docs)
) WHERE rn = 1
"""

PURGE_COHORT_SQL = """
SELECT match_id, json, source, fetched_at FROM match_docs WHERE source IS DISTINCT FROM 'demo'
"""

"""The full rebuild: captured inputs -> staged documents -> silver -> gold
-> validation -> gate -> publication, with a run record and a report.

Each stage writes its tables to the run folder once and later stages read
them back (lineage cut at every stage boundary, as materialised tables).
One run table is kept across rebuilds.  Each change commits a new version of
it: interrupted runs are marked failed, this run's row is added, and at its
end the row is completed, also when the rebuild stopped with an error.
"""

from __future__ import annotations

import json
import secrets
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans import validate
from arenastat.plans.lake import open_lake
from arenastat.plans.publish import RUN_ID, PublicationError, publish_snapshot
from arenastat.session import ensure_checkpoint_dir
from arenastat.sources import ledger


def new_run_id() -> str:
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"{now}-{secrets.token_hex(4)}"


def _run_row(spark: SparkSession, run_id: str, started: str, completed: str | None, status: str,
             snapshot: str | None, report: dict | None, error: str | None) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, started, completed, status, snapshot, json.dumps(report) if report else None, error)],
        "run_id string, started_at string, completed_at string, status string, snapshot_path string, "
        "report_json string, error string")


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], folder: str, workers: int = 8) -> dict:
    """Write independent tables concurrently (each is its own Spark job) and
    return them read back from the written files."""
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=workers) as pool:
        for done in [pool.submit(write, n) for n in tables]:
            done.result()
    return {n: spark.read.parquet(f"{folder}/{n}") for n in tables}


def _row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of many tables in one job (a union of global counts)."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("model"), "n")
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["model"]: r["n"] for r in union.collect()}


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or f"{ensure_checkpoint_dir(spark)}/rebuilds").rstrip("/")


def recorded_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The rebuilds recorded under ``out_dir`` and the earlier history that
    lies in ``folder``."""
    history = open_lake(spark, folder).table("rebuild_runs")
    stored = ledger.stored_runs(spark, f"{_root(spark, out_dir)}/rebuild_runs")
    return history if stored is None else stored.unionByName(history.join(stored, "run_id", "left_anti"))


def full_rebuild(spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Rebuild everything from ``folder`` into ``out_dir``; publish when
    the gate says validated.  Returns the report as (section, name, value).

    A ``run_id`` that is not valid or was used before is refused, and nothing is
    written then."""
    out_dir = _root(spark, out_dir)
    run_id = new_run_id() if run_id is None else run_id
    if not RUN_ID.fullmatch(run_id):
        raise ValueError(f"invalid run id: {run_id!r}")
    if not recorded_runs(spark, folder, out_dir).where(F.col("run_id") == run_id).isEmpty():
        raise ValueError(f"run id was used before: {run_id}")
    started = datetime.now(timezone.utc).isoformat()
    table = f"{out_dir}/rebuild_runs"
    earlier = ledger.store_runs(ledger.recover_runs(recorded_runs(spark, folder, out_dir)), table)

    def record(completed: str | None, status: str, snapshot: str | None, report: dict | None, error: str | None):
        row = _run_row(spark, run_id, started, completed, status, snapshot, report, error)
        ledger.store_runs(earlier.unionByName(row), table)

    record(None, "running", None, None, None)
    try:
        report, snapshot, error = _rebuild(spark, folder, out_dir, run_id)
    except Exception as exc:
        record(datetime.now(timezone.utc).isoformat(), "failed", None, None, f"{type(exc).__name__}: {exc}")
        raise
    record(datetime.now(timezone.utc).isoformat(), report["status"], snapshot, report, error)
    rows = [("run", "status", report["status"]), ("run", "run_id", run_id)]
    for section in ("issues", "stages_seconds", "rows", "inputs"):
        rows += [(section, name, str(value)) for name, value in sorted(report[section].items())]
    return spark.createDataFrame(rows, "section string, name string, value string")


def _rebuild(spark: SparkSession, folder: str, out_dir: str, run_id: str) -> tuple[dict, str | None, str | None]:
    """All stages of one rebuild: its report, the folder of the published
    snapshot and why publication was refused, if it was."""
    run_dir = f"{out_dir}/runs/{run_id}"
    stages: dict[str, float] = {}
    lake = open_lake(spark, folder)

    t = time.time()
    inputs = lake.transform_inputs.withColumn("transform_run_id", F.lit(run_id))
    inputs.write.mode("errorifexists").parquet(f"{run_dir}/transform_inputs")
    stages["input_capture"] = time.time() - t

    t = time.time()
    lake.stage()
    stages["load_and_parse"] = time.time() - t

    t = time.time()
    silver = [n for n in validate.MODEL_KEYS if not n.startswith("gold_")]
    written: dict[str, DataFrame] = _write_all(spark, {n: lake.model(n) for n in silver}, f"{run_dir}/silver")
    stages["silver"] = time.time() - t

    t = time.time()
    written.update(_write_all(spark, {n: lake.served(n) for n in lake.GOLD_TABLES}, f"{run_dir}/gold"))
    written["eligible_participants"] = lake.model("eligible_participants")
    stages["gold"] = time.time() - t

    t = time.time()

    def model(name: str) -> DataFrame:
        return written[name] if name in written else lake.model(name)

    issues = lake.quality_issues.withColumn("transform_run_id", F.lit(run_id))
    issues.write.mode("errorifexists").parquet(f"{run_dir}/quality_issues")
    issues = spark.read.parquet(f"{run_dir}/quality_issues")
    reconciled = validate.reconcile_counts(lake.valid_match_documents, lake.valid_timeline_documents, model,
                                           lake.eligible_matches)
    checks = validate.key_issues(validate.key_checks(model)).unionByName(validate.validate_orphans(model)) \
        .unionByName(validate.reconcile_issues(reconciled))
    gate = validate.quality_gate(issues, checks).first()
    stages["validation"] = time.time() - t

    t = time.time()
    status, snapshot, error = gate["status"], None, None
    if status == "validated":
        try:
            publish_snapshot({n: written[n] for n in lake.GOLD_TABLES}, run_id, f"{out_dir}/published")
            snapshot = f"{out_dir}/published/snapshots/{run_id}"
            status = "complete"
        except PublicationError as exc:
            status, error = "failed", str(exc)
    stages["publication"] = time.time() - t

    counts = _row_counts(written)
    inputs_by_table = {r["source_table"]: r["n"] for r in
                       spark.read.parquet(f"{run_dir}/transform_inputs").groupBy("source_table")
                       .agg(F.count(F.lit(1)).alias("n")).collect()}
    report = {"run_id": run_id, "status": status, "issues": {"error": gate["errors"], "pending": gate["pending"]},
              "stages_seconds": {k: round(v, 3) for k, v in stages.items()}, "rows": counts,
              "inputs": inputs_by_table}
    return report, snapshot, error

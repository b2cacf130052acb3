"""Append-only, exactly-once micro-batch output for ``foreachBatch`` sinks.

Each attempt of micro-batch ``n`` writes its tables under
``<out>/<table>/batch_id=<n>/attempt=<id>``; the batch becomes visible when
the marker ``<out>/_batches/<n>.json`` naming that attempt is created
atomically.  A batch replayed after a failure finds its marker and is
skipped; an attempt that never committed is ignored by readers.  Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.sources.files import create_text_atomic, exists


def is_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    return exists(spark, os.path.join(out_dir, "_batches", f"{batch_id}.json"))


def new_attempt() -> str:
    return uuid.uuid4().hex


def attempt_path(out_dir: str, table: str, batch_id: int, attempt: str) -> str:
    return os.path.join(out_dir, table, f"batch_id={batch_id}", f"attempt={attempt}")


def write(df: DataFrame, out_dir: str, table: str, batch_id: int, attempt: str) -> str:
    path = attempt_path(out_dir, table, batch_id, attempt)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(spark: SparkSession, out_dir: str, batch_id: int, attempt: str) -> None:
    """Make the attempt's tables visible; a concurrent commit of the same
    batch keeps the first one."""
    try:
        create_text_atomic(spark, os.path.join(out_dir, "_batches", f"{batch_id}.json"),
                           json.dumps({"batch_id": batch_id, "attempt": attempt}))
    except OSError:
        pass


def read_committed(spark: SparkSession, out_dir: str, table: str, schema: str,
                   before: int | None = None) -> DataFrame:
    """Rows of ``table`` from committed attempts (optionally of batches
    before ``before``), with their ``batch_id``."""
    folder, markers = os.path.join(out_dir, table), os.path.join(out_dir, "_batches")
    if not exists(spark, folder) or not exists(spark, markers):
        return spark.createDataFrame([], schema + ", batch_id int")
    committed = spark.read.schema("batch_id int, attempt string").option("pathGlobFilter", "*.json").json(markers)
    if before is not None:
        committed = committed.where(F.col("batch_id") < before)
    rows = spark.read.schema(schema + ", batch_id int, attempt string").parquet(folder)
    return rows.join(F.broadcast(committed), ["batch_id", "attempt"], "left_semi").drop("attempt")

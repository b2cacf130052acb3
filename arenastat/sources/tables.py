"""Raw landing tables, read as Parquet from one folder.

The landing store holds eleven tables: versioned response bodies
(``payloads``), the observation ledger (``payload_observations``), match and
timeline bodies keyed by match id (``match_docs``, ``timeline_docs``), ingest
runs and their errors, an incoming batch (``fetched_responses`` and
``failed_requests``),
the champion identity cache, key/value settings and the rebuild history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "payloads",
    "payload_observations",
    "match_docs",
    "timeline_docs",
    "fetch_runs",
    "fetch_errors",
    "fetched_responses",
    "failed_requests",
    "champion_cache",
    "meta_entries",
    "rebuild_runs",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))

"""Incremental cohort champion counters over a stream of match documents.

``applyInPandasWithState`` keeps, per (source, match_id), the candidates that
can still win and their cohort contributions.  When another candidate wins, the
operator emits the old contributions with sign -1 and the new ones with sign
+1, so a superseded match version is retracted.  These slim rows are appended to
a table through Spark's own file sink, which adds each micro-batch once.  The
counters are their signed sums; no document is read again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from arenastat.session import prefer_rocksdb_state, ship_package
from arenastat.streaming.documents import CONTRIBUTION, candidate_stream, with_contributions
from arenastat.streaming.sources import appended
from arenastat.streaming.state import Candidate, Candidates, whole

STATE = "matches string"
OUTPUT = "source string, sign int, contributions string"
COHORT = ["source", "patch", "champion_id", "role"]
MEASURES = ["kills", "deaths", "assists", "gold", "damage", "cs"]
SIGNED = ("source string, sign int, patch string, champion_id bigint, role string, won boolean, "
          + ", ".join(f"{m} bigint" for m in MEASURES))


def _update(key, frames, state):
    held = Candidates(state.get[0] if state.exists else None)
    before = held.winner
    for pdf in frames:
        for r in pdf.itertuples(index=False):
            held.add(Candidate(whole(r.observed_us), int(r.priority), int(r.payload_id), r.input_id, r.content),
                     bool(r.settled))
    state.update((held.text,))
    old, new = before.content if before else "[]", held.winner.content
    if old != new:
        yield pd.DataFrame([(key[0], -1, old), (key[0], 1, new)], columns=["source", "sign", "contributions"])


def start_cohort_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    ship_package(spark)
    prefer_rocksdb_state(spark)
    arrivals = candidate_stream(spark, folder, {"match": with_contributions}, max_files_per_trigger)
    changes = arrivals.groupBy("source", "match_id").applyInPandasWithState(
        _update, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    rows = changes.select("source", "sign", F.inline(F.from_json("contributions", CONTRIBUTION)))
    return (rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def cohort_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counters: the signed sums of all contributions."""
    sign = F.col("sign").cast("bigint")
    totals = appended(spark, out_dir, SIGNED).groupBy(*COHORT).agg(
        F.sum(sign).alias("games"), F.sum(sign * F.col("won").cast("int")).alias("wins"),
        *[F.try_sum(F.try_multiply(sign, F.col(m))).alias(m) for m in MEASURES])
    return totals.filter(F.col("games") != 0)

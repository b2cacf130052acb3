"""Release timelines as their matches arrive.

Match and timeline candidates of one (source, match_id) meet in one
``applyInPandasWithState`` group.  A timeline waits in its state until the
current match document is valid; a replaced match or timeline, or a late
observation that makes another document current, updates the result.  Every
change is appended to a table with its number within the key, through Spark's
own file sink, which adds each micro-batch once.  The last change counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from arenastat.session import prefer_rocksdb_state, ship_package
from arenastat.streaming.documents import candidate_stream, with_validity, without_content
from arenastat.streaming.sources import appended
from arenastat.streaming.state import Candidate, Candidates, whole

STATE = "matches string, timelines string, changes long"
CHANGE = ("source string, match_id string, change long, timeline_input_id string, match_input_id string, "
          "released boolean")


def _outcome(held: dict[str, Candidates]) -> tuple:
    match, timeline = held["match"].winner, held["timeline"].winner
    released = bool(match and timeline and match.content)
    return (timeline.input_id, match.input_id, True) if released else (None, None, False)


def _update(key, frames, state):
    matches, timelines, changes = tuple(state.get) if state.exists else (None, None, 0)
    held = {"match": Candidates(matches), "timeline": Candidates(timelines)}
    before = _outcome(held)
    for pdf in frames:
        for r in pdf.itertuples(index=False):
            held[r.kind].add(Candidate(whole(r.observed_us), int(r.priority), int(r.payload_id), r.input_id, r.content),
                             bool(r.settled))
    after = _outcome(held)
    changes += after != before
    state.update((held["match"].text, held["timeline"].text, changes))
    if after != before:
        yield pd.DataFrame([(*key, changes, *after)], columns=[c.split()[0] for c in CHANGE.split(", ")])


def start_pending_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    ship_package(spark)
    prefer_rocksdb_state(spark)
    arrivals = candidate_stream(spark, folder, {"match": with_validity, "timeline": without_content},
                                max_files_per_trigger)
    changes = arrivals.groupBy("source", "match_id").applyInPandasWithState(
        _update, CHANGE, STATE, "append", GroupStateTimeout.NoTimeout)
    return (changes.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def released_timelines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Released timelines with their matches, by the last change of each key."""
    last = appended(spark, out_dir, CHANGE).groupBy("source", "match_id").agg(
        F.max_by(F.struct("timeline_input_id", "match_input_id", "released"), "change").alias("last"))
    return last.where("last.released").select("source", "match_id", "last.timeline_input_id", "last.match_input_id")

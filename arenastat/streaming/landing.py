"""Continuous landing of incoming responses.

Each micro-batch is versioned by content hash against the payloads landed
before the stream began plus every version landed by earlier micro-batches,
then written as one committed micro-batch (``streaming.sinks``): a batch
replayed after a failure finds its commit and is skipped, so every version
lands once and every response is observed once.  Progress
lives in the stream checkpoint.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.sources.landing import VERSION_KEY, landed_matches, with_content_hash
from arenastat.streaming import sinks
from arenastat.streaming.sources import static_table, table_stream


KEY_SCHEMA = ", ".join(f"{k} string" for k in VERSION_KEY)
VERSION_SCHEMA = KEY_SCHEMA + ", payload_id bigint"
RESPONSE_SCHEMA = KEY_SCHEMA + ", responses bigint"
OBS_SCHEMA = "observation_id bigint, payload_id bigint, fetch_run_id bigint, observed_at string, origin string"


def land_batch(batch: DataFrame, batch_id: int, payloads: DataFrame, out_dir: str,
               ledger_max_id: int = 0) -> None:
    spark = batch.sparkSession
    if sinks.is_committed(spark, out_dir, batch_id):
        return  # replay of a batch that already landed
    attempt = sinks.new_attempt()
    hashed = with_content_hash(batch)
    earlier = sinks.read_committed(spark, out_dir, "versions", VERSION_SCHEMA, before=batch_id)
    known = payloads.select(*VERSION_KEY, "payload_id").unionByName(earlier.select(*VERSION_KEY, "payload_id"))
    counts = hashed.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("responses"))
    sinks.write(counts, out_dir, "responses", batch_id, attempt)
    fresh = counts.select(*VERSION_KEY).join(landed_matches(known, counts).select(*VERSION_KEY), VERSION_KEY,
                                             "left_anti")
    base = known.agg(F.max("payload_id")).first()[0] or 0
    versions = fresh.withColumn("payload_id", F.lit(int(base) + 1) + F.monotonically_increasing_id())
    vpath = sinks.write(versions, out_dir, "versions", batch_id, attempt)
    ids = landed_matches(known.unionByName(spark.read.parquet(vpath).select(*VERSION_KEY, "payload_id")), counts)
    earlier_obs = sinks.read_committed(spark, out_dir, "observations", OBS_SCHEMA, before=batch_id)
    obs_base = max(ledger_max_id, earlier_obs.agg(F.max("observation_id")).first()[0] or 0)
    obs = hashed.join(ids, VERSION_KEY, "inner").select(
        (F.lit(int(obs_base) + 1) + F.monotonically_increasing_id()).alias("observation_id"),
        "payload_id", "fetch_run_id", F.col("fetched_at").alias("observed_at"), F.lit("fetch").alias("origin"))
    sinks.write(obs, out_dir, "observations", batch_id, attempt)
    sinks.commit(spark, out_dir, batch_id, attempt)


def start_landing_stream(spark: SparkSession, folder: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    """Start the landing stream over ``fetched_responses`` of ``folder``."""
    payloads = static_table(spark, folder, "payloads")
    ledger_max = static_table(spark, folder, "payload_observations").agg(F.max("observation_id")).first()[0] or 0
    stream = table_stream(spark, folder, "fetched_responses", max_files_per_trigger)
    return (stream.writeStream.foreachBatch(lambda df, bid: land_batch(df, bid, payloads, out_dir, ledger_max))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def landing_result(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Per version key: new before the stream began?, responses seen."""
    payloads = static_table(spark, folder, "payloads")
    seen = sinks.read_committed(spark, out_dir, "responses", RESPONSE_SCHEMA).groupBy(*VERSION_KEY) \
        .agg(F.sum("responses").cast("bigint").alias("responses"))
    landed = payloads.select(*VERSION_KEY, F.col("payload_id").alias("existing_payload_id"))
    return seen.join(landed, VERSION_KEY, "left").select(
        *VERSION_KEY, F.col("existing_payload_id").isNull().alias("is_new"), "responses", "existing_payload_id")

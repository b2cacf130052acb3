"""Ingest planning over captured responses: ladder entries, player de-dup
and sampling, the capped fetch worklist, not-yet-landed ids and run status.

Listing bodies are read as VARIANT so that string elements can be told
apart from numbers and objects; the strict array/object frame check of
``typed_json`` decides which bodies count as parseable at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.times import SQL_PARSE_UTC, parse_utc
from arenastat.functions.typed_json import elements, members
from arenastat.operators.ranking import rank_within

MATCH_IDS = "match-v5.match-ids"
ENTRY_PAGES = ("league-v4.entries", "league-exp-v4.entries")
APEX = "league-v4.apex-league"


def listed_ids(payloads: DataFrame) -> DataFrame:
    """(payload_id, fetched_at, position, match_id) for every string element
    of match-id listing bodies that are exactly one JSON array."""
    return payloads.filter(F.col("dataset") == MATCH_IDS) \
        .select("payload_id", "fetched_at", F.posexplode(elements(F.col("response_json"))).alias("position", "e")) \
        .filter(F.schema_of_variant("e") == "STRING") \
        .select("payload_id", "fetched_at", "position", F.variant_get("e", "$", "string").alias("match_id"))


def incremental_new_ids(payloads: DataFrame, match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    ids = listed_ids(payloads).select("match_id").distinct()
    out = None
    for target, keyed, dataset in (("match", match_docs, "match-v5.match"),
                                   ("timeline", timeline_docs, "match-v5.timeline")):
        landed = keyed.select("match_id").union(
            payloads.filter(F.col("dataset") == dataset).select(F.col("natural_key").alias("match_id")))
        part = ids.join(landed, "match_id", "left_anti").select("match_id", F.lit(target).alias("target"))
        out = part if out is None else out.unionByName(part)
    return out


def retry_worklist(errors: DataFrame, requests: DataFrame, responses: DataFrame, payloads: DataFrame,
                   observations: DataFrame, match_docs: DataFrame, timeline_docs: DataFrame) -> DataFrame:
    """Failed requests that nothing has answered since.

    A match or timeline is settled once it is landed or fetched, at any time;
    anything else needs a response later than its last failure.  ``errors`` and
    ``requests`` may record the same failure, which then counts once.
    """
    key = ["dataset", "natural_key"]

    def failures(table: DataFrame, time: str) -> DataFrame:
        return table.where("natural_key <> ''").select("fetch_run_id", *key, "error", F.col(time).alias("time"))

    last = F.struct(parse_utc("time").alias("at"), "error")
    failed = failures(errors, "occurred_at").union(failures(requests, "failed_at")).distinct().groupBy(*key).agg(
        F.count("*").alias("failures"), F.max(last).alias("last"))
    # Only responses to failed requests go on, so that the rest of the work follows the failures.
    answers = payloads.select("payload_id", *key, "fetched_at").join(failed.select(*key), key, "left_semi")
    seen = observations.join(answers.select("payload_id", *key), "payload_id").select(*key, F.col("observed_at").alias("time"))
    landed = answers.select(*key, F.col("fetched_at").alias("time")).union(seen).union(
        responses.select(*key, F.col("fetched_at").alias("time"))).withColumn("at", parse_utc("time"))
    for docs, dataset in ((match_docs, "match-v5.match"), (timeline_docs, "match-v5.timeline")):
        landed = landed.unionByName(docs.select(F.lit(dataset).alias("dataset"), F.col("match_id").alias("natural_key")),
                                    allowMissingColumns=True)
    answered = landed.groupBy(*key).agg(F.max("at").alias("answered_at"), F.lit(True).alias("answered"))
    later = F.col("answered_at").isNotNull() & (F.col("last.at").isNull() | (F.col("answered_at") > F.col("last.at")))
    documents = F.col("dataset").isin("match-v5.match", "match-v5.timeline")
    closed = F.coalesce(F.when(documents, F.col("answered")).otherwise(later), F.lit(False))
    return failed.join(answered, key, "left").where(~closed).select(
        *key, "failures", F.col("last.at").alias("last_failed_at"), F.col("last.error").alias("last_error"))


def distinct_first_seen_cap(payloads: DataFrame, max_matches: int = 500) -> DataFrame:
    """Distinct listed ids in first-seen order (listings by fetched_at,
    unknown times last, then payload id; ids in array order), capped."""
    ids = listed_ids(payloads)
    t = parse_utc("fetched_at")
    order = F.struct(t.isNull().alias("a"), t.alias("b"), F.col("payload_id").alias("c"), F.col("position").alias("d"))
    first = ids.groupBy("match_id").agg(F.min(order).alias("_first"))
    top = first.orderBy("_first").limit(max_matches)
    ranked = rank_within(top.withColumn("_all", F.lit(1)), ["_all"], [F.col("_first")], "first_seen_rank")
    return ranked.select("match_id", F.col("first_seen_rank").cast("int").alias("first_seen_rank"))


def ladder_entries(payloads: DataFrame) -> DataFrame:
    """Object entries of league pages and apex leagues, with position."""
    pages = payloads.filter(F.col("dataset").isin(*ENTRY_PAGES)) \
        .select("payload_id", "fetched_at", F.posexplode(elements(F.col("response_json"))).alias("entry_index", "e"))
    listed = F.try_variant_get(members(F.col("response_json"))["entries"], "$", "array<variant>")
    apex = payloads.filter(F.col("dataset") == APEX) \
        .select("payload_id", "fetched_at", F.posexplode(listed).alias("entry_index", "e"))
    return pages.unionByName(apex).filter(F.schema_of_variant("e").startswith("OBJECT"))


def _integral(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    d = F.try_variant_get(v, "$", "double")
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(numeric & (d == F.floor(d)), F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"))


def dedupe_last_wins(payloads: DataFrame) -> DataFrame:
    """One entry per puuid, the last seen one (pages by fetched_at with
    unknown times first, then payload id, then array position)."""
    e = ladder_entries(payloads).select(
        "payload_id", "entry_index", parse_utc("fetched_at").alias("t"),
        F.try_variant_get("e", "$.puuid", "string").alias("puuid"),
        _integral(F.try_variant_get("e", "$.leaguePoints", "variant")).alias("league_points"))
    e = e.filter(F.col("puuid").isNotNull() & (F.col("puuid") != ""))
    order = F.struct(F.col("t").isNotNull().alias("a"), F.col("t").alias("b"), F.col("payload_id").alias("c"),
                     F.col("entry_index").alias("d"))
    last = e.groupBy("puuid").agg(F.max_by(F.struct("payload_id", "entry_index", "league_points"), order).alias("w"))
    return last.select("puuid", "w.payload_id", F.col("w.entry_index").cast("int").alias("entry_index"),
                       "w.league_points")


def sample_entities(population: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of ``n`` distinct puuids: the ``n`` smallest
    seeded 64-bit hashes, a distributed top-k (no global sort)."""
    return population.select("puuid").distinct() \
        .orderBy(F.xxhash64(F.lit(seed), F.col("puuid")), F.col("puuid")).limit(n)


# Expected result in DuckDB SQL over the landing tables (used by the tests).
INCREMENTAL_NEW_IDS_SQL = """
WITH listed AS (
    SELECT DISTINCT e.value ->> '$' AS match_id
    FROM payloads p,
         json_each(CASE WHEN json_valid(p.response_json) AND json_type(p.response_json) = 'ARRAY'
                        THEN p.response_json ELSE '[]' END) e
    WHERE p.dataset = 'match-v5.match-ids' AND e.type = 'VARCHAR'
)
SELECT match_id, 'match' AS target FROM listed
WHERE match_id NOT IN (SELECT match_id FROM match_docs)
  AND match_id NOT IN (SELECT natural_key FROM payloads WHERE dataset = 'match-v5.match')
UNION ALL
SELECT match_id, 'timeline' FROM listed
WHERE match_id NOT IN (SELECT match_id FROM timeline_docs)
  AND match_id NOT IN (SELECT natural_key FROM payloads WHERE dataset = 'match-v5.timeline')
"""

DEDUPE_LAST_WINS_SQL = f"""
WITH entries AS (
    SELECT p.payload_id, {SQL_PARSE_UTC.format(t="p.fetched_at")} AS t, e.key::INTEGER AS entry_index, e.value AS v
    FROM payloads p,
         json_each(CASE
             WHEN NOT json_valid(p.response_json) THEN '[]'
             WHEN p.dataset = 'league-v4.apex-league' AND json_type(p.response_json) = 'OBJECT'
                  AND json_type(p.response_json, '$.entries') = 'ARRAY' THEN json_extract(p.response_json, '$.entries')
             WHEN p.dataset IN ('league-v4.entries', 'league-exp-v4.entries')
                  AND json_type(p.response_json) = 'ARRAY' THEN p.response_json
             ELSE '[]' END) e
    WHERE p.dataset IN ('league-v4.entries', 'league-exp-v4.entries', 'league-v4.apex-league')
      AND e.type = 'OBJECT'
), keyed AS (
    SELECT *, v ->> 'puuid' AS puuid,
           row_number() OVER (PARTITION BY v ->> 'puuid'
                              ORDER BY t DESC NULLS LAST, payload_id DESC, entry_index DESC) AS rn
    FROM entries WHERE coalesce(v ->> 'puuid', '') <> ''
)
SELECT puuid, payload_id, entry_index,
       CASE WHEN json_type(v, '$.leaguePoints') IN ('BIGINT', 'UBIGINT') THEN (v ->> 'leaguePoints')::BIGINT
            WHEN json_type(v, '$.leaguePoints') = 'DOUBLE'
                 AND (v ->> 'leaguePoints')::DOUBLE = floor((v ->> 'leaguePoints')::DOUBLE)
            THEN (v ->> 'leaguePoints')::DOUBLE::BIGINT END AS league_points
FROM keyed WHERE rn = 1
"""

DISTINCT_FIRST_SEEN_CAP_SQL = f"""
WITH listed AS (
    SELECT p.payload_id, {SQL_PARSE_UTC.format(t="p.fetched_at")} AS t, e.key::INTEGER AS pos, e.value ->> '$' AS match_id
    FROM payloads p,
         json_each(CASE WHEN json_valid(p.response_json) AND json_type(p.response_json) = 'ARRAY'
                        THEN p.response_json ELSE '[]' END) e
    WHERE p.dataset = 'match-v5.match-ids' AND e.type = 'VARCHAR'
), first_seen AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY t ASC NULLS LAST, payload_id, pos) AS rn
    FROM listed
)
SELECT match_id, first_seen_rank FROM (
    SELECT match_id, row_number() OVER (ORDER BY t ASC NULLS LAST, payload_id, pos)::INTEGER AS first_seen_rank
    FROM first_seen WHERE rn = 1
) WHERE first_seen_rank <= 500
"""

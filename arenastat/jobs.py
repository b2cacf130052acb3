"""Job entry points: each takes ``(spark, folder)`` — a session and a folder
of landing tables — and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans import catalog, draft, form, gold, ingest, play, publish, rebuild, refresh, serve, staging, synergy, validate
from arenastat.plans.lake import open_lake
from arenastat.session import ensure_checkpoint_dir, materialize
from arenastat.sources import landing, ledger
from arenastat.sources.tables import read_table


# --- staging -----------------------------------------------------------------

def payload_latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload with its latest observation time, locale and version."""
    return open_lake(spark, folder).payload_latest_observation


def canonical_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The one current document per (kind, source, match_id)."""
    return open_lake(spark, folder).canonical_candidates


def strict_json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each current match and timeline document fits its shape."""
    lake = open_lake(spark, folder)
    return lake.match_documents.select("kind", "input_id", "valid").unionByName(
        lake.timeline_documents.select("kind", "input_id", "valid"))


def quarantine_documents(spark: SparkSession, folder: str) -> DataFrame:
    lake = open_lake(spark, folder)
    return staging.quarantine_documents(lake.match_documents, lake.timeline_documents)


def quarantine_matches(spark: SparkSession, folder: str) -> DataFrame:
    return staging.quarantine_matches(open_lake(spark, folder).match_documents)


def quarantine_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return staging.quarantine_timelines(open_lake(spark, folder).timeline_documents)


def pending_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return staging.pending_timelines(open_lake(spark, folder).pending_timeline_ids)


# --- silver --------------------------------------------------------------------

def _silver(name, doc):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return open_lake(spark, folder).silver(name)
    job.__name__ = name
    job.__doc__ = doc
    return job


silver_matches = _silver("silver_matches", "One typed row per valid current match: patch, times, duration in seconds.")
silver_teams = _silver("silver_teams", "One row per team of each valid match with its win flag.")
silver_participants = _silver("silver_participants", "One typed row per participant of each valid match, with the canonical role.")
silver_items_unpivot = _silver("silver_items_unpivot", "Inventory slots 0-6 per participant; 0 is an empty slot, absent fields give no row.")
silver_spells_unpivot = _silver("silver_spells_unpivot", "The two summoner spells per participant, always two rows.")
silver_rune_styles = _silver("silver_rune_styles", "Each rune style chosen by a participant, with position and designation.")
silver_runes = _silver("silver_runes", "Each rune selection inside each chosen style, addressed by both positions.")
silver_shards = _silver("silver_shards", "The stat shards per participant, missing ones dropped.")
silver_bans = _silver("silver_bans", "One row per ban of each team; non-positive champion ids mean no ban.")
silver_objectives = _silver("silver_objectives", "One row per objective entry of each team.")
timeline_frames = _silver("timeline_frames", "One row per frame of each valid timeline, by array position.")
participant_frames = _silver("participant_frames", "Per participant per frame: gold, experience, position, damage, stats.")
timeline_events = _silver("timeline_events", "One row per event of each frame, keyed by array positions, not time.")
typed_events = _silver("typed_events", "Item, skill and objective events with their family-specific fields.")
event_links = _silver("event_links", "Actor, killer, victim and each assistant of every event, ids as given.")


def event_participants(spark: SparkSession, folder: str) -> DataFrame:
    return open_lake(spark, folder).event_participants


# --- gold ------------------------------------------------------------------------

def eligible_participants(spark: SparkSession, folder: str) -> DataFrame:
    return gold.eligible_participants(open_lake(spark, folder).eligible_matches)


def gold_patch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_patch_totals(open_lake(spark, folder).eligible_matches)


def gold_champion_stats(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_champion_stats(open_lake(spark, folder).eligible_matches)


def gold_champion_bans(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_champion_bans(open_lake(spark, folder).eligible_matches)


def gold_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_matchups(open_lake(spark, folder).eligible_matches)


def gold_builds(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_builds(open_lake(spark, folder).eligible_matches)


def gold_spell_sets(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_spell_sets(open_lake(spark, folder).eligible_matches)


def gold_rune_sets(spark: SparkSession, folder: str) -> DataFrame:
    return gold.gold_rune_sets(open_lake(spark, folder).eligible_matches)


def approx_players_per_patch(spark: SparkSession, folder: str) -> DataFrame:
    return gold.approx_players_per_patch(open_lake(spark, folder).eligible_matches)


# --- catalogs --------------------------------------------------------------------

def _lake_attr(name, doc):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return getattr(open_lake(spark, folder), name)
    job.__name__ = name
    job.__doc__ = doc
    return job


champion_versions = _lake_attr("champion_versions", "One English-preferred champion record per static version.")
item_versions = _lake_attr("item_versions", "One English-preferred item record per static version.")
spell_versions = _lake_attr("spell_versions", "One English-preferred summoner spell record per static version.")
rune_versions = _lake_attr("rune_versions", "Rune styles and runes per static version with tree position.")
localizations_latest = _lake_attr("localizations_latest", "Latest localized texts per entity, version and locale.")
catalog_tags = _lake_attr("catalog_tags", "Distinct champion tags per static version.")
recipe_components = _lake_attr("recipe_components", "Distinct recipe components of each item per version.")
item_stats = _lake_attr("item_stats", "Distinct item stat values per static version.")
map_attributes = _lake_attr("map_attributes", "Distinct item availability per map per static version.")
static_versions = _lake_attr("static_versions", "Static versions retained in the versioned catalogs.")
version_resolution = _lake_attr("version_resolution", "Game version and platform -> newest same-patch static build.")
reference_with_placeholders = _lake_attr("reference_with_placeholders",
                                         "Queue and map names with placeholders for ids seen only in matches.")
identity_union = _lake_attr("identity_union", "Distinct positive ids of every referenced catalog entity.")
gold_display_catalog = _lake_attr("gold_display_catalog", "Display identity (key, name, title, tags) per champion.")
gold_latest_catalog = _lake_attr("gold_latest_catalog", "Rune tree per version and locale from the latest payload.")
gold_meta = _lake_attr("gold_meta", "Serving metadata: the static catalog version.")
players_union = _lake_attr("players_union", "Distinct players per source from matches and snapshots.")
transform_inputs = _lake_attr("transform_inputs", "Lineage row per input with content hash and effective time.")
quarantine_payload_shape = _lake_attr("quarantine_payload_shape",
                                      "Malformed or wrongly shaped payloads and inputs without a usable time.")
quarantine_records = _lake_attr("quarantine_records", "Static and player records failing their typed shape.")
quality_issues = _lake_attr("quality_issues", "Every quarantine finding of a rebuild.")


def _snapshot(name, doc):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return open_lake(spark, folder).snapshots(name)
    job.__name__ = name
    job.__doc__ = doc
    return job


account_snapshots = _snapshot("account_snapshots", "Game name and tag per account observation.")
summoner_snapshots = _snapshot("summoner_snapshots", "Summoner level, icon and ids per observation.")
rank_snapshots = _snapshot("rank_snapshots", "Ladder standing per player and queue per observation.")
mastery_snapshots = _snapshot("mastery_snapshots", "Champion mastery per player and champion per observation.")
challenge_snapshots = _snapshot("challenge_snapshots", "Challenge progress per player per observation.")


def gold_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keyed match counts per allowed source."""
    return open_lake(spark, folder).build_gold("gold_source_counts")


# --- serving -------------------------------------------------------------------------

def meta_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sources with eligible matches; the first is the default cohort."""
    return serve.meta_sources(open_lake(spark, folder).served("gold_patch_totals"))


def meta_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Patches per source in numeric-aware descending order."""
    return serve.meta_patches(open_lake(spark, folder).served("gold_patch_totals"))


def meta_summary(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """One-row snapshot summary for a cohort (default cohort when omitted)."""
    lake = open_lake(spark, folder)
    return serve.meta_summary(lake.served("gold_patch_totals"), lake.served("gold_display_catalog"),
                              lake.served("gold_source_counts"), lake.served("gold_meta"), source)


def champion_table(spark: SparkSession, folder: str, source: str | None = None,
                   patch: str | None = None) -> DataFrame:
    """The tier table; every cohort when none is given, and the latest patch
    of a source that is given alone."""
    lake = open_lake(spark, folder)
    if source is not None and patch is None:
        row = serve.resolve_cohort(lake.served("gold_patch_totals"), source).first()
        patch = row.patch if row and row.patch else ""
    return serve.champion_table(lake.served("gold_champion_stats"), lake.served("gold_patch_totals"),
                                lake.served("gold_champion_bans"), lake.served("gold_display_catalog"),
                                source, patch)


def champion_detail(spark: SparkSession, folder: str, source: str | None = None,
                    patch: str | None = None) -> DataFrame:
    """Every champion and role of a cohort with rates and KDA ratio; the
    default cohort where none is given."""
    lake = open_lake(spark, folder)
    totals = lake.served("gold_patch_totals")
    cohort = serve.resolve_cohort(totals, source, patch).select("source", "patch")
    stats = lake.served("gold_champion_stats").join(cohort, ["source", "patch"], "left_semi")
    return serve.champion_detail(stats, totals, lake.served("gold_champion_bans"))


def detail_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Opponents met at least three times, with win rates, per group."""
    return open_lake(spark, folder).detail_matchups


def top_builds_popular(spark: SparkSession, folder: str, pool: int = 40, k: int = 5) -> DataFrame:
    return serve.top_builds_popular(open_lake(spark, folder).served("gold_builds"), pool, k)


def top_builds_winrate(spark: SparkSession, folder: str, pool: int = 40, k: int = 5) -> DataFrame:
    return serve.top_builds_winrate(open_lake(spark, folder).served("gold_builds"), pool, k)


def top_spells(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return serve.top_spells(open_lake(spark, folder).served("gold_spell_sets"), k)


def top_runes(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return serve.top_runes(open_lake(spark, folder).served("gold_rune_sets"), k)


def find_entity(spark: SparkSession, folder: str, q: str | None = None) -> DataFrame:
    """The champion whose key or name equals ``q`` ignoring ASCII case
    (default: the lowest-id champion's key, upper-cased)."""
    return serve.find_entity(open_lake(spark, folder).served("gold_display_catalog"), q)


def search_entities(spark: SparkSession, folder: str, q: str = "a") -> DataFrame:
    """The search box: first ten champions whose name or key contains ``q``."""
    return serve.search_entities(open_lake(spark, folder).served("gold_display_catalog"), q)


def catalog_lookup(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """English rune catalog of a static version (default: published one)."""
    lake = open_lake(spark, folder)
    return serve.catalog_lookup(lake.served("gold_latest_catalog"), lake.served("gold_meta"), version)


def catalog_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Id -> name/icon lookup of the published rune catalog."""
    return open_lake(spark, folder).catalog_flatten


def resolve_cohort(spark: SparkSession, folder: str, source: str | None = None,
                   patch: str | None = None) -> DataFrame:
    return serve.resolve_cohort(open_lake(spark, folder).served("gold_patch_totals"), source, patch)


def filter_table(spark: SparkSession, folder: str, role: str = "ALL", q: str = "") -> DataFrame:
    return serve.filter_table(open_lake(spark, folder).champion_table, role, q)


def sort_table_kda(spark: SparkSession, folder: str) -> DataFrame:
    return serve.sort_table_kda(open_lake(spark, folder).champion_table)


def tier_list(spark: SparkSession, folder: str) -> DataFrame:
    return serve.tier_list(open_lake(spark, folder).champion_table)


def role_counts(spark: SparkSession, folder: str) -> DataFrame:
    return serve.role_counts(open_lake(spark, folder).champion_table)


def best_worst_matchups(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    return serve.best_worst_matchups(open_lake(spark, folder).detail_matchups, k)


def cohort_patch_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Games and win rate per champion and role on each cohort's latest
    patch against the previous one."""
    lake = open_lake(spark, folder)
    return serve.cohort_patch_trend(lake.served("gold_champion_stats"), lake.served("gold_patch_totals"))


def champion_role_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each champion's games by role, to flag off-role picks."""
    return serve.champion_role_share(open_lake(spark, folder).served("gold_champion_stats"))


def decorate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Spell pairs and rune choices of the top tables with display names."""
    lake = open_lake(spark, folder)
    return serve.decorate_names(serve.top_spells(lake.served("gold_spell_sets")),
                                serve.top_runes(lake.served("gold_rune_sets")),
                                lake.localizations_latest, lake.served("gold_meta"), lake.catalog_flatten)


# --- landing and ledgers ---------------------------------------------------------------

# These jobs return what a landing step gives; with ``out_dir`` they commit it there first.

def land_responses(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Version the incoming response batch against the landed payloads."""
    lake = open_lake(spark, folder)
    responses, payloads = lake.table("fetched_responses"), lake.table("payloads")
    if out_dir is None:
        return landing.land_responses(responses, payloads)
    result = materialize(
        landing.land_responses(responses, landing.with_committed(payloads, "payloads", out_dir)), "versions")
    landing.write_landing(responses, payloads, lake.table("payload_observations"), out_dir)
    return result


def backfill_observations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """A legacy observation for each payload that has none."""
    lake = open_lake(spark, folder)
    payloads, observations = lake.table("payloads"), lake.table("payload_observations")
    if out_dir is None:
        return landing.backfill_observations(payloads, observations)
    known = landing.with_committed(observations, "payload_observations", out_dir)
    result = materialize(landing.backfill_observations(payloads, known), "backfill")
    landing.write_backfill(payloads, observations, out_dir)
    return result


def migrate_insert_ignore(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The keyed match table after merging API match payloads by match id."""
    lake = open_lake(spark, folder)
    if out_dir is None:
        return landing.migrate_insert_ignore(lake.table("match_docs"), lake.table("payloads"))
    landing.write_migration(lake.table("match_docs"), lake.table("payloads"), out_dir)
    return read_table(spark, out_dir, "match_docs")


def upsert_champion_cache(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The champion cache refreshed from the newest English summary."""
    lake = open_lake(spark, folder)
    cache, payloads = lake.table("champion_cache"), lake.table("payloads")
    if out_dir is None:
        return landing.upsert_champion_cache(cache, payloads)
    landing.write_champion_cache(cache, payloads, lake.table("meta_entries"), out_dir)
    return read_table(spark, out_dir, "champion_cache")


def purge_cohort(spark: SparkSession, folder: str, cohort: str = "demo", out_dir: str | None = None) -> DataFrame:
    """The keyed match table without the demo cohort."""
    docs = open_lake(spark, folder).table("match_docs")
    if out_dir is None:
        return landing.purge_cohort(docs, cohort)
    landing.write_purge(docs, out_dir, cohort)
    return read_table(spark, out_dir, "match_docs")


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    lake = open_lake(spark, folder)
    return ledger.run_status(lake.table("fetch_runs"), lake.table("fetch_errors"))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    lake = open_lake(spark, folder)
    return ledger.status_counts(lake.table("match_docs"), lake.table("timeline_docs"), lake.table("payloads"),
                                lake.table("champion_cache"))


def recover_runs(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.recover_runs(open_lake(spark, folder).table("rebuild_runs"))


def retention_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.retention_candidates(open_lake(spark, folder).table("rebuild_runs"))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each static version adds, removes and changes."""
    lake = open_lake(spark, folder)
    return catalog.catalog_changes(*(lake.served(n) for n in (
        "champion_versions", "item_versions", "spell_versions", "rune_versions")), lake.static_records)


# --- ingest planning ------------------------------------------------------------------------

def incremental_new_ids(spark: SparkSession, folder: str) -> DataFrame:
    lake = open_lake(spark, folder)
    return ingest.incremental_new_ids(lake.table("payloads"), lake.table("match_docs"), lake.table("timeline_docs"))


def retry_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Failed requests that nothing has answered since."""
    return ingest.retry_worklist(*(read_table(spark, folder, n) for n in (
        "fetch_errors", "failed_requests", "fetched_responses", "payloads", "payload_observations", "match_docs",
        "timeline_docs")))


def dedupe_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.dedupe_last_wins(open_lake(spark, folder).table("payloads"))


def sample_entities(spark: SparkSession, folder: str, n: int = 50, seed: int = 0) -> DataFrame:
    return ingest.sample_entities(ingest.dedupe_last_wins(open_lake(spark, folder).table("payloads")), n, seed)


def distinct_first_seen_cap(spark: SparkSession, folder: str, max_matches: int = 500) -> DataFrame:
    return ingest.distinct_first_seen_cap(open_lake(spark, folder).table("payloads"), max_matches)


def ingest_run(spark: SparkSession, folder: str, players: int = 50, max_matches: int = 500,
               seed: int = 0) -> DataFrame:
    """The ingest plan over captured responses, as (step, n) counts: ladder
    entries, de-duplicated players, sampled players, capped worklist, ids not
    yet landed per target, new versions and observations of the response
    batch, and runs per derived status."""
    lake = open_lake(spark, folder)
    payloads = lake.table("payloads")
    people = ingest.dedupe_last_wins(payloads)

    def count(step: str, df: DataFrame) -> DataFrame:
        return df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(step).alias("step"), "n")

    landed = landing.land_responses(lake.table("fetched_responses"), payloads)
    new_ids = ingest.incremental_new_ids(payloads, lake.table("match_docs"), lake.table("timeline_docs"))
    status = ledger.run_status(lake.table("fetch_runs"), lake.table("fetch_errors"))
    parts = [
        count("ladder_entries", ingest.ladder_entries(payloads)),
        count("players", people),
        count("sampled_players", ingest.sample_entities(people, players, seed)),
        count("worklist", ingest.distinct_first_seen_cap(payloads, max_matches)),
        new_ids.groupBy(F.concat(F.lit("not_landed_"), F.col("target")).alias("step"))
        .agg(F.count(F.lit(1)).alias("n")),
        count("new_versions", landed.filter("is_new")),
        landed.groupBy().agg(F.sum("responses").alias("n")).select(F.lit("observations").alias("step"), "n"),
        status.groupBy(F.concat(F.lit("runs_"), F.col("derived_status")).alias("step"))
        .agg(F.count(F.lit(1)).alias("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("step", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


# --- validation, gate, publication, rebuild ---------------------------------------------------

def validate_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Models with rows whose key has a NULL column."""
    return validate.validate_null_keys(open_lake(spark, folder).stored)


def validate_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Models with key values held by more than one row."""
    return validate.validate_duplicate_keys(open_lake(spark, folder).stored)


def validate_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose composite reference has no parent row."""
    return validate.validate_orphans(open_lake(spark, folder).stored)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exploded rows against array lengths, gold totals against inputs."""
    lake = open_lake(spark, folder)
    return validate.reconcile_counts(lake.valid_match_documents, lake.valid_timeline_documents, lake.stored,
                                     lake.eligible_matches)


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a rebuild may publish: any error or pending issue blocks it."""
    lake = open_lake(spark, folder)
    checks = (validate.key_issues(validate.key_checks(lake.stored))
              .unionByName(validate.validate_orphans(lake.stored))
              .unionByName(validate.reconcile_issues(validate.reconcile_counts(
                  lake.valid_match_documents, lake.valid_timeline_documents, lake.stored, lake.eligible_matches))))
    return validate.quality_gate(lake.quality_issues, checks)


def publish_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Publish the serving tables when the gate says validated; returns the
    published tables with row counts (no rows when publication is blocked)."""
    lake = open_lake(spark, folder)
    gate = quality_gate(spark, folder).first()
    if gate["status"] != "validated":
        return spark.createDataFrame([], "table_name string, row_count bigint")
    root = out_dir or f"{ensure_checkpoint_dir(spark)}/published"
    return publish.publish_snapshot({n: lake.served(n) for n in lake.GOLD_TABLES}, run_id or rebuild.new_run_id(),
                                    root)


def full_rebuild(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild, validate and (when clean) publish; returns the run report."""
    return rebuild.full_rebuild(spark, folder, out_dir)


def rebuild_ledger(spark: SparkSession, folder: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run one more rebuild and return the run table with it.  The table lies in
    ``out_dir``, where the next rebuild goes on with it."""
    out_dir = out_dir or f"{ensure_checkpoint_dir(spark)}/ledger-{rebuild.new_run_id()}"
    rebuild.full_rebuild(spark, folder, out_dir, run_id)
    return rebuild.recorded_runs(spark, folder, out_dir)


def close_ingest_runs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the incoming batch and its failed requests; what each run brought."""
    names = ("fetched_responses", "failed_requests", "payloads", "payload_observations", "fetch_runs", "fetch_errors")
    return landing.close_runs(*(read_table(spark, folder, n) for n in names),
                              out_dir or f"{ensure_checkpoint_dir(spark)}/landed-{rebuild.new_run_id()}")


def served_champion_detail(spark: SparkSession, root: str) -> DataFrame:
    """Champion statistics of all cohorts from the last good snapshot under
    ``root`` alone, with its ``run_id``."""
    snapshot = publish.last_good_snapshot(spark, root)
    detail = serve.champion_detail(*(snapshot.tables[n] for n in ("champion_stats", "patch_totals", "champion_bans")))
    return detail.select(F.lit(snapshot.run_id).alias("run_id"), *detail.columns)


def incremental_rebuild(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Land the incoming batch, update all tables in ``out_dir`` where it changes
    them, and list the matches and timelines that changed."""
    return refresh.refresh(spark, folder, out_dir or f"{ensure_checkpoint_dir(spark)}/analytics-{rebuild.new_run_id()}")


def rebuild_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status, issue counts and stage times of every recorded rebuild."""
    return ledger.rebuild_history(read_table(spark, folder, "rebuild_runs"))


def rebuild_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recorded reports of the rebuilds: row counts per model, issues by
    severity, input counts and stage times of each run."""
    return ledger.run_reports(rebuild.recorded_runs(spark, folder, out_dir))


# --- players and drafts ------------------------------------------------------------------

def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """What each participant bought, in order, without purchases taken back."""
    lake = open_lake(spark, folder)
    return play.purchase_paths(lake.eligible_matches, lake.valid_timeline_documents)


def skill_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Results per champion, role and order of raised abilities."""
    lake = open_lake(spark, folder)
    return play.skill_orders(lake.eligible_matches, lake.valid_timeline_documents)


def lane_leads(spark: SparkSession, folder: str, minutes: tuple[int, ...] = (10, 15)) -> DataFrame:
    """Mean leads over the lane opponent at some minutes of the game."""
    lake = open_lake(spark, folder)
    return play.lane_leads(lake.eligible_matches, lake.valid_timeline_documents, minutes)


def champion_rank_stats(spark: SparkSession, folder: str, max_age_days: int = 30) -> DataFrame:
    """Results per champion, role and the players' tier when the match began."""
    lake = open_lake(spark, folder)
    return form.champion_rank_stats(lake.eligible_matches, lake.snapshots("rank_snapshots"), max_age_days)


def player_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Players' figures per role and patch beside benchmarks and their last patch."""
    return form.player_progress(open_lake(spark, folder).eligible_matches)


def champion_duos(spark: SparkSession, folder: str) -> DataFrame:
    """Results of every pair of teammates beside each champion's own."""
    lake = open_lake(spark, folder)
    return synergy.champion_duos(lake.eligible_matches, lake.served("gold_champion_stats"))


def item_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rates with and without each item among alike players."""
    lake = open_lake(spark, folder)
    return synergy.item_win_rates(lake.eligible_matches, lake.snapshots("rank_snapshots"))


def draft_win_chance(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Predicted results of the latest patch's matches.  The model and its errors
    on these matches are kept in ``model_dir``, a new folder, as ``weights`` and ``errors``."""
    lake = open_lake(spark, folder)
    matches = materialize(draft.drafts(lake.eligible_matches, lake.served("gold_patch_totals")), "drafts")
    model = draft.trained(matches)
    chances = draft.held_out_chances(matches, model)
    target = model_dir or f"{ensure_checkpoint_dir(spark)}/draft-models/{rebuild.new_run_id()}"
    model.write.parquet(f"{target}/weights")
    draft.errors(chances).write.parquet(f"{target}/errors")
    return chances.select("source", "match_id", "patch", "win_chance")


def pick_advice(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """The best champions for each open slot of the latest patch's drafts.  The
    model, and how players fared who picked as advised, are kept in ``model_dir``,
    a new folder, as ``weights`` and ``followed``."""
    lake = open_lake(spark, folder)
    matches = materialize(draft.drafts(lake.eligible_matches, lake.served("gold_patch_totals")), "drafts")
    model = draft.trained(matches)
    advised = materialize(draft.advice(lake.eligible_matches, matches, model), "advice")
    target = model_dir or f"{ensure_checkpoint_dir(spark)}/draft-models/{rebuild.new_run_id()}"
    model.write.parquet(f"{target}/weights")
    draft.followed(advised).write.parquet(f"{target}/followed")
    return advised.drop("picked", "won")


# --- streaming ------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    import uuid
    base = f"{ensure_checkpoint_dir(spark)}/streams/{name}-{uuid.uuid4().hex}"
    return f"{base}/out", f"{base}/checkpoint"


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the response table as a stream; the final versioning result."""
    from arenastat.streaming import landing as stream
    out, ckpt = _stream_dirs(spark, "landing")
    stream.start_landing_stream(spark, folder, out, ckpt).awaitTermination()
    return stream.landing_result(spark, folder, out)


def stream_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort counters maintained from match documents read as streams."""
    from arenastat.streaming import cohort
    out, ckpt = _stream_dirs(spark, "cohort")
    cohort.start_cohort_stream(spark, folder, out, ckpt).awaitTermination()
    return cohort.cohort_counts(spark, out)


def stream_pending_join(spark: SparkSession, folder: str) -> DataFrame:
    """Timelines released once their valid match exists, from streams."""
    from arenastat.streaming import pending
    out, ckpt = _stream_dirs(spark, "pending")
    pending.start_pending_stream(spark, folder, out, ckpt).awaitTermination()
    return pending.released_timelines(spark, out)

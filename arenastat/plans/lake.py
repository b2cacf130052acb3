"""The lake: one landing folder and every stage derived from it.

A ``Lake`` binds a session to a folder of landing tables and exposes each
stage as a lazily built DataFrame.  The expensive stage — choosing and
strictly typing the current match and timeline documents — is written once
as Parquet under the session's shared checkpoint folder and read back, so
every later job reads typed columns instead of re-parsing JSON, and a lost
executor re-reads files instead of recomputing the parse.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans import catalog, gold, players, serve, silver, staging
from arenastat.session import apply_required_conf, materialize, materialize_bucketed, release_materialized
from arenastat.sources.files import file_stamps
from arenastat.sources.tables import LANDING_TABLES, read_table, table_path

_LAKES: dict[tuple[str, str], "Lake"] = {}
_LOCK = threading.Lock()


def close_lakes(spark: SparkSession) -> int:
    """Forget this application's lakes and delete the intermediate tables
    they wrote; returns the number of tables removed."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in [k for k in _LAKES if k[0] == app]:
            del _LAKES[key]
    return release_materialized(spark)


def open_lake(spark: SparkSession, folder: str) -> "Lake":
    """The lake of ``folder`` for this session, reused until a file of the
    landing tables is added, removed or written anew."""
    key = (spark.sparkContext.applicationId, folder)
    landed = file_stamps(spark, [table_path(folder, name) for name in LANDING_TABLES])
    with _LOCK:
        lake = _LAKES.get(key)
        if lake is None or lake.spark is not spark or lake.landed != landed:
            lake = Lake(spark, folder)
            lake.landed = landed
            _LAKES[key] = lake
        return lake


class Lake:
    def __init__(self, spark: SparkSession, folder: str):
        apply_required_conf(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # --- payload views ----------------------------------------------------

    @property
    def payloads(self) -> DataFrame:
        """Payload rows with input_id, effective observed_at, locale, version."""
        return staging.payload_view(self.table("payloads"), self.table("payload_observations"))

    @cached_property
    def record_payloads(self) -> DataFrame:
        """The payloads without matches and timelines, written once.  Those make
        up nearly all landed bytes, and every reader of catalogs and players
        would read them only to drop them."""
        documents = F.col("dataset").isin(*(dataset for _, dataset in self.KINDS.values()))
        return materialize(self.table("payloads").filter(~F.coalesce(documents, F.lit(False))), "record-payloads")

    @property
    def record_payload_view(self) -> DataFrame:
        """``payloads`` without matches and timelines."""
        return staging.payload_view(self.record_payloads, self.table("payload_observations"))

    @property
    def payload_latest_observation(self) -> DataFrame:
        return staging.payload_latest_observation(self.payloads)

    # --- current documents ------------------------------------------------

    KINDS = {"match": ("match_docs", "match-v5.match"), "timeline": ("timeline_docs", "match-v5.timeline")}

    def _current(self, kind: str) -> DataFrame:
        keyed, dataset = self.KINDS[kind]
        return staging.current_documents(self.table(keyed), self.payloads, kind, dataset)

    @property
    def canonical_candidates(self) -> DataFrame:
        parts = [staging.candidates(self.table(k), self.payloads, kind, d, with_body=False)
                 for kind, (k, d) in self.KINDS.items()]
        return staging.winners(parts[0].unionByName(parts[1]))

    # Match and timeline documents are bucketed the same way by match, so
    # every join between them (pending timelines, valid timelines, event
    # participants) runs without a shuffle.
    DOC_KEYS = ["source", "match_id"]
    #: Landed input bytes per document bucket (one task reads one bucket).
    BYTES_PER_BUCKET = 256 * 1024 * 1024
    #: Spark's default limit (spark.sql.sources.bucketing.maxBuckets).
    MOST_BUCKETS = 100_000

    @cached_property
    def document_buckets(self) -> int:
        """One bucket count for both document tables, growing with the landed
        document bytes and never below the shuffle partitions."""
        from arenastat.sources.files import total_bytes
        from arenastat.sources.tables import table_path

        landed = total_bytes(self.spark, [table_path(self.folder, n)
                                          for n in ("match_docs", "timeline_docs", "payloads")])
        floor = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return min(max(floor, -(-landed // self.BYTES_PER_BUCKET)), self.MOST_BUCKETS)

    @cached_property
    def match_documents(self) -> DataFrame:
        """Current match documents, typed and checked, written once."""
        return materialize_bucketed(staging.parse_matches(self._current("match")), "match-documents",
                                    self.DOC_KEYS, self.document_buckets)

    @cached_property
    def timeline_documents(self) -> DataFrame:
        return materialize_bucketed(staging.parse_timelines(self._current("timeline")), "timeline-documents",
                                    self.DOC_KEYS, self.document_buckets)

    STAGED = ("match_documents", "timeline_documents", "static_records", "player_records")

    def stage(self) -> "Lake":
        """Write the four staged tables (typed match and timeline documents,
        static and player records).  They are independent, so their jobs
        are submitted concurrently and share the cluster's cores."""
        from concurrent.futures import ThreadPoolExecutor

        self.record_payloads  # two of the jobs read it
        with ThreadPoolExecutor(max_workers=len(self.STAGED)) as pool:
            for done in [pool.submit(getattr, self, name) for name in self.STAGED]:
                done.result()
        return self

    @property
    def valid_match_documents(self) -> DataFrame:
        return staging.valid_matches(self.match_documents)

    @property
    def pending_timeline_ids(self) -> DataFrame:
        return staging.pending_timeline_ids(self.timeline_documents, self.valid_match_documents)

    @property
    def valid_timeline_documents(self) -> DataFrame:
        return staging.valid_timelines(self.timeline_documents, self.valid_match_documents)

    @property
    def eligible_matches(self) -> DataFrame:
        return gold.eligible_matches(self.valid_match_documents)

    # --- silver -------------------------------------------------------------

    def silver(self, name: str) -> DataFrame:
        """A silver table by name, over valid match or timeline documents."""
        fn = getattr(silver, name)
        if name in ("timeline_frames", "participant_frames", "timeline_events", "typed_events", "event_links"):
            return fn(self.valid_timeline_documents)
        return fn(self.valid_match_documents)

    @property
    def event_participants(self) -> DataFrame:
        return silver.event_participants(self.valid_timeline_documents, self.valid_match_documents)

    # --- static catalogs ----------------------------------------------------

    @cached_property
    def static_records(self) -> DataFrame:
        return materialize(catalog.static_records(self.record_payload_view), "static-records")

    @property
    def champion_versions(self) -> DataFrame:
        return catalog.champion_versions(self.static_records)

    @property
    def item_versions(self) -> DataFrame:
        return catalog.item_versions(self.static_records)

    @property
    def spell_versions(self) -> DataFrame:
        return catalog.spell_versions(self.static_records)

    @property
    def rune_versions(self) -> DataFrame:
        return catalog.rune_versions(self.static_records)

    @property
    def localizations_latest(self) -> DataFrame:
        return catalog.localizations_latest(self.static_records)

    @property
    def catalog_tags(self) -> DataFrame:
        return catalog.catalog_tags(self.static_records)

    @property
    def recipe_components(self) -> DataFrame:
        return catalog.recipe_components(self.static_records)

    @property
    def item_stats(self) -> DataFrame:
        return catalog.item_stats(self.static_records)

    @property
    def map_attributes(self) -> DataFrame:
        return catalog.map_attributes(self.static_records)

    @property
    def static_versions(self) -> DataFrame:
        return catalog.static_versions(self.champion_versions, self.item_versions, self.spell_versions,
                                       self.rune_versions)

    @property
    def version_resolution(self) -> DataFrame:
        return catalog.version_resolution(self.silver("silver_matches"), self.static_versions)

    @property
    def reference_with_placeholders(self) -> DataFrame:
        return catalog.reference_with_placeholders(self.record_payload_view, self.silver("silver_matches"))

    @cached_property
    def identity_union(self) -> DataFrame:
        """A short list drawn from every document, written once: the display catalog needs it too."""
        return materialize(catalog.identity_union(self.static_records, self.valid_match_documents,
                                                  self.valid_timeline_documents), "identity-union")

    @property
    def gold_display_catalog(self) -> DataFrame:
        ids = self.identity_union.filter("entity = 'champion'").select(F.col("id").alias("champion_id"))
        return catalog.gold_display_catalog(ids, self.champion_versions, self.localizations_latest,
                                            self.catalog_tags, self.table("champion_cache"))

    @property
    def gold_latest_catalog(self) -> DataFrame:
        return catalog.gold_latest_catalog(self.record_payload_view, self.static_records)

    @property
    def gold_meta(self) -> DataFrame:
        return gold.gold_meta(self.table("meta_entries"))

    # --- players --------------------------------------------------------------

    @property
    def payload_bodies(self) -> DataFrame:
        """Payload rows of catalogs and players with input_id, without
        observation times (no join)."""
        return self.record_payloads.withColumn(
            "input_id", F.concat(F.lit("payload:"), F.col("payload_id").cast("string")))

    @cached_property
    def player_records(self) -> DataFrame:
        return materialize(players.player_records(self.payload_bodies), "player-records")

    def snapshots(self, name: str) -> DataFrame:
        return getattr(players, name)(self.player_records, self.table("payload_observations"))

    @property
    def players_union(self) -> DataFrame:
        return players.players_union(self.player_records, self.table("payload_observations"),
                                     self.valid_match_documents)

    # --- quality ----------------------------------------------------------------

    @property
    def transform_inputs(self) -> DataFrame:
        return staging.transform_inputs(self.payloads, self.table("match_docs"), self.table("timeline_docs"))

    @property
    def quarantine_payload_shape(self) -> DataFrame:
        return staging.quarantine_payload_shape(self.payload_bodies, self.transform_inputs, staging.ROOT_CONTAINER)

    @property
    def quarantine_records(self) -> DataFrame:
        return players.quarantine_records(self.static_records, self.player_records)

    @property
    def quality_issues(self) -> DataFrame:
        m, t = self.match_documents, self.timeline_documents
        return (staging.quarantine_documents(m, t)
                .unionByName(staging.quarantine_matches(m))
                .unionByName(staging.quarantine_timelines(t))
                .unionByName(staging.pending_timelines(self.pending_timeline_ids))
                .unionByName(self.quarantine_payload_shape)
                .unionByName(self.quarantine_records))

    # --- gold tables as served ------------------------------------------------

    GOLD_TABLES = ("gold_patch_totals", "gold_champion_stats", "gold_champion_bans", "gold_matchups",
                   "gold_builds", "gold_spell_sets", "gold_rune_sets", "gold_display_catalog",
                   "gold_source_counts", "gold_latest_catalog", "gold_meta")

    def build_gold(self, name: str) -> DataFrame:
        """Compute one gold table from the current inputs."""
        if name == "gold_source_counts":
            return gold.gold_source_counts(self.table("match_docs"))
        if name == "gold_meta":
            return gold.gold_meta(self.table("meta_entries"))
        if hasattr(gold, name):
            return getattr(gold, name)(self.eligible_matches)
        return getattr(self, name)

    def served(self, name: str) -> DataFrame:
        """A gold table as the serving layer reads it: computed once per
        lake and written to the shared folder."""
        cache = self.__dict__.setdefault("_served", {})
        if name not in cache:
            cache[name] = materialize(self.build_gold(name), name.replace("_", "-"))
        return cache[name]

    @property
    def champion_table(self) -> DataFrame:
        return serve.champion_table(self.served("gold_champion_stats"), self.served("gold_patch_totals"),
                                    self.served("gold_champion_bans"), self.served("gold_display_catalog"))

    @property
    def detail_matchups(self) -> DataFrame:
        return serve.detail_matchups(self.served("gold_matchups"), self.served("gold_display_catalog"))

    @property
    def catalog_flatten(self) -> DataFrame:
        return catalog.catalog_flatten(serve.catalog_lookup(self.served("gold_latest_catalog"),
                                                            self.served("gold_meta")))

    # --- models by name (validation, rebuild) ----------------------------------

    SILVER_MODELS = ("silver_matches", "silver_teams", "silver_participants", "silver_items_unpivot",
                     "silver_spells_unpivot", "silver_rune_styles", "silver_runes", "silver_shards", "silver_bans",
                     "silver_objectives", "timeline_frames", "participant_frames", "timeline_events",
                     "typed_events", "event_links")
    SNAPSHOTS = ("account_snapshots", "summoner_snapshots", "rank_snapshots", "mastery_snapshots",
                 "challenge_snapshots")

    def model(self, name: str) -> DataFrame:
        """Any keyed model of the rebuild by name."""
        if name in self.SILVER_MODELS:
            return self.silver(name)
        if name in self.SNAPSHOTS:
            return self.snapshots(name)
        if name == "eligible_participants":
            return gold.eligible_participants(self.eligible_matches)
        if name in self.GOLD_TABLES:
            return self.served(name)
        return getattr(self, name)

    def stored(self, name: str) -> DataFrame:
        """A model written once to the shared folder and read back; checks
        that read a model several times then scan a small columnar table."""
        cache = self.__dict__.setdefault("_stored", {})
        if name not in cache:
            if name in self.GOLD_TABLES:
                cache[name] = self.served(name)
            else:
                cache[name] = materialize(self.model(name), name.replace("_", "-"))
        return cache[name]


class ChangedLake(Lake):
    """The lake of a folder with some landed tables, and some stages such as
    ``match_documents``, taken from elsewhere."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame], stages: dict[str, DataFrame]):
        super().__init__(spark, folder)
        self.changed = tables
        self.__dict__.update(stages)

    def table(self, name: str) -> DataFrame:
        return self.changed[name] if name in self.changed else super().table(name)

"""Validation before publication: keys, references and input/output counts.

Each check is a small aggregation per model; the per-model results are
combined with ``unionByName`` into one DataFrame, so Spark runs the checks
as branches of one plan rather than as a driver loop of separate queries.
Any resulting row is an ``error`` that blocks publication.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keyed models checked before publication: name -> key columns.
MODEL_KEYS: dict[str, tuple[str, ...]] = {
    "silver_matches": ("source", "match_id"),
    "silver_teams": ("source", "match_id", "team_id"),
    "silver_participants": ("source", "match_id", "participant_id"),
    "silver_items_unpivot": ("source", "match_id", "participant_id", "slot"),
    "silver_spells_unpivot": ("source", "match_id", "participant_id", "slot"),
    "silver_rune_styles": ("source", "match_id", "participant_id", "style_slot"),
    "silver_runes": ("source", "match_id", "participant_id", "style_slot", "selection_slot"),
    "silver_shards": ("source", "match_id", "participant_id", "shard_slot"),
    "silver_bans": ("source", "match_id", "team_id", "pick_turn"),
    "silver_objectives": ("source", "match_id", "team_id", "objective_type"),
    "timeline_frames": ("source", "match_id", "frame_index"),
    "participant_frames": ("source", "match_id", "frame_index", "participant_id"),
    "timeline_events": ("source", "match_id", "frame_index", "event_index"),
    "typed_events": ("source", "match_id", "frame_index", "event_index"),
    "event_participants": ("source", "match_id", "frame_index", "event_index", "participant_id", "relationship"),
    "champion_versions": ("static_version", "champion_id"),
    "item_versions": ("static_version", "item_id"),
    "spell_versions": ("static_version", "spell_id"),
    "rune_versions": ("entity", "static_version", "id"),
    "localizations_latest": ("entity", "static_version", "id", "locale"),
    "catalog_tags": ("static_version", "champion_id", "tag"),
    "static_versions": ("static_version",),
    "version_resolution": ("game_version", "platform"),
    "reference_with_placeholders": ("entity", "id"),
    "identity_union": ("entity", "id"),
    "players_union": ("source", "puuid"),
    "account_snapshots": ("source", "puuid", "observation_id"),
    "summoner_snapshots": ("source", "puuid", "observation_id"),
    "rank_snapshots": ("source", "puuid", "observation_id", "queue_type"),
    "mastery_snapshots": ("source", "puuid", "observation_id", "champion_id"),
    "challenge_snapshots": ("source", "puuid", "observation_id", "challenge_id"),
    "gold_patch_totals": ("source", "patch"),
    "gold_champion_stats": ("source", "patch", "champion_id", "role"),
    "gold_champion_bans": ("source", "patch", "champion_id"),
    "gold_matchups": ("source", "patch", "champion_id", "role", "opponent_id"),
    "gold_builds": ("source", "patch", "champion_id", "role", "items"),
    "gold_spell_sets": ("source", "patch", "champion_id", "role", "spells"),
    "gold_rune_sets": ("source", "patch", "champion_id", "role", "keystone", "sub_style"),
    "gold_display_catalog": ("champion_id",),
    "gold_source_counts": ("source",),
    "gold_latest_catalog": ("version", "locale"),
    "gold_meta": ("key",),
}

P = ("source", "match_id", "participant_id")
T = ("source", "match_id", "team_id")
M = ("source", "match_id")
#: (child, child columns, parent, parent columns, parent filter)
REFERENCES = [
    ("silver_teams", M, "silver_matches", M, None),
    ("silver_participants", T, "silver_teams", T, None),
    ("silver_participants", ("source", "puuid"), "players_union", ("source", "puuid"), None),
    ("silver_participants", ("champion_id",), "identity_union", ("id",), "entity = 'champion'"),
    ("silver_items_unpivot", P, "silver_participants", P, None),
    ("silver_spells_unpivot", P, "silver_participants", P, None),
    ("silver_rune_styles", P, "silver_participants", P, None),
    ("silver_shards", P, "silver_participants", P, None),
    ("silver_runes", P + ("style_slot",), "silver_rune_styles", P + ("style_slot",), None),
    ("silver_bans", T, "silver_teams", T, None),
    ("silver_objectives", T, "silver_teams", T, None),
    ("timeline_frames", M, "silver_matches", M, None),
    ("timeline_events", M + ("frame_index",), "timeline_frames", M + ("frame_index",), None),
    ("participant_frames", P, "silver_participants", P, None),
]
#: localizations point at the versions table of their entity.
LOCALIZATION_PARENTS = {
    "champion": ("champion_versions", "champion_id"),
    "item": ("item_versions", "item_id"),
    "spell": ("spell_versions", "spell_id"),
    "rune_style": ("rune_versions", "id"),
    "rune": ("rune_versions", "id"),
}


def _issue(df: DataFrame, rule: str, model: str | None = None) -> DataFrame:
    model_col = F.lit(model) if model is not None else F.col("model")
    return df.select(F.lit("error").alias("severity"), model_col.alias("model"), F.lit(rule).alias("rule"),
                     F.col("n").cast("bigint").alias("n"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_checks(models: Callable[[str], DataFrame]) -> DataFrame:
    """Per model, in one aggregation: rows with a null key column and key
    values held by more than one row (NULLs compare equal when grouping)."""
    parts = []
    for name, key in MODEL_KEYS.items():
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        per_key = models(name).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), F.max(any_null).alias("_null"))
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).alias("null_rows"),
            F.count_if(F.col("_rows") > 1).alias("dup_keys"),
        ).select(F.lit(name).alias("model"), "null_rows", "dup_keys"))
    return _union(parts)


def validate_null_keys(models: Callable[[str], DataFrame], checks: DataFrame | None = None) -> DataFrame:
    checks = checks if checks is not None else key_checks(models)
    return _issue(checks.filter(F.col("null_rows") > 0).withColumn("n", F.col("null_rows")), "null_key")


def validate_duplicate_keys(models: Callable[[str], DataFrame], checks: DataFrame | None = None) -> DataFrame:
    checks = checks if checks is not None else key_checks(models)
    return _issue(checks.filter(F.col("dup_keys") > 0).withColumn("n", F.col("dup_keys")), "duplicate_key")


def key_issues(checks: DataFrame) -> DataFrame:
    """Null keys and duplicate keys together.  Both counts of a model come from
    one row of ``checks``, so every model is grouped by its key only once."""
    found = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(n).cast("bigint").alias("n"))
                      for rule, n in (("null_key", "null_rows"), ("duplicate_key", "dup_keys"))))
    return checks.select(F.lit("error").alias("severity"), "model", F.inline(found)).filter(F.col("n") > 0)


def _orphans(child: DataFrame, ccols, parent: DataFrame, pcols) -> DataFrame:
    """The number of child rows without a parent.  Rows with one reference lie
    together, so they are counted before the join: it moves references, not rows."""
    c = child.select(*[F.col(a).alias(f"_r{i}") for i, a in enumerate(ccols)])
    for i in range(len(ccols)):
        c = c.filter(F.col(f"_r{i}").isNotNull())
    p = parent.select(*[F.col(b).alias(f"_r{i}") for i, b in enumerate(pcols)]).distinct()
    refs = [f"_r{i}" for i in range(len(ccols))]
    c = c.groupBy(*refs).agg(F.count(F.lit(1)).alias("_rows"))
    return c.join(p, refs, "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n"))


def validate_orphans(models: Callable[[str], DataFrame]) -> DataFrame:
    parts = []
    for child, ccols, parent, pcols, where in REFERENCES:
        pdf = models(parent) if where is None else models(parent).filter(where)
        parts.append(_issue(_orphans(models(child), ccols, pdf, pcols), "orphan", f"{child} -> {parent}"))
    loc = models("localizations_latest")
    for entity, (parent, id_col) in LOCALIZATION_PARENTS.items():
        pdf = models(parent)
        if parent == "rune_versions":
            pdf = pdf.filter(F.col("entity") == entity)
        child = loc.filter(F.col("entity") == entity)
        parts.append(_issue(_orphans(child, ("static_version", "id"), pdf, ("static_version", id_col)),
                            "orphan", f"localizations_latest -> {parent}"))
    merged = _union(parts).groupBy("severity", "model", "rule").agg(F.sum("n").alias("n"))
    return merged.filter(F.col("n") > 0).select("severity", "model", "rule", F.col("n").cast("bigint").alias("n"))


def reconcile_counts(valid_matches: DataFrame, valid_timelines: DataFrame, models: Callable[[str], DataFrame],
                     eligible_matches: DataFrame) -> DataFrame:
    def check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        e = expected.select(F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("expected"))
        a = actual.select(F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("actual"))
        both = e.withColumn("_i", F.lit(0)).unionByName(a.withColumn("_i", F.lit(1)), allowMissingColumns=True) \
            .groupBy().agg(F.max("expected").alias("expected"), F.max("actual").alias("actual"))
        return both.select(F.lit(name).alias("check"), "expected", "actual",
                           (F.col("expected") == F.col("actual")).alias("ok"))

    def total(df, col):
        return df.agg(F.sum(col).alias("v"))

    def rows(df):
        return df.agg(F.count(F.lit(1)).alias("v"))

    # Lengths are taken of one field, so that the rest of the documents is not read.
    return _union([
        check("participants", total(valid_matches, F.size("doc.info.participants.participantId")), rows(models("silver_participants"))),
        check("teams", total(valid_matches, F.size("doc.info.teams.teamId")), rows(models("silver_teams"))),
        check("frames", total(valid_timelines, F.size("doc.info.frames.timestamp")), rows(models("timeline_frames"))),
        check("gold_matches", rows(eligible_matches), total(models("gold_patch_totals"), F.col("matches"))),
        check("gold_games", rows(models("eligible_participants")), total(models("gold_champion_stats"), F.col("games"))),
    ])


def reconcile_issues(reconciled: DataFrame) -> DataFrame:
    return reconciled.filter(~F.col("ok")).select(
        F.lit("error").alias("severity"), F.concat(F.lit("reconcile:"), F.col("check")).alias("model"),
        F.lit("count_mismatch").alias("rule"), F.abs(F.col("expected") - F.col("actual")).alias("n"))


def quality_gate(quality_issues: DataFrame, validation_issues: DataFrame) -> DataFrame:
    """One row: error and pending issue counts and the publication status."""
    sev = quality_issues.select("severity").unionByName(validation_issues.select("severity"))
    counts = sev.groupBy().agg(
        F.count_if(F.col("severity") == "error").cast("bigint").alias("errors"),
        F.count_if(F.col("severity") == "pending").cast("bigint").alias("pending"))
    return counts.select(
        F.when((F.col("errors") == 0) & (F.col("pending") == 0), "validated").otherwise("partial").alias("status"),
        "errors", "pending")

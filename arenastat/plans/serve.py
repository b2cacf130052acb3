"""Serving: rates, thresholds, per-group top-N, search and tier views over
the gold tables.

Every function takes gold DataFrames and returns a DataFrame computed for
all cohorts and groups at once (per-group ranking with window functions),
so a request for one cohort is a filter on a precomputed table.  Dimension
joins (display catalog, patch totals) are against tables bounded by the
number of champions and patches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.rounding import ASCII_LOWER, ASCII_UPPER, ascii_lower, pct, r1, r2, rnd
from arenastat.functions.text import version_key
from arenastat.operators.ranking import rank_within, top_n_per_group
from arenastat.operators.rows import one_row

GROUP = ["source", "patch", "champion_id", "role"]
SOURCES = ("riot", "demo")


def meta_sources(patch_totals: DataFrame) -> DataFrame:
    srcs = patch_totals.filter((F.col("matches") > 0) & F.col("source").isin(*SOURCES)).select("source").distinct()
    rank = F.when(F.col("source") == "riot", 0).otherwise(1)
    ranked = srcs.withColumn("_o", rank)
    ranked = rank_within(ranked.withColumn("_all", F.lit(1)), ["_all"], [F.col("_o")], "rank")
    return ranked.select("source", F.col("rank").cast("int").alias("rank"), (F.col("rank") == 1).alias("is_default"))


def meta_patches(patch_totals: DataFrame) -> DataFrame:
    vk = version_key(F.col("patch"), 2)
    ranked = rank_within(patch_totals, ["source"], [*[k.desc_nulls_last() for k in vk], F.col("patch").desc()])
    return ranked.select("source", "patch", "matches", F.col("rank").cast("int").alias("rank"),
                         (F.col("rank") == 1).alias("is_latest"))


def _chosen_source(patch_totals: DataFrame, source: str | None) -> DataFrame:
    """One row: the requested source, or the default cohort (NULL if none)."""
    if source is not None:
        return patch_totals.sparkSession.range(1).select(F.lit(source).alias("source"))
    return meta_sources(patch_totals).filter("rank = 1").groupBy().agg(F.max("source").alias("source"))


def meta_summary(patch_totals: DataFrame, display: DataFrame, source_counts: DataFrame, meta: DataFrame,
                 source: str | None = None) -> DataFrame:
    chosen = _chosen_source(patch_totals, source)
    totals = patch_totals.join(chosen, "source", "left_semi").groupBy().agg(
        F.sum("matches").alias("total_matches"))
    latest = meta_patches(patch_totals).filter("is_latest").join(chosen, "source", "left_semi") \
        .groupBy().agg(F.max("patch").alias("latest_patch"))
    counts = source_counts.groupBy().agg(
        F.sum(F.when(F.col("source") == "riot", F.col("raw_matches"))).alias("raw_riot"),
        F.sum(F.when(F.col("source") == "demo", F.col("raw_matches"))).alias("raw_demo"))
    champs = display.groupBy().agg(F.count(F.lit(1)).alias("champion_count"))
    version = meta.groupBy().agg(F.max("value").alias("ddragon_version"))
    out = one_row(chosen, totals, latest, counts, champs, version)
    return out.select(
        "source", F.coalesce("total_matches", F.lit(0)).cast("bigint").alias("total_matches"), "latest_patch",
        F.coalesce("champion_count", F.lit(0)).cast("bigint").alias("champion_count"),
        F.coalesce("raw_riot", F.lit(0)).cast("bigint").alias("raw_riot"),
        F.coalesce("raw_demo", F.lit(0)).cast("bigint").alias("raw_demo"), "ddragon_version")


def _cohort_filter(df: DataFrame, source: str | None, patch: str | None) -> DataFrame:
    if source is not None:
        df = df.filter(F.col("source") == source)
    if patch is not None:
        df = df.filter(F.col("patch") == patch)
    return df


def _per_game(total: str) -> Column:
    return F.col(total) / F.col("games")


def champion_table(stats: DataFrame, patch_totals: DataFrame, bans: DataFrame, display: DataFrame,
                   source: str | None = None, patch: str | None = None) -> DataFrame:
    """Tier table: groups with games >= max(10, rnd(M * 0.008)), where M is
    the cohort's eligible match count, with rates and per-game averages."""
    m = patch_totals.select("source", "patch", F.col("matches").alias("M"))
    s = _cohort_filter(stats, source, patch).join(m, ["source", "patch"], "inner")
    s = s.filter((F.col("M") > 0) & (F.col("games") >= F.greatest(F.lit(10), rnd(F.col("M") * F.lit(0.008)))))
    s = s.join(display.select("champion_id", "key", "name"), "champion_id", "inner")
    s = s.join(bans.select("source", "patch", "champion_id", F.col("bans").alias("_bans")),
               ["source", "patch", "champion_id"], "left")
    return s.select(
        "source", "patch", "champion_id", "key", "name", "role", "games", "wins",
        pct(F.col("wins") / F.col("games")).alias("win_rate"),
        pct(F.col("games") / F.col("M")).alias("pick_rate"),
        pct(F.coalesce(F.col("_bans"), F.lit(0)) / F.col("M")).alias("ban_rate"),
        r1(_per_game("kills")).alias("kills"), r1(_per_game("deaths")).alias("deaths"),
        r1(_per_game("assists")).alias("assists"),
        rnd(_per_game("gold")).cast("bigint").alias("avg_gold"),
        rnd(_per_game("damage")).cast("bigint").alias("avg_damage"),
        r1(_per_game("cs")).alias("avg_cs"),
    )


def champion_detail(stats: DataFrame, patch_totals: DataFrame, bans: DataFrame,
                    source: str | None = None, patch: str | None = None) -> DataFrame:
    m = patch_totals.select("source", "patch", F.col("matches").alias("M"))
    s = _cohort_filter(stats, source, patch).join(m, ["source", "patch"], "left") \
        .join(bans.select("source", "patch", "champion_id", F.col("bans").alias("_bans")),
              ["source", "patch", "champion_id"], "left")
    mm = F.coalesce(F.col("M"), F.lit(0))

    def rate(x: Column) -> Column:
        return F.when(mm > 0, pct(x / mm)).otherwise(F.lit(0.0))
    s = s.select(
        *GROUP, "games",
        pct(F.col("wins") / F.col("games")).alias("win_rate"),
        rate(F.col("games")).alias("pick_rate"),
        rate(F.coalesce(F.col("_bans"), F.lit(0))).alias("ban_rate"),
        r1(_per_game("kills")).alias("kills"), r1(_per_game("deaths")).alias("deaths"),
        r1(_per_game("assists")).alias("assists"),
        r2(F.try_add(F.col("kills"), F.col("assists")) / F.greatest(F.lit(1), F.col("deaths"))).alias("kda_ratio"),
        rnd(_per_game("gold")).cast("bigint").alias("avg_gold"),
        rnd(_per_game("damage")).cast("bigint").alias("avg_damage"),
        r1(_per_game("cs")).alias("avg_cs"),
    )
    ranked = rank_within(s, ["source", "patch", "champion_id"], [F.col("games").desc(), F.col("role").asc()],
                         "role_rank")
    return ranked.withColumn("role_rank", F.col("role_rank").cast("int"))


def detail_matchups(matchups: DataFrame, display: DataFrame, min_games: int = 3) -> DataFrame:
    d = display.select(F.col("champion_id").alias("opponent_id"), F.col("key").alias("opponent_key"),
                       F.col("name").alias("opponent_name"))
    rows = matchups.filter(F.col("games") >= min_games).join(d, "opponent_id", "inner")
    ranked = rank_within(rows, GROUP, [F.col("games").desc(), F.col("opponent_id").asc()])
    return ranked.select(*GROUP, "opponent_id", "opponent_key", "opponent_name", "games",
                         pct(F.col("wins") / F.col("games")).alias("win_rate"),
                         F.col("rank").cast("int").alias("rank"))


def _build_pool(builds: DataFrame, pool: int, min_games: int = 3) -> DataFrame:
    rows = builds.filter(F.col("games") >= min_games).withColumn("win_rate", pct(F.col("wins") / F.col("games")))
    return top_n_per_group(rows, GROUP, [F.col("games").desc(), F.col("items").asc()], pool, "_pop")


def top_builds_popular(builds: DataFrame, pool: int = 40, k: int = 5) -> DataFrame:
    top = _build_pool(builds, pool).filter(F.col("_pop") <= k)
    return top.select(*GROUP, F.col("_pop").cast("int").alias("rank"), "items", "games", "win_rate")


def top_builds_winrate(builds: DataFrame, pool: int = 40, k: int = 5) -> DataFrame:
    """Best rounded win rates among the ``pool`` most popular builds only;
    equal rates keep popularity order."""
    top = top_n_per_group(_build_pool(builds, pool), GROUP, [F.col("win_rate").desc(), F.col("_pop").asc()], k)
    return top.select(*GROUP, F.col("rank").cast("int").alias("rank"), "items", "games", "win_rate")


def top_spells(spell_sets: DataFrame, k: int = 3) -> DataFrame:
    top = top_n_per_group(spell_sets, GROUP, [F.col("games").desc(), F.col("spells").asc()], k)
    return top.select(*GROUP, F.col("rank").cast("int").alias("rank"), "spells", "games",
                      pct(F.col("wins") / F.col("games")).alias("win_rate"))


def top_runes(rune_sets: DataFrame, k: int = 3) -> DataFrame:
    top = top_n_per_group(rune_sets, GROUP, [F.col("games").desc(), F.col("keystone").asc_nulls_last(),
                                             F.col("sub_style").asc_nulls_last()], k)
    return top.select(*GROUP, F.col("rank").cast("int").alias("rank"), "keystone", "sub_style", "games",
                      pct(F.col("wins") / F.col("games")).alias("win_rate"))


def find_entity(display: DataFrame, q: str | None = None) -> DataFrame:
    """The champion whose key or name equals ``q`` ignoring ASCII case (the
    lowest id wins).  Without ``q``, the lowest-id champion's key in ASCII
    upper case is looked up (one value is read for it)."""
    if q is None:
        first = display.orderBy("champion_id").select("key").first()
        if first is None:
            return display.limit(0)
        q = (first["key"] or "").translate(str.maketrans(ASCII_LOWER, ASCII_UPPER))
    needle = ascii_lower(F.lit(q))
    hits = display.filter((ascii_lower(F.col("key")) == needle) | (ascii_lower(F.col("name")) == needle))
    return hits.orderBy("champion_id").limit(1)


def search_entities(display: DataFrame, q: str, limit: int = 10) -> DataFrame:
    """Case-insensitive substring search on name or key; ``%`` and ``_`` in
    the query act as LIKE wildcards.  First ``limit`` by name."""
    term = (q or "").strip()
    if not term:
        return display.limit(0).select(F.lit(0).cast("int").alias("rank"), "champion_id", "key", "name", "title", "tags")
    # '%' and '_' stay wildcards; a backslash is matched literally.
    pattern = ("%" + term.replace("\\", "\\\\") + "%").translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))
    hits = display.filter(ascii_lower(F.col("name")).like(pattern) | ascii_lower(F.col("key")).like(pattern))
    top = hits.orderBy(F.col("name").asc_nulls_last(), F.col("champion_id").asc()).limit(limit)
    ranked = rank_within(top.withColumn("_all", F.lit(1)), ["_all"],
                         [F.col("name").asc_nulls_last(), F.col("champion_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "champion_id", "key", "name", "title", "tags")


def catalog_lookup(latest_catalog: DataFrame, meta: DataFrame, version: str | None = None) -> DataFrame:
    spark = latest_catalog.sparkSession
    if version:
        chosen = spark.range(1).select(F.lit(version).alias("version"))
    else:
        chosen = meta.groupBy().agg(F.max("value").alias("version"))
    en = latest_catalog.filter(F.col("locale") == "en_US").join(chosen, "version", "left_semi") \
        .groupBy().agg(F.max("styles").alias("styles"))
    return one_row(chosen, en).select("version", F.coalesce(F.col("styles"), F.lit("[]")).alias("styles"))


def resolve_cohort(patch_totals: DataFrame, source: str | None = None, patch: str | None = None) -> DataFrame:
    spark = patch_totals.sparkSession
    if source is not None and source not in SOURCES:
        return spark.range(1).select(F.lit(None).cast("string").alias("source"),
                                     F.lit(None).cast("string").alias("patch"), F.lit("invalid").alias("status"))
    chosen = _chosen_source(patch_totals, source)
    if patch:
        resolved = chosen.withColumn("patch", F.lit(patch))
    else:
        latest = meta_patches(patch_totals).filter("is_latest").join(chosen, "source", "left_semi") \
            .groupBy().agg(F.max("patch").alias("patch"))
        resolved = one_row(chosen, latest)
    has = patch_totals.filter(F.col("matches") > 0).join(resolved, ["source", "patch"], "left_semi") \
        .groupBy().agg((F.count(F.lit(1)) > 0).alias("_has"))
    return one_row(resolved, has).select(
        "source", "patch", F.when(F.col("_has"), "ok").otherwise("empty").alias("status"))


def switch_cohort(patch_totals: DataFrame, source: str, current_patch: str | None) -> DataFrame:
    """Cohort after switching to ``source``: the current patch is kept when
    the new source has matches for it, otherwise the source's latest patch
    is taken (one row: source, patch, status)."""
    if current_patch:
        has = patch_totals.filter((F.col("source") == source) & (F.col("patch") == current_patch)
                                  & (F.col("matches") > 0)).count() > 0
        if has:
            return resolve_cohort(patch_totals, source, current_patch)
    return resolve_cohort(patch_totals, source, None)


def filter_table(table: DataFrame, role: str = "ALL", q: str = "") -> DataFrame:
    rows = table if role == "ALL" else table.filter(F.col("role") == role)
    term = (q or "").strip()
    if term:
        rows = rows.filter(F.lower(F.col("name")).contains(F.lower(F.lit(term))))
    return rows.select("source", "patch", "champion_id", "role", "name", "games", "win_rate")


def _server_order() -> list[Column]:
    return [F.col("name").asc_nulls_last(), F.col("games").desc(), F.col("role").asc(), F.col("champion_id").asc()]


def sort_table_kda(table: DataFrame) -> DataFrame:
    score = (F.col("kills") + F.col("assists")) / F.greatest(F.lit(0.75), F.col("deaths"))
    ranked = rank_within(table.withColumn("kda_score", score), ["source", "patch"],
                         [F.col("kda_score").desc(), *_server_order()])
    return ranked.select(*GROUP, "kda_score", F.col("rank").cast("int").alias("rank"))


def tier_of(w: Column) -> Column:
    """Win-rate tier badge thresholds (percent)."""
    return (F.when(w >= 54, "S+").when(w >= 52.5, "S").when(w >= 51, "A").when(w >= 49.5, "B")
            .when(w >= 48, "C").otherwise("D"))


def band_of(w: Column) -> Column:
    return F.when(w >= 51.5, "high").when(w <= 48.5, "low").otherwise("mid")


def tier_list(table: DataFrame) -> DataFrame:
    w = F.col("win_rate")
    bar = F.least(F.lit(100.0), F.greatest(F.lit(4.0), (w - F.lit(35.0)) * F.lit(100.0) / F.lit(30.0)))
    ranked = rank_within(table, ["source", "patch"], [w.desc(), *_server_order()])
    return ranked.select(*GROUP, "win_rate", tier_of(w).alias("tier"), band_of(w).alias("band"),
                         bar.alias("bar_width"), F.col("rank").cast("int").alias("rank"))


def role_counts(table: DataFrame) -> DataFrame:
    return table.groupBy("source", "patch", "role").agg(F.count(F.lit(1)).alias("champions"))


def best_worst_matchups(detail: DataFrame, k: int = 6) -> DataFrame:
    best = top_n_per_group(detail, GROUP, [F.col("win_rate").desc(), F.col("rank").asc()], k, "position") \
        .withColumn("side", F.lit("best"))
    worst = top_n_per_group(detail, GROUP, [F.col("win_rate").asc(), F.col("rank").desc()], k, "position") \
        .withColumn("side", F.lit("worst"))
    return best.unionByName(worst).select(*GROUP, "side", F.col("position").cast("int").alias("position"),
                                          "opponent_id", "games", "win_rate")


def decorate_names(spells: DataFrame, runes: DataFrame, localizations: DataFrame, meta: DataFrame,
                   flat: DataFrame) -> DataFrame:
    """Display labels for spell pairs and rune choices, id text as fallback."""
    version = meta.select(F.col("value").alias("static_version"))
    names = localizations.filter((F.col("entity") == "spell") & (F.col("locale") == "en_US")) \
        .join(version, "static_version", "left_semi").select(F.col("id"), F.col("name"))
    pair = spells.select(*GROUP, "rank", F.from_json("spells", "array<bigint>").alias("_ids"))
    pair = pair.select(*GROUP, "rank", F.try_element_at("_ids", F.lit(1)).alias("a"),
                       F.try_element_at("_ids", F.lit(2)).alias("b"))
    n1 = names.select(F.col("id").alias("a"), F.col("name").alias("n1"))
    n2 = names.select(F.col("id").alias("b"), F.col("name").alias("n2"))
    sp = pair.join(n1, "a", "left").join(n2, "b", "left").select(
        *GROUP, F.lit("spells").alias("kind"), "rank",
        F.coalesce("n1", F.col("a").cast("string")).alias("name_1"),
        F.coalesce("n2", F.col("b").cast("string")).alias("name_2"))
    sp = sp.withColumn("label", F.concat_ws(" + ", "name_1", "name_2"))
    keys = flat.filter(F.col("kind") == "rune").select(F.col("id").alias("keystone"), F.col("name").alias("n1"))
    subs = flat.filter(F.col("kind") == "style").select(F.col("id").alias("sub_style"), F.col("name").alias("n2"))
    rn = runes.join(keys, "keystone", "left").join(subs, "sub_style", "left").select(
        *GROUP, F.lit("runes").alias("kind"), "rank",
        F.coalesce("n1", F.col("keystone").cast("string")).alias("name_1"),
        F.coalesce("n2", F.col("sub_style").cast("string")).alias("name_2"),
        F.lit(None).cast("string").alias("label"))
    return sp.unionByName(rn)


def cohort_patch_trend(stats: DataFrame, patch_totals: DataFrame) -> DataFrame:
    """Per source, champion and role: games and win rate on the cohort's
    latest patch against the previous patch (numeric order) and the win-rate
    change in points.  One conditional aggregation over the two patches —
    no self-join; groups absent from the latest patch are not listed."""
    recent = meta_patches(patch_totals).filter(F.col("rank") <= 2).select("source", "patch", "rank")
    rows = stats.join(recent, ["source", "patch"], "inner")

    def on(rank: int, col: str) -> Column:
        return F.sum(F.when(F.col("rank") == rank, F.col(col)))

    def patch_of(rank: int) -> Column:
        return F.max(F.when(F.col("rank") == rank, F.col("patch")))

    agg = rows.groupBy("source", "champion_id", "role").agg(
        patch_of(1).alias("latest_patch"), patch_of(2).alias("previous_patch"),
        on(1, "games").alias("games"), on(1, "wins").alias("wins"),
        on(2, "games").alias("previous_games"), on(2, "wins").alias("previous_wins"))
    prev_patch = recent.filter("rank = 2").select("source", F.col("patch").alias("_prev"))
    out = agg.filter(F.col("games").isNotNull()).join(prev_patch, "source", "left")
    win_rate = pct(F.col("wins") / F.col("games"))
    prev_rate = pct(F.col("previous_wins") / F.col("previous_games"))
    return out.select(
        "source", "latest_patch", F.col("_prev").alias("previous_patch"), "champion_id", "role",
        F.col("games").cast("bigint").alias("games"), win_rate.alias("win_rate"),
        F.col("previous_games").cast("bigint").alias("previous_games"), prev_rate.alias("previous_win_rate"),
        (F.round(win_rate - prev_rate, 1)).alias("win_rate_change"))


def champion_role_share(stats: DataFrame) -> DataFrame:
    """The share of a champion's games that it plays in each role of a cohort;
    ``off_role`` marks the roles that another one exceeds in games."""
    champion = Window.partitionBy("source", "patch", "champion_id")
    return stats.select(
        "source", "patch", "champion_id", "role", "games", F.sum("games").over(champion).alias("champion_games"),
        (F.col("games") / F.sum("games").over(champion)).alias("role_share"),
        (F.col("games") < F.max("games").over(champion)).alias("off_role"))

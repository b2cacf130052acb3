"""Versioned static catalogs and their derived reference tables.

Static payloads hold one record per entity: values of the ``$.data`` object
(champions, items, summoner spells) or elements of the root array (rune
styles, whose slots hold runes).  Records are typed once, all entities in
one materialised table; every catalog table is a top-1 window or a
``distinct`` over it.  Catalogs are small and bounded by the number of game
versions, so joins against them are left to adaptive execution, which
broadcasts them once their measured size is below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.functions import shapes
from arenastat.functions.text import version_key
from arenastat.functions.typed_json import elements, framed, spark_type, strict_parse
from arenastat.operators.ranking import latest_per_key

OBJECT_RECORDS = {
    "champion": (("ddragon.champion-summary", "ddragon.champion-detail"), shapes.CHAMPION),
    "item": (("ddragon.items",), shapes.ITEM),
    "spell": (("ddragon.summoner-spells",), shapes.SPELL),
}
STYLE_DATASET = "ddragon.runes"
ENTITY_SHAPES = {"champion": shapes.CHAMPION, "item": shapes.ITEM, "spell": shapes.SPELL, "rune_style": shapes.STYLE}


def data_members(body: Column) -> Column:
    """``$.data`` of a body as ``map<record key, record as VARIANT>``; NULL
    when the body is not one object or ``data`` is not an object."""
    return framed(body, T.StructType([T.StructField("data", T.MapType(T.StringType(), T.VariantType()))]))["data"]


PAYLOAD_COLS = ["payload_id", "input_id", "dataset", "static_version", "locale", "observed_at"]


def static_records(payloads: DataFrame) -> DataFrame:
    """Every static record, typed: (entity, payload columns, record_key,
    valid, one typed column per entity).  Materialise the result.

    Each entity reads only its own datasets with a literal entity label, so
    the per-entity typing branches prune to exactly one source each."""
    base = payloads.select(
        "payload_id", "input_id", "dataset", F.col("version").alias("static_version"), "locale", "observed_at",
        "response_json")
    parts = []
    for name, (datasets, _) in OBJECT_RECORDS.items():
        parts.append(base.filter(F.col("dataset").isin(*datasets)).select(
            F.lit(name).alias("entity"), *PAYLOAD_COLS,
            F.explode(data_members(F.col("response_json"))).alias("record_key", "record")))
    parts.append(base.filter(F.col("dataset") == STYLE_DATASET).select(
        F.lit("rune_style").alias("entity"), *PAYLOAD_COLS,
        F.posexplode(elements(F.col("response_json"))).alias("_pos", "record"))
        .select("entity", *PAYLOAD_COLS, F.col("_pos").cast("string").alias("record_key"), "record"))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    records = records.withColumn("record", F.to_json("record"))
    return typed_by_kind(records, "entity", ENTITY_SHAPES, PAYLOAD_COLS + ["record_key"])


def typed_by_kind(records: DataFrame, kind_col: str, kinds: dict, keep: list[str]) -> DataFrame:
    """Type each record with the shape of its kind.

    One branch per kind (filter, then parse with that kind's shape only),
    unioned: every body is parsed exactly once, and each branch's generated
    code stays small.  The result has one typed column per kind, NULL on
    the rows of other kinds."""
    base = records.select(kind_col, *keep, "record")
    names = [c for c in base.columns if c not in (kind_col, "record")]
    out = None
    for name, shape in kinds.items():
        parsed = base.filter(F.col(kind_col) == name).select(
            kind_col, *names, strict_parse(F.col("record"), shape).alias("_p"))
        branch = parsed.select(kind_col, *names, F.col("_p.valid").alias("valid"), F.col("_p.doc").alias(name))
        out = branch if out is None else out.unionByName(branch, allowMissingColumns=True)
    return out.select(kind_col, *names, "valid", *kinds.keys())


def _valid(records: DataFrame, entity: str) -> DataFrame:
    return records.filter((F.col("entity") == entity) & F.col("valid"))


def champion_records(records: DataFrame) -> DataFrame:
    return _valid(records, "champion").withColumn("id", F.col("champion.key").try_cast("bigint"))


def item_records(records: DataFrame) -> DataFrame:
    return _valid(records, "item").withColumn("id", F.col("record_key").try_cast("bigint"))


def spell_records(records: DataFrame) -> DataFrame:
    return _valid(records, "spell").withColumn("id", F.col("spell.key").try_cast("bigint"))


def style_records(records: DataFrame) -> DataFrame:
    return _valid(records, "rune_style").withColumn("id", F.col("rune_style.id"))


def rune_records(records: DataFrame) -> DataFrame:
    """Runes inside each valid style: tree_slot = 0-based slot position."""
    return style_records(records).select(
        *PAYLOAD_COLS, F.col("id").alias("style_id"), F.posexplode("rune_style.slots").alias("tree_slot", "slot")
    ).select(*PAYLOAD_COLS, "style_id", F.col("tree_slot").cast("int").alias("tree_slot"),
             F.explode("slot.runes").alias("rune")).withColumn("id", F.col("rune.id"))


def _preferred(df: DataFrame, keys: list[str]) -> DataFrame:
    """English record first, then the newest observation, then input id."""
    return latest_per_key(df, keys, [
        (F.col("locale") == "en_US").desc_nulls_last(),
        F.col("observed_at").desc_nulls_last(),
        F.col("input_id").desc_nulls_last(),
    ])


def champion_versions(records: DataFrame) -> DataFrame:
    top = _preferred(champion_records(records), ["static_version", "id"])
    return top.select(
        "static_version", F.col("id").alias("champion_id"), F.col("champion.id").alias("key"),
        F.col("champion.partype").alias("resource_type"), "input_id",
        *[F.col("champion.stats")[s].alias(s) for s in shapes.CHAMPION_STATS])


def item_versions(records: DataFrame) -> DataFrame:
    top = _preferred(item_records(records), ["static_version", "id"])
    g = F.col("item.gold")
    return top.select("static_version", F.col("id").alias("item_id"), g["total"].alias("gold_total"),
                      g["base"].alias("gold_base"), g["sell"].alias("gold_sell"),
                      g["purchasable"].alias("purchasable"), "input_id")


def spell_versions(records: DataFrame) -> DataFrame:
    top = _preferred(spell_records(records), ["static_version", "id"])
    s = F.col("spell")
    return top.select("static_version", F.col("id").alias("spell_id"), s["id"].alias("key"),
                      s["summonerLevel"].alias("summoner_level"), s["maxrank"].alias("max_rank"), "input_id")


def rune_versions(records: DataFrame) -> DataFrame:
    styles = style_records(records).select(
        F.lit("rune_style").alias("entity"), *PAYLOAD_COLS, "id",
        F.col("rune_style.key").alias("key"), F.col("rune_style.icon").alias("icon_path"),
        F.lit(None).cast("bigint").alias("style_id"), F.lit(None).cast("int").alias("tree_slot"))
    runes = rune_records(records).select(
        F.lit("rune").alias("entity"), *PAYLOAD_COLS, "id",
        F.col("rune.key").alias("key"), F.col("rune.icon").alias("icon_path"), "style_id", "tree_slot")
    top = _preferred(styles.unionByName(runes), ["entity", "static_version", "id"])
    return top.select("entity", "static_version", "id", "key", "icon_path", "style_id", "tree_slot", "input_id")


def localizations_latest(records: DataFrame) -> DataFrame:
    null = F.lit(None).cast("string")
    parts = [
        champion_records(records).select(F.lit("champion").alias("entity"), *PAYLOAD_COLS, "id",
                                         F.col("champion.name").alias("name"), F.col("champion.title").alias("title"),
                                         F.col("champion.blurb").alias("description"), null.alias("short_description")),
        item_records(records).select(F.lit("item").alias("entity"), *PAYLOAD_COLS, "id",
                                     F.col("item.name").alias("name"), null.alias("title"),
                                     F.col("item.description").alias("description"), null.alias("short_description")),
        spell_records(records).select(F.lit("spell").alias("entity"), *PAYLOAD_COLS, "id",
                                      F.col("spell.name").alias("name"), null.alias("title"),
                                      F.col("spell.description").alias("description"), null.alias("short_description")),
        style_records(records).select(F.lit("rune_style").alias("entity"), *PAYLOAD_COLS, "id",
                                      F.col("rune_style.name").alias("name"), null.alias("title"),
                                      null.alias("description"), null.alias("short_description")),
        rune_records(records).select(F.lit("rune").alias("entity"), *PAYLOAD_COLS, "id",
                                     F.col("rune.name").alias("name"), null.alias("title"),
                                     F.col("rune.longDesc").alias("description"),
                                     F.col("rune.shortDesc").alias("short_description")),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    top = latest_per_key(allrows, ["entity", "static_version", "id", "locale"],
                         [F.col("observed_at").desc_nulls_last(), F.col("input_id").desc_nulls_last()])
    return top.select("entity", "static_version", "id", "locale", "name", "title", "description", "short_description")


def catalog_tags(records: DataFrame) -> DataFrame:
    return champion_records(records).select(
        "static_version", F.col("id").alias("champion_id"), F.explode("champion.tags").alias("tag")).distinct()


def recipe_components(records: DataFrame) -> DataFrame:
    return item_records(records).select(
        "static_version", F.col("id").alias("item_id"), F.posexplode("item.from").alias("component_slot", "c")
    ).select("static_version", "item_id", F.col("component_slot").cast("int").alias("component_slot"),
             F.col("c").try_cast("bigint").alias("component_id")).distinct()


def catalog_changes(champions: DataFrame, items: DataFrame, spells: DataFrame, runes: DataFrame,
                    records: DataFrame) -> DataFrame:
    """What each static version adds, removes and changes against the one before.

    Every entry is counted as the new one of its own version and as the old one
    of the next, so one grouping brings both together.
    """
    stats = _preferred(item_records(records), ["static_version", "id"]).select(
        "static_version", F.col("id").alias("item_id"), F.col("item.stats").cast("map<string,double>").alias("stats"))
    entries = reduce(DataFrame.unionByName, [
        _attributes("champion", champions, "champion_id", shapes.CHAMPION_STATS),
        _attributes("item", items.join(stats, ["static_version", "item_id"], "left"), "item_id",
                    ["gold_total", "gold_base", "gold_sell", "purchasable"], F.col("stats")),
        _attributes("spell", spells, "spell_id", ["summoner_level", "max_rank"]),
        _attributes("rune", runes.where("entity = 'rune'"), "id", ["style_id", "tree_slot"])])
    order = Window.partitionBy("kind").orderBy(*(k.asc_nulls_first() for k in version_key(F.col("static_version"))), "static_version")
    versions = entries.select("kind", "static_version").distinct().select(
        "*", F.lag("static_version").over(order).alias("previous_version"), F.lead("static_version").over(order).alias("next_version"))
    placed = entries.join(versions, ["kind", "static_version"])
    new = placed.select("kind", "static_version", "id", F.col("attributes").alias("new"))
    old = placed.where("next_version IS NOT NULL").select(
        "kind", F.col("next_version").alias("static_version"), "id", F.col("attributes").alias("old"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy("kind", "static_version", "id").agg(
        F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    values = F.transform(names, lambda n: F.struct(n.alias("attribute"), F.lit("changed").alias("change"),
                                                   F.col("old")[n].alias("old_value"), F.col("new")[n].alias("new_value")))
    whole = F.array(F.struct(F.lit("").alias("attribute"), F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
                             F.lit(None).cast("double").alias("old_value"), F.lit(None).cast("double").alias("new_value")))
    changes = F.when(F.col("old").isNull() | F.col("new").isNull(), whole).otherwise(
        F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"])))
    return both.join(versions.where("previous_version IS NOT NULL").drop("next_version"), ["kind", "static_version"]).select(
        "kind", "static_version", "id", "previous_version", F.inline(changes)).select(
        "kind", "static_version", "id", "attribute", "previous_version", "change", "old_value", "new_value")


def _attributes(kind: str, versions: DataFrame, key: str, names: Sequence[str], more: Column | None = None) -> DataFrame:
    """Entries of a catalog with their numbers as a map."""
    own = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*(F.col(n).cast("double") for n in names)))
    if more is not None:
        own = F.map_concat(own, F.coalesce(more, F.create_map().cast("map<string,double>")))
    return versions.where(F.col(key).isNotNull() & F.col("static_version").isNotNull()).select(
        F.lit(kind).alias("kind"), "static_version", F.col(key).cast("bigint").alias("id"), own.alias("attributes"))


def item_stats(records: DataFrame) -> DataFrame:
    return item_records(records).select(
        "static_version", F.col("id").alias("item_id"), F.explode("item.stats").alias("stat_name", "value")).distinct()


def map_attributes(records: DataFrame) -> DataFrame:
    return item_records(records).select(
        "static_version", F.col("id").alias("item_id"), F.explode("item.maps").alias("map_id", "available")).distinct()


def static_versions(champions: DataFrame, items: DataFrame, spells: DataFrame, runes: DataFrame) -> DataFrame:
    return (champions.select("static_version")
            .union(items.select("static_version"))
            .union(spells.select("static_version"))
            .union(runes.filter(F.col("entity") == "rune").select("static_version"))
            .distinct())


def version_resolution(matches: DataFrame, versions: DataFrame) -> DataFrame:
    """Newest retained static build of the same major.minor patch per
    (game_version, platform); the third part compares as an integer."""
    seen = matches.select("game_version", "platform", "patch").distinct()
    cands = versions.select(
        "static_version", F.regexp_extract("static_version", r"^(\d+\.\d+)", 1).alias("_patch"))
    joined = seen.join(cands, seen["patch"] == cands["_patch"], "left")
    top = latest_per_key(joined, ["game_version", "platform"], [
        F.split_part(F.col("static_version"), F.lit("."), F.lit(3)).try_cast("int").desc_nulls_last(),
        F.col("static_version").desc_nulls_last(),
    ])
    return top.select(
        "game_version", "platform", "static_version",
        F.when(F.col("static_version").isNull(), "unavailable").otherwise("approximate_same_patch")
        .alias("resolution_method"),
        F.lit("v1").alias("mapping_revision"))


REFERENCE_LISTS = {
    # entity: (dataset, id field, name field, silver_matches column)
    "queue": ("riot-static.queues", "queueId", "description", "queue_id"),
    "map": ("riot-static.maps", "mapId", "mapName", "map_id"),
}


def reference_with_placeholders(payloads: DataFrame, matches: DataFrame) -> DataFrame:
    out = None
    for entity, (dataset, id_field, name_field, match_col) in REFERENCE_LISTS.items():
        schema = T.StructType([T.StructField(id_field, T.StringType()), T.StructField(name_field, T.StringType())])
        published = payloads.filter(F.col("dataset") == dataset).select(
            "observed_at", "input_id", F.explode(elements(F.col("response_json"))).alias("el")
        ).select("observed_at", "input_id", F.from_json(F.to_json("el"), schema, {"mode": "PERMISSIVE"}).alias("r")) \
            .filter(F.col("r").isNotNull()) \
            .select(F.lit(entity).alias("entity"), F.col("r")[id_field].try_cast("bigint").alias("id"),
                    F.col("r")[name_field].alias("name"), "observed_at", "input_id")
        # Ids seen in matches, de-duplicated map-side first: a queue played
        # in a third of all matches still yields one placeholder row.
        seen = matches.select(F.col(match_col).alias("id")).distinct().select(
            F.lit(entity).alias("entity"), "id", F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("timestamp").alias("observed_at"), F.lit(None).cast("string").alias("input_id"))
        part = published.unionByName(seen)
        out = part if out is None else out.unionByName(part)
    out = out.filter(F.col("id").isNotNull())
    top = latest_per_key(out, ["entity", "id"], [F.col("observed_at").desc_nulls_last(),
                                                 F.col("input_id").desc_nulls_last()])
    return top.select("entity", "id", "name")


_NO_IDS = "array<bigint>"


def _safe(ids: Column) -> Column:
    """An id array, empty instead of NULL (``concat`` and ``flatten`` turn
    a single NULL input into a NULL result)."""
    return F.coalesce(ids, F.array().cast(_NO_IDS))


def _ids(entity: str, ids: Column) -> Column:
    return F.transform(_safe(ids), lambda i: F.struct(F.lit(entity).alias("entity"), i.cast("bigint").alias("id")))


def _each(arr: Column, fn) -> Column:
    """Concatenate ``fn(element)`` over an array (NULLs as empty)."""
    return _safe(F.flatten(F.transform(F.coalesce(arr, F.array()), lambda x: _safe(fn(x)))))


def identity_union(records: DataFrame, matches: DataFrame, timelines: DataFrame) -> DataFrame:
    """Distinct positive ids of every referenced catalog entity.

    Each staged table is read once: the ids a document or record refers to
    are gathered into one array per row with higher-order functions, then
    exploded once and de-duplicated (combined map-side before the shuffle).
    """
    ps = F.col("doc.info.participants")

    def styles(p):
        return p["perks"]["styles"]

    match_ids = F.concat(
        _ids("champion", F.transform(ps, lambda p: p["championId"])),
        _ids("champion", _each(F.col("doc.info.teams"), lambda t: F.transform(t["bans"], lambda b: b["championId"]))),
        _ids("item", _each(ps, lambda p: F.array(*[p[f"item{i}"] for i in range(7)]))),
        _ids("summoner_spell", _each(ps, lambda p: F.array(p["summoner1Id"], p["summoner2Id"]))),
        _ids("rune", _each(ps, lambda p: _each(styles(p), lambda st: F.transform(st["selections"], lambda x: x["perk"])))),
        _ids("rune_style", _each(ps, lambda p: F.transform(styles(p), lambda st: st["style"]))),
        _ids("stat_shard", _each(ps, lambda p: F.array(*[p["perks"]["statPerks"][k] for k in ("offense", "flex", "defense")]))),
    )
    item_types = ("ITEM_PURCHASED", "ITEM_SOLD", "ITEM_UNDO", "ITEM_DESTROYED")
    item_events = _each(F.col("doc.info.frames"), lambda fr: _each(
        F.filter(fr["events"], lambda e: e["type"].isin(*item_types)),
        lambda e: F.array(e["itemId"], e["beforeId"], e["afterId"])))
    entity = F.col("entity")
    record_ids = (
        F.when(entity == "champion", _ids("champion", F.array(F.col("champion.key").try_cast("bigint"))))
        .when(entity == "item", F.concat(
            _ids("item", F.array(F.col("record_key").try_cast("bigint"))),
            _ids("item", F.transform("item.from", lambda c: c.try_cast("bigint")))))
        .when(entity == "spell", _ids("summoner_spell", F.array(F.col("spell.key").try_cast("bigint"))))
        .when(entity == "rune_style", F.concat(
            _ids("rune_style", F.array(F.col("rune_style.id"))),
            _ids("rune", _each(F.col("rune_style.slots"), lambda sl: F.transform(sl["runes"], lambda r: r["id"])))))
    )
    found = (matches.select(F.explode(match_ids).alias("e"))
             .unionByName(timelines.select(F.explode(_ids("item", item_events)).alias("e")))
             .unionByName(records.filter("valid").select(F.explode(record_ids).alias("e"))))
    return found.select("e.entity", "e.id").filter(F.col("id") > 0).distinct()


def gold_display_catalog(champion_ids: DataFrame, versions: DataFrame, localizations: DataFrame,
                         tags: DataFrame, cache: DataFrame) -> DataFrame:
    loc = localizations.filter(F.col("entity") == "champion").select(
        "static_version", F.col("id").alias("champion_id"), "locale", F.col("name").alias("l_name"),
        F.col("title").alias("l_title"))
    tag_text = tags.groupBy("static_version", "champion_id").agg(
        F.to_json(F.array_sort(F.collect_list("tag"))).alias("v_tags"))
    cands = versions.select("static_version", "champion_id", F.col("key").alias("v_key")) \
        .join(loc, ["static_version", "champion_id"], "left") \
        .join(tag_text, ["static_version", "champion_id"], "left")
    vk = version_key(F.col("static_version"))
    top = latest_per_key(
        champion_ids.join(cands, "champion_id", "left"), ["champion_id"],
        [(F.col("locale") == "en_US").desc_nulls_last(), *[k.desc_nulls_last() for k in vk],
         F.col("locale").asc_nulls_last()])
    c = cache.select("champion_id", F.col("key").alias("c_key"), F.col("name").alias("c_name"),
                     F.col("title").alias("c_title"), F.col("tags").alias("c_tags"))
    idtext = F.col("champion_id").cast("string")
    return top.join(c, "champion_id", "left").select(
        "champion_id",
        F.coalesce("v_key", "c_key", F.concat(F.lit("Champion"), idtext)).alias("key"),
        F.coalesce("l_name", "c_name", "v_key", F.concat(F.lit("Champion "), idtext)).alias("name"),
        F.coalesce("l_title", "c_title", F.lit("")).alias("title"),
        F.coalesce("v_tags", "c_tags", F.lit("[]")).alias("tags"),
    )


def gold_latest_catalog(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Complete rune tree of the latest rune payload per (version, locale),
    styles ordered by id, as one JSON document (nulls kept)."""
    latest = latest_per_key(
        payloads.filter((F.col("dataset") == STYLE_DATASET) & (F.col("source") == "ddragon"))
        .select("payload_id", "version", "locale", "observed_at"),
        ["version", "locale"], [F.col("observed_at").desc_nulls_last(), F.col("payload_id").desc()])
    styles = style_records(records).join(latest.select("payload_id"), "payload_id", "left_semi") \
        .select(F.col("static_version").alias("version"), "locale",
                F.struct(F.col("id").alias("_id"), F.to_json(F.col("rune_style"), {"ignoreNullFields": "false"})
                         .alias("_text"), F.col("rune_style").alias("style")).alias("s"))
    grouped = styles.groupBy("version", "locale").agg(F.array_sort(F.collect_list("s")).alias("_styles"))
    return grouped.select("version", "locale", F.to_json(F.transform("_styles", lambda s: s["style"]),
                                                         {"ignoreNullFields": "false"}).alias("styles"))




def catalog_flatten(styles_text: DataFrame) -> DataFrame:
    """Id -> name/icon lookup of the styles and runes of a catalog text."""
    styles = styles_text.select(F.explode(F.from_json("styles", T.ArrayType(spark_type(shapes.STYLE)))).alias("s"))
    style_rows = styles.select(F.lit("style").alias("kind"), F.col("s.id").alias("id"),
                               F.col("s.name").alias("name"), F.col("s.icon").alias("icon"))
    rune_rows = styles.select(F.explode("s.slots").alias("slot")).select(F.explode("slot.runes").alias("r")) \
        .select(F.lit("rune").alias("kind"), F.col("r.id").alias("id"), F.col("r.name").alias("name"),
                F.col("r.icon").alias("icon"))
    rows = style_rows.unionByName(rune_rows)
    return latest_per_key(rows, ["kind", "id"], [F.col("name").asc_nulls_last(), F.col("icon").asc_nulls_last()])

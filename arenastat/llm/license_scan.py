"""Licence scans: what licence each file of a tree is under.

Notices are compared with templates by the cosine of their TF-IDF vectors.  A
template may stand anywhere: around each word that speaks of a licence, as many
words are compared as the template has, over the ends of lines.  A licence file
is also compared as a whole with full licence texts, and an SPDX identifier
names the licence itself.  A file without a notice of its own gets the licence
of the nearest folder above it that has a licence file.  Everything is built
from DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public "
    "License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for "
    "more details.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: Customary notices, headers and opening sentences of licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU_HEADER.format("Affero ", "3")),
    # The opening alone doesn't tell which of the family's licences follows.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used "
     "to endorse or promote products derived from this software without specific prior written permission."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _GNU_HEADER.format("", "2")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU_HEADER.format("", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser ", "2.1")),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser ", "3")),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
#: Words that name a licence; a text without those of a template is not under its licence.
NAMES = {"apache", "mit", "gnu", "lesser", "affero", "endorse", "mozilla", "creative", "cc", "sa", "nc", "sharealike", "noncommercial"}
ANCHOR = r"^(licen[sc]e[sd]?|permission|redistribution)$"
SPDX = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+[A-Za-z0-9.+-]+)*)"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"


def _terms(text: Column) -> Column:
    """Lower-case words, with ``v3`` as ``3``."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.regexp_replace(w, r"^v(?=\d)", ""))


def _plain_terms(text: str) -> list[str]:
    return [re.sub(r"^v(?=\d)", "", w) for w in re.findall(r"[^\W_]+", text.lower())]


def _full_texts() -> list[tuple[str, str]]:
    folder = resources.files("arenastat.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def _notices(files: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``at`` and ``notice`` (its terms) of every place
    where a template may stand, and of each whole licence file."""
    shapes = set()
    for _, text in TEMPLATES:
        terms = _plain_terms(text)
        shapes.add((next(k for k, w in enumerate(terms) if re.match(ANCHOR, w)), len(terms)))
    worded = files.where(F.col("text").rlike("(?i)licen[sc]e|permission|redistribution")).select(
        "doc_id", "path", _terms("text").alias("terms"))
    anchors = F.filter(F.transform("terms", lambda w, k: F.when(w.rlike(ANCHOR), k)), lambda k: k.isNotNull())
    shape = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(n).alias("size")) for b, n in sorted(shapes))))
    begin = F.col("at") - F.col("before")
    around = worded.select("*", F.explode(anchors).alias("at")).select("*", shape.alias("shape")).select("*", "shape.*").select(
        "doc_id", "path", "at", F.slice("terms", F.greatest(begin, F.lit(0)) + 1, F.col("size") + F.least(begin, F.lit(0))).alias("notice"))
    whole = worded.where(F.col("path").rlike(LICENSE_FILE)).select("doc_id", "path", F.lit(-1).alias("at"), F.col("terms").alias("notice"))
    return around.union(whole).withColumn("print", F.xxhash64("notice"))


def _matched(notices: DataFrame, least: float) -> DataFrame:
    """``print``, ``license`` and ``cosine`` of each distinct notice near a template."""
    spark = notices.sparkSession
    templates = [(name, Counter(_plain_terms(text))) for name, text in (*TEMPLATES, *_full_texts())]
    # Words count by how few templates have them, so a file's licence does not depend on other files.
    texts = Counter(w for _, terms in templates for w in terms)
    unknown = math.log(len(templates)) + 1
    idf = {w: unknown - math.log(n) for w, n in texts.items()}
    weights = spark.createDataFrame(list(idf.items()), "term string, idf double")
    known = spark.createDataFrame([(k, w, n * idf[w]) for k, (_, terms) in enumerate(templates) for w, n in terms.items()],
                                  "template int, term string, v double")
    about = spark.createDataFrame(
        [(k, name, sorted(NAMES & set(terms)) if k < len(TEMPLATES) else [], math.sqrt(sum((n * idf[w]) ** 2 for w, n in terms.items())))
         for k, (name, terms) in enumerate(templates)], "template int, license string, names array<string>, b double")
    distinct = notices.select("print", "notice").dropDuplicates(["print"])
    ours = (distinct.select("print", F.explode("notice").alias("term")).groupBy("print", "term").agg(F.count("*").alias("n"))
            .join(F.broadcast(weights), "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(unknown))))
    lengths = ours.groupBy("print").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("a"))
    products = ours.join(F.broadcast(known), "term").groupBy("print", "template").agg(
        F.sum(F.col("w") * F.col("v")).alias("product"),
        F.collect_set(F.when(F.col("term").isin(*sorted(NAMES)), F.col("term"))).alias("named"))
    near = products.join(lengths, "print").join(F.broadcast(about), "template").withColumn(
        "cosine", F.col("product") / (F.col("a") * F.col("b")))
    return near.where((F.col("cosine") >= least) & (F.size(F.array_except("names", "named")) == 0)).groupBy("print").agg(
        F.max_by("license", F.struct("cosine", -F.col("template"))).alias("license"), F.max("cosine").alias("cosine"))


def scan(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``doc_id``, ``path``, ``license`` and ``origin`` of every file.

    ``files`` has ``doc_id``, ``path`` (folders divided by ``/``) and ``text``.
    ``origin`` is ``notice`` for a file's own notice (an SPDX identifier, else a
    whole licence text, else the first notice near a template,
    the longest likeness first), ``folder`` for an inherited licence and
    null without one.  Of several licence files in a folder the one whose path
    sorts first counts.  Null texts have no notice, and files with a null path
    inherit nothing.
    """
    found = _notices(files)
    named = F.regexp_replace(F.regexp_extract("text", SPDX, 1), r"-(only|or-later)\b", "")
    own = (found.join(_matched(found, least), "print").select(
        "doc_id", "path", "license", "at", (F.col("cosine") * F.size("notice")).alias("likeness"))
           .union(files.select("doc_id", "path", named.alias("license"), F.lit(-2), F.lit(1.0)).where("license <> ''"))
           .groupBy("doc_id", "path").agg(F.min_by("license", F.struct("at", -F.col("likeness"))).alias("license")))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    licences = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min_by("license", F.struct("path", "doc_id")).alias("license"))

    # Each distinct folder looks for a licence in itself and in all folders above it.
    names = F.split("folder", "/")
    above = (files.select(folder.alias("folder")).where("folder IS NOT NULL").distinct()
             .select(F.col("folder").alias("of"), F.explode(F.transform(
                 F.sequence(F.lit(0), F.size(names)), lambda n: F.struct(
                     n.alias("depth"), F.array_join(F.slice(names, F.lit(1), n), "/").alias("folder")))).alias("up"))
             .select("of", "up.*"))
    inherited = above.join(licences, "folder").groupBy("of").agg(F.max_by("license", "depth").alias("from_folder"))

    rows = files.select("doc_id", "path", folder.alias("of"))
    own = own.withColumnsRenamed({"doc_id": "own_id", "path": "own_path"})
    return (rows.join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
            .join(inherited, "of", "left")
            .select("doc_id", "path", F.coalesce("license", "from_folder").alias("license"),
                    F.when(F.col("license").isNotNull(), "notice").when(F.col("from_folder").isNotNull(), "folder")
                    .alias("origin")))

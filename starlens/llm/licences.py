"""Licence of every file of a tree, from its own notice or the nearest folder's licence file.

A notice is a paragraph or a line that speaks of a licence: the header of a source file,
however it is wrapped and commented, the heading or the grant of a licence file, or an SPDX
line. It is compared with known licence texts by the cosine of TF-IDF weights. Files
without one take the licence of the closest folder above them that holds a licence file.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices, file headers and headings of common licences, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted under the BSD license."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                "You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("GPL-2.0", "This program is free software under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: The GNU licences: name, version and date in the heading of the licence file.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
GNU_NOTICES = [
    "This work is licensed under the {name}, version {version}.",
    "Licensed under the {name}, version {version}.",
    "{name} Version {version}, {date}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
]
TEMPLATES = NOTICES + [(spdx, text.format(name=name, version=version, date=date)) for spdx, name, version, date in GNU for text in GNU_NOTICES]
TEMPLATES += [(spdx, f"SPDX-License-Identifier: {spdx}{ending}") for spdx in sorted({spdx for spdx, _ in TEMPLATES})
              for ending in (("", "-only", "-or-later") if "GPL" in spdx else ("",))]
NOTICE = r"(?i)licen[cs]e|copyright|spdx|public domain|permission is hereby|redistribution and use"
#: Between paragraphs: a line without letters or digits, such as a bare comment mark.
GAP = r"\n[^\p{L}\p{N}\n]*\n"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"
LEAST_COSINE = 0.7


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)", -1), "")


def _weights(rows: DataFrame, key: str, rarity: DataFrame, n: int) -> DataFrame:
    """``key, term, weight`` of unit length for each text; terms of no template count as rarest."""
    rows = rows.select(key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))
    rows = rows.join(F.broadcast(rarity), "term", "left")
    rows = rows.withColumn("weight", F.col("tf") * (F.log((n + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1))
    norms = rows.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return rows.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_notices(notices: DataFrame) -> DataFrame:
    """``notice, licence, cosine`` for each notice of ``notice, text`` that is close enough to a known licence.

    ``notice`` is a number that stands for the text, so that only single terms are moved. A
    repeated notice has all its counts multiplied alike, which leaves its cosine as it is.
    Ties go to the first licence by name.
    """
    known = notices.sparkSession.createDataFrame([(i, name, text) for i, (name, text) in enumerate(TEMPLATES)], "template int, licence string, text string")
    rarity = known.select("template", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    templates = _weights(known, "template", rarity, len(TEMPLATES)).withColumnRenamed("weight", "other").join(known.select("template", "licence"), "template")
    found = (_weights(notices, "notice", rarity, len(TEMPLATES)).join(F.broadcast(templates), "term")
             .groupBy("notice", "template", "licence").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine")).where(F.col("cosine") >= LEAST_COSINE))
    best = found.groupBy("notice").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "licence")).alias("best"))
    return best.select("notice", "best.licence", (-F.col("best.far")).alias("cosine"))


def scan_licences(files: DataFrame) -> DataFrame:
    """``path, licence, cosine, found``, one row for each row of ``files`` (``path, text``).

    ``found`` is ``notice`` for a licence of the file's own text, ``folder`` for one taken
    from a licence file above it, else null as is the licence. Every paragraph and line of a
    text is searched. The closest notice wins, then the first licence by name. Null texts
    have no notice, null paths no folder. Rows of one path are judged each by their own text.
    """
    speaks = lambda x: x.rlike(NOTICE)
    paragraphs = F.filter(F.split(F.coalesce("text", F.lit("")), GAP, -1), speaks)
    notices = F.flatten(F.transform(paragraphs, lambda p: F.array_distinct(F.concat(F.array(p), F.filter(F.split(p, "\n", -1), speaks)))))
    files = files.select("path", F.xxhash64("path", "text").alias("file"), notices.alias("notices"), F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"))
    noticed = files.select("path", "file", "folder", F.explode("notices").alias("text")).withColumn("notice", F.xxhash64("text"))
    marked = noticed.drop("text").join(match_notices(noticed.select("notice", "text")), "notice")
    own = marked.groupBy("file").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("own"))
    holders = (marked.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE))
               .groupBy("folder").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("above")))
    # Each folder with all folders above it, the root ('') included; folders are few beside files.
    parts = F.split("folder", "/")
    above = files.select("folder").distinct().select(
        "folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(
            k.alias("depth"), F.array_join(F.slice(parts, F.lit(1), k), "/").alias("name")))).alias("a"))
    nearest = (above.join(holders.withColumnRenamed("folder", "name"), F.col("a.name") == F.col("name"))
               .groupBy("folder").agg(F.max(F.struct("a.depth", "above")).alias("near")))
    rows = files.select("path", "file", "folder").join(own, "file", "left").join(nearest, "folder", "left")
    best = F.coalesce("own", "near.above")
    return rows.select("path", best["licence"].alias("licence"), (-best["far"]).alias("cosine"),
                       F.when(F.col("own").isNotNull(), "notice").when(F.col("near").isNotNull(), "folder").alias("found"))

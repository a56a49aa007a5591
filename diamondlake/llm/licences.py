"""Licences of files: notices compared with templates, then inherited from directories.

Notices are the lines of a file that speak of a licence, and the whole text of
licence files. Notices and templates become sparse TF-IDF vectors, with the
document frequencies of all notices, and a file has the licence whose template has
the highest cosine with one of its notices. A mere reservation of all rights gives way
to any other notice of the file. Files without a notice take the licence
of the nearest directory above them that has a licence file, which is null if that
file has none of the known licences.

Notices repeat word for word, so each distinct one is compared once. Where
several licences are equally close, the first by name is taken. Null texts count as
empty; files with null paths only have the licence of their own notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from diamondlake.llm.frames import cut, whole

#: Open licences are often preceded by this line, so it counts only where a file states nothing else.
RESERVATION = "All rights reserved."


def _gnu(title: str, version: str) -> tuple[str, str]:
    """The usual statements for a licence of the GNU family."""
    return (f"This work is licensed under the GNU {title}, version {version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as "
            f"published by the Free Software Foundation, version {version}.")


#: Notices by SPDX licence identifier: the usual one-line statements and the opening words of the licence or its header.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    "Apache-1.1": ("Licensed under the Apache License, Version 1.1.", "The Apache Software License, Version 1.1"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                     "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
                     "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "AGPL-3.0-only": _gnu("Affero General Public License", "3"),
    "GPL-2.0-only": _gnu("General Public License", "2"),
    "GPL-3.0-only": _gnu("General Public License", "3"),
    "LGPL-2.1-only": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0-only": _gnu("Lesser General Public License", "3"),
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Proprietary": (RESERVATION, "All rights reserved. No part may be copied or distributed without written permission.",),
}
NOTICE = r"(?i)licen[sc]e|all rights reserved|permission is hereby|redistribution and use"
#: Source code in a file like license.py is no licence text.
LICENCE_FILE = r"(?i)^(?:licen[sc]e|copying|unlicense)(?:[.-][^/]*)?$(?<!\.(?:py|js|ts|java|c|h|cc|cpp|cs|go|rs|rb|php|sh))"
LEAST_COSINE = 0.5


def _terms(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), "")


def closest_templates(notices: DataFrame, templates=None, least: float = LEAST_COSINE) -> DataFrame:
    """For distinct texts (``notice``, told apart by ``digest``), the closest ``licence``, its cosine, ``score``, and whether it only reserves all rights, ``bare``."""
    spark = notices.sparkSession
    given = [(name, n, text) for name, texts in (templates or TEMPLATES).items()
             for n, text in enumerate((*texts, f"SPDX-License-Identifier: {name}"))]
    bare = [F.struct(F.lit(name), F.lit(n)) for name, n, text in given if text == RESERVATION]
    known = spark.createDataFrame(given, "licence string, n int, text string")
    terms = cut(notices.select("digest", F.explode(_terms("notice")).alias("term")).groupBy("digest", "term")
                .agg(F.count(F.lit(1)).alias("times")))
    total = notices.count()
    frequency = terms.groupBy("term").agg(F.count(F.lit(1)).alias("notices"))
    weight = F.col("times") * (1 + F.log((1 + F.lit(total)) / (1 + F.coalesce("notices", F.lit(0)))))
    ours = terms.join(frequency, "term").select("digest", "term", weight.alias("w"))
    theirs = (known.select("licence", "n", F.explode(_terms("text")).alias("term")).groupBy("licence", "n", "term")
              .agg(F.count(F.lit(1)).alias("times")).join(frequency, "term", "left")
              .select("licence", "n", "term", weight.alias("v")))
    theirs = cut(theirs.join(theirs.groupBy(F.col("licence").alias("l"), F.col("n").alias("m"))
                             .agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("length")),
                             (F.col("licence") == F.col("l")) & (F.col("n") == F.col("m")))
                 .select("licence", "n", "term", (F.col("v") / F.col("length")).alias("v")))
    lengths = ours.groupBy(F.col("digest").alias("of")).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    dots = ours.join(F.broadcast(theirs), "term").groupBy("digest", "licence", "n").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    return (dots.join(lengths, F.col("digest") == F.col("of")).withColumn("score", F.col("dot") / F.col("length"))
            .where(F.col("score") >= least).groupBy("digest")
            .agg(F.min(F.struct((-F.col("score")).alias("far"), "licence", "n")).alias("best"))
            .select("digest", "best.licence", (-F.col("best.far")).alias("score"),
                    F.struct("best.licence", "best.n").isin(*bare).alias("bare") if bare else F.lit(False).alias("bare")))


def file_licences(files: DataFrame, file_id: str = "doc_id", path: str = "path", text: str = "text", templates=None) -> DataFrame:
    """One row per file: its id, ``path``, ``licence``, ``score`` and ``declared_in``, the file or directory that states it."""
    named = files.select(F.col(file_id).alias("id"), F.col(path).alias("path"), whole(text).alias("text"))
    is_licence = F.coalesce(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE), F.lit(False))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(NOTICE))), lambda line: F.trim(line))
    stated = cut(named.select("id", "path", is_licence.alias("is_licence"), F.explode(F.array_distinct(
        F.when(is_licence, F.array_append(lines, F.col("text"))).otherwise(lines))).alias("notice")).withColumn("digest", F.unhex(F.md5(F.col("notice").cast("binary")))))
    closest = closest_templates(stated.groupBy("digest").agg(F.first("notice").alias("notice")), templates)
    own = cut(stated.drop("notice").join(closest, "digest").groupBy("id", "path").agg(
        F.min(F.struct("bare", (-F.col("score")).alias("far"), "licence")).alias("best"), F.first("is_licence").alias("is_licence"))
        .select("id", "path", "best", "best.licence", (-F.col("best.far")).alias("score"), "is_licence"))

    above = F.regexp_replace("path", r"/?[^/]*$", "")
    # a licence file that matches no template has no licence to pass on, but ends the search all the same
    directories = (own.where("is_licence").select("path", "best")
                   .unionByName(named.where(is_licence).select("path"), allowMissingColumns=True)
                   .groupBy(above.alias("directory")).agg(F.min("best").alias("best")))
    parts = F.split(above, "/")
    each_above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    without = named.select("id", "path").join(own.select(F.col("id").alias("i"), F.col("path").alias("p")),
                                              F.col("id").eqNullSafe(F.col("i")) & F.col("path").eqNullSafe(F.col("p")), "left_anti")
    inherited = (without.distinct().select("id", "path", F.explode(F.array_distinct(each_above)).alias("directory"))
                 .join(directories, "directory").groupBy("id", "path")
                 .agg(F.max_by(F.struct("best", "directory"), F.length("directory")).alias("near"))
                 .select("id", "path", "near.best.licence", (-F.col("near.best.far")).alias("score"), F.col("near.directory").alias("declared_in")))
    found = own.select("id", "path", "licence", "score", F.col("path").alias("declared_in")).unionByName(inherited).select(
        F.col("id").alias("i"), F.col("path").alias("p"), "licence", "score", "declared_in")
    return named.join(found, F.col("id").eqNullSafe(F.col("i")) & F.col("path").eqNullSafe(F.col("p")), "left").select(
        F.col("id").alias(file_id), "path", "licence", "score", "declared_in")

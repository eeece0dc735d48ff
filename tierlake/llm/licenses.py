"""Licences of files, with SQL functions only.

Every line that speaks of rights is compared with templates of licence texts
by the cosine of sparse TF-IDF vectors, a long line in overlapping runs of
words. Licences of one family differ in a word or a number, so a line must also
have the name and version of the licence. A file has the licence of its best
line. A file without any inherits from the licence file of the nearest folder
above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.tables import keep

_GNU = "(?<!lesser )(?<!library )(?<!affero )general public|(^| )gpl"

#: For each licence, what a line in lower case and without punctuation must say, and wordings to compare it with.
TEMPLATES = {
    "AGPL-3.0": (("affero|agpl", "3"), "Licensed under the GNU Affero General Public License, version 3", "Licensed under the AGPL v3"),
    "Apache-1.1": (("apache", "1.1"), "Licensed under the Apache Software License, Version 1.1"),
    "Apache-2.0": (("apache", "2"), "Licensed under the Apache License, Version 2.0"),
    "BSD-2-Clause": (("bsd 2 clause|2 clause bsd|simplified bsd", ""), "Licensed under the BSD 2-Clause License", "Licensed under the Simplified BSD License"),
    "BSD-3-Clause": (("bsd 3 clause|3 clause bsd|new bsd|redistribution and use in source", ""), "Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "CC-BY-4.0": (("(cc by|commons attribution) 4", "4"), "Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": (("(by nc|attribution noncommercial) 4", "4"), "Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": (("(by sa|attribution sharealike) 4", "4"), "Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "EPL-1.0": (("eclipse public|epl", "1"), "Licensed under the Eclipse Public License, v. 1.0"),
    "EPL-2.0": (("eclipse public|epl", "2"), "Licensed under the Eclipse Public License, v. 2.0"),
    "GPL-2.0": ((_GNU, "2"), "This work is licensed under the GNU General Public License, version 2", "Licensed under the GPL v2"),
    "GPL-3.0": ((_GNU, "3"), "This work is licensed under the GNU General Public License, version 3", "Licensed under the GPL v3"),
    "ISC": (("isc licen[cs]e|for any purpose with or without fee", ""), "Released under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL-2.1": (("lesser general|lgpl", "2.1"), "This library is licensed under the GNU Lesser General Public License, version 2.1", "Licensed under the LGPL v2.1"),
    "LGPL-3.0": (("lesser general|lgpl", "3"), "This library is licensed under the GNU Lesser General Public License, version 3", "Licensed under the LGPL v3"),
    "MIT": (("mit licen[cs]e|hereby granted free of charge", ""), "Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    "MPL-1.1": (("mozilla public|mpl", "1.1"), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1"),
    "MPL-2.0": (("mozilla public|mpl", "2"), "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
}
#: A line that names its licence by identifier needs no comparison.
SPDX = r"(?i)spdx-license-identifier:\s*([a-z0-9.+-]*[a-z0-9])"
#: Such a line grants nothing under the licence that it names.
DENIAL = r"(^| )(not|never|no longer) (\w+ ){0,2}(licen[cs]ed|released|distributed|available|covered|subject|permitted)"
#: A line without any of these speaks of no licence.
RIGHTS = r"(?i)licen[cs]|copyright|permission|permitted|redistribut|spdx"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
LEAST_LIKENESS = 0.5
#: Longer lines are cut into runs of so many words, one every RUN_STEP words, so each wording of up to 17 words is whole in one.
RUN_WORDS, RUN_STEP = 24, 8


def _words(text: Column) -> Column:
    parted = F.regexp_replace(F.lower(text), r"gplv(?=\d)", "gpl v")
    return F.regexp_extract_all(parted, F.lit("[a-z0-9.]*[a-z0-9]"), F.lit(0))


def _runs(words: Column) -> Column:
    """All words of a short line, or overlapping runs that cover a long one."""
    last = F.ceil(F.greatest(F.size(words) - RUN_WORDS, F.lit(0)) / RUN_STEP).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(words, k * RUN_STEP + 1, RUN_WORDS))


def _named(line: Column) -> Column:
    """The licences whose name and version stand in ``line``, words parted by single spaces."""
    def version(number: str) -> str:
        return rf"(^|[ v]){number.replace('.', '[.]')}([.]0)?( |$)" if number else ""

    return F.array_compact(F.array(*[F.when(line.rlike(name) & line.rlike(version(number)), F.lit(licence))
                                     for licence, ((name, number), *_) in TEMPLATES.items()]))


def license_lines(files: DataFrame) -> DataFrame:
    """``path``, ``line``, ``license``, ``likeness``: the licence of each line that names or words one.

    An SPDX identifier counts as it is, without ``-only`` and ``-or-later``.
    """
    spark = files.sparkSession
    lines = keep(files.select("path", F.posexplode(F.split("text", "\n")).alias("line", "said"))
                 .filter(F.col("said").rlike(RIGHTS)), "rights-lines")
    stated = F.regexp_replace(F.regexp_extract("said", SPDX, 1), "(?i)-(only|or-later)$", "")
    spdx = lines.select("path", "line", stated.alias("license"), F.lit(1.0).alias("likeness")).filter("license <> ''")
    runs = (lines.filter(~F.col("said").rlike(SPDX)).select("path", "line", _words(F.col("said")).alias("words"))
            .select("path", "line", F.posexplode(_runs(F.col("words"))).alias("run", "words"))
            .withColumn("named", _named(F.array_join("words", " ")))
            .filter((F.size("named") > 0) & ~F.array_join("words", " ").rlike(DENIAL)))
    said = runs.select("path", "line", "run", "named", F.explode(F.array_distinct("words")).alias("term")).distinct()
    templates = spark.createDataFrame([(name, text) for name, (_, *texts) in TEMPLATES.items() for text in texts],
                                      "license string, wording string").select(
        "license", "wording", F.explode(F.array_distinct(_words(F.col("wording")))).alias("term"))
    rarity = F.log(1 + F.lit(float(sum(len(texts) - 1 for texts in TEMPLATES.values()))) / F.count("*"))
    weights = templates.groupBy("term").agg(rarity.alias("weight"))
    unknown = F.lit(1.0)  # of words that no template has
    vectors = templates.join(weights, "term")
    lengths = vectors.groupBy("license", "wording").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_length"))
    known = said.join(F.broadcast(weights), "term", "left").withColumn("weight", F.coalesce("weight", unknown))
    sizes = known.groupBy("path", "line", "run").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("line_length"))
    dots = (said.join(F.broadcast(vectors), "term").filter(F.array_contains("named", F.col("license")))
            .groupBy("path", "line", "run", "license", "wording").agg(F.sum(F.col("weight") ** 2).alias("dot")))
    likeness = F.col("dot") / F.col("line_length") / F.col("template_length")
    return (dots.join(sizes, ["path", "line", "run"]).join(F.broadcast(lengths), ["license", "wording"])
            .select("path", "line", "license", likeness.alias("likeness")).filter(F.col("likeness") >= LEAST_LIKENESS)
            .unionByName(spdx).groupBy("path", "line").agg(F.max(F.struct("likeness", "license")).alias("best"))
            .select("path", "line", "best.license", "best.likeness"))


def _folders(path: Column) -> Column:
    """All folders above a path, from the root (an empty name) down."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def find_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``likeness``, ``inherited_from`` for every path of ``files``.

    ``files`` has ``path`` and ``text``. ``license`` is NULL where neither the
    file nor a folder above it has one, also for NULL paths. Between equally
    good licences the last name in the alphabet wins. Repeated paths count as
    one file.
    """
    best = license_lines(files).groupBy("path").agg(F.max(F.struct("likeness", "license")).alias("own"))
    paths = files.select("path").distinct().join(best, "path", "left")
    given = (best.filter(F.col("path").rlike(LICENSE_FILE))
             .select(F.regexp_replace("path", "/?[^/]*$", "").alias("folder"), "path", "own")
             .groupBy("folder").agg(F.max(F.struct("own", "path")).alias("given")))
    heirs = (paths.filter("own IS NULL AND path IS NOT NULL").select("path", F.explode(_folders(F.col("path"))).alias("folder"))
             .join(given, "folder").groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "given")).alias("near")))
    return paths.join(heirs, "path", "left").select(
        "path", F.coalesce("own.license", "near.given.own.license").alias("license"),
        F.coalesce("own.likeness", "near.given.own.likeness").alias("likeness"),
        F.col("near.given.path").alias("inherited_from"))

"""Finding people by name, allowing for misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable_name(name: str) -> Column:
    """A name in lower case, with one space for each run of ASCII white space and none at its ends.

    Every character is lowered on its own: two letters that Spark would lower
    by their surroundings, or to two characters, are replaced first.
    """
    return F.trim(F.regexp_replace(F.lower(F.translate(name, "İΣ", "iσ")), r"[\x09-\x0D\x20]+", " "))


def _with_cuts(names: DataFrame, cuts: int) -> DataFrame:
    """``name`` next to every ``key`` that is left after taking out at most ``cuts`` of its characters."""
    keys = F.array("name")
    for _ in range(cuts):
        keys = F.array_distinct(F.concat(keys, F.flatten(F.transform(keys, lambda k: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(k), F.lit(1))),
            lambda i: F.concat(F.substring(k, F.lit(1), i - 1), F.substring(k, i + 1, F.char_length(k))))))))
    return names.select("name", F.explode(keys).alias("key"))


def nearest_names(wanted: DataFrame, known: DataFrame, max_edits: int = 1) -> DataFrame:
    """For each distinct ``name`` of ``wanted``, the people in ``known`` whose names are nearest.

    ``known`` has ``id`` and ``name``. Distance is the least number of characters
    to insert, delete or replace. Returns ``name``, ``edits``, ``candidates``
    (people at that distance) and ``matched_id`` (the person, if there is only
    one); names without anyone within ``max_edits``, NULL and empty ones are left out.

    Two names at most ``max_edits`` apart become equal once up to so many
    characters are taken out of each, so names meet by what such cuts leave.
    Only distinct names are cut and joined: a name that many rows share is
    one row here. A name of n characters has about n ** max_edits cuts.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    people = known.where("name <> ''").groupBy("name").agg(F.countDistinct("id").alias("people"), F.min("id").alias("id"))
    sought = _with_cuts(wanted.where("name <> ''").select("name").distinct(), max_edits).alias("w")
    there = _with_cuts(people.select("name"), max_edits).alias("k")
    edits = F.levenshtein("w.name", "k.name")
    pairs = (sought.join(there, F.col("w.key") == F.col("k.key")).where(edits <= max_edits)
             .select(F.col("w.name").alias("wanted"), F.col("k.name").alias("name"), edits.alias("edits")).distinct())
    found = pairs.join(people, "name").groupBy("wanted", "edits").agg(F.sum("people").alias("candidates"), F.min("id").alias("id"))
    best = found.groupBy("wanted").agg(F.min(F.struct("edits", "candidates", "id")).alias("best"))
    return best.select(F.col("wanted").alias("name"), "best.edits", "best.candidates",
                       F.when(F.col("best.candidates") == 1, F.col("best.id")).alias("matched_id"))

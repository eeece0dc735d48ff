"""Linking credit scores to customers by the holder's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.names import comparable_name, nearest_names
from tierlake.sources.tables import read_table


def credit_holder_links(spark: SparkSession, source_dir: str, max_edits: int = 1) -> DataFrame:
    """The customer whose name is nearest to the holder's, for every credit score.

    The customer key of a score is not used: it may belong to anyone. Case and
    extra white space do not matter. Scores whose holder is like nobody, or has
    no name, keep a row without a match.
    """
    scores = read_table(spark, source_dir, "credit_score").select(F.col("id").alias("credit_id"), F.col("name").alias("holder")).distinct()
    scores = scores.withColumn("sought", comparable_name("holder"))
    people = read_table(spark, source_dir, "customers").select("id", comparable_name("name").alias("name"))
    links = nearest_names(scores.select(F.col("sought").alias("name")), people, max_edits)
    return scores.join(links, F.col("sought") == F.col("name"), "left").select(
        "credit_id", "holder", "edits", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "matched_id")


_COMPARABLE = r"trim(regexp_replace(lower(name), '[\x09-\x0D\x20]+', ' ', 'g'), ' ')"
CREDIT_HOLDERS_SQL = f"""
WITH people AS (SELECT DISTINCT id, {_COMPARABLE} AS name FROM customers WHERE {_COMPARABLE} <> ''),
scores AS (SELECT DISTINCT id AS credit_id, name AS holder, {_COMPARABLE} AS sought FROM credit_score),
names AS (SELECT name FROM people UNION SELECT sought FROM scores WHERE sought <> ''),
cuts AS (SELECT name, i, substring(name, 1, i - 1) AS head, substring(name, i + 1) AS tail
         FROM (SELECT name, unnest(range(1, length(name) + 1)) AS i FROM names)),
pairs AS (SELECT name AS a, name AS b, 0 AS edits FROM names
          UNION SELECT x.name, y.name, 1 FROM cuts x JOIN cuts y USING (i, head, tail) WHERE x.name <> y.name
          UNION SELECT x.name, y.name, 1 FROM cuts x JOIN names y ON x.head || x.tail = y.name
          UNION SELECT y.name, x.name, 1 FROM cuts x JOIN names y ON x.head || x.tail = y.name),
near AS (SELECT a, edits, count(*) AS candidates, min(id) AS id FROM pairs JOIN people ON name = b GROUP BY a, edits)
SELECT credit_id, holder, edits, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN id END AS matched_id
FROM scores LEFT JOIN (SELECT * FROM near QUALIFY row_number() OVER (PARTITION BY a ORDER BY edits) = 1) ON a = sought"""
"""The links at one edit at most."""

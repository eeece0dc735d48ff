"""Mixing sources to target weights under a token budget.

The budget flows down a tree of groups, such as domain, language and source.
Among siblings it follows their weights; what a group cannot supply goes to
its siblings first and only then, because the whole family is exhausted, to
the relatives of its parent. Each leaf gives whole epochs and the beginning of
one more, in an order that the seed and the epoch decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.tables import keep, read_texts

#: A leaf's random order is cut into so many slices; only the one that holds the end is looked at row by row.
SLICES = 4096
#: Shares of the languages in the default mix.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its rows by ``weight``, none above its ``supply``."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    fullness = F.col("supply") / F.col("weight")
    order = family.orderBy(fullness, *[c for c in nodes.columns if c not in ("budget", "weight", "supply")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    rate = nodes.withColumn("rate", left / F.sum("weight").over(after)).withColumn(
        "level", F.max(F.when(fullness > F.col("rate"), F.col("rate"))).over(family))
    share = F.when(fullness <= F.col("rate"), F.col("supply")).otherwise(F.col("level") * F.col("weight"))
    return rate.withColumn("budget", F.least(F.greatest(share, F.lit(0.0)), F.col("supply"))).drop("rate", "level")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], tokens: float, weights: dict[str, dict[str, float]],
                 most_epochs: int) -> DataFrame:
    """``budget`` tokens for each leaf of (``levels``, ``tokens``); ``weights`` are by level and value, else 1."""
    given = None
    for depth, level in enumerate(levels):
        path, parent = list(levels[:depth + 1]), list(levels[:depth])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(most_epochs)).alias("supply"))
        known = [x for value, w in weights.get(level, {}).items() for x in (F.lit(value), F.lit(float(w)))]
        weight = F.coalesce(F.create_map(*known)[F.col(level)], F.lit(1.0)) if known else F.lit(1.0)
        nodes = nodes.withColumn("weight", weight)
        nodes = nodes.join(given, parent) if parent else nodes.withColumn("budget", F.lit(float(tokens)))
        given = _share_out(nodes, parent).select(*path, "budget")
    return given


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: dict[str, dict[str, float]] | None = None,
                budget_share: float = 0.5, most_epochs: int = 2, seed: int = 1) -> DataFrame:
    """Rows of ``docs`` in the target mix, with ``epoch``: a row that is repeated comes once per epoch.

    A column ``epoch`` that ``docs`` already has is replaced.

    ``levels`` names the columns from the top of the tree to its leaves; NULL
    counts as a group of its own. The budget is a share of all tokens (runs of
    characters other than white space). No leaf gives more than
    ``most_epochs`` times its tokens or more than its budget. Rows with equal
    ids stay together; texts without tokens cost nothing and come with the rest.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    # A mark before each value keeps NULL apart from empty text.
    groups = [F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit("")).alias(n) for c, n in zip(levels, names)]
    sizes = keep(docs.select(*groups, F.col("doc_id"), F.coalesce(
        F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")), "token-counts")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    by_name = {n: {f"={value}": w for value, w in (weights or {}).get(c, {}).items()} for c, n in zip(levels, names)}
    plan = keep(leaf_budgets(leaves, names, total * budget_share, by_name, most_epochs).join(leaves, names).select(
        *names, F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9).alias("whole"),
        (F.col("budget") % F.greatest("tokens", F.lit(1))).alias("rest")), "leaf-plan")

    # The order of the epoch that is only begun; its slices are summed before any row is ranked.
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")
    placed = sizes.join(plan, names).withColumn("place", place).withColumn("slice", F.floor(F.col("place") / (2.0 ** 64 / SLICES)))
    ahead = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (placed.groupBy(*names, "slice").agg(F.sum("tokens").alias("in_slice"), F.first("rest").alias("room"))
              .withColumn("ahead", F.coalesce(F.sum("in_slice").over(ahead), F.lit(0)))
              .filter("ahead <= room AND ahead + in_slice > room").select(*names, "slice", "ahead"))
    inside = Window.partitionBy(*names).orderBy("place")
    ends = (placed.join(slices, [*names, "slice"])
            .withColumn("upto", F.col("ahead") + F.sum("tokens").over(inside))
            .groupBy(*names).agg(F.min(F.when(F.col("upto") > F.col("rest"), F.col("place"))).alias("end")))
    plan = keep(plan.join(ends, names, "left"), "leaf-ends")

    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"]).alias("row"), *groups, F.col("doc_id"))
    begun = (F.col("rest") > 0) & (F.col("end").isNull() | (F.xxhash64(F.lit(seed), "whole", "doc_id") < F.col("end")))
    epochs = F.col("whole").cast("int") + begun.cast("int")
    taken = row.join(plan, names).withColumn("epochs", epochs).filter("epochs > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "epochs")).alias("epoch")).select("row.*", "epoch")


def source_family() -> F.Column:
    """The domain of a document: the name of its source without its number."""
    return F.regexp_extract(F.coalesce("source", F.lit("")), "^[^0-9]*", 0)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents make up the default training mix, and in which epochs."""
    docs = read_texts(spark, source_dir, "documents").withColumn("domain", source_family())
    return mix_sources(docs, ["domain", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}).select(
        "doc_id", "domain", "lang", "source", "epoch")

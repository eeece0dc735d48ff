"""Data-quality profiles of landing tables: NULLs, repetition, orphans, validation.

Every profile is a single pass over its table with one aggregation; the
per-column profile is computed as one wide aggregate and then unpivoted, so a
table is scanned once regardless of its width.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.functions.text import is_blank


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column: row count, NULLs and blank strings (white space only)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & is_blank(c)).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                        F.col(f"b{i}").alias("blank_count"))
               for i, f in enumerate(df.schema.fields)]
    return (wide.select(F.col("__rows").alias("row_count"), F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "row_count",
                    "e.null_count", "e.blank_count"))


def null_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and blank counts per column of several tables, one row per (table, column)."""
    return _union_all([null_profile(n, df) for n, df in tables.items()])


def repetition_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows and distinct first-column keys of one table.

    Whole rows are grouped first (partial aggregation collapses copies), then
    the distinct rows are counted together with their distinct keys.
    """
    key = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return copies.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("__n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct(key).alias("distinct_keys"),
    ).select("table_name", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
             "distinct_rows", "distinct_keys")


def repetition_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct first-column keys of several tables."""
    return _union_all([repetition_profile(n, df) for n, df in tables.items()])


def orphan_rows(customers: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Per child table, rows and distinct keys whose customer_id matches no customer.

    Child rows are first counted per key (partial aggregation), so the anti
    join sees one row per distinct key, not a hot key's many rows.
    """
    ids = customers.select(F.col("id").alias("cid")).distinct()
    frames = []
    for name, child in children.items():
        per_key = child.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_key.join(ids, F.col("customer_id") == F.col("cid"), "left_anti")
        frames.append(orphans.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys")))
    return _union_all(frames)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal and text compares exactly."""
    return df.distinct()


# Outcomes of landing validation, in the order they are tested.
MISSING_KEY = "missing_key"
CONFLICTING_KEY = "conflicting_key"
REPEATED_ROW = "repeated_row"
ACCEPTED = "accepted"


def validate_rows(df: DataFrame, key: str = "id", required: Sequence[str] = ("id",)) -> DataFrame:
    """Distinct rows of ``df`` with their validation ``outcome`` and number of ``copies``.

    Outcomes, the first that applies: ``missing_key`` when a required column
    is NULL; ``conflicting_key`` for every copy of every row of a key that
    has more than one distinct row; ``repeated_row`` for each copy beyond the
    first of an identical row; else ``accepted``. A distinct row appears once
    per outcome it has (at most twice: one accepted copy and its repeats), so
    the accepted rows are exactly one copy of each clean row and the
    quarantine keeps every other input row through its ``copies`` count.

    Identical rows are counted with a partial aggregation (copies collapse
    before the shuffle) and distinct rows per key the same way; nothing is
    expanded back to one row per copy, so a row repeated a billion times
    costs one output row.
    """
    cols = df.columns
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    variants = (copies.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k"))
                .agg(F.count(F.lit(1)).alias("__variants")))
    tagged = copies.join(variants, F.col(key) == F.col("__k"), "left")
    clean = ~missing & (F.coalesce(F.col("__variants"), F.lit(1)) <= 1)
    first = (F.when(missing, MISSING_KEY)
             .when(F.col("__variants") > 1, CONFLICTING_KEY)
             .otherwise(ACCEPTED))
    entries = F.array(
        F.struct(first.alias("outcome"),
                 F.when(clean, F.lit(1).cast("bigint")).otherwise(F.col("__n")).alias("copies")),
        F.struct(F.lit(REPEATED_ROW).alias("outcome"),
                 F.when(clean, F.col("__n") - 1).otherwise(F.lit(0).cast("bigint")).alias("copies")))
    return (tagged.select(*cols, F.explode(entries).alias("__e"))
            .where(F.col("__e.copies") > 0)
            .select(*cols, "__e.outcome", "__e.copies"))


def outcome_counts(table_name: str, tagged: DataFrame) -> DataFrame:
    """Input rows per outcome (sum of copies) of rows tagged by :func:`validate_rows`."""
    return (tagged.groupBy("outcome").agg(F.sum("copies").cast("bigint").alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "outcome", "row_count"))


def split_rejects(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split rows by named rules into accepted rows and rejected rows with a ``reason``.

    ``rules`` maps a reason to a predicate that marks a row as bad; the
    first matching reason (in mapping order) is reported and a NULL
    predicate counts as not matching. Both outputs come from one tagged
    plan, so accepted plus rejected rows are exactly the input rows.
    """
    reason = None
    for name, bad in rules.items():
        cond = F.coalesce(bad, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    tagged = df.withColumn("reason", reason if reason is not None else F.lit(None).cast("string"))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))

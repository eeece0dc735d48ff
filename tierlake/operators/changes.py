"""Change batches: latest versions, compaction and guarded application.

"Latest per key" is computed as ``max(struct(order columns, rest of row))``
per key, an aggregate with map-side partial aggregation: a key with many
versions is reduced on each mapper before the shuffle, which a
``row_number`` window (one task sorting all of a hot key's rows) cannot do.
Struct comparison is field by field, NULL lowest and text by code point.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.operators.merge import merge_rows

DELETE = "D"
INSERT = "I"
UPDATE = "U"


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, per key, the greatest whole row by ``order_by`` then the remaining columns.

    NULL is lowest; rows tied on every column are identical, so which copy
    survives does not matter. Column order of ``df`` is preserved.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = list(order_by) + rest
    best = F.max(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])).alias("__best")
    reduced = df.groupBy(*keys).agg(best)
    by_name = {c: F.col(f"__best.f{i}") for i, c in enumerate(fields)}
    return reduced.select(*[F.col(c) if c in keys else by_name[c].alias(c) for c in df.columns])


def latest_versions(updates: DataFrame, key: str = "id", clock: str = "updated_at") -> DataFrame:
    """Latest version of each id: greatest ``updated_at`` (NULL lowest), then greatest whole row."""
    return keep_last(updates, [key], [clock] + [c for c in updates.columns if c not in (key, clock)])


def compact(snapshot: DataFrame, updates: DataFrame, key: str = "id",
            clock: str = "updated_at", op: str = "op") -> DataFrame:
    """Current state of every key from a snapshot plus a change batch.

    Snapshot rows count as updates; the latest version wins (change rows win
    ties against the snapshot), and keys whose latest version is a delete
    are absent.
    """
    cols = snapshot.columns
    snap = snapshot.select(*cols, F.lit(UPDATE).alias(op), F.lit(0).alias("__src"))
    chg = updates.select(*cols, F.col(op), F.lit(1).alias("__src"))
    order = [clock, "__src", op] + [c for c in cols if c not in (key, clock)]
    versions = keep_last(snap.unionByName(chg), [key], order)
    return versions.where(F.col(op).isNull() | (F.col(op) != DELETE)).select(*cols)


def apply_if_newer(target: DataFrame, latest: DataFrame, key: str = "id",
                   clock: str = "updated_at", op: str = "op") -> DataFrame:
    """Merge the latest change rows, ignoring versions not newer than the stored row.

    Matched: delete when the op is a delete and the source is newer; replace
    when the op is not a delete and the source is newer; else keep. Unmatched
    non-delete rows are inserted.
    """
    newer = f"d.{clock} > t.{clock}"
    return merge_rows(target, latest, keys=[key],
                      delete_if=f"d.{op} = '{DELETE}' AND {newer}",
                      update_if=f"d.{op} <> '{DELETE}' AND {newer}",
                      insert_if=f"d.{op} <> '{DELETE}'")


def new_rows(target: DataFrame, latest: DataFrame, key: str = "id", op: str = "op") -> DataFrame:
    """Inserts of the change batch whose key is not yet in the target, op dropped."""
    keys = target.select(F.col(key).alias("__k")).distinct()
    inserts = latest.where(F.col(op) == INSERT)
    return (inserts.join(keys, F.col(key) == F.col("__k"), "left_anti")
            .select(*target.columns))


def version_history(snapshot: DataFrame, updates: DataFrame, key: str = "id",
                    clock: str = "updated_at", op: str = "op") -> DataFrame:
    """Every version of every key from a snapshot and a change batch, with validity.

    Versions are ordered per key as in :func:`compact` (clock, NULL first;
    the snapshot before a change at the same time; then the row). Each gets
    ``version`` (1-based), ``valid_from`` (its clock), ``valid_to`` (the next
    version's clock, NULL for the last) and ``is_current`` (the last version,
    unless it is a delete).
    """
    cols = snapshot.columns
    snap = snapshot.select(*cols, F.lit(UPDATE).alias(op), F.lit("snapshot").alias("source"))
    chg = updates.select(*cols, F.col(op), F.lit("change").alias("source"))
    rest = [c for c in cols if c not in (key, clock)]
    order = ([F.col(clock).asc_nulls_first(), F.col("source").desc(), F.col(op).asc_nulls_first()]
             + [F.col(c).asc_nulls_first() for c in rest])
    versions = Window.partitionBy(key).orderBy(*order)
    last = F.lead(F.lit(True)).over(versions).isNull()
    return snap.unionByName(chg).select(
        key, F.row_number().over(versions).cast("long").alias("version"), "source", op, *rest,
        F.col(clock).alias("valid_from"), F.lead(clock).over(versions).alias("valid_to"),
        (last & (F.col(op).isNull() | (F.col(op) != DELETE))).alias("is_current"))


def changes_between(earlier: DataFrame, later: DataFrame, key: str = "id", op: str = "op") -> DataFrame:
    """The change batch that turns one snapshot into the next, one row per differing key.

    ``op`` tells inserts, updates and deletes apart. Values compare exactly,
    NULL equal to NULL only. Inserts and updates carry the later values,
    deletes the earlier ones. Keys must not repeat within a snapshot.
    """
    rows = F.struct(*earlier.columns)
    both = (earlier.select(F.col(key).alias("old_key"), rows.alias("old"))
            .join(later.select(F.col(key).alias("new_key"), rows.alias("new")),
                  F.col("old_key") == F.col("new_key"), "full")
            .where(~F.col("old").eqNullSafe(F.col("new"))))
    kind = (F.when(F.col("old").isNull(), INSERT).when(F.col("new").isNull(), DELETE).otherwise(UPDATE))
    row = both.select(kind.alias(op), F.coalesce("new", "old").alias("row"))
    return row.select(f"row.{key}", op, *[f"row.{c}" for c in earlier.columns if c != key])

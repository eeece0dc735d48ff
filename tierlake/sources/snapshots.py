"""Full-load snapshots of operational tables into landing folders.

A snapshot copies whole tables (no change capture) into one folder per table
as gzip-compressed Parquet, replacing the earlier snapshot. The source is any
DataFrame reader: a JDBC table (read in parallel over a numeric key range)
or files.
"""

from __future__ import annotations

import re
from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.layers import TableStore

LANDING = "landing"


def like_to_regex(pattern: str) -> re.Pattern:
    """SQL ``LIKE`` pattern: ``%`` any run of characters, ``_`` exactly one, others literal."""
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.compile(f"^{body}$", re.DOTALL)


def matching_tables(names: Sequence[str], pattern: str) -> list[str]:
    """Names matching a ``LIKE`` pattern, in their given order."""
    rx = like_to_regex(pattern)
    return [n for n in names if rx.match(n)]


def jdbc_reader(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                key: str | None = None, lower: int | None = None, upper: int | None = None,
                partitions: int = 1) -> DataFrame:
    """Read a database table, split into ``partitions`` ranges of ``key`` when given."""
    props = dict(properties or {})
    if key is not None and partitions > 1:
        return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_tables(spark: SparkSession, url: str, schema: str,
                properties: Mapping[str, str] | None = None) -> list[str]:
    """Names of the tables of one database schema, from its information schema."""
    quoted = schema.replace("'", "''")
    query = (f"(SELECT table_name FROM information_schema.tables "
             f"WHERE table_schema = '{quoted}') AS t")
    return [r[0] for r in spark.read.jdbc(url, query, properties=dict(properties or {})).collect()]


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table, creating it if absent; values are bound, not pasted."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def snapshot(store: TableStore, sources: Mapping[str, Callable[[], DataFrame]]) -> list[str]:
    """Copy each source table to its landing folder as gzip Parquet, replacing the last copy."""
    for name, read in sources.items():
        store.write(LANDING, name, read(), compression="gzip")
    return list(sources)

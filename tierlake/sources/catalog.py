"""Publishing stored tables in the session catalog so they can be queried by name."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def publish(spark: SparkSession, database: str, locations: Mapping[str, str]) -> list[str]:
    """Create the database if absent and point one Parquet table per entry at its location.

    Schemas are read from the files. An existing entry is repointed
    (``SET LOCATION``), or made anew where the columns have changed; files stay.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    names = []
    for table, location in locations.items():
        qualified = f"{_quote(database)}.{_quote(table)}"
        loc = location.replace("'", "\\'")
        known = spark.catalog.tableExists(f"{database}.{table}")
        if known and _columns(spark.table(qualified)) != _columns(spark.read.parquet(location)):
            spark.sql(f"DROP TABLE {qualified}")
            known = False
        if known:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{loc}'")
        else:
            spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{loc}'")
        spark.catalog.refreshTable(f"{database}.{table}")
        names.append(f"{database}.{table}")
    return names


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables of a catalog database, without the session's own views."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def describe_columns(spark: SparkSession, database: str, tables) -> DataFrame:
    """``(table_name, column_name, data_type, ordinal)`` of catalogued tables."""
    rows = []
    for table in tables:
        for i, f in enumerate(spark.table(f"{database}.{table}").schema.fields, start=1):
            rows.append((table, f.name, f.dataType.simpleString(), i))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "ordinal int")

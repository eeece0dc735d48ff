"""Data-quality jobs run on the landing tables before layers are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators import profiling
from tierlake.sources.tables import CHILD_TABLES, ENTITY_TABLES, SCHEMAS, read_table

ALL_TABLES = ("customers", "credit_score", "flight", "vehicle", "customer_updates",
              "log_lines", "log_records")


def null_profile_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts per column of every input table."""
    return profiling.null_profiles({t: read_table(spark, source_dir, t) for t in ALL_TABLES})


def duplicate_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct first-column keys of every input table."""
    return profiling.repetition_profiles({t: read_table(spark, source_dir, t) for t in ALL_TABLES})


def orphan_child_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose customer key matches no customer, per child table."""
    return profiling.orphan_rows(read_table(spark, source_dir, "customers"),
                                 {t: read_table(spark, source_dir, t) for t in CHILD_TABLES})


def dedupe_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight snapshot without whole-row repeats."""
    return profiling.distinct_rows(read_table(spark, source_dir, "flight"))


def required_columns(table: str) -> tuple[str, ...]:
    """Key columns that must not be NULL: the id, and the customer key of child tables."""
    return ("id", "customer_id") if table in CHILD_TABLES else ("id",)


def validated(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Rows of one landing table tagged with their validation outcome."""
    return profiling.validate_rows(read_table(spark, source_dir, table), "id", required_columns(table))


def landing_validation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation outcome counts per landing table (without writing the split)."""
    frames = [profiling.outcome_counts(t, validated(spark, source_dir, t)) for t in ENTITY_TABLES]
    return reduce(DataFrame.unionByName, frames)


def _cols(table):
    return ", ".join(f.name for f in SCHEMAS[table].fields)


ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_keys "
    f"FROM {t} WHERE customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)"
    for t in CHILD_TABLES)

DEDUPED_FLIGHTS_SQL = "SELECT DISTINCT * FROM flight"

REPETITION_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(DISTINCT {SCHEMAS[t].fields[0].name}) AS distinct_keys FROM {t}"
    for t in ALL_TABLES)


def _null_profile_sql(table):
    parts = []
    for f in SCHEMAS[table].fields:
        is_text = f.dataType.typeName() == "string"
        blank = (f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND "
                 f"regexp_matches({f.name}, '^[ \\t\\r\\n]*$'))"
                 if is_text else "CAST(0 AS BIGINT)")
        parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                     f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {blank} AS blank_count "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = " UNION ALL ".join(_null_profile_sql(t) for t in ALL_TABLES)


def _validation_sql(table):
    req = " OR ".join(f"{c} IS NULL" for c in required_columns(table))
    cols = _cols(table)
    return f"""
SELECT '{table}' AS table_name, outcome, count(*) AS row_count FROM (
  SELECT CASE WHEN {req} THEN 'missing_key'
              WHEN variants > 1 THEN 'conflicting_key'
              WHEN copy_no > 1 THEN 'repeated_row'
              ELSE 'accepted' END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY {cols}) AS copy_no,
               count(DISTINCT md5(CAST(ROW({cols}) AS VARCHAR))) OVER (PARTITION BY id) AS variants
        FROM {table}))
GROUP BY outcome"""


LANDING_VALIDATION_SQL = " UNION ALL ".join(_validation_sql(t) for t in ENTITY_TABLES)

"""Silver refinements and gold marts computed straight from the landing tables.

These jobs return the layer contents without storing them; the stored,
layer-by-layer batch job is :mod:`tierlake.plans.layered`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake import DEFAULT_RUN_DATE
from tierlake.operators import marts, refine
from tierlake.plans.sql_parts import (SILVER_CREDIT_SELECT, SILVER_FLIGHTS_SELECT,
                                      SILVER_VEHICLES_SELECT, age_sql, flight_mart_sql,
                                      profile_mart_sql, silver_customers_sql)
from tierlake.sources.tables import read_table


def silver_table(spark: SparkSession, source_dir: str, table: str,
                 as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Bronze projection then silver refinement of one landing table."""
    bronze = refine.bronze_project(read_table(spark, source_dir, table), table)
    return refine.refine(table, bronze, as_of)


def silver_customers(spark: SparkSession, source_dir: str,
                     as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Person columns with age and age band."""
    return silver_table(spark, source_dir, "customers", as_of)


def silver_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit rows with renamed key, score text and credit band."""
    return silver_table(spark, source_dir, "credit_score")


def silver_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight rows with renamed key."""
    return silver_table(spark, source_dir, "flight")


def silver_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle rows with renamed key and vehicle band."""
    return silver_table(spark, source_dir, "vehicle")


SILVER_CUSTOMERS_SQL = silver_customers_sql()
SILVER_CREDIT_SQL = SILVER_CREDIT_SELECT
SILVER_FLIGHTS_SQL = SILVER_FLIGHTS_SELECT
SILVER_VEHICLES_SQL = SILVER_VEHICLES_SELECT


def gold_customer_flights(spark: SparkSession, source_dir: str,
                          as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers' distinct airports and airlines, with person columns."""
    return marts.customer_flights(silver_table(spark, source_dir, "customers", as_of),
                                  silver_table(spark, source_dir, "flight"))


def gold_customer_profile(spark: SparkSession, source_dir: str,
                          as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Every distinct vehicle x credit pair of each customer."""
    return marts.customer_profile(silver_table(spark, source_dir, "customers", as_of),
                                  silver_table(spark, source_dir, "vehicle"),
                                  silver_table(spark, source_dir, "credit_score"))


def credit_flight_enrichment(spark: SparkSession, source_dir: str,
                             as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers x credit rows x flights without de-duplication (credit columns not output)."""
    return marts.enrich_left(silver_table(spark, source_dir, "customers", as_of),
                             silver_table(spark, source_dir, "credit_score"),
                             silver_table(spark, source_dir, "flight"))


CUSTOMER_FLIGHTS_MART_SQL = flight_mart_sql(SILVER_CUSTOMERS_SQL)
CUSTOMER_PROFILE_MART_SQL = profile_mart_sql(SILVER_CUSTOMERS_SQL)
CREDIT_FLIGHT_ENRICHMENT_SQL = f"""
SELECT c.id, c.name, c.sex, c.birth_date, c.profession, {age_sql('c.birth_date')} AS age,
       f.airport, f.airline
FROM customers c
LEFT JOIN credit_score cr ON cr.customer_id = c.id
LEFT JOIN flight f ON f.customer_id = c.id"""

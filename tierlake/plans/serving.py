"""Serving jobs: one item per customer from the gold marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierlake import DEFAULT_RUN_DATE
from tierlake.operators import marts, serving
from tierlake.plans import refining
from tierlake.plans.sql_parts import flight_mart_sql, profile_mart_sql, silver_customers_sql


def serve_customer_items(spark: SparkSession, source_dir: str,
                         as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """One complete profile row per customer (last row by profile columns)."""
    return serving.complete_items(marts.last_profiles(*[
        refining.silver_table(spark, source_dir, t, as_of) for t in ("customers", "vehicle", "credit_score")]))


def serve_flight_items(spark: SparkSession, source_dir: str,
                       as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """One flight row per customer that has a complete flight."""
    return serving.serve_flights(refining.gold_customer_flights(spark, source_dir, as_of))


def customer_items_json(spark: SparkSession, source_dir: str,
                        as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customer profile items as compact JSON documents keyed by id."""
    return serving.item_json(serve_customer_items(spark, source_dir, as_of))


def flight_items_json(spark: SparkSession, source_dir: str,
                      as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Flight items as compact JSON documents keyed by id, NULL fields kept."""
    return serving.item_json(serve_flight_items(spark, source_dir, as_of))


SERVED_CUSTOMERS_SQL = f"""
SELECT id, name, sex, strftime(birth_date, '%Y-%m-%d') AS birth_date, profession, age,
       provider, score, model, make, vehicle_year, vehicle_band
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY provider DESC NULLS LAST,
        score DESC NULLS LAST, model DESC NULLS LAST, make DESC NULLS LAST,
        vehicle_year DESC NULLS LAST, vehicle_band DESC NULLS LAST) AS rn
      FROM ({profile_mart_sql(silver_customers_sql())}))
WHERE rn = 1 AND id IS NOT NULL AND name IS NOT NULL AND sex IS NOT NULL
  AND birth_date IS NOT NULL AND profession IS NOT NULL AND age IS NOT NULL
  AND provider IS NOT NULL AND score IS NOT NULL AND model IS NOT NULL AND make IS NOT NULL
  AND vehicle_year IS NOT NULL AND vehicle_band IS NOT NULL"""

SERVED_FLIGHTS_SQL = f"""
SELECT id, name, sex, strftime(birth_date, '%Y-%m-%d') AS birth_date, profession, age,
       airport, airline
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY airport DESC, airline DESC) AS rn
      FROM ({flight_mart_sql(silver_customers_sql())})
      WHERE airport IS NOT NULL AND airline IS NOT NULL)
WHERE rn = 1"""

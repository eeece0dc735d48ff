"""Report jobs over the operational tables, each with an equivalent SQL statement.

The ``*_SQL`` constants state each report in plain SQL over tables named
``customers``, ``credit_score``, ``flight``, ``vehicle`` and
``customer_updates``, for checking the Spark jobs on another engine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import DEFAULT_RUN_DATE
from tierlake.operators import marts, refine, reports
from tierlake.plans.sql_parts import (age_band_sql, credit_band_sql, profile_mart_sql,
                                      reading_sql, silver_customers_sql, vehicle_band_sql)
from tierlake.sources.tables import read_table


def _silver(spark, source_dir, table, as_of=DEFAULT_RUN_DATE):
    bronze = refine.bronze_project(read_table(spark, source_dir, table), table)
    return refine.refine(table, bronze, as_of)


def customers_per_age_band(spark: SparkSession, source_dir: str,
                           as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers per age band on the run date."""
    return reports.customers_per_age_band(read_table(spark, source_dir, "customers"), as_of)


AGE_BAND_COUNTS_SQL = f"""
SELECT {age_band_sql()} AS age_band, count(*) AS customers
FROM customers GROUP BY 1"""


def credit_band_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct customers per (provider, credit band)."""
    return reports.credit_band_by_provider(read_table(spark, source_dir, "credit_score"))


CREDIT_BANDS_PER_PROVIDER_SQL = f"""
SELECT provider, {credit_band_sql()} AS credit_band, count(*) AS rows,
       count(DISTINCT customer_id) AS customers
FROM credit_score GROUP BY 1, 2"""


def vehicle_band_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles and mean model year per (make, vehicle band)."""
    return reports.vehicle_band_by_make(read_table(spark, source_dir, "vehicle"))


VEHICLE_BANDS_PER_MAKE_SQL = f"""
SELECT make, {vehicle_band_sql()} AS vehicle_band, count(*) AS vehicles,
       CAST(avg(vehicle_year) AS DOUBLE) AS mean_year
FROM vehicle GROUP BY 1, 2"""


def airline_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and distinct customers per airline."""
    return reports.airline_customer_reach(read_table(spark, source_dir, "flight"))


AIRLINE_REACH_SQL = """
SELECT airline, count(*) AS flights, count(DISTINCT customer_id) AS customers
FROM flight WHERE airline IS NOT NULL GROUP BY airline"""


def approx_distinct_customers_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers per airline (within a few percent)."""
    return reports.approx_customers_per_airline(read_table(spark, source_dir, "flight"))


def airport_traffic_top(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k busiest airports by flight rows."""
    return reports.airport_traffic_top(read_table(spark, source_dir, "flight"), k)


BUSIEST_AIRPORTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport ASC) AS INTEGER) AS rank,
       airport, flights
FROM (SELECT airport, count(*) AS flights FROM flight WHERE airport IS NOT NULL GROUP BY airport)
ORDER BY flights DESC, airport ASC LIMIT 10"""


def age_band_by_airline(spark: SparkSession, source_dir: str,
                        as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct customers per (airline, age band)."""
    return reports.age_band_by_airline(read_table(spark, source_dir, "customers"),
                                       read_table(spark, source_dir, "flight"), as_of)


AGE_BANDS_PER_AIRLINE_SQL = f"""
SELECT f.airline, {age_band_sql('c.birth_date')} AS age_band, count(DISTINCT c.id) AS customers
FROM flight f JOIN customers c ON c.id = f.customer_id
WHERE f.airline IS NOT NULL GROUP BY 1, 2"""


def credit_vs_vehicle_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per (credit band, vehicle band)."""
    return reports.credit_vs_vehicle_band(read_table(spark, source_dir, "customers"),
                                          read_table(spark, source_dir, "credit_score"),
                                          read_table(spark, source_dir, "vehicle"))


CREDIT_BY_VEHICLE_BAND_SQL = f"""
SELECT cb.credit_band, vb.vehicle_band, count(DISTINCT c.id) AS customers
FROM customers c
JOIN (SELECT DISTINCT customer_id, {credit_band_sql()} AS credit_band FROM credit_score) cb
  ON cb.customer_id = c.id
JOIN (SELECT DISTINCT customer_id, {vehicle_band_sql()} AS vehicle_band FROM vehicle) vb
  ON vb.customer_id = c.id
GROUP BY 1, 2"""


def unparseable_credit_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score texts with no integer reading and how often each occurs."""
    return reports.unparseable_credit_scores(read_table(spark, source_dir, "credit_score"))


UNREADABLE_SCORES_SQL = f"""
SELECT credit_score AS score_text, count(*) AS rows FROM credit_score
WHERE credit_score IS NOT NULL AND {reading_sql()} IS NULL GROUP BY 1"""


def approx_score_quantiles_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reading counts and approximate median and 90th percentile per provider."""
    return reports.approx_score_quantiles(read_table(spark, source_dir, "credit_score"))


def customers_without_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with no flight row at all."""
    return reports.customers_without_flights(read_table(spark, source_dir, "customers"),
                                             read_table(spark, source_dir, "flight"))


CUSTOMERS_WITHOUT_FLIGHTS_SQL = """
SELECT id, name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM flight f WHERE f.customer_id = c.id)"""


def hot_customer_keys(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Customer keys holding more than ``share`` of all flight rows."""
    return reports.hot_customer_keys(read_table(spark, source_dir, "flight"), share)


HOT_FLIGHT_KEYS_SQL = """
SELECT customer_id, count(*) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM flight) AS row_share
FROM flight GROUP BY customer_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM flight)"""


def profile_fanout_per_customer(spark: SparkSession, source_dir: str,
                                as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per customer: vehicle rows, credit rows and profile-mart rows."""
    people = _silver(spark, source_dir, "customers", as_of)
    counts = marts.profile_rows(people, _silver(spark, source_dir, "vehicle"),
                                _silver(spark, source_dir, "credit_score"))
    return counts.withColumnRenamed("row_count", "profile_rows")


PROFILE_FANOUT_SQL = f"""
SELECT c.id,
       (SELECT count(*) FROM vehicle v WHERE v.customer_id = c.id) AS vehicle_rows,
       (SELECT count(*) FROM credit_score s WHERE s.customer_id = c.id) AS credit_rows,
       (SELECT count(*) FROM ({profile_mart_sql(silver_customers_sql())}) p WHERE p.id = c.id)
         AS profile_rows
FROM customers c"""


def customer_flight_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested item per customer with its sorted airports and airlines."""
    return reports.customer_flight_items(read_table(spark, source_dir, "customers"),
                                         read_table(spark, source_dir, "flight"))


CUSTOMER_ROUTE_LISTS_SQL = """
SELECT c.id, c.name,
       COALESCE((SELECT list(DISTINCT f.airport ORDER BY f.airport) FROM flight f
                 WHERE f.customer_id = c.id AND f.airport IS NOT NULL), []) AS airports,
       COALESCE((SELECT list(DISTINCT f.airline ORDER BY f.airline) FROM flight f
                 WHERE f.customer_id = c.id AND f.airline IS NOT NULL), []) AS airlines,
       (SELECT count(*) FROM flight f WHERE f.customer_id = c.id) AS flight_rows
FROM customers c"""


def change_summary_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows and distinct ids per (day, op) of the change batch."""
    return reports.change_summary_by_day(read_table(spark, source_dir, "customer_updates"))


CHANGES_PER_DAY_SQL = """
SELECT CAST(updated_at AS DATE) AS change_date, op, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids
FROM customer_updates GROUP BY 1, 2"""


def customer_360(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """One summary row per customer: flights, airlines, vehicles, newest model year,
    credit rows and best credit band."""
    return reports.customer_360(read_table(spark, source_dir, "customers"),
                                read_table(spark, source_dir, "flight"),
                                read_table(spark, source_dir, "vehicle"),
                                read_table(spark, source_dir, "credit_score"), as_of)


CUSTOMER_SUMMARY_SQL = f"""
SELECT c.id, c.name, {age_band_sql('c.birth_date')} AS age_band,
       COALESCE(f.flight_rows, 0) AS flight_rows, COALESCE(f.airlines, 0) AS airlines,
       COALESCE(v.vehicle_rows, 0) AS vehicle_rows, v.newest_vehicle_year,
       COALESCE(s.credit_rows, 0) AS credit_rows,
       CASE WHEN s.credit_rows IS NOT NULL THEN {credit_band_sql('s.best_text')} END AS best_credit_band
FROM customers c
LEFT JOIN (SELECT customer_id, count(*) AS flight_rows, count(DISTINCT airline) AS airlines
           FROM flight GROUP BY customer_id) f ON f.customer_id = c.id
LEFT JOIN (SELECT customer_id, count(*) AS vehicle_rows, max(vehicle_year) AS newest_vehicle_year
           FROM vehicle GROUP BY customer_id) v ON v.customer_id = c.id
LEFT JOIN (SELECT customer_id, count(*) AS credit_rows,
                  CAST(max({reading_sql()}) AS VARCHAR) AS best_text
           FROM credit_score GROUP BY customer_id) s ON s.customer_id = c.id"""


def stale_change_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest change versions per op, those matching a stored customer, and those
    not newer than it."""
    from tierlake.operators import changes
    latest = changes.latest_versions(read_table(spark, source_dir, "customer_updates"))
    return reports.stale_change_rows(read_table(spark, source_dir, "customers"), latest)


def _stale_sql():
    from tierlake.plans.sql_parts import LATEST_VERSIONS_SQL_BODY
    return f"""
WITH latest AS ({LATEST_VERSIONS_SQL_BODY})
SELECT l.op, count(*) AS latest_rows, count(c.id) AS matched_rows,
       count(*) FILTER (WHERE c.id IS NOT NULL
                        AND NOT COALESCE(l.updated_at > c.updated_at, FALSE)) AS stale_rows
FROM latest l LEFT JOIN customers c ON c.id = l.id
GROUP BY l.op"""


STALE_CHANGES_SQL = _stale_sql()


def mart_hot_keys(spark: SparkSession, source_dir: str, share: float = 0.01,
                  as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Customers holding more than ``share`` of the rows of either gold mart."""
    people = _silver(spark, source_dir, "customers", as_of)
    flights = marts.customer_flights(people, _silver(spark, source_dir, "flight"))
    profiles = marts.profile_rows(people, _silver(spark, source_dir, "vehicle"),
                                  _silver(spark, source_dir, "credit_score"))
    return reports.mart_hot_keys({"customer_flights": flights.groupBy("id").agg(F.count("*").alias("row_count")),
                                  "customers": profiles.select("id", "row_count")}, share)


def _mart_hot_keys_sql(share: float = 0.01) -> str:
    from tierlake.plans.sql_parts import flight_mart_sql
    parts = []
    for name, body in (("customer_flights", flight_mart_sql(silver_customers_sql())),
                       ("customers", profile_mart_sql(silver_customers_sql()))):
        parts.append(f"""
SELECT '{name}' AS table_name, id, count(*) AS row_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM ({body})) AS row_share
FROM ({body}) GROUP BY id
HAVING count(*) > {share} * (SELECT count(*) FROM ({body}))""")
    return " UNION ALL ".join(parts)


MART_HOT_KEYS_SQL = _mart_hot_keys_sql()

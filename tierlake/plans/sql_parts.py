"""Shared fragments of the equivalent SQL statements that tests run on DuckDB.

The fragments restate the column rules in plain SQL: the age in whole years
of 365.25 days, the threshold bands and the integer reading of a score text.
"""

from __future__ import annotations

from datetime import date

from tierlake import DEFAULT_RUN_DATE
from tierlake.functions.bands import (AGE_DEFAULT, AGE_STEPS, CREDIT_DEFAULT, CREDIT_STEPS,
                                      INTEGER_READING_PATTERN, VEHICLE_DEFAULT, VEHICLE_STEPS)


def band_sql(value: str, steps, default: str) -> str:
    """SQL CASE for a threshold band: first threshold strictly exceeded, else the default."""
    whens = " ".join(f"WHEN {value} > {t} THEN '{label}'" for t, label in steps)
    return f"CASE {whens} ELSE '{default}' END"


def age_sql(birth: str = "birth_date", as_of: date = DEFAULT_RUN_DATE) -> str:
    """SQL for the age in whole years of 365.25 days on the run date."""
    return f"CAST(floor(date_diff('day', {birth}, DATE '{as_of.isoformat()}') / 365.25) AS BIGINT)"


def age_band_sql(birth: str = "birth_date", as_of: date = DEFAULT_RUN_DATE) -> str:
    """SQL for the age band of a birth date on the run date."""
    return band_sql(age_sql(birth, as_of), AGE_STEPS, AGE_DEFAULT)


def reading_sql(text: str = "credit_score") -> str:
    """SQL for the integer reading of a score text (NULL when it has none)."""
    return f"TRY_CAST(regexp_extract({text}, '{INTEGER_READING_PATTERN}', 1) AS INTEGER)"


def credit_band_sql(text: str = "credit_score") -> str:
    """SQL for the credit band of a score text."""
    return band_sql(reading_sql(text), CREDIT_STEPS, CREDIT_DEFAULT)


def vehicle_band_sql(year: str = "vehicle_year") -> str:
    """SQL for the vehicle band of a model year."""
    return band_sql(year, VEHICLE_STEPS, VEHICLE_DEFAULT)


def silver_customers_sql(src: str = "customers", as_of: date = DEFAULT_RUN_DATE) -> str:
    """SQL for silver customers over a relation with the customers columns."""
    return (f"SELECT id, name, sex, birth_date, profession, {age_sql('birth_date', as_of)} AS age, "
            f"{age_band_sql('birth_date', as_of)} AS age_band FROM {src}")


SILVER_CREDIT_SELECT = (f"SELECT customer_id AS customer_key, name, provider, credit_score AS score, "
                        f"{credit_band_sql()} AS credit_band FROM credit_score")
SILVER_FLIGHTS_SELECT = "SELECT customer_id AS customer_key, airport, airline FROM flight"
SILVER_VEHICLES_SELECT = (f"SELECT customer_id AS customer_key, model, make, vehicle_year, "
                          f"{vehicle_band_sql()} AS vehicle_band FROM vehicle")


def flight_mart_sql(customers: str) -> str:
    """Customer-flights mart over a silver-customers relation (SQL text or name)."""
    return f"""
SELECT DISTINCT c.id, c.name, c.sex, c.birth_date, c.profession, c.age, f.airport, f.airline
FROM ({customers}) c LEFT JOIN ({SILVER_FLIGHTS_SELECT}) f ON f.customer_key = c.id"""


def profile_mart_sql(customers: str) -> str:
    """Customer-profile mart over a silver-customers relation (SQL text or name)."""
    return f"""
SELECT DISTINCT c.id, c.name, c.sex, c.birth_date, c.profession, c.age,
       cr.provider, cr.score, v.model, v.make, v.vehicle_year, v.vehicle_band
FROM ({customers}) c
LEFT JOIN ({SILVER_VEHICLES_SELECT}) v ON v.customer_key = c.id
LEFT JOIN ({SILVER_CREDIT_SELECT}) cr ON cr.customer_key = c.id"""


LATEST_VERSIONS_SQL_BODY = """
SELECT id, op, name, sex, address, phone, email, photo_url, birth_date, profession, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
        updated_at DESC NULLS LAST, op DESC NULLS LAST, name DESC NULLS LAST,
        sex DESC NULLS LAST, address DESC NULLS LAST, phone DESC NULLS LAST,
        email DESC NULLS LAST, photo_url DESC NULLS LAST, birth_date DESC NULLS LAST,
        profession DESC NULLS LAST) AS rn
      FROM customer_updates) WHERE rn = 1"""

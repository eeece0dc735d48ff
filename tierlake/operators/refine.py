"""Bronze projections and silver refinements.

Bronze keeps an allow-list of columns per table; contact details, child ids
and update times never leave landing. Silver renames the customer key and adds
ages and bands. Both are narrow transforms: no shuffle, and Catalyst prunes the
landing scan down to the allow-listed columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.bands import age_band, age_years, credit_band, vehicle_band

# Columns each bronze table keeps, in order.
BRONZE_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("id", "name", "sex", "birth_date", "profession"),
    "credit_score": ("customer_id", "name", "provider", "credit_score"),
    "flight": ("customer_id", "airport", "airline"),
    "vehicle": ("customer_id", "model", "make", "vehicle_year"),
}

PERSON_COLUMNS = ("id", "name", "sex", "birth_date", "profession", "age")
"""Customer columns that both gold marts carry."""


def bronze_project(df: DataFrame, table: str) -> DataFrame:
    """Keep only the allow-listed columns of ``table``, values unchanged."""
    return df.select(*BRONZE_COLUMNS[table])


def silver_customers(bronze: DataFrame, as_of: date | str | None) -> DataFrame:
    """Person columns plus ``age`` (see :func:`age_years`) and ``age_band``."""
    age = age_years("birth_date", as_of)
    return bronze.select(
        F.col("id").cast("bigint").alias("id"), "name", "sex", "birth_date", "profession",
        age.alias("age"), age_band(age).alias("age_band"),
    )


def silver_credit(bronze: DataFrame) -> DataFrame:
    """Rename the key, keep the score text and band its integer reading."""
    return bronze.select(
        F.col("customer_id").cast("bigint").alias("customer_key"), "name", "provider",
        F.col("credit_score").alias("score"), credit_band("credit_score").alias("credit_band"),
    )


def silver_flights(bronze: DataFrame) -> DataFrame:
    """Rename the key; airport and airline pass through unchanged."""
    return bronze.select(F.col("customer_id").cast("bigint").alias("customer_key"),
                         "airport", "airline")


def silver_vehicles(bronze: DataFrame) -> DataFrame:
    """Rename the key and band the model year."""
    return bronze.select(
        F.col("customer_id").cast("bigint").alias("customer_key"), "model", "make",
        F.col("vehicle_year").cast("int").alias("vehicle_year"),
        vehicle_band("vehicle_year").alias("vehicle_band"),
    )


def refine(table: str, bronze: DataFrame, as_of: date | str | None) -> DataFrame:
    """Silver refinement of one bronze table, by name."""
    if table == "customers":
        return silver_customers(bronze, as_of)
    if table == "credit_score":
        return silver_credit(bronze)
    if table == "flight":
        return silver_flights(bronze)
    if table == "vehicle":
        return silver_vehicles(bronze)
    raise ValueError(f"no silver refinement for table {table!r}")

"""Gold marts of past months, built from the row versions that were known then."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators import changes, refine
from tierlake.plans.changes import CURRENT_CUSTOMERS_SQL
from tierlake.plans.layered import FLIGHT_MART, PROFILE_MART, each_table, mart
from tierlake.plans.sql_parts import flight_mart_sql, silver_customers_sql
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import run_folder
from tierlake.sources.tables import read_table

MONTHLY = "gold_monthly"
"""Layer of the marts by month; each month lies in a part of its own."""

MONTHS = (date(2026, 10, 1), date(2026, 11, 1), date(2026, 12, 1))


def month_end(month: date) -> date:
    """The last day of the month that holds a day."""
    return (month.replace(day=28) + timedelta(days=4)).replace(day=1) - timedelta(days=1)


def mart_at(name: str, read: Callable[[str], DataFrame], month: date) -> DataFrame:
    """A gold mart as of the end of a month, with that day in ``month_end``.

    ``read`` gives the operational tables and ``customer_updates``. Only rows
    whose ``updated_at`` is NULL or before the next month count, so a version
    that was replaced or deleted later still stands in the months before.
    """
    last = month_end(month)
    after = F.lit((last + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    known = lambda table: read(table).where(F.col("updated_at").isNull() | (F.col("updated_at") < after))

    def silver(table: str) -> DataFrame:
        rows = changes.compact(known(table), known("customer_updates")) if table == "customers" else known(table)
        return refine.refine(table, refine.bronze_project(rows, table), last)

    return mart(name, silver).select(F.lit(last).alias("month_end"), "*")


def backfill_marts(store: TableStore, read: Callable[[str], DataFrame], months: Sequence[date]) -> None:
    """Write both marts for the given months; other months that are stored stay as they are.

    All months of a mart are committed together. A month that is given twice,
    or by different days, is written once.
    """
    ends = sorted({month_end(month) for month in months})
    if not ends:
        return

    def one(name: str) -> None:
        rows = reduce(DataFrame.unionByName, [mart_at(name, read, end) for end in ends])
        store.create_if_absent(MONTHLY, name, rows.schema)
        number = F.year("month_end") * 100 + F.month("month_end")
        store.write_parts(MONTHLY, name, rows.withColumn("month", number), "month", {end.year * 100 + end.month for end in ends})

    each_table(one, (FLIGHT_MART, PROFILE_MART))


def mart_backfill(spark: SparkSession, source_dir: str, months: Sequence[date] = MONTHS) -> DataFrame:
    """Backfill both gold marts for past months; the stored rows of the customer-flights mart."""
    store = TableStore(spark, run_folder(spark, "mart_backfill"))
    backfill_marts(store, lambda table: read_table(spark, source_dir, table), months)
    return store.read(MONTHLY, FLIGHT_MART)


def _month_sql(last: date) -> str:
    known = ", ".join(f"{t} AS (SELECT * FROM {t} WHERE updated_at IS NULL OR updated_at < DATE '{last}' + 1)"
                      for t in ("customers", "customer_updates", "flight"))
    return (f"SELECT DATE '{last}' AS month_end, * FROM (WITH {known} "
            f"SELECT * FROM ({flight_mart_sql(silver_customers_sql(f'({CURRENT_CUSTOMERS_SQL})', last))}))")


MONTHLY_FLIGHT_MARTS_SQL = " UNION ALL ".join(_month_sql(month_end(month)) for month in MONTHS)

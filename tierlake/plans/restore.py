"""Going back to what an earlier complete run wrote, after a refresh that turned out bad."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import DEFAULT_RUN_DATE
from tierlake.plans.layered import (BRONZE, FLIGHT_MART, GOLD, PROFILE_MART, SILVER, each_table, landing_paths,
                                    run_layered_refresh)
from tierlake.plans.publishing import FLIGHT_STORE, PROFILE_STORE, SERVED, export_serving
from tierlake.plans.refining import (CUSTOMER_FLIGHTS_MART_SQL, CUSTOMER_PROFILE_MART_SQL, SILVER_CREDIT_SQL,
                                     SILVER_CUSTOMERS_SQL, SILVER_FLIGHTS_SQL, SILVER_VEHICLES_SQL)
from tierlake.plans.serving import SERVED_CUSTOMERS_SQL, SERVED_FLIGHTS_SQL
from tierlake.plans.upkeep import item_changes
from tierlake.operators.refine import BRONZE_COLUMNS
from tierlake.sources.items import STORE_LAYER, ItemTable
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import run_folder
from tierlake.sources.tables import ENTITY_TABLES, table_path


def refresh_and_serve(store: TableStore, landing: dict[str, str], as_of: date) -> int:
    """One complete run: all layer tables, then both item stores, which afterwards hold
    exactly the items of the marts. Returns the run's number for :func:`restore_run`."""
    run_layered_refresh(store.spark, store, landing, as_of)
    if all(store.exists(STORE_LAYER, name) for name in SERVED):
        def one(name: str) -> None:
            held = ItemTable(store, name).read().select(F.col("key").alias("id"))
            found = item_changes(store, name, store.read(GOLD, SERVED[name][0]).select("id").unionByName(held))
            ItemTable(store, name).change(found.select(F.col("id").alias("key"), "item"))

        each_table(one, list(SERVED))
    else:
        export_serving(store)
    return store.record_run()


def row_changes(now: DataFrame, then: DataFrame) -> tuple[int, int]:
    """How many rows of ``now`` are not in ``then``, and the reverse.

    Whole rows are compared, a repeated row counts each time and NULL equals
    NULL. With other columns or types all rows differ.
    """
    if now.dtypes != then.dtypes:
        return now.count(), then.count()
    surplus = F.sum("__n").alias("__n")
    both = now.withColumn("__n", F.lit(1)).unionByName(then.withColumn("__n", F.lit(-1)))
    found = both.groupBy(*now.columns).agg(surplus).agg(
        F.sum(F.greatest("__n", F.lit(0))).alias("removed"), F.sum(F.greatest(-F.col("__n"), F.lit(0))).alias("returned")).first()
    return found.removed or 0, found.returned or 0


def restore_run(store: TableStore, run: int) -> DataFrame:
    """Bring every table and item store back to what the complete run number ``run`` left.

    A layer table gets a new version made of the old version's files, and its
    manifest lists them; no row is copied. Items are put and deleted by key.
    Tables that the run did not know stay as they are. One row per table:
    ``layer``, ``table_name``, ``removed_rows`` and ``returned_rows``. Each
    table is restored in one step, so a restore that stopped is run again.
    Fails before any change if an old version was expired.
    """
    versions = store.run_versions(run)
    gone = sorted(f"{layer}/{t}" for (layer, t), v in versions.items() if v not in store.versions(layer, t))
    if gone:
        raise ValueError(f"run {run} can not be restored, its versions of these tables were expired: {gone}")
    counts = []

    def one(name: tuple[str, str]) -> None:
        layer, table = name
        now, then = store.differing(layer, table, versions[name])
        removed, returned = row_changes(now, then)
        if removed or returned:
            if layer == STORE_LAYER:
                both = now.withColumnRenamed("item", "old").join(then, "key", "full")
                ItemTable(store, table).change(both.where(~F.col("old").eqNullSafe(F.col("item"))).select("key", "item"))
            else:
                store.restore(layer, table, versions[name])
        counts.append(("serving" if layer == STORE_LAYER else layer, table, removed, returned))

    each_table(one, sorted(versions))
    return store.spark.createDataFrame(counts, "layer string, table_name string, removed_rows bigint, returned_rows bigint")


def lake_restore(spark: SparkSession, source_dir: str, run: int = 1, as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Refresh and serve the lake from one customers snapshot, then from the next, and go back to a run."""
    store = TableStore(spark, run_folder(spark, "lake_restore"))
    landing = landing_paths(source_dir)
    refresh_and_serve(store, landing, as_of)
    refresh_and_serve(store, landing | {"customers": table_path(source_dir, "customers_next")}, as_of)
    return restore_run(store, run)


def _restored_sql() -> str:
    tables = [(BRONZE, t, f"SELECT {', '.join(BRONZE_COLUMNS[t])} FROM {t}") for t in ENTITY_TABLES]
    tables += [(SILVER, t, sql) for t, sql in zip(ENTITY_TABLES, (SILVER_CUSTOMERS_SQL, SILVER_CREDIT_SQL, SILVER_FLIGHTS_SQL,
                                                                  SILVER_VEHICLES_SQL))]
    tables += [(GOLD, FLIGHT_MART, CUSTOMER_FLIGHTS_MART_SQL), (GOLD, PROFILE_MART, CUSTOMER_PROFILE_MART_SQL),
               ("serving", FLIGHT_STORE, SERVED_FLIGHTS_SQL), ("serving", PROFILE_STORE, SERVED_CUSTOMERS_SQL)]
    following = "SELECT * FROM (WITH customers AS (SELECT * FROM customers_next) SELECT * FROM ({}))"
    lost = "(SELECT count(*) FROM ({} EXCEPT ALL {}))"
    return " UNION ALL ".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, {lost.format(f'({new})', f'({old})')} AS removed_rows, "
        f"{lost.format(f'({old})', f'({new})')} AS returned_rows"
        for layer, name, old in tables for new in [following.format(old)])


RESTORED_ROWS_SQL = _restored_sql()

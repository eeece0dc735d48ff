"""The layered batch job: landing -> bronze -> silver -> gold, stored.

Each layer reads the previous layer's stored tables (not the in-memory
plan), every table write is a new committed version (see
:mod:`tierlake.sources.layers`), and every commit refreshes the table's
manifest. A run is identified by a run key made of the run date and a
summary of the landing folders; with ``resume=True`` a table whose current
version was committed under the same run key is kept, so a restarted job
finishes only what is missing and never exposes a partial table.

Refinements and marts are either the built-in ones or user SQL that names
the input tables; the result either replaces
the table or is merged into it (:class:`MergeSpec`).
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Callable, Mapping, Sequence, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import DEFAULT_RUN_DATE
from tierlake.operators import marts, refine
from tierlake.operators.merge import merge_rows
from tierlake.plans.sql_parts import (SILVER_CREDIT_SELECT, SILVER_FLIGHTS_SELECT, SILVER_VEHICLES_SELECT,
                                      silver_customers_sql)
from tierlake.sources.layers import Commit, TableStore
from tierlake.sources.storage import Files, run_folder
from tierlake.sources.tables import (ENTITY_TABLES, SCHEMAS, check_schema, scan_files,
                                     table_path)

T = TypeVar("T")

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"

SELF_DESCRIBING = ("parquet", "orc")
"""Landing formats whose files carry their own schema, checked before reading."""

FLIGHT_MART = "customer_flights"
PROFILE_MART = "customers"
GOLD_INPUTS: dict[str, tuple[str, ...]] = {
    FLIGHT_MART: ("customers", "flight"),
    PROFILE_MART: ("customers", "vehicle", "credit_score"),
}


@dataclass(frozen=True)
class MergeSpec:
    """How to merge new rows into a stored table instead of replacing it.

    Match on ``keys`` (plain equality), ``null_safe_keys`` (NULL equals NULL)
    or a free SQL ``condition`` over the aliases; clause conditions are SQL
    over the same aliases. Clauses run in the order delete, update, insert.
    """

    keys: tuple[str, ...] = ()
    null_safe_keys: tuple[str, ...] = ()
    condition: str | None = None
    delete_if: str | None = None
    update_if: str | None = None
    insert_if: str | None = None
    target_alias: str = "t"
    source_alias: str = "d"


def merge_into(store: TableStore, layer: str, table: str, source: DataFrame,
               spec: MergeSpec, props: dict | None = None, stage_source: bool = False) -> Commit:
    """Merge ``source`` into the stored table and commit the result as a new version.

    The target must already exist. The new version is computed from the
    current one, which stays readable until the merge is committed. The
    merge reads its source several times (matches, keys, inserts); Spark
    shares the source's shuffles between those reads within the one query.
    With ``stage_source`` the source is instead written once to a hidden
    staging folder next to the table and read back, which pays off when
    the source plan is costly outside its shuffles or not deterministic.
    """
    target = store.read(layer, table)
    if stage_source:
        staged = f"{store.location(layer, table)}/_staging/{uuid.uuid4().hex[:12]}"
        source.write.parquet(staged)
        source = store.spark.read.schema(source.schema).parquet(staged)
    merged = merge_rows(target, source, keys=spec.keys, null_safe_keys=spec.null_safe_keys,
                        condition=spec.condition, target_alias=spec.target_alias,
                        source_alias=spec.source_alias, delete_if=spec.delete_if,
                        update_if=spec.update_if, insert_if=spec.insert_if)
    return store.write(layer, table, merged, props)


def save(store: TableStore, layer: str, table: str, df: DataFrame,
         merge: MergeSpec | None = None, props: dict | None = None) -> Commit:
    """Replace the table with ``df``, or merge ``df`` into it when ``merge`` is given."""
    if merge is None:
        return store.write(layer, table, df, props)
    return merge_into(store, layer, table, df, merge, props)


def run_key(spark: SparkSession, landing: Mapping[str, str], as_of: date) -> str:
    """Identity of a run: the run date and a summary (bytes, files, folders, modification
    time) of each landing folder, so a changed input starts a fresh run."""
    files = Files(spark)
    h = hashlib.sha256(as_of.isoformat().encode())
    for name in sorted(landing):
        h.update(repr((name, landing[name]) + files.fingerprint(landing[name])).encode())
    return h.hexdigest()[:32]


def _done(store: TableStore, layer: str, table: str, key: str | None) -> bool:
    if key is None:
        return False
    c = store.current(layer, table)
    return c is not None and c.props.get("run_key") == key


def scan_layer(store: TableStore, layer: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Current versions of stored layer tables by name."""
    return {name: store.read(layer, name) for name in names}


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """The rows of a user's query that names ``tables``.

    The names hold within the query alone: the session's own tables and views
    stay as they were, also those of the same names.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, frame in tables.items():
        frame.createTempView(views[name])
    named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
    try:
        return spark.sql(f"WITH {named} SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def refine_with_sql(spark: SparkSession, store: TableStore, table: str, sql: str,
                    merge: MergeSpec | None = None, props: dict | None = None) -> Commit:
    """Run user SQL over the stored bronze table (named ``table``) into silver."""
    return save(store, SILVER, table, run_sql(spark, scan_layer(store, BRONZE, [table]), sql), merge, props)


def build_mart_with_sql(spark: SparkSession, store: TableStore, inputs: Sequence[str], mart: str,
                        sql: str, merge: MergeSpec | None = None, props: dict | None = None) -> Commit:
    """Run user SQL over stored silver tables (by their names) into a gold mart."""
    return save(store, GOLD, mart, run_sql(spark, scan_layer(store, SILVER, inputs), sql), merge, props)


def each_table(work: Callable[[T], object], tables: Sequence[T]) -> None:
    """Run one table's write per table, concurrently.

    The tables of one layer are independent, so their Spark jobs are
    submitted from separate threads and share the cluster; the call returns
    when all are committed and raises the first failure.
    """
    if len(tables) <= 1:
        for t in tables:
            work(t)
        return
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for future in [pool.submit(work, t) for t in tables]:
            future.result()


def write_bronze(spark: SparkSession, store: TableStore, landing: Mapping[str, str],
                 tables: Sequence[str] = ENTITY_TABLES, fmt: str = "parquet",
                 key: str | None = None) -> None:
    """Landing snapshot -> bronze allow-list, one committed table per source."""
    def one(t: str) -> None:
        if not _done(store, BRONZE, t, key):
            options = {}
            if t in SCHEMAS and fmt in SELF_DESCRIBING:
                check_schema(spark, landing[t], SCHEMAS[t], fmt)
            elif t in SCHEMAS:
                # Text formats carry no schema: a record that does not parse fails the job.
                options["mode"] = "FAILFAST"
            landed = scan_files(spark, landing[t], fmt, SCHEMAS.get(t), **options)
            store.write(BRONZE, t, refine.bronze_project(landed, t), {"run_key": key})

    each_table(one, tables)


def write_silver(store: TableStore, as_of: date, tables: Sequence[str] = ENTITY_TABLES,
                 key: str | None = None) -> None:
    """Stored bronze -> silver refinements, one run date for the whole run."""
    def one(t: str) -> None:
        if not _done(store, SILVER, t, key):
            store.write(SILVER, t, refine.refine(t, store.read(BRONZE, t), as_of), {"run_key": key})

    each_table(one, tables)


def mart(name: str, silver: Callable[[str], DataFrame]) -> DataFrame:
    """One of the two built-in gold marts over silver tables given by a reader."""
    if name == FLIGHT_MART:
        return marts.customer_flights(silver("customers"), silver("flight"))
    if name == PROFILE_MART:
        return marts.customer_profile(silver("customers"), silver("vehicle"), silver("credit_score"))
    raise ValueError(f"unknown mart {name!r}")


def write_gold(store: TableStore, key: str | None = None,
               names: Sequence[str] = (FLIGHT_MART, PROFILE_MART)) -> None:
    """Stored silver -> the gold marts; each mart is written after all its inputs exist."""
    def one(name: str) -> None:
        if _done(store, GOLD, name, key):
            return
        missing = [t for t in GOLD_INPUTS[name] if not store.exists(SILVER, t)]
        if missing:
            raise FileNotFoundError(f"mart {name} needs silver tables {missing}")
        store.write(GOLD, name, mart(name, lambda t: store.read(SILVER, t)), {"run_key": key})

    each_table(one, names)


def landing_paths(source_dir: str, tables: Sequence[str] = ENTITY_TABLES) -> dict[str, str]:
    """Landing snapshot folder of each operational table under ``source_dir``."""
    return {t: table_path(source_dir, t) for t in tables}


def run_layered_refresh(spark: SparkSession, store: TableStore, landing: Mapping[str, str],
                        as_of: date = DEFAULT_RUN_DATE, resume: bool = False,
                        fmt: str = "parquet") -> list[tuple[str, str]]:
    """Write four bronze, four silver and two gold tables in that order.

    Returns the ``(layer, table)`` pairs in write order. With ``resume`` a
    table already committed by a run with the same run key is kept.
    """
    key = run_key(spark, landing, as_of)
    tables = tuple(t for t in ENTITY_TABLES if t in landing)
    write_bronze(spark, store, landing, tables, fmt, key if resume else None)
    write_silver(store, as_of, tables, key if resume else None)
    write_gold(store, key if resume else None)
    return ([(BRONZE, t) for t in tables] + [(SILVER, t) for t in tables]
            + [(GOLD, FLIGHT_MART), (GOLD, PROFILE_MART)])


def table_counts(store: TableStore, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """``(layer, table_name, row_count)`` of stored tables, counted from the stored files."""
    frames = [store.read(layer, t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count")
              for layer, t in tables]
    return reduce(DataFrame.unionByName, frames)


# ---- jobs taking (spark, source_dir) -----------------------------------------


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four bronze tables and report rows and kept columns per table."""
    store = TableStore(spark, run_folder(spark, "bronze_ingest"))
    write_bronze(spark, store, landing_paths(source_dir))
    counts = table_counts(store, [(BRONZE, t) for t in ENTITY_TABLES])
    kept = spark.createDataFrame([(t, ",".join(refine.BRONZE_COLUMNS[t])) for t in ENTITY_TABLES],
                                 "t string, kept_columns string")
    return (counts.join(F.broadcast(kept), F.col("table_name") == F.col("t"))
            .select("table_name", "row_count", "kept_columns"))


def silver_refresh(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ingest bronze, then write the four silver tables; report rows per table."""
    store = TableStore(spark, run_folder(spark, "silver_refresh"))
    write_bronze(spark, store, landing_paths(source_dir))
    write_silver(store, as_of)
    return table_counts(store, [(SILVER, t) for t in ENTITY_TABLES]).drop("layer")


def gold_refresh(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ingest bronze and silver, then write the two marts; report rows per mart."""
    store = TableStore(spark, run_folder(spark, "gold_refresh"))
    write_bronze(spark, store, landing_paths(source_dir))
    write_silver(store, as_of)
    write_gold(store)
    return table_counts(store, [(GOLD, FLIGHT_MART), (GOLD, PROFILE_MART)]).drop("layer")


def layered_refresh(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """The whole batch job into a fresh store; rows per written table."""
    store = TableStore(spark, run_folder(spark, "layered_refresh"))
    written = run_layered_refresh(spark, store, landing_paths(source_dir), as_of)
    return table_counts(store, written)


def manifests(spark: SparkSession, store: TableStore) -> DataFrame:
    """``(layer, table_name, file_path)`` of every live data file, from the published manifests."""
    rows = [(layer, t, f) for layer, t in store.tables() for f in store.manifest(layer, t)]
    return spark.createDataFrame(rows, "layer string, table_name string, file_path string")


def export_manifests(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Run the batch job twice into one store, then list each table's live files."""
    store = TableStore(spark, run_folder(spark, "export_manifests"))
    landing = landing_paths(source_dir)
    run_layered_refresh(spark, store, landing, as_of)
    run_layered_refresh(spark, store, landing, as_of)
    return manifests(spark, store)


def layer_table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace silver flights by its own rows that have an airline, then read it back."""
    store = TableStore(spark, run_folder(spark, "layer_table_replace"))
    write_bronze(spark, store, landing_paths(source_dir, ("flight",)), ("flight",))
    write_silver(store, DEFAULT_RUN_DATE, ("flight",))
    current = store.read(SILVER, "flight")
    store.write(SILVER, "flight", current.where(F.col("airline").isNotNull()))
    return store.read(SILVER, "flight")


REFINE_SQL_EXAMPLE = """
SELECT customer_id AS customer_key, upper(trim(airline)) AS airline, count(*) AS flights
FROM flight WHERE airline IS NOT NULL GROUP BY 1, 2"""


def refine_with_user_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refine bronze flights with user SQL (flights per customer and normalised airline),
    overwrite silver with it, then merge the same refinement again on its keys."""
    store = TableStore(spark, run_folder(spark, "refine_with_user_sql"))
    write_bronze(spark, store, landing_paths(source_dir, ("flight",)), ("flight",))
    refine_with_sql(spark, store, "flight", REFINE_SQL_EXAMPLE)
    refine_with_sql(spark, store, "flight", REFINE_SQL_EXAMPLE,
                    MergeSpec(keys=("customer_key", "airline")))
    return store.read(SILVER, "flight")


SEGMENTS_SQL = """
SELECT f.airline, c.age_band, s.credit_band, v.vehicle_band, count(DISTINCT c.id) AS customers
FROM customers c
JOIN (SELECT DISTINCT customer_key, airline FROM flight) f ON f.customer_key = c.id
JOIN (SELECT DISTINCT customer_key, credit_band FROM credit_score) s ON s.customer_key = c.id
JOIN (SELECT DISTINCT customer_key, vehicle_band FROM vehicle) v ON v.customer_key = c.id
GROUP BY f.airline, c.age_band, s.credit_band, v.vehicle_band"""
"""Customers per airline, age, credit and vehicle segment. Each child table is cut to its
distinct segments per customer before the joins, so a busy customer makes few rows."""


def gold_mart_from_user_sql(spark: SparkSession, source_dir: str, sql: str = SEGMENTS_SQL,
                            name: str = "customer_segments", merge: MergeSpec | None = None,
                            as_of: date = DEFAULT_RUN_DATE) -> DataFrame:
    """Build the silver tables, then a gold mart from user SQL over all four; read the mart back."""
    store = TableStore(spark, run_folder(spark, "gold_mart_from_user_sql"))
    write_bronze(spark, store, landing_paths(source_dir))
    write_silver(store, as_of)
    build_mart_with_sql(spark, store, ENTITY_TABLES, name, sql, merge)
    return store.read(GOLD, name)


def expire_versions(store: TableStore, keep: int = 2) -> DataFrame:
    """Free replaced versions of every table and list those left.

    One row per version: layer, table, version (1 is the current one) and the
    rows read from it. See :meth:`TableStore.expire` for what may be deleted.
    """
    left = []
    for layer, table in store.tables():
        store.expire(layer, table, keep)
        left += [store.read(layer, table, v).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                         F.lit(age).alias("version"), "row_count")
                 for age, v in enumerate(store.versions(layer, table), start=1)]
    return reduce(DataFrame.unionByName, left)


def _count_sql(layer: str | None, name: str, sql: str) -> str:
    head = f"'{layer}' AS layer, " if layer else ""
    return f"SELECT {head}'{name}' AS table_name, count(*) AS row_count FROM ({sql})"


def _count_statements(layer: str | None, tables=ENTITY_TABLES) -> list[str]:
    return [_count_sql(layer, t, f"SELECT * FROM {t}") for t in tables]


BRONZE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"'{','.join(refine.BRONZE_COLUMNS[t])}' AS kept_columns FROM {t}" for t in ENTITY_TABLES)

SILVER_COUNTS_SQL = " UNION ALL ".join(_count_statements(None))


def _gold_counts(layer):
    from tierlake.plans.refining import CUSTOMER_FLIGHTS_MART_SQL, CUSTOMER_PROFILE_MART_SQL
    return [_count_sql(layer, FLIGHT_MART, CUSTOMER_FLIGHTS_MART_SQL),
            _count_sql(layer, PROFILE_MART, CUSTOMER_PROFILE_MART_SQL)]


GOLD_COUNTS_SQL = " UNION ALL ".join(_gold_counts(None))
LAYER_COUNTS_SQL = " UNION ALL ".join(
    _count_statements(BRONZE) + _count_statements(SILVER) + _gold_counts(GOLD))

SEGMENT_CUSTOMERS_SQL = f"""
SELECT f.airline, c.age_band, s.credit_band, v.vehicle_band, count(DISTINCT c.id) AS customers
FROM ({silver_customers_sql()}) c, ({SILVER_FLIGHTS_SELECT}) f, ({SILVER_CREDIT_SELECT}) s,
     ({SILVER_VEHICLES_SELECT}) v
WHERE f.customer_key = c.id AND s.customer_key = c.id AND v.customer_key = c.id
GROUP BY ALL"""

REPLACED_FLIGHTS_SQL = """
SELECT customer_id AS customer_key, airport, airline FROM flight WHERE airline IS NOT NULL"""

USER_REFINED_FLIGHTS_SQL = """
SELECT customer_id AS customer_key, upper(trim(airline, ' ')) AS airline, count(*) AS flights
FROM flight WHERE airline IS NOT NULL GROUP BY 1, 2"""

"""Ingest jobs: snapshots to landing, landing validation, log quarantine, record hooks."""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierlake.operators import changes, logs, profiling
from tierlake.plans.layered import each_table
from tierlake.plans.quality import required_columns
from tierlake.sources.catalog import list_tables, publish
from tierlake.sources.layers import TableStore
from tierlake.sources.snapshots import LANDING, matching_tables, snapshot
from tierlake.sources.storage import run_folder
from tierlake.sources.tables import CUSTOMERS, ENTITY_TABLES, read_checked, read_table, table_path


def _landing_counts(store: TableStore, names: Sequence[str]) -> DataFrame:
    frames = [store.read(LANDING, n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    if not frames:
        return store.spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, frames)


def snapshot_twice(spark: SparkSession, source_dir: str) -> TableStore:
    """Copy the four operational tables to a fresh landing root, then copy them again.

    The second full load replaces the first, so counts never add up.
    """
    store = TableStore(spark, run_folder(spark, "snapshot_to_landing"))
    sources = {t: (lambda t=t: read_table(spark, source_dir, t)) for t in ENTITY_TABLES}
    snapshot(store, sources)
    snapshot(store, sources)
    return store


def snapshot_to_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-load copy of the four operational tables into gzip Parquet landing folders
    (run twice to show replacement); row counts read back from the landing files."""
    return _landing_counts(snapshot_twice(spark, source_dir), list(ENTITY_TABLES))


def snapshot_matching(spark: SparkSession, store: TableStore, schema_tables: Sequence[str],
                      reader: Callable[[str], DataFrame], pattern: str = "%") -> list[str]:
    """Snapshot every table of a schema whose name matches a ``LIKE`` pattern.

    Tables that do not match are neither read nor written.
    """
    chosen = matching_tables(schema_tables, pattern)
    snapshot(store, {t: (lambda t=t: reader(t)) for t in chosen})
    return chosen


def snapshot_schema(spark: SparkSession, store: TableStore, database: str, pattern: str = "%") -> list[str]:
    """:func:`snapshot_matching` for a database of Spark's catalog, which lists its tables."""
    return snapshot_matching(spark, store, list_tables(spark, database),
                             lambda t: spark.table(f"`{database}`.`{t}`"), pattern)


def snapshot_by_pattern(spark: SparkSession, source_dir: str, pattern: str = "%") -> DataFrame:
    """Catalog the operational tables as one database, then snapshot those whose names match
    ``pattern`` (``%`` selects all of them)."""
    store = TableStore(spark, run_folder(spark, "snapshot_by_pattern"))
    database = store.root.rsplit("/", 1)[-1].replace("-", "_")
    publish(spark, database, {t: table_path(source_dir, t) for t in ENTITY_TABLES})
    try:
        return _landing_counts(store, snapshot_schema(spark, store, database, pattern))
    finally:
        # The entries were made above; the files that they point to stay.
        spark.sql(f"DROP DATABASE `{database}` CASCADE")


ACCEPTED_LAYER = "validated"
QUARANTINE_LAYER = "quarantine"


def validate_landing(store: TableStore, table: str, landed: DataFrame) -> None:
    """Split one landing table into accepted rows and quarantined rows with their outcome.

    The tagged rows are written once, partitioned by outcome, so accepted
    and quarantined rows come from one pass; the accepted partition is what
    later layers read, and quarantined rows carry their number of copies.
    """
    tagged = profiling.validate_rows(landed, "id", required_columns(table))
    store.write(ACCEPTED_LAYER, table, tagged, partition_by=("outcome",))


def landing_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the four landing snapshots, store accepted and quarantined rows, count outcomes.

    The snapshots' files are checked against their declared schemas first,
    so a file of another shape fails the job instead of being quarantined
    row by row or read with silently missing columns.
    """
    store = TableStore(spark, run_folder(spark, "landing_validation"))
    each_table(lambda t: validate_landing(store, t, read_checked(spark, source_dir, t)), ENTITY_TABLES)
    frames = [profiling.outcome_counts(t, store.read(ACCEPTED_LAYER, t)) for t in ENTITY_TABLES]
    return reduce(DataFrame.unionByName, frames)


def accepted_rows(store: TableStore, table: str) -> DataFrame:
    """The accepted rows of a validated table (one copy of each clean row)."""
    return (store.read(ACCEPTED_LAYER, table).where(F.col("outcome") == profiling.ACCEPTED)
            .drop("outcome", "copies"))


def log_failure_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write failed log records (reason and original data) to an error table and read it back."""
    store = TableStore(spark, run_folder(spark, "log_failure_quarantine"))
    store.write("errors", "log_records",
                logs.failed_records(read_table(spark, source_dir, "log_records")))
    return store.read("errors", "log_records")


def append_new_customers(store: TableStore, layer: str, table: str, updates: DataFrame) -> DataFrame:
    """Append the batch's inserts of ids not yet in the table, creating it if absent.

    Only new files are written; existing rows and files are untouched.
    """
    store.create_if_absent(layer, table, CUSTOMERS)
    target = store.read(layer, table)
    fresh = changes.new_rows(target, changes.latest_versions(updates))
    store.append(layer, table, fresh)
    return store.read(layer, table)


# ---- record hooks -----------------------------------------------------------


def apply_record_hook(records: DataFrame, hook: Callable[[pd.DataFrame], pd.DataFrame],
                      schema: T.StructType | str) -> DataFrame:
    """Run a user function over Arrow batches of records on the executors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield hook(batch)

    return records.mapInPandas(run, schema)


def annotate_records(batch: pd.DataFrame) -> pd.DataFrame:
    """Example hook: adds the payload length and whether the payload is present."""
    out = batch.copy()
    out["data_chars"] = out["data"].str.len().astype("Int64")
    out["has_data"] = out["data"].notna()
    return out


ANNOTATED_SCHEMA = ("record_id string, data string, arrival_ts timestamp_ntz, "
                    "data_chars bigint, has_data boolean")


def record_hook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the example annotation hook to batches of log records."""
    return apply_record_hook(read_table(spark, source_dir, "log_records"), annotate_records,
                             ANNOTATED_SCHEMA)


SNAPSHOT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ENTITY_TABLES)

ANNOTATED_RECORDS_SQL = """
SELECT record_id, data, arrival_ts, CAST(length(data) AS BIGINT) AS data_chars,
       data IS NOT NULL AS has_data
FROM log_records"""



# ---- rejected operational inserts ---------------------------------------------

REJECT_LINE_FIELDS = ("name", "sex", "address", "phone", "email", "photo_url", "birth_date",
                      "profession", "updated_at")
TEXT_FIELDS = ("name", "sex", "address", "phone", "email", "photo_url", "profession")


def reject_lines(customers: DataFrame) -> DataFrame:
    """``(id, line)`` for each customer row that an unescaped insert would reject.

    A row is rejected when a text column holds an apostrophe; the line names
    the entity and quotes every value as the failed statement carried it.
    """
    from tierlake.functions.text import reject_line
    has_quote = reduce(lambda a, b: a | b,
                       [F.coalesce(F.col(c).contains("'"), F.lit(False)) for c in TEXT_FIELDS])
    fields = [customers.schema[c] for c in REJECT_LINE_FIELDS]
    return customers.where(has_quote).select("id", reject_line("customer", fields).alias("line"))


def reject_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Error log lines for the customer rows whose insert would fail."""
    return reject_lines(read_table(spark, source_dir, "customers"))


def _quoted_sql(c: str) -> str:
    if c == "birth_date":
        v = "strftime(birth_date, '%Y-%m-%d')"
    elif c == "updated_at":
        v = ("CASE WHEN epoch_us(updated_at) % 1000000 = 0 "
             "THEN strftime(updated_at, '%Y-%m-%d %H:%M:%S') "
             "ELSE strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END")
    else:
        v = c
    return f"'''' || COALESCE({v}, 'None') || ''''"


REJECT_LINES_SQL = (
    "SELECT id, 'Error writing customer row: values(' || "
    + " || ', ' || ".join(_quoted_sql(c) for c in REJECT_LINE_FIELDS)
    + " || ')' AS line FROM customers WHERE "
    + " OR ".join(f"COALESCE(strpos({c}, chr(39)) > 0, FALSE)" for c in TEXT_FIELDS))

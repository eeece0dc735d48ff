"""Jobs over the customers change batch that return the resulting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.operators import changes
from tierlake.plans.sql_parts import LATEST_VERSIONS_SQL_BODY, silver_customers_sql
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import run_folder
from tierlake.sources.tables import read_table

CUSTOMER_COLUMNS = ("id, name, sex, address, phone, email, photo_url, birth_date, "
                    "profession, updated_at")


def latest_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each id in the change batch, op kept."""
    return changes.latest_versions(read_table(spark, source_dir, "customer_updates"))


LATEST_VERSIONS_SQL = LATEST_VERSIONS_SQL_BODY


def current_customers_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every customer from the snapshot plus the change batch."""
    return changes.compact(read_table(spark, source_dir, "customers"),
                           read_table(spark, source_dir, "customer_updates"))


CURRENT_CUSTOMERS_SQL = f"""
SELECT {CUSTOMER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      updated_at DESC NULLS LAST, src DESC, op DESC NULLS LAST, name DESC NULLS LAST,
      sex DESC NULLS LAST, address DESC NULLS LAST, phone DESC NULLS LAST,
      email DESC NULLS LAST, photo_url DESC NULLS LAST, birth_date DESC NULLS LAST,
      profession DESC NULLS LAST) AS rn
  FROM (SELECT {CUSTOMER_COLUMNS}, 'U' AS op, 0 AS src FROM customers
        UNION ALL
        SELECT {CUSTOMER_COLUMNS}, op, 1 AS src FROM customer_updates))
WHERE rn = 1 AND (op IS NULL OR op <> 'D')"""


def stale_update_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers after applying only change rows newer than the stored row."""
    latest = changes.latest_versions(read_table(spark, source_dir, "customer_updates"))
    return changes.apply_if_newer(read_table(spark, source_dir, "customers"), latest)


STALE_GUARD_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL_BODY})
SELECT t.{CUSTOMER_COLUMNS.replace(', ', ', t.')} FROM customers t
LEFT JOIN latest d ON d.id = t.id
WHERE NOT COALESCE(d.updated_at > t.updated_at, FALSE)
UNION ALL
SELECT d.{CUSTOMER_COLUMNS.replace(', ', ', d.')} FROM customers t
JOIN latest d ON d.id = t.id
WHERE COALESCE(d.updated_at > t.updated_at, FALSE) AND d.op <> 'D'
UNION ALL
SELECT d.{CUSTOMER_COLUMNS.replace(', ', ', d.')} FROM latest d
WHERE d.op <> 'D' AND NOT EXISTS (SELECT 1 FROM customers t WHERE t.id = d.id)"""


def appended_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers plus the change batch's inserts of ids not yet present (no storage)."""
    target = read_table(spark, source_dir, "customers")
    latest = changes.latest_versions(read_table(spark, source_dir, "customer_updates"))
    return target.unionByName(changes.new_rows(target, latest))


OPERATIONAL_APPEND_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL_BODY})
SELECT {CUSTOMER_COLUMNS} FROM customers
UNION ALL
SELECT {CUSTOMER_COLUMNS} FROM latest d
WHERE d.op = 'I' AND NOT EXISTS (SELECT 1 FROM customers t WHERE t.id = d.id)"""


def customer_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every customer (snapshot and change batch) with its validity interval."""
    return changes.version_history(read_table(spark, source_dir, "customers"),
                                   read_table(spark, source_dir, "customer_updates"))


CUSTOMER_HISTORY_SQL = f"""
SELECT id, row_number() OVER w AS version, source, op, name, sex, address, phone, email, photo_url,
       birth_date, profession, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       (lead(id) OVER w IS NULL AND (op IS NULL OR op <> 'D')) AS is_current
FROM (SELECT {CUSTOMER_COLUMNS}, 'U' AS op, 'snapshot' AS source FROM customers
      UNION ALL
      SELECT {CUSTOMER_COLUMNS}, op, 'change' AS source FROM customer_updates)
WINDOW w AS (PARTITION BY id ORDER BY updated_at ASC NULLS FIRST, source DESC, op ASC NULLS FIRST,
             name ASC NULLS FIRST, sex ASC NULLS FIRST, address ASC NULLS FIRST,
             phone ASC NULLS FIRST, email ASC NULLS FIRST, photo_url ASC NULLS FIRST,
             birth_date ASC NULLS FIRST, profession ASC NULLS FIRST)"""


def snapshot_change_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the changes between two customers snapshots as a change batch and read it back."""
    store = TableStore(spark, run_folder(spark, "snapshot_change_capture"))
    store.write("landing", "customer_updates",
                changes.changes_between(read_table(spark, source_dir, "customers"),
                                        read_table(spark, source_dir, "customers_next")))
    return store.read("landing", "customer_updates")


SNAPSHOT_CHANGES_SQL = """
WITH gone AS (SELECT * FROM customers EXCEPT SELECT * FROM customers_next),
come AS (SELECT * FROM customers_next EXCEPT SELECT * FROM customers)
SELECT id, CASE WHEN id IN (SELECT id FROM customers) THEN 'U' ELSE 'I' END AS op, * EXCLUDE (id) FROM come
UNION ALL
SELECT id, 'D', * EXCLUDE (id) FROM gone WHERE id NOT IN (SELECT id FROM customers_next)"""

REFINED_CURRENT_CUSTOMERS_SQL = silver_customers_sql(f"({CURRENT_CUSTOMERS_SQL})")

"""Snapshots by pattern, landing copies and rejected-row log lines."""

import pytest
from pyspark.sql import functions as F

from tierlake.plans.ingest import (snapshot_by_pattern, snapshot_matching, snapshot_schema, snapshot_to_landing,
                                   snapshot_twice)
from tierlake.sources.catalog import publish
from tierlake.sources.layers import TableStore
from tierlake.sources.snapshots import LANDING, like_to_regex, matching_tables
from tierlake.sources.storage import run_folder
from tierlake.sources.tables import ENTITY_TABLES, FLIGHT, SchemaMismatch, check_schema, read_table

from conftest import rows_of


def test_like_patterns():
    names = ["customers", "credit_score", "flight", "vehicle"]
    assert matching_tables(names, "%") == names
    assert matching_tables(names, "c%") == ["customers", "credit_score"]
    assert matching_tables(names, "_light") == ["flight"]
    assert matching_tables(names, "Flight") == []
    assert matching_tables(names, "%_score") == ["credit_score"]
    assert matching_tables(["a.b", "axb"], "a.b") == ["a.b"]
    assert like_to_regex("%").match("")


def test_only_matching_tables_are_read_and_written(spark, sf001):
    store = TableStore(spark, run_folder(spark, "pattern-test"))
    asked = []

    def reader(name):
        asked.append(name)
        return read_table(spark, sf001, name)

    chosen = snapshot_matching(spark, store, ENTITY_TABLES, reader, "%e%")
    assert chosen == asked == ["customers", "credit_score", "vehicle"]
    assert sorted(t for _, t in store.tables()) == sorted(chosen)
    assert snapshot_matching(spark, store, ENTITY_TABLES, reader, "nothing%") == []


def test_landing_copy_is_gzip_and_replaced(spark, sf001):
    counts = {r.table_name: r.row_count for r in snapshot_to_landing(spark, sf001).collect()}
    assert counts == {t: read_table(spark, sf001, t).count() for t in ENTITY_TABLES}
    store = snapshot_twice(spark, sf001)
    current = store.current(LANDING, "flight")
    assert current.version == 2 and all(f.endswith(".gz.parquet") for f in store.manifest(LANDING, "flight"))
    assert rows_of(store.read(LANDING, "flight")) == rows_of(read_table(spark, sf001, "flight"))


def test_snapshot_takes_the_tables_that_the_catalog_lists(spark):
    root = run_folder(spark, "catalog-test")
    for name in ("flight", "freight", "other"):
        spark.range(len(name)).write.parquet(f"{root}/{name}")
    publish(spark, "catalog_test", {n: f"{root}/{n}" for n in ("flight", "freight", "other")})
    spark.range(1).createOrReplaceTempView("fight")  # a view of the session is no table of the database
    store = TableStore(spark, f"{root}/store")
    try:
        assert snapshot_schema(spark, store, "catalog_test", "f%ight") == ["flight", "freight"]
        assert store.read("landing", "freight").count() == 7 and not store.exists("landing", "other")
    finally:
        spark.catalog.dropTempView("fight")
        spark.sql("DROP DATABASE catalog_test CASCADE")


def test_snapshot_by_pattern_leaves_the_catalog_as_it_was(spark, sf001):
    before = spark.catalog.listDatabases()
    assert [r.table_name for r in snapshot_by_pattern(spark, sf001, "c%").collect()] == ["credit_score", "customers"]
    assert snapshot_by_pattern(spark, sf001, "_light").count() == 1 and snapshot_by_pattern(spark, sf001, "FLIGHT").count() == 0
    assert spark.catalog.listDatabases() == before


def test_files_are_checked_through_a_path_that_only_spark_reads(spark, sf001):
    root = run_folder(spark, "view-path")
    flight = read_table(spark, sf001, "flight")
    flight.repartition(3).write.parquet(f"{root}/good")
    flight.repartition(2).write.parquet(f"{root}/bad/a")
    flight.withColumn("id", F.lit(1).cast("int")).limit(3).write.parquet(f"{root}/bad/b")  # made up: another type in one file
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.here.link./in", f"file://{root.removeprefix('file:')}")
    check_schema(spark, "viewfs://here/in/good", FLIGHT)
    with pytest.raises(SchemaMismatch, match="column id is int"):
        check_schema(spark, "viewfs://here/in/bad/*", FLIGHT)

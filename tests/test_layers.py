"""Versioned layer tables, manifests, the layered job, resume and the daily replay."""
from datetime import date

import pytest
from pyspark.sql import functions as F

from tierlake.operators.changes import latest_versions
from tierlake.plans import layered, refining
from tierlake.plans.ingest import append_new_customers
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import Files, run_folder
from tierlake.sources.tables import read_table, scan_by_suffix, FLIGHT

from conftest import rows_of


def _store(spark, name):
    return TableStore(spark, run_folder(spark, name))


def test_replace_from_itself_and_uncommitted_versions(spark):
    store = _store(spark, "replace-test")
    store.write("silver", "t", spark.range(10).withColumnRenamed("id", "v"))
    current = store.read("silver", "t")
    store.write("silver", "t", current.where("v % 2 = 0"))
    assert sorted(r.v for r in store.read("silver", "t").collect()) == [0, 2, 4, 6, 8]
    # A half-written version (no commit record) is never read.
    spark.range(100).write.parquet(f"{store.location('silver', 't')}/v00000003")
    assert store.read("silver", "t").count() == 5
    store.write("silver", "t", spark.range(1).withColumnRenamed("id", "v"))
    assert store.current("silver", "t").version == 4


def test_manifest_lists_exactly_the_live_files(spark):
    store = _store(spark, "manifest-test")
    store.write("gold", "m", spark.range(50).repartition(3))
    store.write("gold", "m", spark.range(20).repartition(2))
    files = store.manifest("gold", "m")
    assert all("/v00000002/" in f for f in files)
    assert spark.read.parquet(*files).count() == 20


def test_append_keeps_existing_files(spark, sf001):
    store = _store(spark, "append-test")
    store.write("operational", "customers", read_table(spark, sf001, "customers"))
    before = set(store.manifest("operational", "customers"))
    out = append_new_customers(store, "operational", "customers",
                               read_table(spark, sf001, "customer_updates"))
    after = set(store.manifest("operational", "customers"))
    assert before < after
    assert out.count() == out.select("id").distinct().count()


def test_create_if_absent_then_append(spark, sf001):
    store = _store(spark, "create-test")
    out = append_new_customers(store, "operational", "fresh", read_table(spark, sf001, "customer_updates"))
    assert out.count() == out.where(F.col("id").isNotNull()).select("id").distinct().count()


def test_layered_refresh_rerun_gives_same_tables(spark, sf001):
    store = _store(spark, "rerun-test")
    landing = layered.landing_paths(sf001)
    written = layered.run_layered_refresh(spark, store, landing)
    first = {t: rows_of(store.read(*t)) for t in written}
    layered.run_layered_refresh(spark, store, landing)
    assert all(rows_of(store.read(*t)) == first[t] for t in written)
    assert len(written) == 10


def test_resume_finishes_only_missing_tables(spark, sf001):
    store = _store(spark, "resume-test")
    landing = layered.landing_paths(sf001)
    key = layered.run_key(spark, landing, layered.DEFAULT_RUN_DATE)
    layered.write_bronze(spark, store, landing, key=key)
    bronze_versions = {t: store.current("bronze", t).version for t in landing}
    refining.silver_flights(spark, sf001).limit(3).write.parquet(
        f"{store.location('silver', 'flight')}/v00000001")
    layered.run_layered_refresh(spark, store, landing, resume=True)
    assert {t: store.current("bronze", t).version for t in landing} == bronze_versions
    assert rows_of(store.read("silver", "flight")) == rows_of(refining.silver_flights(spark, sf001))
    assert rows_of(store.read("gold", "customers")) == rows_of(refining.gold_customer_profile(spark, sf001))


def test_expiry_keeps_the_newest_versions_and_what_they_read(spark):
    store = _store(spark, "expiry-test")
    for n in (1, 2, 3):
        store.write("silver", "t", spark.range(n))
    store.append("silver", "t", spark.range(10))
    with pytest.raises(Exception, match="stopped"):
        store.write("silver", "t", spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id")))
    gone = store.expire("silver", "t", keep=1)
    assert [g[-1] for g in gone] == ["1", "2", "5"]
    assert store.versions("silver", "t") == [4] and store.read("silver", "t").count() == 13
    assert store.expire("silver", "t", keep=1) == []
    # Another store object did not write these folders and leaves them alone.
    assert layered.TableStore(spark, store.root).expire("silver", "t", keep=1) == []


def test_user_sql_leaves_the_views_of_the_session(spark):
    spark.range(3).createOrReplaceTempView("flight")
    got = layered.run_sql(spark, {"flight": spark.range(7)}, "WITH f AS (SELECT * FROM flight) SELECT * FROM f; ")
    assert got.count() == 7 and spark.table("flight").count() == 3
    spark.catalog.dropTempView("flight")


def test_suffix_scan_ignores_decoys(spark, sf001):
    root = run_folder(spark, "suffix-test")
    flight = read_table(spark, sf001, "flight")
    flight.write.option("compression", "snappy").parquet(f"{root}/t/x/y")
    flight.limit(3).write.option("compression", "gzip").parquet(f"{root}/t/gz")
    Files(spark).write_text(f"{root}/t/notes.SNAPPY.PARQUET", "not data")
    got = scan_by_suffix(spark, f"{root}/t", ".snappy.parquet", FLIGHT)
    assert rows_of(got) == rows_of(flight)


def test_landing_file_of_another_shape_fails_loudly(spark, sf001):
    from tierlake.sources.tables import SchemaMismatch, check_schema, CUSTOMERS
    root = run_folder(spark, "shape-test")
    # A landing file made up for the test: the customers table without one column.
    read_table(spark, sf001, "customers").drop("email").write.parquet(f"{root}/customers.parquet")
    with pytest.raises(SchemaMismatch, match="missing column email"):
        check_schema(spark, f"{root}/customers.parquet", CUSTOMERS)
    # The same fault in one file of several, whichever is listed first.
    for lacking, whole in (("a", "b"), ("b", "a")):
        folder = f"{root}/mixed-{lacking}"
        read_table(spark, sf001, "customers").drop("email").coalesce(1).write.parquet(f"{folder}/{lacking}")
        read_table(spark, sf001, "customers").coalesce(1).write.parquet(f"{folder}/{whole}")
        with pytest.raises(SchemaMismatch, match="missing column email"):
            check_schema(spark, f"{folder}/*", CUSTOMERS)
    store = _store(spark, "shape-store")
    with pytest.raises(SchemaMismatch):
        layered.write_bronze(spark, store, {"customers": f"{root}/customers.parquet"}, ("customers",))


def test_export_manifests_list_exactly_the_current_rows(spark, sf001):
    listed = layered.export_manifests(spark, sf001).collect()
    by_table = {}
    for r in listed:
        by_table.setdefault((r.layer, r.table_name), []).append(r.file_path)
    assert len(by_table) == 10
    expected = {("gold", "customer_flights"): refining.gold_customer_flights(spark, sf001),
                ("silver", "flight"): refining.silver_flights(spark, sf001),
                ("bronze", "vehicle"): read_table(spark, sf001, "vehicle").select(
                    "customer_id", "model", "make", "vehicle_year")}
    for key, df in expected.items():
        assert rows_of(spark.read.parquet(*by_table[key])) == rows_of(df)


def test_bronze_from_json_landing(spark, sf001):
    import pytest
    from tierlake.operators.refine import bronze_project
    root = run_folder(spark, "json-landing")
    flight = read_table(spark, sf001, "flight")
    flight.write.json(f"{root}/flight")
    store = _store(spark, "json-store")
    layered.write_bronze(spark, store, {"flight": f"{root}/flight"}, ("flight",), fmt="json")
    assert rows_of(store.read("bronze", "flight")) == rows_of(bronze_project(flight, "flight"))
    # A record that does not parse fails loudly (a truncated line made up for the test).
    Files(spark).write_text(f"{root}/bad/part-0.json", '{"customer_id": 1, "airport": "A"\n')
    with pytest.raises(Exception):
        layered.write_bronze(spark, _store(spark, "json-bad"), {"flight": f"{root}/bad"}, ("flight",),
                             fmt="json")


def test_run_key_changes_with_inputs_and_run_date(spark, sf001):
    from datetime import date
    root = run_folder(spark, "runkey-test")
    read_table(spark, sf001, "flight").write.parquet(f"{root}/flight")
    landing = {"flight": f"{root}/flight"}
    first = layered.run_key(spark, landing, date(2027, 1, 1))
    assert layered.run_key(spark, landing, date(2027, 1, 1)) == first
    assert layered.run_key(spark, landing, date(2027, 1, 2)) != first
    read_table(spark, sf001, "flight").limit(5).write.mode("append").parquet(f"{root}/flight")
    assert layered.run_key(spark, landing, date(2027, 1, 1)) != first

"""Incremental refresh against a full one, erasure from every stored file, and the bucketed item store."""

import pytest

from tierlake import DEFAULT_RUN_DATE
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import run_folder

LAYERS = [("bronze", "customers"), ("silver", "customers"), ("gold", "customers"), ("gold", "customer_flights"),
          ("items", "customers"), ("items", "customer_flights")]


def test_readers_always_find_the_manifest(spark):
    from threading import Event, Thread
    store = TableStore(spark, run_folder(spark, "upkeep-test"))
    store.write("gold", "m", spark.range(5))
    path, done, seen = store.manifest_path("gold", "m").removeprefix("file:"), Event(), set()

    def read():
        while not done.is_set():
            with open(path) as file:
                seen.add(file.read())

    reader = Thread(target=read)
    reader.start()
    for n in range(5):
        store.write("gold", "m", spark.range(n))
    done.set()
    reader.join()
    assert all(text.endswith(".parquet\n") for text in seen) and len(seen) > 1

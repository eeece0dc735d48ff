"""Conditional merge: clause order, NULL conditions, NULL keys and duplicate matches."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from tierlake.plans.layered import MergeSpec, merge_into
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import run_folder

TARGET = [(1, 10), (2, 20), (3, -30), (4, 40), (7, 70), (None, 50)]
SOURCE = [(1, 11), (2, 5), (3, -1), (5, 55), (6, 0), (7, None), (None, 60)]
EXPECTED = {(1, 11), (2, 20), (4, 40), (5, 55), (7, 70), (None, 50), (None, 60)}
CLAUSES = dict(delete_if="d.v < 0", update_if="d.v > t.v", insert_if="d.v > 0")


def _frames(spark, target=TARGET, source=SOURCE):
    return (spark.createDataFrame(target, "id int, v int"),
            spark.createDataFrame(source, "id int, v int"))


def test_stored_merge_needs_existing_target_and_keeps_it_on_failure(spark):
    store = TableStore(spark, run_folder(spark, "merge-test"))
    t, s = _frames(spark)
    with pytest.raises(FileNotFoundError):
        merge_into(store, "silver", "t", s, MergeSpec(keys=("id",)))
    store.write("silver", "t", t)
    bad = spark.createDataFrame([(1, 2), (1, 3)], "id int, v int")
    with pytest.raises((PySparkException, Py4JJavaError)):
        merge_into(store, "silver", "t", bad, MergeSpec(keys=("id",)))
    assert sorted(map(tuple, store.read("silver", "t").collect()), key=str) == sorted(TARGET, key=str)
    merge_into(store, "silver", "t", s, MergeSpec(keys=("id",), **CLAUSES))
    assert set(map(tuple, store.read("silver", "t").collect())) == EXPECTED

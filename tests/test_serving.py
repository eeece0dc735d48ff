"""Serving reductions, JSON items and item stores."""

import json
import os
import sys
import tempfile

from pyspark import cloudpickle

from tierlake.operators.changes import keep_last
from tierlake.plans import serving as serving_jobs
from tierlake.sources.layers import TableStore

ROWS = [(1, 1, "a"), (1, 2, None), (2, 1, "b"), (2, 2, "c"), (3, 1, None)]


def test_keep_last_then_drop_incomplete(spark):
    df = spark.createDataFrame(ROWS, "id int, pos int, value string")
    got = keep_last(df, ["id"], ["pos"]).na.drop(how="any")
    assert sorted(map(tuple, got.collect())) == [(2, 2, "c")]


def test_drop_incomplete_then_keep_last(spark):
    df = spark.createDataFrame(ROWS, "id int, pos int, value string")
    got = keep_last(df.na.drop(how="any"), ["id"], ["pos"])
    assert sorted(map(tuple, got.collect())) == [(1, 1, "a"), (2, 2, "c")]


def test_keep_last_orders_null_lowest(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, "a", "y")], "id int, k string, v string")
    assert keep_last(df, ["id"], ["k"]).first()["v"] == "y"


def test_serving_json_parses_back_to_rows(spark, sf001):
    served = {r["id"]: r.asDict() for r in serving_jobs.serve_flight_items(spark, sf001).collect()}
    items = serving_jobs.flight_items_json(spark, sf001).collect()
    assert len(items) == len(served)
    for r in items:
        assert json.loads(r["item"]) == served[r["id"]]


# Python workers cannot import this test module, so its writer ships by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _FileWriter:
    """Writes each batch to a file named by its first key, overwriting (put by key)."""

    def __init__(self, folder):
        self.folder = folder

    def put_batch(self, items):
        for key, item in items:
            with open(os.path.join(self.folder, f"{key}.json"), "w") as fh:
                fh.write(item)

    def close(self):
        pass


def test_customer_items_parse_back_to_rows(spark, sf001):
    served = {r["id"]: r.asDict() for r in serving_jobs.serve_customer_items(spark, sf001).collect()}
    items = serving_jobs.customer_items_json(spark, sf001).collect()
    assert len(items) == len(served)
    for r in items:
        assert json.loads(r["item"]) == served[r["id"]]

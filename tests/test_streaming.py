"""Streams: delivery equals the batch transform, restarts deliver exactly once."""

import json
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from tierlake.operators import logs
from tierlake.sources.storage import Files, run_folder
from tierlake.sources.tables import read_table
from tierlake.streaming.ingest import bronze_rows, start_bronze_stream

from tierlake import DEFAULT_RUN_DATE
from tierlake.operators import refine
from tierlake.operators.changes import compact
from tierlake.sources.layers import TableStore

from conftest import rows_of


def _batch_expectation(records):
    routed = logs.routed_records(records).where(F.col("result") != logs.DROPPED)
    return routed.select("record_id", "result",
                         F.when(F.col("result") == logs.OK, F.col("text")).otherwise(F.col("data")))


def _arrivals(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files into a staging folder, returned in ``order``."""
    df.repartitionByRange(parts, order).write.parquet(f"{folder}/staging")
    return Files(spark).list_data_files(f"{folder}/staging")


def test_bronze_stream_reads_each_file_once(spark, sf001):
    root = run_folder(spark, "bronze-stream-test")
    files = Files(spark)
    flight = read_table(spark, sf001, "flight")
    landing = f"{root}/landing"
    files.mkdirs(landing)
    files.write_text(f"{landing}/readme.txt", "ignored")
    for i, f in enumerate(_arrivals(spark, flight, root, 3, "id")):
        files.rename(f, f"{landing}/a{i:03d}.parquet")
        start_bronze_stream(spark, "flight", landing, f"{root}/bronze", f"{root}/ck").awaitTermination()
    start_bronze_stream(spark, "flight", landing, f"{root}/bronze", f"{root}/ck").awaitTermination()
    assert rows_of(bronze_rows(spark, "flight", f"{root}/bronze")) == rows_of(
        flight.select("customer_id", "airport", "airline"))


def _python_bytes(function, *arrays):
    """The result of an Arrow function, and how much memory its Python objects took at most."""
    tracemalloc.start()
    try:
        return function(*arrays), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

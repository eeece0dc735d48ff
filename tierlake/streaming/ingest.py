"""Streaming bronze ingest: new landing files of a table are appended to bronze once.

The file source tracks which files it has read in its checkpoint and the
file sink records committed output in its own log, so a file is read once
and its rows are appended once across stops and restarts. Only files whose
names end in ``.parquet`` are picked up, with the table's schema declared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import types as T

from tierlake.operators.refine import BRONZE_COLUMNS, bronze_project
from tierlake.sources.tables import SCHEMAS
from tierlake.streaming.delivery import read_stream, with_trigger


def start_bronze_stream(spark: SparkSession, table: str, landing: str, bronze: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append the allow-listed columns of new landing files of ``table`` to ``bronze``."""
    stream = read_stream(spark, landing, SCHEMAS[table], "*.parquet", max_files_per_trigger)
    writer = (bronze_project(stream, table).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, processing_time).start(bronze)


def bronze_rows(spark: SparkSession, table: str, bronze: str) -> DataFrame:
    """Rows committed to the bronze folder (the sink's log decides what is committed)."""
    schema = T.StructType([SCHEMAS[table][c] for c in BRONZE_COLUMNS[table]])
    return spark.read.schema(schema).parquet(bronze)


STREAMED_BRONZE_FLIGHTS_SQL = "SELECT customer_id, airport, airline FROM flight"

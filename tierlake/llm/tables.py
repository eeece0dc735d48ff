"""Reading the text tables and keeping intermediate tables where all executors see them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.sources.storage import run_folder


def read_texts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the text tables (documents, labels, benchmark, conversations)."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back, so that later steps
    neither repeat its work nor depend on executors that may be lost."""
    folder = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_texts(docs: DataFrame, work: Callable[[pa.Array], list[pa.Array]], added: str,
              keep_text: bool = False) -> DataFrame:
    """Run ``work`` over the ``text`` column in Arrow batches, next to the untouched other columns.

    Returns ``row`` (a struct of all other columns, so that no name clashes),
    ``text`` if it is kept, and the columns ``added`` in the order in which
    ``work`` gives them. Rows stay where they are; nothing is shuffled.
    """
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col("text").cast("string"))
    schema = StructType([*packed.schema.fields[:1 + keep_text], *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:1 + keep_text], *work(batch.column(1))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return packed.mapInArrow(run, schema)

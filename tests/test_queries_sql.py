"""Each job against its equivalent SQL statement run on DuckDB, on the smallest scale and the odd tables."""

import pytest

from tierlake.plans import ( restore,
                            )
from tierlake.streaming import ingest as stream_ingest


def _name(case):
    return case[0].__name__


def test_streamed_bronze_sql_is_the_flight_projection():
    assert "customer_id, airport, airline" in stream_ingest.STREAMED_BRONZE_FLIGHTS_SQL


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    """The seven input tables with their declared schemas and no rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.sql import types as T

    from tierlake.sources.tables import SCHEMAS

    arrow = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
             T.DateType: pa.date32(), T.TimestampNTZType: pa.timestamp("us")}
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        fields = [pa.field(f.name, arrow[type(f.dataType)]) for f in schema.fields]
        pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), f"{folder}/{name}.parquet")
    return str(folder)

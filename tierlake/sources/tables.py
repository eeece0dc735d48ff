"""Declared schemas of the operational inputs and readers for them.

Inputs are always read with a declared schema, never an inferred one, so that a
file that does not match fails at read time instead of silently changing the
types of every layer built on it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _fields(*pairs, not_null=()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in not_null) for n, t in pairs])


CUSTOMERS = _fields(
    ("id", _L), ("name", _S), ("sex", _S), ("address", _S), ("phone", _S),
    ("email", _S), ("photo_url", _S), ("birth_date", T.DateType()),
    ("profession", _S), ("updated_at", _TS),
)
CREDIT_SCORE = _fields(
    ("id", _L), ("customer_id", _L), ("name", _S), ("provider", _S),
    ("credit_score", _S), ("updated_at", _TS),
)
FLIGHT = _fields(
    ("id", _L), ("customer_id", _L), ("airport", _S), ("airline", _S),
    ("iata_code", _S), ("updated_at", _TS),
)
VEHICLE = _fields(
    ("id", _L), ("customer_id", _L), ("year_model", _S), ("model", _S),
    ("make", _S), ("vehicle_year", T.IntegerType()), ("category", _S),
    ("updated_at", _TS),
)
CUSTOMER_UPDATES = T.StructType(
    [CUSTOMERS["id"], T.StructField("op", _S)] + list(CUSTOMERS.fields[1:])
)
LOG_LINES = _fields(
    ("event_id", _S), ("log_group", _S), ("log_stream", _S),
    ("event_ts", _TS), ("ingest_ts", _TS), ("message", _S),
)
LOG_RECORDS = _fields(("record_id", _S), ("data", _S), ("arrival_ts", _TS))

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "credit_score": CREDIT_SCORE,
    "flight": FLIGHT,
    "vehicle": VEHICLE,
    "customer_updates": CUSTOMER_UPDATES,
    "customers_next": CUSTOMERS,
    "log_lines": LOG_LINES,
    "log_records": LOG_RECORDS,
}

ENTITY_TABLES = ("customers", "credit_score", "flight", "vehicle")
"""The four operational tables, in the order the batch job processes them."""

CHILD_TABLES = ("credit_score", "flight", "vehicle")
"""Tables whose ``customer_id`` refers to ``customers.id`` by value."""


def table_path(source_dir: str, name: str) -> str:
    """Location of an input table stored as ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def scan_files(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """Read a landing folder in the format the caller picks."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_by_suffix(spark: SparkSession, path: str, suffix: str = ".snappy.parquet",
                   schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read only the files under ``path`` (at any depth) whose names end in ``suffix``.

    The filter is applied by the file lister (``pathGlobFilter``), so decoy
    files are never opened; ``recursiveFileLookup`` descends into subfolders.
    The glob escapes its special characters so the suffix matches literally
    and case-sensitively.
    """
    escaped = "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in suffix)
    reader = (spark.read.format(fmt)
              .option("pathGlobFilter", f"*{escaped}")
              .option("recursiveFileLookup", "true"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


class SchemaMismatch(ValueError):
    """A landing file whose columns or types differ from the declared schema."""


def _differences(found: dict[str, str], declared: dict[str, str]) -> str:
    """How a file's columns (name to type) differ from the declared ones; empty if they don't."""
    problems = [f"missing column {name}" for name in declared if name not in found]
    problems += [f"column {name} is {found[name]}, declared {kind}"
                 for name, kind in declared.items() if found.get(name, kind) != kind]
    extra = sorted(set(found) - set(declared))
    return "; ".join(problems + ([f"undeclared columns {extra}"] if extra else []))


def _types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


FOOTER_THREADS = 16


def _by_footer(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """One of the Parquet ``files`` for each schema that their footers hold.

    Read with the session's own file-system settings, so this works wherever
    Spark reads, and without a Spark job for each file.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    uri, path = jvm.java.net.URI, jvm.org.apache.hadoop.fs.Path
    from_path = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath
    open_file = jvm.org.apache.parquet.hadoop.ParquetFileReader.open

    def schema(file: str) -> tuple[str, str]:
        at = path(uri(file))
        reader = open_file(from_path(at, conf))
        try:
            return str(reader.getFileMetaData().getSchema().toString()), str(at.toString())
        finally:
            reader.close()

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        return dict(pool.map(schema, files))


def check_schema(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> None:
    """Fail loudly when the files at ``path`` do not carry the declared columns and types.

    A Parquet read with a declared schema fills a missing column with NULLs
    without complaint, so the schemas in the files' footers are compared with
    the declaration first. Spark looks at one file; where a Parquet table has
    several, every footer is read and each different schema is checked.
    """
    landed = spark.read.format(fmt).load(path)
    files = landed.inputFiles()
    schemas = {path: landed.schema}
    if fmt == "parquet" and len(files) > 1:
        schemas |= {file: spark.read.parquet(file).schema for file in _by_footer(spark, files).values()}
    for where, found in schemas.items():
        if problem := _differences(_types(found), _types(declared)):
            raise SchemaMismatch(f"{where}: {problem}")


def read_checked(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table after checking its files against the declared schema."""
    path = table_path(source_dir, name)
    check_schema(spark, path, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)

"""Gold marts: customers left-joined to their child rows.

Both marts are defined as ``SELECT DISTINCT`` over left joins. Instead of
building every duplicated pair and de-duplicating afterwards, each input is
projected and de-duplicated first (with partial, map-side aggregation), which
collapses a hot customer's repeated rows before any shuffle on the customer
key. With de-duplicated inputs the joined rows are already distinct.

A left outer join cannot split a hot key on its right side, so where the right
side may still hold a large share of rows for one key, a row of NULLs is added
for each key that lacks right rows, and an inner join follows, which adaptive
execution's skew handling can split on either side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.changes import keep_last
from tierlake.operators.refine import PERSON_COLUMNS

FLIGHT_MART_COLUMNS = PERSON_COLUMNS + ("airport", "airline")
PROFILE_MART_COLUMNS = PERSON_COLUMNS + (
    "provider", "score", "model", "make", "vehicle_year", "vehicle_band")


def left_join_split(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    keys: DataFrame | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` as an inner join that can be split.

    Every left key without right rows gets one right row of NULLs first, so
    the wide left side is read once. ``keys`` may give the left keys (a column
    named ``left_key``) from a cheaper source than ``left`` itself.
    """
    right = right.where(F.col(right_key).isNotNull()).withColumn("__key", F.col(right_key))
    known = right.select("__key").distinct()
    lacking = ((left if keys is None else keys).select(F.col(left_key).alias("__left")).distinct()
               .join(known, F.col("__left") == F.col("__key"), "left_anti"))
    padding = lacking.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields[:-1]],
                             F.col("__left").alias("__key"))
    # Null-safe: a NULL left key meets its own row of NULLs and no other.
    return left.join(right.unionByName(padding), F.col(left_key).eqNullSafe(F.col("__key"))).drop("__key")


def _people(customers: DataFrame) -> DataFrame:
    return customers.select(*PERSON_COLUMNS).distinct()


def customer_flights(customers: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct (person columns, airport, airline) of customers left-joined to flights.

    Customers without flights keep one row with NULL airport and airline;
    orphan flights give nothing. The flights are reduced to distinct
    (customer, airport, airline) triples first, which bounds a hot customer's
    share by the number of routes it used.
    """
    trips = flights.select("customer_key", "airport", "airline").distinct()
    joined = customers.select(*PERSON_COLUMNS).join(
        trips, F.col("id") == F.col("customer_key"), "left")
    # Partitioned by the join key already, so this distinct adds no exchange.
    return joined.select(*FLIGHT_MART_COLUMNS).distinct()


def customer_profile(customers: DataFrame, vehicles: DataFrame, credit: DataFrame) -> DataFrame:
    """Distinct pairs of each customer's vehicle rows and credit rows.

    A customer with ``v`` distinct vehicles and ``c`` distinct scores yields
    ``v * c`` rows - the mart's definition; with none on a side that side's
    columns are NULL (``vehicle_band`` too).
    """
    cars = (vehicles.select(F.col("customer_key").alias("vehicle_key"), "model", "make",
                            "vehicle_year", "vehicle_band").distinct())
    scores = (credit.select(F.col("customer_key").alias("credit_key"), "provider", "score")
              .distinct())
    with_cars = left_join_split(_people(customers), cars, "id", "vehicle_key", customers)
    return left_join_split(with_cars, scores, "id", "credit_key", customers).select(*PROFILE_MART_COLUMNS)


def last_profiles(customers: DataFrame, vehicles: DataFrame, credit: DataFrame) -> DataFrame:
    """Each customer's greatest row of :func:`customer_profile`, without building the others.

    Rows compare by credit columns, then vehicle columns, NULL lowest, so the
    greatest pair is the greatest credit row with the greatest vehicle row.
    """
    cars = keep_last(vehicles.select(F.col("customer_key").alias("vehicle_key"), "model", "make",
                                     "vehicle_year", "vehicle_band"), ["vehicle_key"], ())
    scores = keep_last(credit.select(F.col("customer_key").alias("credit_key"), "provider", "score"),
                       ["credit_key"], ())
    return (keep_last(customers.select(*PERSON_COLUMNS), ["id"], ())
            .join(cars, F.col("id") == F.col("vehicle_key"), "left")
            .join(scores, F.col("id") == F.col("credit_key"), "left").select(*PROFILE_MART_COLUMNS))


def profile_rows(customers: DataFrame, vehicles: DataFrame, credit: DataFrame) -> DataFrame:
    """``(id, vehicle_rows, credit_rows, row_count)``: the size of each customer's share of
    :func:`customer_profile` from the numbers of distinct rows, without building it."""
    cars = vehicles.groupBy(F.col("customer_key").alias("vehicle_key")).agg(
        F.count(F.lit(1)).alias("vehicle_rows"),
        F.countDistinct(F.struct("model", "make", "vehicle_year", "vehicle_band")).alias("cars"))
    scores = credit.groupBy(F.col("customer_key").alias("credit_key")).agg(
        F.count(F.lit(1)).alias("credit_rows"), F.countDistinct(F.struct("provider", "score")).alias("scores"))
    people = customers.groupBy("id").agg(F.countDistinct(F.struct(*PERSON_COLUMNS)).alias("people"))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    return (people.join(cars, F.col("id") == F.col("vehicle_key"), "left")
            .join(scores, F.col("id") == F.col("credit_key"), "left")
            .select("id", F.coalesce("vehicle_rows", none).alias("vehicle_rows"),
                    F.coalesce("credit_rows", none).alias("credit_rows"),
                    (F.col("people") * F.coalesce("cars", one) * F.coalesce("scores", one)).alias("row_count")))


def enrich_left(customers: DataFrame, credit: DataFrame, flights: DataFrame,
                columns: Sequence[str] = FLIGHT_MART_COLUMNS) -> DataFrame:
    """Customers left-joined to credit rows and then to flights, with no de-duplication.

    No credit column is output, so each flight repeats once per credit row:
    ``max(c, 1) * max(f, 1)`` rows per customer. Each customer's credit rows
    are counted (a partial aggregation) and the flight rows are replicated by
    that count, which yields the same multiset without a join that fans out.
    """
    credit_counts = (credit.groupBy(F.col("customer_key").alias("credit_key"))
                     .agg(F.count(F.lit(1)).alias("credit_rows")))
    # One count row per key, so a plain left join cannot fan out here.
    people = customers.select(*PERSON_COLUMNS).join(
        credit_counts, F.col("id") == F.col("credit_key"), "left")
    trips = flights.select(F.col("customer_key").alias("flight_key"), "airport", "airline")
    joined = left_join_split(people, trips, "id", "flight_key", customers)
    return replicate(joined, F.coalesce(F.col("credit_rows"), F.lit(1))).select(*columns)


REPLICATE_CHUNK = 4096


def replicate(df: DataFrame, times) -> DataFrame:
    """Each row of ``df`` repeated ``times`` times (a column; at least 1).

    Copies are generated in two levels (chunks of at most 4096, then copies
    within a chunk), so no row ever holds an array longer than
    ``max(times / 4096, 4096)`` even when one key must be repeated a
    billion times.
    """
    n = times.cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / REPLICATE_CHUNK).cast("bigint"))
    with_chunk = df.withColumn("__n", n).withColumn("__chunk", F.explode(chunks))
    size = F.least(F.lit(REPLICATE_CHUNK).cast("bigint"), F.col("__n") - F.col("__chunk") * REPLICATE_CHUNK)
    return (with_chunk.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
            .drop("__n", "__chunk", "__copy"))

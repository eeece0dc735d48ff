"""Aggregate reports over the operational tables.

Each report is one ``groupBy`` with partial (map-side) aggregation, so a hot
key is reduced before the shuffle. Distinct counts use Spark's two-level
distinct aggregation; approximate variants use HyperLogLog++ and
Greenwald-Khanna sketches whose size does not grow with the data.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.functions.bands import (CREDIT_DEFAULT, CREDIT_STEPS, age_band, age_years,
                                      credit_band, lenient_int, threshold_band, vehicle_band)


def customers_per_age_band(customers: DataFrame, as_of: date | str) -> DataFrame:
    """Number of customer rows per age band on the run date."""
    band = age_band(age_years("birth_date", as_of))
    return (customers.groupBy(band.alias("age_band"))
            .agg(F.count(F.lit(1)).alias("customers")))


def credit_band_by_provider(credit: DataFrame) -> DataFrame:
    """Rows and distinct customers per (provider, credit band); providers exactly as stored."""
    return (credit.groupBy("provider", credit_band("credit_score").alias("credit_band"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("customer_id").alias("customers")))


def vehicle_band_by_make(vehicles: DataFrame) -> DataFrame:
    """Vehicles and mean model year per (make, vehicle band)."""
    return (vehicles.groupBy("make", vehicle_band("vehicle_year").alias("vehicle_band"))
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.avg("vehicle_year").cast("double").alias("mean_year")))


def airline_customer_reach(flights: DataFrame) -> DataFrame:
    """Flights and distinct customers per airline (NULL airline left out)."""
    return (flights.where(F.col("airline").isNotNull()).groupBy("airline")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.countDistinct("customer_id").alias("customers")))


def approx_customers_per_airline(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per airline.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps
    estimates well inside a 5% error while each sketch stays a few KB.
    """
    return (flights.where(F.col("airline").isNotNull()).groupBy("airline")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def airport_traffic_top(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with most flight rows; ties by airport in code-point order.

    The limit is planned as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no task sorts the whole table.
    """
    counts = (flights.where(F.col("airport").isNotNull()).groupBy("airport")
              .agg(F.count(F.lit(1)).alias("flights")))
    top = counts.orderBy(F.col("flights").desc(), F.col("airport").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("flights").desc(), F.col("airport").asc()))
    return top.select(rank.cast("int").alias("rank"), "airport", "flights")


def age_band_by_airline(customers: DataFrame, flights: DataFrame, as_of: date | str) -> DataFrame:
    """Distinct customers per (airline, age band), joining flights to their customers.

    Flights are reduced to distinct (customer, airline) pairs before the join,
    so a hot customer contributes one row per airline it used.
    """
    pairs = (flights.where(F.col("airline").isNotNull())
             .select(F.col("customer_id").alias("customer_key"), "airline").distinct())
    people = customers.select("id", age_band(age_years("birth_date", as_of)).alias("age_band"))
    joined = pairs.join(people, F.col("customer_key") == F.col("id"), "inner")
    return (joined.groupBy("airline", "age_band")
            .agg(F.countDistinct("id").alias("customers")))


def credit_vs_vehicle_band(customers: DataFrame, credit: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Distinct customers per (credit band, vehicle band) that they have rows in.

    Each side is first reduced to distinct (customer, band) pairs - at most
    five or four rows per customer - so the join never multiplies raw rows.
    """
    credit_bands = (credit.select(F.col("customer_id").alias("ck"),
                                  credit_band("credit_score").alias("credit_band")).distinct())
    vehicle_bands = (vehicles.select(F.col("customer_id").alias("vk"),
                                     vehicle_band("vehicle_year").alias("vehicle_band")).distinct())
    ids = customers.select("id").distinct()
    joined = (ids.join(credit_bands, F.col("id") == F.col("ck"), "inner")
              .join(vehicle_bands, F.col("id") == F.col("vk"), "inner"))
    return (joined.groupBy("credit_band", "vehicle_band")
            .agg(F.countDistinct("id").alias("customers")))


def unparseable_credit_scores(credit: DataFrame) -> DataFrame:
    """Non-NULL score texts with no integer reading, with their row counts."""
    bad = credit.where(F.col("credit_score").isNotNull() & lenient_int("credit_score").isNull())
    return (bad.groupBy(F.col("credit_score").alias("score_text"))
            .agg(F.count(F.lit(1)).alias("rows")))


def approx_score_quantiles(credit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact reading counts and approximate median and 90th percentile per provider.

    ``percentile_approx`` returns a value of the group whose rank is within
    ``n / accuracy`` of the target rank.
    """
    reading = lenient_int("credit_score")
    quant = F.percentile_approx(reading, [0.5, 0.9], accuracy)
    return (credit.where(reading.isNotNull()).groupBy("provider")
            .agg(F.count(F.lit(1)).alias("readings"), quant.alias("q"))
            .select("provider", "readings",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def customers_without_flights(customers: DataFrame, flights: DataFrame) -> DataFrame:
    """Customers whose id equals no flight's customer_id (an anti join on distinct keys)."""
    keys = flights.select(F.col("customer_id").alias("fk")).distinct()
    return (customers.join(keys, F.col("id") == F.col("fk"), "left_anti")
            .select("id", "name"))


def hot_customer_keys(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer keys whose flight rows exceed ``share`` of all flight rows.

    The total is a scalar subquery, evaluated once and inlined as a literal,
    so no join is needed to compare each key's count with it.
    """
    per_key = flights.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    # Summing the per-key counts lets the subquery reuse the same shuffle.
    total = per_key.agg(F.sum("row_count")).scalar()
    return (per_key.where(F.col("row_count") > F.lit(share) * total)
            .select("customer_id", "row_count",
                    (F.col("row_count") / total).cast("double").alias("row_share")))


def customer_flight_items(customers: DataFrame, flights: DataFrame) -> DataFrame:
    """One nested item per customer: sorted distinct airports and airlines and flight count.

    One aggregation per customer key builds both sets and the count; the
    sets are de-duplicated on each mapper before the shuffle, so a hot
    customer's lists hold one entry per distinct value rather than one per
    row, and the memory per key is bounded by its distinct values.
    """
    per_key = (flights.groupBy(F.col("customer_id").alias("ck"))
               .agg(F.count(F.lit(1)).alias("flight_rows"),
                    F.array_sort(F.collect_set("airport")).alias("airports"),
                    F.array_sort(F.collect_set("airline")).alias("airlines")))
    empty = F.array().cast("array<string>")
    out = customers.select("id", "name").join(per_key, F.col("id") == F.col("ck"), "left")
    return out.select("id", "name",
                      F.coalesce("airports", empty).alias("airports"),
                      F.coalesce("airlines", empty).alias("airlines"),
                      F.coalesce("flight_rows", F.lit(0).cast("bigint")).alias("flight_rows"))


def change_summary_by_day(updates: DataFrame) -> DataFrame:
    """Change rows and distinct ids per (calendar day of updated_at, op)."""
    return (updates.groupBy(F.to_date("updated_at").alias("change_date"), "op")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("id").alias("distinct_ids")))


def customer_360(customers: DataFrame, flights: DataFrame, vehicles: DataFrame,
                 credit: DataFrame, as_of: date | str) -> DataFrame:
    """One summary row per customer across its flight, vehicle and credit rows.

    Each child table is reduced to one row per customer key first (partial
    aggregation, so a hot key is summed on the mappers), then the three
    summaries are left-joined to the customers on the key.
    """
    f = (flights.groupBy(F.col("customer_id").alias("fk"))
         .agg(F.count(F.lit(1)).alias("flight_rows"),
              F.countDistinct("airline").alias("airlines")))
    v = (vehicles.groupBy(F.col("customer_id").alias("vk"))
         .agg(F.count(F.lit(1)).alias("vehicle_rows"),
              F.max("vehicle_year").alias("newest_vehicle_year")))
    c = (credit.groupBy(F.col("customer_id").alias("ck"))
         .agg(F.count(F.lit(1)).alias("credit_rows"),
              F.max(lenient_int("credit_score")).alias("best_reading")))
    people = customers.select("id", "name", age_band(age_years("birth_date", as_of)).alias("age_band"))
    out = (people.join(f, F.col("id") == F.col("fk"), "left")
           .join(v, F.col("id") == F.col("vk"), "left")
           .join(c, F.col("id") == F.col("ck"), "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id", "name", "age_band",
        F.coalesce("flight_rows", zero).alias("flight_rows"),
        F.coalesce("airlines", zero).alias("airlines"),
        F.coalesce("vehicle_rows", zero).alias("vehicle_rows"),
        "newest_vehicle_year",
        F.coalesce("credit_rows", zero).alias("credit_rows"),
        F.when(F.col("credit_rows").isNotNull(), credit_band_of_reading("best_reading"))
        .alias("best_credit_band"))


def credit_band_of_reading(reading) -> Column:
    """Credit band of an integer reading (NULL reads as the lowest band)."""
    return threshold_band(reading, CREDIT_STEPS, CREDIT_DEFAULT)


def stale_change_rows(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """Per op of the latest change versions: how many there are, how many update a
    stored customer, and how many of those are not newer than the stored row
    (so a timestamp-guarded apply ignores them)."""
    stored = customers.select(F.col("id").alias("sid"), F.col("updated_at").alias("stored_at"))
    joined = latest.join(stored, F.col("id") == F.col("sid"), "left")
    matched = F.col("sid").isNotNull()
    newer = F.coalesce(F.col("updated_at") > F.col("stored_at"), F.lit(False))
    return (joined.groupBy("op")
            .agg(F.count(F.lit(1)).alias("latest_rows"),
                 F.count_if(matched).alias("matched_rows"),
                 F.count_if(matched & ~newer).alias("stale_rows")))


def mart_hot_keys(row_counts: dict[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Per mart, the customer ids holding more than ``share`` of its rows.

    ``row_counts`` gives each mart's ``(id, row_count)``, which is compared
    with its total, a scalar subquery over the same counts evaluated once.
    """
    frames = []
    for name, per_id in row_counts.items():
        total = per_id.agg(F.sum("row_count")).scalar()
        frames.append(per_id.where(F.col("row_count") > F.lit(share) * total)
                      .select(F.lit(name).alias("table_name"), "id", "row_count",
                              (F.col("row_count") / total).cast("double").alias("row_share")))
    return reduce(DataFrame.unionByName, frames)

"""Approximate reports stay inside their error bounds; plans have the intended shape."""

import math

from tierlake.functions.bands import lenient_int
from tierlake.operators import logs
from tierlake.plans import analytics, refining
from tierlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_distinct_within_five_percent(spark, odd):
    exact = {r.airline: r.customers for r in analytics.airline_customer_reach(spark, odd).collect()}
    approx = {r.airline: r.approx_customers
              for r in analytics.approx_distinct_customers_per_airline(spark, odd).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    tol = max(1, math.ceil(0.01 * n))
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - tol <= q * n <= hi + tol


def test_score_quantiles_within_rank_tolerance(spark, odd):
    credit = read_table(spark, odd, "credit_score")
    readings = {}
    for r in credit.select("provider", lenient_int("credit_score").alias("x")).collect():
        if r.x is not None:
            readings.setdefault(r.provider, []).append(r.x)
    for r in analytics.approx_score_quantiles_by_provider(spark, odd).collect():
        vals = readings[r.provider]
        assert r.readings == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(refining.silver_flights(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint,airport:string,airline:string>" in plan


def test_marts_have_no_cartesian_product(spark, sf001):
    for df in (refining.gold_customer_flights(spark, sf001), refining.gold_customer_profile(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_error_filter_is_pushed_to_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(logs.error_events(read_table(spark, sf001, "log_lines")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(log_group,/fn/source-loader)" in plan
    assert "StringContains(message,Error)" in plan


def test_flights_are_reduced_before_the_mart_join(spark, sf001):
    plan = _plan(refining.gold_customer_flights(spark, sf001))
    assert "HashAggregate(keys=[customer_key" in plan

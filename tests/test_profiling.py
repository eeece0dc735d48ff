"""Validation, rejection rules, replication and time stamps on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from tierlake.functions.bands import stamp_time
from tierlake.operators.marts import replicate
from tierlake.operators.profiling import outcome_counts, split_rejects, validate_rows


def test_validation_outcomes_and_copies(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"),      # clean row with two repeats
            (2, "b"), (2, "c"), (2, "c"),      # conflicting key: all three rows
            (None, "x"), (None, "x"),          # missing key
            (3, None), (3, None)]              # NULLs compare equal: one repeat
    df = spark.createDataFrame(rows, "id int, v string")
    tagged = validate_rows(df)
    counts = {r.outcome: r.row_count for r in outcome_counts("t", tagged).collect()}
    assert counts == {"accepted": 2, "repeated_row": 3, "conflicting_key": 3, "missing_key": 2}
    assert sum(counts.values()) == len(rows)
    accepted = tagged.where("outcome = 'accepted'").select("id").collect()
    assert sorted(r.id for r in accepted) == [1, 3]


def test_split_rejects_first_rule_wins(spark):
    # Names made up for the test.
    df = spark.createDataFrame([(1, "O'Neil"), (2, None), (3, "Ann")], "id int, name string")
    rules = {"null_name": F.col("name").isNull(), "apostrophe": F.col("name").contains("'")}
    ok, bad = split_rejects(df, rules)
    assert [r.id for r in ok.collect()] == [3]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [(1, "apostrophe"), (2, "null_name")]


def test_replicate_large_counts_exactly(spark):
    df = spark.createDataFrame([("a", 1), ("b", 4096), ("c", 4097), ("d", 10000)], "k string, n int")
    got = {r.k: r.c for r in replicate(df, F.col("n")).groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert got == {"a": 1, "b": 4096, "c": 4097, "d": 10000}


def test_stamp_time_uses_one_value(spark):
    df = stamp_time(spark.range(5), "stamped", "2026-12-31 10:00:00")
    assert {r.stamped for r in df.collect()} == {datetime(2026, 12, 31, 10, 0)}
    now = stamp_time(spark.range(50, numPartitions=5), "stamped")
    assert now.select("stamped").distinct().count() == 1

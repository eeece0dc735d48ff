"""Properties checked on random small tables against brute-force Python."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tierlake.operators.changes import keep_last
from tierlake.plans import analytics, refining

from conftest import rows_of

KEYS = st.one_of(st.none(), st.integers(0, 5))
VALS = st.one_of(st.none(), st.integers(-3, 3))
SETTINGS = settings(max_examples=20, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _merge_by_hand(target, source):
    """delete if d.v < 0, update if d.v > t.v, insert if d.v > 0; NULL keys never match."""
    out = []
    matched_sources = set()
    for t in target:
        hits = [i for i, s in enumerate(source) if t[0] is not None and s[0] == t[0]]
        assert len(hits) <= 1
        if not hits:
            out.append(t)
            continue
        s = source[hits[0]]
        matched_sources.add(hits[0])
        if s[1] is not None and s[1] < 0:
            continue
        if s[1] is not None and t[1] is not None and s[1] > t[1]:
            out.append(s)
        else:
            out.append(t)
    for i, s in enumerate(source):
        if i not in matched_sources and s[1] is not None and s[1] > 0:
            out.append(s)
    return Counter(out)


TEXT = st.one_of(st.none(), st.sampled_from(["", "a", "B", "b ", "é"]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(0, 3)), TEXT), max_size=12))
def test_keep_last_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id int, pos int, v string")
    got = {r.id: (r.pos, r.v) for r in keep_last(df, ["id"], ["pos"]).collect()}

    def rank(r):  # NULL lowest, then values; text by code point
        return ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or ""))

    want = {}
    for r in rows:
        if r[0] not in want or rank(r) > rank(want[r[0]]):
            want[r[0]] = r
    assert got == {k: (v[1], v[2]) for k, v in want.items()}


def test_results_do_not_depend_on_partition_count(spark, odd):
    jobs = [refining.gold_customer_flights, refining.gold_customer_profile,
            analytics.credit_band_by_provider, analytics.customer_flight_items]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = [rows_of(job(spark, odd)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


def _reading_by_hand(text):
    """Integer reading: optional sign and digits, optional dot and digits, white space around."""
    import re
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\n\r\f\v]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t+-.0123456789e9xé", max_size=12)),
                min_size=1, max_size=30))
def test_integer_reading_matches_rule(spark, texts):
    from tierlake.functions.bands import lenient_int
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [_reading_by_hand(t) for t in texts]


def _validation_by_hand(rows):
    """Outcome counts: missing key, conflicting key (all rows), repeated copies, accepted."""
    counts = Counter()
    variants = {}
    for r in rows:
        if r[0] is not None:
            variants.setdefault(r[0], set()).add(r)
    seen = Counter()
    for r in rows:
        seen[r] += 1
        if r[0] is None:
            counts["missing_key"] += 1
        elif len(variants[r[0]]) > 1:
            counts["conflicting_key"] += 1
        elif seen[r] > 1:
            counts["repeated_row"] += 1
        else:
            counts["accepted"] += 1
    return counts


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from("ab"))),
                max_size=15))
def test_validation_matches_brute_force(spark, rows):
    from tierlake.operators.profiling import outcome_counts, validate_rows
    df = spark.createDataFrame(rows, "id int, v string")
    got = Counter({r.outcome: r.row_count for r in outcome_counts("t", validate_rows(df)).collect()})
    assert got == _validation_by_hand(rows)


def test_version_history_orders_versions_and_takes_far_dates(spark):
    from datetime import datetime
    from tierlake.operators.changes import version_history
    schema = "id long, v string, updated_at timestamp_ntz"
    far, day = datetime(9999, 12, 31), datetime(2026, 12, 1)
    snapshot = spark.createDataFrame([(1, "a", day), (2, "b", None)], schema)
    updates = spark.createDataFrame([(1, "c", far, "U"), (2, "b", day, "D")], schema + ", op string")
    got = sorted((r.id, r.version, r.v, r.valid_from, r.valid_to, r.is_current)
                 for r in version_history(snapshot, updates).collect())
    assert got == [(1, 1, "a", day, far, False), (1, 2, "c", far, None, True),
                   (2, 1, "b", None, day, False), (2, 2, "b", day, None, False)]


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3])), st.integers(0, 3)),
                max_size=12),
       st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([1, 1, 2, 4])), st.integers(0, 3)),
                max_size=12))
def test_split_left_join_equals_left_outer_join(spark, left, right):
    from tierlake.operators.marts import left_join_split
    lf = spark.createDataFrame(left, "lk int, lv int")
    rf = spark.createDataFrame(right, "rk int, rv int")
    split = left_join_split(lf, rf, "lk", "rk").select("lk", "lv", "rk", "rv")
    plain = lf.join(rf, F.col("lk") == F.col("rk"), "left").select("lk", "lv", "rk", "rv")
    assert rows_of(split) == rows_of(plain)

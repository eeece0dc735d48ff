"""Marts of past months, restoring an earlier run, and people found by misspelt names."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tierlake import DEFAULT_RUN_DATE
from tierlake.operators.names import comparable_name, nearest_names
from tierlake.plans import backfill, layered, restore
from tierlake.sources.layers import TableStore
from tierlake.sources.storage import run_folder
from tierlake.sources.tables import read_table

from conftest import rows_of


def test_a_month_written_again_leaves_the_others(spark, odd):
    store = TableStore(spark, run_folder(spark, "backfill-test"))
    read = lambda table: read_table(spark, odd, table)
    october, november = date(2026, 10, 1), date(2026, 11, 30)
    backfill.backfill_marts(store, read, [october, november, date(2026, 11, 1)])
    marts = (layered.FLIGHT_MART, layered.PROFILE_MART)
    before = {m: (set(store.current(backfill.MONTHLY, m).folders), rows_of(store.read(backfill.MONTHLY, m))) for m in marts}
    assert {r[0] for r in before[layered.FLIGHT_MART][1]} == {date(2026, 10, 31), november}
    nobody = lambda table: read(table).where("id < 0") if table.startswith("customer") else read(table)
    backfill.backfill_marts(store, nobody, [november])
    for m in marts:
        october_rows = {r: n for r, n in before[m][1].items() if r[0] == date(2026, 10, 31)}
        assert rows_of(store.read(backfill.MONTHLY, m)) == october_rows
        assert len(before[m][0] & set(store.current(backfill.MONTHLY, m).folders)) == 1
    backfill.backfill_marts(store, read, [november])
    backfill.backfill_marts(store, read, [])
    assert all(rows_of(store.read(backfill.MONTHLY, m)) == before[m][1] for m in marts)


def test_month_ends():
    assert [backfill.month_end(date(2024, m, 5)).day for m in (1, 2, 4, 12)] == [31, 29, 30, 31]


def _content(store):
    return {name: rows_of(store.read(*name)) for name in store.tables()}


def test_row_changes_count_repeats_and_nulls(spark):
    now = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "a int, b string")
    then = spark.createDataFrame([(1, None), (2, "A"), (3, "b"), (3, "b")], "a int, b string")
    assert restore.row_changes(now, then) == (2, 2)
    assert restore.row_changes(now, then.drop("b")) == (4, 4)
    assert restore.row_changes(now.limit(0), then.limit(0)) == (0, 0)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_nearest_names_equal_brute_force(spark, most):
    # Names made up for this test.
    known = [(1, "ana lima"), (2, "ana lina"), (3, "anna lima"), (4, "joão sá"), (4, "joão sá"), (5, "a"), (6, "b"), (7, ""),
             (8, None), (9, "ana lima"), (10, "joao sa"), (11, "😀x")]
    wanted = ["ana lima", "ana lima", "ana lia", "jão sá", "joão sa", "c", "", None, "zzzzzz", "ab", "x", "ana lima", "an limaa", "anal ima"]
    want = set()
    for name in {w for w in wanted if w}:
        near = {(i, _edits(name, k)) for i, k in known if k}
        edits = min(e for _, e in near)
        ids = {i for i, e in near if e == edits}
        if edits <= most:
            want.add((name, edits, len(ids), min(ids) if len(ids) == 1 else None))
    got = nearest_names(spark.createDataFrame([(w,) for w in wanted], "name string"),
                        spark.createDataFrame(known, "id long, name string"), most).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_comparable_names(spark):
    # Names made up for this test.
    names = spark.createDataFrame([("  ANA \t\n LIMA ",), ("İΣ ÁÇ",), (" \r ",), (None,), ("a b",)], "name string")
    assert [r[0] for r in names.select(comparable_name("name")).collect()] == ["ana lima", "iσ áç", "", None, "a b"]
    assert nearest_names(names.limit(0), names.limit(0).withColumn("id", F.lit(1))).count() == 0

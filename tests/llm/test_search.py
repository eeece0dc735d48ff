"""Hard negatives, ranked search and line rules against plain-Python versions of the same definitions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.llm.hard_negatives import mine_hard_negatives
from tierlake.llm.lexical_search import search_documents
from tierlake.llm.line_rules import MOST_TEXTS, judge_documents
from tierlake.llm.residues import choose_primes, products, residues
from tierlake.llm.shared_sums import plan_sums

VECTORS = "vec_id long, label int, embedding array<float>, rank string"


@pytest.mark.parametrize("width, size", [(1, 5), (64, 300), (64, 1 << 20), (3000, 1 << 16)])
def test_products_by_residues_are_exact(width, size):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-size, size + 1, (40, width)) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size
    primes = choose_primes(width, width * size * size)
    assert np.array_equal(products(residues(a, primes), residues(b, primes), primes), a @ b.T)


def _hard_negatives(rows, every):
    rows = [r for r in rows if r[1] is not None and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        score = {i: sum(x * y for x, y in zip(vector, other)) for i, (_, other) in whole.items()}
        ranked = sorted(whole, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if whole[i][0] == label and i != anchor][:5]:
            top = score[positive]
            near = [i for i in ranked if whole[i][0] != label and 80 * top <= 100 * score[i] <= 100 * top]
            found |= {(anchor, positive, k, i, top, score[i]) for k, i in enumerate(near[:5], 1)}
    return found


def test_hard_negatives_equal_a_plain_search(spark):
    rng = random.Random(3)
    kinds = [[rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)] for _ in range(25)]  # few kinds, so scores tie
    rows = [(i, rng.randrange(3), rng.choice(kinds), "x") for i in range(200)]
    rows += [(300, None, kinds[0], "x"), (305, 1, None, "x"), (310, 1, [None] * 6, "x"), (315, 1, [float("nan")] * 6, None),
             (320, 1, [float("inf")] * 6, None), (325, 2, [0.5, 0.5], None), (330, 7, kinds[1], None), (-335, 0, kinds[2], None)]
    table = spark.createDataFrame(rows + rows[:9], VECTORS)  # repeated rows change nothing
    found = [tuple(r) for r in mine_hard_negatives(table, "vec_id", "label", "embedding", F.col("id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == _hard_negatives(rows, 5)


def test_hard_negatives_of_nothing_and_of_too_much(spark):
    mine = lambda rows: mine_hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id", "label", "embedding", F.lit(True))
    assert mine([]).count() == 0
    assert mine([(1, 1, [], None), (2, 1, [], None)]).count() == 0
    with pytest.raises(ValueError, match="too long"):
        mine([(1, 1, [1e30], None)])


def test_shared_sums_add_up_like_separate_ones():
    rng = np.random.default_rng(5)
    sets = [np.flatnonzero(rng.random(80) < 0.3 + 0.5 * (np.arange(80) < 20)) for _ in range(30)] + [np.array([], int), np.array([79])]
    plan, values = plan_sums(sets, 80), rng.integers(0, 99, (80, 7))
    assert np.array_equal(plan.add_up(values), [values[s].sum(axis=0) for s in sets])
    assert len(plan.left) + len(plan.parts) < 0.7 * sum(map(len, sets))


def _terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return Counter(re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))


def _ranked(docs, items):
    counts = {i: _terms(text) for i, text, *_ in docs}
    n, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        score = defaultdict(int)
        for term, repeats in _terms(text).items():
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
            for i, c in counts.items():
                if c[term]:
                    longer = 25 + 75 * c.total() * n // total
                    score[i] += repeats * weight * (10**9 * c[term] // (1000 * c[term] + 8 * longer))
        ranked = sorted((i for i in score if score[i] > 0), key=lambda i: (-score[i], i))
        found |= {(item, rank, i, score[i]) for rank, i in enumerate(ranked[:10], 1)}
    return found


def test_ranked_search_equals_a_plain_one(spark):
    rng = random.Random(8)
    words = ["Ärger", "the", "The", "ärger", "x1", "of", "größe", "naïve", "zig", "zag", "one", "two", "ab", "cd"]
    text = lambda most: rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, k=rng.randrange(1, most)))
    docs = [(i, text(30), "x") for i in range(60)] + [(70, None, "x"), (71, "", None), (72, "?!", None), (73, "the " * 40_000, None)]
    docs += [(80 + i, docs[4][1], "copy") for i in range(15)]
    items = [(i, text(12)) for i in range(20)] + [(30, None), (31, "unheard"), (32, docs[4][1]), (33, "zig " * 9)]
    found = search_documents(spark.createDataFrame(docs, "doc_id long, text string, score string"),
                             spark.createDataFrame(items + items[:2], "item_id long, text string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _ranked(docs, items)


def test_ranked_search_in_nothing(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs, items).count() == 0
    assert search_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


PROSE = "\n".join(" ".join(f"w{line}x{k}" for k in range(12)) for line in range(6))


def _by_name(judged):
    return {r["row"]["name"]: r for r in judged.collect()}


def test_line_rules_count_whole_texts(spark):
    repeated = "a b c d\nx a b c\n \na b c d\n#*| a&b\u2028é"
    rows = [("prose", PROSE, 1), ("repeated", repeated, 1), ("none", None, 1), ("empty", "", None), ("blank", " \n\t", None),
            ("loop", "so it goes " * 30_000, 2)]
    found = _by_name(judge_documents(spark.createDataFrame(rows, "name string, text string, n_words int"), "n_words"))
    numbers = lambda name: tuple(found[name][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    assert numbers("repeated") == (14, 20, 4, 1, 11)
    assert numbers("none") == numbers("empty") == numbers("blank") == (0, 0, 0, 0, 0)
    assert numbers("loop") == (90_000, 240_000, 0, 0, 90_000)
    assert {name for name, r in found.items() if r["kept"]} == {"prose"}
    assert found["prose"]["row"]["n_words"] == 1  # the table's own column of that name


def test_lines_of_many_texts_of_a_host_are_removed(spark):
    menu = " ".join(f"menu{k}" for k in range(60))
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n))
    rows = [(f"thin{i}", f"{own(i, 20)}\n{menu.upper() if i % 2 else menu}  ", "a") for i in range(MOST_TEXTS)]
    rows += [("rich", f"{own('r', 90)}\n{menu}", "a"), ("elsewhere", f"{own('e', 20)}\n{menu}", "b"), ("homeless", f"{own('h', 20)}\n{menu}", None)]
    rows += [(f"copy{i}", PROSE, "a") for i in range(3 * MOST_TEXTS)]
    found = _by_name(judge_documents(spark.createDataFrame(rows, "name string, text string, host string"), "host"))
    assert {name for name, r in found.items() if not r["kept"]} == {f"thin{i}" for i in range(MOST_TEXTS)}
    assert found["rich"]["common_words"] == 60 and len(found["rich"]["common_lines"]) == 1
    assert found["elsewhere"]["common_words"] == 0 and found["copy1"]["common_words"] == 0


def test_line_rules_of_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], "text string, host string"), "host").count() == 0

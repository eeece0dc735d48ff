"""Hard negatives: rows of another label that score almost as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.grid import best, meet
from tierlake.llm.residues import choose_primes, products, residues
from tierlake.llm.tables import keep

SCALE = 256
BLOCK_VALUES = 1 << 20
TILE_SCORES = 1 << 21
LARGEST_SCORE = 1 << 54
POSITIVES = NEGATIVES = 5
#: A negative scores at least this many hundredths of its positive.
LEAST_PERCENT = 80


def _usable(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """One row of whole numbers for each id: those with a label and a vector of finite numbers."""
    found = rows.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"),
                        F.col(f"`{vector}`").cast("array<double>").alias("raw"))
    limit = float("inf")
    finite = F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    whole = F.transform("raw", lambda x: F.floor(SCALE * x))
    return (found.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
            .select("id", F.struct("label", whole.alias("vector"),
                                   F.aggregate("raw", F.lit(0.0), lambda n, x: n + F.pow(F.abs(SCALE * x) + 1, F.lit(2.0))).alias("norm")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def _pack(rows: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Runs of rows, by id within each: a column of all their numbers for each column of ``rows``.

    ``widths`` tells how many numbers a row has in each column; shorter arrays
    are filled up with zeros.
    """
    step = max(1, BLOCK_VALUES // max(widths.values()))

    def numbers(column: pa.Array, width: int) -> pa.Array:
        if not pa.types.is_list(column.type):
            return column
        filled = np.zeros((len(column), width), np.int64)
        filled[np.arange(width) < np.asarray(column.value_lengths())[:, None]] = np.asarray(column.flatten())
        return pa.array(filled.ravel())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step).sort_by("id")
                packed = [numbers(part.column(name), width) for name, width in widths.items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in packed], list(widths))

    schema = ", ".join(f"{name} array<long>" for name in widths)
    return keep(rows.select(*widths).mapInArrow(work, schema), "vector-blocks")


def _search(blocks: DataFrame, anchors: DataFrame, primes: list[int], result: dict[str, str],
            choose: Callable[[dict, dict, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """What ``choose`` picks from the exact scores of some ``anchors`` with a run of rows, for all of both."""
    asked = anchors.select(*[F.col(c).alias(f"asked_{c}") for c in anchors.columns])

    def unpack(batch: pa.RecordBatch, i: int, prefix: str) -> dict[str, np.ndarray]:
        names = [n for n in batch.schema.names if n.startswith("asked_") == bool(prefix)]
        columns = {n.removeprefix(prefix): np.asarray(batch.column(n)[i].values) for n in names}
        return {n: c.reshape(len(columns["id"]), -1) for n, c in columns.items()}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, anchors = unpack(batch, i, ""), unpack(batch, i, "asked_")
                right = residues(rows["vector"], primes)
                step = max(1, TILE_SCORES // len(rows["id"]))
                for at in range(0, len(anchors["id"]), step):
                    some = {n: c[at:at + step] for n, c in anchors.items()}
                    scores = products(residues(some["vector"], primes), right, primes)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in choose(some, rows, scores)], list(result))

    return meet(blocks, asked).mapInArrow(work, ", ".join(f"{n} {kind}" for n, kind in result.items()))


def _first(found: DataFrame, group: list[str], score: str, key: str, count: int) -> DataFrame:
    """The ``count`` highest rows of each group with their ``rank``, ties by the smaller id."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, key: str, label: str, vector: str, is_anchor: Column) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Components are multiplied by ``SCALE`` and rounded down; a score is the
    exact inner product with the anchor. An anchor's positives are the highest
    rows of its label. For each of them, the highest rows of other labels are
    returned that score no more than it and at least ``LEAST_PERCENT`` of it.
    ``is_anchor`` is a condition on the column ``id``.

    Rows without id or label, or with a missing or infinite component, take no
    part. Of rows with one id, the one with the smallest label and vector does.
    A vector shorter than others reads as followed by zeros. Scores must stay
    below ``LARGEST_SCORE``.
    """
    usable = keep(_usable(rows, key, label, vector), "vectors")
    width, norm = usable.agg(F.max(F.size("vector")), F.max("norm")).first()
    width, norm = max(width or 0, 1), norm or 0.0
    if norm > LARGEST_SCORE:
        raise ValueError(f"vectors are too long for exact scores: squared length {norm:g} after scaling")
    primes = choose_primes(width, int(norm) + 1)
    widths = {"id": 1, "label": 1, "vector": width}
    blocks, anchors = _pack(usable, widths), usable.filter(is_anchor)

    def positives(asked: dict, rows: dict, scores: np.ndarray) -> list[np.ndarray]:
        allowed = (asked["label"] == rows["label"].T) & (asked["id"] != rows["id"].T)
        one, other = best(scores, allowed, POSITIVES)
        return [asked["id"][one, 0], rows["id"][other, 0], scores[one, other]]

    near = _first(_search(blocks, _pack(anchors, widths), primes,
                          {"anchor_id": "long", "positive_id": "long", "positive_score": "long"}, positives),
                  ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    # No score lies between a negative number and a part of it.
    near = keep(near.filter("positive_score >= 0").withColumnRenamed("rank", "place"), "positives")
    tops = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("tops"))
    asked = anchors.join(tops, F.col("id") == F.col("anchor_id")).withColumn(
        "tops", F.concat("tops", F.array_repeat(F.lit(-1).cast("long"), F.lit(POSITIVES) - F.size("tops"))))

    def negatives(asked: dict, rows: dict, scores: np.ndarray) -> list[np.ndarray]:
        others, found = asked["label"] != rows["label"].T, []
        for k in range(POSITIVES):
            top = asked["tops"][:, k, None]
            window = others & (scores <= top) & (100 * scores >= LEAST_PERCENT * top)
            one, other = best(scores, window, NEGATIVES)
            found.append([asked["id"][one, 0], np.full(len(one), k + 1), rows["id"][other, 0], scores[one, other]])
        return [np.concatenate(column) for column in zip(*found)]

    below = _search(blocks, _pack(asked, widths | {"tops": POSITIVES}), primes,
                    {"of": "long", "at": "long", "negative_id": "long", "negative_score": "long"}, negatives)
    chosen = _first(below, ["of", "at"], "negative_score", "negative_id", NEGATIVES)
    return (near.join(chosen, F.expr("anchor_id = of AND place = at"))
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

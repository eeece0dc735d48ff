"""A set of queries against all rows, block by block, dealt over a grid of tasks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Each row of ``blocks`` next to each row of ``queries``; both hold many packed items a row.

    Blocks are dealt into strips and queries into lanes, and every strip meets
    every lane. The numbers of strips and lanes follow the sizes of both sides,
    so that as little as possible is copied and all tasks have work.
    """
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks, n_queries = max(1, blocks.count()), max(1, queries.count())
    lanes = min(n_queries, max(1, round(math.sqrt(tasks * n_queries / n_blocks))))
    strips = min(n_blocks, math.ceil(tasks / lanes))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        place = F.pmod(F.xxhash64(*side.columns), F.lit(parts)).cast("int")
        return side.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    return (dealt(blocks, "strip", strips, "lane", lanes)
            .join(dealt(queries, "lane", lanes, "strip", strips), ["strip", "lane"]).drop("strip", "lane"))


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``count`` highest allowed scores of each row, best first.

    Of equal scores the one further left comes first.
    """
    lowest = np.iinfo(np.int64).min
    left = np.where(allowed, scores, lowest)
    every, found = np.arange(len(left)), []
    for _ in range(min(count, left.shape[1])):
        at = left.argmax(axis=1)
        found.append(np.where(left[every, at] > lowest, at, -1))
        if (found[-1] < 0).all():
            break
        left[every, at] = lowest
    picked = np.stack(found, axis=1) if found else np.zeros((len(left), 0), np.int64)
    rows, places = np.nonzero(picked >= 0)
    return rows, picked[rows, places]

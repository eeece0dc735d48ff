"""Character n-gram models with interpolated modified Kneser-Ney smoothing.

Texts are read as UTF-8 bytes, and every byte value is a symbol of its own, so
no characters are taken for each other. The models are tables with a row for
each n-gram seen; counting, smoothing and looking up are aggregations and joins.
The finished model is brought to the texts in shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.tables import keep
from tierlake.llm.words import Texts, text_blocks

ORDER = 4
EDGE = 256  # the symbol of the places before a text begins
SYMBOLS = 257
#: N-grams that come to the texts at once; about 64 MB for two models.
SHARD_GRAMS = 4 << 20


def grams(block: Texts) -> np.ndarray:
    """The n-gram number that ends at each byte; those at the start of a text are padded."""
    coded = block.data.astype(np.int64)
    place = np.arange(len(coded)) - np.repeat(block.offsets[:-1], np.diff(block.offsets))
    found = coded.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(coded), EDGE)
        earlier[back:] = coded[:-back]
        earlier[place < back] = EDGE
        found += earlier * SYMBOLS ** back
    return found


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n``: how often each n-gram stands in ``texts``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found, counts = np.unique(grams(block), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["gram", "n"])

    return texts.select("text").mapInArrow(work, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(n: Column, sizes: list[int]) -> Column:
    """What a count loses; ``sizes`` tells how many n-grams were counted once, twice, three and four times."""
    n1, n2, n3, n4 = (max(1, size) for size in sizes)
    rate = n1 / (n1 + 2 * n2)
    one, two, more = np.clip([1 - 2 * rate * n2 / n1, 2 - 3 * rate * n3 / n2, 3 - 4 * rate * n4 / n3], 0.1, None).tolist()
    return F.when(n == 0, 0.0).when(n == 1, min(one, 1.0)).when(n == 2, min(two, 2.0)).otherwise(F.least(F.lit(more), n))


def kneser_ney(wanted: DataFrame, models: list[DataFrame]) -> DataFrame:
    """``gram``, ``p0``, ``p1`` ...: probability of the last symbol after the others under each model.

    ``models`` are tables of counts; the result has all their n-grams and those
    of ``wanted``. Lower orders count in how many contexts an n-gram stands.
    Counts of one, two and more are discounted by what their frequencies suggest.
    """
    each = range(len(models))
    rows = wanted.select("gram", *[F.lit(0).cast("long").alias(f"n{i}") for i in each])
    for k, model in enumerate(models):
        rows = rows.unionAll(model.select("gram", *[(F.col("n") if i == k else F.lit(0).cast("long")).alias(f"n{i}") for i in each]))
    tables = [keep(rows.groupBy("gram").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in each]), "ngrams")]
    for order in range(ORDER - 1, 0, -1):
        tables.append(tables[-1].groupBy((F.col("gram") % SYMBOLS ** order).alias("gram")).agg(
            *[F.count_if(F.col(f"n{i}") > 0).alias(f"n{i}") for i in each]))
    found = None
    for order, table in enumerate(reversed(tables), 1):
        sizes = table.agg(*[F.count_if(F.col(f"n{i}") == k) for i in each for k in (1, 2, 3, 4)]).first()
        context = Window.partitionBy(F.floor(F.col("gram") / SYMBOLS))  # at most one row for each symbol
        lost = [_discount(F.col(f"n{i}"), sizes[4 * i:4 * i + 4]) for i in each]
        table = table.select("gram", (F.col("gram") % SYMBOLS ** (order - 1)).alias("shorter"),
                             *[(F.col(f"n{i}") - lost[i]).alias(f"left{i}") for i in each],
                             *[F.sum(lost[i]).over(context).alias(f"lost{i}") for i in each],
                             *[F.sum(f"n{i}").over(context).alias(f"total{i}") for i in each])
        if found is None:
            table = table.select("*", *[F.lit(1 / (SYMBOLS - 1)).alias(f"p{i}") for i in each])
        else:
            table = table.join(found.withColumnRenamed("gram", "shorter"), "shorter")
        found = table.select("gram", *[F.when(F.col(f"total{i}") > 0, F.expr(f"(left{i} + lost{i} * p{i}) / total{i}"))
                                       .otherwise(F.col(f"p{i}")).alias(f"p{i}") for i in each])
    return found


def _add_losses(texts: DataFrame, shard: DataFrame, width: int) -> DataFrame:
    """``texts`` (``row``, ``text``, ``n_tokens``, ``losses``) with the bits of the n-grams in ``shard`` added.

    The shard is small enough for every task to hold it; the texts stay where they are.
    """
    table = shard.toArrow().sort_by("gram")
    numbers, bits = table["gram"].to_numpy(), np.stack([table[f"loss{i}"].to_numpy() for i in range(width)])
    known = texts.sparkSession.sparkContext.broadcast((numbers, bits))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, bits = known.value
        for batch in batches:
            sizes, sums = [np.zeros(0, np.int64)], [np.zeros((0, width))]
            for block in text_blocks(batch.column(1)):
                found = grams(block)
                at = np.minimum(np.searchsorted(numbers, found), len(numbers) - 1)
                here = numbers[at] == found if len(numbers) else np.zeros(0, bool)
                totals = [np.concatenate([[0], np.cumsum(np.where(here, one[at], 0), dtype=np.float64)])[block.offsets] for one in bits]
                sizes.append(np.diff(block.offsets))
                sums.append(np.diff(totals, axis=1).T)
            before = np.asarray(batch.column(3).flatten()).reshape(-1, width)
            edges = np.arange(batch.num_rows + 1, dtype=np.int32) * width
            losses = pa.ListArray.from_arrays(edges, pa.array((before + np.concatenate(sums)).ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.concatenate(sizes)), losses], batch.schema.names)

    return texts.mapInArrow(work, texts.schema)


def text_losses(docs: DataFrame, models: list[DataFrame], keep_text: bool = False) -> DataFrame:
    """``row`` (all other columns), ``text`` if it is kept, ``n_tokens`` and ``losses`` of every row of ``docs``.

    ``losses`` has the mean cross-entropy in bits of the text's bytes under a
    model of all texts of each of ``models``; it is 0 for NULL and empty texts.
    The model's n-grams come to the texts shard by shard, however many there
    are, so that no text is shuffled.
    """
    width = len(models)
    counts = [count_grams(texts) for texts in models]
    wanted = count_grams(docs) if all(texts is not docs for texts in models) else counts[0].limit(0)
    bits = [(-F.log2(f"p{i}")).cast("float").alias(f"loss{i}") for i in range(width)]
    model = keep(kneser_ney(wanted.select("gram"), counts).select("gram", *bits), "model")
    shards = 1 + model.count() // SHARD_GRAMS
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_tokens"), F.array_repeat(F.lit(0.0), width).alias("losses"))
    for k in range(shards):
        texts = _add_losses(texts, model.filter(F.pmod(F.xxhash64("gram"), F.lit(shards)) == k), width)
        if k < shards - 1:
            texts = keep(texts, "partly-scored")
    return texts.select("row", *["text"] * keep_text, "n_tokens", F.transform(
        "losses", lambda total: total / F.greatest("n_tokens", F.lit(1))).alias("losses"))

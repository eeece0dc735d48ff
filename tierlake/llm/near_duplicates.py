"""Near-duplicate documents by HyperMinHash.

Each text becomes the set of its word shingles. One pass over the texts keeps
a sketch per document: 128 registers, each holding where the smallest of a
hash function's values lies - its count of leading zeros (5 bits) and the 11
bits that follow. Four registers form one of 32 bands. Documents with the same
set are one class from then on, so a group of copies costs one row.

Classes that share a band are candidates. To avoid all pairs of a crowded band, each member first meets
one leader per band (another one in each band), and the links found join
classes to components. Then only classes that are still in different
components meet, which misses no pair: two classes of one component need no
further link. Candidates pass a parity sketch of their difference and the
corrected estimate of the registers, and are confirmed on the full sets.

Two sets at the threshold of 0.8 share no band with a chance of 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.components import connected_components
from tierlake.llm.tables import keep, read_texts
from tierlake.llm.words import SPACED, find_words, mix, shingles, text_blocks

REGISTERS = 128
BANDS = 32
PARITY_BITS = 1024
#: Chance that two unequal minima leave the same register: equal leading zeros and equal 11 bits.
CHANCE_EQUAL = 1 / 3 / 2048
#: Estimates spread by 0.035 at a likeness of 0.8; pairs more than six spreads below are dropped.
ESTIMATE_SLACK = 0.22
_FACTORS = np.random.default_rng(7).integers(1 << 31, 1 << 32, REGISTERS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The 128 registers of a non-empty set of 64-bit hashes, 16 bits each."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at:at + 4096, None] * _FACTORS).min(axis=0), out=least)
    value = least.astype(np.uint64) | np.uint64(1)
    zeros = (31 - np.floor(np.log2(value.astype(np.float64)))).astype(np.uint64)
    mantissa = (value << (zeros + np.uint64(1)) & np.uint64(0xFFFFFFFF)) >> np.uint64(21)
    return (zeros << np.uint64(11) | mantissa).astype(np.uint16)


def set_key(hashes: np.ndarray) -> int | None:
    """A 64-bit key that equal sets share; None for the empty set."""
    return int(mix(hashes + np.uint64(len(hashes))).sum(dtype=np.uint64).view(np.int64)) if len(hashes) else None


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    for block in text_blocks(column):
        words = find_words(block, SPACED)
        for i in range(len(block.offsets) - 1):
            yield np.unique(shingles(words.of_row(i), size))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """One row per document with the size and the key of its set of shingles, and its bands.

    ``set_key`` is equal for equal sets and NULL for empty ones.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, rows = [], [], []
            for found in _sets(batch.column(1), size):
                counts.append(len(found))
                keys.append(set_key(found))
                rows.append(registers(found) if len(found) else np.zeros(REGISTERS, np.uint16))
            table = np.concatenate([np.zeros(0, np.uint16), *rows]).reshape(-1, REGISTERS)
            bands = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BANDS,
                                             pa.array(table.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), bands],
                ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, set_key long, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``set_key``, the full set of ``shingles`` and its ``parity`` for each text.

    Each shingle flips one of the parity's 1,024 bits. So two parities differ in
    at most as many bits as the sets have shingles that the other one lacks.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_sets(batch.column(0), size))
            edges = np.cumsum([0, *map(len, found)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            flips = [np.bincount((x & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) for x in found]
            parity = np.packbits(np.array(flips, np.int64).reshape(-1, PARITY_BITS) & 1).view(np.int64)
            words = np.arange(len(found) + 1, dtype=np.int32) * (PARITY_BITS // 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_key, found), pa.int64()), pa.ListArray.from_arrays(edges, pa.array(values)),
                 pa.ListArray.from_arrays(words, pa.array(parity))], ["set_key", "shingles", "parity"])

    return docs.select("text").mapInArrow(work, "set_key long, shingles array<long>, parity array<long>")


def estimated_likeness(a: str, b: str) -> F.Column:
    """Jaccard likeness of two sketches: equal registers, less those equal by chance."""
    def equal_lanes(x: F.Column, y: F.Column) -> F.Column:
        apart = x.bitwiseXOR(y)
        lanes = [F.shiftrightunsigned(apart, 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)]
        return sum(((lane == 0).cast("int") for lane in lanes), F.lit(0))

    equal = F.aggregate(F.zip_with(a, b, equal_lanes), F.lit(0), lambda total, n: total + n) / REGISTERS
    return (equal - CHANCE_EQUAL) / (1 - CHANCE_EQUAL)


def _sharing_bands(classes: DataFrame) -> DataFrame:
    """The bands of each class that at least one other class has too."""
    members = classes.select("set_key", F.posexplode("bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return members.join(shared, ["band", "value"])


def _with_sets(bands: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The classes that share a band, with their sketches and full shingle sets."""
    members = classes.join(bands.select("set_key").distinct(), "set_key", "left_semi")
    texts = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    return members.join(shingle_sets(texts, size).dropDuplicates(["set_key"]), "set_key").drop("doc_id")


def may_link(a: str, b: str, percent: int) -> F.Column:
    """Whether the parities of two classes allow a link; never false for linked ones."""
    apart = " + ".join(f"bit_count({a}parity[{k}] ^ {b}parity[{k}])" for k in range(PARITY_BITS // 64))
    return F.expr(f"({apart}) * {100 + percent} <= ({a}n_shingles + {b}n_shingles) * {100 - percent}")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each class with one leader for each of its bands; a group has another leader in each band."""
    shift = F.xxhash64("band", "value")
    leaders = members.groupBy("band", "value").agg(
        F.min(F.col("set_key").bitwiseXOR(shift)).bitwiseXOR(shift).alias("leader"))
    return members.join(leaders, ["band", "value"]).filter("set_key <> leader").select(
        F.least("set_key", "leader").alias("a"), F.greatest("set_key", "leader").alias("b")).distinct()


def _main_components(placed: DataFrame) -> DataFrame:
    """The component of the largest part of each band that has several; of equal parts, the one with the largest id."""
    parts = placed.groupBy("band", "value", "component").agg(F.count("*").alias("n"))
    return (parts.groupBy("band", "value")
            .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("parts")).filter("parts > 1"))


def _pairs_across(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a band but are still in different components.

    Each band has a main component, that of its largest part. Only the classes
    outside of it look for partners, so a large group of copies that is already
    one component is read once, not squared.
    """
    placed = (members.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    placed = placed.join(_main_components(placed), ["band", "value"])
    same_band = F.expr("""one.band = other.band AND one.value = other.value AND one.component <> other.component
        AND (other.component = other.main OR one.set_key < other.set_key)""")
    alike = same_band & may_link("one.", "other.", percent)
    return placed.filter("component <> main").alias("one").join(placed.alias("other"), alike).select(
        F.least("one.set_key", "other.set_key").alias("a"), F.greatest("one.set_key", "other.set_key").alias("b")
    ).distinct()


def _confirmed(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that pass both estimates and then have sets that are alike enough."""
    sketch = classes.select("set_key", F.struct("n_shingles", "parity", "bands").alias("of"))
    near = (pairs.join(sketch.toDF("a", "one"), "a").join(sketch.toDF("b", "other"), "b")
            .filter(may_link("one.", "other.", percent))
            .filter(estimated_likeness("one.bands", "other.bands") >= percent / 100 - ESTIMATE_SLACK)
            .select("a", "b", (F.col("one.n_shingles") + F.col("other.n_shingles")).alias("both")))
    full = classes.select("set_key", "shingles")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (near.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
            .filter(common * 100 >= (F.col("both") - common) * percent).select("a", "b"))


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every row of ``docs``.

    Documents are linked when the Jaccard likeness of their sets of word
    shingles is at least ``percent`` hundredths. ``component_id`` is the
    smallest id that links lead to, and only that document is ``kept``. Words
    are parted by ASCII white space, A-Z are lower-cased; a text of fewer
    words is one shingle. Texts without words (also NULL) are linked with
    nothing. Equal rows get equal results. A group in which no row has an id
    has no ``component_id`` and keeps nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = keep(sketches(docs, shingle_words), "sketches")
    classes = keep(sketched.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands"))), "classes")
    bands = keep(_sharing_bands(classes), "bands")
    linkable = keep(_with_sets(bands, classes, docs, shingle_words), "linkable")

    first = connected_components(_confirmed(_leader_pairs(bands), linkable, percent), "a", "b")
    members = bands.join(linkable.select("set_key", "n_shingles", "parity"), "set_key")
    across = _confirmed(_pairs_across(members, first, percent), linkable, percent)
    for side in ("a", "b"):
        across = (across.join(first.toDF(side, "component"), side, "left")
                  .withColumn(side, F.coalesce("component", side)).drop("component"))
    second = connected_components(across, "a", "b")

    placed = (classes.select("set_key", "doc_id")
              .join(first.toDF("set_key", "part"), "set_key", "left")
              .withColumn("part", F.coalesce("part", "set_key"))
              .join(second.toDF("part", "whole"), "part", "left")
              .withColumn("whole", F.coalesce("whole", "part")))
    smallest = placed.groupBy("whole").agg(F.min("doc_id").alias("component_id"))
    places = placed.join(smallest, "whole").select("set_key", "component_id")
    found = sketched.select("doc_id", "n_shingles", "set_key").join(places, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows that share an id, one stays. Rows without an id are not compared and all stay.
    """
    named = docs.filter("doc_id IS NOT NULL")
    kept = link_near_duplicates(named, shingle_words, percent).filter("kept").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.filter("doc_id IS NULL"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on pairs of words."""
    return link_near_duplicates(read_texts(spark, source_dir, "documents"), shingle_words=2)

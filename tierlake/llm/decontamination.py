"""Finding and removing benchmark passages in training texts.

A passage is a run of ten words of a benchmark item (an item of fewer words is
one passage). Each Arrow batch of documents is a shard with an FM-index of its
own, over the words that benchmarks use: a run of such words that is shorter
than the shortest passage cannot hold one and stays out of the index. All
passages are searched backward at once, their places located, and overlapping
places merged to spans. Documents are read once and never shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.fm_index import FMIndex
from tierlake.llm.spans import replace_spans
from tierlake.llm.tables import keep, map_texts, read_texts
from tierlake.llm.words import ALPHANUMERIC, Texts, find_words, text_blocks

SHARD_BYTES = 8 << 20
#: Text bytes of benchmark items sent to every task at once; more items take further passes.
ITEM_BLOCK_BYTES = 4 << 20
HITS = "n_words long, hits array<struct<first:long,last:long,start:long,end:long,item:long>>"


class Passages(NamedTuple):
    """Benchmark passages by length, as ids of the words in ``vocabulary``, with their items."""

    vocabulary: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    shortest: int


def collect_passages(texts: list[str | None], window: int) -> Passages:
    """The distinct passages of some items; items are numbered in the given order."""
    block = next(text_blocks(pa.array(texts, pa.string()), 1 << 62), None)
    if block is None:
        return Passages(np.zeros(0, np.uint64), [], window)
    words = find_words(block, ALPHANUMERIC)
    vocabulary, ids = np.unique(words.hashes, return_inverse=True)
    lengths = np.diff(words.bounds)
    groups = []
    for length in np.unique(np.minimum(lengths[lengths > 0], window)):
        items = np.flatnonzero(np.minimum(lengths, window) == length)
        starts = np.concatenate([np.arange(words.bounds[i], words.bounds[i + 1] - length + 1) for i in items])
        found = (ids + 1)[starts[:, None] + np.arange(length)].astype(np.int32)
        phrases, which = np.unique(found, axis=0, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        edges = np.searchsorted(which.ravel()[order], np.arange(len(phrases) + 1))
        groups.append((phrases, edges, words.rows[starts][order]))
    return Passages(vocabulary, groups, min((g[0].shape[1] for g in groups), default=window))


def _expand(edges: np.ndarray, values: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of ``which``, all values of its list: repeated entry numbers and values."""
    counts = edges[which + 1] - edges[which]
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(edges[which], counts)
    return np.repeat(np.arange(len(which)), counts), values[at]


def search_shard(texts: Texts, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of the texts and their hits: text, first word, word after the last, start, end, item.

    ``start`` and ``end`` are code points; a span ends where the next word begins, or the text ends.
    """
    words = find_words(texts, ALPHANUMERIC)
    none = np.zeros((0, 6), np.int64)
    if not len(passages.vocabulary) or not len(words.hashes):
        return np.diff(words.bounds), none
    at = np.minimum(np.searchsorted(passages.vocabulary, words.hashes), len(passages.vocabulary) - 1)
    ids = np.where(passages.vocabulary[at] == words.hashes, at + 1, 0)
    # Runs of benchmark words within one text that are long enough to hold a passage.
    change = np.flatnonzero(np.concatenate([[True], (ids[1:] > 0) != (ids[:-1] > 0)]) |
                            np.concatenate([[True], words.rows[1:] != words.rows[:-1]]))
    length = np.diff(np.concatenate([change, [len(ids)]]))
    chosen = (ids[change] > 0) & (length >= passages.shortest)
    change, length = change[chosen], length[chosen]
    if not len(change):
        return np.diff(words.bounds), none
    gaps = np.cumsum(length + 1) - length - 1
    places = np.full(int((length + 1).sum()), -1)
    inside = np.repeat(gaps, length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    places[inside] = np.repeat(change, length) + inside - np.repeat(gaps, length)
    index = FMIndex(np.where(places >= 0, ids[places], 0))
    hits = []
    for phrases, edges, items in passages.groups:
        which, found = index.search(phrases)
        entry, item = _expand(edges, items, which)
        first = places[found][entry]
        order = np.lexsort((first, item, words.rows[first]))
        first, item, row = first[order], item[order], words.rows[first][order]
        size = phrases.shape[1]
        fresh = np.ones(len(first), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (first[1:] > first[:-1] + size)
        if len(first):
            last = first[np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(first) - 1]])] + size
            hits.append(np.stack([row[fresh], first[fresh], last, first[fresh], last, item[fresh]], axis=1))
    hits = np.concatenate([none, *hits])
    hits = hits[np.lexsort((hits[:, 5], hits[:, 1], hits[:, 0]))]
    for i in np.unique(hits[:, 0]):
        mine, begin, end = hits[:, 0] == i, texts.offsets[i], texts.offsets[i + 1]
        points = np.cumsum((texts.data[begin:end] & 0xC0) != 0x80)
        edge = np.concatenate([words.starts[words.bounds[i]:words.bounds[i + 1]] - begin, [end - begin]])
        point = np.concatenate([points[edge[:-1]] - 1, points[-1:]])
        hits[mine, 1:3] -= words.bounds[i]
        hits[mine, 3:5] = point[hits[mine, 1:3]]
    return np.diff(words.bounds), hits


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, keep_text: bool = False) -> DataFrame:
    """``row`` (the other columns), ``n_words`` and ``hits`` for every row of ``docs``.

    ``items`` has ``item_id`` and ``text``. A hit is a span of words that an
    item shares with the text, with its code points. Words are runs of ASCII
    letters, digits and characters beyond ASCII; A-Z are lower-cased. NULL
    and empty texts have no words and no hits. ``keep_text`` also returns
    ``text``.
    """
    items = items.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BLOCK_BYTES + 1
    found, earlier = docs, []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids = pa.array([r.item_id for r in part], pa.int64())
        sent = docs.sparkSession.sparkContext.broadcast((collect_passages([r.text for r in part], window), ids))

        def work(column: pa.Array, sent=sent) -> list[pa.Array]:
            passages, ids = sent.value
            counts, hits, base = [], [], 0
            for shard in text_blocks(column, SHARD_BYTES):
                n, spans = search_shard(shard, passages)
                counts.append(n)
                spans[:, 0] += base
                hits.append(spans)
                base += len(n)
            hits = np.concatenate([np.zeros((0, 6), np.int64), *hits])
            edges = np.searchsorted(hits[:, 0], np.arange(base + 1)).astype(np.int32)
            columns = [pa.array(hits[:, k]) for k in range(1, 5)] + [ids.take(pa.array(hits[:, 5]))]
            spans = pa.StructArray.from_arrays(columns, ["first", "last", "start", "end", "item"])
            return [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.ListArray.from_arrays(edges, spans)]

        last = block == blocks - 1
        found = map_texts(found, work, HITS, keep_text or not last)
        if not last:  # further items join their hits to those found so far
            found = keep(found, "passages")
            earlier.append(f"hits_{block}")
            found = found.select("row.*", "text", F.col("hits").alias(earlier[-1]))
    if earlier:
        others = [F.col(f"row.`{c}`") for c in docs.columns if c != "text"]
        found = found.select(F.struct(*others).alias("row"), *["text"] * keep_text, "n_words",
                             F.concat("hits", *[f"row.{c}" for c in earlier]).alias("hits"))
    return found


def covered_words(hits: str) -> F.Column:
    """Number of words inside at least one hit."""
    return F.expr(f"""aggregate(array_sort({hits}), named_struct('upto', 0L, 'total', 0L),
        (s, h) -> named_struct('upto', greatest(s.upto, h.last),
                               'total', s.total + greatest(0L, h.last - greatest(s.upto, h.first))), s -> s.total)""")


def cut_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; a text that held nothing else goes.

    Other texts, also empty and NULL ones, stay as they are. Columns and their order stay.
    """
    found = find_passages(docs, items, window, keep_text=True)
    cleaned = found.withColumn("text", F.when(F.size("hits") > 0, replace_spans("text", "hits")).otherwise(F.col("text")))
    return (cleaned.filter("size(hits) = 0 OR text RLIKE '[^\\\\x00-\\\\x2F\\\\x3A-\\\\x40\\\\x5B-\\\\x60\\\\x7B-\\\\x7F]'")
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of which benchmark items."""
    docs = read_texts(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_texts(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"].cast("string"))))
    return found.select("row.doc_id", "n_words", covered_words("hits").alias("n_hit"),
                        F.array_compact(items).alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))

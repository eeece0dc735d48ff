"""Ranked search of all documents for many texts at once, by the terms that they share.

Queries share most of their terms. Sets of terms that several queries have in
common are found first; their part of a document's score is added up once and
used by all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.llm.grid import best, meet
from tierlake.llm.shared_sums import SumPlan, plan_sums
from tierlake.llm.tables import keep, read_texts
from tierlake.llm.words import ALPHANUMERIC, find_words, text_blocks

RESULTS = 10
#: How much longer documents are marked down, in hundredths.
LENGTH_PERCENT = 75
#: Queries whose sums are planned together.
PLANNED = 256
#: Terms are told apart by this many bits before documents are stored: 128 kB, whatever the queries hold.
MARK_BITS = 20
BLOCK_TERMS = 1 << 20
TILE_VALUES = 1 << 22


def _term_counts(column: pa.Array, marks: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of texts: how many terms each has, how many different ones, those terms and their counts.

    With ``marks``, only marked terms are listed.
    """
    for block in text_blocks(column):
        words = find_words(block, ALPHANUMERIC)
        length, rows, terms = np.diff(words.bounds), words.rows, words.hashes
        if marks is not None:
            wanted = marks[terms >> np.uint64(64 - MARK_BITS)]
            rows, terms = rows[wanted], terms[wanted]
        order = np.lexsort((terms, rows))
        rows, terms = rows[order], terms[order]
        first = np.ones(len(terms), bool)
        first[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
        at = np.flatnonzero(first)
        yield (length, np.bincount(rows[at], minlength=len(length)), terms[at].view(np.int64),
               np.diff(np.append(at, len(terms))))


def _count_query_terms(queries: DataFrame) -> DataFrame:
    """``query``, ``term``, ``times`` for all terms of the queries."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for length, held, terms, times in _term_counts(batch.column(1)):
                ids = np.asarray(batch.column(0))[at:at + len(length)]
                at += len(length)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, held)), pa.array(terms), pa.array(times)],
                                                 ["query", "term", "times"])

    return keep(queries.select("query", "text").mapInArrow(work, "query long, term long, times long"), "query-terms")


def _pack_documents(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """Runs of documents: ids, numbers of terms, and the terms that queries may ask for."""
    slots = asked.select(F.shiftrightunsigned("term", 64 - MARK_BITS).alias("slot")).distinct().collect()
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[[row.slot for row in slots]] = True
    marked = np.packbits(marks)
    names = ["ids", "lengths", "held", "terms", "times"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, waiting, size = np.unpackbits(marked).astype(bool), [], 0

        def packed() -> pa.RecordBatch:
            columns = [pa.array(np.concatenate(c)) for c in zip(*waiting)]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names)

        for batch in batches:
            at = 0
            for found in _term_counts(batch.column(1), marks):
                waiting.append((np.asarray(batch.column(0))[at:at + len(found[0])], *found))
                at, size = at + len(found[0]), size + len(found[2]) + len(found[0])
                if size > BLOCK_TERMS:
                    yield packed()
                    waiting, size = [], 0
        if waiting:
            yield packed()

    schema = ", ".join(f"{name} array<long>" for name in names)
    return keep(docs.mapInArrow(work, schema), "document-terms")


def _plan(asked: DataFrame, weights: DataFrame) -> DataFrame:
    """Runs of queries with the weights of their terms and the plan of their sums."""
    queries = asked.join(weights, "term").groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("term", "times", "weight"))).alias("found"))
    queries = keep(queries, "queries")
    # Queries with the same rarest term stand together, so that they share much.
    near = F.array_max(F.transform("found", lambda t: F.struct(t["weight"], t["term"])))
    parts = math.ceil(max(1, queries.count()) / PLANNED)
    names = ["queries", "known", "weights", "copies", *SumPlan._fields[1:]]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PLANNED):
                part = batch.slice(at, PLANNED)
                term, times, weight = (np.asarray(c) for c in part.column(1).flatten().flatten())
                # A term that stands several times in a query is several terms of equal value.
                known, first, number = np.unique(term, return_index=True, return_inverse=True)
                numbered = np.repeat(number, times)
                copy = np.arange(len(numbered)) - np.repeat(np.cumsum(times) - times, times)
                copies, which = np.unique(np.stack([numbered, copy]), axis=1, return_inverse=True)
                sizes = np.add.reduceat(times, np.append(0, np.cumsum(np.asarray(part.column(1).value_lengths())))[:-1])
                plan = plan_sums(np.split(which.ravel(), np.cumsum(sizes)[:-1]), copies.shape[1])
                columns = [np.asarray(part.column(0)), known, weight[first], copies[0], *plan[1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, pa.int64())) for c in columns], names)

    schema = ", ".join(f"{name} array<long>" for name in names)
    return keep(queries.repartitionByRange(parts, near).select("query", "found").mapInArrow(work, schema), "plans")


def _score(documents: DataFrame, plans: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``query``, ``doc_id``, ``score`` of the best documents of each run, for every query."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: np.asarray(batch.column(name)[i].values) for name in batch.schema.names}
                plan = SumPlan(len(row["copies"]), *(row[name] for name in SumPlan._fields[1:]))
                place = np.searchsorted(row["known"], row["terms"])
                place[place == len(row["known"])] = 0
                asked = np.flatnonzero(row["known"][place] == row["terms"])
                place, times = place[asked], row["times"][asked]
                order = np.argsort(row["ids"], kind="stable")
                ids, rank = row["ids"][order], np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                doc = np.repeat(np.arange(len(ids)), row["held"])[asked]
                longer = 100 - LENGTH_PERCENT + LENGTH_PERCENT * row["lengths"] * n_docs // max(1, n_terms)
                value = row["weights"][place] * (1_000_000_000 * times // (1000 * times + 8 * longer[doc]))
                doc = rank[doc]
                by_doc = np.argsort(doc, kind="stable")
                doc, place, value = doc[by_doc], place[by_doc], value[by_doc]
                step = max(1, TILE_VALUES // (len(row["copies"]) + len(row["left"])))
                for at in range(0, len(ids), step):
                    low, high = np.searchsorted(doc, [at, at + step])
                    terms = np.zeros((len(row["known"]), min(step, len(ids) - at)), np.int64)
                    terms[place[low:high], doc[low:high] - at] = value[low:high]
                    scores = plan.add_up(terms[row["copies"]])
                    query, found = best(scores, scores > 0, RESULTS)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["queries"][query]), pa.array(ids[at + found]), pa.array(scores[query, found])],
                        ["query", "doc_id", "score"])

    return meet(documents, plans).mapInArrow(work, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the ``RESULTS`` best documents (``doc_id``, ``text``) for each item.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII, in lower case. A document scores for each term of the item,
    repeats included: more for rare terms and for repeats, less in long
    documents. Equal scores rank by ``doc_id``. Documents that share no term
    with an item are not returned for it, so an item without terms returns
    nothing. Equal rows of ``items`` count once. NULL texts have no terms.
    """
    different = items.select("item_id", F.col("text").cast("string")).distinct()
    queries = keep(different.withColumn("query", F.monotonically_increasing_id()), "items")
    asked = _count_query_terms(queries)
    documents = _pack_documents(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), asked)
    n_docs, n_terms = (documents.select(F.explode("lengths").alias("n")).filter("n > 0")
                       .agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first())
    holding = documents.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("docs"))
    weights = (asked.select("term").distinct().join(holding, "term")
               .select("term", F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * F.col("docs") + 1))).alias("weight")))
    found = _score(documents, _plan(asked, weights), n_docs, n_terms)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= RESULTS)
    return ranked.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search_documents(read_texts(spark, source_dir, "documents"), read_texts(spark, source_dir, "benchmark"))

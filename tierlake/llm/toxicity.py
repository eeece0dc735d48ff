"""Toxicity by weak supervision: many simple voters, a label model and a linear classifier.

Each voter is a word or the beginning of words; it votes "toxic" where a text
has it. Some voters are given, the others are those that labelled toxic texts
have far more often than harmless ones. A generative label model then
estimates how accurate each voter is and how much voters repeat one another,
without looking at the labels. Its posterior labels train a linear classifier,
which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.tables import map_texts, read_texts
from tierlake.llm.words import ALPHANUMERIC, find_words, prefix_hashes, text_blocks

#: Common insults; each is a voter of its own.
INSULTS = ("clown", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
           "pathetic", "retard", "scum", "stupid", "trash", "vermin", "worthless")
PREFIX_BYTES = (4, 5, 6)
#: Voters that are learned, and labelled texts of either class from which they and the classifier are.
LEARNED_VOTERS = 400
TEXTS_PER_LABEL = 5_000
#: Correlation from which on two voters count as repeating one another; smaller ones are noise.
REPEATS = 0.3


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, number of rows, and words and word beginnings with their rows."""
    for block in text_blocks(column):
        words = find_words(block, ALPHANUMERIC)
        found = [(words.hashes, words.rows), *(prefix_hashes(block, words, ALPHANUMERIC, n) for n in PREFIX_BYTES)]
        yield (block.first_row, len(block.offsets) - 1, np.concatenate([h for h, _ in found]).view(np.int64),
               np.concatenate([r for _, r in found]))


def votes(column: pa.Array, voters: np.ndarray) -> np.ndarray:
    """Which texts (rows) have which of the sorted ``voters`` (columns)."""
    cast = np.zeros((len(column), len(voters)), np.float32)
    for first, _, features, rows in _features(column):
        at = np.minimum(np.searchsorted(voters, features), len(voters) - 1)
        hit = voters[at] == features
        cast[first + rows[hit], at[hit]] = 1
    return cast


def learn_voters(labelled: DataFrame) -> np.ndarray:
    """The given voters and those most typical of toxic texts, from ``text`` and ``toxic``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, n, features, rows in _features(batch.column(0)):
                pairs = np.unique(np.stack([features, rows], axis=1), axis=0)
                names, which = np.unique(pairs[:, 0], return_inverse=True)
                bad = np.bincount(which, toxic[first:first + n][pairs[:, 1]], len(names)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(bad), pa.array(np.bincount(which) - bad)],
                                                 ["feature", "bad", "fine"])

    counts = (labelled.select("text", F.expr("toxic = 1").alias("toxic"))
              .mapInArrow(work, "feature long, bad long, fine long")
              .groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine")))
    typical = F.col("bad") * F.log((F.col("bad") + 0.5) / (F.col("fine") + 0.5))
    best = (counts.filter("bad >= 4 AND bad >= 10 * fine").orderBy(typical.desc(), "feature")
            .limit(LEARNED_VOTERS).select("feature").collect())
    given = find_words(next(text_blocks(pa.array([" ".join(INSULTS)]))), ALPHANUMERIC).hashes.view(np.int64)
    return np.unique(np.concatenate([given, np.array([r.feature for r in best], np.int64)]))


def label_model(cast: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Probability that each text is toxic, from the votes alone.

    A voter abstains where a text lacks its word. Its accuracy is how likely
    the other voters find the texts toxic on which it votes. A voter that goes
    with others beyond what the label explains counts for less, by the sum of
    those correlations. A text on which all abstain is taken as harmless.
    """
    silent = ~cast.any(axis=1)
    accuracy, weight = np.full(cast.shape[1], 0.85), np.ones(cast.shape[1])
    toxic = np.where(silent, 0.02, 0.9)
    for _ in range(rounds):
        rest = cast - np.outer(toxic, (toxic @ cast) / max(1.0, toxic.sum()))
        spread = np.sqrt((rest ** 2).sum(axis=0) + 1e-6)
        together = (rest.T @ rest) / np.outer(spread, spread)
        weight = 1 / np.maximum(1, np.where(together > REPEATS, together, 0).sum(axis=1))
        evidence = np.log(accuracy / (1 - accuracy)) * weight
        odds = cast @ evidence
        others = 1 / (1 + np.exp(-np.clip(odds[:, None] - cast * evidence, -30, 30)))
        accuracy = np.clip(((cast * others).sum(axis=0) + 3 * 0.85) / (cast.sum(axis=0) + 3), 0.05, 0.98)
        toxic = np.where(silent, 0.02, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return toxic


def train_classifier(cast: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, rounds: int = 20) -> np.ndarray:
    """Weights of a logistic regression on probable labels; the last one is the constant.

    Toxic and harmless texts weigh the same in all, however few toxic ones there are.
    """
    share = np.clip(toxic.mean(), 0.01, 0.99)
    balance = toxic / share + (1 - toxic) / (1 - share)
    x = np.concatenate([cast, np.ones((len(cast), 1), np.float32)], axis=1).astype(np.float64)
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (balance * (toxic - p)) - penalty * weights
        weights += np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``row`` (all other columns) and ``score`` (0 to 1, higher: more likely toxic) for every text.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1, NULL rows are left out);
    at most TEXTS_PER_LABEL texts of either class should be given. Without
    any, the given voters decide. NULL and empty texts score like texts
    without any vote.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic IS NOT NULL AND text IS NOT NULL")
    voters = learn_voters(labelled)

    def ballots(column: pa.Array) -> list[pa.Array]:
        cast = votes(column, voters).astype(bool)
        rows, which = np.nonzero(cast)
        edges = np.searchsorted(rows, np.arange(len(column) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(edges, pa.array(which.astype(np.int32)))]

    sample = map_texts(labelled, ballots, "votes array<int>").select("votes").toArrow()["votes"].to_pylist()
    cast = np.zeros((len(sample), len(voters)), np.float32)
    for i, which in enumerate(sample):
        cast[i, which] = 1
    weights = train_classifier(cast, label_model(cast)) if cast.any() else np.append(np.full(len(voters), 4.0), -2.0)

    def work(column: pa.Array) -> list[pa.Array]:
        odds = [np.zeros(0)]
        for first, n, features, rows in _features(column):
            at = np.minimum(np.searchsorted(voters, features), len(voters) - 1)
            hit = voters[at] == features
            pairs = np.unique(np.stack([rows[hit], at[hit]], axis=1), axis=0)
            odds.append(np.bincount(pairs[:, 0], weights[pairs[:, 1]], n) + weights[-1])
        return [pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30))))]

    return map_texts(docs, work, "score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by a checksum of the id, is held out for testing."""
    docs = read_texts(spark, source_dir, "documents").select("doc_id", "text")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string")) % 5 == 0
    labels = read_texts(spark, source_dir, "labels").filter(~held_out("doc_id") & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    drawn = [labels.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_LABEL)
             for value in (0, 1)]
    labelled = docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")  # at most 2 * TEXTS_PER_LABEL ids
    scored = score_toxicity(docs, labelled.select("text", "toxic"))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

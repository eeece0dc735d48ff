"""Prepare the documents of a data folder for training a language model.

    corpus_pipeline.run(spark, "/data/corpus")

reads ``documents``, ``labels`` and ``benchmark`` from that folder and returns
the documents to train on. Each stage works on all that the one before it
left, which is written to the cluster's shared folder in between, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import cut_passages
from tierlake.llm.mixing import LANGUAGE_WEIGHTS, mix_sources, source_family
from tierlake.llm.near_duplicates import drop_near_duplicates
from tierlake.llm.perplexity import judge_quality, trusted_labels
from tierlake.llm.secret_scan import redact_secrets
from tierlake.llm.tables import keep, read_texts


def _measured(docs: DataFrame) -> DataFrame:
    """Make ``n_chars`` follow the edited text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts whose perplexity lies outside the limits of their language."""
    judged = judge_quality(docs, trusted_labels(spark, source_dir), keep_text=True).filter("good")
    return judged.select(*["text" if c == "text" else f"row.`{c}`" for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _measured(cut_passages(docs, read_texts(spark, source_dir, "benchmark")))


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return _measured(redact_secrets(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Choose documents by the target weights of languages and sources; ``epoch`` counts repeats."""
    named = docs.withColumn("source family", source_family())
    return mix_sources(named, ["source family", "lang", "source"], {"lang": LANGUAGE_WEIGHTS}).drop("source family")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", cut_benchmark_passages),
    ("secrets", remove_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_texts(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs

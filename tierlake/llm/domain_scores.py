"""Cross-entropy difference: how much more a text is like a target domain than like the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.ngram_model import text_losses
from tierlake.llm.tables import read_texts


def score_against_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``row`` (all other columns), ``n_tokens``, ``target_loss``, ``background_loss``, ``difference``.

    The background model counts all texts of ``docs`` and the target model all
    of ``target``. Losses are bits per token, and a lower ``difference`` means
    closer to the target. NULL and empty texts have no tokens and losses of 0.
    """
    near, far = F.col("losses")[0], F.col("losses")[1]
    return text_losses(docs, [target, docs]).select(
        "row", "n_tokens", near.alias("target_loss"), far.alias("background_loss"), (near - far).alias("difference"))


def trusted_domain_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's distance to the well-written, harmless documents among those labelled."""
    docs = read_texts(spark, source_dir, "documents").select("doc_id", "text")
    good = read_texts(spark, source_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id").distinct()
    return score_against_target(docs, docs.join(good.hint("merge"), "doc_id", "left_semi")).select("row.doc_id", F.expr("* EXCEPT (row)"))

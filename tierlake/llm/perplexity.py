"""Quality by perplexity under a model of trusted text, with limits for each language.

Repetitive and garbled texts lie far from the perplexities that trusted texts
have. How far those spread depends on the language and on the length, so the
limits come from the quantiles of trusted texts of the same language and about
the same length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.ngram_model import text_losses
from tierlake.llm.tables import keep, read_texts

#: Texts as rare as this among trusted ones mark the edge; rejected are texts more than REACH times as far out.
EDGE_SHARE, REACH = 0.01, 2.5
#: With fewer trusted texts than this, a language and length takes its limits from a wider group.
LEAST_TRUSTED = 20


def _length_class(tokens: str) -> F.Column:
    """Texts of one class differ in length by a factor of four at most."""
    return F.floor(F.log(4.0, F.greatest(F.col(tokens), F.lit(1)).cast("double")))


def _groups(lang: str, length_class: str, near: tuple[int, ...]) -> F.Column:
    """Groups of texts from narrow to wide: one length, with its neighbours, the whole language, all texts."""
    def group(width: int, of_lang: F.Column, of_class: F.Column) -> F.Column:
        return F.struct(F.lit(width).alias("width"), of_lang.alias("of_lang"), of_class.cast("long").alias("of_class"))

    of_lang, of_class, every = F.col(lang).cast("string"), F.col(length_class), F.lit(-1)
    return F.explode(F.array(group(0, of_lang, of_class), *[group(1, of_lang, of_class + step) for step in near],
                             group(2, of_lang, every), group(3, F.lit(None).cast("string"), every))).alias("group")


def _limits(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """``of_lang``, ``of_class``, ``least``, ``most`` for each language and length of ``texts``,
    from the narrowest group that has enough ``examples``, at last from all of them."""
    spread = F.percentile_approx("loss", [EDGE_SHARE, 0.5, 1 - EDGE_SHARE], 10_000)
    known = (examples.select("loss", _groups("lang", "length_class", (-1, 0, 1))).groupBy("group.width", "group.of_lang", "group.of_class")
             .agg(spread.alias("q"), F.count("*").alias("n")).filter((F.col("n") >= LEAST_TRUSTED) | (F.col("width") == 3)))
    asked = texts.select("lang", "length_class").distinct().select("*", _groups("lang", "length_class", (0,))).select("lang", "length_class", "group")
    same = F.expr("group.width = width AND group.of_class = of_class AND group.of_lang <=> of_lang")
    return (asked.join(known, same).groupBy("lang", "length_class").agg(F.min_by("q", "width").alias("q"))
            .select(F.col("lang").alias("of_lang"), F.col("length_class").alias("of_class"),
                    (F.col("q")[1] - REACH * (F.col("q")[1] - F.col("q")[0])).alias("least"),
                    (F.col("q")[1] + REACH * (F.col("q")[2] - F.col("q")[1])).alias("most")))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, keep_text: bool = False) -> DataFrame:
    """``row`` (all other columns), ``n_tokens``, ``perplexity``, ``lowest``, ``highest`` and ``good``.

    ``trusted_ids`` holds the ``doc_id`` of trusted documents; ``docs`` also
    needs ``lang``. Texts without tokens are good, and all texts if none is
    trusted: nothing speaks against them.
    """
    chosen = trusted_ids.select("doc_id").distinct()
    # Always a shuffle: where trusted ids just fit a broadcast, ten times as many would not.
    trusted = docs.join(chosen.hint("merge"), "doc_id", "left_semi")
    scored = keep(text_losses(docs, [trusted], keep_text).withColumn("loss", F.col("losses")[0])
                  .withColumn("length_class", _length_class("n_tokens")), "scores")
    examples = scored.select("row.doc_id", "row.lang", "n_tokens", "loss", "length_class").join(
        chosen, "doc_id", "left_semi")

    limits = _limits(scored.select("row.lang", "length_class"), examples.filter("n_tokens > 0"))
    judged = scored.join(F.broadcast(limits),  # one row for each language and length
                         F.expr("row.lang <=> of_lang AND length_class = of_class"), "left")
    return judged.select("row", *["text"] * keep_text, "n_tokens", F.pow(2.0, "loss").alias("perplexity"),
                         F.pow(2.0, "least").alias("lowest"), F.pow(2.0, "most").alias("highest"),
                         F.coalesce(F.expr("n_tokens = 0 OR loss BETWEEN least AND most"), F.lit(True)).alias("good"))


def trusted_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return read_texts(spark, source_dir, "labels").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document and whether it lies within the limits of its language."""
    docs = read_texts(spark, source_dir, "documents").select("doc_id", "lang", "text")
    judged = judge_quality(docs, trusted_labels(spark, source_dir))
    return judged.select("row.doc_id", "row.lang", F.expr("* EXCEPT (row)"))

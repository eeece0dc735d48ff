"""Quality rules: word statistics of each text, and lines that many texts of one host share.

Menus, notices and other boilerplate stand as the same line in many documents of
a host. Such lines count as removed, and a document of which too little is left
is rejected. All steps are Spark expressions; texts are read once and only
numbers and line hashes are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.tables import keep, read_texts

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
WINDOW = 3

#: A line is common if more different texts of its host hold it than both of these allow.
MOST_TEXTS, MOST_SHARE = 10, 0.001
#: The share of its words that a document must have left without common lines.
LEAST_LEFT = 0.5
#: Parts into which the documents holding one common line are dealt.
SALTS = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _split_words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; none for NULL."""
    words = F.split(F.nullif(F.btrim(text, F.lit(SPACES)), F.lit("")), f"[{SPACES}]+")
    return F.coalesce(words, F.array().cast("array<string>"))


def _repeated_words(words: Column) -> Column:
    """How many words lie in runs of ``WINDOW`` words that stand twice or more in the text."""
    def windows(hashes: Column) -> Column:
        later = [F.slice(hashes, k, F.size(hashes)) for k in range(2, WINDOW + 1)]
        whole = F.slice(F.arrays_zip(hashes, *later), 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.sort_array(F.transform(whole, lambda run, at: F.struct(F.xxhash64(run).alias("run"), at.alias("at"))))

    def twice(ordered: Column) -> Column:
        same = lambda one, i: F.coalesce(one["run"] == F.get(ordered, i)["run"], F.lit(False))
        return F.filter(ordered, lambda one, i: same(one, i - 1) | same(one, i + 1))

    starts = F.sort_array(F.transform(_let(_let(F.transform(words, lambda word: F.xxhash64(word)), windows), twice), lambda one: one["at"]))
    return F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n")),
        lambda seen: seen["n"])


def _measure(docs: DataFrame, host: str) -> DataFrame:
    """One stored row for each document: all columns but the text, its numbers and the hashes of its lines."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def hashed(line: Column) -> Column:
        return _let(_split_words(F.lower(line)), lambda words: F.struct(
            F.xxhash64(words).alias("line"), F.size(words).cast("long").alias("words")))

    length = F.char_length(text)
    return keep(docs.select(
        F.monotonically_increasing_id().alias("doc"), others.alias("row"), F.col(f"`{host}`").alias("host"),
        F.xxhash64(text).alias("text_hash"),
        _let(_split_words(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))).alias("counted"),
        F.char_length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (length - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda found: F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.transform(found, hashed).alias("hashed"))).alias("lines")), "measured")


def _common_lines(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host``, ``line`` of the lines in too many different texts of one host."""
    texts = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    return (texts.filter(F.col("texts") > MOST_TEXTS).join(hosts.withColumnRenamed("host", "of"), F.expr("host <=> of"))
            .filter(F.col("texts") > MOST_SHARE * F.col("documents")).select("host", "line"))


def judge_documents(docs: DataFrame, host: str) -> DataFrame:
    """``row`` (all columns but ``text``), the numbers of each text and whether it is ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one) and ``n_repeat_words`` (words in repeated runs) describe the
    text; ``base_failed`` marks short and repetitive ones. ``common_lines`` has
    the hashes of lines found in too many texts of the column ``host``, and
    ``common_words`` counts their words. Lines are compared in lower case and
    with single spaces. Copies of a whole text count once, and each row is
    judged, repeated ones too. NULL reads as an empty text; documents without a
    host share one.
    """
    measured = _measure(docs, host)
    lines = measured.select("doc", "host", "text_hash", F.inline("lines.hashed"))
    common = _common_lines(lines, measured.groupBy("host").agg(F.count("*").alias("documents")))
    dealt = common.select(F.col("host").alias("at"), F.col("line").alias("known"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = (lines.join(dealt, F.expr(f"line = known AND host <=> at AND pmod(hash(doc), {SALTS}) = salt"))
             .groupBy(F.col("doc").alias("of")).agg(F.sum("words").alias("common_words"), F.collect_set("line").alias("common_lines")))
    few = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("common_words")
    return (measured.join(found, F.col("doc") == F.col("of"), "left")
            .select("row", "counted.n_words", "word_chars", "n_symbols", "lines.n_dup_lines", "counted.n_repeat_words",
                    F.coalesce("common_words", F.lit(0).cast("long")).alias("common_words"),
                    F.coalesce("common_lines", F.array().cast("array<long>")).alias("common_lines"))
            .withColumn("base_failed", few)
            .withColumn("kept", ~few & (left >= LEAST_LEFT * F.col("n_words"))))


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbers of every document and whether the rules keep it; its source is the host."""
    judged = judge_documents(read_texts(spark, source_dir, "documents"), "source")
    return judged.select("row.doc_id", F.expr("* EXCEPT (row, common_lines)"))

"""Finding and removing secrets in texts.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Besides, every long string near a word that speaks of
credentials is judged by its novelty: the bytes by which a string lengthens the compressed
text around it, with a compressor that already knows the words of many
texts of the corpus. Words and identifiers add few bytes, random strings almost all of
theirs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.spans import replace_spans
from tierlake.llm.tables import map_texts, read_texts
from tierlake.llm.words import text_blocks

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")
# The texts are searched in lower case for this one, which leaves all positions as they are.
_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_LONG = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
#: A long string is looked at if one of these stands at most NEAR bytes before or after it.
SENSITIVE = (b"password", b"passwd", b"passphrase", b"pwd", b"secret", b"token", b"credential", b"bearer", b"private", b"auth",
             b"apikey", b" key", b"_key", b"-key")
NEAR = 100
AROUND = 512
#: Share of its own length that a string must add to the compressed text.
NOVELTY = 0.7
_WORD = re.compile(rb"\w{5,}")
#: The compressor knows words that stand in texts of at least so many of 64 groups. Copies of a text are in one group.
WIDESPREAD = 16
#: Bytes that the compressor can look back; the most widespread words come first.
REACH_BYTES = 1 << 20


def _novel(text: bytes, start: int, end: int, compressor: zstandard.ZstdCompressor) -> bool:
    before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
    added = len(compressor.compress(before + after + text[start:end])) - len(compressor.compress(before + after))
    return added >= NOVELTY * (end - start)


def find_in_text(text: bytes, compressor: zstandard.ZstdCompressor) -> list[tuple[int, int, int]]:
    """Start, kind number and end (bytes) of the secrets of one text, in order."""
    found = []
    if b"=" in text or b":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text.lower()) if m.end(2) - m.start(2) >= 8]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in SENSITIVE):
        for m in _LONG.finditer(text):
            start, end = m.span()
            around = lower[max(0, start - NEAR):end + NEAR]
            if any(word in around for word in SENSITIVE) and _novel(text, start, end, compressor):
                found.append((start, 3, end))
    return sorted(found)


def common_words(docs: DataFrame) -> bytes:
    """Words and identifiers that stand in many different texts of ``docs``, the most widespread ones first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                groups: dict[bytes, int] = {}
                for i in range(len(block.offsets) - 1):
                    text = block.row(i)
                    group = 1 << zlib.crc32(text) % 64
                    for word in set(_WORD.findall(text)):
                        groups[word] = groups.get(word, 0) | group
                yield pa.RecordBatch.from_arrays([pa.array(groups.keys(), pa.binary()),
                                                  pa.array(np.array([*groups.values()], np.uint64).view(np.int64))], ["word", "groups"])

    spread = F.bit_count(F.bit_or("groups"))
    found = (docs.select(F.col("text").cast("string")).mapInArrow(work, "word binary, groups long").groupBy("word")
             .agg(spread.alias("spread")).filter(F.col("spread") >= WIDESPREAD)
             .orderBy(F.desc("spread"), "word").limit(REACH_BYTES // 6).collect())  # a word takes six bytes at least
    return b" ".join(bytes(r.word) for r in found)[:REACH_BYTES]


def find_secrets(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """``row`` (all other columns), ``text`` if it is kept, and ``spans`` of every row of ``docs``.

    A span has ``kind``, ``start`` and ``end`` in code points, and spans are
    ordered by start, then kind. Within a kind they never overlap. NULL and
    empty texts have none.
    """
    known = common_words(docs)

    def work(column: pa.Array) -> list[pa.Array]:
        words = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False)
        spans = []
        for block in text_blocks(column):
            for i in range(len(block.offsets) - 1):
                text = block.row(i)
                point = lambda at, text=text: len(text[:at].decode())
                spans.append([{"kind": KINDS[kind], "start": point(a), "end": point(b)}
                              for a, kind, b in find_in_text(text, compressor)])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(spans, pa.list_(kind))]

    return map_texts(docs, work, "spans array<struct<kind:string,start:long,end:long>>", keep_text)


def redact_secrets(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; columns, their order and all rows stay."""
    found = find_secrets(docs, keep_text=True)
    clean = F.when(F.size("spans") > 0, replace_spans("text", "spans", mark)).otherwise(F.col("text"))
    return found.select(*[clean.alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def secrets_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = find_secrets(read_texts(spark, source_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("row.doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))

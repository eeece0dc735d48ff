"""SimHash fingerprints of texts, and a search for all fingerprints nearby.

Each run of five words votes with its weight on every bit of the fingerprint:
for 1 where the bit of its hash is set, against it otherwise. The sign of the
sum is the bit, so texts that share most runs agree in most bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.grid import meet
from tierlake.llm.tables import keep, map_texts
from tierlake.llm.words import SPACED, find_words, mix, shingles, text_blocks

WORDS = 4  # 64-bit words of a fingerprint
BITS = 64 * WORDS
#: Fingerprints in one row of the search, and queries and candidates that are compared at once; they bound its memory.
RUN = 16_384
ASKED_AT_ONCE = 256
CANDIDATES_AT_ONCE = 1_000_000
_SIGNS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1)


def simhash(terms: np.ndarray) -> np.ndarray:
    """The fingerprint (32 bytes) of some term hashes; a term that stands n times weighs 1 + ln n."""
    terms, counts = np.unique(terms, return_counts=True)
    spread = np.stack([mix(terms + np.uint64(word)) for word in range(WORDS)], axis=1).view(np.uint8)
    places = spread.reshape(-1, BITS // 8) + np.arange(BITS // 8) * 256
    weights = np.repeat(1 + np.log(counts), BITS // 8)
    return np.packbits(np.bincount(places.ravel(), weights, 32 * BITS).reshape(-1, 256) @ _SIGNS > 0)


def fingerprints(docs: DataFrame, shingle_words: int = 5, keep_text: bool = False) -> DataFrame:
    """``row`` (all other columns), ``text`` if it is kept, and ``fingerprint``, 256 bits as four longs.

    Words are parted by ASCII white space, A-Z are lower-cased; a text with
    fewer words is one term. Texts without words, also NULL, get all zeros.
    """
    def work(texts: pa.Array) -> list[pa.Array]:
        found = [np.zeros(0, np.uint8)]
        for block in text_blocks(texts):
            words = find_words(block, SPACED)
            found += [simhash(shingles(words.of_row(i), shingle_words)) for i in range(len(block.offsets) - 1)]
        edges = np.arange(len(texts) + 1, dtype=np.int32) * WORDS
        return [pa.ListArray.from_arrays(edges, pa.array(np.concatenate(found).view(np.int64)))]

    return map_texts(docs, work, "fingerprint array<long>", keep_text)


def bits_apart(a: str, b: str) -> F.Column:
    """Hamming distance of two fingerprints."""
    return F.expr(" + ".join(f"bit_count({a}[{k}] ^ {b}[{k}])" for k in range(WORDS)))


def likeness(a: str, b: str) -> F.Column:
    """Share of equal bits, scaled so that unrelated texts get about 0 and equal ones 1."""
    return F.greatest(F.lit(0.0), 1 - 2 * bits_apart(a, b) / BITS)


def as_text(fingerprint: str) -> F.Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(fingerprint)[k]), 16, "0") for k in range(WORDS)]))


def _packed(prints: DataFrame, name: str) -> DataFrame:
    """The distinct fingerprints in runs of at most RUN, each run one row of the column ``name``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            held = np.concatenate([held, batch.column(0).flatten().to_numpy(zero_copy_only=False)])
            while len(held) >= WORDS * RUN:
                yield pa.RecordBatch.from_arrays([pa.array([held[:WORDS * RUN]])], [name])
                held = held[WORDS * RUN:]
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held])], [name])

    return keep(prints.select("fingerprint").distinct().mapInArrow(work, f"{name} array<long>"), name)


def _parts(prints: np.ndarray, blocks: int) -> np.ndarray:
    """The ``blocks`` parts of each fingerprint (columns), cut from its words."""
    width = np.uint64(BITS // blocks)
    shifts = np.arange(0, 64, BITS // blocks, dtype=np.uint64)
    return ((prints[:, :, None] >> shifts) & (~np.uint64(0) >> (np.uint64(64) - width))).reshape(len(prints), blocks)


def nearby(asked: np.ndarray, stored: np.ndarray, radius: int, blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    """For runs of ``asked``: the first row, and which ``stored`` fingerprints (columns) are near which row, but not equal."""
    masks = np.concatenate([[0], 1 << np.arange(BITS // blocks, dtype=np.uint64) if radius >= blocks else []]).astype(np.uint64)
    parts = _parts(stored, blocks)
    order = np.argsort(parts, axis=0)
    tables = np.take_along_axis(parts, order, axis=0)
    for first in range(0, len(asked), ASKED_AT_ONCE):
        some = asked[first:first + ASKED_AT_ONCE]
        near = np.zeros((len(some), len(stored)), bool)
        for k, keys in enumerate(_parts(some, blocks).T):
            keys = (keys[:, None] ^ masks).ravel()
            low = np.searchsorted(tables[:, k], keys)
            ends = np.cumsum(np.searchsorted(tables[:, k], keys, "right") - low)
            for at in range(0, int(ends[-1]), CANDIDATES_AT_ONCE):
                places = np.arange(at, min(at + CANDIDATES_AT_ONCE, ends[-1]))
                key = np.searchsorted(ends, places, "right")
                match = order[low[key] + places - np.where(key, ends[key - 1], 0), k]
                apart = np.bitwise_count(some[key // len(masks)] ^ stored[match]).sum(axis=1)
                fits = (apart > 0) & (apart <= radius)
                near[key[fits] // len(masks), match[fits]] = True
        yield first, near


def _search(queries: DataFrame, stored: DataFrame, radius: int, blocks: int, schema: str,
            report: Callable[[np.ndarray, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    if BITS % blocks or 64 % (BITS // blocks) or not 0 <= radius < 2 * blocks:
        raise ValueError("blocks must divide each 64-bit word evenly and be more than half the radius")
    names = [field.split()[0] for field in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                prints, asked = (np.asarray(batch.column(n)[i].values).view(np.uint64).reshape(-1, WORDS) for n in ("stored", "asked"))
                for first, near in nearby(asked, prints, radius, blocks):
                    yield pa.RecordBatch.from_arrays(report(asked[first:first + len(near)], prints, near), names)

    # The runs are copied to several tasks after their size is known, so they are never broadcast.
    return meet(_packed(stored, "stored").hint("merge"), _packed(queries, "asked")).select("stored", "asked").mapInArrow(work, schema)


def _column(prints: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(prints) + 1, dtype=np.int32) * WORDS, pa.array(prints.view(np.int64).ravel()))


def fingerprints_nearby(queries: DataFrame, stored: DataFrame, radius: int = 31, blocks: int = 16) -> DataFrame:
    """``query``, ``match``: all pairs of different fingerprints at most ``radius`` bits apart.

    Both inputs have a column ``fingerprint``. A fingerprint is cut into
    ``blocks`` parts. With fewer changed bits than blocks one part is equal, and
    with fewer than twice as many one part differs in a single bit at most. So
    each run of stored fingerprints is sorted by every part, and each query looks
    up its own parts and, for a larger radius, those one bit away. A match
    found in several parts is reported once. Copies share a fingerprint and
    count once. One changed word moves the fingerprint of a text of 500 words by
    about 5 to 20 bits, so a smaller radius would miss edited copies.

    Every run of queries meets every run of stored fingerprints, 32 bytes each.
    Where many are near one another, :func:`count_nearby` makes fewer rows.
    """
    def report(asked: np.ndarray, prints: np.ndarray, near: np.ndarray) -> list[pa.Array]:
        one, other = np.nonzero(near)
        return [_column(asked[one]), _column(prints[other])]

    return _search(queries, stored, radius, blocks, "query array<long>, match array<long>", report)


def count_nearby(queries: DataFrame, stored: DataFrame, radius: int = 31, blocks: int = 16) -> DataFrame:
    """``fingerprint`` and ``n_near``: for each distinct query, the matches of :func:`fingerprints_nearby`.

    The matches are counted where they are found; queries without any are left out.
    """
    def report(asked: np.ndarray, prints: np.ndarray, near: np.ndarray) -> list[pa.Array]:
        counts = np.count_nonzero(near, axis=1)
        return [_column(asked[counts > 0]), pa.array(counts[counts > 0])]

    found = _search(queries, stored, radius, blocks, "fingerprint array<long>, n long", report)
    return found.groupBy("fingerprint").agg(F.sum("n").alias("n_near"))

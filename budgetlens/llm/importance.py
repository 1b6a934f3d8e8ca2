"""Draw documents that resemble a target text: importance resampling by hashed word runs.

A document's weight is the mean gain of its features, the runs of one or more of its words.
A feature's gain tells how much more common its bucket is in the target than in the documents.
Random noise on the weights makes the highest scores a weighted draw without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.texts import byte_texts, slices
from budgetlens.operators.ordering import ranked_within
from budgetlens.session import cut_lineage

SLICE = 1 << 20  # bytes of text whose features are held at once
BLOCK = 64  # bytes of a span that the table covers
# Letters and digits stay, A-Z are lower-cased, other ASCII characters part words; all non-ASCII bytes stay.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def contributions() -> np.ndarray:
    """What a byte adds to a CRC-32 by its distance from the end, as ``BLOCK`` rows of 256."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    rows = [table]
    while len(rows) < BLOCK:
        rows.append(rows[-1] >> 8 ^ table[rows[-1] & 0xFF])
    return np.array(rows)


TABLE = contributions()
OF_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def crc_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every span ``data[start:end]``; spans are not empty and may overlap.

    All bytes' contributions are looked up at once and joined span by span with exclusive or.
    Spans over ``BLOCK`` bytes are cut into whole blocks behind a first, shorter one; each
    block's value is joined to what the blocks before it amount to at its distance.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-(ends - starts) // BLOCK)
    first = np.cumsum(blocks) - blocks
    number = np.arange(int(blocks.sum())) - np.repeat(first, blocks)
    until = np.repeat(ends - (blocks - 1) * BLOCK, blocks) + number * BLOCK
    sizes = np.where(number, BLOCK, until - np.repeat(starts, blocks))
    at = np.cumsum(sizes) - sizes
    distance = np.repeat(at + sizes - 1, sizes) - np.arange(int(sizes.sum()))
    byte = data[np.repeat(until - 1, sizes) - distance]
    value = np.bitwise_xor.reduceat(TABLE.ravel()[distance * 256 + byte], at) ^ OF_LENGTH[sizes]
    found = value[first]
    for step in range(1, int(blocks.max())):
        long = np.flatnonzero(blocks > step)
        moved = found[long]
        found[long] = value[first[long] + step]
        for byte in range(4):
            found[long] ^= TABLE[BLOCK - 1 - byte][moved >> np.uint32(8 * byte) & np.uint32(0xFF)]
    return found


def features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text each belongs to, and words per text."""
    words = [text.translate(TO_WORDS).split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b" ".join(word for own in words for word in own) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)[:int(counts.sum())]
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
    owner = np.repeat(np.arange(len(texts)), counts)
    found, owners = [], []
    for size in range(1, longest + 1):
        inside = np.flatnonzero(owner[size - 1:] == owner[:len(owner) - size + 1])
        found.append(crc_of_spans(data, starts[inside], ends[inside + size - 1]) % np.uint32(buckets))
        owners.append(owner[inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), counts


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; the driver gets ``buckets`` numbers at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in slices(byte_texts(batch.column("text")), SLICE):
                total += np.bincount(features(texts, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        total[bucket] = n
    return total


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_raw + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; a text without words has weight 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(byte_texts(batch.column("text")), SLICE):
                found, owner, words = features(texts, longest, len(gains))
                count = np.bincount(owner, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, owner, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(words), pa.array(count),
                     pa.array(total // np.maximum(count, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs (doc_id, text)``.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn to resemble
    the texts of ``target``: those of the highest scores get ranks from 1, ties go to the smaller
    ``doc_id``, and all others have a null rank.  Null texts have no words.  Rows without an id
    share their noise and come before others of their score; repeated rows each take a rank.
    Empty tables on either side are fine; other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = scored.withColumns({"_fit": F.col("n_words") >= least_words, "_order": F.struct(-F.col("score"), "doc_id")})
    placed = ranked_within(cut_lineage(scored, "scored"), "_fit", "_order", "_place", kind="long")
    drawn = placed.agg(F.floor(F.count_if("_fit") * percent / 100).alias("_drawn"))  # one row
    rank = F.when(F.col("_fit") & (F.col("_place") <= F.col("_drawn")), F.col("_place"))
    return placed.crossJoin(F.broadcast(drawn)).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

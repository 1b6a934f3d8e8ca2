"""Text quality classifier: logistic regression on hashed word n-grams, trained by FTRL.

Words and word pairs of a text are hashed to ``SLOTS`` weights; the score is the sparse dot
product of their shares of the text with the weights.  All hashing is done on whole batches
of bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.texts import byte_texts, slices

SLOTS = 1 << 18
SAMPLE = 8192  # labelled documents that a model is fitted on, at most
_PRIME = np.uint64(0x100000001B3)  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_SHIFT = np.uint64(64 - 18)
# Kinds of bytes: 0 white space, 1 letters and digits (and all non-ASCII), 2 other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[[*b" \t\n\r\x0b\x0c\x00"]] = 0


def ngram_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and word pairs of the texts, and the text each belongs to.

    A word is a run of letters and digits or a run of other signs.  A word that repeats the
    one before it makes the same pair whatever the word is, so that the model can learn from
    endless repetition.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    kind = _KIND[data]
    turns = np.flatnonzero(np.diff(kind, prepend=0)).tolist()
    turns = np.array([*turns, len(data)], np.int64)
    starts, ends = turns[:-1], turns[1:]
    words = kind[starts] > 0
    starts, ends = starts[words], ends[words]
    # Prefix sums give every word's polynomial hash; the inverse power moves it to position 0.
    powers = np.cumprod(np.full(len(data), _PRIME), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(data), _INVERSE), dtype=np.uint64)
    word = (sums[ends] - sums[starts]) * back[starts] * _MIX
    word ^= word >> np.uint64(29)
    borders = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    owner = np.searchsorted(borders, starts, side="right")
    same_text = owner[1:] == owner[:-1]
    pair = np.where(word[1:] == word[:-1], np.uint64(1), word[:-1] * _PRIME + word[1:])[same_text]
    slots = (np.concatenate([word, pair]) * _MIX >> _SHIFT).astype(np.int64)
    return slots, np.concatenate([owner, owner[1:][same_text]])


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 6, alpha: float = 1.0,
          beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights (the last is the bias) after ``passes`` of follow-the-regularised-leader updates.

    ``texts`` holds each text's distinct slots and their values.
    """
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for (at, x), label in zip(texts, labels):
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    return weights(np.arange(SLOTS + 1))


def values_of(shares: np.ndarray) -> np.ndarray:
    """Feature values: square roots of the n-grams' shares, so every text has length one."""
    return np.sqrt(shares)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Fit a model on rows ``text, label`` (0 or 1); rows without a label are left out.

    At most about ``sample`` rows are used, chosen by a hash of the text.  They are hashed
    where they lie; one task fits the model and returns only its weights.
    """
    labelled = labelled.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                               F.col("label").cast("double")).where("label is not null")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(byte_texts(batch.column("text"))):
                slots, owner = ngram_slots(texts)
                keys, counts = np.unique(owner * SLOTS + slots, return_counts=True)
                cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * SLOTS)
                each = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array((keys % SLOTS).astype(np.int32)))
                count = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(counts.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(texts)), each, count],
                                                 names=["label", "slots", "counts"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            labels.extend(batch.column("label").to_pylist())
            for slots, counts in zip(batch.column("slots"), batch.column("counts")):
                at, n = slots.values.to_numpy(), counts.values.to_numpy()
                texts.append((np.append(at, SLOTS), np.append(values_of(n / max(1, n.sum())), 1.0)))
        order = np.random.default_rng(1).permutation(len(labels))
        weights = train([texts[i] for i in order], np.array(labels)[order])
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["slot", "weight"])

    hashed = labelled.mapInArrow(features, "label double, slots array<int>, counts array<int>")
    found = (hashed.repartition(1).sortWithinPartitions(F.xxhash64("slots"), "label")
             .mapInArrow(learn, "slot long, weight double").toPandas())
    weights = np.zeros(SLOTS + 1)
    weights[found["slot"]] = found["weight"]
    return weights


def sampled_labels(labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` rows of ``labels (doc_id, ...)``, chosen by a hash; all if there are fewer."""
    share = sample / max(1, labels.count())
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20)))


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add ``name``, the probability of label 1, to every row of ``docs``; only ``text`` is read.

    Empty and null texts get the score of the bias alone.  A column of that name is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for _, texts in slices(byte_texts(batch.column("text")), 1 << 20):
                slots, owner = ngram_slots(texts)
                # sum over distinct n-grams of weight * sqrt(share)
                keys, counts = np.unique(owner * SLOTS + slots, return_counts=True)
                owner = keys // SLOTS
                total = np.maximum(1, np.bincount(owner, counts, minlength=len(texts)))
                dots = np.bincount(owner, weights[keys % SLOTS] * values_of(counts / total[owner]), minlength=len(texts))
                scores.append(1 / (1 + np.exp(-np.clip(dots + weights[SLOTS], -35, 35))))
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    docs = docs.drop(name)
    return docs.mapInArrow(run, f"{docs.schema.simpleString()[7:-1]},{name}:double")

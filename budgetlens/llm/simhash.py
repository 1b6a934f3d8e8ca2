"""Near-duplicate documents by SimHash: fingerprints, links by pigeonhole blocks, components."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from budgetlens.llm.texts import byte_texts, slices
from budgetlens.session import cut_lineage

BITS = 64


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words`` words, joined by single spaces.

    Only A-Z is lower-cased.  A shorter text is one shingle; one without words has none.
    """
    found = text.lower().split()
    if not found:
        return []
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = min(words, len(found))
    return [xxh64_intdigest(joined[a:b], 42)
            for a, b in zip(starts[:len(found) - words + 1].tolist(), ends[words - 1:].tolist())]


def fingerprints_of(texts: list[bytes], words: int) -> np.ndarray:
    """A 64-bit fingerprint per text: the bits set in over half of its shingle hashes."""
    hashes = [shingle_hashes(text, words) for text in texts]
    counts = np.fromiter(map(len, hashes), np.int64, len(hashes))
    prints = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return prints
    counts = counts[full]
    flat = np.concatenate([np.array(hashes[i], np.uint64) for i in full])
    # Eight one-byte counters add up in each 64-bit sum, so runs have 255 hashes at most.
    runs = -(-counts // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(int(runs.sum())) - np.repeat(first_run, runs)
    starts = np.repeat(np.cumsum(counts) - counts, runs) + 255 * within
    ones = np.uint64(0x0101010101010101)
    for bit in range(8):
        sums = np.add.reduceat((flat >> np.uint64(bit)) & ones, starts)
        votes = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first_run)
        for byte in range(8):
            set_here = votes[:, byte] * 2 > counts
            prints[full[set_here]] |= np.uint64(1 << (8 * byte + bit))
    return prints


def simhash(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row; null texts are empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(byte_texts(batch.column("text"))):
                prints = fingerprints_of(texts, words)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def block_masks(distance: int, spare: int = 2) -> list[int]:
    """Bit masks of which any two fingerprints within ``distance`` bits agree on one at least.

    The bits are cut into ``distance + spare`` blocks.  Differing bits touch at most
    ``distance`` of them, so ``spare`` whole blocks are equal; every choice of them is a mask.
    """
    edges = [BITS * i // (distance + spare) for i in range(distance + spare + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def star_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever pairs within ``distance`` connect, without listing all pairs.

    A breadth-first search compares each fingerprint it reaches with those not reached yet.
    In a dense group the first comparison reaches nearly all, and the search ends there.
    """
    left = np.sort(prints)
    members, centres = [], []
    while len(left) > 1:
        centre, left = left[0], left[1:]
        reached = [centre]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= distance
            if near.any():
                members.append(left[near])
                centres.append(np.full(int(near.sum()), centre))
                reached.extend(left[near])
                left = left[~near]
    none = prints[:0]
    return np.concatenate([none, *members]), np.concatenate([none, *centres])


def links(prints: DataFrame, distance: int, crowd: int = 20_000) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints whose components are those of all close pairs.

    Fingerprints meet where they agree on a mask of ``block_masks``, and the Hamming distance
    is verified there.  A meeting of more than ``crowd`` is split into sections and every two
    sections meet, so no task holds more than two sections and no pair is lost.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m if m < 1 << 63 else m - (1 << 64)).cast("long").alias("m"))
                      for i, m in enumerate(block_masks(distance))])
    met = (prints.select("fingerprint", F.explode(masks).alias("mask"))
           .select("fingerprint", F.col("mask.i").alias("i"), F.col("fingerprint").bitwiseAND(F.col("mask.m")).alias("block")))
    sizes = met.groupBy("i", "block").agg(F.count("*").alias("n")).where("n > 1")
    sections = F.ceil(F.col("n") / F.lit(crowd)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("sections")).cast("int")
    other = F.sequence(F.lit(0), F.col("sections") - 1)
    met = (met.join(sizes.withColumn("sections", sections), ["i", "block"]).withColumn("own", own)
           .select("fingerprint", "i", "block", "own", F.explode(other).alias("other"))
           .select("fingerprint", "i", "block", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by meeting; a meeting may go on in the next batch."""
        keys, rest = ["i", "block", "low", "high"], None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            changes = np.flatnonzero((batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)) + 1
            last = int(changes[-1]) if len(changes) else 0
            rest = batch.iloc[last:]
            if last:
                yield found(batch["fingerprint"].to_numpy(np.int64)[:last], changes[:-1])
        if rest is not None:
            yield found(rest["fingerprint"].to_numpy(np.int64), [])

    def found(values: np.ndarray, borders) -> pd.DataFrame:
        values = values.view(np.uint64)
        pairs = [star_links(group, distance) for group in np.split(values, borders) if len(group) > 1]
        a, b = (np.concatenate([values[:0], *side]) for side in (zip(*pairs) if pairs else ((), ())))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (met.repartition("i", "block", "low", "high").sortWithinPartitions("i", "block", "low", "high")
            .mapInPandas(verify, "a long, b long").distinct())


def connect(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)``: nodes of a component share the root.

    Alternates between linking larger neighbours and linking smaller ones to a node's smallest
    neighbour, until every component is a star.  Rounds grow with the logarithm of a
    component's size; each round's links are written to the shared folder.
    """
    edges = cut_lineage(edges.where("a <> b"), "links")
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct())
        edges = cut_lineage(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        before = now


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints of at most ``distance`` differing bits link their documents, and
    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts without words have
    fingerprint zero and link like all others.  Repeated rows each give a row; rows without
    ``doc_id`` link nothing and get none, and an empty table gives no rows.
    """
    prints = cut_lineage(simhash(docs, words), "fingerprints")
    # Each fingerprint goes by its smallest doc_id, so a component's root is its component_id.
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    edges = links(distinct, distance)
    for side in ("a", "b"):
        edges = edges.join(distinct.withColumnRenamed("fingerprint", side), side).drop(side).withColumnRenamed("node", side)
    by_print = distinct.join(connect(edges), "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    found = prints.join(by_print, "fingerprint", "left")
    return found.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of each near-duplicate group.

    A repeated ``doc_id`` stays once.  Rows without one cannot be told apart and all stay.
    """
    kept = (near_duplicates(docs.where("doc_id is not null"), words, distance)
            .where("doc_id = component_id").select("doc_id").distinct())
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.union(docs.where("doc_id is null"))

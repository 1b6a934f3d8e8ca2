"""Approximate nearest neighbours by several shifted Hilbert orderings of projected vectors.

Vectors that are close stay close in most orderings.  Each ordering is cut into ranges;
a query is compared with its own range and the neighbouring ones, and the best of all
orderings are merged and ranked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetlens.session import cut_lineage

AXES, DEPTH = 8, 8  # projected dimensions and bits of each: keys of 64 bits


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Position of every row of ``cells`` (``AXES`` numbers of ``DEPTH`` bits) on the Hilbert curve.

    After J. Skilling, Programming the Hilbert curve (2004).
    """
    x = [column.astype(np.uint32) for column in cells.T]
    for level in range(DEPTH - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for i in range(AXES):
            high = (x[i] >> np.uint32(level)) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below).astype(np.uint32)
            x[0] = x[0] ^ np.where(high, below, swap)
            x[i] = x[i] ^ swap if i else x[i]
    for i in range(1, AXES):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(DEPTH - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(level)) & 1 == 1, np.uint32((1 << level) - 1), np.uint32(0))
    keys = np.zeros(len(cells), np.uint64)
    for bit in range(DEPTH - 1, -1, -1):
        for column in x:
            keys = keys << np.uint64(1) | ((column ^ turn) >> np.uint32(bit) & 1).astype(np.uint64)
    return keys


@dataclass
class Orderings:
    """Projections, shifts and range borders of all orderings, fitted on a sample."""

    projections: np.ndarray  # orderings x dimensions x AXES
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray
    borders: np.ndarray | None = None  # orderings x (ranges - 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Keys of unit vectors, one row per ordering."""
        out = []
        for projection, centre, spread, shift in zip(self.projections, self.centres, self.spreads, self.shifts):
            even = 1 / (1 + np.exp(-1.7 * (vectors @ projection - centre) / spread))
            out.append(hilbert_keys(((even + shift) / 2 * ((1 << DEPTH) - 1)).astype(np.uint32)))
        return np.array(out).reshape(len(self.projections), len(vectors))


def fit_orderings(sample: np.ndarray, orderings: int, ranges: int, seed: int = 5) -> Orderings:
    """Random projections scaled to the sample, and borders that cut it into equal ranges."""
    random = np.random.default_rng(seed)
    size = sample.shape[1]
    projections = random.normal(size=(orderings, size, AXES)) / np.sqrt(size)
    projected = sample @ projections
    fitted = Orderings(projections, projected.mean(axis=1), projected.std(axis=1) + 1e-9, random.random((orderings, AXES)))
    keys = np.sort(fitted.keys(sample), axis=1)
    fitted.borders = keys[:, [len(sample) * i // ranges for i in range(1, ranges)]]
    return fitted


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def usable(column: str) -> Column:
    """True for vectors that are not null, not zero, and have only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, orderings: int = 12, reach: float = 0.05,
            per_range: int = 8192, sample: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows found for every query row.

    ``vectors`` has ``vec_id`` and ``embedding`` (all of one length); every usable row is a
    candidate for all queries but itself.  The score is the cosine in double precision; ties
    go to the smaller ``vec_id``.  A query sees the share ``reach`` of an ordering on either
    side at least.  Embeddings without clear neighbourhoods need a wide reach and many
    orderings; the defaults find over 0.95 of the true neighbours there.

    Only the projections and borders are fitted on a sample (of about ``sample`` distinct vectors).
    Equal vectors are compared once, so a very common vector fills no range: of its ids the
    ``k + 1`` smallest are kept, and no others can be among anybody's nearest.  Rows without
    ``vec_id`` take no part, and a table without usable rows gives none.
    """
    schema = "ordering int, part int, vector_key long, asks boolean, vector array<double>"
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable("embedding"))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
            .withColumn("vector_key", F.xxhash64("vector")))
    distinct = rows.groupBy("vector_key").agg(F.max("asks").alias("asks"), F.any_value("vector").alias("vector"))
    distinct = cut_lineage(distinct, "vectors")
    total = distinct.count()
    ranges = max(1, min(20, total // 64), -(-total // per_range))
    near = max(1, int(np.ceil(reach * ranges)))
    share = min(1.0, sample / max(1, total))
    fitted_on = distinct.where(F.pmod("vector_key", F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("vector").toPandas()["vector"]
    if not len(fitted_on):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = fit_orderings(unit(np.stack(fitted_on)), orderings, ranges)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            keys = fitted.keys(unit(np.stack(batch["vector"])))
            for ordering, own in enumerate(keys):
                part = np.searchsorted(fitted.borders[ordering], own, side="right")
                yield batch.assign(ordering=ordering, part=part, asks=False)
                asking = batch["asks"].to_numpy()
                middle = np.clip(part[asking], near, max(near, ranges - 1 - near))
                for step in range(-near, near + 1):
                    yield batch[asking].assign(ordering=ordering, part=middle + step)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query": [], "found": [], "score": []})
        keys, queries, candidates = rows["vector_key"].to_numpy(), np.stack(rows["vector"][asks]), np.stack(rows["vector"][~asks])
        query_keys, keys = keys[asks], keys[~asks]
        best = min(k + 1, len(keys))
        targets, found = unit(candidates).T, []
        for first in range(0, len(queries), 512):
            closeness = unit(queries[first:first + 512]) @ targets
            found.append(np.argpartition(-closeness, best - 1, axis=1)[:, :best])
        at = np.concatenate(found)
        query = np.repeat(np.arange(len(queries)), best)
        a, b = queries[query], candidates[at.ravel()]
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        return pd.DataFrame({"query": query_keys[query], "found": keys[at.ravel()], "score": score})

    order = Window.partitionBy("vector_key").orderBy("vec_id")
    holders = (rows.select("vector_key", "vec_id").distinct().withColumn("n", F.row_number().over(order))
               .where(F.col("n") <= k + 1).select(F.col("vector_key").alias("found"), "vec_id"))
    columns = [field.split()[0] for field in schema.split(", ")]
    placed = distinct.mapInPandas(lambda batches: (b[columns] for b in place(batches)), schema)
    pairs = (placed.groupBy("ordering", "part").applyInPandas(compare, "query long, found long, score double")
             .groupBy("query", "found").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    closest = pairs.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    closest = closest.join(holders, "found").withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
    answers = (rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector_key").alias("query")).distinct()
               .join(closest.select("query", "vec_id", "score"), "query").where("vec_id <> query_id"))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

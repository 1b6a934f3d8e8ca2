"""Pack token pieces of documents into as few fixed-length training sequences as possible.

``token_pieces`` turns documents into pieces of at most ``capacity`` tokens, ``pack`` finds
a sequence and an offset for each piece by bulk best-fit matching, and ``sequences`` joins
the pieces' tokens into the finished sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from budgetlens.llm.encoder import encoder
from budgetlens.llm.texts import byte_texts, slices
from budgetlens.session import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, token_ids``.

    A document is its tokens and then ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents longer than ``capacity`` are cut, into full pieces and one shorter last
    piece.  ``token_ids`` holds little-endian unsigned 32-bit ids.  Repeated rows and null
    ids give pieces of their own; other columns of ``docs`` are not read.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for first, texts in slices(byte_texts(batch.column("text"))):
                ids, ends = encode(texts)
                ids = np.insert(ids, ends, end_id).astype("<u4", copy=False)
                ends = ends + np.arange(1, len(ends) + 1)
                lengths = np.diff(ends, prepend=0)
                cuts = -(-lengths // capacity)
                row = np.repeat(np.arange(len(texts)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * capacity
                length = np.minimum(lengths[row] - start, capacity)
                offsets = np.concatenate([[0], np.cumsum(length)]) * 4
                # Pieces follow one another without gaps, so they are runs of one buffer.
                for at in range(0, len(row), 2048):
                    part = slice(at, at + 2048)
                    span = offsets[at:at + 2049]
                    tokens = pa.Array.from_buffers(pa.binary(), len(span) - 1, [
                        None, pa.py_buffer((span - span[0]).astype(np.int32)), pa.py_buffer(ids[span[0] // 4:span[-1] // 4])])
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array(first + row[part])),
                        pa.array(piece[part].astype(np.int32)), pa.array(start[part]), pa.array(length[part]), tokens,
                    ], names=["doc_id", "piece", "start", "length", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def best_fit(classes: Iterable[tuple[int, int]], capacity: int) -> np.ndarray:
    """Places for classes of equally long pieces, given as length and count, longest first.

    A class looks up its successor among the gaps, the smallest gap that holds it; waiting pieces
    and sequences with that gap are matched rank by rank, the gaps shrink by the length, and the
    next match follows until nothing waits.  Where no gap is left, new sequences open.  Pieces and
    sequences are only counted here, so the work depends on ``capacity`` and not on their number.

    Returns one row per match: how many pieces it takes, the first one's sequence (each further
    piece goes to the next sequence), and the offset of all.
    """
    matches: list[tuple[int, int, int]] = []
    gaps: list[int] = []  # sorted, for the successor search
    having: dict[int, list[tuple[int, int]]] = {}  # runs of sequences by gap: first and count
    opened = 0

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in having:
                insort(gaps, gap)
                having[gap] = []
            having[gap].append((first, count))

    for length, waiting in classes:
        while waiting:
            found = bisect_left(gaps, length)
            if found == len(gaps):
                new = -(-waiting // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            gap = gaps[found]
            first, count = having[gap].pop()
            if not having[gap]:
                del having[gap], gaps[found]
            taken = min(count, waiting)
            add(gap, first + taken, count - taken)
            add(gap - length, first, taken)
            matches.append((taken, first, capacity - gap))
            waiting -= taken
    return np.array(matches, np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, lanes: int | None = None, capacity: int = 4096, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    All rows are sorted by length over the cluster, so a row's rank tells its class and its place
    in it.  ``best_fit`` matches the classes by their counts, and every task sweeps through its
    part of the ranks and reads off the places.  So the packing is that of all rows together,
    in however many ``lanes`` they are sorted (by default Spark decides), and no length or
    document can crowd one task.  Lengths must lie in 1..``capacity``.  Columns named
    ``sequence_id`` or ``offset`` are replaced, all others are kept.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # Sorting reads its input twice, so the pieces are stored first; row numbers part equal lengths.
    numbered = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    order = [F.desc(length), F.asc("_row")]
    ranges = numbered.repartitionByRange(*order) if lanes is None else numbered.repartitionByRange(lanes, *order)
    # Rows are now numbered in order, from a multiple of 2**33 in every range.
    ranked = cut_lineage(ranges.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), "ranked")
    # A length is counted once, and once more for every range that it reaches into.
    counts = ranked.groupBy(F.col(length).cast("long"), F.shiftright("_row", 33)).count().collect()
    classes, held = Counter(), Counter()
    for size, part, count in counts:
        classes[size] += count
        held[part] += count
    before = np.cumsum([0, *(held[part] for part in range(max(held, default=0)))])
    taken, sequence, offset = best_fit(sorted(classes.items(), reverse=True), capacity).T
    first = np.cumsum(taken) - taken

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("_row").to_numpy()
            rank = before[row >> 33] + (row & (1 << 33) - 1)
            match = np.searchsorted(first, rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[match] + rank - first[match]), pa.array(offset[match])],
                names=schema.names)

    return ranked.mapInArrow(sweep, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id, token_ids`` with the tokens of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))

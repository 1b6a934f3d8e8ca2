"""Encode and decode whole texts, encoding each chunk that documents share only once.

Texts are cut where a rolling hash of their last bytes hits a pattern, so equal passages
give equal chunks wherever they stand.  Texts without a shared chunk are encoded where they
are read.  The chunks of all others meet by digest, are encoded once, and return to their
texts, where the words cut apart at the joins are encoded anew.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from budgetlens.llm.encoder import TextEncoder, encoder
from budgetlens.llm.texts import byte_texts, slices

WINDOW = 48  # bytes the rolling hash looks at
SHORTEST = 256  # bytes between two cuts at least
MARKS = 1 << 26  # bits of the table of shared digests: 8 MB, whatever the input
SAME_TASK = 64  # occurrences of one chunk in a slice that go to one task
CROWDED = 512  # occurrences from which on a chunk is spread over SPREAD tasks
SPREAD = 64
_ROLL = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)

ROUTE = "text_key string, part int, digest binary, share int, body binary, head binary, ids binary, tail binary"


def cuts(text: bytes, average: int) -> list[int]:
    """Ends of the text's chunks; ``average`` is a power of two."""
    if len(text) <= SHORTEST:
        return [len(text)]
    total = np.cumsum(_ROLL[np.frombuffer(text, np.uint8)], dtype=np.uint32)
    total[WINDOW:] -= total[:-WINDOW].copy()
    hits = np.flatnonzero((total >> np.uint32(8)) & np.uint32(average - 1) == 0) + 1
    ends, at = [], 0
    while True:
        found = np.searchsorted(hits, at + SHORTEST)
        if found == len(hits) or hits[found] >= len(text):
            return [*ends, len(text)]
        at = int(hits[found])
        ends.append(at)


def chunks(text: bytes, average: int) -> tuple[list[bytes], list[bytes]]:
    """The text's chunks and their digests."""
    ends = cuts(text, average)
    parts = [text[a:b] for a, b in zip([0, *ends], ends)]
    return parts, [hashlib.blake2b(part, digest_size=16).digest() for part in parts]


def mark(digest: bytes) -> int:
    """The digest's place in the table of shared digests, from 1 on."""
    return 1 + int.from_bytes(digest[:8], "little") % MARKS


def marked(table: np.ndarray, digests: list[bytes]) -> np.ndarray:
    """Whether each digest's bit is set in a table of marks."""
    at = np.fromiter(map(mark, digests), np.int64, len(digests)) - 1
    return (table[at >> 3] >> (at & 7) & 1).astype(bool)


def shared_marks(docs: DataFrame, average: int) -> np.ndarray:
    """Two tables of marks: chunk digests that occur more than once in ``docs``, and more than ``CROWDED`` times.

    Digests are counted in Spark and folded into bitmaps there; what reaches the driver is at
    most twice the ``MARKS`` bits.  Digests that fall on one bit only send a few texts more through
    the exchange; no result depends on it.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(byte_texts(batch.column("text"))):
                found = Counter()
                for text in texts:
                    found.update(chunks(text, average)[1])
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()),
                                                  pa.array(map(mark, found), pa.int64())], names=["digest", "times", "mark"])

    repeated = (docs.select("text").mapInArrow(digests, "digest binary, times long, mark long")
                .groupBy("digest", "mark").agg(F.sum("times").alias("times")).where("times > 1"))
    bitmaps = (repeated.groupBy(F.bitmap_bucket_number("mark").alias("bucket"), (F.col("times") > CROWDED).cast("int").alias("crowded"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")).collect())
    tables = np.zeros((2, MARKS // 8), np.uint8)
    for bucket, crowded, bits in bitmaps:
        tables[crowded, (bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    tables[0] |= tables[1]
    return tables


def open_ends(chunk: bytes) -> tuple[bytes, bytes | None, bytes | None]:
    """What stands before the first blank, between the blanks, and after the last one."""
    first = re.search(rb"\s", chunk)
    if not first:
        return chunk, None, None
    last = max(chunk.rfind(blank) for blank in b" \t\n\r\x0b\x0c")
    return chunk[:first.start()], chunk[first.start():last], chunk[last + 1:]


def join_parts(texts: list[list[tuple]], encode: TextEncoder) -> list[np.ndarray]:
    """Ids of texts from their chunks' (head, ids, tail): words cut apart are put together and encoded."""
    words, runs = [], []
    for parts in texts:
        words.append(b"")
        runs.append([])
        for head, ids, tail in parts:
            words[-1] += head
            if ids is not None:
                runs[-1].append(np.frombuffer(ids, "<u4"))
                words.append(tail)
    joined, ends = encode.encode(words)
    between = iter(np.split(joined, ends[:-1]))
    return [np.concatenate([x for run in [*own, joined[:0]] for x in (next(between), run)]) for own in runs]


def encode_texts(docs: DataFrame, tokenizer: str, columns: str = "token_ids binary",
                 result: Callable[[np.ndarray, TextEncoder], tuple] = lambda ids, _: (ids.astype("<u4").tobytes(),),
                 average: int = 1024) -> DataFrame:
    """Add what ``result`` makes of each text's ids, as ``columns``, to every row of ``docs``.

    By default that is ``token_ids``, little-endian unsigned 32-bit.  Ids are those of
    ``Tokenizer.encode(text, add_special_tokens=False)``; a null text is empty.  Repeated
    texts are encoded once, and each of their rows gets the result.  Columns of ``docs`` with
    the names in ``columns`` are replaced.  Tokenizers that do not drop white space have no
    safe joins; with them every text is encoded where it is read.
    """
    added = StructType.fromDDL(columns)
    schema = StructType.fromDDL(f"{ROUTE}, {columns}")
    arrow = to_arrow_schema(schema)
    names = added.names
    marks = shared_marks(docs, average) if encoder(tokenizer).wordwise else None

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, arrow)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finished results of texts without shared chunks, and the chunks of the others."""
        encode = encoder(tokenizer)
        place = TaskContext.get().partitionId() % SPREAD
        for batch in batches:
            for _, texts in slices(byte_texts(batch.column("text"))):
                alone, rows, seen = [], [], Counter()
                for text in dict.fromkeys(texts):
                    parts, digests = chunks(text, average) if marks is not None else ([], [])
                    if marks is None or not marked(marks[0], digests).any():
                        alone.append(text)
                        continue
                    key = hashlib.md5(text).hexdigest()
                    for number, (part, digest, crowded) in enumerate(zip(parts, digests, marked(marks[1], digests))):
                        share, again = divmod(seen[digest], SAME_TASK)
                        seen[digest] += 1
                        rows.append({"text_key": key, "part": number, "digest": digest, "share": share * SPREAD + (place if crowded else 0),
                                     "body": None if again else part})
                ids, ends = encode.encode(alone)
                for text, own in zip(alone, np.split(ids, ends[:-1])):
                    rows.append({"text_key": hashlib.md5(text).hexdigest()} | dict(zip(names, result(own, encode))))
                yield batch_of(rows)

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by digest, one that carries the chunk first.  Of copies of a text one row per part goes on."""
        encode, digest, found, last = encoder(tokenizer), None, {}, None
        for batch in batches:
            rows, fresh = [], {}
            for row in batch.to_pylist():
                place = (row["digest"], row["text_key"], row["part"])
                if place == last:
                    continue
                last = place
                rows.append(row)
                if row["digest"] is not None and row["digest"] != digest:
                    digest = row["digest"]
                    fresh[digest] = open_ends(row["body"])
            ids, ends = encode.encode([inner or b"" for _, inner, _ in fresh.values()])
            for (key, (head, inner, tail)), own in zip(fresh.items(), np.split(ids, ends[:-1])):
                found[key] = {"head": head, "ids": None if inner is None else own.astype("<u4").tobytes(), "tail": tail}
            yield batch_of([row | found.get(row["digest"], {}) | {"body": None} for row in rows])
            found = {digest: found[digest]} if digest else {}  # it may go on in the next batch

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by text and part; copies of a text may have sent their parts more than once."""
        encode = encoder(tokenizer)
        rows = (row for batch in batches for row in batch.to_pylist())
        done, waiting = [], {}

        def joined() -> pa.RecordBatch:
            texts = join_parts(list(waiting.values()), encode)
            ready = [{"text_key": key} | dict(zip(names, result(ids, encode))) for key, ids in zip(waiting, texts)]
            return pa.RecordBatch.from_pylist(done + ready, short)

        for key, own in groupby(rows, lambda row: row["text_key"]):
            first = next(own)
            if first["digest"] is None:
                done.append({"text_key": key} | {name: first[name] for name in names})
            else:
                parts = {first["part"]: first} | {row["part"]: row for row in own}
                waiting[key] = [(p["head"], p["ids"], p["tail"]) for p in parts.values()]
            if len(done) + len(waiting) == 512:
                yield joined()
                done, waiting = [], {}
        yield joined()

    short = to_arrow_schema(StructType.fromDDL(f"text_key string, {columns}"))
    met = (docs.select(F.col("text").cast("string")).mapInArrow(route, schema)
           .repartition(F.coalesce("digest", F.col("text_key").cast("binary")), "share")
           .sortWithinPartitions("digest", F.isnull("body"), "text_key", "part").mapInArrow(encode_once, schema))
    results = (met.repartition("text_key").sortWithinPartitions("text_key", "part")
               .mapInArrow(assemble, f"text_key string, {columns}").withColumnRenamed("text_key", "_text_key"))
    key = F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))
    return docs.drop(*names).withColumn("_text_key", key).join(results, "_text_key", "left").drop("_text_key")

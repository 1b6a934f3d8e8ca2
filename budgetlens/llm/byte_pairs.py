"""Byte-level byte-pair encoding and decoding, by DuckDB queries within each partition.

A text is split into words.  The bytes of each distinct word are rows of tokens by position,
and a recursive query contracts them pair by pair; another query puts tokens back in order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.encoder import Memo
from budgetlens.llm.texts import byte_texts, slices

# The split pattern that the public byte-level rank files are made for, with every class in brackets.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
WORDS_AT_ONCE = 20_000
MEMORY = 128 << 20  # bytes that a process spends on remembered words
BEYOND_16_BITS = re.compile(b"[\xf0-\xf4]")  # first bytes of characters from U+10000 on

# Each round contracts the pair of the lowest rank in every word that has one, from the left.
# Where such pairs overlap, the first, third, ... of them are contracted: ``past`` is the last
# row before this one that starts no such pair.  Rows that were contracted away become null.
CONTRACT = """
WITH RECURSIVE tokens(word, position, token) USING KEY (word, position) AS (
  SELECT word, position, token FROM letters
  UNION ALL
  (WITH pairs AS (
     SELECT t.*, merged FROM (
       SELECT word, position, token, row_number() OVER w AS n, lead(token) OVER w AS following
       FROM tokens WHERE token IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY position)) t
     LEFT JOIN merges ON token = merges.first AND following = merges.second),
   lowest AS (SELECT word, min(merged) AS best FROM pairs GROUP BY word HAVING best IS NOT NULL)
   SELECT word, position, CASE WHEN merged = best AND (n - past) % 2 = 1 THEN merged
                               WHEN past < n - 1 AND (n - past) % 2 = 0 THEN NULL ELSE token END
   FROM (SELECT *, coalesce(max(CASE WHEN merged IS DISTINCT FROM best THEN n END) OVER (
           PARTITION BY word ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS past
         FROM pairs JOIN lowest USING (word)))
)
SELECT word, token FROM tokens WHERE token IS NOT NULL ORDER BY word, position"""

JOIN_TOKENS = """
SELECT run, string_agg(letters, '' ORDER BY position) AS decoded
FROM ids JOIN vocabulary USING (token) GROUP BY run ORDER BY run"""


def characters(kind: str) -> str:
    """The characters of a class such as ``\\p{L}`` as ranges for a bracket of ``re``.

    The encoding library is asked itself, because Unicode versions differ in these classes.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    library = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    found = np.frombuffer(bytes(library.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)
    runs = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@lru_cache(maxsize=2)
def word_patterns(pattern: str) -> tuple[re.Pattern, re.Pattern]:
    """The pattern for any text, and a faster one for texts without characters from U+10000 on."""
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(kind, characters(kind))
    short = re.sub(r"\\U000[1-9a-f]\w{4}-\\U\w{8}|\\U0010\w{4}-\\U\w{8}", "", pattern)
    return re.compile(pattern), re.compile(short)


class BytePairs:
    """Encodes and decodes by the ranks in a file of lines ``base64-token rank``."""

    def __init__(self, path: str, pattern: str = WORDS) -> None:
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.any_word, self.short_word = word_patterns(pattern)
        self.letters = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self.remembered = Memo(self._encode_words, MEMORY)
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        # A pair never ranks below its parts: else it would have been contracted before them.
        merges = [(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                  for i in range(1, len(token)) if max(self.ranks.get(token[:i], rank), self.ranks.get(token[i:], rank)) < rank]
        self._table("merges", first=[m[0] for m in merges], second=[m[1] for m in merges], merged=[m[2] for m in merges])
        # One character for each byte, since a token alone need not be valid text.
        self._table("vocabulary", token=self.ranks.values(), letters=[token.decode("latin-1") for token in self.ranks])

    def _table(self, name: str, **columns) -> None:
        self.database.register("given", pa.table({c: pa.array(v) for c, v in columns.items()}))
        self.database.execute(f"CREATE TABLE {name} AS FROM given")
        self.database.unregister("given")

    def _ask(self, query: str, **tables: dict) -> dict[str, np.ndarray]:
        for name, columns in tables.items():
            self.database.register(name, pa.table(columns))
        return self.database.sql(query).fetchnumpy()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and how many each has; a word that is a token is that token."""
        words = [word.encode() for word in words]
        whole = np.fromiter((self.ranks.get(word, -1) for word in words), np.int64, len(words))
        ids, owners = [whole[whole >= 0]], [np.flatnonzero(whole >= 0)]
        cut = np.flatnonzero(whole < 0)
        for at in range(0, len(cut), WORDS_AT_ONCE):
            own = cut[at:at + WORDS_AT_ONCE]
            sizes = np.array([len(words[i]) for i in own])
            data = np.frombuffer(b"".join(words[i] for i in own), np.uint8)
            found = self._ask(CONTRACT, letters={
                "word": np.repeat(own, sizes), "token": self.letters[data],
                "position": np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)})
            ids.append(found["token"])
            owners.append(found["word"])
        owner = np.concatenate(owners)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the end of each text in it."""
        words = [(self.any_word if BEYOND_16_BITS.search(text) else self.short_word).findall(text.decode()) for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        ids, sizes = self.remembered(chain.from_iterable(words), int(counts.sum()))
        return ids, np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of every run of ``ids``; the runs end at ``ends``."""
        run = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        found = self._ask(JOIN_TOKENS, ids={"run": run, "position": np.arange(len(ids)), "token": ids.astype(np.int64)})
        decoded = [b""] * len(ends)
        for at, letters in zip(found["run"].tolist(), found["decoded"]):
            decoded[at] = letters.encode("latin-1")
        return decoded


@lru_cache(maxsize=1)
def byte_pairs(path: str, pattern: str) -> BytePairs:
    """One encoder per process."""
    return BytePairs(path, pattern)


def recode(docs: DataFrame, ranks: str, pattern: str = WORDS) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` to every row of ``docs``: its text encoded, and the ids decoded.

    ``token_ids`` holds little-endian unsigned 32-bit ids, as the library gives them for ordinary
    text; ``decoded`` holds bytes.  A null text is empty.  Columns of these names are replaced, all
    others and repeated rows are kept, and an empty table gives an empty one.  Texts are worked on
    where they are read: nothing is shuffled, and memory depends on the longest text only.
    """
    docs = docs.drop("token_ids", "decoded").withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(ranks, pattern)
        for batch in batches:
            for first, texts in slices(byte_texts(batch.column("text"))):
                ids, ends = coder.encode(texts)
                own = [part.astype("<u4").tobytes() for part in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(texts)).columns, pa.array(own, pa.binary()),
                     pa.array(coder.decode(ids, ends), pa.binary())], names=[*batch.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(run, f"{docs.schema.simpleString()[7:-1]},token_ids:binary,decoded:binary")

"""Exact token ids of whole texts, with every distinct word encoded once per process.

A byte-pair tokenizer that drops white space encodes each word on its own, so a text's
ids are its words' ids in a row.  ``TextEncoder`` uses that for tokenizers of the kind
described by ``WORDWISE``; every other tokenizer file is handed whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, count as counter, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Normaliser and pre-tokenizer of the tokenizers that can be encoded word by word.
WORDWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
        {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# Words of these characters are lower-cased and split here; in them NFC changes nothing and
# every character lower-cases to one character.  Other words go through the library whole.
PLAIN = re.compile("[\n!-~À-ÖØ-öø-ÿ]*")
LETTERS = "a-zß-öø-ÿ"
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|\n|[^\\s{LETTERS}0-9]+")
END_OF_WORD = "</w>"
BREAK = 2**32 - 1
PER_KEY = 120  # bytes that a remembered key takes beside its own
MEMORY = 64 << 20  # bytes that a process spends on remembered words


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]`` joined in order."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(shift, sizes) + np.arange(int(sizes.sum()))]


def distinct_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words between white space, which of them each word of the texts is, and each text's last word.

    White space at either end of a text adds an empty word there.
    """
    words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
    coded = words.values.dictionary_encode()
    return (coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist(),
            coded.indices.to_numpy(), words.offsets.to_numpy()[1:])


class Memo:
    """Runs of ids by key: ``compute`` gets each new key once, all runs lie in one flat array.

    Keys are texts or bytes.  When keys and runs take about ``limit`` bytes, all are forgotten.
    """

    def __init__(self, compute: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int) -> None:
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.held = 0
        self.numbers: dict = defaultdict(counter().__next__)  # numbers keys in order of arrival
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def sizes_of(self, keys: Iterable, count: int) -> tuple[np.ndarray, np.ndarray]:
        """For each key its number and how many ids it has."""
        if self.held > self.limit:  # bounds memory; forgotten keys are computed again
            self._clear()
        at = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, count)
        if len(self.numbers) > len(self.sizes):
            fresh = list(islice(self.numbers, len(self.sizes), None))
            ids, sizes = self.compute(fresh)
            self.held += PER_KEY * len(fresh) + sum(map(len, fresh)) + 4 * len(ids)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
        return at, self.sizes[at]

    def __call__(self, keys: Iterable, count: int) -> tuple[np.ndarray, np.ndarray]:
        at, sizes = self.sizes_of(keys, count)
        return gather(self.ids, self.starts[at], sizes), sizes


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` of the file at ``path``."""

    def __init__(self, path: str, remembered: int = MEMORY) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = token
        self.wordwise = (all(config[part] == setting for part, setting in WORDWISE.items())
                         and config["model"].get("end_of_word_suffix") == END_OF_WORD
                         and not config["post_processor"] and self._ends_every_word(vocabulary)
                         and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"]
                                     for t in config["added_tokens"]))
        if self.wordwise:
            self._prepare(config, remembered)

    @staticmethod
    def _ends_every_word(vocabulary: dict[str, int]) -> bool:
        from tokenizers import pre_tokenizers

        return all(c + END_OF_WORD in vocabulary for c in pre_tokenizers.ByteLevel.alphabet())

    def _prepare(self, config: dict, remembered: int) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.added = [t["content"] for t in config["added_tokens"]]
        self.pieces = Tokenizer.from_str(json.dumps(config | {"normalizer": None, "added_tokens": []}))
        self.pieces.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = np.array([t.endswith(END_OF_WORD) for t in self.tokens])
        self.piece_ids = Memo(self._encode_pieces, remembered)
        self.word_ids = Memo(self._encode_words, remembered)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case pieces; the line break between words is the single id ``BREAK``."""
        real = [piece for piece in pieces if piece != "\n"]
        found = self.pieces.encode_batch_fast([" ".join(real[i:i + 200]) for i in range(0, len(real), 200)])
        ids = np.array(list(chain.from_iterable(e.ids for e in found)), np.uint32)
        sizes = np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)
        if len(real) < len(pieces):
            at = pieces.index("\n")
            ids, sizes = np.insert(ids, sizes[:at].sum(), BREAK), np.insert(sizes, at, 1)
        return ids, sizes

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without white space; the few words with unusual characters go to the library."""
        text = b"\n".join(words).decode()
        odd = set()
        if not PLAIN.fullmatch(text) or any(a in text for a in self.added):
            odd = {i for i, word in enumerate(text.split("\n"))
                   if not PLAIN.fullmatch(word) or any(a in word for a in self.added)}
            text = "\n".join("" if i in odd else word for i, word in enumerate(text.split("\n")))
        split = PIECES.findall(text.lower() + "\n")
        ids, _ = self.piece_ids(split, len(split))
        ends = np.flatnonzero(ids == BREAK)
        ids, sizes = ids[ids != BREAK], np.diff(ends, prepend=-1) - 1
        if odd:
            rows = sorted(odd)
            found = [e.ids for e in self.library.encode_batch([words[i].decode() for i in rows],
                                                              add_special_tokens=False)]
            starts = np.cumsum(sizes) - sizes
            sizes[rows] = [len(each) for each in found]
            starts[rows] = len(ids) + np.cumsum(sizes[rows]) - sizes[rows]
            ids = gather(np.concatenate([ids, np.array(list(chain.from_iterable(found)), np.uint32)]), starts, sizes)
        return ids, sizes

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and the end of each text in it."""
        if not self.wordwise:
            found = [e.ids for e in self.library.encode_batch([t.decode() for t in texts], add_special_tokens=False)]
            return np.array(list(chain.from_iterable(found)), np.uint32), np.cumsum([len(ids) for ids in found])
        words, which, ends = distinct_words(texts)
        at, sizes = self.word_ids.sizes_of(words, len(words))
        sizes = sizes[which]
        ids = gather(self.word_ids.ids, self.word_ids.starts[at][which], sizes)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[ends]

    def count(self, texts: list[bytes]) -> np.ndarray:
        """How many tokens each text has."""
        if not self.wordwise:
            return np.diff(self.encode(texts)[1], prepend=0)
        words, which, ends = distinct_words(texts)
        _, sizes = self.word_ids.sizes_of(words, len(words))
        return np.diff(np.concatenate([[0], np.cumsum(sizes[which])])[ends], prepend=0)

    def decoded(self, ids: list[int]) -> str:
        """The text of ids, as ``Tokenizer.decode(ids, skip_special_tokens=False)``."""
        if self.library.decoder is None:  # such tokenizers join tokens by spaces
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.library.decode(ids, skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per process and tokenizer file."""
    return TextEncoder(path)


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file, so that counts of another version are never reused."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()

"""Byte-level encoding against the library, on odd texts made up for the tests."""

import os

import numpy as np
import pytest
import tiktoken

from budgetlens.llm.byte_pairs import BytePairs, recode
from budgetlens.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "\n\n  a \t", "don't we'll I'M", "a b \x1c\x1d x\u0085y", "𝒳𝒴 z\U00031350 12３ ½ ²x", "日本語の文章" * 40,
         "a" * 999, "no" * 700, " " * 300, "\x00 a<|endoftext|>b", "naïve Straße é ñandúes", "the quick brown fox " * 4000]


@pytest.fixture(scope="module")
def coder():
    return BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("multi", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def test_recoding_equals_the_library(spark, library):
    ship_package(spark)
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", None), (4, TEXTS[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string").repartition(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = recode(docs, path)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"] and found.count() == len(rows)
    for row in found.collect():
        text = row["text"] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert recode(docs.limit(0), path).count() == 0


def test_random_words_equal_the_library(coder, library):
    random = np.random.default_rng(2)
    tokens = list(coder.ranks)
    words = [b"".join(tokens[i] for i in random.integers(0, len(tokens), random.integers(1, 5))) for _ in range(4000)]
    words += [bytes(random.choice(list(b"etaoinshrdlu"), 3000).tolist())]
    texts = [word.decode("utf-8", "ignore").encode() for word in words]
    ids, ends = coder.encode(texts)
    assert [own.tolist() for own in np.split(ids, ends[:-1])] == library.encode_ordinary_batch([text.decode() for text in texts])
    assert coder.decode(ids, ends) == texts
